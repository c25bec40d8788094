"""Output paths for the tables and reports that the jobs write."""

from pyspark.sql import SparkSession

from wardline.storage import TempFolder, get_shared_folder


class Layout:
    """Output paths under one root folder, which may be on any file system that Spark can access."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = self.path("bronze/encounters")
        self.delivered_columns = self.path("bronze/encounters/_columns.json")
        self.lookups = self.path("bronze/lookups")
        self.silver = self.path("silver/encounters")
        self.silver_csv = self.path("silver/encounters_csv")
        self.ingestion_report = self.path("reports/ingestion")
        self.quality_report = self.path("reports/quality")
        self.export_report = self.path("reports/silver_export")
        self.summaries = self.path("reports/summaries")

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Layout":
        """Create a layout rooted at ``output_dir``, defaulting to a new temporary folder in the shared folder."""
        return cls(
            output_dir or TempFolder(spark, get_shared_folder(spark), "output").path
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"
