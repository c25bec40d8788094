"""Monitor a landing directory and ingest each new CSV file into bronze exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from wardline.functions.text import count_nulls
from wardline.schema import ENCOUNTER_COLUMNS
from wardline.sources.extracts import LINE_METRICS, Delivery, parse_file_headers
from wardline.sources.sinks import write_parquet
from wardline.sources.text_files import number_lines, scan_splits
from wardline.storage import find
from wardline.streaming.job import StreamJob, create_file_stream_reader

_FILES_SCHEMA = "file_id string, " + ", ".join(
    f"{name} bigint" for name in (*LINE_METRICS, "missing_values", "n_encounter_ids")
)


def read_landing(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream lines from new files in a landing directory. Senders must move files in only once fully written."""
    return scan_splits(
        create_file_stream_reader(spark, files_per_batch), path, encoding
    )


class BronzeIngest(StreamJob):
    """Loads new files into ``bronze`` using each file's own header, and writes per-file metrics to ``files``.

    Each batch overwrites its own partition of both tables, so retries are idempotent.
    """

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines, header_lines = number_lines(batch)
        delivery = Delivery(lines, parse_file_headers(lines, header_lines))
        bronze = write_parquet(
            delivery.bronze(), f"{self.folder}/bronze/batch_id={batch_id}"
        )
        metric_exprs = {
            "missing_values": F.sum(count_nulls(ENCOUNTER_COLUMNS)),
            "n_encounter_ids": count_distinct("encounter_id"),
        }
        file_metrics = delivery.ingestion_report(bronze, **metric_exprs).select(
            "file_id", *LINE_METRICS, *metric_exprs
        )
        write_parquet(file_metrics, f"{self.folder}/files/batch_id={batch_id}")

    def result(self) -> DataFrame:
        """Return per-file counts of lines, loaded and rejected rows, missing values and distinct encounter IDs."""
        if not find(self.spark, f"{self.folder}/files"):
            return self.spark.createDataFrame([], _FILES_SCHEMA)
        return (
            self.spark.read.schema(_FILES_SCHEMA)
            .parquet(f"{self.folder}/files")
            .drop("batch_id")
        )

    def bronze(self) -> DataFrame:
        """Return all rows loaded into bronze so far."""
        return self.spark.read.parquet(f"{self.folder}/bronze").drop("batch_id")
