"""Ingestion jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from wardline.layout import Layout
from wardline.sources import extracts, sinks
from wardline.sources.extracts import Delivery
from wardline.sources.tables import read_bronze, read_extract_lines, read_mapping_files


def bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw files into bronze, write the ingestion report and return bronze without ``extra_fields``.

    Input comes from the ``extract_lines`` table. To load CSV files from disk, in any encoding, pass the result
    of ``Delivery.from_files`` to ``extracts.ingest``.
    """
    layout = Layout.at(spark, output_dir)
    delivery = Delivery(read_extract_lines(spark, data_dir))
    bronze, _ = extracts.ingest(delivery, layout.bronze, layout.ingestion_report)
    return bronze.drop("extra_fields")


def ingestion_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON report of each raw file's line counts and columns, without loading it into bronze."""
    delivery = Delivery(read_extract_lines(spark, data_dir))
    report = extracts.write_ingestion_report(
        delivery, Layout.at(spark, output_dir).ingestion_report
    )
    return report.drop("absent_columns").withColumn(
        "column_names", array_join("column_names", "|")
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five rows that would be loaded from the raw files."""
    return extracts.preview(read_extract_lines(spark, data_dir)).drop("extra_fields")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that are blank or have too many or too few fields, so senders can fix them."""
    return Delivery(read_extract_lines(spark, data_dir)).malformed_lines()


def csv_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data lines in each raw file, for reconciliation with the sender's count."""
    return extracts.count_data_lines(read_extract_lines(spark, data_dir))


def csv_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines, excluding headers, blank lines and lines with too many fields."""
    return Delivery(read_extract_lines(spark, data_dir)).loadable_lines()


def archive_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive as bronze Parquet, with missing-value markers as nulls, and return the stored copy."""
    path = Layout.at(spark, output_dir).path("bronze/archive")
    return sinks.write_parquet(read_bronze(spark, data_dir), path)


def archive_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as CSV, with missing-value markers as empty fields, and return the stored copy."""
    path = Layout.at(spark, output_dir).path("bronze/archive_csv")
    return sinks.write_csv(read_bronze(spark, data_dir), path)
