"""Streaming jobs that process all available data, then stop. Each resumes when rerun with the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from wardline.layout import Layout
from wardline.sources.tables import table_path
from wardline.streaming import feed, landing
from wardline.streaming.job import StreamJob


def stream_bronze_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files from a landing folder into bronze and return metrics for all files ingested so far."""
    job = landing.BronzeIngest(spark, Layout.at(spark, output_dir).path("live/bronze"))
    return job.catch_up(landing.read_landing(spark, landing_dir))


def stream_current_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record for each encounter in the feed, handling out-of-order corrections."""
    return _run_feed_job(
        spark, data_dir, output_dir, feed.CurrentEncounters, "current_encounters"
    )


def stream_daily_readmission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hospital stay and readmission metrics by record update date and insulin status."""
    return _run_feed_job(
        spark, data_dir, output_dir, feed.DailyReadmission, "daily_readmission"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's data quality rule failures per day, and flag days on which over 10% of rows fail."""
    return _run_feed_job(
        spark, data_dir, output_dir, feed.QualityMonitor, "quality_monitor"
    )


def stream_patient_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain encounter and 30-day readmission totals per patient, retracting values superseded by corrections."""
    return _run_feed_job(
        spark, data_dir, output_dir, feed.PatientTotals, "patient_totals"
    )


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job_class: type[StreamJob],
    job_name: str,
) -> DataFrame:
    # A streaming file source must be a folder or a glob; using a glob also supports single-file tables.
    stream_df = feed.read_feed(spark, table_path(data_dir, "{encounter_updates}"))
    return job_class(
        spark, Layout.at(spark, output_dir).path(f"live/{job_name}")
    ).catch_up(stream_df)
