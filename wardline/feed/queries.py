"""Change feed jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardline.feed import audits
from wardline.feed.incremental import refresh_weekly_summary
from wardline.feed.silver_load import WeeklySilver
from wardline.feed.versions import apply_updates, version_history
from wardline.layout import Layout
from wardline.sources.sinks import write_parquet
from wardline.sources.tables import (
    read_bronze,
    read_lookups,
    read_mapping_files,
    read_updates,
)


def incremental_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly readmission-by-age snapshots, reusing existing partitions whose inputs are unchanged."""
    path = Layout.at(spark, output_dir).path("feed/readmission_by_age")
    summaries = refresh_weekly_summary(
        read_bronze(spark, data_dir), read_updates(spark, data_dir), path
    )
    return summaries.select("week_start", "age", "n_encounters", "readmission_rate")


def incremental_silver_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's weekly batches into silver and return per-batch load metrics and running totals."""
    updates = read_updates(spark, data_dir)
    silver = WeeklySilver(spark, Layout.at(spark, output_dir).path("silver/weekly"))
    silver.load(read_bronze(spark, data_dir), updates, read_lookups(spark, data_dir))
    return silver.account(updates)


def encounter_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each encounter in the feed so that past reports can be reproduced."""
    path = Layout.at(spark, output_dir).path("feed/version_history")
    return write_parquet(version_history(read_updates(spark, data_dir)), path)


def corrected_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive with feed updates applied, as the bronze source for up-to-date silver and reports."""
    corrected = apply_updates(
        read_bronze(spark, data_dir), read_updates(spark, data_dir)
    )
    return write_parquet(
        corrected, Layout.at(spark, output_dir).path("bronze/corrected")
    )


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the archived values that the feed leaves unchanged, fills in, clears or changes."""
    return audits.corrections_by_column(
        read_bronze(spark, data_dir), read_updates(spark, data_dir)
    )


def lookup_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entries added, removed or reworded in each mapping release, with archived encounter counts."""
    return audits.release_changes(
        read_mapping_files(spark, data_dir), read_bronze(spark, data_dir)
    )


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replayed, undated, late and outdated updates for each daily load."""
    return audits.lateness_by_day(read_updates(spark, data_dir))


def weekly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each weekly batch's drift from the archive in demographics, payers, insulin and outcomes."""
    return audits.weekly_drift(
        read_bronze(spark, data_dir), read_updates(spark, data_dir)
    )
