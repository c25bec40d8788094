"""Data quality jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardline.layout import Layout
from wardline.quality import deliveries, duplicates, identities, profiles
from wardline.quality.quarantine import quarantine
from wardline.sources.extracts import Delivery, parse_file_headers
from wardline.sources.sinks import write_json_list, write_json_report
from wardline.sources.tables import (
    read_bronze,
    read_extract_lines,
    read_lookups,
    read_raw_encounters,
)


def validation_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bronze partitioned by validation status and return the quarantined rows with their failed rules."""
    result = quarantine(
        read_bronze(spark, data_dir), Layout.at(spark, output_dir).path("validated")
    )
    return result.quarantined.select(
        "encounter_id",
        "patient_nbr",
        "age",
        "time_in_hospital",
        "gender",
        "failed_rules",
    )


def duplicate_encounter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated encounter id with its conflicting columns, which are empty for exact duplicates."""
    return duplicates.summarize_duplicates(read_bronze(spark, data_dir))


def deduplicate_encounters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the most complete row per encounter. Rows with a null id are written separately."""
    layout = Layout.at(spark, output_dir)
    return duplicates.deduplicate(
        read_bronze(spark, data_dir),
        layout.path("deduplicated/kept"),
        layout.path("deduplicated/without_id"),
    )


def unmatched_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lookup ids in bronze that produce a null description or join fan-out in silver."""
    return profiles.find_lookup_issues(
        read_bronze(spark, data_dir), read_lookups(spark, data_dir)
    )


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that become null in bronze or silver, with their row counts."""
    return profiles.find_nullified_values(read_raw_encounters(spark, data_dir))


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: distinct count, most frequent value and string lengths."""
    return profiles.profile_columns(read_bronze(spark, data_dir))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snake_case name of each header field in each raw file, flagging collisions."""
    return deliveries.normalize_header_names(
        parse_file_headers(read_extract_lines(spark, data_dir))
    )


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's missing, unknown or reordered columns, and which outputs can still be built."""
    return deliveries.detect_schema_drift(
        parse_file_headers(read_extract_lines(spark, data_dir))
    )


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, rule failures and duplicate encounter ids for each raw file."""
    return deliveries.compute_file_metrics(
        Delivery(read_extract_lines(spark, data_dir))
    )


def delivered_column_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON report of each raw file's column quality metrics and absent columns."""
    delivery = Delivery(read_extract_lines(spark, data_dir))
    path = Layout.at(spark, output_dir).path("reports/columns")
    report = write_json_list(
        deliveries.compute_column_metrics(delivery),
        path,
        entries_per_file=200,
        n_entries=delivery.n_files,
    )
    return report.selectExpr("file_id", "inline(columns)")


def patient_demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient numbers with conflicting gender, race or age values."""
    return identities.find_demographic_conflicts(read_bronze(spark, data_dir))


def readmission_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded readmission outcomes with whether the patient has a later encounter in bronze."""
    return identities.audit_outcomes(read_bronze(spark, data_dir))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient numbers that share encounter ids, which may indicate duplicate patients or misassigned records."""
    return identities.find_identity_groups(read_bronze(spark, data_dir))
