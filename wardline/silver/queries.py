"""Silver jobs that run on the tables in a data directory.

In addition to building the full table and its exports, each cleaning step can be run on its own to compare
the raw and cleaned values for every encounter.
"""

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schema
from wardline.errors import UsageError
from wardline.functions import clinical
from wardline.layout import Layout
from wardline.operators.reshape import union_all
from wardline.silver import cleaning, lookups
from wardline.silver.deidentify import deidentify
from wardline.silver.star import write_star_schema
from wardline.sources.sinks import write_parquet
from wardline.sources.tables import read_bronze, read_lookup, read_lookups

TOKEN_SECRET_ENV_VAR = "WARDLINE_TOKEN_SECRET"


def deidentified_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export encounters with patient numbers tokenized and rare demographic combinations suppressed.

    ``secret`` defaults to the ``WARDLINE_TOKEN_SECRET`` environment variable; there is no hardcoded fallback.
    """
    secret = secret or os.environ.get(TOKEN_SECRET_ENV_VAR)
    if not secret:
        raise UsageError(f"Pass a secret or set {TOKEN_SECRET_ENV_VAR}")
    export = deidentify(read_bronze(spark, data_dir), secret)
    return write_parquet(export, Layout.at(spark, output_dir).path("deidentified"))


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's eight count columns as integers."""
    return _read_and_transform(
        spark, data_dir, schema.COUNT_COLUMNS, cleaning.cast_counts
    )


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's five id columns as strings."""
    return cleaning.cast_ids(read_bronze(spark, data_dir).select(*schema.ID_COLUMNS))


def clean_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned values of the three diagnosis codes."""
    return _read_and_transform(
        spark, data_dir, schema.DIAGNOSIS_COLUMNS, cleaning.clean_diagnoses
    )


def diagnosis_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary diagnosis with its diagnosis group."""
    return _read_and_transform(
        spark,
        data_dir,
        ["diag_1"],
        cleaning.clean_diagnoses,
        cleaning.group_main_diagnosis,
    )


def medication_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value and dose status for each of the 23 drugs."""
    return _read_and_transform(
        spark, data_dir, schema.DRUG_COLUMNS, cleaning.clean_medications
    )


def medication_active_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's dose status and active flag."""
    return _read_and_transform(
        spark, data_dir, schema.DRUG_COLUMNS, cleaning.flag_active_medications
    ).drop(*schema.DRUG_COLUMNS)


def active_medication_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active diabetes medications for each encounter."""
    with_counts = cleaning.count_active_medications(read_bronze(spark, data_dir))
    return with_counts.select("encounter_id", "num_active_diabetes_meds")


def encode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw gender with its single-letter code and female flag."""
    return _read_and_transform(spark, data_dir, ["gender"], cleaning.encode_gender)


def encode_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw race with its cleaned value, one of five labels."""
    return _read_and_transform(spark, data_dir, ["race"], cleaning.encode_race)


def encode_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned outcome with the overall and 30-day readmission flags."""
    return _read_and_transform(
        spark, data_dir, ["readmitted"], cleaning.encode_readmission
    )


def clean_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned values of the two lab results."""
    return _read_and_transform(spark, data_dir, schema.LAB_COLUMNS, cleaning.clean_labs)


def readmission_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each encounter counts towards the overall and 30-day readmission rates."""
    return read_bronze(spark, data_dir).select(
        "encounter_id",
        "readmitted",
        clinical.is_readmitted().alias("readmitted_any"),
        clinical.is_readmitted_30d().alias("readmitted_30d"),
    )


def prepare_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup entries as prepared for the silver joins, with their encounter counts."""
    return lookups.count_entry_usage(
        read_bronze(spark, data_dir), read_lookups(spark, data_dir)
    )


def join_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's admission type id and description."""
    return _read_with_description(spark, data_dir, "admission_type_id")


def join_discharge_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's discharge disposition id and description."""
    return _read_with_description(spark, data_dir, "discharge_disposition_id")


def join_admission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's admission source id and description."""
    return _read_with_description(spark, data_dir, "admission_source_id")


def _read_and_transform(
    spark: SparkSession,
    data_dir: str,
    input_columns: Sequence[str],
    *steps: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return reduce(
        DataFrame.transform,
        steps,
        read_bronze(spark, data_dir).select("encounter_id", *input_columns),
    )


def _read_with_description(
    spark: SparkSession, data_dir: str, id_column: str
) -> DataFrame:
    encounters = read_bronze(spark, data_dir).select("encounter_id", id_column)
    return lookups.join_description(
        encounters, read_lookup(spark, data_dir, id_column), id_column
    )
