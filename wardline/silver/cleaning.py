"""Bronze-to-silver cleaning steps.

Each step is a projection for use with ``DataFrame.transform``. Counts and ids are cast in place; every
other step adds columns and preserves the raw values. No step drops rows, and missing optional columns
are skipped.

Steps read only source columns, never another step's output. This lets Spark collapse them into a single
projection, whereas chained projections would each copy the roughly 100-column row.
"""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline import schema
from wardline.errors import UsageError
from wardline.functions import clinical
from wardline.functions.numbers import parse_count
from wardline.functions.text import recode, snake_case_name


def normalize_names(table: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raise ``UsageError`` if the new names collide."""
    names = [snake_case_name(name) for name in table.columns]
    duplicate_names = [name for name, count in Counter(names).items() if count > 1]
    if duplicate_names:
        raise UsageError(f"Several columns would be named {', '.join(duplicate_names)}")
    return table.toDF(*names)


def cast_counts(table: DataFrame) -> DataFrame:
    """Cast the count columns to bigint. Non-integer values become null."""
    return table.withColumns(
        {
            name: parse_count(name)
            for name in _existing_columns(table, schema.COUNT_COLUMNS)
        }
    )


def cast_ids(table: DataFrame) -> DataFrame:
    """Cast the id columns to string, so that join keys from typed sources match those from CSV."""
    return table.withColumns(
        {
            name: col(name).cast("string")
            for name in _existing_columns(table, schema.ID_COLUMNS)
        }
    )


def clean_diagnoses(table: DataFrame) -> DataFrame:
    """Add ``diag_<n>_clean`` for each diagnosis."""
    diagnosis_columns = _existing_columns(table, schema.DIAGNOSIS_COLUMNS)
    return table.withColumns(
        {f"{name}_clean": clinical.diagnosis_code(name) for name in diagnosis_columns}
    )


def group_main_diagnosis(table: DataFrame) -> DataFrame:
    """Add ``diag_1_group``."""
    return table.withColumn("diag_1_group", clinical.diagnosis_group("diag_1"))


def clean_medications(table: DataFrame) -> DataFrame:
    """Add ``<drug>_clean``, the dose status, for each drug."""
    drug_columns = _existing_columns(table, schema.DRUG_COLUMNS)
    return table.withColumns(
        {f"{drug}_clean": clinical.dose_status(drug) for drug in drug_columns}
    )


def flag_active_medications(table: DataFrame) -> DataFrame:
    """Add each drug's dose status followed by ``<drug>_clean_active_flag``, which is 1 if the drug was given."""
    new_columns = {}
    for drug in _existing_columns(table, schema.DRUG_COLUMNS):
        new_columns[f"{drug}_clean"] = clinical.dose_status(drug)
        new_columns[f"{drug}_clean_active_flag"] = clinical.active_flag(drug)
    return table.withColumns(new_columns)


def count_active_medications(table: DataFrame) -> DataFrame:
    """Add ``num_active_diabetes_meds`` if any drug columns exist. Unknown statuses are not counted."""
    drugs = _existing_columns(table, schema.DRUG_COLUMNS)
    return (
        table.withColumn("num_active_diabetes_meds", clinical.active_drug_count(drugs))
        if drugs
        else table
    )


def encode_gender(table: DataFrame) -> DataFrame:
    """Add ``gender_clean`` and ``gender_female_flag``, which is null unless the gender is F or M."""
    is_female = recode("gender", {"Female": 1, "Male": 0})
    return table.withColumns(
        {"gender_clean": clinical.gender_code(), "gender_female_flag": is_female}
    )


def encode_race(table: DataFrame) -> DataFrame:
    """Add ``race_clean``."""
    return table.withColumn("race_clean", clinical.race_label())


def encode_readmission(table: DataFrame) -> DataFrame:
    """Add the cleaned outcome and the overall and 30-day readmission flags, which are null for unknown outcomes."""
    return table.withColumns(
        {
            "readmitted_raw_clean": clinical.outcome(),
            "readmitted_any_flag": clinical.readmitted_any_flag(),
            "readmitted_30d_flag": clinical.readmitted_30d_flag(),
        }
    )


def clean_labs(table: DataFrame) -> DataFrame:
    """Add ``<lab>_clean`` for each lab."""
    lab_columns = _existing_columns(table, schema.LAB_COLUMNS)
    return table.withColumns(
        {f"{lab}_clean": clinical.lab_result(lab) for lab in lab_columns}
    )


CLEANING_STEPS = (
    cast_counts,
    clean_diagnoses,
    group_main_diagnosis,
    flag_active_medications,
    count_active_medications,
    encode_gender,
    encode_race,
    encode_readmission,
    clean_labs,
)


def _existing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    available = set(table.columns)
    return [name for name in names if name in available]
