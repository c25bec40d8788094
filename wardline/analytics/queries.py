"""Entry points for reports and analyses over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.analytics import (
    breakdowns,
    diagnoses,
    patients,
    sketches,
    statistics,
    treatment,
)
from wardline.layout import Layout
from wardline.operators.reshape import union_all
from wardline.session import run_concurrently
from wardline.sources.sinks import read_csv, write_parquet
from wardline.sources.tables import (
    read_bronze,
    read_diagnosis_ranges,
    read_lookups,
    read_updates,
)


def readmission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of age, insulin, gender and race, with all subtotals."""
    return breakdowns.cube(read_bronze(spark, data_dir))


def readmission_by_admission_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay and readmission by admission type, admission source and discharge disposition."""
    return breakdowns.by_admission_context(
        read_bronze(spark, data_dir), read_lookups(spark, data_dir)
    )


def readmission_by_treatment_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay and readmission by the number of diabetes drugs given and whether a dose changed."""
    return treatment.by_intensity(read_bronze(spark, data_dir))


def readmission_by_drug_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and readmission by drug and dose status."""
    return treatment.by_drug_status(read_bronze(spark, data_dir))


def readmission_by_lab_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dose changes and readmission for each result of the two glucose lab tests."""
    return treatment.by_lab_result(read_bronze(spark, data_dir))


def frequent_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drug combinations given in at least 0.1% of encounters, with their 30-day readmission rates."""
    return treatment.frequent_drug_sets(read_bronze(spark, data_dir))


def readmission_by_diagnosis_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patient counts, length of stay and readmission by primary diagnosis group."""
    return diagnoses.by_diagnosis_group(read_bronze(spark, data_dir))


def encounter_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot diagnoses to long format, so a condition can be queried regardless of its position."""
    return diagnoses.unpivot_diagnoses(read_bronze(spark, data_dir))


def top_diagnoses_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten primary diagnoses with the most 30-day readmissions in each age bracket."""
    return diagnoses.top_by_age(read_bronze(spark, data_dir))


def clinical_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize length of stay and readmission by the clinical category of the primary diagnosis."""
    return diagnoses.by_clinical_category(
        read_bronze(spark, data_dir), read_diagnosis_ranges(spark, data_dir)
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the diagnosis code pairs that co-occur in at least five patients, with their lift."""
    return diagnoses.comorbidity_pairs(read_bronze(spark, data_dir))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stays, diagnoses and readmissions in one row per patient."""
    return patients.patient_summary(read_bronze(spark, data_dir))


def patient_stay_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each patient's stays in order and add running metrics over prior stays."""
    return patients.stay_sequence(read_bronze(spark, data_dir))


def first_stay_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by age over first stays only, so each patient is counted once."""
    return patients.first_stay_readmission(read_bronze(spark, data_dir))


def insulin_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count insulin status transitions between each patient's consecutive stays."""
    return patients.insulin_transitions(read_bronze(spark, data_dir))


def stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact length-of-stay percentiles and long-stay outliers by primary diagnosis."""
    return statistics.stay_percentiles(read_bronze(spark, data_dir))


def standardized_readmission_by_specialty(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare each specialty's observed 30-day readmissions with the number expected from its case mix."""
    return statistics.standardized_by_specialty(read_bronze(spark, data_dir))


def readmission_factor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each encounter attribute and 30-day readmission."""
    return statistics.factor_association(read_bronze(spark, data_dir))


def count_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the count columns, the number of drugs given and the 30-day readmission flag."""
    return statistics.count_correlations(read_bronze(spark, data_dir))


def approx_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and median length of stay by age and insulin status."""
    return sketches.cohort_summary(read_bronze(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish keys from categorical columns."""
    return sketches.column_cardinality(read_bronze(spark, data_dir))


def approx_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the eight count columns, to set plausibility thresholds."""
    return sketches.count_percentiles(read_bronze(spark, data_dir))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in id and code columns, such as placeholders and defaults."""
    return sketches.dominant_values(read_bronze(spark, data_dir))


def approx_rolling_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily patient sketches from the feed and return daily, rolling 30-day and cumulative estimates."""
    daily_sketches = sketches.daily_patient_sketches(read_updates(spark, data_dir))
    path = Layout.at(spark, output_dir).path("feed/daily_patient_sketches")
    return sketches.rolling_patients(write_parquet(daily_sketches, path))
