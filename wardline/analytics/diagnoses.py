"""Diagnosis analyses: codes per encounter, metrics by group or category, and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    min_by,
    regexp_extract,
    regexp_substr,
    row_number,
    struct,
)

from wardline.analytics import measures
from wardline.functions import clinical
from wardline.operators.cooccurrence import find_frequent_pairs
from wardline.operators.joins import fits_broadcast
from wardline.operators.reshape import melt
from wardline.schema import DIAGNOSIS_COLUMNS
from wardline.storage import materialize


def unpivot_diagnoses(bronze: DataFrame) -> DataFrame:
    """Return one row per encounter and non-null diagnosis position, with the cleaned code and its group."""
    codes = melt(bronze, DIAGNOSIS_COLUMNS, "encounter_id", "patient_nbr").select(
        "encounter_id",
        "patient_nbr",
        (col("position") + 1).alias("diag_no"),
        clinical.diagnosis_code("value").alias("diag_code"),
    )
    return codes.dropna(subset="diag_code").withColumn(
        "diag_group", clinical.diagnosis_group("diag_code")
    )


def patient_codes(bronze: DataFrame) -> DataFrame:
    """Return the distinct (``patient_nbr``, ``diag_code``) pairs across all stays."""
    return (
        unpivot_diagnoses(bronze.dropna(subset="patient_nbr"))
        .select("patient_nbr", "diag_code")
        .distinct()
    )


def by_diagnosis_group(bronze: DataFrame) -> DataFrame:
    """Compute encounter and patient counts, mean length of stay and readmission rates by primary diagnosis group."""
    group_totals = bronze.groupBy(
        clinical.diagnosis_group("diag_1").alias("diag_1_group")
    ).agg(
        *measures.encounter_aggregates(bronze),
        count_distinct("patient_nbr").alias("n_unique_patients")
    )
    return group_totals.select(
        "diag_1_group", "n_encounters", "n_unique_patients", *measures.summary_metrics()
    )


def top_by_age(bronze: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top primary diagnoses per age by 30-day readmissions, breaking ties by encounter count, then code."""
    code_totals = measures.aggregate_encounters(
        bronze, "age", clinical.diagnosis_code("diag_1").alias("diag_1_clean")
    )
    rank_window = Window.partitionBy("age").orderBy(
        desc("n_readmitted_30d"), desc("n_encounters"), "diag_1_clean"
    )
    ranked = code_totals.filter(
        col("diag_1_clean").isNotNull() & (col("n_readmitted_30d") > 0)
    ).select(
        "age",
        row_number().over(rank_window).alias("rank_no"),
        "diag_1_clean",
        "n_encounters",
        "n_readmitted_30d",
    )
    return ranked.filter(col("rank_no") <= top_n)


def by_clinical_category(bronze: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute metrics by the primary diagnosis's chapter and category, looked up in a table of code ranges.

    When ranges overlap, the narrowest is used, with ties broken by the lowest ``range_id``. Unmatched codes are
    grouped under null. Encounters are pre-aggregated so the range join processes one row per distinct code.
    """
    code = clinical.diagnosis_code("diag_1")
    code_totals = measures.aggregate_encounters(bronze, "diag_1").withColumns(
        {
            "kind": coalesce(regexp_substr(code, lit("^[VE]")), lit("N")),
            "number": regexp_extract(code, r"^[VE]?(\d+)", 1).try_cast("bigint"),
        }
    )
    in_range = (col("kind") == col("code_kind")) & col("number").between(
        col("low_code"), col("high_code")
    )
    precedence = struct(col("high_code").cast("bigint") - col("low_code"), "range_id")
    categorized = (
        code_totals.join(
            broadcast(ranges) if fits_broadcast(ranges) else ranges, in_range, "left"
        )
        .groupBy("diag_1", *measures.AGGREGATE_COLUMNS)
        .agg(min_by(struct("chapter", "category"), precedence).alias("range"))
    )
    category_totals = categorized.groupBy("range.chapter", "range.category").agg(
        *measures.sums(*measures.AGGREGATE_COLUMNS)
    )
    return category_totals.select(
        "chapter", "category", "n_encounters", *measures.summary_metrics()
    )


def comorbidity_pairs(bronze: DataFrame, min_patients: int = 5) -> DataFrame:
    """Return the code pairs that co-occur in at least ``min_patients`` patients, within or across stays.

    ``lift`` is the ratio of patients with both codes to the number expected under independence; 1 means no association.
    """
    patient_items = materialize(
        patient_codes(bronze).toDF("group", "item"), "patient-codes"
    )
    n_patients = patient_items.agg(count_distinct("group")).scalar()
    pairs = find_frequent_pairs(patient_items, min_patients).withColumnsRenamed(
        {"item_a": "code_a", "item_b": "code_b"}
    )
    return pairs.withColumn(
        "lift", col("n_both").cast("double") * n_patients / col("n_a") / col("n_b")
    )
