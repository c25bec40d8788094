"""Readmission metrics by diabetes treatment and lab result."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat_ws, count, count_if, when

from wardline.analytics import measures
from wardline.functions import clinical
from wardline.operators.itemsets import find_frequent_itemsets
from wardline.operators.reshape import melt, column_name_at_position
from wardline.schema import DRUG_COLUMNS, LAB_COLUMNS


def by_intensity(bronze: DataFrame) -> DataFrame:
    """Compute summary metrics by active drug count and whether any dose changed.

    Dose changes are derived from the drug columns, not from the source's ``change`` column.
    """
    group_columns = {
        "num_active_diabetes_meds": clinical.active_drug_count(),
        "dose_changed": clinical.dose_changed(),
    }
    aggregated = measures.aggregate_encounters(
        bronze.withColumns(group_columns), *group_columns
    )
    return aggregated.select(
        *group_columns, "n_encounters", *measures.summary_metrics()
    )


def by_drug_status(bronze: DataFrame) -> DataFrame:
    """Compute encounter count, share of all encounters and readmission rates per drug and dose status."""
    status_counts = _aggregate_cleaned_values(
        bronze, DRUG_COLUMNS, clinical.dose_status("value")
    )
    total_encounters = F.sum("n_encounters").over(Window.partitionBy("position"))
    return status_counts.select(
        column_name_at_position(DRUG_COLUMNS).alias("drug"),
        col("value").alias("status"),
        "n_encounters",
        (col("n_encounters") / total_encounters).alias("share_of_encounters"),
        measures.readmission_rate_any(),
        measures.readmission_rate_30d(),
    )


def by_lab_result(bronze: DataFrame) -> DataFrame:
    """Compute dose change and readmission rates per lab test and result, including "not measured"."""
    result_counts = _aggregate_cleaned_values(
        bronze,
        LAB_COLUMNS,
        clinical.lab_result("value"),
        n_dose_changed=clinical.dose_changed(),
    )
    return result_counts.select(
        column_name_at_position(LAB_COLUMNS).alias("lab"),
        col("value").alias("lab_result"),
        "n_encounters",
        (col("n_dose_changed") / col("n_encounters")).alias("dose_change_rate"),
        measures.readmission_rate_any(),
        measures.readmission_rate_30d(),
    )


def frequent_drug_sets(
    bronze: DataFrame, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find drug sets given in at least ``min_support`` of all encounters, with their 30-day readmission rates."""
    regimens = bronze.groupBy(clinical.active_drug_mask().alias("items")).agg(
        count("*").alias("n_encounters"),
        count_if(clinical.is_readmitted_30d()).alias("n_readmitted_30d"),
    )
    itemsets = find_frequent_itemsets(
        regimens,
        len(DRUG_COLUMNS),
        "n_encounters",
        math.ceil(bronze.count() * min_support),
    )
    drug_names = (
        when(col("items").bitwiseAND(1 << DRUG_COLUMNS.index(drug)) != 0, drug)
        for drug in sorted(DRUG_COLUMNS)
    )
    return itemsets.select(
        concat_ws("|", *drug_names).alias("drugs"),
        bit_count("items").alias("n_drugs"),
        "n_encounters",
        measures.readmission_rate_30d(),
    )


def _aggregate_cleaned_values(
    bronze: DataFrame,
    columns: Sequence[str],
    cleaned_value: Column,
    **extra_flags: Column
) -> DataFrame:
    """Count encounters and readmissions per column and cleaned value.

    Aggregates first so that cleaning runs once per distinct raw value rather than once per row.
    """
    flags = {
        "n_readmitted": clinical.is_readmitted(),
        "n_readmitted_30d": clinical.is_readmitted_30d(),
        **extra_flags,
    }
    melted = melt(
        bronze.withColumns({name: flag.cast("int") for name, flag in flags.items()}),
        columns,
        *flags
    )
    raw_counts = melted.groupBy("position", "value").agg(
        count("*").alias("n_encounters"), *measures.sums(*flags)
    )
    return raw_counts.groupBy("position", cleaned_value.alias("value")).agg(
        *measures.sums("n_encounters", *flags)
    )
