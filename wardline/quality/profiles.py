"""Bronze column profiling and audits of values that are lost when building silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when

from wardline import schema
from wardline.functions import clinical
from wardline.functions.numbers import parse_count
from wardline.functions.text import MISSING_MARKERS
from wardline.operators.joins import join_null_safe
from wardline.operators.reshape import (
    with_column_names,
    melt,
    column_name_at_position,
    value_counts,
)
from wardline.silver.lookups import ENTRY_KEY, Lookups, count_id_usage, union_lookups


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Return each column's non-null count, distinct count, most frequent value and min/max length.

    Values are counted without normalization. Frequency ties resolve to the smallest value.
    """
    most_frequent = F.min(struct((-col("n_rows")).alias("rarity"), "value"))
    stats = (
        value_counts(bronze, bronze.columns)
        .dropna(subset="value")
        .groupBy("position")
        .agg(
            F.sum("n_rows").alias("n_filled"),
            count("*").alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            F.max("n_rows").alias("top_count"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )
    return (
        with_column_names(stats, bronze.columns)
        .drop("column_no")
        .fillna(0, ["n_filled", "n_distinct"])
    )


def find_nullified_values(raw: DataFrame) -> DataFrame:
    """Return raw values that become null, with row counts and the layer (``bronze`` or ``silver``) that nulls them.

    Applies the silver cleaning expressions once per distinct value.
    """
    cleaning_exprs = _cleaned_values()
    is_missing_marker = col("value").isin(*MISSING_MARKERS)
    cleaned_positions = [
        i
        for i, name in enumerate(raw.columns)
        if any(name in columns for columns in cleaning_exprs)
    ]
    candidates = melt(raw, raw.columns).filter(
        col("position").isin(cleaned_positions) | is_missing_marker
    )
    counts = (
        candidates.dropna(subset="value")
        .groupBy("position", "value")
        .agg(count("*").alias("n_rows"))
    )

    column_name = column_name_at_position(raw.columns)
    lost_at = when(is_missing_marker, "bronze")
    for columns, cleaned_value in cleaning_exprs.items():
        lost_at = lost_at.when(
            column_name.isin(*columns) & cleaned_value.isNull(), "silver"
        )
    # Referencing the count prevents predicate pushdown below the aggregation, where the check would run on every cell.
    lost_at_after_agg = when(col("n_rows") > 0, lost_at)
    return counts.select(
        column_name.alias("column_name"),
        col("value").alias("raw_value"),
        lost_at_after_agg.alias("lost_at"),
        "n_rows",
    ).dropna(subset="lost_at")


def find_lookup_issues(bronze: DataFrame, lookups: Lookups) -> DataFrame:
    """Return lookup ids in bronze that are ``unmatched``, ``repeated`` in their lookup or have ``no_description``."""
    lookup_counts = (
        union_lookups(lookups)
        .groupBy(*ENTRY_KEY)
        .agg(
            count("*").alias("n_lookup_rows"),
            count("description").alias("n_descriptions"),
        )
    )
    problem = (
        when(col("n_lookup_rows") == 0, "unmatched")
        .when(col("n_lookup_rows") > 1, "repeated")
        .when(col("n_descriptions") == 0, "no_description")
    )
    id_usage = join_null_safe(count_id_usage(bronze), lookup_counts, ENTRY_KEY).fillna(
        0, "n_lookup_rows"
    )
    report = id_usage.select(
        *ENTRY_KEY, problem.alias("problem"), "n_lookup_rows", "n_encounters"
    )
    return report.dropna(subset="problem")


def _cleaned_values() -> dict[tuple[str, ...], Column]:
    """Map each column group to its silver cleaning expression, applied to the melted ``value`` column."""
    return {
        schema.COUNT_COLUMNS: parse_count("value"),
        schema.DIAGNOSIS_COLUMNS: clinical.diagnosis_code("value"),
        schema.LAB_COLUMNS: clinical.lab_result("value"),
        schema.DRUG_COLUMNS: clinical.dose_status("value"),
        ("gender",): clinical.gender_code("value"),
        ("race",): clinical.race_label("value"),
        ("readmitted",): clinical.known_outcome("value"),
    }
