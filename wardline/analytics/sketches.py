"""Approximate aggregations using fixed-size sketches, for when exact distinct counts and sorts are too expensive.

Each aggregation scans its input once and shuffles only sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    unix_date,
    zeroifnull,
)

from wardline.functions.dates import utc_day
from wardline.functions.numbers import parse_count
from wardline.functions.text import quoted
from wardline.operators.reshape import with_column_names, melt, column_name_at_position
from wardline.schema import COUNT_COLUMNS, DIAGNOSIS_COLUMNS

PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
ID_AND_CODE_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "payer_code",
    "medical_specialty",
    *DIAGNOSIS_COLUMNS,
)

# 2^14 registers give a standard error of 0.8%, so an estimate is within 5% at six standard errors.
_HLL_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 10_000
# The error in a value's count is at most 3.5 times the column's non-null count divided by this limit.
_MAX_TRACKED_VALUES = 4_096
# Spread the scan tasks' sketches across this many merge tasks, so no single task receives them all.
_MERGE_TASKS = 64


def cohort_summary(bronze: DataFrame) -> DataFrame:
    """Count encounters exactly and estimate distinct patients and median length of stay, by age and insulin status."""
    encounters = bronze.select(
        "age", "insulin", "patient_nbr", parse_count("time_in_hospital").alias("days")
    )
    return encounters.groupBy("age", "insulin").agg(
        count("*").alias("n_encounters"),
        hll_sketch_estimate(hll_sketch_agg("patient_nbr", _HLL_BITS)).alias(
            "approx_unique_patients"
        ),
        percentile_approx("days", 0.5, _PERCENTILE_ACCURACY // 10).alias(
            "approx_median_los_days"
        ),
    )


def column_cardinality(bronze: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    names = [quoted(name) for name in bronze.columns]
    # Hash the values first: a sketch consumes numbers directly but would copy every string twice.
    hashes = bronze.selectExpr(
        *(f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}" for name in names)
    )
    aggregates_sql = ", ".join(
        f"struct(count({name}) AS n_filled, hll_sketch_agg({name}, {_HLL_BITS}) AS sketch)"
        for name in names
    )
    partial_sketches = (
        hashes.withColumn("merge_task", _merge_task_id())
        .groupBy("merge_task")
        .agg(expr(f"array({aggregates_sql}) AS columns"))
        .select(posexplode("columns").alias("position", "column"))
        .select("position", "column.*")
    )
    column_stats = partial_sketches.groupBy("position").agg(
        F.sum("n_filled").alias("n_filled"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
    )
    return with_column_names(column_stats, bronze.columns).drop("column_no").fillna(0)


def count_percentiles(
    bronze: DataFrame, percents: Sequence[int] = PROFILE_PERCENTS
) -> DataFrame:
    """Estimate percentiles of the eight count columns. Each is an observed value with at most 0.01% rank error."""
    counts = melt(bronze, COUNT_COLUMNS).withColumn("value", parse_count("value"))
    column_stats = counts.groupBy("position").agg(
        count("value").alias("n_values"),
        percentile_approx(
            "value", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
        ).alias("found"),
    )
    exploded = with_column_names(column_stats, COUNT_COLUMNS).select(
        "*", posexplode(lit(list(percents)))
    )
    return exploded.select(
        "column_name",
        col("col").alias("pct"),
        zeroifnull("n_values").alias("n_values"),
        get("found", "pos").alias("approx_value"),
    )


def dominant_values(
    bronze: DataFrame, columns: Sequence[str] = ID_AND_CODE_COLUMNS
) -> DataFrame:
    """Return the values that make up at least 1% of a column's non-null rows, with estimated counts.

    The count error is under 0.1% of those rows, so a 0.75% threshold includes every such value and none below 0.5%.
    """
    unpivoted = melt(
        bronze.withColumn("merge_task", _merge_task_id()), columns, "merge_task"
    ).dropna(subset="value")
    partial_sketches = unpivoted.groupBy("position", "merge_task").agg(
        count("*").alias("n_filled"),
        expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
    )
    merged = partial_sketches.groupBy("position").agg(
        F.sum("n_filled").alias("n_filled"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}) AS sketch"),
    )
    top_values = merged.select(
        "position", "n_filled", inline(expr("approx_top_k_estimate(sketch, 200)"))
    )
    return top_values.filter(col("count") >= 0.0075 * col("n_filled")).select(
        column_name_at_position(columns).alias("column_name"),
        col("item").alias("raw_value"),
        "n_filled",
        col("count").alias("approx_rows"),
    )


def daily_patient_sketches(updates: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of patients (at most 16 kB) for each day of the feed."""
    return updates.groupBy(utc_day("received_at").alias("received_on")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("patient_nbr", _HLL_BITS).alias("patients"),
    )


def rolling_patients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct patient counts.

    The windows process one sketch per calendar day, regardless of feed volume.
    """
    date_window = Window.orderBy(unix_date("received_on"))

    def estimate_patients_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("patients").over(date_window.rangeBetween(start_offset, 0))
        )

    return daily_sketches.select(
        "received_on",
        "n_rows",
        hll_sketch_estimate("patients").alias("approx_patients_day"),
        estimate_patients_since(-29).alias("approx_patients_30d"),
        estimate_patients_since(Window.unboundedPreceding).alias(
            "approx_patients_to_date"
        ),
    )


def _merge_task_id() -> Column:
    return spark_partition_id() % _MERGE_TASKS
