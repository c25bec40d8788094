"""Exact statistics over the whole table: percentiles, standardisation, association and correlation."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    element_at,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wardline.analytics import measures
from wardline.functions import clinical
from wardline.functions.numbers import parse_count, parse_count_columns, spread, total
from wardline.functions.text import literal_array
from wardline.operators.joins import join_lookup, join_null_safe
from wardline.operators.reshape import with_column_names, melt, melt_pairs
from wardline.schema import COUNT_COLUMNS
from wardline.storage import materialize

STAY_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def stay_percentiles(bronze: DataFrame) -> DataFrame:
    """Compute interpolated length-of-stay percentiles and outlier counts per primary diagnosis.

    Outliers are stays above Tukey's upper fence. All metrics are computed from a histogram, so even the most
    frequent diagnosis needs only one row per distinct length of stay.
    """
    stays = bronze.select(
        clinical.diagnosis_code("diag_1").alias("diag_1_clean"),
        parse_count("time_in_hospital").alias("days"),
    )
    histogram = (
        stays.groupBy("diag_1_clean", "days")
        .agg(count("days").alias("n"))
        .filter(col("n") > 0)
    )
    percentiles = percentile("days", list(STAY_PERCENTILES.values()), col("n"))
    benchmarks = histogram.groupBy("diag_1_clean").agg(
        *(percentiles[i].alias(name) for i, name in enumerate(STAY_PERCENTILES))
    )
    is_long_stay = col("days") > col("p75") + 1.5 * (col("p75") - col("p25"))
    return (
        join_null_safe(histogram, benchmarks, ["diag_1_clean"], "inner")
        .groupBy(*benchmarks.columns)
        .agg(
            F.sum("n").alias("n_stays"),
            total(when(is_long_stay, col("n"))).alias("n_long_stays"),
        )
        .select("diag_1_clean", "n_stays", *STAY_PERCENTILES, "n_long_stays")
    )


def standardized_by_specialty(bronze: DataFrame) -> DataFrame:
    """Compute the observed-to-expected ratio of 30-day readmissions for each specialty.

    Uses indirect standardisation: an encounter's expected readmission rate is the table-wide rate for its
    age and diagnosis group.
    """
    stratum_keys = ["age", "diag_1_group"]
    encounters = bronze.withColumn("diag_1_group", clinical.diagnosis_group("diag_1"))
    counts = measures.aggregate_encounters(
        encounters, "medical_specialty", *stratum_keys
    )
    counts = materialize(
        counts.select(
            "medical_specialty", *stratum_keys, "n_encounters", "n_readmitted_30d"
        ),
        "cells",
    )
    rates = counts.groupBy(*stratum_keys).agg(
        (F.sum("n_readmitted_30d") / F.sum("n_encounters")).alias("rate")
    )
    specialties = (
        join_lookup(counts, rates, stratum_keys, "inner")
        .groupBy("medical_specialty")
        .agg(
            F.sum("n_encounters").alias("n_encounters"),
            F.sum("n_readmitted_30d").alias("n_observed"),
            F.sum(col("n_encounters") * col("rate")).alias("n_expected"),
        )
    )
    return specialties.withColumn(
        "observed_to_expected", try_divide("n_observed", "n_expected")
    )


def factor_association(bronze: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each raw attribute and 30-day readmission.

    Rows with an unknown outcome are excluded. Because the outcome is binary, each level's two contingency
    table cells reduce to one term, so empty cells need no rows.
    """
    factors = [
        name
        for name in bronze.columns
        if name not in ("encounter_id", "patient_nbr", "readmitted")
    ]
    labeled = bronze.withColumn("case", clinical.readmitted_30d_flag()).dropna(
        subset="case"
    )
    rate = lit(labeled.agg(avg("case")).first()[0]).cast("double")
    levels = (
        melt(labeled, factors, "case")
        .groupBy("position", "value")
        .agg(count("*").alias("n"), F.sum("case").alias("cases"))
    )
    residual = col("cases") - col("n") * rate
    chi_square = when(
        count("*") > 1,
        try_divide(F.sum(residual * residual / col("n")), rate * (1 - rate)),
    )
    metrics = levels.groupBy("position").agg(
        count("*").alias("n_levels"),
        chi_square.alias("chi_square"),
        sqrt(chi_square / F.sum("n")).alias("cramers_v"),
    )
    named_metrics = with_column_names(metrics, factors).fillna(0, "n_levels")
    return named_metrics.drop("column_no").withColumnRenamed("column_name", "factor")


def count_correlations(bronze: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the count columns, active drug count and 30-day flag.

    Each pair uses all rows where both values are non-null. The correlation is null if either variable is
    constant over those rows.
    """
    derived_columns = {
        "num_active_diabetes_meds": clinical.active_drug_count(),
        "readmitted_30d_flag": clinical.readmitted_30d_flag(),
    }
    pairs = list(combinations(sorted([*COUNT_COLUMNS, *derived_columns]), 2))
    x_columns, y_columns = zip(*pairs)
    points = melt_pairs(
        parse_count_columns(bronze.withColumns(derived_columns), COUNT_COLUMNS), pairs
    )
    correlation = try_divide(covar_pop("x", "y"), spread("x") * spread("y"))
    metrics = (
        points.dropna()
        .groupBy("position")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
    )
    return with_column_names(metrics, x_columns).select(
        col("column_name").alias("variable_a"),
        element_at(literal_array(y_columns), col("column_no")).alias("variable_b"),
        zeroifnull("n_pairs").alias("n_pairs"),
        "correlation",
    )
