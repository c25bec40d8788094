"""Length-of-stay and readmission metrics shared by most reports.

Metrics are kept as additive counts and sums, so they can be re-aggregated across groups, lookups and batches.
Means and rates are derived in the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from wardline.functions import clinical
from wardline.functions.numbers import parse_count

AGGREGATE_COLUMNS = (
    "n_encounters",
    "n_timed",
    "total_days",
    "n_readmitted",
    "n_readmitted_30d",
)
AGGREGATE_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'total_days' else 'bigint'}"
    for name in AGGREGATE_COLUMNS
)


def get_count_column(df: DataFrame, name: str) -> Column:
    """Return a count column as a number, parsing it if it is a string (bronze) rather than already typed (silver)."""
    return parse_count(name) if dict(df.dtypes)[name] == "string" else col(name)


def encounter_aggregates(encounters: DataFrame) -> list[Column]:
    """Return the expressions for ``AGGREGATE_COLUMNS``. Days are summed as doubles to avoid overflow on outliers."""
    los_days = get_count_column(encounters, "time_in_hospital")
    return [
        count("*").alias("n_encounters"),
        count(los_days).alias("n_timed"),
        F.sum(los_days.cast("double")).alias("total_days"),
        count_if(clinical.is_readmitted()).alias("n_readmitted"),
        count_if(clinical.is_readmitted_30d()).alias("n_readmitted_30d"),
    ]


def aggregate_encounters(
    encounters: DataFrame, *group_columns: Column | str
) -> DataFrame:
    return encounters.groupBy(*group_columns).agg(*encounter_aggregates(encounters))


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def mean_length_of_stay() -> Column:
    return try_divide("total_days", "n_timed").alias("mean_los_days")


def readmission_rate_any(alias: str = "readmission_rate_any") -> Column:
    return try_divide("n_readmitted", "n_encounters").alias(alias)


def readmission_rate_30d() -> Column:
    return try_divide("n_readmitted_30d", "n_encounters").alias("readmission_rate_30d")


def summary_metrics() -> list[Column]:
    """Return expressions that derive mean length of stay and both readmission rates from ``AGGREGATE_COLUMNS``."""
    return [mean_length_of_stay(), readmission_rate_any(), readmission_rate_30d()]
