"""DataFrame reshaping helpers for unpivoting columns and combining small results."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    get,
    lit,
    posexplode_outer,
    sequence,
)

from wardline.functions.text import array_of, literal_array


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames, which must not share column names, into one row."""
    unioned = union_all(dfs).coalesce(1)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def melt(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot ``columns`` into one row per cell, with a zero-based ``position``, ``value`` and the ID columns."""
    # The array is never empty, but a non-outer explode would make Spark evaluate it again to check for that.
    cells = df.select(array_of(columns).alias("_cells"), *id_columns)
    return cells.select(
        posexplode_outer("_cells").alias("position", "value"), *id_columns
    )


def melt_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per input row and column pair, with the pair's ``position`` and its values ``x`` and ``y``."""
    columns = sorted({name for pair in pairs for name in pair})

    def get_pair_value(side: int) -> Column:
        column_indices = literal_array(
            columns.index(pair[side]) for pair in pairs
        ).cast("array<int>")
        return get("_cells", get(column_indices, "position"))

    cells = df.select(array_of(columns).alias("_cells"))
    exploded = cells.withColumn(
        "position", explode(sequence(lit(0), lit(len(pairs) - 1)))
    )
    return exploded.select(
        "position", get_pair_value(0).alias("x"), get_pair_value(1).alias("y")
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map a melted row's ``position`` to its source column name."""
    return literal_array(columns)[col("position")]


def value_counts(df: DataFrame, columns: Sequence[str], *group_by: str) -> DataFrame:
    """Count the values of many columns in one pass, returning ``position``, ``value``, ``group_by`` and ``n_rows``.

    Nulls are counted too. Cleaning the few distinct values afterwards is cheaper than cleaning every cell.
    """
    return (
        melt(df, columns, *group_by)
        .groupBy("position", "value", *group_by)
        .agg(count("*").alias("n_rows"))
    )


def with_column_names(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``position`` with ``column_name`` and ``column_no``; columns missing from ``stats`` get nulls."""
    positions = stats.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return positions.join(stats, "position", "left").select(
        column_name_at_position(columns).alias("column_name"),
        (col("position") + 1).alias("column_no"),
        *(name for name in stats.columns if name != "position"),
    )
