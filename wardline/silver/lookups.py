"""Lookup joins that add admission type, discharge disposition and admission source descriptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardline.operators.joins import join_lookup, join_null_safe
from wardline.operators.reshape import column_name_at_position, union_all, value_counts
from wardline.schema import LOOKUP_ID_COLUMNS

Lookups = Mapping[str, DataFrame]
ENTRY_KEY = ("id_column", "lookup_id")


def description_column(id_column: str) -> str:
    """Return the description column name, e.g. ``admission_type_desc`` for ``admission_type_id``."""
    return id_column.removesuffix("_id") + "_desc"


DESCRIPTION_COLUMNS = tuple(map(description_column, LOOKUP_ID_COLUMNS))


def prepare_lookup(lookup: DataFrame, id_column: str) -> DataFrame:
    """Cast the lookup's join key to string and rename ``description``, if present, to ``<lookup>_desc``."""
    normalized = lookup.withColumn(id_column, col(id_column).cast("string"))
    return normalized.withColumnRenamed("description", description_column(id_column))


def join_description(table: DataFrame, lookup: DataFrame, id_column: str) -> DataFrame:
    """Left join a lookup to add its description to each row.

    The join is null-safe and compares ids as strings, so ``01`` does not match ``1``. Unmatched rows get a
    null description. Duplicate keys in the lookup fan out the matching rows.
    """
    return join_lookup(table, prepare_lookup(lookup, id_column), [id_column])


def join_all_descriptions(table: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the description columns from all three lookups."""
    for id_column in LOOKUP_ID_COLUMNS:
        table = join_description(table, lookups[id_column], id_column)
    return table


def union_lookups(lookups: Lookups) -> DataFrame:
    """Union all lookups into one DataFrame with ``id_column``, ``lookup_id`` and ``description`` columns."""
    return union_all(
        prepare_lookup(lookup, id_column).select(
            lit(id_column).alias("id_column"),
            col(id_column).alias("lookup_id"),
            col(description_column(id_column)).alias("description"),
        )
        for id_column, lookup in lookups.items()
    )


def count_id_usage(bronze: DataFrame) -> DataFrame:
    """Return ``n_encounters`` for each ``id_column`` and ``lookup_id`` in bronze, including null ids."""
    return value_counts(bronze, LOOKUP_ID_COLUMNS).select(
        column_name_at_position(LOOKUP_ID_COLUMNS).alias("id_column"),
        col("value").alias("lookup_id"),
        col("n_rows").alias("n_encounters"),
    )


def count_entry_usage(bronze: DataFrame, lookups: Lookups) -> DataFrame:
    """Return every lookup entry with the number of encounters that reference it, or 0 if unused."""
    return join_null_safe(
        union_lookups(lookups), count_id_usage(bronze), ENTRY_KEY
    ).fillna(0, "n_encounters")
