"""Null-safe equi-joins for large DataFrames with skewed join keys.

Each join returns the columns of ``rows`` in their original order, followed by the non-key columns of ``side``,
and supports inner, left, semi and anti join types.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
)

from wardline.functions.numbers import total
from wardline.functions.text import quoted
from wardline.operators.hot_keys import find_hot_keys
from wardline.operators.key_filter import build_bloom_filter
from wardline.session import BROADCAST_BYTES
from wardline.storage import observe_metrics

_ROW_OVERHEAD_BYTES = 64
_KEEPS_UNMATCHED = {"inner": False, "left": True, "left_semi": False, "left_anti": True}


def join_lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    side_bytes: int | None = None,
    few_match: bool = False,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it fits and falling back to a salted join otherwise.

    ``side`` is read twice, so it should be materialized or cheap to compute unless ``side_bytes`` is given
    (see ``total_bytes``). Set ``few_match`` when most rows are expected to be unmatched, to use ``join_screened``
    as the fallback.
    """
    if fits_broadcast(side, side_bytes):
        return join_null_safe(rows, broadcast(side), keys, how)
    return (join_screened if few_match else join_salted)(rows, side, keys, how)


def join_screened(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted join, shuffling only the rows that pass a Bloom filter of the join keys in ``side``.

    The remaining rows cannot match and skip the shuffle. The filter affects performance but never the result.
    Both inputs are read several times, so they should be materialized or cheap to compute.
    """
    # Equal values of different types have different hashes.
    key_types_match = rows.select(*keys).dtypes == side.select(*keys).dtypes
    bloom_filter = build_bloom_filter(side, keys) if key_types_match else None
    if bloom_filter is None:
        return join_salted(rows, side, keys, how)
    candidates, unmatched = bloom_filter.split(rows)
    joined = join_salted(candidates, side, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if _KEEPS_UNMATCHED[how]
        else joined
    )


def join_salted(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their ``side`` rows for every salt value.

    AQE skew join handling does not apply when an input comes directly from an aggregation, as most do here.
    The salt is derived from the input partition ID, so it can separate identical rows and is stable across task
    retries. ``sample_from`` is a cheaper DataFrame with the same key distribution as ``rows``.
    """
    hot_keys = find_hot_keys(rows if sample_from is None else sample_from, keys)
    if hot_keys is None:
        return join_shuffled(rows, side, keys, how)
    salted = rows.withColumn("_salt", spark_partition_id() % hot_keys.n_slices)
    replicated = side.withColumn(
        "_salt", explode(sequence(lit(0), hot_keys.n_slices - 1))
    )
    return join_shuffled(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_shuffled(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Force a sort-merge join, for use when ``side`` grows with the data volume.

    Without the hint, Spark decides whether to broadcast from file size, but encounters are 30 times larger in memory.
    """
    return join_null_safe(rows, side.hint("merge"), keys, how)


def join_null_safe(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe key equality, letting Spark choose the join strategy."""
    key_aliases = {key: f"_side_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(side_key)) for key, side_key in key_aliases.items()
    ]
    return rows.join(side.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(side: DataFrame, side_bytes: int | None = None) -> bool:
    """Return whether the uncompressed size of ``side`` is within the broadcast threshold."""
    if side_bytes is None:
        observed_df, observation = observe_metrics(
            side, n_bytes=total_bytes(*side.columns)
        )
        observed_df.write.format("noop").mode("append").save()
        side_bytes = observation.get["n_bytes"]
    return side_bytes <= BROADCAST_BYTES.value(side.sparkSession)


def total_bytes(*columns: str) -> Column:
    """Return an aggregate expression estimating the uncompressed size of the given columns as a join input."""
    return total(
        octet_length(struct(*map(quoted, columns)).cast("string")) + _ROW_OVERHEAD_BYTES
    )
