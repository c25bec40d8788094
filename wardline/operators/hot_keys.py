"""Detection of hot keys (keys with too many rows for one task) and the range boundaries at which to split them.

Sampling only determines how rows are distributed across tasks. Every row is still processed,
so an unrepresentative sample affects performance but never correctness.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardline.functions.text import literal_array
from wardline.session import MIN_SLICE_ROWS, shuffle_partitions

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class HotKeys:
    """Expressions for splitting hot keys across tasks. Their size scales with the cluster, not the data volume."""

    key_hash: Column
    position: Column
    cuts: Column
    cuts_per_key: dict[int, int]

    @property
    def is_hot(self) -> Column:
        return self.key_hash.isin(*self.cuts_per_key)

    @property
    def n_slices(self) -> Column:
        """The number of slices to split the row's key into; 1 for a non-hot key."""
        hashes = literal_array(self.cuts_per_key)
        counts = literal_array(self.cuts_per_key.values())
        return (
            when(self.is_hot, map_from_arrays(hashes, counts)[self.key_hash])
            .otherwise(1)
            .cast("int")
        )

    @property
    def slice_no(self) -> Column:
        """The row's slice index, found by binary search; non-decreasing in the key's order and 0 for a non-hot key."""
        n_boundaries = sum(self.cuts_per_key.values())
        strides = lit(
            [1 << power for power in reversed(range(n_boundaries.bit_length()))]
        )

        def search_step(index: Column, stride: Column) -> Column:
            boundary_reached = (
                try_element_at(self.cuts, index + stride) <= self.position
            )
            return when(boundary_reached, index + stride).otherwise(index)

        return when(self.is_hot, aggregate(strides, lit(0), search_step)).otherwise(0)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> HotKeys | None:
    """Detect hot keys by sampling, or return None if there are none. Reads only the key and ordering columns.

    The sample is sized from the number of shuffle partitions, then sorted and split into equal slices.
    A key that spans two or more slice boundaries fills at least one slice and is considered hot.
    """
    spark = df.sparkSession
    n_rows = df.count()
    n_slices = min(
        shuffle_partitions(spark) * _SLICES_PER_PARTITION,
        n_rows // MIN_SLICE_ROWS.value(spark),
    )
    if n_slices < 2:
        return None

    key_hash = xxhash64(*keys)
    sort_key = struct(
        key_hash.alias("key"),
        *(column.alias(f"order_{i}") for i, column in enumerate(order_by)),
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
    sample = df.select(sort_key.alias("position")).sample(
        n_slices * samples_per_slice / n_rows, seed=1
    )
    boundaries = (
        sample.agg(sort_array(collect_list("position")).alias("positions"))
        .select(posexplode("positions"))
        .filter(col("pos") % samples_per_slice == samples_per_slice // 2)
        .select("col.key", to_json("col", _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"))
        .collect()
    )
    boundaries_per_key = {
        key: n
        for key, n in Counter(row.key for row in boundaries).most_common()
        if n > 1
    }
    if not boundaries_per_key:
        return None
    boundaries_json = (
        "["
        + ",".join(row.json for row in boundaries if row.key in boundaries_per_key)
        + "]"
    )
    boundaries_type = ArrayType(sample.schema["position"].dataType)
    return HotKeys(
        key_hash,
        sort_key,
        from_json(
            lit(boundaries_json), boundaries_type, _MICROSECOND_TIMESTAMP_OPTIONS
        ),
        boundaries_per_key,
    )
