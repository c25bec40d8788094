"""Skew-tolerant window functions for keys too large for a single window partition.

Each hot key is split into contiguous slices, and the window function runs within each slice. Contributions from
other slices are computed as partial aggregates, one row per slice, and merged in. Non-hot keys use a single slice,
so the data is shuffled only once, as with a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, max_by, min_by, struct

from wardline.operators.hot_keys import find_hot_keys
from wardline.operators.joins import fits_broadcast, join_null_safe
from wardline.storage import materialize

_SLICE_COLUMN = "_slice"


class WindowMeasure(NamedTuple):
    """A window function that can be computed per slice and then merged."""

    value: Column
    in_window: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Define a running sum over the key's preceding rows; null if they have no non-null values."""
    return _cumulative_measure(
        value,
        F.sum,
        lambda local_sum, offset: coalesce(local_sum + offset, local_sum, offset),
    )


def max_before(value: Column) -> WindowMeasure:
    """Define a running maximum over the key's preceding rows; null if they have no non-null values."""
    return _cumulative_measure(value, F.max, greatest)


def lag(value: Column) -> WindowMeasure:
    """Define a one-row lag of ``value``, which must be non-null. The result is null on the key's first row."""
    return WindowMeasure(
        value, lambda column, window: F.lag(column).over(window), max_by, coalesce
    )


def lead(value: Column) -> WindowMeasure:
    """Define a one-row lead of ``value``, which must be non-null. The result is null on the key's last row."""
    return WindowMeasure(
        value, lambda column, window: F.lead(column).over(window), min_by, coalesce
    )


class KeyedSequence:
    """An ordering of the rows within each key. The ordering must have no ties within a key.

    ``sample_from`` is any cheap DataFrame with the same key distribution as the DataFrames to be annotated.
    """

    def __init__(
        self, sample_from: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._hot = find_hot_keys(sample_from, keys, order_by)

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add a column for each measure.

        An internal slice column may remain so that a second call can reuse the shuffle; select the columns you need.
        """
        if self._hot is None:
            return self._windowed(df, self._keys, measures)

        slice_keys = [*self._keys, _SLICE_COLUMN]
        sliced = (
            df
            if _SLICE_COLUMN in df.columns
            else df.withColumn(_SLICE_COLUMN, self._hot.slice_no)
        )
        # Check the size before broadcasting: there are few rows per shuffle partition, but values can be any length.
        cross_slice = materialize(
            self._from_other_slices(sliced, measures), "slice-totals"
        )
        cross_slice = cross_slice.hint(
            "broadcast" if fits_broadcast(cross_slice) else "merge"
        )
        joined = join_null_safe(
            self._windowed(sliced, slice_keys, measures), cross_slice, slice_keys
        )
        merged = {
            name: m.merge(col(name), col("_outside")[name])
            for name, m in measures.items()
        }
        return joined.withColumns(merged).drop("_outside")

    def _windowed(
        self,
        df: DataFrame,
        partition_by: list[str],
        measures: Mapping[str, WindowMeasure],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self._order)
        return df.withColumns(
            {name: m.in_window(m.value, window) for name, m in measures.items()}
        )

    def _from_other_slices(
        self, sliced: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = struct(*self._order)
        partial_aggs = (
            m.of_slice(m.value, sort_key).alias(name) for name, m in measures.items()
        )
        slices = (
            sliced.filter(self._hot.is_hot)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(*partial_aggs)
        )
        window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        cross_slice = struct(
            *(
                m.in_window(col(name), window).alias(name)
                for name, m in measures.items()
            )
        )
        return slices.select(*self._keys, _SLICE_COLUMN, cross_slice.alias("_outside"))


def _cumulative_measure(
    value: Column, agg_func: Callable[[Column], Column], merge: Callable[..., Column]
) -> WindowMeasure:
    def aggregate_preceding(column: Column, window: WindowSpec) -> Column:
        return agg_func(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(
        value, aggregate_preceding, lambda column, _: agg_func(column), merge
    )
