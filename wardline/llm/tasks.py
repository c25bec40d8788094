"""Utilities for passing text to Python workers in size-bounded batches and blocks."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardline.functions.text import quoted
from wardline.llm import arrays
from wardline.llm.words import dictionary
from wardline.operators.joins import join_lookup, total_bytes
from wardline.session import IntSetting
from wardline.storage import (
    TempFolder,
    materialize,
    materialize_observed,
    get_shared_folder,
    write_file,
)

# Approximate bytes of text that a Python worker processes at once. Memory usage is roughly 50 times this value.
BLOCK_BYTES = IntSetting("spark.wardline.llm.blockBytes", 4 * 1024 * 1024)

_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_initialized_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors' Python workers and cap Arrow batches at the default block size.

    Spark's default is 64 MiB per batch, and several copies of each are held off-heap. An explicitly configured limit
    is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BLOCK_BYTES.default)
    if spark.sparkContext not in _initialized_contexts:
        _ship_library(spark)
        _initialized_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package.rglob("*.py"):
            zip_file.write(module, module.relative_to(package.parent))
    folder = TempFolder(spark, get_shared_folder(spark), "code")
    path = f"{folder.path}/{Path(folder.path).name}.zip"
    write_file(spark, path, archive.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(path)


def materialize_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately instead of at the next garbage collection."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def materialize_and_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Materialize and measure ``lookup_df``, then use a broadcast join if it fits, or salt the hot keys otherwise."""
    lookup_df, metrics = materialize_observed(
        lookup_df, f"by-{join_key}", n_bytes=total_bytes(*lookup_df.columns)
    )
    return join_lookup(df, lookup_df, [join_key], how, metrics["n_bytes"])


def iter_batch_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``limit`` bytes each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    offsets = arrays.lengths_to_offsets(sizes)
    return arrays.slices(
        offsets[:-1] * round(offsets[-1] / limit) // max(offsets[-1], 1)
    )


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    blocks_per_batch: float = 1,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in batches of about ``blocks_per_batch`` blocks."""
    prepare_workers(spark)
    limit = math.ceil(blocks_per_batch * BLOCK_BYTES.value(spark))

    @arrow_udf(return_type)
    def compute_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[batch]) for batch in iter_batch_slices(texts, limit)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return compute_in_batches(text.cast("string"))


def to_structs(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    return df.withColumns({name: struct[name] for name in field_names})


def pack_columns(df: DataFrame, *excluded: str) -> Column:
    """Pack passthrough columns into a ``carried`` struct to avoid name collisions with intermediate columns."""
    passthrough_cols = (
        col(quoted(name)).alias(name)
        for name in df.columns
        if name.lower() not in excluded
    )
    return F.struct(*passthrough_cols).alias("carried")


def unpack_columns(
    df: DataFrame, columns: list[str], results: Mapping[str, Column]
) -> DataFrame:
    """Unpack ``carried`` into ``columns``. Each result replaces the column of the same name or is appended."""
    restored = {
        name.lower(): col("carried").getField(name).alias(name) for name in columns
    }
    return df.select(
        *(
            restored | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def count_blocks(df: DataFrame, payload_col: str) -> int:
    """Return the number of blocks needed for a column's total bytes, and at least enough to use all cores."""
    spark = df.sparkSession
    n_bytes = df.agg(
        F.sum(coalesce(octet_length(payload_col), lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil((n_bytes or 0) / BLOCK_BYTES.value(spark)),
    )


class Blocks(NamedTuple):
    """Documents hash-partitioned evenly into blocks, with columns ``block``, ``doc_id``, ``payload`` and ``carried``.

    A row's block is derived from its contents and input partition, so duplicates are spread across blocks and the
    assignment is stable across task retries. Python functions receive a block's distinct (ID, payload) pairs in sorted
    order, so every pass over a block sees the same rows and can reference them by index. Passes within one query
    reuse a single shuffle.
    """

    rows: DataFrame
    n_blocks: int
    columns: list[str]

    @classmethod
    def of(cls, docs: DataFrame, payload_col: str = "text") -> "Blocks":
        prepare_workers(docs.sparkSession)
        doc_id = col("doc_id").cast("long").alias("doc_id")
        df = docs.select(
            doc_id, col(payload_col).alias("payload"), pack_columns(docs, payload_col)
        )
        n_blocks = count_blocks(df, "payload")
        block_id = pmod(
            xxhash64("doc_id", "payload", spark_partition_id()), lit(n_blocks)
        )
        return cls(df.withColumn("block", block_id), n_blocks, docs.columns)

    def apply(self, func: Callable[[int, pa.Table], pa.Table], schema) -> DataFrame:
        """Call ``func`` with each block's ID and distinct rows."""

        def apply_to_block(key, rows):
            return func(key[0].as_py(), _distinct_rows(rows)[0])

        return self.rows.groupBy("block").applyInArrow(apply_to_block, schema)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Call ``func`` with each block's ID, its distinct rows, and the messages whose ``target`` is that block."""

        def apply_to_cogroup(key, rows, block_messages):
            return func(key[0].as_py(), _distinct_rows(rows)[0], block_messages)

        return self._with(messages).applyInArrow(apply_to_cogroup, schema)

    def finish(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], dict],
        result_schema: str,
    ) -> DataFrame:
        """Return the original documents with the columns that ``func`` computes from each block's rows and messages.

        The payload column is dropped unless it is included in ``result_schema``.
        """
        passthrough = self.rows.schema["carried"]
        fields = StructType.fromDDL(result_schema)
        # Timestamps arrive tagged with the session time zone but must be returned tagged as UTC.
        passthrough_type = to_arrow_type(passthrough.dataType)

        def finalize_block(rows, block_messages):
            distinct, inverse = _distinct_rows(rows)
            results = pa.table(func(distinct, block_messages)).take(inverse)
            return results.add_column(
                0, "carried", rows["carried"].cast(passthrough_type)
            )

        result_df = self._with(messages).applyInArrow(
            finalize_block, StructType([passthrough, *fields])
        )
        columns = [
            name
            for name in self.columns
            if name in passthrough.dataType.names + fields.names
        ]
        return unpack_columns(
            result_df, columns, {name: col(name) for name in fields.names}
        )

    def _with(self, messages: DataFrame):
        return self.rows.groupBy("block").cogroup(messages.groupBy("target"))


def _distinct_rows(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a block's sorted distinct (ID, payload) pairs and the inverse indices mapping each row to its pair."""
    pairs = rows.select(["doc_id", "payload"]).combine_chunks()
    order = pc.sort_indices(
        pairs, [(name, "ascending") for name in pairs.column_names]
    ).to_numpy()
    is_first = arrays.changes(
        *(dictionary(column.chunk(0))[1][order] for column in pairs.columns)
    )
    return (
        pairs.take(order[is_first]),
        (np.cumsum(is_first) - 1)[arrays.stable_argsort(order)],
    )
