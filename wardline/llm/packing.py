"""Pack documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm keeps the remaining
capacities of open sequences diverse, so a later chunk is likely to fill one of them exactly.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardline.errors import UsageError
from wardline.llm import arrays
from wardline.llm.tasks import (
    pack_columns,
    materialize_and_join,
    map_texts,
    prepare_workers,
    unpack_columns,
)
from wardline.llm.token_ids import TextEncoder
from wardline.llm.words import TokenIdCache
from wardline.operators.joins import join_shuffled
from wardline.storage import materialize_observed

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCE_BITS = 32
_INFINITE_COST = 1 << 30
_MAX_DUPLICATE_GROUP_FRACTION = 0.1


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the document), ``length``
    and ``token_ids`` (little-endian uint32). Other input columns are dropped. A null or empty text yields only
    ``eos_id``. Every row is treated as a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise UsageError("A sequence must hold at least one token")
    cache = TokenIdCache()

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = arrays.from_list_array(encoder.encode(texts, cache))
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        n_chunks = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], n_chunks) + capacity * arrays.concat_ranges(
            0, n_chunks
        )
        chunks = arrays.to_binary_array(
            ids.astype(_TOKEN_ID_DTYPE, copy=False), np.append(starts, len(ids))
        )
        return arrays.to_list_array(chunks, arrays.lengths_to_offsets(n_chunks))

    chunks = map_texts(docs.sparkSession, col("text"), chunk_batch, "array<binary>")
    return docs.select("doc_id", posexplode(chunks).alias("piece", "token_ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("token_ids") / _TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("length"),
        "token_ids",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_group: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks``, which must have ``doc_id``, ``piece`` and ``length``.

    Chunks are hash-partitioned into groups of about ``pieces_per_group``, each a representative sample of the lengths.
    Each group is packed in one task, longest chunk first with ties broken by ``doc_id`` and ``piece``, so the result
    does not depend on the input partitioning. Only lengths and keys are sent to that task; other columns are joined
    back. Every row is assigned to a sequence, and empty input yields no sequences. Duplicates of a row that would fill
    more than 10% of a group are distributed by their materialized row id instead.
    """
    prepare_workers(chunks.sparkSession)
    digest = xxhash64(pack_columns(chunks).cast("string"))
    row_id = monotonically_increasing_id()
    df = chunks.select(
        "length",
        "doc_id",
        "piece",
        digest.alias("content"),
        row_id.alias("row"),
        pack_columns(chunks),
    )
    n_invalid = count("*") - count_if(col("length").between(1, capacity))
    materialized_df, metrics = materialize_observed(
        df, "pieces", n_pieces=count("*"), n_misfits=n_invalid
    )
    if metrics["n_misfits"]:
        raise UsageError(f"Every piece must be 1 to {capacity} tokens long")

    def pack_group(key, group):
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "piece", "content", "row")
        ]
        group = group.sort_by([("length", "descending"), *tiebreakers])
        sequence_ids, offsets = place_by_sum_of_squares(
            group["length"].to_numpy(), capacity
        )
        sequence_ids += key[0].as_py() << _SEQUENCE_BITS
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_groups = max(1, math.ceil(metrics["n_pieces"] / pieces_per_group))
    max_duplicates = math.ceil(_MAX_DUPLICATE_GROUP_FRACTION * pieces_per_group)
    groups = _assign_groups(
        materialized_df.drop("carried"), n_groups, max_duplicates
    ).groupBy("group")
    assignments_df = groups.applyInArrow(
        pack_group, "row long, sequence_id long, offset long"
    )
    packed_df = join_shuffled(
        materialized_df.select("row", "carried"), assignments_df, ["row"], "inner"
    )
    return unpack_columns(
        packed_df,
        chunks.columns,
        {name: col(name) for name in ("sequence_id", "offset")},
    )


def _assign_groups(df: DataFrame, n_groups: int, max_duplicates: int) -> DataFrame:
    """Add ``group`` to materialized rows, using the ``content`` hash or, for skewed keys, a hash of the row id."""
    if n_groups == 1:
        return df.withColumn("group", lit(0))
    hot_keys = df.groupBy("content").count().filter(col("count") > max_duplicates)
    key = when(col("count").isNull(), col("content")).otherwise(xxhash64("row"))
    return (
        materialize_and_join(df, hot_keys, "content", "left")
        .withColumn("group", pmod(key, lit(n_groups)))
        .drop("count")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def place_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return the sequence id and offset of each.

    Let ``n[g]`` be the number of open sequences with a gap of ``g`` free tokens. Each chunk is placed to minimize the
    sum of ``n[g] ** 2``, excluding full and unused sequences. Ties go to the smallest gap, so an open sequence is
    preferred to a new one.
    """
    sequences_by_gap = defaultdict(list)
    # Change in the sum of squares when a sequence is removed from, or added to, each gap's bucket.
    remove_cost = np.full(capacity + 1, _INFINITE_COST, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        n = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = 1 - 2 * n if n else _INFINITE_COST, 2 * n + 1

    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for row, length in enumerate(lengths.tolist()):
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids[row], offsets[row] = sequence_id, capacity - gap
    return sequence_ids, offsets
