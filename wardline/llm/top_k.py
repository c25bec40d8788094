"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is scored in one task, so the
score matrix is never shuffled. Each query tracks a threshold (``floor``), a lower bound on its top-k scores. A pass
merges the per-tile histograms of scores at or above the threshold and raises it to the bin containing the kth best
score; the next pass refines that bin. Once the kth score is exact, the same procedure breaks ties by id, so even a
vector duplicated a billion times emits only k candidates.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from wardline.errors import UsageError
from wardline.llm import arrays
from wardline.llm.tasks import prepare_workers
from wardline.storage import materialize

_BIN_BITS = 11
_N_BINS = 1 << _BIN_BITS
_LONG = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 2.0**53
_SCORE_BATCH_SIZE = 1 << 20
_QUERY_KEY = ["query_id", "variant"]


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Components that overflow are
    clamped to the int64 range.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_vectors.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``; extra columns are ignored. Ties go to the smaller id, and candidates with
    the query's own id are excluded. Queries are deduplicated, candidates are not, and shorter vectors are zero-padded.
    Scores that overflow are clamped to the int64 range. The result is empty if either input is empty.
    ``block_components`` is the approximate number of vector components per block.
    """
    if k < 1:
        raise UsageError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    keyed_queries = queries.select(
        col("vec_id").alias("query_id"), xxhash64("vector").alias("variant"), "vector"
    )
    keyed_queries = materialize(keyed_queries.distinct(), "queries")
    candidates = candidates.select(
        "vec_id", "vector", monotonically_increasing_id().alias("row")
    )
    candidates = materialize(candidates, "candidates")
    n_query_blocks, query_norm, _ = _compute_vector_stats(
        keyed_queries, "query_id", block_components
    )
    n_candidate_blocks, candidate_norm, id_bits = _compute_vector_stats(
        candidates, "vec_id", block_components
    )
    score_bits = min(
        math.ceil(query_norm * candidate_norm * 1.001) + 1, _LONG.max
    ).bit_length()

    def apply_per_tile(
        thresholds: DataFrame,
        tile_fn: Callable[..., Iterator[dict]],
        *output_columns: str,
    ) -> DataFrame:
        schema = pa.schema(
            [(name, pa.int64()) for name in (*_QUERY_KEY, *output_columns)]
        )

        def compute_tile(tile_queries, tile_candidates):
            batches = tile_fn(tile_queries, tile_candidates)
            return pa.Table.from_batches(
                [pa.record_batch(batch, schema) for batch in batches], schema
            )

        left = _group_by_tile(
            thresholds,
            _assign_block(xxhash64(*_QUERY_KEY), n_query_blocks),
            _explode_block_ids(n_candidate_blocks),
        )
        right = _group_by_tile(
            candidates,
            _explode_block_ids(n_query_blocks),
            _assign_block(xxhash64("row"), n_candidate_blocks),
        )
        return left.cogroup(right).applyInArrow(
            compute_tile, ", ".join(f"{name} long" for name in schema.names)
        )

    initial_thresholds = {
        "score_floor": -(1 << score_bits),
        "tie_floor": -(1 << id_bits),
    }
    pending = keyed_queries.withColumns(
        {name: lit(value).cast("long") for name, value in initial_thresholds.items()}
    )
    converged = pending.filter(lit(False))
    for threshold_column, shift in [
        *_plan_histogram_passes("score_floor", score_bits),
        *_plan_histogram_passes("tie_floor", id_bits),
    ]:
        histograms = apply_per_tile(
            pending,
            partial(
                _compute_score_histograms, floor=threshold_column, shift=shift, k=k
            ),
            "edge",
            "n",
        )
        updated = materialize(
            _raise_thresholds(pending, histograms, threshold_column, k), "floors"
        )
        converged = converged.union(updated.filter(~col("crowded")).drop("crowded"))
        pending = updated.filter("crowded").drop("crowded")
        if pending.isEmpty():
            break

    top_candidates = apply_per_tile(
        converged.union(pending),
        partial(_select_final_candidates, k=k),
        "vec_id",
        "score",
    )
    rank = row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _compute_vector_stats(
    vectors: DataFrame, id_column: str, block_components: int
) -> tuple[int, float, int]:
    """Return the block count, the maximum norm, and the bit width of the ids (excluding the sign bit)."""
    id_magnitude = greatest(col(id_column), bitwise_not(id_column))
    max_exprs = map(F.max, (size("vector"), _squared_norm(col("vector")), id_magnitude))
    stats = vectors.agg(count("*"), *max_exprs)
    n_rows, n_dims, squared_norm, max_id = (stat or 0 for stat in stats.first())
    return (
        max(1, math.ceil(n_rows * (n_dims + 1) / block_components)),
        math.sqrt(squared_norm),
        max_id.bit_length(),
    )


def _assign_block(key_hash: Column, n_blocks: int) -> Column:
    return pmod(key_hash, lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
    tiled = df.select(
        "*", query_block.alias("query_block"), candidate_block.alias("candidate_block")
    )
    return tiled.groupBy("query_block", "candidate_block")


def _plan_histogram_passes(floor: str, bits: int) -> list[tuple[str, int]]:
    """Return (threshold column, log2 bin width) for each pass needed to narrow a signed range to a single value."""
    return [
        (floor, shift) for shift in (*range(bits + 1 - _BIN_BITS, 0, -_BIN_BITS), 0)
    ]


def _raise_thresholds(
    queries: DataFrame, histograms: DataFrame, floor: str, k: int
) -> DataFrame:
    """Raise each threshold to the bin of the kth best candidate; ``crowded`` is true if more than k still meet it."""
    descending_window = Window.partitionBy(*_QUERY_KEY).orderBy(desc("edge"))
    bin_counts = histograms.groupBy(*_QUERY_KEY, "edge").agg(F.sum("n").alias("n"))
    cumulative_counts = bin_counts.withColumn(
        "reached", F.sum("n").over(descending_window)
    )
    kth_bin = cumulative_counts.filter(
        (col("reached") >= k) & (col("reached") - col("n") < k)
    )
    updated = queries.join(kth_bin.hint("merge"), _QUERY_KEY, "left").withColumn(
        floor, coalesce("edge", floor)
    )
    return updated.select(
        *queries.columns, coalesce(col("reached") > k, lit(False)).alias("crowded")
    )


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, floor: str, shift: int, k: int
) -> Iterator[dict]:
    """Yield per-query bin counts from the threshold up, with an overflow bin for known top-k candidates."""
    for batch, query_idx, ids, scores in _score_and_filter_tile(queries, candidates):
        first_bin = batch[floor].to_numpy() >> shift
        values = (scores if floor == "score_floor" else ~ids) >> shift
        bins = np.minimum(
            (values - first_bin[query_idx]).view(np.uint64), _N_BINS
        ).view(np.int64)
        if floor == "tie_floor":
            bins[scores > batch["score_floor"].to_numpy()[query_idx]] = _N_BINS
        counts = np.bincount(
            query_idx * (_N_BINS + 1) + bins, minlength=len(batch) * (_N_BINS + 1)
        ).reshape(len(batch), -1)
        # Prune bins with at least k candidates above them in this tile alone: they cannot contain the kth best.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (n_above < k))
        edges = np.where(
            bins == _N_BINS, _LONG.max, (first_bin[query_idx] + bins) << shift
        )
        yield _keys(batch, query_idx) | {"edge": edges, "n": counts[query_idx, bins]}


def _select_final_candidates(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[dict]:
    """Yield up to k candidates per query that meet the final thresholds. Only duplicate rows can exceed that limit."""
    for batch, query_idx, ids, scores in _score_and_filter_tile(queries, candidates):
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
        yield _keys(batch, query_idx[top_idx]) | {
            "vec_id": ids[top_idx],
            "score": scores[top_idx],
        }


def _score_and_filter_tile(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
    """Score a tile in query batches, yielding (batch, query indices, ids, scores) for pairs meeting the thresholds."""
    if not len(queries) or not len(candidates):
        return
    query_matrix = _to_matrix(queries["vector"])
    candidate_matrix = _to_matrix(candidates["vector"])
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    if (
        np.linalg.norm(query_matrix, axis=1).max()
        * np.linalg.norm(candidate_matrix, axis=1).max()
        < _MAX_EXACT_DOUBLE_INT / 2
    ):
        query_matrix = query_matrix.astype(float)
        candidate_matrix = candidate_matrix.astype(float)
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(ids), _N_BINS))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids, score_floor, tie_floor = (
            batch[name].to_numpy()[:, None]
            for name in ("query_id", "score_floor", "tie_floor")
        )
        scores = _inner_products(
            query_matrix[start : start + batch_size, :n_dims],
            candidate_matrix[:, :n_dims],
        )
        meets_threshold = (
            (scores > score_floor) | ((scores == score_floor) & (~ids >= tie_floor))
        ) & (ids != query_ids)
        query_idx, candidate_idx = np.nonzero(meets_threshold)
        yield batch, query_idx, ids[candidate_idx], scores[meets_threshold]


def _inner_products(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray
) -> np.ndarray:
    """Compute pairwise scores. Doubles are assumed exact; integer scores that may overflow use arbitrary precision."""
    scores = (query_matrix @ candidate_matrix.T).astype(np.int64)
    if query_matrix.dtype == np.int64:
        may_overflow = (
            np.outer(
                np.linalg.norm(query_matrix, axis=1),
                np.linalg.norm(candidate_matrix, axis=1),
            )
            > _LONG.max / 2
        )
        for query_idx in np.flatnonzero(may_overflow.any(axis=1)):
            exact_scores = candidate_matrix[may_overflow[query_idx]].astype(
                object
            ) @ query_matrix[query_idx].astype(object)
            scores[query_idx, may_overflow[query_idx]] = np.clip(
                exact_scores, _LONG.min, _LONG.max
            )
    return scores


def _keys(queries: pa.Table, indices: np.ndarray) -> dict:
    return {name: queries[name].to_numpy()[indices] for name in _QUERY_KEY}


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = arrays.from_list_array(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
