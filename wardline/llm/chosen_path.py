"""Find candidate groups of similar sets with the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is first embedded as a
MinHash signature, whose entries are its tokens. A bucket samples ``1 / threshold`` token positions on average and is
partitioned by the token at each one. A similar pair therefore shares one bucket on average at every depth, while
dissimilar pairs are quickly separated. Small buckets are compared by brute force, and large ones are split recursively.

Comparisons use signatures with a loose cutoff that favours recall. They emit a spanning forest, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from wardline.llm import arrays
from wardline.llm.tasks import materialize_and_join
from wardline.llm.words import dictionary
from wardline.operators.joins import join_lookup, join_shuffled, total_bytes
from wardline.storage import materialize, materialize_observed

_SIGNATURE_LENGTH = 128
_SIGNATURE_DTYPE = np.dtype("<u2")
_HASH_MULTIPLIERS = arrays.mix64(np.arange(_SIGNATURE_LENGTH)).astype(np.uint32) | 1
# A pair at the threshold has a 1 in 20,000 chance of falling this many standard deviations below its mean match count.
_MARGIN_STDDEVS = 4

_LEVELS_PER_PASS = 3
_EXPECTED_PASSES = 3
_SETS_PER_BATCH = 4096
_MEMBERS_PER_TASK = 20_000
_BRANCH_SCHEMA = "path long, depth int, node binary"


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the MinHash signature of each set of 64-bit hashes, as bytes. Empty sets yield null."""
    hashes = hashes.astype(np.uint32)
    signatures = np.empty((len(offsets) - 1, _SIGNATURE_LENGTH), _SIGNATURE_DTYPE)
    for position, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[:, position] = arrays.reduce_segments(
            np.minimum, hashes * multiplier, offsets
        )
    packed = arrays.to_binary_array(
        signatures.ravel(), np.arange(len(offsets)) * _SIGNATURE_LENGTH
    )
    return pc.if_else(np.diff(offsets) == 0, None, packed)


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components joined by the given edges. Input and output labels are each component's smallest node."""
    while len(cross_edges := np.flatnonzero(labels[src] != labels[dst])):
        src = labels[src[cross_edges]]
        dst = labels[dst[cross_edges]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


@dataclass(frozen=True)
class ChosenPath:
    threshold: float
    recall: float
    bucket_size: int

    def candidate_links(self, signatures_df: DataFrame) -> DataFrame:
        """Return candidate edges that connect each pair of similar sets with the configured recall.

        The input is a materialized DataFrame of ``node`` and ``signature``. The deeper the recursion, the more likely
        a run is to separate a pair, so runs are added until there are enough for the maximum depth reached.
        """
        n_runs = self.runs_needed(_EXPECTED_PASSES * _LEVELS_PER_PASS)
        edge_dfs = []
        branch_dfs = [self._start_runs(signatures_df, range(n_runs))]
        while branch_dfs:
            members_df, metrics = self._gather_buckets(
                reduce(DataFrame.union, branch_dfs), signatures_df
            )
            edge_dfs.append(
                self._compare_in_buckets(
                    members_df.filter(~col("is_large")), metrics["n_members"]
                )
            )
            branch_dfs = []
            if metrics["deepest_large"]:
                scored_df = materialize(
                    _compare_with_pivots(members_df.filter("is_large")), "pivots"
                )
                # Sets close to the pivot are removed from the recursion, as a dense bucket would never split. By the
                # triangle inequality, sets similar to them are also near the pivot, so a looser cutoff links those too.
                pivot_cutoff = (
                    self._agreement_needed - (1 - self.threshold) * _SIGNATURE_LENGTH
                )
                edge_dfs.append(
                    scored_df.filter(col("agreement") >= pivot_cutoff).select(
                        "node", "pivot"
                    )
                )
                branch_dfs.append(
                    self._split(
                        scored_df.filter(col("agreement") < self._agreement_needed)
                    )
                )
                if (
                    required_runs := self.runs_needed(
                        metrics["deepest_large"] + _LEVELS_PER_PASS
                    )
                ) > n_runs:
                    branch_dfs.append(
                        self._start_runs(signatures_df, range(n_runs, required_runs))
                    )
                    n_runs = required_runs
        return reduce(DataFrame.union, edge_dfs)

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed for a pair at the threshold to share a bucket at ``depth`` with the target recall."""
        extra_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(depth):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_branches * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        return (
            max(1, math.ceil(math.log(1 - self.recall, miss_prob))) if miss_prob else 1
        )

    @property
    def _agreement_needed(self) -> float:
        stddev = math.sqrt(_SIGNATURE_LENGTH * self.threshold * (1 - self.threshold))
        return _SIGNATURE_LENGTH * self.threshold - _MARGIN_STDDEVS * stddev

    def _start_runs(self, signatures_df: DataFrame, runs: range) -> DataFrame:
        return self._split(
            signatures_df.withColumns(
                {"path": lit(runs.start).cast("long"), "depth": lit(0)}
            ),
            len(runs),
        )

    def _split(self, members_df: DataFrame, n_runs: int = 1) -> DataFrame:
        """Assign each member to buckets ``_LEVELS_PER_PASS`` levels below its path and the next ``n_runs - 1``."""
        extra_prob, min_branches = math.modf(1 / self.threshold)

        def expand_paths(batch: pa.RecordBatch) -> pa.RecordBatch:
            signatures = _unpack_signatures(batch["signature"])
            rows = np.repeat(np.arange(len(batch)), n_runs)
            paths = (batch["path"].to_numpy()[:, None] + np.arange(n_runs)).ravel()
            for _ in range(_LEVELS_PER_PASS):
                seeds = arrays.mix64(paths)
                n_branches = int(min_branches) + (seeds < extra_prob * 2.0**64)
                branch_hashes = arrays.mix64(
                    arrays.concat_ranges(seeds.view(np.int64), n_branches)
                )
                rows = np.repeat(rows, n_branches)
                paths = (
                    branch_hashes
                    ^ signatures[
                        rows, arrays.shard_of(branch_hashes, _SIGNATURE_LENGTH)
                    ]
                )
            depths = batch["depth"].to_numpy()[rows] + _LEVELS_PER_PASS
            return pa.record_batch(
                {
                    "path": paths.view(np.int64),
                    "depth": depths,
                    "node": batch["node"].take(rows),
                }
            )

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _SETS_PER_BATCH):
                    yield expand_paths(batch.slice(start, _SETS_PER_BATCH))

        return members_df.select("path", "depth", "node", "signature").mapInArrow(
            expand_batches, _BRANCH_SCHEMA
        )

    def _gather_buckets(
        self, branches_df: DataFrame, signatures_df: DataFrame
    ) -> tuple[DataFrame, dict]:
        """Return the members of non-singleton buckets joined to their signatures, along with bucket metrics.

        Most sets are in singleton buckets, so those are filtered out before signatures are attached.
        """
        branches_df = materialize(branches_df, "branches")
        sizes_df = branches_df.groupBy("path", "depth").count().filter(col("count") > 1)
        buckets_df, metrics = materialize_observed(
            sizes_df.withColumn("is_large", col("count") > self.bucket_size),
            "buckets",
            n_bytes=total_bytes("path", "is_large"),
            n_members=F.sum("count"),
            deepest_large=F.max(when(col("is_large"), col("depth"))),
        )
        members_df = join_lookup(
            branches_df,
            buckets_df.select("path", "is_large"),
            ["path"],
            "inner",
            metrics["n_bytes"],
        )
        joined_df = join_shuffled(
            members_df, signatures_df.select("node", "signature"), ["node"], "inner"
        )
        return (
            materialize(joined_df, "bucket-members")
            if metrics["deepest_large"]
            else joined_df
        ), metrics

    def _compare_in_buckets(
        self, members_df: DataFrame, n_members: int | None
    ) -> DataFrame:
        min_matches = self._agreement_needed

        def link_similar_nodes(table):
            table = table.sort_by([("path", "ascending"), ("node", "ascending")])
            paths = table["path"].to_numpy()
            signatures = _unpack_signatures(table["signature"])
            nodes, node_ids = dictionary(table["node"].combine_chunks())
            labels = np.arange(len(nodes))
            rows = np.arange(len(paths))
            bucket_ends = np.searchsorted(paths, paths, "right")
            for offset in range(1, int((bucket_ends - rows).max())):
                rows = rows[rows + offset < bucket_ends[rows]]
                unlinked = rows[
                    labels[node_ids[rows]] != labels[node_ids[rows + offset]]
                ]
                matched = unlinked[
                    _count_matching_tokens(
                        signatures[unlinked], signatures[unlinked + offset]
                    )
                    >= min_matches
                ]
                labels = union_components(
                    labels, node_ids[matched], node_ids[matched + offset]
                )
            return pa.table({"node": nodes, "other": nodes.take(labels)}).filter(
                labels != np.arange(len(nodes))
            )

        n_tasks = max(
            members_df.sparkSession.sparkContext.defaultParallelism,
            (n_members or 0) // _MEMBERS_PER_TASK,
        )
        sharded_df = members_df.select(
            "path",
            "node",
            "signature",
            pmod(xxhash64("path"), lit(n_tasks)).alias("task"),
        )
        return sharded_df.groupBy("task").applyInArrow(
            link_similar_nodes, "node binary, other binary"
        )


def _compare_with_pivots(members_df: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` (a member chosen by hash) and each member's ``agreement`` (matching token count)."""

    @arrow_udf("int")
    def count_matches(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _count_matching_tokens(_unpack_signatures(left), _unpack_signatures(right)),
            pa.int32(),
        )

    pivot_agg = min_by(struct("node", "signature"), xxhash64("node", "path")).alias(
        "chosen"
    )
    pivot_cols = {
        "pivot": col("chosen.node"),
        "agreement": count_matches("signature", "chosen.signature"),
    }
    return (
        materialize_and_join(
            members_df, members_df.groupBy("path").agg(pivot_agg), "path"
        )
        .withColumns(pivot_cols)
        .drop("chosen")
    )


def _unpack_signatures(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.from_binary_array(packed, _SIGNATURE_DTYPE)[0].reshape(
        -1, _SIGNATURE_LENGTH
    )


def _count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).view(np.uint8).sum(axis=1, dtype=np.uint8)
