"""Exact similarity links within candidate groups of texts, computed without materializing a row per pair.

Each group is split into slices of bounded size, and a task that compares two slices returns only link counts and a
spanning forest. In a large group, the texts within half the maximum distance of the group's consensus form its *core*.
Jaccard distance is a metric, so all core texts are linked and their links can be counted without comparing them. The
cost is therefore linear for near-duplicates of one page, and grows with group size times the number of non-core texts.

When only cluster assignments are needed, the core only has to be connected, so it can include less similar texts too.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    when,
    xxhash64,
)

from wardline.llm import arrays
from wardline.llm.chosen_path import union_components
from wardline.llm.shingles import ShingleSets
from wardline.llm.words import dictionary
from wardline.operators.joins import join_lookup, total_bytes
from wardline.storage import materialize, materialize_observed

_TEXTS_PER_SLICE = 1024
# Finding a core takes about as many passes over a group's texts as comparing this many slices does.
_MIN_SLICES_FOR_CORE = 4
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupLinks:
    threshold: float
    shingle_words: int
    slice_bytes: int

    def find(self, members: DataFrame) -> DataFrame:
        """Return rows with a text's ``rank``, a partial ``n_links`` count, and the rank of a connected ``root``.

        ``members`` is a materialized table of distinct texts, with ``group``, ``node``, ``rank``, ``copies``,
        ``n_bytes`` and ``text``. A link to a text counts once for each of its copies.
        """
        sliced, max_slices, n_tasks = self._slice(
            members.withColumn("in_core", lit(False))
        )
        if max_slices > _MIN_SLICES_FOR_CORE:
            sliced, _, n_tasks = self._slice(self._mark_cores(sliced))

        # Non-core slices are numbered first and paired with every slice. Core slices are paired only with those.
        slice_id = col("slice")
        other_id = col("other")
        n_slices = col("n_slices")
        n_pairs = when(col("in_core"), col("n_outer_slices")).otherwise(n_slices)
        paired = sliced.filter(n_pairs > 0).withColumn(
            "other", explode(sequence(lit(0), n_pairs - 1))
        )
        tile_cols = {
            "pair": least(slice_id, other_id) * n_slices + greatest(slice_id, other_id),
            "side": sign(slice_id - other_id),
        }
        tiled = paired.withColumns(tile_cols).select(
            "group", *tile_cols, "node", "rank", "copies", "text"
        )
        tasks = tiled.withColumn(
            "task", pmod(xxhash64("group", "pair"), lit(n_tasks))
        ).groupBy("task")
        core_links = sliced.filter("in_core").selectExpr(
            "rank", "core_root AS root", "core_copies - copies AS n_links"
        )
        tile_links = tasks.applyInArrow(
            lambda rows: self._compare_tiles(rows), core_links.schema
        )
        return tile_links.union(core_links).filter(col("n_links") > 0)

    def _slice(self, members: DataFrame) -> tuple[DataFrame, int, int]:
        """Add each text's ``slice`` and group statistics. Also return the maximum slice count and the task count."""
        in_core = col("in_core")
        n_outer = col("n_outer_slices")
        n_slices = col("n_slices")

        def size_in_slices(condition: Column) -> Column:
            n_bytes = greatest("n_bytes", lit(self.slice_bytes // _TEXTS_PER_SLICE))
            return F.sum(when(condition, n_bytes).otherwise(0)) / self.slice_bytes

        group_stats = members.groupBy("group").agg(
            ceil(size_in_slices(~in_core)).alias("n_outer_slices"),
            (ceil(size_in_slices(~in_core)) + ceil(size_in_slices(in_core))).alias(
                "n_slices"
            ),
            (size_in_slices(lit(True)) * ceil(size_in_slices(~in_core))).alias(
                "blocks"
            ),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
            F.min(when(in_core, col("rank"))).alias("core_root"),
        )
        metrics = {
            "n_bytes": total_bytes(*group_stats.columns),
            "most": F.max(n_slices),
            "blocks": F.sum("blocks"),
        }
        group_stats, observed = materialize_observed(group_stats, "slices", **metrics)
        node_hash = xxhash64("node")
        slice_id = when(
            in_core, n_outer + pmod(node_hash, n_slices - n_outer)
        ).otherwise(pmod(node_hash, n_outer))
        sliced = join_lookup(
            members, group_stats, ["group"], "inner", observed["n_bytes"]
        ).withColumn("slice", slice_id)
        n_tasks = max(
            members.sparkSession.sparkContext.defaultParallelism,
            round(observed["blocks"] or 0),
        )
        return sliced, observed["most"] or 0, n_tasks

    def _mark_cores(self, sliced: DataFrame) -> DataFrame:
        """Return the members with ``in_core`` set. Any centre is valid, so it is computed from the first slice only."""
        is_large = col("n_slices") > _MIN_SLICES_FOR_CORE
        small_groups = sliced.filter(~is_large).select(
            "group", "node", "rank", "copies", "n_bytes", "text", "in_core"
        )
        columns = small_groups.columns

        def compute_centre(rows):
            centre = self._centre_of(rows["text"].cast(pa.binary()).combine_chunks())
            return rows.select(["group", "n_slices"])[: len(centre)].append_column(
                "centre", centre
            )

        def flag_core_members(rows, centre):
            in_core = self._in_core(rows["text"].cast(pa.binary()), centre["centre"])
            return rows.select(columns[:-1]).append_column("in_core", [in_core])

        first_slices = sliced.filter(is_large & (col("slice") == 0)).select(
            "group", "n_slices", "text"
        )
        centre_schema = "group binary, n_slices long, centre binary"
        centres = first_slices.groupBy("group").applyInArrow(
            compute_centre, centre_schema
        )
        centres = centres.withColumn(
            "slice", explode(sequence(lit(0), col("n_slices") - 1))
        )
        large_groups = (
            sliced.filter(is_large).select(*columns, "slice").groupBy("group", "slice")
        )
        flagged = large_groups.cogroup(centres.groupBy("group", "slice")).applyInArrow(
            flag_core_members, small_groups.schema
        )
        return small_groups.union(materialize(flagged, "cores"))

    def _centre_of(self, texts: pa.Array) -> pa.Array:
        """Return the shingles that occur in most of the texts, packed into a single binary value."""
        return pa.array(
            [ShingleSets.of(texts, self.shingle_words).consensus().tobytes()]
        )

    def _in_core(self, texts: pa.ChunkedArray, centre: pa.ChunkedArray) -> np.ndarray:
        consensus = arrays.from_binary_array(centre, np.uint64)[0]
        min_similarity = (1 + self.threshold) / 2 + _ROUNDING_TOLERANCE
        return (
            ShingleSets.of(texts, self.shingle_words).similarities_to(consensus)
            >= min_similarity
        )

    def _compare_tiles(self, rows: pa.Table) -> pa.Table:
        """Compute link counts and roots within each tile (pair of slices).

        A root is the smallest connected rank in the tile, so a single-slice group is fully resolved here.
        """
        rows = rows.sort_by(
            [(name, "ascending") for name in ("group", "pair", "rank")]
        ).combine_chunks()
        sides = rows["side"].to_numpy()
        copies = rows["copies"].to_numpy()
        labels = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        for tile in arrays.slices(
            dictionary(rows["group"].chunk(0))[1], rows["pair"].to_numpy()
        ):
            left = np.flatnonzero(sides[tile] <= 0)
            right = np.flatnonzero(sides[tile] >= 0)
            shingle_sets = ShingleSets.of(rows["text"][tile], self.shingle_words)
            adjacency = (shingle_sets.similarities(left, right) >= self.threshold) & (
                left[:, None] != right
            )
            n_links[tile][left], n_links[tile][right] = (
                adjacency @ copies[tile][right],
                copies[tile][left] @ adjacency,
            )
            src, dst = np.nonzero(adjacency)
            labels[tile] = tile.start + union_components(
                np.arange(len(shingle_sets.sizes)), left[src], right[dst]
            )
        return pa.table(
            {
                "rank": rows["rank"],
                "root": rows["rank"].take(labels),
                "n_links": n_links,
            }
        )


class SpanningLinks(GroupLinks):
    """Finds a subset of links with the same connected components. ``n_links`` only indicates that a text is linked.

    A large group's core is the largest connected component of its first slice, plus every text linked to it.
    Links between core texts cannot change the components, so those comparisons are skipped.
    """

    def _centre_of(self, texts: pa.Array) -> pa.Array:
        """Return the largest connected component. The texts are sorted first to keep task retries deterministic."""
        texts, indices = texts.sort(), np.arange(len(texts))
        adjacency = (
            ShingleSets.of(texts, self.shingle_words).similarities(indices, indices)
            >= self.threshold
        )
        labels = union_components(indices, *np.nonzero(adjacency))
        return texts.filter(labels == np.bincount(labels).argmax())

    def _in_core(self, texts: pa.ChunkedArray, centre: pa.ChunkedArray) -> np.ndarray:
        shingle_sets = ShingleSets.of(
            pa.chunked_array(texts.chunks + centre.cast(texts.type).chunks),
            self.shingle_words,
        )
        text_indices, centre_indices = np.split(
            np.arange(len(shingle_sets.sizes)), [len(texts)]
        )
        return (
            shingle_sets.similarities(text_indices, centre_indices) >= self.threshold
        ).any(axis=1)
