"""Exact substring deduplication across documents, using a compressed FM-index per shard.

Querying every shard with every document would be quadratic, so windows are partitioned by content instead. A window's
*anchor* is its minimizer: the smallest hash among its shorter word n-grams. Identical windows have the same anchor
and are routed to the same shard, and a window whose anchor occurs only once cannot have a duplicate. Anchors that are
adjacent in a document are co-located, so a duplicated passage can be shuffled as one record. Hashes are used only for
routing; duplicates are confirmed by comparing the words themselves.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardline.errors import UsageError
from wardline.llm import arrays, parcels
from wardline.llm.fm_index import FmIndex
from wardline.llm.tasks import Blocks, to_structs
from wardline.llm.words import Words, dictionary

_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("stretch", "<u4"), ("count", "<u4")])
_ROUTE_DTYPE = np.dtype("<i4")
_UNIQUE, _HOT = -1, -2
_MAX_SPAN_WORDS = 128

# A word is identified by its block ID (``target``, where matches are sent back) and its index within that block.
_PASSAGES_SCHEMA = (
    "shard long, target long, start long, end long, doc_id long, passage binary"
)
_INTERVALS_SCHEMA = "target long, start long, end long"
_RESULTS_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, hot_count: int = 2048
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Adds ``n_words`` (before removal), ``n_removed``, and ``removed``, the half-open intervals of removed word
    indices. Words are split on ASCII whitespace and compared without normalization, always against the original
    input. Whitespace in the remaining text is preserved.

    Null texts stay null and have zero words. Documents with a null ID are unchanged and excluded from matching.
    Repeats within a text or between rows with the same ID are not treated as duplicates. To mitigate skew, windows
    whose anchor occurs more than ``hot_count`` times are distributed individually across all shards, which does not
    affect the result. Texts are searched in full regardless of length. Other columns are preserved unless an output
    column has the same name. Empty input produces empty output.
    """
    if window < 1:
        raise UsageError("A window needs at least one word")
    blocks = Blocks.of(docs.withColumn("text", col("text").cast("string")))
    steps = _DedupSteps(
        window,
        hot_count,
        blocks.n_blocks,
        parcels.count_sender_groups(docs.sparkSession, blocks.n_blocks),
    )
    router = steps.post
    anchors = blocks.apply(steps.announce_anchors, parcels.MESSAGE_SCHEMA)
    routes = router.deliver(anchors).applyInArrow(
        lambda key, rows: steps.route(key[0].as_py(), rows), parcels.MESSAGE_SCHEMA
    )
    passages = blocks.receive(
        router.bring_back(anchors, routes, _ROUTE_DTYPE),
        steps.cut_passages,
        _PASSAGES_SCHEMA,
    )
    if steps.n_teams:
        passages = _deduplicate_within_groups(passages, steps.n_teams)
    repeats = passages.groupBy("shard").applyInArrow(
        lambda rows: steps.search_shard(rows), _INTERVALS_SCHEMA
    )
    return blocks.finish(repeats, _remove_repeated_spans, _RESULTS_SCHEMA)


class _Windows(NamedTuple):
    """A block's sliding windows: the start word index of each, and its index into the block's distinct anchors."""

    words: Words
    starts: np.ndarray
    anchor_places: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class _DedupSteps:
    window: int
    hot_count: int
    n_shards: int
    n_teams: int

    @property
    def post(self) -> parcels.ShardRouter:
        return parcels.ShardRouter(
            _ANCHOR_DTYPE,
            partial(arrays.shard_of, n_shards=self.n_shards),
            self.n_teams,
        )

    def announce_anchors(self, block_id: int, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a block, with its count and the ID of the span where it first occurs."""
        anchors = self._windows(rows).anchors
        # Offset span IDs by a hash of the block ID so that each block starts from a different base.
        anchors["stretch"] += arrays.mix64(np.array([block_id])).astype(np.uint32)
        return self.post.send(block_id, anchors)

    def route(self, target: int, messages: pa.Table) -> pa.Table:
        """Reply with each anchor's shard, derived from the first span that reported it, or flag it as unique or hot."""
        anchors, senders = self.post.receive(messages)
        codes, _ = pd.factorize(anchors["anchor"])
        first_indices = arrays.first_occurrence_indices(codes)
        counts = np.bincount(codes, anchors["count"])
        shards = arrays.shard_of(
            arrays.mix64(anchors["stretch"][first_indices]), self.n_shards
        )
        routes = np.select(
            [counts == 1, counts > self.hot_count], [_UNIQUE, _HOT], shards
        )
        return parcels.send(target, senders, routes.astype(_ROUTE_DTYPE)[codes])

    def cut_passages(
        self, block_id: int, rows: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Merge consecutive windows routed to the same shard into passages.

        Among identical hot windows in a block, only those with the smallest document ID need to be searched. The
        rest are known duplicates and are emitted as intervals with a null passage.
        """
        words, window_starts, anchor_indices, anchors = self._windows(rows)
        routes = self.post.answers(messages, anchors["anchor"], _ROUTE_DTYPE)
        shards = np.full(len(words), _UNIQUE)
        shards[window_starts] = routes[anchor_indices]
        doc_ids = rows["doc_id"].fill_null(0).to_numpy()[words.text_numbers]
        is_duplicate = np.zeros(len(words), bool)
        if len(hot_starts := np.flatnonzero(shards == _HOT)):
            hashes = words.gram_hashes(self.window)[hot_starts]
            is_duplicate[hot_starts] = self._repeats_in_block(
                words, hot_starts, hashes, doc_ids[hot_starts]
            )
            shards[hot_starts] = np.where(
                is_duplicate[hot_starts],
                block_id,
                arrays.shard_of(hashes, self.n_shards),
            )

        starts, ends = _split_intervals(
            *arrays.mask_to_intervals(
                shards != _UNIQUE, shards, is_duplicate, words.text_numbers
            )
        )
        ends = ends + self.window - 1
        return pa.table(
            {
                "shard": shards[starts],
                "target": np.full(len(starts), block_id),
                "start": starts,
                "end": ends,
                "doc_id": doc_ids[starts],
                "passage": pc.if_else(
                    is_duplicate[starts], None, words.passages(starts, ends)
                ),
            }
        )

    def search_shard(self, passages: pa.Table) -> pa.Table:
        """Index a shard's distinct passages, query each passage, and return matches of at least ``window`` words."""
        known_duplicates = passages.filter(passages["passage"].is_null()).select(
            ["target", "start", "end"]
        )
        candidates = passages.drop_null()
        if not len(candidates):
            return known_duplicates
        texts = candidates["passage"].combine_chunks()
        words = Words(texts)
        symbols = words.distinct()[1]
        passage_codes = dictionary(texts)[1]
        doc_ranks = np.unique_inverse(candidates["doc_id"].to_numpy()).inverse_indices
        order = arrays.stable_argsort(passage_codes, doc_ranks)
        distinct_indices = order[arrays.changes(passage_codes[order])]
        lengths = np.diff(words.bounds)[distinct_indices]
        indexed_symbols = symbols[
            arrays.concat_ranges(words.bounds[distinct_indices], lengths)
        ]
        index = FmIndex(
            indexed_symbols,
            arrays.lengths_to_offsets(lengths),
            doc_ranks[distinct_indices],
            self.window,
        )

        match_lengths = index.matching_statistics(symbols, words.bounds, doc_ranks)
        starts, ends = arrays.mask_to_intervals(
            match_lengths >= self.window, words.text_numbers
        )
        passage_indices = words.text_numbers[starts]
        shift = (
            candidates["start"].to_numpy()[passage_indices]
            - words.bounds[passage_indices]
        )
        match_columns = [
            candidates["target"].take(passage_indices),
            starts + shift,
            ends + shift + self.window - 1,
        ]
        return pa.concat_tables(
            [known_duplicates, pa.table(match_columns, schema=known_duplicates.schema)]
        )

    def _windows(self, rows: pa.Table) -> _Windows:
        words = Words(rows["payload"])
        ngram_size = max(1, self.window * 2 // 3)
        hashes = words.gram_hashes(ngram_size)
        minimizers = hashes.copy()
        for offset in range(1, self.window - ngram_size + 1):
            np.minimum(minimizers[:-offset], hashes[offset:], out=minimizers[:-offset])
        has_id = np.repeat(rows["doc_id"].is_valid().to_numpy(), np.diff(words.bounds))
        starts = np.flatnonzero((words.remaining >= self.window) & has_id)

        run_offsets = arrays.find_run_offsets(
            minimizers[starts], words.text_numbers[starts]
        )
        codes, distinct_hashes = pd.factorize(minimizers[starts[run_offsets[:-1]]])
        anchors = np.empty(len(distinct_hashes), _ANCHOR_DTYPE)
        anchors["anchor"], anchors["count"] = distinct_hashes, np.bincount(codes)
        anchors["stretch"] = (
            starts[run_offsets[arrays.first_occurrence_indices(codes)]]
            // _MAX_SPAN_WORDS
        )
        return _Windows(words, starts, np.repeat(codes, np.diff(run_offsets)), anchors)

    def _repeats_in_block(
        self, words: Words, starts: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag each given window that exactly matches another given window in a document with a smaller ID."""
        id_order = np.argsort(doc_ids, kind="stable")
        codes, _ = pd.factorize(hashes[id_order])
        first_indices = np.empty_like(id_order)
        first_indices[id_order] = id_order[arrays.first_occurrence_indices(codes)][
            codes
        ]
        symbols = words.distinct()[1]
        is_duplicate = doc_ids[first_indices] < doc_ids
        for offset in range(self.window):
            is_duplicate &= (
                symbols[starts + offset] == symbols[starts[first_indices] + offset]
            )
        return is_duplicate


def _deduplicate_within_groups(passages: DataFrame, n_groups: int) -> DataFrame:
    """Keep each passage for the smallest document ID per sender group; null out other copies as known duplicates."""
    window_spec = Window.partitionBy(col("target") % n_groups, "shard", "passage")
    flagged = passages.withColumn(
        "is_first", col("doc_id") == F.min("doc_id").over(window_spec)
    )
    shard = when(col("is_first"), col("shard")).otherwise(col("target"))
    return flagged.withColumns(
        {"shard": shard, "passage": when(col("is_first"), col("passage"))}
    ).drop("is_first")


def _split_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split intervals into bounded spans, since a shard's longest passage determines its number of search steps."""
    n_spans = -((starts - ends) // _MAX_SPAN_WORDS)
    span_starts = np.repeat(starts, n_spans) + _MAX_SPAN_WORDS * arrays.concat_ranges(
        0, n_spans
    )
    return span_starts, np.minimum(
        span_starts + _MAX_SPAN_WORDS, np.repeat(ends, n_spans)
    )


def _remove_repeated_spans(rows: pa.Table, repeats: pa.Table) -> dict:
    """Remove duplicate spans and their trailing whitespace from a block's texts."""
    words = Words(rows["payload"])
    is_removed = arrays.intervals_to_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(words)
    )
    starts, ends = arrays.mask_to_intervals(is_removed, words.text_numbers)
    doc_indices = words.text_numbers[starts]
    doc_offsets = np.searchsorted(starts, words.bounds)
    intervals = to_structs(
        start=starts - words.bounds[doc_indices], end=ends - words.bounds[doc_indices]
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_bounds[doc_indices + 1],
    )
    span_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    deduped_bytes = words.data[
        np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    ]
    deduped = arrays.to_binary_array(
        deduped_bytes,
        words.text_bounds
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[doc_offsets],
    )
    return {
        "text": pc.if_else(rows["payload"].is_null(), None, deduped.cast(pa.string())),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.reduce_segments(np.add, ends - starts, doc_offsets),
        "removed": arrays.to_list_array(intervals, doc_offsets),
    }
