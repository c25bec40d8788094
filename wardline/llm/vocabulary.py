"""Vocabulary of a training corpus: word counts and ids, in a table that is sharded like the corpus.

Text is split on ASCII whitespace and ASCII-lowercased, and each word is identified by a 64-bit hash. Frequent words get
small ids, which makes n-grams cheap to shuffle and store.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wardline.llm import arrays, parcels
from wardline.llm.tasks import (
    BLOCK_BYTES,
    Blocks,
    iter_batch_slices,
    count_blocks,
    materialize_and_clean_shuffles,
    prepare_workers,
)
from wardline.llm.words import Words

UNKNOWN, START, END, _FIRST_WORD = range(4)
# Lower ids are reserved for the three special tokens and the most frequent words in the whole corpus.
FIRST_RARE_ID = 256

_LOOKUP_REQUEST_DTYPE = np.dtype([("word", "<u8")])
_WORD_COUNT_DTYPE = np.dtype([("word", "<u8"), ("count", "<u4")])
_VOCAB_ENTRY_DTYPE = np.dtype([("word_id", "<i8"), ("count", "<i8")])
_ENCODED_SCHEMA = "word_ids binary, n_tokens long, n_known long, base_score double"


class CorpusStats(NamedTuple):
    """Size statistics for a vocabulary and its corpus. Each end-of-document marker counts as a token."""

    n_docs: int
    n_tokens: int
    n_types: int
    largest_id: int

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u4" if self.largest_id < 1 << 32 else "<u8")

    def unigram_probability(self, counts: np.ndarray | int) -> np.ndarray | float:
        """Return the probability with add-one-half smoothing, treating all unseen words as one additional type."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))


@dataclass(frozen=True)
class Vocabulary:
    entries: DataFrame
    n_shards: int
    frequent: np.ndarray
    totals: CorpusStats

    @classmethod
    def fit(cls, docs: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the ``text`` column. Nulls are treated as empty; duplicate rows count each time."""
        prepare_workers(docs.sparkSession)
        texts = docs.select(col("text").cast("string").alias("text"))
        n_shards = count_blocks(texts, "text")
        router = _create_exchange(
            _WORD_COUNT_DTYPE,
            n_shards,
            parcels.count_sender_groups(docs.sparkSession, n_shards),
        )
        count_words = partial(
            _count_words, post=router, limit=BLOCK_BYTES.value(docs.sparkSession)
        )
        indexed_words = router.deliver(
            texts.mapInArrow(count_words, parcels.MESSAGE_SCHEMA)
        ).applyInArrow(
            lambda key, rows: _assign_word_ids(
                key[0].as_py(), router.receive(rows)[0], n_shards
            ),
            "shard long, word long, word_id long, n long",
        )
        entries = materialize_and_clean_shuffles(indexed_words, "vocabulary")

        top_words = (
            entries.orderBy(desc("n"), "word")
            .select("word")
            .take(FIRST_RARE_ID - _FIRST_WORD)
        )
        n_words, n_types, largest_id = entries.agg(
            F.sum("n"), count("*"), F.max("word_id")
        ).first()
        n_docs = texts.count()
        totals = CorpusStats(
            n_docs,
            (n_words or 0) + n_docs,
            n_types + min(n_docs, 1),
            largest_id or FIRST_RARE_ID,
        )
        return cls(
            entries,
            n_shards,
            np.array([row.word for row in top_words], np.int64).view(np.uint64),
            totals,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``word_ids``, wrapped in start and end tokens, and materialize the result.

        Also adds ``n_tokens`` (words plus the end token), ``n_known`` (tokens seen in training) and ``base_score``, the
        log10 probability of the tokens under the unigram model. Null text is treated as empty.
        """
        blocks = Blocks.of(docs.withColumn("text", col("text").cast("string")))
        router = _create_exchange(
            _LOOKUP_REQUEST_DTYPE,
            self.n_shards,
            parcels.count_sender_groups(docs.sparkSession, blocks.n_blocks),
        )

        def send_requests(block_id: int, rows: pa.Table) -> pa.Table:
            return router.send(
                block_id,
                _distinct_words(rows["payload"])[0].view(_LOOKUP_REQUEST_DTYPE),
            )

        def handle_requests(key, received, entries):
            lookups, senders = router.receive(received)
            return parcels.send(
                key[0].as_py(), senders, _look_up_words(lookups["word"], entries)
            )

        requests = blocks.apply(send_requests, parcels.MESSAGE_SCHEMA)
        responses = (
            router.deliver(requests)
            .cogroup(self.entries.groupBy("shard"))
            .applyInArrow(handle_requests, parcels.MESSAGE_SCHEMA)
        )
        encode_block = partial(
            _encode_documents, post=router, frequent=self.frequent, totals=self.totals
        )
        encoded = blocks.finish(
            router.bring_back(requests, responses, _VOCAB_ENTRY_DTYPE),
            encode_block,
            _ENCODED_SCHEMA,
        )
        return materialize_and_clean_shuffles(encoded, "word-ids")


def _create_exchange(
    record_type: np.dtype, n_shards: int, n_sender_groups: int
) -> parcels.ShardRouter:
    return parcels.ShardRouter(
        record_type, partial(arrays.shard_of, n_shards=n_shards), n_sender_groups
    )


def _distinct_words(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and the word offsets of each text."""
    words = Words(pc.ascii_lower(texts))
    indices, distinct_hashes = pd.factorize(words.hashes)
    return distinct_hashes, indices, words.bounds


def _count_words(
    tables: Iterator[pa.RecordBatch], post: parcels.ShardRouter, limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in tables:
        for batch_slice in iter_batch_slices(batch["text"], limit):
            words, indices, _ = _distinct_words(batch["text"][batch_slice])
            word_counts = np.empty(len(words), _WORD_COUNT_DTYPE)
            word_counts["word"], word_counts["count"] = words, np.bincount(indices)
            yield from post.send_counts(word_counts)


def _assign_word_ids(shard: int, word_counts: np.ndarray, n_shards: int) -> pa.Table:
    """Sum a shard's word counts and assign ids by descending frequency, interleaved across shards."""
    words, indices = np.unique_inverse(word_counts["word"])
    counts = np.bincount(indices, word_counts["count"]).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    ids = FIRST_RARE_ID + shard + n_shards * np.arange(len(words))
    return pa.table(
        {
            "shard": np.full(len(words), shard),
            "word": words[order].view(np.int64),
            "word_id": ids,
            "n": counts[order],
        }
    )


def _look_up_words(words: np.ndarray, entries: pa.Table) -> np.ndarray:
    indices = pd.Index(entries["word"].to_numpy()).get_indexer(words.view(np.int64))
    results = np.empty(len(words), _VOCAB_ENTRY_DTYPE)
    results["word_id"] = np.append(entries["word_id"].to_numpy(), UNKNOWN)[indices]
    results["count"] = np.append(entries["n"].to_numpy(), 0)[indices]
    return results


def _encode_documents(
    rows: pa.Table,
    received: pa.Table,
    post: parcels.ShardRouter,
    frequent: np.ndarray,
    totals: CorpusStats,
) -> dict:
    words, indices, offsets = _distinct_words(rows["payload"])
    entries = post.answers(received, words, _VOCAB_ENTRY_DTYPE)
    rank = pd.Index(frequent).get_indexer(words)
    ids = np.where(rank >= 0, _FIRST_WORD + rank, entries["word_id"]).astype(
        totals.id_type
    )

    n_words = np.diff(offsets)
    token_offsets = arrays.lengths_to_offsets(n_words + 2)
    token_ids = np.full(token_offsets[-1], END, totals.id_type)
    token_ids[token_offsets[:-1]] = START
    token_ids[arrays.concat_ranges(token_offsets[:-1] + 1, n_words)] = ids[indices]

    is_known = (entries["count"] > 0).astype(np.int64)[indices]
    scores = np.log10(totals.unigram_probability(entries["count"]))[indices]
    end_score = math.log10(totals.unigram_probability(totals.n_docs))
    return {
        "word_ids": arrays.to_binary_array(token_ids, token_offsets),
        "n_tokens": n_words + 1,
        "n_known": arrays.reduce_segments(np.add, is_known, offsets)
        + min(totals.n_docs, 1),
        "base_score": arrays.reduce_segments(np.add, scores, offsets) + end_score,
    }
