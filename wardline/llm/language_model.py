"""Document scoring with an n-gram language model stored as a sharded Elias-Fano trie.

The model uses interpolated absolute discounting, backing off to the vocabulary's unigram estimate::

    P(w | h) = max(count(h w) - discount, 0) / count(h) + backoff(h) * P(w | h without its first word)

The model grows with the corpus, so it is never loaded on one machine: each block of documents looks up its distinct
n-grams in the shards. A shard holds complete subtrees. The subtrees of the most frequent words and their bigrams would
be too large, so these few nodes go in a fixed-size *dense table* that is replicated to every task, and their children
are sharded individually.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.errors import UsageError
from wardline.llm import arrays, parcels
from wardline.llm.ngram_trie import Level, NgramTrie
from wardline.llm.tasks import (
    BLOCK_BYTES,
    Blocks,
    iter_batch_slices,
    count_blocks,
    materialize_and_clean_shuffles,
)
from wardline.llm.vocabulary import FIRST_RARE_ID, UNKNOWN, CorpusStats, Vocabulary
from wardline.storage import TempFolder, get_shared_folder

# Cell [u, v] of the dense table is the bigram of frequent words u v. The last column is the unigram u.
_DENSE_TABLE_SHAPE = (FIRST_RARE_ID, FIRST_RARE_ID + 1)
_DENSE_TABLE_SIZE = math.prod(_DENSE_TABLE_SHAPE)
_DENSE_TABLE_DEPTH = 2
_NOT_IN_DENSE_TABLE = -1
_CELL_SCHEMA = "cell long, n double"

_CERTAIN, _LEAST_LIKELY, _IMPOSSIBLE = 0, 254, 255


@dataclass(frozen=True)
class _ModelConfig:
    """Configuration shared by all tasks: how n-grams are extracted, sharded, stored and quantised."""

    order: int
    discount: float
    totals: CorpusStats
    n_shards: int
    folder: str

    @property
    def gram_type(self) -> np.dtype:
        return np.dtype([("ids", self.totals.id_type, self.order)])

    @property
    def counted_type(self) -> np.dtype:
        return np.dtype([*self.gram_type.descr, ("count", "<u4")])

    @property
    def answer_type(self) -> np.dtype:
        return np.dtype(
            [
                ("probabilities", np.uint8, self.order),
                ("backoffs", np.uint8, self.order),
            ]
        )

    def post(
        self, spark: SparkSession, record_type: np.dtype, n_senders: int
    ) -> parcels.ShardRouter:
        return parcels.ShardRouter(
            record_type, self.shards_of, parcels.count_sender_groups(spark, n_senders)
        )

    def file_of(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard}.arrow"

    def distinct_grams(
        self, encoded: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams, the index of the n-gram starting at each position, and document offsets.

        N-grams that run past the end of a document are padded with ``UNKNOWN``, which is never stored in a trie.
        """
        ids, offsets = arrays.from_binary_array(encoded, self.totals.id_type)
        columns = [ids]
        for _ in range(1, self.order):
            columns.append(np.roll(columns[-1], -1))
            columns[-1][offsets[1:] - 1] = UNKNOWN
        sort_order = arrays.stable_argsort(*columns)
        columns = [column.take(sort_order) for column in columns]
        is_new = arrays.changes(*columns)
        inverse_indices = np.empty_like(sort_order)
        inverse_indices[sort_order] = np.cumsum(is_new) - 1
        return (
            np.column_stack([column[is_new] for column in columns]),
            inverse_indices,
            offsets,
        )

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Assign each n-gram to a shard by hashing its shortest prefix that is not in the dense table."""
        keys = np.zeros(len(ngrams), np.uint64)
        in_dense_table = np.ones(len(ngrams), bool)
        for word_ids in ngrams.T[: _DENSE_TABLE_DEPTH + 1]:
            keys = np.where(in_dense_table, arrays.mix64(keys + word_ids), keys)
            in_dense_table &= word_ids < FIRST_RARE_ID
        return arrays.shard_of(keys, self.n_shards)

    def quantise(self, probabilities: np.ndarray) -> np.ndarray:
        """Quantise each probability to one byte, evenly spaced in ``sqrt(-log(p))`` for the best precision near 1."""
        is_positive = probabilities > 0
        scaled_log_probs = np.log(np.where(is_positive, probabilities, 1)) / (
            self._least_log_probability or -1
        )
        codes = np.rint(_LEAST_LIKELY * np.sqrt(np.clip(scaled_log_probs, 0, 1)))
        return np.where(is_positive, codes, _IMPOSSIBLE).astype(np.uint8)

    def probability_of_code(self) -> np.ndarray:
        return np.append(
            np.exp(
                self._least_log_probability * np.linspace(0, 1, _LEAST_LIKELY + 1) ** 2
            ),
            0,
        )

    @property
    def _least_log_probability(self) -> float:
        return math.log(self.totals.unigram_probability(0))


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. Its trie is stored in the shared folder until the application exits."""

    design: _ModelConfig
    crown_probabilities: np.ndarray
    crown_backoffs: np.ndarray

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        vocabulary: Vocabulary,
        order: int = 3,
        discount: float = 1.0,
    ) -> "NgramModel":
        """Fit the model on the same documents that ``vocabulary`` was fitted on, encoded with that vocabulary.

        With the default discount, a singleton n-gram gives all its probability mass to the backoff and needs no node.
        """
        if order < 2 or not 0 < discount <= 1:
            raise UsageError(
                "The order must be at least 2, and the discount above 0 and at most 1"
            )
        spark = encoded.sparkSession
        word_ids = encoded.select("word_ids")
        folder = TempFolder(spark, get_shared_folder(spark), "ngram-trie")
        config = _ModelConfig(
            order,
            discount,
            vocabulary.totals,
            count_blocks(word_ids, "word_ids"),
            folder.create(),
        )
        folder.remove_at_exit()
        max_bytes = BLOCK_BYTES.value(spark)
        router = config.post(spark, config.counted_type, config.n_shards)

        dense_counts = _merge_partial_cell_sums(
            word_ids.mapInArrow(
                lambda batches: _count_dense_ngrams(batches, config, max_bytes),
                _CELL_SCHEMA,
            )
        )
        ngram_counts = word_ids.mapInArrow(
            lambda batches: _count_ngrams(batches, config, router, max_bytes),
            parcels.MESSAGE_SCHEMA,
        )
        shards = router.deliver(ngram_counts).cogroup(
            spark.range(config.n_shards).groupBy("id")
        )
        partial_sums = shards.applyInArrow(
            lambda key, rows, _: _build_shard(
                key[0].as_py(), router.receive(rows)[0], config, dense_counts
            ),
            _CELL_SCHEMA,
        )
        discounted_sums = _merge_partial_cell_sums(
            materialize_and_clean_shuffles(partial_sums, "crown")
        )
        return cls(config, *_smooth_dense_table(dense_counts, discounted_sums, config))

    def score(self, encoded: DataFrame) -> DataFrame:
        """Replace ``word_ids`` with ``score``, the log10 probability of the document's words and end token.

        The score depends only on the text, so duplicate rows get the same score. A null or empty text is scored as just
        the end token, and a model fitted on no documents scores every text 0. Texts are scored in full, regardless of
        length or id. Other columns are preserved unless an output column has the same name, and empty input produces
        empty output.
        """
        blocks = Blocks.of(encoded, "word_ids")
        router = self.design.post(
            encoded.sparkSession, self.design.gram_type, blocks.n_blocks
        )
        requests = blocks.apply(partial(self._ask, router), parcels.MESSAGE_SCHEMA)
        responses = router.deliver(requests).applyInArrow(
            lambda key, messages: self._answer(
                key[0].as_py(), *router.receive(messages)
            ),
            parcels.MESSAGE_SCHEMA,
        )
        block_responses = router.bring_back(
            requests, responses, self.design.answer_type
        )
        return blocks.finish(
            block_responses, partial(self._add_up, router), "score double"
        )

    def _ask(self, post: parcels.ShardRouter, block: int, rows: pa.Table) -> pa.Table:
        ngrams = self.design.distinct_grams(rows["payload"])[0]
        return post.send(block, ngrams.ravel().view(self.design.gram_type))

    def _answer(self, shard: int, ngrams: np.ndarray, senders: np.ndarray) -> pa.Table:
        codes = np.empty(len(ngrams), self.design.answer_type)
        codes["probabilities"], codes["backoffs"] = _IMPOSSIBLE, _CERTAIN
        codes["probabilities"][:, 0] = _LEAST_LIKELY
        NgramTrie.open(self.design.file_of(shard)).look_up(
            ngrams["ids"], codes["probabilities"], codes["backoffs"]
        )
        return parcels.send(shard, senders, codes)

    def _add_up(
        self, post: parcels.ShardRouter, rows: pa.Table, responses: pa.Table
    ) -> dict:
        ngrams, inverse_indices, offsets = self.design.distinct_grams(rows["payload"])
        codes = post.answers(responses, ngrams, self.design.answer_type)
        for k in range(_DENSE_TABLE_DEPTH):
            cells = _get_dense_cell_indices(ngrams[:, : k + 1])
            dense_rows = np.flatnonzero(cells != _NOT_IN_DENSE_TABLE)
            codes["probabilities"][dense_rows, k] = self.crown_probabilities[
                cells[dense_rows]
            ]
            codes["backoffs"][dense_rows, k] = self.crown_backoffs[cells[dense_rows]]

        codebook = self.design.probability_of_code()
        probabilities = codebook[codes["probabilities"][inverse_indices, 0]]
        for k in range(1, self.design.order):
            prob_codes = codes["probabilities"][inverse_indices[:-k], k]
            backoff_codes = codes["backoffs"][inverse_indices[:-k], k - 1]
            probabilities[k:] = (
                codebook[prob_codes] + codebook[backoff_codes] * probabilities[k:]
            )
        probabilities[offsets[:-1]] = 1
        return {
            "score": arrays.reduce_segments(np.add, np.log10(probabilities), offsets)
        }


def _get_dense_cell_indices(prefixes: np.ndarray) -> np.ndarray:
    if prefixes.shape[1] > _DENSE_TABLE_DEPTH:
        return np.full(len(prefixes), _NOT_IN_DENSE_TABLE)
    first_ids = prefixes[:, 0].astype(np.int64)
    last_ids = prefixes[:, -1].astype(np.int64)
    cells = first_ids * _DENSE_TABLE_SHAPE[1] + (
        last_ids if prefixes.shape[1] == _DENSE_TABLE_DEPTH else FIRST_RARE_ID
    )
    return np.where(
        (first_ids < FIRST_RARE_ID) & (last_ids < FIRST_RARE_ID),
        cells,
        _NOT_IN_DENSE_TABLE,
    )


def _sum_by_cell(cells: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(cells - _NOT_IN_DENSE_TABLE, weights, _DENSE_TABLE_SIZE + 1)[1:]


def _get_nonzero_cells(values: np.ndarray) -> pa.Table:
    cells = np.flatnonzero(values)
    return pa.table({"cell": cells, "n": values[cells]})


def _merge_partial_cell_sums(partial_sums: DataFrame) -> np.ndarray:
    sums = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return _sum_by_cell(sums["cell"].to_numpy(), sums["n"].to_numpy()).astype(float)


def _count_dense_ngrams(
    batches: Iterator[pa.RecordBatch], config: _ModelConfig, limit: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_DENSE_TABLE_SIZE)
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["word_ids"], limit):
            ids, offsets = arrays.from_binary_array(
                batch["word_ids"][batch_slice], config.totals.id_type
            )
            bigrams = np.column_stack([ids, np.roll(ids, -1)])
            bigrams[offsets[1:] - 1, 1] = UNKNOWN
            counts += _sum_by_cell(
                _get_dense_cell_indices(bigrams[:, :1])
            ) + _sum_by_cell(_get_dense_cell_indices(bigrams))
    dense_table = counts.reshape(_DENSE_TABLE_SHAPE)
    dense_table[UNKNOWN] = dense_table[:, UNKNOWN] = 0
    yield from _get_nonzero_cells(counts).to_batches()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    config: _ModelConfig,
    post: parcels.ShardRouter,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["word_ids"], limit):
            ngrams, inverse_indices, _ = config.distinct_grams(
                batch["word_ids"][batch_slice]
            )
            ngram_counts = np.empty(len(ngrams), config.counted_type)
            ngram_counts["ids"], ngram_counts["count"] = ngrams, np.bincount(
                inverse_indices
            )
            yield from post.send_counts(ngram_counts)


def _build_shard(
    shard: int, ngram_counts: np.ndarray, config: _ModelConfig, dense_counts: np.ndarray
) -> pa.Table:
    """Smooth and write one shard. Return the sum of its discounted counts for each context in the dense table."""
    ngram_counts = ngram_counts.take(arrays.stable_argsort(*ngram_counts["ids"].T))
    ngrams = ngram_counts["ids"]
    counts = ngram_counts["count"].astype(float)
    contexts = np.zeros(len(ngram_counts), np.int64)
    levels = []
    dense_discounted_sums = np.zeros(_DENSE_TABLE_SIZE)
    context_counts, context_cells = np.ones(1), None
    for k in range(config.order):
        run_offsets = arrays.find_run_offsets(contexts, ngrams[:, k])
        node_counts = arrays.reduce_segments(np.add, counts, run_offsets)
        is_stored = (ngrams[run_offsets[:-1], k] != UNKNOWN) & (
            node_counts > (config.discount if k else 0)
        )
        first_rows = run_offsets[:-1][is_stored]
        node_counts = node_counts[is_stored]
        parents = contexts[first_rows]
        cells = _get_dense_cell_indices(ngrams[first_rows, : k + 1])
        if k == 0:
            probabilities = config.totals.unigram_probability(node_counts)
        else:
            discounted_counts = node_counts - config.discount
            probabilities = discounted_counts / context_counts[parents]
            dense_discounted_sums += _sum_by_cell(
                context_cells[parents],
                discounted_counts * (cells == _NOT_IN_DENSE_TABLE),
            )
            discounted_sums = np.bincount(
                parents, discounted_counts, len(context_counts)
            )
            levels[-1].backoffs[:] = config.quantise(
                1 - discounted_sums / context_counts
            )
        codes = config.quantise(probabilities), np.full(
            len(first_rows), _CERTAIN, np.uint8
        )
        levels.append(
            Level.of(
                parents,
                len(context_counts),
                ngrams[first_rows, k].astype(np.int64),
                *codes,
            )
        )

        context_counts = np.where(
            cells == _NOT_IN_DENSE_TABLE, node_counts, dense_counts[cells]
        )
        context_cells = cells
        has_stored_prefix = np.repeat(is_stored, np.diff(run_offsets))
        ngrams = ngrams[has_stored_prefix]
        counts = counts[has_stored_prefix]
        contexts = np.repeat(
            np.arange(len(first_rows)), np.diff(run_offsets)[is_stored]
        )
    NgramTrie(levels).write(config.file_of(shard))
    return _get_nonzero_cells(dense_discounted_sums)


def _smooth_dense_table(
    counts: np.ndarray, shard_discounted_sums: np.ndarray, config: _ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantised probability and backoff weight of each cell in the dense table."""
    counts = counts.reshape(_DENSE_TABLE_SHAPE)
    discounted_sums = shard_discounted_sums.reshape(_DENSE_TABLE_SHAPE).copy()
    unigram_counts = counts[:, -1:]
    discounted_bigrams = np.maximum(counts[:, :-1] - config.discount, 0)
    discounted_sums[:, -1] += discounted_bigrams.sum(axis=1)
    probabilities = np.hstack(
        [
            discounted_bigrams / np.maximum(unigram_counts, 1),
            config.totals.unigram_probability(unigram_counts),
        ]
    )
    return config.quantise(probabilities.ravel()), config.quantise(
        (1 - discounted_sums / np.maximum(counts, 1)).ravel()
    )
