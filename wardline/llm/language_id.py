"""Language identification that treats each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014). Each
word comes from one language, with a likelihood given by its byte n-grams. Expectation-maximisation (EM) estimates each
document's mixture proportions, and a language is added only if its log-likelihood gain exceeds a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardline.errors import UsageError
from wardline.llm import arrays
from wardline.llm.tasks import (
    BLOCK_BYTES,
    iter_batch_slices,
    map_texts,
    prepare_workers,
    to_structs,
    with_struct_fields,
)
from wardline.llm.words import Words

UNDETERMINED = "und"

# These two limit the size of the broadcast model: 256 KiB per language, 64 MiB in total.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

_NGRAM_LENGTHS = (1, 2, 3, 4)
_SMOOTHING = 0.01
# Cap on a single word's log-likelihood ratio, since names and loanwords can occur in any language.
_MAX_WORD_EVIDENCE = 12.0
_TOLERANCE = 1e-3
# Memory scales with text size times language count, so batches shrink below one block beyond this many languages.
_LANGUAGES_PER_BLOCK = 2
_RESULT_TYPE = "struct<lang_pred: string, score: double, languages: array<struct<lang: string, proportion: double>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's log prior (share of documents) and a column of log-probabilities of its hashed n-grams."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_docs: DataFrame) -> "LanguageProfiles":
        """Fit a profile per ``lang`` from the n-gram counts of ``text``. Rows where either is null are ignored."""
        prepare_workers(labelled_docs.sparkSession)
        rows = labelled_docs.select(
            *(col(name).cast("string").alias(name) for name in ("lang", "text"))
        ).dropna()
        doc_counts = (
            rows.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise UsageError(f"The labels name more than {MAX_LANGUAGES} languages")
        languages = [row.lang for row in doc_counts]
        n_docs = np.array([row["count"] for row in doc_counts], float)

        ngram_counts = _count_ngrams(rows, languages).toArrow()
        counts = np.zeros((1 << _BUCKET_BITS, len(languages)))
        counts[
            ngram_counts["bucket"].to_numpy(), ngram_counts["language"].to_numpy()
        ] = ngram_counts["n"].to_numpy()
        probabilities = (1 - _SMOOTHING) * counts / np.maximum(
            counts.sum(axis=0), 1
        ) + _SMOOTHING / len(counts)
        return cls(
            languages,
            np.log(n_docs / n_docs.sum()),
            np.log(probabilities).astype(np.float32),
        )

    def word_evidence(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word (column) in each language (row), relative to the word's maximum."""
        evidence = np.zeros((len(self.languages), len(words)), np.float32)
        for buckets, offsets in _iter_ngram_buckets(words):
            for language, log_probs in enumerate(self.log_probabilities.T):
                evidence[language] += arrays.reduce_segments(
                    np.add, log_probs.take(buckets), offsets
                )
        # Each n-gram length covers the whole word, so average over the lengths to avoid overcounting.
        evidence /= len(_NGRAM_LENGTHS)
        return np.maximum(evidence - evidence.max(axis=0), -_MAX_WORD_EVIDENCE)


def with_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 3.0
) -> DataFrame:
    """Detect each document's languages using only its full ``text``, and add these columns:

    * ``languages``: the selected languages and their proportions of the words, largest first with ties broken by name;
    * ``lang_pred``: the top language;
    * ``score``: its proportion, times the probability that it fits better than any unselected language.

    Each additional language must raise the log-likelihood by ``penalty * log(1 + words)``. The result is ``und``,
    score 0 and no languages if the text is null or has no letters, or if the profiles are empty. Identical texts get
    identical results. Other columns are preserved unless an output column has the same name, and empty input produces
    empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    blocks_per_batch = _LANGUAGES_PER_BLOCK / max(
        len(profiles.languages), _LANGUAGES_PER_BLOCK
    )
    result = map_texts(
        docs.sparkSession,
        col("text"),
        lambda texts: _detect_languages(texts, broadcast_profiles.value, penalty),
        _RESULT_TYPE,
        blocks_per_batch,
    )
    return with_struct_fields(docs, result, "lang_pred", "score", "languages")


class _Bags(NamedTuple):
    """Bags of words: a segment of distinct words per document, with each word's count and per-language likelihoods."""

    likelihoods: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def subset(self, doc_indices: np.ndarray) -> "_Bags":
        lengths = np.diff(self.bounds)[doc_indices]
        word_indices = arrays.concat_ranges(self.bounds[doc_indices], lengths)
        return _Bags(
            self.likelihoods.take(word_indices, axis=1),
            self.counts[word_indices],
            arrays.lengths_to_offsets(lengths),
        )

    def total(self, values: np.ndarray | float) -> np.ndarray:
        """Sum per-word values within each document, weighted by word count."""
        return np.add.reduceat(values * self.counts, self.bounds[:-1], axis=-1).astype(
            float
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            proportions.astype(np.float32), np.diff(self.bounds), axis=1
        )

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return self.total(np.log(self.joint(proportions).sum(axis=0)))

    def best_proportions(self, language_mask: np.ndarray) -> np.ndarray:
        """Run EM over the languages in ``language_mask`` until each document's proportions converge."""
        proportions = language_mask / language_mask.sum(axis=0)
        bags = self
        active_docs = np.arange(language_mask.shape[1])
        while len(active_docs):
            joint = bags.joint(proportions[:, active_docs])
            expected_counts = bags.total(joint / joint.sum(axis=0))
            updated = expected_counts / expected_counts.sum(axis=0)
            unconverged = np.flatnonzero(
                np.abs(updated - proportions[:, active_docs]).max(axis=0) > _TOLERANCE
            )
            proportions[:, active_docs] = updated
            if len(unconverged) < len(active_docs):
                bags = bags.subset(unconverged)
                active_docs = active_docs[unconverged]
        return proportions


def _detect_languages(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.Array:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    valid_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    proportions = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    if profiles.languages and len(valid_indices):
        selected, scores[valid_indices] = _select_languages(
            _build_word_bags(texts.take(valid_indices), profiles),
            profiles.log_priors,
            penalty,
        )
        proportions[valid_indices, :-1] = selected.T

    ranking = np.argsort(-proportions, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions, ranking, axis=1)
    is_present = sorted_proportions > 0
    mixtures = to_structs(
        lang=labels.take(ranking[is_present]), proportion=sorted_proportions[is_present]
    )
    return to_structs(
        lang_pred=labels.take(
            np.where(is_present[:, 0], ranking[:, 0], len(labels) - 1)
        ),
        score=scores,
        languages=arrays.to_list_array(
            mixtures, arrays.lengths_to_offsets(is_present.sum(axis=1))
        ),
    )


def _select_languages(
    bags: _Bags, log_priors: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages by penalised likelihood, and return their proportions and the document's score.

    Forward selection starts from the best single language and adds others in order of their proportion in the mixture
    of all languages. That mixture also gives an upper bound on the gain, so most documents stop immediately.
    """
    monolingual_loglik = bags.total(np.log(bags.likelihoods))
    log_posterior = monolingual_loglik + log_priors[:, None]
    doc_indices = np.arange(monolingual_loglik.shape[1])
    initial_language = log_posterior.argmax(axis=0)
    language_mask = np.arange(len(monolingual_loglik))[:, None] == initial_language
    proportions = language_mask.astype(float)
    loglik = monolingual_loglik[initial_language, doc_indices]
    min_gain = penalty * np.log1p(bags.total(1.0))

    full_mixture = bags.best_proportions(np.ones_like(language_mask))
    max_loglik = bags.log_likelihood(full_mixture)
    active_docs = doc_indices
    while len(
        active_docs := active_docs[
            (max_loglik - loglik > min_gain)[active_docs]
            & ~language_mask[:, active_docs].all(axis=0)
        ]
    ):
        language_mask[
            np.where(language_mask, -1, full_mixture).argmax(axis=0)[active_docs],
            active_docs,
        ] = True
        active_bags = bags.subset(active_docs)
        new_proportions = active_bags.best_proportions(language_mask[:, active_docs])
        new_loglik = active_bags.log_likelihood(new_proportions)
        is_accepted = new_loglik - loglik[active_docs] > min_gain[active_docs]
        active_docs = active_docs[is_accepted]
        proportions[:, active_docs], loglik[active_docs] = (
            new_proportions[:, is_accepted],
            new_loglik[is_accepted],
        )

    top_language = proportions.argmax(axis=0)
    unselected_log_posterior = np.logaddexp.reduce(
        np.where(proportions > 0, -np.inf, log_posterior), axis=0
    )
    confidence = np.exp(
        -np.logaddexp(
            0, unselected_log_posterior - log_posterior[top_language, doc_indices]
        )
    )
    return proportions, proportions[top_language, doc_indices] * confidence


def _build_word_bags(texts: pa.Array, profiles: LanguageProfiles) -> _Bags:
    words = Words(texts)
    distinct_words, codes = words.distinct()
    # Sum words in sorted order so that floating-point rounding does not depend on the rest of the batch.
    sort_order = pc.sort_indices(distinct_words).to_numpy()
    doc_word_keys = np.sort(
        words.text_numbers << 32 | arrays.stable_argsort(sort_order)[codes]
    )
    run_offsets = arrays.find_run_offsets(doc_word_keys)
    likelihoods = np.exp(profiles.word_evidence(distinct_words.take(sort_order))).take(
        doc_word_keys[run_offsets[:-1]] & 0xFFFFFFFF, axis=1
    )
    return _Bags(
        likelihoods,
        np.diff(run_offsets).astype(np.float32),
        np.searchsorted(run_offsets, words.bounds),
    )


def _count_ngrams(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Count n-grams by language and hash bucket, pre-aggregating within each partition before the shuffle."""
    max_bytes = BLOCK_BYTES.value(rows.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                bucket_counts = counts[languages.index(lang.as_py())]
                for batch_slice in iter_batch_slices(texts, max_bytes):
                    distinct_words, codes = Words(texts[batch_slice]).distinct()
                    frequencies = np.bincount(codes)
                    for buckets, offsets in _iter_ngram_buckets(distinct_words):
                        bucket_counts += np.bincount(
                            buckets,
                            np.repeat(frequencies, np.diff(offsets)),
                            len(bucket_counts),
                        )
        language, bucket = np.nonzero(counts)
        yield pa.record_batch(
            {"language": language, "bucket": bucket, "n": counts[language, bucket]}
        )

    partial_counts = rows.mapInArrow(
        count_partition, "language long, bucket long, n double"
    )
    return partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def _iter_ngram_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of the lowercased, space-padded words and the per-word offsets."""
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    data, offsets = arrays.from_binary_array(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    byte_windows = arrays.read_uint64_at(
        np.append(data, np.zeros(8, np.uint8)), np.arange(len(data))
    )
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for length in _NGRAM_LENGTHS:
        ngrams = byte_windows[remaining_bytes >= length] & (1 << 8 * length) - 1
        buckets = (ngrams + (length << 56)) * arrays.GOLDEN_GAMMA >> 64 - _BUCKET_BITS
        yield buckets.view(np.int64), arrays.lengths_to_offsets(
            np.maximum(np.diff(offsets) - length + 1, 0)
        )
