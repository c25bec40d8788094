"""Document fingerprinting with consistent weighted sampling (weighted MinHash).

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). A text is a bag of terms, each
weighted by its term frequency. Two fingerprints match in any given sample with a probability equal to the bags'
generalised Jaccard similarity: the sum of the per-term minimum weights divided by the sum of the maximums.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    length,
    lit,
    regexp_extract_all,
    zip_with,
)

from wardline.errors import UsageError
from wardline.llm import arrays
from wardline.llm.tasks import map_texts
from wardline.llm.words import Words

_DIGITS_PER_SAMPLE = 8
_UNIFORM_BITS = 21


def with_fingerprint(
    docs_df: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    n_samples: int = 64,
    term_words: int = 1,
) -> DataFrame:
    """Add a fingerprint of each full text, encoded as eight hexadecimal digits per sample.

    A term is an n-gram of ``term_words`` words, without normalisation. The fingerprint depends only on the text, so
    identical texts and duplicate rows get the same value. Null, empty and blank texts get an all-zero fingerprint.
    Other columns are preserved unless ``output`` overwrites one, and empty input produces empty output.
    """
    if n_samples < 1 or term_words < 1:
        raise UsageError(
            "A fingerprint needs at least one sample, and a term at least one word"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        samples = sample_terms(*_count_terms(Words(texts), term_words), n_samples)
        hex_digits = np.frombuffer(
            samples.astype(">u4").tobytes().hex().encode(), np.uint8
        )
        return arrays.to_binary_array(
            hex_digits, np.arange(len(texts) + 1) * n_samples * _DIGITS_PER_SAMPLE
        ).cast(pa.string())

    return docs_df.withColumn(
        output,
        map_texts(docs_df.sparkSession, col(text), compute_fingerprints, "string"),
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    samples = (
        regexp_extract_all(fingerprint, lit(f".{{{_DIGITS_PER_SAMPLE}}}"), 0)
        for fingerprint in (left, right)
    )
    n_matches = array_size(array_remove(zip_with(*samples, lambda a, b: a == b), False))
    return n_matches * _DIGITS_PER_SAMPLE / length(left)


def sample_terms(
    terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a row of 32-bit samples for each bag of positively weighted term hashes. Empty bags yield zeros."""
    # A term gets the same random values in every bag, so each distinct (term, weight) pair is computed only once.
    codes, _ = pd.factorize(
        terms ^ arrays.mix64(weights.astype(np.float64).view(np.uint64))
    )
    first_indices = arrays.first_occurrence_indices(codes)
    terms = terms[first_indices]
    log_weights = np.log(weights[first_indices]).astype(np.float32)

    samples = np.empty((len(offsets) - 1, n_samples), np.uint32)
    for i, seed in enumerate(arrays.mix64(np.arange(n_samples))):
        samples[:, i] = arrays.reduce_segments(
            np.minimum,
            _draw_weighted_samples(terms ^ seed, log_weights).take(codes),
            offsets,
        )
    return samples


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each term's random sort key (high 32 bits) with a hash of the term and its quantised weight (low 32 bits).

    Taking the minimum of the packed values then also selects the corresponding sample hash.
    """
    first_hash = arrays.mix64(seeds)
    second_hash = arrays.mix64(first_hash)
    # The sum of two exponential variables is Gamma(2, 1).
    step_size = -np.log(
        _bits_to_uniform(first_hash, 0) * _bits_to_uniform(first_hash, 1)
    )
    scale = -np.log(_bits_to_uniform(second_hash, 0) * _bits_to_uniform(second_hash, 1))
    phase = _bits_to_uniform(first_hash, 2)
    weight_bin = np.floor(log_weights / step_size + phase)
    sort_key = scale * np.exp(step_size * (phase - weight_bin - 1))
    sample_hash = (
        seeds + weight_bin.astype(np.int64).view(np.uint64) * arrays.GOLDEN_GAMMA
    ) >> 32
    return sort_key.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def _bits_to_uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of the three bit fields in 64 random bits to a uniform value in the open interval (0, 1)."""
    value = (bits >> field_index * _UNIFORM_BITS).astype(np.int32) & (
        1 << _UNIFORM_BITS
    ) - 1
    return (value.astype(np.float32) + 0.5) * 2.0**-_UNIFORM_BITS


def _count_terms(
    words: Words, term_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes, their frequencies, and the per-text offsets into both arrays."""
    codes, terms = pd.factorize(words.gram_hashes(term_words))
    doc_term_keys = np.sort(words.text_numbers << 32 | codes)
    run_offsets = arrays.find_run_offsets(doc_term_keys)
    return (
        terms[doc_term_keys[run_offsets[:-1]] & 0xFFFFFFFF],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, words.bounds),
    )
