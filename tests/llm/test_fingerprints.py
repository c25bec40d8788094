import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from wardline.llm import arrays
from wardline.llm.__main__ import main
from wardline.llm.fingerprints import (
    estimate_similarity,
    sample_terms,
    with_fingerprint,
)


def estimate_similarities(spark, pairs, **options):
    df = spark.createDataFrame(
        [tuple(map(" ".join, pair)) for pair in pairs], "a string, b string"
    ).coalesce(1)
    df = with_fingerprint(
        with_fingerprint(df, "a", "a", **options), "b", "b", **options
    )
    return [
        row[0] for row in df.select(estimate_similarity(col("a"), col("b"))).collect()
    ]


@pytest.mark.parametrize(
    "first, second",
    [([1], [4]), ([0.3, 2.5, 7], [1.2, 2.5, 0.1]), ([1000, 1, 1], [900, 50, 1])],
)
def test_sample_collision_rate_matches_weighted_jaccard_similarity(first, second):
    terms = np.tile(arrays.mix64(np.arange(len(first))), 2)
    samples = sample_terms(
        terms, np.array(first + second), np.arange(3) * len(first), 5000
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.025)


def test_estimated_similarity_matches_weighted_jaccard_of_word_counts(spark):
    rng = random.Random(0)
    base = random_words(rng, 400, 60)
    pairs = [
        (base, base[:n_shared] + random_words(rng, 400 - n_shared, 600))
        for n_shared in (0, 100, 250, 380, 400)
    ]
    pairs.append((base, base * 3))
    expected = [
        (Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total()
        for a, b in pairs
    ]
    assert estimate_similarities(spark, pairs, n_samples=1024) == pytest.approx(
        expected, abs=0.05
    )


def test_multiword_terms_are_sensitive_to_word_order(spark):
    words = random_words(random.Random(1), 100)
    assert estimate_similarities(spark, [(words, words[::-1])]) == [1]
    assert estimate_similarities(spark, [(words, words[::-1])], term_words=2) == [0]


def test_handles_edge_case_rows(spark, small_blocks):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "fingerprint"
    )
    result = with_fingerprint(docs).collect()
    fingerprints = [row.fingerprint for row in result]
    assert (
        fingerprints == fingerprints[::-1]
        and fingerprints[:3] == ["0" * 512] * 3
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert preserves_conflicting_columns(result)
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_cli_writes_identical_fingerprints_for_identical_texts(
    spark, medium_data, given_documents, tmp_path
):
    main(["document_fingerprints", "--data", medium_data, "--output", str(tmp_path)])
    fingerprints = dict(spark.read.parquet(str(tmp_path)).collect())
    pairs = {(doc["text"], fingerprints[doc["doc_id"]]) for doc in given_documents}
    assert len(pairs) == len(dict(pairs)) < len(fingerprints)
