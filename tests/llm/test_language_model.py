import math
import random
import re
import statistics
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from wardline.llm import queries
from wardline.llm.language_model import NgramModel
from wardline.llm.parcels import DIRECT_SHARDS
from wardline.llm.vocabulary import Vocabulary

START, END = object(), object()


def tokens_of(text):
    return [
        START,
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceLanguageModel:
    """In-memory reference n-gram model with interpolated absolute discounting and no quantisation."""

    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.counts = Counter()
        for tokens in map(tokens_of, texts):
            for n in range(1, order + 1):
                self.counts.update(zip(*(tokens[k:] for k in range(n))))
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        unigram_counts = [
            count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram[0] is not START
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_types = len(unigram_counts)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.n_tokens + 0.5 * (self.n_types + 1)
            )
        backoff_prob = self.probability(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            (
                discounted_count
                + self.discount * self.successors[ngram[:-1]] * backoff_prob
            )
            / context_count
            if context_count
            else backoff_prob
        )

    def check(self, row, text):
        tokens = tokens_of(text)
        ngrams = [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        )
        # Quantisation error is up to 0.025, independent across n-grams but identical for repeats of the same n-gram.
        repeat_counts = Counter(
            ngram[-1] if self.counts[ngram[-1:]] > 9 else "rare" for ngram in ngrams
        )
        tolerance = 0.04 * math.hypot(*repeat_counts.values())
        assert row.score == pytest.approx(
            sum(math.log10(self.probability(ngram)) for ngram in ngrams), abs=tolerance
        )


def score(train_df, docs, order=3, discount=1.0):
    vocabulary = Vocabulary.fit(train_df)
    return NgramModel.fit(
        vocabulary.encode(train_df), vocabulary, order, discount
    ).score(vocabulary.encode(docs))


def generate_markov_texts(seed, n_texts):
    """Generate synthetic texts where each word has a few likely successors and word frequencies are long-tailed."""
    rng, word, texts = random.Random(seed), 0, []
    for _ in range(n_texts):
        words = []
        for _ in range(rng.randrange(60)):
            successor_seed = (
                4 * word + rng.randrange(4) if rng.random() < 0.7 else rng.random()
            )
            word = int(900 ** random.Random(successor_seed).random())
            words.append(rng.choice("wW") + str(word))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("order, discount", [(3, 1.0), (2, 0.5), (4, 0.75)])
def test_scores_match_reference_model(spark, small_blocks, order, discount):
    train_texts = (
        generate_markov_texts(0, 600) + generate_markov_texts(0, 30) + EDGE_CASE_TEXTS
    )
    texts = (
        train_texts[::20]
        + generate_markov_texts(1, 40)
        + EDGE_CASE_TEXTS * 2
        + ["never seen", "É ONE"]
    )
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "word_ids"
    )
    result = score(
        documents(spark, [(None, text) for text in train_texts]), docs, order, discount
    ).collect()
    reference_model = ReferenceLanguageModel(train_texts, order, discount)
    assert sorted(row.doc_id for row in result) == list(
        range(len(texts))
    ) and preserves_conflicting_columns(result)
    for row in result:
        reference_model.check(row, texts[row.doc_id])


def test_scores_are_independent_of_sharding(spark, configure):
    docs = documents(spark, enumerate(generate_markov_texts(2, 300)))
    baseline_scores = dict(score(docs, docs).select("doc_id", "score").collect())
    configure({"spark.wardline.llm.blockBytes": 2000})
    assert (
        dict(score(docs, docs).select("doc_id", "score").collect()) == baseline_scores
    )


def test_pre_aggregation_preserves_counts_and_scores(spark, small_blocks, configure):
    docs = documents(spark, enumerate(generate_markov_texts(3, 600) + EDGE_CASE_TEXTS))
    train_df = docs.filter("doc_id % 5 > 0")
    direct_result = sorted(score(train_df, docs).collect())
    configure({DIRECT_SHARDS.key: 0})
    assert sorted(score(train_df, docs).collect()) == direct_result


def test_handles_empty_input_and_duplicate_rows(spark):
    empty_df = documents(spark, [])
    duplicates_df = documents(spark, [(None, "a b"), (None, "a b")])
    assert [row[1:] for row in score(empty_df, duplicates_df).collect()] == [
        (3, 0, 0.0, 0.0)
    ] * 2
    assert score(duplicates_df, empty_df).collect() == []


def test_scoring_job_outperforms_unigram_baseline_on_held_out_text(
    spark, medium_data, given_documents
):
    texts = {doc["doc_id"]: doc["text"] for doc in given_documents}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3, 1.0
    )
    result = queries.language_model_scores(spark, medium_data).collect()
    assert len(result) == len(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference_model.n_tokens,
        )
        reference_model.check(row, texts[row.doc_id])
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in result if row.held_out
    ]
    # The median confirms a gain on unseen text; the mean alone could be inflated by duplicates of training documents.
    assert statistics.mean(gains) > statistics.median(gains) > 0.03
