import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.test_recovery import simulate_shuffle_output_loss
from wardline.llm import queries
from wardline.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window):
    """Yield each row's ID, word count, removed word count and remaining text, using an index of all word windows."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for i in range(len(words) - window + 1):
            min_doc_ids.setdefault(tuple(words[i : i + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        removed = {
            i + n
            for i in starts
            if min_doc_ids[tuple(words[i : i + window])] < doc_id
            for n in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def make_overlapping_corpus():
    rng = random.Random(2)
    boilerplate = random_words(rng, 20)
    long_doc = random_words(rng, 700)
    docs = [
        random_words(rng, rng.randrange(30))
        + boilerplate
        + random_words(rng, rng.randrange(30))
        for _ in range(60)
    ]
    docs += [
        apply_random_edits(rng, long_doc, n_edits) for n_edits in (0, 0, 5, 20, 60)
    ] + [long_doc[300 : 300 + n] for n in (12, 13, 14)]
    docs += [random_words(rng, 200, 2) for _ in range(12)]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in docs
    ]
    shuffled = rng.sample(
        texts + EDGE_CASE_TEXTS * 2, len(texts) + 2 * len(EDGE_CASE_TEXTS)
    )
    text = " ".join(random_words(rng, 30))
    edge_case_rows = [
        (None, texts[60]),
        (None, text),
        (500, text + " more"),
        *[(500, text), (2**63 - 1, text)] * 40,
    ]
    return [*enumerate(shuffled, -20), *edge_case_rows]


@pytest.mark.parametrize("window, hot_count", [(13, 2048), (13, 3), (4, 20), (1, 5)])
def test_matches_brute_force_regardless_of_anchor_routing(
    spark, small_blocks, window, hot_count
):
    rows = make_overlapping_corpus()
    docs = with_conflicting_columns(documents(spark, rows), "n_words", "removed")
    result = remove_repeated_passages(docs, window, hot_count).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result
    )
    assert actual == Counter(brute_force_dedup(rows, window))
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize("hot_count", [2048, 3])
def test_relay_routing_matches_brute_force_before_and_after_shuffle_loss(
    spark, through_relays, hot_count
):
    rows = make_overlapping_corpus()
    result = remove_repeated_passages(documents(spark, rows), hot_count=hot_count)
    for _ in range(2):
        actual = (
            (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
            for row in result.collect()
        )
        assert Counter(actual) == Counter(brute_force_dedup(rows, 13))
        simulate_shuffle_output_loss(spark)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ta  b\nc  y\n\nz b c d"),
        (3, "b c d "),
        (4, None),
        (5, "p q r p q r"),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "a b c d",
        " x\ty\n\nz ",
        "",
        None,
        "p q r p q r",
    ]
    assert [row.removed for row in result] == [[], [(1, 4), (6, 9)], [(0, 3)], [], []]


def test_recomputed_positions_are_consistent_after_shuffle_loss(spark, small_blocks):
    result = remove_repeated_passages(
        documents(spark, make_overlapping_corpus()), hot_count=10
    ).drop("removed")
    first_run = Counter(result.collect())
    simulate_shuffle_output_loss(spark)
    assert Counter(result.collect()) == first_run


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force_and_scans_texts_once(
    spark, medium_data, given_documents
):
    expected = brute_force_dedup(
        [(doc["doc_id"], doc["text"]) for doc in given_documents], 13
    )
    result = queries.repeated_passages(spark, medium_data)
    digests = Counter(
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in expected
    )
    assert Counter(row[:4] for row in result.collect()) == digests
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )
