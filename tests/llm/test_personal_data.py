"""All addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wardline.llm import queries
from wardline.llm.crf import Crf, TokenSequences
from wardline.llm.personal_data import (
    fit_tagger,
    find_pattern_spans,
    with_personal_data,
)
from wardline.llm.personal_data_examples import generate_synthetic_examples

SPANS_SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"


def plain_pattern_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_card(value):
        doubled = "".join(
            str(int(digit) << i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19 and sum(map(int, doubled)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def tiny_field():
    """Return two random token sequences and a function that scores every possible CRF labelling of them."""
    rng = np.random.default_rng(0)
    tokens = TokenSequences(
        rng.integers(0, 4, 10),
        np.arange(0, 11, 2),
        np.ones((5, 3), bool),
        np.array([0, 1, 5]),
    )
    tokens.allowed[2, 1] = False

    def score_all(params):
        model = Crf(params[:4], params[4:])
        emissions = model.emissions(tokens)
        paths = {
            labels: [0, labels[0], 0, *labels[1:], 0]
            for labels in itertools.product(range(3), repeat=5)
        }
        return {
            y: emissions[range(5), y].sum() + model.transitions[p[:-1], p[1:]].sum()
            for y, p in paths.items()
        }

    return tokens, score_all


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_labels(tiny_field, seed):
    (tokens, score_all), params = tiny_field, np.random.default_rng(seed).normal(
        size=(7, 3)
    )
    scores = score_all(params)
    assert tuple(Crf(params[:4], params[4:]).decode(tokens)) == max(
        scores, key=scores.get
    )


def test_log_likelihood_gradient_matches_finite_differences(tiny_field):
    (tokens, score_all), params, labels = (
        tiny_field,
        np.random.default_rng(9).normal(size=(7, 3)),
        (1, 0, 2, 2, 1),
    )

    def log_likelihood(weights):
        scores = score_all(weights)
        return scores[labels] - np.logaddexp.reduce(list(scores.values()))

    steps = 1e-6 * np.eye(21).reshape(21, 7, 3)
    expected = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    gradient = Crf(params[:4], params[4:]).gradient(tokens, np.array(labels))
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"ab@@..._+- ()1907",
        "255",
        "256",
        ".1.",
        "a.b",
        "4111 1111 1111 1111",
        "+49 30 1234567",
        "é",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    expected = list(map(plain_pattern_spans, texts))
    assert [list(find_pattern_spans(text)) for text in texts] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    tagged = tagger.tag(pa.array([row.text for row in examples]))
    predicted = {(i, *span) for i, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masks_tagger_and_pattern_spans_but_not_other_numbers(spark, tagger):
    masked = {
        "\U0001f600 écrivez à jo.7@mail.example.org, merci": "\U0001f600 écrivez à [EMAIL], merci",
        "ça: call (202) 555-0143. Or +1 (202) 555-0188!": "ça: call [PHONE]. Or [PHONE]!",
        "right 4111 1111 1111 1111 and mistyped 4111111111111112.": "right [CARD] and mistyped [CARD].",
        "number (078-05-1120) from 192.0.2.17": "number ([NATIONAL_ID]) from [IP]",
        "two kinds at once root@192.0.2.1": "two kinds at once [EMAIL]",
    }
    clean_texts = [
        "Version 2.0. of 2024-05-17 costs $1,200 or 19.99 at 10:45",
        "chapter 3, pages 10-12 (1998)",
    ]
    result = with_personal_data(
        documents(spark, enumerate([*masked, *clean_texts])), tagger
    ).collect()
    assert [row.masked for row in result] == [*masked.values(), *clean_texts]
    assert result[0].spans == [("email", 12, 33, True)]
    assert result[1].spans == [("phone", 9, 23, False), ("phone", 28, 45, True)]
    assert result[4].spans == [("email", 18, 32, True), ("ip", 23, 32, True)]


def test_tagger_learns_custom_entity_types(spark):
    names = ("Ann Lee", "Omar Haddad", "Li Wu")
    examples = [
        (f"we met {name} today", [("person", 7, 7 + len(name))]) for name in names
    ]
    examples += [
        ("Then we met nobody", None),
        (None, []),
        ("Odd one", [None, ("person", None, 3)]),
    ]
    tagger = fit_tagger(spark.createDataFrame(examples, SPANS_SCHEMA))
    assert tagger.tag(pa.array(["Later they saw Kim Novak there"])) == [
        [("person", 15, 24)]
    ]


def test_patterns_apply_without_training_examples(spark):
    tagger = fit_tagger(spark.createDataFrame([], SPANS_SCHEMA))
    assert (
        with_personal_data(documents(spark, [(1, "at 192.0.2.1")]), tagger)
        .first()
        .masked
        == "at [IP]"
    )


def test_handles_edge_case_rows(spark, small_blocks, tagger):
    texts = EDGE_CASE_TEXTS * 2 + [
        "a" * 200_000 + "@",
        "7" * 200_000 + ".1.1.1",
        "word " * 50_000 + "192.0.2.1",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "spans", "masked"
    )
    result = with_personal_data(docs, tagger).collect()
    assert [(row.masked, row.spans) for row in result[:-3]] == [
        (text, []) for text in texts[:-3]
    ]
    assert [span for row in result[-3:] for span in row.spans if span.by_pattern] == [
        ("ip", 250_000, 250_009, True)
    ]
    assert preserves_conflicting_columns(result)
    assert with_personal_data(documents(spark, []), tagger).collect() == []


def test_job_reports_pattern_spans_without_flagging_clean_documents(
    spark, medium_data, given_documents
):
    result = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_data).collect()
    }
    assert len(result) == len(given_documents)
    for doc in given_documents:
        row, spans = result[doc["doc_id"]], plain_pattern_spans(doc["text"])
        verified = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(verified).encode()).hexdigest()
        )
        unverified = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b[0-9]{16}\b", doc["text"])
        ]
        assert (
            set(verified + unverified) <= set(row.spans.split(","))
            if verified or unverified
            else row.spans == ""
        )
