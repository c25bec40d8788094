import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from wardline.errors import UsageError
from wardline.llm import queries, words
from wardline.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from wardline.llm.token_ids import TextEncoder, tokenizer_file


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_histogram(lengths):
    return {
        (
            length,
            n_docs,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, n_docs in Counter(lengths).items()
    }


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_file(queries.COUNTING_TOKENIZER))


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    # Synthetic fragments that produce token boundary edge cases when concatenated.
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x00\u0085\u00a0\u2003\u0301é×Σ梦.,'1",
        "  ",
        "'s",
        "'LL",
        "The",
    ]
    fragments += ["ing", "a", "<|endoftext|>", "\U0001f600", " ", " ", "ß", "İ"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)
    ]
    assert TextEncoder.from_file(tokenizer_file(name)).encode(
        pa.array(texts)
    ).to_pylist() == reference_token_ids(name, texts)


@pytest.mark.parametrize("capacity", [0, 100, 10**6])
def test_cache_does_not_change_token_ids(encoder, monkeypatch, capacity):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", capacity)
    cache = words.TokenIdCache()
    for texts in (
        ["one two three"],
        [None],
        ["four two", "five one two"],
        ["four two"],
        EDGE_CASE_TEXTS,
    ):
        assert encoder.encode(pa.array(texts, pa.string()), cache) == encoder.encode(
            pa.array(texts, pa.string())
        )


def test_tokenizer_with_cross_word_merges_requires_full_text_encoding(tmp_path):
    path = str(tmp_path / "joining.json")
    Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).save(path)
    with pytest.raises(UsageError, match="by_word=False"):
        TextEncoder.from_file(path)
    assert TextEncoder.from_file(path, by_word=False).encode(
        pa.array(["e e", None])
    ).to_pylist() == [[2, 0], []]


def test_histogram_gives_exact_truncated_totals_and_quantiles(
    spark, small_blocks, encoder
):
    texts = EDGE_CASE_TEXTS + ["one", "two"] + ["word " * n for n in range(9)]
    lengths = sorted(map(len, reference_token_ids(queries.COUNTING_TOKENIZER, texts)))
    histogram = length_histogram(
        with_conflicting_columns(
            documents(spark, [(None, t) for t in texts]), "length"
        ),
        encoder,
    )
    assert set(histogram.collect()) == expected_histogram(lengths)

    limits = [*range(12), 3000, 10**12]
    expected = {
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    }
    assert set(truncated_totals(histogram, limits).collect()) == expected
    ranks = {0: 1, 0.1: 2, 0.11: 3, 0.35: 7, 0.9: 18, 0.95: 19, 1: 20}
    assert dict(length_quantiles(histogram, ranks).collect()) == {
        q: lengths[rank - 1] for q, rank in ranks.items()
    }


def test_handles_empty_input(spark, encoder):
    histogram = length_histogram(documents(spark, []), encoder)
    assert all(
        df.isEmpty()
        for df in (
            histogram,
            truncated_totals(histogram, [5]),
            length_quantiles(histogram, [1]),
        )
    )


def test_job_matches_reference_tokenizer(spark, medium_data, given_documents):
    lengths = list(
        map(
            len,
            reference_token_ids(
                queries.COUNTING_TOKENIZER, [doc["text"] for doc in given_documents]
            ),
        )
    )
    assert set(
        queries.token_length_histogram(spark, medium_data).collect()
    ) == expected_histogram(lengths)
