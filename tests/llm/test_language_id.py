import zlib

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from wardline.errors import UsageError
from wardline.llm import queries
from wardline.llm.language_id import MAX_LANGUAGES, LanguageProfiles, with_languages


@pytest.fixture(scope="module")
def profiles(spark, medium_data):
    return LanguageProfiles.fit(
        queries.read_documents(spark, medium_data).filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen_words(given_documents):
    words_by_lang = {}
    for doc in given_documents:
        if doc["doc_id"] % 2:
            words_by_lang.setdefault(doc["lang"], []).extend(
                split_words(doc["text"])[20:60]
            )
    return words_by_lang


def test_identifies_language_of_held_out_documents(spark, medium_data, given_documents):
    result = {
        row.doc_id: row
        for row in queries.document_languages(spark, medium_data).collect()
    }
    held_out = [
        doc
        for doc in given_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        row.doc_id for row in result.values() if row.held_out
    }
    assert sum(
        result[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.99 * len(held_out)
    assert len(result) == len(given_documents) and all(
        0 <= row.score <= 1 for row in result.values()
    )


@pytest.mark.parametrize(
    "mixture",
    [{"de": 1.0}, {"fr": 0.7, "es": 0.3}, {"en": 0.5, "de": 0.35, "fr": 0.15}],
)
def test_recovers_language_mixture_without_false_positives(
    spark, profiles, unseen_words, mixture
):
    text = " ".join(
        word
        for lang, share in mixture.items()
        for word in unseen_words[lang][: round(600 * share)]
    )
    row = with_languages(documents(spark, [(1, text)]), profiles).first()
    assert [language.lang for language in row.languages] == list(mixture)
    assert dict(row.languages) == pytest.approx(mixture, abs=0.04)
    assert (row.lang_pred, row.score) == (
        row.languages[0].lang,
        pytest.approx(row.languages[0].proportion),
    )


def test_single_foreign_word_does_not_add_a_language(spark, profiles, unseen_words):
    text = " ".join(unseen_words["en"][:300] + unseen_words["de"][:1])
    assert with_languages(
        documents(spark, [(1, text)]), profiles
    ).first().languages == [("en", 1.0)]


def test_handles_edge_case_rows(spark, small_blocks, profiles):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "lang",
    )
    result = with_languages(docs, profiles).collect()
    assert result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) :]
    for row in result:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in profiles.languages
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert preserves_conflicting_columns(result)
    assert with_languages(documents(spark, []), profiles).collect() == []


@pytest.mark.parametrize(
    "labelled, expected",
    [
        ([], ("und", 0)),
        ([("aa", None), (None, "text")], ("und", 0)),
        ([("aa", "")], ("aa", 1)),
        ([("zz", "same text"), ("aa", "same text")], ("aa", 0.5)),
    ],
)
def test_handles_sparse_or_tied_labels(spark, labelled, expected):
    profiles = LanguageProfiles.fit(
        spark.createDataFrame(labelled, "lang string, text string")
    )
    row = with_languages(documents(spark, [(1, "some text")]), profiles).first()
    assert (row.lang_pred, row.score) == pytest.approx(expected)


def test_fit_rejects_too_many_distinct_labels(spark):
    with pytest.raises(UsageError, match="languages"):
        LanguageProfiles.fit(
            spark.range(MAX_LANGUAGES + 1).select(
                col("id").alias("lang"), lit("a").alias("text")
            )
        )
