import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks
from wardline.storage import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = [
    "score",
    "lang_pred",
    "class_id",
    "n_links",
    "n_removed",
    "removed",
    "spans",
    "masked",
    "length",
]


def generate_text(rng, letters, n_words):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n_words))


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    first, second, suffix, unlabelled = (
        generate_text(rng, "abcdefg", 200) for _ in range(4)
    )
    shared_prefix = " ".join(first.split()[:60])
    # The email address is synthetic.
    texts = {
        1: (first, "aa"),
        2: (generate_text(rng, "mnopqrs", 200), "mm"),
        3: (generate_text(rng, "tuvwxyz", 200), "tt"),
        4: ("12345 !!!", "aa"),
        5: (
            " ".join(
                generate_text(rng, letters, 50)
                for letters in ("abcdefg", "mnopqrs", "tuvwxyz")
            ),
            None,
        ),
        6: (first + " abcde", "aa"),
        7: (f"{shared_prefix} {suffix}", "aa"),
        8: (shared_prefix, "aa"),
        9: (f"{second} abc@example.com", "aa"),
        10: (unlabelled, None),
    }
    rows = [
        (doc_id, text, lang, None, len(text)) for doc_id, (text, lang) in texts.items()
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1], SCHEMA), *RESULT_COLUMNS
    )
    expected_dtypes, output = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        output[name] = docs.orderBy("doc_id").collect()
        assert docs.dtypes == expected_dtypes and preserves_conflicting_columns(
            output[name]
        )
        assert all(
            row.n_chars == len(row.text)
            and {row[c] for c in RESULT_COLUMNS} == {"mine"}
            for row in output[name]
        )

    assert [row.doc_id for row in output["language_id"]] == [1, 1, 2, 3, 6, 7, 8, 9, 10]
    assert [row.doc_id for row in output["near_duplicates"]] == [1, 2, 3, 7, 8, 9, 10]
    assert [row.doc_id for row in output["substring_dedup"]] == [1, 2, 3, 7, 9, 10]
    expected_texts = [
        first,
        texts[2][0],
        texts[3][0],
        suffix,
        f"{second} [EMAIL]",
        unlabelled,
    ]
    assert [row.text for row in output["personal_data"]] == expected_texts
    packed = corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    assert Counter(row[:5] for row in packed) == Counter(
        reference_chunks(zip([1, 2, 3, 7, 9, 10], expected_texts), 4096)
    )


@pytest.mark.parametrize(
    "stage, n_kept",
    [
        (corpus_pipeline.keep_identified_languages, 5),
        (corpus_pipeline.drop_near_duplicates, 9),
        (corpus_pipeline.cut_repeated_passages, 9),
        (corpus_pipeline.mask_personal_data, 9),
    ],
)
def test_edge_case_texts_with_null_metadata_are_not_modified(spark, stage, n_kept):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    output_counts = Counter(
        map(
            tuple, stage(spark, spark.createDataFrame(rows, SCHEMA), "unused").collect()
        )
    )
    assert output_counts <= Counter(rows) and output_counts.total() == n_kept


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_removes_duplicates_and_retains_most_documents(
    spark, medium_data, given_documents
):
    texts = {doc["doc_id"]: doc["text"] for doc in given_documents}
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, medium_data).collect()
    }
    assert (
        0.85 * len(texts)
        < len(retained_ids)
        == len({texts[doc_id] for doc_id in retained_ids})
    )
