import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from wardline.errors import UsageError
from wardline.llm import queries
from wardline.llm.piece_transducer import PieceTransducer
from wardline.llm.sentence_pieces import with_decoded_text, with_piece_ids
from wardline.llm.token_ids import tokenizer_file


def load_model():
    return ModelProto.FromString(
        Path(tokenizer_file(queries.SENTENCEPIECE_MODEL)).read_bytes()
    )


def make_processor(model):
    return SentencePieceProcessor(model_proto=model.SerializeToString())


@pytest.fixture(scope="module")
def transducer():
    return PieceTransducer(load_model())


@pytest.fixture(scope="module")
def processor():
    return make_processor(load_model())


@pytest.fixture(scope="module")
def jumbled_texts():
    """Generate synthetic texts by concatenating random pieces, so merges compete across piece boundaries."""
    rng = random.Random(0)
    pieces = [piece.piece.replace("▁", " ") for piece in load_model().pieces]
    edge_cases = [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "▁",
        "a",
        "aaa",
        "===",
        "..",
        "\U0001f9ff",
        "๛",
    ]
    pools = [pieces, pieces[259:900], edge_cases]
    return [
        "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(25)))
        for _ in range(4000)
    ]


def test_bpe_encoding_matches_sentencepiece(transducer, processor, jumbled_texts):
    texts = jumbled_texts + EDGE_CASE_TEXTS[1:]
    assert transducer.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


@pytest.mark.parametrize(
    "squeeze, prefix", [(True, True), (True, False), (False, False)]
)
def test_normaliser_respects_model_settings(jumbled_texts, squeeze, prefix):
    model = load_model()
    (
        model.normalizer_spec.remove_extra_whitespaces,
        model.normalizer_spec.add_dummy_prefix,
    ) = (squeeze, prefix)
    encoded = PieceTransducer(model).encode(pa.array(jumbled_texts))
    assert encoded.to_pylist() == make_processor(model).encode(jumbled_texts)


def test_unigram_encoding_matches_sentencepiece(jumbled_texts):
    model, rng = load_model(), random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.randint(8, 40) / 4
    encoded = PieceTransducer(model).encode(pa.array(jumbled_texts))
    assert encoded.to_pylist() == make_processor(model).encode(jumbled_texts)


def test_rejects_model_without_byte_fallback():
    model = load_model()
    model.trainer_spec.byte_fallback = False
    with pytest.raises(UsageError, match="no byte fallback"):
        PieceTransducer(model)


def test_edge_case_rows_round_trip(spark, small_blocks, transducer, processor):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    result = with_decoded_text(with_piece_ids(docs, transducer), transducer).collect()
    assert [(row.doc_id, row.decoded) for row in result] == rows
    assert [row.ids for row in result] == [
        None if text is None else processor.encode(text) for _, text in rows
    ]
    assert preserves_conflicting_columns(result)
    assert (
        with_decoded_text(
            with_piece_ids(documents(spark, []), transducer), transducer
        ).collect()
        == []
    )


def test_verify_flags_texts_changed_by_normalisation(spark, transducer):
    encoded = with_piece_ids(
        documents(spark, enumerate([None, "", " a  b", "a▁b"])), transducer, verify=True
    )
    assert [row.round_trip for row in encoded.collect()] == [True, True, True, False]


def test_decode_handles_control_and_invalid_ids(spark, transducer, processor):
    word_id = processor.piece_to_id("▁the")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [
        [1, word_id, word_id, 2],
        [word_id, None, -5, 10**6],
        [invalid_byte_id],
        [],
        [1],
    ]
    encoded = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row.decoded for row in with_decoded_text(encoded, transducer).collect()]
    assert decoded == ["the the", "the" + " ⁇ " * 3, "\ufffd", "", ""]


def test_job_matches_sentencepiece(spark, medium_data, given_documents, processor):
    result = {
        row.doc_id: row
        for row in queries.sentence_piece_ids(spark, medium_data).collect()
    }
    assert len(result) == len(given_documents)
    for doc in given_documents:
        ids = processor.encode(doc["text"])
        assert tuple(result[doc["doc_id"]]) == (doc["doc_id"], ids, len(ids), True)
