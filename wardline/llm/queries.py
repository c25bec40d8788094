"""Jobs that run the corpus operators on the ``documents`` and ``embeddings`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    transform,
    trim,
    zeroifnull,
)

from wardline.llm import packing, personal_data, sentence_pieces, token_counts, top_k
from wardline.llm.fingerprints import with_fingerprint
from wardline.llm.jaccard_join import JaccardJoin
from wardline.llm.language_id import LanguageProfiles, with_languages
from wardline.llm.language_model import NgramModel
from wardline.llm.personal_data_examples import generate_synthetic_examples
from wardline.llm.piece_transducer import PieceTransducer
from wardline.llm.substring_dedup import remove_repeated_passages
from wardline.llm.token_ids import TextEncoder, tokenizer_file
from wardline.llm.vocabulary import Vocabulary
from wardline.sources.tables import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    transducer = PieceTransducer.from_file(
        tokenizer_file(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded_df = sentence_pieces.with_piece_ids(
        read_documents(spark, data_dir), transducer, verify=True
    )
    n_tokens = zeroifnull(array_size("ids")).cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "round_trip")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of matches with shingle Jaccard similarity >= 0.8."""
    return (
        JaccardJoin()
        .with_classes(read_documents(spark, data_dir))
        .select("doc_id", "class_id", "n_links")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and return the removals and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), window=13
    )
    clean_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(clean_text, 256).alias("kept_sha256"),
        "removed",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, training on 80% of the labels and holding out the rest to measure accuracy."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_in_fold(0))
    profiles = LanguageProfiles.fit(docs.filter(~col("held_out")))
    return with_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return document counts by token length, with the totals, quantile and truncated total at each length."""
    encoder = TextEncoder.from_file(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    return token_counts.length_histogram(read_documents(spark, data_dir), encoder)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on 80% of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", _is_in_fold(1).alias("held_out")
    )
    vocabulary = Vocabulary.fit(docs.filter(~col("held_out")))
    encoded_df = vocabulary.encode(docs)
    scored_df = NgramModel.fit(encoded_df.filter(~col("held_out")), vocabulary).score(
        encoded_df
    )
    train_tokens = lit(vocabulary.totals.n_tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = top_k.quantise(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_k.top_k_by_inner_product(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated pattern matches."""
    tagger = personal_data.fit_tagger(generate_synthetic_examples(spark))
    pii_df = personal_data.with_personal_data(read_documents(spark, data_dir), tagger)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            array_size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    counts = map(count_spans, personal_data.PATTERN_KINDS)
    return pii_df.select(
        "doc_id", *counts, digest, serialize_spans(col("spans")).alias("spans")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 4,096-token sequences, with a checksum in place of its token ids."""
    chunks = get_document_chunks(read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint per document for estimating pairwise similarity without the original text."""
    return with_fingerprint(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def get_document_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoder = TextEncoder.from_file(tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    return packing.chunk_documents(docs, encoder, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def _is_in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five deterministic folds. A null id matches no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


JOBS = (
    sentence_piece_ids,
    near_duplicate_classes,
    repeated_passages,
    document_languages,
    token_length_histogram,
    language_model_scores,
    nearest_embeddings,
    personal_data_spans,
    packed_documents,
    document_fingerprints,
)
