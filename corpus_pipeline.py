"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last preserve the
input schema and update ``n_chars`` where the text has changed. Every stage accepts an empty DataFrame, and extra
columns are passed through regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from wardline.llm import personal_data
from wardline.llm.jaccard_join import JaccardJoin
from wardline.llm.language_id import LanguageProfiles, with_languages
from wardline.llm.packing import pack_chunks
from wardline.llm.personal_data_examples import generate_synthetic_examples
from wardline.llm.queries import SEQUENCE_TOKENS, get_document_chunks, read_documents
from wardline.llm.substring_dedup import remove_repeated_passages
from wardline.llm.tasks import (
    pack_columns,
    materialize_and_clean_shuffles,
    unpack_columns,
)

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mainly in one of the languages learned from the ``lang`` labels.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are still classified by their text.
    If no document is labelled, no languages can be learned, so every document that contains a letter is kept.
    """
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = with_languages(docs.select("text", pack_columns(docs)), profiles)
    return unpack_columns(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs.columns, {}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Texts with no words are never treated as duplicates and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a smaller id, and drop documents that lose every word.

    Rows with a null text or id are unchanged, and rows that share an id are not deduplicated against each other.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", pack_columns(docs, "text"))
    )
    has_words_left = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _replace_text(
        cleaned_df.filter(has_words_left), docs, col("text"), col("n_removed") > 0
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders such as ``[EMAIL]``. All rows are kept; null texts stay null."""
    tagger = personal_data.fit_tagger(generate_synthetic_examples(spark))
    tagged_df = personal_data.with_personal_data(
        docs.select("text", pack_columns(docs, "text")), tagger
    )
    return _replace_text(tagged_df, docs, col("masked"), array_size("spans") > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4,096-token sequence.

    Null texts are treated as empty, and every row is packed regardless of id. The only input column kept is ``doc_id``.
    """
    return pack_chunks(get_document_chunks(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(
    packed_df: DataFrame, docs: DataFrame, text: Column, has_changed: Column
) -> DataFrame:
    updated_columns = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(has_changed, length).otherwise(
            col("carried.n_chars")
        )
    return unpack_columns(packed_df, docs.columns, updated_columns)
