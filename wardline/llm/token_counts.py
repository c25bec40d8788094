"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once. Totals, quantiles and token counts after truncation to any context limit are then derived
from the histogram's suffix sums. A corpus of ``n`` tokens has at most ``sqrt(2 * n) + 1`` distinct lengths (a few
million for the largest corpora), so the sums can be computed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, explode, greatest, lit, when

from wardline.errors import UsageError
from wardline.llm.tasks import map_texts
from wardline.llm.token_ids import TextEncoder
from wardline.llm.words import TokenIdCache


def with_token_count(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text (0 for null or empty text)."""
    cache = TokenIdCache()
    n_tokens = map_texts(
        docs.sparkSession,
        col("text"),
        lambda t: encoder.encode(t, cache).value_lengths(),
        "int",
    )
    return docs.withColumn("n_tokens", n_tokens.cast("long"))


def length_histogram(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return one row per ``length`` in tokens, with its document count ``n_docs`` and these aggregates:

    * ``docs_at_least`` and ``tokens_at_least``: totals for documents of this length or longer;
    * ``total_docs`` and ``total_tokens``: totals for all documents;
    * ``quantile``: the fraction of documents of this length or shorter;
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    Null and empty texts have length 0, duplicate rows are counted separately, and only ``text`` is read. Empty input
    produces an empty histogram.
    """
    lengths = with_token_count(docs.select("text"), encoder).select(
        col("n_tokens").alias("length")
    )
    counts = lengths.groupBy("length").agg(count("*").alias("n_docs"))
    suffix_window = Window.orderBy(desc("length")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_docs = F.sum("n_docs")
    n_tokens = F.sum(col("length") * col("n_docs"))
    sums = counts.select(
        "*",
        n_docs.over(suffix_window).alias("docs_at_least"),
        n_tokens.over(suffix_window).alias("tokens_at_least"),
        n_docs.over(full_window).alias("total_docs"),
        n_tokens.over(full_window).alias("total_tokens"),
    )
    quantile = (_count_shorter_docs() + col("n_docs")) / col("total_docs")
    return sums.withColumns(
        {
            "quantile": quantile,
            "truncated_tokens": _tokens_after_truncation(col("length")),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` covering at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise UsageError("Shares must lie between 0 and 1")
    exploded = histogram.withColumn(
        "share", explode(lit([str(p) for p in probabilities]).cast("array<string>"))
    )
    rank = greatest(
        ceil(col("share").cast("decimal(16, 15)") * col("total_docs")), lit(1)
    )
    contains_rank = (_count_shorter_docs() < rank) & (
        rank <= _count_shorter_docs() + col("n_docs")
    )
    return exploded.filter(contains_rank).select(col("share").cast("double"), "length")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count remaining tokens (``truncated_tokens``) and truncated documents (``docs_cut``) per context ``limit``."""
    exploded = histogram.withColumn(
        "limit", explode(lit(list(limits)).cast("array<long>"))
    )
    is_truncated = col("length") > col("limit")
    tokens = when(is_truncated, _tokens_after_truncation(col("limit"))).otherwise(
        col("total_tokens")
    )
    n_truncated = when(is_truncated, col("docs_at_least")).otherwise(0)
    return exploded.groupBy("limit").agg(
        F.min(tokens).alias("truncated_tokens"), F.max(n_truncated).alias("docs_cut")
    )


def _count_shorter_docs() -> Column:
    return col("total_docs") - col("docs_at_least")


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the total token count if documents of at least this row's length are truncated to ``limit``."""
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")
