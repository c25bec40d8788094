"""Small synthetic corpora and reference helpers shared across tests."""

import random
import re

from pyspark.sql.functions import expr, lit

# Synthetic edge cases: null, blank, unusual and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "12345 !!! 67",
    "café cafe\u0301 no\u00a0break \u2003wide\u2003 梦の中 \U0001f600 nul\x00inside İΣ",
    "x" * 5000,
    "again " * 3000,
]

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = [
    "block",
    "target",
    "payload",
    "carried",
    "node",
    "component",
    "group",
    "place",
    "content",
    "a.b",
]


def documents(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df, *output_columns):
    """Add columns with conflicting names, plus a struct of the types that are hardest to round-trip through Arrow."""
    nested = expr(
        "named_struct('at', timestamp_seconds(5), 'tags', map('k', array(1.5)), 'day', DATE '2025-01-01')"
    )
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *output_columns]}
        | {"nested": nested}
    )


def preserves_conflicting_columns(rows):
    values_preserved = all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return values_preserved and all(
        (row.nested.at.timestamp(), row.nested.tags) == (5, {"k": [1.5]})
        for row in rows
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"e{rng.randrange(10**9)}"
    return edited_words
