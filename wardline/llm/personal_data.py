"""Detect and mask personally identifiable information (PII).

Four strict regex patterns detect values that can be validated: email addresses, IPv4 addresses, card numbers that pass
the Luhn check and international phone numbers. A conditional random field (CRF) over word shapes detects what they
miss, such as national phone formats, mistyped card numbers, and national ID and account numbers.
"""

import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from wardline.llm.shape_tagger import ShapeTagger, Span
from wardline.llm.tasks import map_texts, to_structs

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)
_RESULT_TYPE = "struct<spans: array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, masked: string>"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns also match their leading character run alone, which the validator then rejects. Otherwise
# the regex engine would retry a long non-matching run from every position, taking quadratic time.
_PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (".", re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ip_address),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def fit_tagger(train_df: DataFrame, max_examples: int = 2000) -> ShapeTagger:
    """Train a tagger on ``text`` and its labelled ``spans`` (``kind``, plus ``start`` and ``end`` in code points).

    Input with more than ``max_examples`` rows is sampled by hash. Null texts and incomplete spans are skipped.
    """
    valid_df = train_df.select("text", "spans").filter(col("text").isNotNull())
    examples = valid_df.orderBy(xxhash64("text", "spans")).take(max_examples)
    labels = [
        [Span(span.kind, span.start, span.end) for span in row.spans or () if span]
        for row in examples
    ]
    return ShapeTagger.fit(
        [row.text for row in examples],
        [[s for s in spans if None not in s] for spans in labels],
    )


def with_personal_data(docs: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Add ``spans`` (PII detected in the full text) and ``masked`` (the text with PII replaced by ``[KIND]``).

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag. All pattern
    spans are kept, even where different kinds overlap; tagger spans are added unless pattern spans fully cover them.
    Spans are sorted by kind (pattern kinds first) and then by start. Overlapping spans are merged for masking.
    A null text has no spans and stays null, and identical texts produce identical results.
    Other columns are preserved unless an output column has the same name. Empty input yields empty output.
    """
    result = map_texts(
        docs.sparkSession,
        col("text"),
        lambda texts: _detect_and_mask(texts, tagger),
        _RESULT_TYPE,
    )
    return docs.withColumns(
        {"spans": result["spans"], "masked": coalesce(result["masked"], "text")}
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind, skipping those that fail validation."""
    for kind, (required_substring, pattern, is_valid) in _PATTERNS.items():
        if required_substring in text:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _detect_and_mask(texts: pa.Array, tagger: ShapeTagger) -> pa.Array:
    """Return the PII spans and masked form of each text. The masked form is null if no PII is found."""
    predictions = tagger.tag(texts)
    may_match = (
        pc.match_substring_regex(texts, "[0-9@]")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    spans = [[] for _ in predictions]
    masked = [None] * len(predictions)
    for row in np.flatnonzero(
        may_match | np.array([bool(row_spans) for row_spans in predictions])
    ).tolist():
        text = texts[row].as_py()
        pattern_spans = list(find_pattern_spans(text))
        is_covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            is_covered[span.start : span.end] = True
        tagger_spans = [
            span
            for span in predictions[row]
            if not is_covered[span.start : span.end].all()
        ]
        if pattern_spans or tagger_spans:
            flagged_spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in tagger_spans
            ]
            spans[row] = sorted(
                flagged_spans, key=lambda span: (kinds.index(span[0]), *span[1:])
            )
            masked[row] = _mask_spans(text, pattern_spans + tagger_spans)
    return to_structs(
        spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        masked=pa.array(masked, pa.string()),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    spans = sorted(spans, key=lambda span: (span.start, -span.end))
    running_max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    leading_spans = [
        (span, prev_end)
        for span, prev_end in zip(spans, running_max_ends)
        if span.start >= prev_end
    ]
    parts = (
        f"{text[prev_end : span.start]}[{span.kind.upper()}]"
        for span, prev_end in leading_spans
    )
    return "".join(parts) + text[running_max_ends[-1] :]
