"""Span tagging with a conditional random field (CRF) over word-shape features.

A word shape preserves punctuation and maps digits to ``9`` and letters to ``a`` or ``A``. The model never sees the
original words, so it retains no personal data from the training set and is language-independent.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardline.llm import arrays
from wardline.llm.crf import OUTSIDE_LABEL, Crf, TokenSequences
from wardline.llm.words import WHITESPACE, Words

_SEPARATORS = WHITESPACE + b"!\"#$%&'*,;<=>?[\\]^`{|}~"
_TRAILING_PUNCTUATION = "-./:_"
_AREA_CODE_PATTERN = re.compile(r"\(\+?9{1,5}\)")
_LOWER_CASE = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_BYTE_TO_SHAPE = bytes.maketrans(
    _LOWER_CASE + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LOWER_CASE) + b"A" * 26 + b"9" * 10,
)
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_BOUNDARY_MARKER = "|"
# A token's class is the first of these markers found in its shape; the empty marker covers punctuation-only tokens.
_CLASS_MARKERS = ("@", "9", "A", "a", "")
_TOKENS_PER_BATCH = 20_000


class Span(NamedTuple):
    """A labeled text span with half-open ``[start, end)`` offsets in code points."""

    kind: str
    start: int
    end: int


class _TokenShapeBatch:
    """A batch of tokenized texts, with each token encoded as a shape ID."""

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.from_binary_array(texts)
        shape_bytes = np.frombuffer(data.tobytes().translate(_BYTE_TO_SHAPE), np.uint8)
        self.words = Words(arrays.to_binary_array(shape_bytes, offsets), _SEPARATORS)
        distinct_shapes, self.shape_numbers = self.words.distinct()
        self.shapes = distinct_shapes.cast(pa.string()).to_pylist()
        classes = [
            next(i for i, marker in enumerate(_CLASS_MARKERS) if marker in shape)
            for shape in self.shapes
        ]
        self.classes = np.array(classes, np.int8)[self.shape_numbers]
        self._cores = np.array(
            [_get_trimmed_bounds(shape) for shape in self.shapes], np.int64
        ).reshape(-1, 2)
        self._continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def extents(self, token_indices: np.ndarray) -> np.ndarray:
        """Return each token's (start, end) code point offsets within its text, excluding surrounding punctuation."""
        offsets = (
            self.words.starts[token_indices, None]
            + self._cores[self.shape_numbers[token_indices]]
        )
        text_starts = self.words.text_bounds[
            self.words.text_numbers[token_indices], None
        ]
        return self._code_points_before(offsets) - self._code_points_before(text_starts)

    def features(
        self, token_indices: np.ndarray, feature_ids: dict[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened known feature IDs and per-token offsets. Each context position has its own ID range."""
        text_idx = self.words.text_numbers[token_indices, None]
        context = token_indices[:, None] + _CONTEXT_OFFSETS
        in_bounds = (context >= self.words.bounds[text_idx]) & (
            context < self.words.bounds[text_idx + 1]
        )
        shape_ids, inverse = np.unique_inverse(
            np.where(
                in_bounds, self.shape_numbers.take(context, mode="clip"), -1
            ).ravel()
        )
        shapes = (
            self.shapes[shape_id] if shape_id >= 0 else _BOUNDARY_MARKER
            for shape_id in shape_ids
        )
        known_ids = [
            [feature_ids[name] for name in _feature_names(shape) if name in feature_ids]
            for shape in shapes
        ]
        features, offsets = arrays.from_list_array(
            pa.array(known_ids, pa.list_(pa.int64())).take(inverse)
        )
        return (
            features
            + arrays.segment_ids(offsets) % len(_CONTEXT_OFFSETS) * len(feature_ids),
            offsets[:: len(_CONTEXT_OFFSETS)],
        )

    def _code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)


@dataclass(frozen=True)
class ShapeTagger:
    """A BIO tagger in which label ``2 * k + 1`` begins a span of kind ``k`` and label ``2 * k + 2`` continues it.

    Each token is restricted to the labels seen for its class in training. A class that is always labeled outside
    (typically plain words) breaks the CRF chain, so decoding the segments between such tokens is equivalent to
    decoding the full text.
    """

    kinds: list[str]
    feature_numbers: dict[str, int]
    labels_of_class: np.ndarray
    crf: Crf

    @classmethod
    def fit(
        cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]
    ) -> "ShapeTagger":
        """Train on fully annotated texts. Any token that overlaps a span is labeled as part of it."""
        batch = _TokenShapeBatch(pa.array(texts, pa.string()))
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        starts, ends = batch.extents(np.arange(len(batch.words))).T
        labels = np.full(len(batch.words), OUTSIDE_LABEL)
        for start, end, text_spans in zip(
            batch.words.bounds, batch.words.bounds[1:], spans
        ):
            for span in text_spans:
                tokens = start + np.flatnonzero(
                    (starts[start:end] < span.end) & (ends[start:end] > span.start)
                )
                labels[tokens] = 2 * kinds.index(span.kind) + 2
                labels[tokens[:1]] -= 1

        allowed_labels = np.zeros((len(_CLASS_MARKERS), 2 * len(kinds) + 1), bool)
        allowed_labels[:, OUTSIDE_LABEL] = allowed_labels[batch.classes, labels] = True
        feature_names = sorted(
            {
                name
                for shape in [_BOUNDARY_MARKER, *batch.shapes]
                for name in _feature_names(shape)
            }
        )
        feature_ids = {name: i for i, name in enumerate(feature_names)}
        indices, tokens = _build_token_sequences(
            batch,
            *_find_candidate_segments(batch, allowed_labels),
            feature_ids,
            allowed_labels,
        )
        return cls(
            kinds,
            feature_ids,
            allowed_labels,
            Crf.fit(tokens, labels[indices], len(_CONTEXT_OFFSETS) * len(feature_ids)),
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by position."""
        batch = _TokenShapeBatch(texts)
        labels = np.full(len(batch.words), OUTSIDE_LABEL, np.int16)
        starts, ends = _find_candidate_segments(batch, self.labels_of_class)
        for chunk in arrays.slices(np.cumsum(ends - starts) // _TOKENS_PER_BATCH):
            indices, tokens = _build_token_sequences(
                batch,
                starts[chunk],
                ends[chunk],
                self.feature_numbers,
                self.labels_of_class,
            )
            labels[indices] = self.crf.decode(tokens)

        kind_ids = (labels - 1) // 2
        starts, ends = arrays.mask_to_intervals(
            labels != OUTSIDE_LABEL,
            kind_ids,
            np.cumsum(labels & 1),
            batch.words.text_numbers,
        )
        char_starts = batch.extents(starts)[:, 0]
        char_ends = batch.extents(ends - 1)[:, 1]
        span_columns = (
            batch.words.text_numbers[starts],
            kind_ids[starts],
            char_starts,
            char_ends,
        )
        spans = [[] for _ in range(len(texts))]
        for text_idx, kind_id, start, end in np.column_stack(span_columns).tolist():
            spans[text_idx].append(Span(self.kinds[kind_id], start, end))
        return spans


def _find_candidate_segments(
    batch: _TokenShapeBatch, allowed_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of tokens that have more than one allowed label."""
    return arrays.mask_to_intervals(
        (allowed_labels.sum(axis=1) > 1)[batch.classes], batch.words.text_numbers
    )


def _build_token_sequences(
    batch: _TokenShapeBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    feature_ids: dict[str, int],
    allowed_labels: np.ndarray,
) -> tuple[np.ndarray, TokenSequences]:
    indices = arrays.concat_ranges(starts, ends - starts)
    label_mask = allowed_labels[batch.classes[indices]]
    return indices, TokenSequences(
        *batch.features(indices, feature_ids),
        label_mask,
        arrays.lengths_to_offsets(ends - starts),
    )


def _get_trimmed_bounds(shape: str) -> tuple[int, int]:
    """Return token bounds without trailing punctuation or outer parentheses. Area codes keep their parentheses."""
    brackets = "" if _AREA_CODE_PATTERN.search(shape) else "()"
    trimmed = shape.rstrip(_TRAILING_PUNCTUATION + brackets)
    return (
        (len(trimmed) - len(trimmed.lstrip(brackets)), len(trimmed))
        if trimmed
        else (0, len(shape))
    )


def _feature_names(shape: str) -> list[str]:
    trimmed = shape[slice(*_get_trimmed_bounds(shape))]
    digit_groups = re.sub(r"([aA])\1+", r"\1", trimmed)
    return [
        f"groups {digit_groups}",
        f"outline {re.sub('9+', '9', digit_groups)}",
        f"marks {''.join(sorted(set(trimmed)))}",
        f"digits {min(trimmed.count('9'), 24)}",
        f"closed {not shape.endswith(trimmed)}",
    ]
