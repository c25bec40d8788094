"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import string
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm import arrays

WHITESPACE = b" \t\n\x0b\x0c\r"

_REMEMBERED_BYTES = 16 * 1024 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """Maximal runs of non-separator bytes, stored as ranges in the texts' UTF-8 buffer. A null text has no words.

    Words are indexed across the whole batch; text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        self.data, self.text_bounds = arrays.from_binary_array(texts)
        is_word_byte = ~is_one_of(self.data, separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return arrays.segment_ids(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        lengths = self.ends - self.starts
        hashes = arrays.mix64(
            arrays.read_uint64_at(padded, self.starts)
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_chunks)
        offset = 8 * arrays.concat_ranges(1, n_chunks)
        chunks = arrays.read_uint64_at(padded, self.starts[word_idx] + offset)
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        hashes[long_word_idx] += arrays.reduce_segments(
            np.add,
            arrays.mix64(chunks ^ arrays.mix64(offset)),
            arrays.lengths_to_offsets(n_chunks),
        )
        return hashes + lengths.view(np.uint64)

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        ngrams = self.hashes.copy()
        for step in range(1, min(n, len(self))):
            prefixes = ngrams[:-step]
            np.copyto(
                prefixes,
                prefixes * arrays.GOLDEN_GAMMA + self.hashes[step:],
                where=self.remaining[:-step] > step,
            )
        return arrays.mix64(ngrams)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as bytes, and each word's index into them."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return dictionary(
            arrays.to_binary_array(self.data, offsets).take(
                np.arange(0, 2 * len(self), 2)
            )
        )

    def passages(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the bytes of each span from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        data = self.data.tobytes()
        spans = map(slice, self.starts[start].tolist(), self.ends[end - 1].tolist())
        return pa.array([data[span] for span in spans], pa.binary())


class SpacedWords:
    """Lossless pre-tokenization that splits texts before each separator directly following a visible character.

    Texts are also split before ``punctuation`` that directly follows an ASCII letter. If a tokenizer never merges
    across these boundaries, each distinct piece only needs to be encoded once.
    """

    def __init__(self, texts: pa.Array, separators: bytes, punctuation: bytes = b""):
        data, text_offsets = arrays.from_binary_array(texts)
        split_candidates = np.flatnonzero(is_one_of(data, separators)[2:]).astype(
            np.int32
        )
        lead_byte = data[split_candidates]
        last_byte = data[1:][split_candidates]
        # Match printable ASCII or a two-byte character from U+00C0 up; neither range contains whitespace.
        is_visible = ((last_byte > 0x20) & (last_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_candidates[is_visible] + 2] = is_boundary[text_offsets] = True
        before_punctuation = np.flatnonzero(is_one_of(data, punctuation)[1:])
        is_boundary[
            before_punctuation[
                is_one_of(data[before_punctuation], string.ascii_letters.encode())
            ]
            + 1
        ] = True
        offsets = np.flatnonzero(is_boundary)
        self._bounds = np.searchsorted(offsets, text_offsets)
        pieces, self._codes = dictionary(arrays.to_binary_array(data, offsets))
        self.distinct = pieces.cast(pa.string())

    def join(self, encoded: pa.Array) -> pa.Array:
        """Assemble each text's token ids from the token ids of the distinct pieces."""
        pieces = encoded.take(self._codes)
        return pa.ListArray.from_arrays(
            pieces.offsets.take(self._bounds), pieces.values
        )


class TokenIdCache:
    """Per-task cache of token ids by text piece. At its size limit it stops adding entries; nothing is evicted."""

    def __init__(self):
        self._known: list[pa.RecordBatch] = []

    def encode(
        self, pieces: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each piece, calling ``encode_fn`` on cache misses. Pieces must be distinct."""
        hit_idx, cached_ids = np.empty(0, np.int64), []
        if self._known:
            cached = pa.Table.from_batches(self._known)
            matches = pc.index_in(cached["part"], pieces)
            hit_idx = matches.drop_null().to_numpy()
            cached_ids = cached["ids"].filter(matches.is_valid()).chunks
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        new_entries = pa.record_batch(
            {"part": pieces.take(miss_idx), "ids": encode_fn(pieces.take(miss_idx))}
        )
        if sum(batch.nbytes for batch in self._known) < _REMEMBERED_BYTES:
            self._known.append(new_entries)
        return pa.concat_arrays([*cached_ids, new_entries["ids"]]).take(
            arrays.stable_argsort(np.append(hit_idx, miss_idx))
        )


def dictionary(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values in order of appearance and each value's index."""
    encoded = values.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    lookup_table = bytes(byte in members for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
