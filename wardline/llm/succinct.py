"""Succinct data structures with vectorized queries."""

from functools import cached_property

import numpy as np

from wardline.llm import arrays

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
# For each byte value, the positions of its set bits followed by the positions of its unset bits.
_BYTE_SELECT_TABLE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, LSB first, with a padding word so that reads at the end need no bounds check."""
    words = np.zeros(len(bits) // 64 + 2, np.uint64)
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


class BitVector:
    """A packed bit vector that supports rank and select using a cumulative popcount per word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_idx = np.searchsorted(self._ones_before, ranks, "right") - 1
        bits = self.words.take(word_idx)
        local_rank = (ranks - self._ones_before.take(word_idx)).astype(np.uint8)
        offset = np.zeros_like(local_rank)
        for width in (32, 16, 8):
            popcount = np.bitwise_count(bits & _LOW_BIT_MASKS[width])
            in_upper_half = (local_rank >= popcount).view(np.uint8)
            local_rank -= in_upper_half * popcount
            offset += in_upper_half * width
            bits >>= in_upper_half * width
        return (
            (word_idx << 6)
            + offset
            + _BYTE_SELECT_TABLE.take((bits.view(np.int64) & 255) << 3 | local_rank)
        )


class WaveletTree:
    """A sequence of small non-negative integers stored as one bit vector per bit level, most significant first.

    Each level's nodes are stored contiguously with all left children first, so no pointers are needed; see Claude,
    Navarro and Ordóñez, "The Wavelet Matrix" (2015).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            is_bit_set = (symbols & 1 << bit) != 0
            left = symbols[~is_bit_set]
            self._levels.append((bit, BitVector(pack_bits(is_bit_set)), len(left)))
            symbols = np.concatenate([left, symbols[is_bit_set]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to the leaf level: the symbol's rank at that position plus its leaf's start offset."""
        for bit, bit_vector, n_left in self._levels:
            ranks = bit_vector.rank(positions)
            positions = np.where(symbols & 1 << bit, n_left + ranks, positions - ranks)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each non-empty interval, given starts in row 0 and ends in row 1."""
        min_symbols = np.zeros(intervals.shape[1], np.int64)
        for _, bit_vector, n_left in self._levels:
            ranks = bit_vector.rank(intervals)
            left = intervals - ranks
            is_left_empty = left[0] == left[1]
            intervals = np.where(is_left_empty, n_left + ranks, left)
            min_symbols = 2 * min_symbols + is_left_empty
        return min_symbols


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(max_value / count)`` bits per value.

    The low bits are bit-packed verbatim. The high bits are unary-coded as gaps between set bits.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray, low_bits: int):
        self.high = high
        self.low = low
        self.low_bits = low_bits

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_positions = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(set_positions[-1] + 1, bool)
        high[set_positions] = True
        low = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )[:, :low_bits]
        return cls(pack_bits(high), pack_bits(low.ravel()), low_bits)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones.select(indices) - indices << self.low_bits | self._low_part(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each value (the sequence length if none) and an exact-match mask."""
        bucket = np.minimum(values >> self.low_bits, self._last_bucket)
        target_low = values & (1 << self.low_bits) - 1
        bucket_end = self._zeros.select(bucket) - bucket
        prev_bucket = np.maximum(bucket - 1, 0)
        indices = np.where(bucket > 0, self._zeros.select(prev_bucket) - prev_bucket, 0)
        active = np.flatnonzero(indices < bucket_end)
        low, high = indices[active], bucket_end[active]
        while len(active):
            middle = low + high >> 1
            too_small = self._low_part(middle) < target_low[active]
            low = np.where(too_small, middle + 1, low)
            high = np.where(too_small, high, middle)
            indices[active] = low
            unresolved = np.flatnonzero(low < high)
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return indices, (indices < bucket_end) & (self._low_part(indices) == target_low)

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self.low_bits
        return (
            arrays.read_uint64_at(self.low, bit_pos >> 3).view(np.int64)
            >> (bit_pos & 7)
            & (1 << self.low_bits) - 1
        )

    @cached_property
    def _ones(self) -> BitVector:
        return BitVector(self.high)

    @cached_property
    def _zeros(self) -> BitVector:
        return BitVector(~self.high)

    @cached_property
    def _last_bucket(self) -> int:
        """Index of an empty sentinel bucket after all values, guaranteed to exist by the padding word."""
        return int(np.bitwise_count(~self.high).sum()) - 1
