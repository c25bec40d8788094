"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

``offsets`` always has one more entry than there are segments: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes % np.uint64(n_shards)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce each segment along the first axis, returning ``fill_value`` for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty])
    return result


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def slices(*columns: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal rows."""
    offsets = find_run_offsets(*columns).tolist()
    return map(slice, offsets, offsets[1:])


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mask_to_intervals(
    mask: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at group boundaries."""
    offsets = find_run_offsets(mask, *group_keys)
    is_set = mask[offsets[:-1]]
    return offsets[:-1][is_set], offsets[1:][is_set]


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be assigned in order of first appearance."""
    return np.flatnonzero(changes(np.maximum.accumulate(codes)))


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return indices that stably sort rows of non-negative integers by the first column, then the second and so on.

    Uses a radix sort that packs each digit and its row index into one machine word, since NumPy's ``sort`` is several
    times faster than its ``argsort``. The exception is 16-bit keys, for which NumPy has its own radix sort.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = max(len(row_indices).bit_length(), 1)
    order = row_indices.view(np.int64)
    for digit, n_bits in _iter_radix_digits(columns, 64 - row_bits):
        if n_bits <= 16:
            order = order.take(
                np.argsort(digit.astype(np.uint16).take(order), kind="stable")
            )
        else:
            packed_keys = np.sort(digit.take(order) << row_bits | row_indices)
            order = order.take((packed_keys & ((1 << row_bits) - 1)).view(np.int64))
    return order


def _iter_radix_digits(
    columns: tuple[np.ndarray, ...], digit_bits: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the radix digits of each row's concatenated column bits, least significant first, with their widths."""
    digit, filled_bits = np.uint64(0), 0
    for column in reversed(columns):
        bit_offset = 0
        n_bits = int(column.max(initial=0)).bit_length()
        while chunk_bits := min(n_bits - bit_offset, digit_bits - filled_bits):
            digit = (
                digit
                | ((column.astype(np.uint64) >> bit_offset) & ((1 << chunk_bits) - 1))
                << filled_bits
            )
            bit_offset = bit_offset + chunk_bits
            filled_bits = filled_bits + chunk_bits
            if filled_bits == digit_bits:
                yield digit, filled_bits
                digit, filled_bits = np.uint64(0), 0
    if filled_bits:
        yield digit, filled_bits


def read_uint64_at(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset. Eight bytes must be available from every offset."""
    return np.ndarray((data.nbytes - 7,), "<u8", data, strides=(1,))[byte_offsets]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one Arrow binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return flat_values, (byte_offsets - byte_offsets[0]) // flat_values.itemsize
