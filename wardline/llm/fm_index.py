"""An FM-index that computes matching statistics over passages of integer symbols, each tagged with an owner id.

See Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes" (2010). The index stores neither the text nor its suffix array.
"""

import numpy as np

from wardline.llm import arrays
from wardline.llm.succinct import BitVector, WaveletTree, pack_bits

_SEPARATOR = 0


class FmIndex:
    """An index for matches of up to ``depth`` symbols, so suffixes only need to be sorted to that depth.

    It consists of a wavelet tree over the Burrows-Wheeler transform, another over the owner ids in suffix array order,
    and one bit vector per prefix length marking the rows where that prefix changes.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        depth: int,
    ):
        text = np.insert(symbols + 1, offsets[1:], _SEPARATOR)
        suffix_array = _sort_suffixes(text, depth)
        self._depth, self._n_rows = depth, len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(
            np.repeat(owner_ids.astype(np.int32), np.diff(offsets) + 1)[suffix_array]
        )
        self._borders = BitVector(
            pack_bits(_find_prefix_boundaries(text, suffix_array, depth).ravel())
        )
        first_rows = arrays.lengths_to_offsets(np.bincount(text))[:-1]
        self._leaf_to_row = first_rows - self._preceding.descend(
            np.arange(len(first_rows)), np.zeros_like(first_rows)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each query position against passages with a smaller owner id.

        Lengths are capped at ``depth``. No symbol may exceed the largest indexed symbol. Backward search runs on all
        query passages in lockstep; a match that cannot be extended drops its last symbol and is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        non_empty = np.flatnonzero(np.diff(offsets))
        start, position, owner_id = (
            offsets[non_empty],
            offsets[non_empty + 1] - 1,
            owner_ids[non_empty],
        )
        length = np.zeros_like(position)
        intervals = np.stack([length, length + self._n_rows])
        while len(position):
            symbol = symbols[position] + 1
            extended = self._leaf_to_row[symbol] + self._preceding.descend(
                symbol, intervals
            )
            is_match = (extended[0] < extended[1]) & (
                self._owners.minimum(extended) < owner_id
            )
            should_advance = is_match | (length == 0)
            intervals, length = (
                np.where(is_match, extended, intervals),
                length + is_match,
            )
            match_lengths[position] = length
            position = position - should_advance
            length = length - (~should_advance | (length == self._depth))
            intervals = self._rows_sharing(intervals[0], length)
            if not (is_active := position >= start).all():
                start, position, owner_id, length = (
                    values[is_active] for values in (start, position, owner_id, length)
                )
                intervals = intervals[:, is_active]
        return match_lengths

    def _rows_sharing(self, row: np.ndarray, prefix_length: np.ndarray) -> np.ndarray:
        """Return the interval of rows that share their first ``prefix_length`` symbols with ``row``."""
        offset = prefix_length * (self._n_rows + 1)
        boundary_rank = self._borders.rank(offset + row + 1)
        return (
            self._borders.select(np.stack([boundary_rank - 1, boundary_rank])) - offset
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols, using prefix doubling."""
    ranks, width = text, 1
    while True:
        shifted_ranks = np.zeros_like(ranks)
        shifted_ranks[:-width] = ranks[width:]
        suffix_array = arrays.stable_argsort(
            rank_pairs := ranks.astype(np.int64) * (int(ranks.max()) + 1)
            + shifted_ranks
        )
        width *= 2
        if width >= depth:
            return suffix_array
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = np.cumsum(arrays.changes(rank_pairs[suffix_array]))


def _find_prefix_boundaries(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """For each prefix length below ``depth``, mark both ends and the rows whose prefix differs from the row before."""
    padded = np.append(text, np.full(depth, _SEPARATOR, text.dtype))
    boundaries = np.zeros((depth, len(text) + 1), bool)
    boundaries[:, [0, -1]] = True
    for length in range(1, depth):
        boundaries[length, :-1] = boundaries[length - 1, :-1] | arrays.changes(
            padded[length - 1 :].take(suffix_array)
        )
    return boundaries
