"""Hashed word shingles and exact Jaccard similarity for bounded batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardline.llm import arrays
from wardline.llm.words import Words

_SHINGLE_BATCH_SIZE = 4096


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. A text under ``shingle_size`` words is hashed whole."""
    words = Words(texts)
    is_shingle_start = (words.remaining >= shingle_size) | arrays.changes(
        words.text_numbers
    )
    return (
        words.gram_hashes(shingle_size)[is_shingle_start],
        arrays.lengths_to_offsets(is_shingle_start)[words.bounds],
    )


class ShingleSets(NamedTuple):
    """A sparse text-by-shingle membership matrix in coordinate (COO) format.

    ``columns`` indexes the distinct ``shingles`` and ``holders`` indexes the texts. Entries are sorted by column,
    then by text.
    """

    shingles: np.ndarray
    columns: np.ndarray
    holders: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "ShingleSets":
        hashes, offsets = shingle_hashes(texts, shingle_size)
        shingles, columns = np.unique_inverse(hashes)
        flat_indices = np.sort(columns * len(texts) + arrays.segment_ids(offsets))
        columns, text_indices = np.divmod(
            flat_indices[arrays.changes(flat_indices)], len(texts)
        )
        return cls(
            shingles,
            columns,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def consensus(self) -> np.ndarray:
        """Return the shingles that occur in more than half of the sets."""
        return self.shingles[2 * np.bincount(self.columns) > len(self.sizes)]

    def similarities_to(self, other: np.ndarray) -> np.ndarray:
        intersection_sizes = np.bincount(
            self.holders, np.isin(self.shingles, other)[self.columns], len(self.sizes)
        )
        return intersection_sizes / (self.sizes + len(other) - intersection_sizes)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise Jaccard similarity between the ``left`` and ``right`` sets using dense block products.

        Entries that compare a set with itself are not valid.
        """
        is_shared = np.bincount(self.columns)[self.columns] > 1
        columns = np.cumsum(arrays.changes(self.columns[is_shared])) - 1
        text_indices = self.holders[is_shared]
        intersection_sizes = np.zeros((len(left), len(right)))
        for batch in arrays.slices(columns // _SHINGLE_BATCH_SIZE):
            batch_columns = columns[batch] % _SHINGLE_BATCH_SIZE
            membership = np.zeros((len(self.sizes), batch_columns[-1] + 1), np.float32)
            membership[text_indices[batch], batch_columns] = 1
            intersection_sizes += membership[left] @ membership[right].T
        return intersection_sizes / (
            self.sizes[left, None] + self.sizes[right] - intersection_sizes
        )
