"""An n-gram trie with Elias-Fano encoded levels, stored in a file that can be queried without decompression.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wardline.llm import arrays
from wardline.llm.succinct import EliasFano


class Level(NamedTuple):
    """The n-grams of one order, sorted by context and then by last word, with one-byte probability and backoff codes.

    The children of context ``c`` are the nodes from ``pointers[c]`` to ``pointers[c + 1]``. Their word ids are offset
    by the last value before that range, which keeps ``words`` monotonically increasing.
    """

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        n_contexts: int,
        word_ids: np.ndarray,
        probabilities: np.ndarray,
        backoffs: np.ndarray,
    ) -> "Level":
        pointers = arrays.lengths_to_offsets(
            np.bincount(contexts, minlength=n_contexts)
        )
        deltas = np.where(
            arrays.changes(contexts), word_ids + 1, np.diff(word_ids, prepend=0)
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(arrays.lengths_to_offsets(deltas)),
            probabilities,
            backoffs,
        )

    def find(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the node of each (context, word) pair, or -1, by a successor search from the context's base offset."""
        run_offsets = arrays.find_run_offsets(contexts)
        run_contexts = contexts[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        bases = self.words[self.pointers[run_contexts]]
        ends = self.pointers[run_contexts + 1]
        positions, is_match = self.words.successor(
            np.repeat(bases, run_lengths) + word_ids + 1
        )
        return np.where(
            is_match & (positions <= np.repeat(ends, run_lengths)), positions - 1, -1
        )


class NgramTrie(NamedTuple):
    levels: list[Level]

    def look_up(
        self, ngrams: np.ndarray, probabilities: np.ndarray, backoffs: np.ndarray
    ) -> None:
        """Fill column ``k`` of both code arrays in place for each n-gram whose first ``k + 1`` words are stored."""
        rows = np.arange(len(ngrams))
        nodes = np.zeros(len(ngrams), np.int64)
        for k, level in enumerate(self.levels):
            word_ids = ngrams[rows, k].astype(np.int64)
            run_offsets = arrays.find_run_offsets(nodes, word_ids)
            nodes = np.repeat(
                level.find(nodes[run_offsets[:-1]], word_ids[run_offsets[:-1]]),
                np.diff(run_offsets),
            )
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            probabilities[rows, k], backoffs[rows, k] = (
                level.probabilities[nodes],
                level.backoffs[nodes],
            )

    def write(self, uri: str) -> None:
        """Write the trie as an Arrow file with one row per level. The write is idempotent, so task retries are safe."""
        table = pa.Table.from_pylist([_serialize_level(level) for level in self.levels])
        file_system, path = _resolve_filesystem(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "NgramTrie":
        """Open a trie file. Local files are memory-mapped; remote files are read into memory as is."""
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            return cls(
                [
                    _deserialize_level(row)
                    for row in pa.ipc.open_file(file).get_batch(0).to_struct_array()
                ]
            )


def _serialize_level(level: Level) -> dict:
    return {
        name: (
            {"high": field.high, "low": field.low, "low_bits": field.low_bits}
            if isinstance(field, EliasFano)
            else field
        )
        for name, field in level._asdict().items()
    }


def _deserialize_level(row: pa.StructScalar) -> Level:
    pointers, words = (
        EliasFano(
            field["high"].values.to_numpy(),
            field["low"].values.to_numpy(),
            field["low_bits"].as_py(),
        )
        for field in (row["pointers"], row["words"])
    )
    return Level(
        pointers,
        words,
        row["probabilities"].values.to_numpy(),
        row["backoffs"].values.to_numpy(),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
