"""A SentencePiece model implemented as a weighted finite-state transducer (WFST) from characters to token ids.

The transducer is a cascade of three stages:

* the *normalizer* collapses spaces and adds a dummy prefix if the model requires it, and maps spaces to ``▁``;
* the *lexicon* is a trie of the pieces. At the end of a piece, an arc emits its id and returns to the root. An
  out-of-vocabulary character takes a fallback arc, which emits the ids of its bytes;
* for a BPE model, a *filter* assigns infinite weight to pairs of adjacent pieces that BPE merging cannot produce.

Composing the cascade with a text gives a lattice, and the text's encoding is the shortest path through it in the
tropical semiring. A piece's weight is its negative log-probability in a unigram model and 1 in a BPE model.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from wardline.errors import UsageError
from wardline.llm import arrays
from wardline.llm.merge_filter import CachedMergeFilter, MergeFilter
from wardline.llm.words import TokenIdCache, SpacedWords

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CHARACTER_BITS = 21
_NO_PIECE = -1
# In a unigram model, a fallback arc costs this much more than the rarest piece.
_FALLBACK_PENALTY = 10.0
_MAX_LATTICE_BYTES = 1 << 17

_Piece = ModelProto.SentencePiece


class _Lattice(NamedTuple):
    """Arcs between positions in a character sequence. Fallback arcs have the piece id ``_NO_PIECE``."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class PieceTransducer:
    """Transducer compiled from a unigram or BPE model with byte fallback. Its size depends only on the vocabulary."""

    def __init__(self, model: ModelProto):
        _validate_model(model)
        vocab = {
            piece.piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _Piece.NORMAL
        }
        costs = -np.array([piece.score for piece in model.pieces])
        self._squeezes_spaces = model.normalizer_spec.remove_extra_whitespaces
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._word_separators = _find_safe_separators(vocab)
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            self._filter = MergeFilter(vocab, costs)
            self._weights = np.ones(len(costs) + 1)
            vocab = {
                piece: piece_id
                for piece, piece_id in vocab.items()
                if self._filter.is_reachable[piece_id]
            }
        else:
            self._filter = None
            self._weights = np.append(
                costs, costs[list(vocab.values())].max() + _FALLBACK_PENALTY
            )
        self._arcs, self._piece_of_state = _compile_lexicon(vocab)

        surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
        byte_ids = {
            surfaces[i]: i
            for i, piece in enumerate(model.pieces)
            if piece.type == _Piece.BYTE
        }
        self._byte_ids = np.array(
            [byte_ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = np.array(
            [piece.piece.startswith(_SPACE_MARK) for piece in model.pieces]
        )
        self._unknown_id = model.trainer_spec.unk_id

    @classmethod
    def from_file(cls, path: str) -> "PieceTransducer":
        return cls(ModelProto.FromString(Path(path).read_bytes()))

    def encode(self, texts: pa.Array, cache: TokenIdCache | None = None) -> pa.Array:
        """Encode each text as a list of token ids.

        Every path returns to the trie root between words, so each distinct word is encoded only once.
        """
        words = SpacedWords(self._normalise(texts), self._word_separators)
        return words.join(
            (cache or TokenIdCache()).encode(words.distinct, self._encode_each)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids using the inverse transducer, which has only one path."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        list_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, byte_offsets = arrays.from_binary_array(self._surfaces.take(ids))
        starts = byte_offsets[list_offsets[:-1]]
        ends = byte_offsets[list_offsets[1:]]
        if self._adds_space:
            non_empty = np.flatnonzero(starts < ends)
            starts[non_empty] += self._opens_word[
                ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
            ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        """Apply all normalization except whitespace escaping, which is done when building the lexicon's input."""
        texts = texts.fill_null("")
        if self._squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + _SPACE_MARK,
            )
        if self._adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return texts

    def _encode_each(self, words: pa.Array) -> pa.Array:
        merge_filter = self._filter and CachedMergeFilter(self._filter)
        batches = arrays.slices(
            arrays.from_binary_array(words)[1][:-1] // _MAX_LATTICE_BYTES
        )
        encoded = [self._transduce(words[batch], merge_filter) for batch in batches]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])

    def _transduce(
        self, words: pa.Array, merge_filter: CachedMergeFilter | None
    ) -> pa.Array:
        data, word_byte_offsets = arrays.from_binary_array(words)
        text = str(data, "utf-8").replace(" ", _SPACE_MARK)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_offsets = np.searchsorted(byte_offsets, word_byte_offsets)

        path = self._shortest_path(
            self._compose(code_points, word_offsets), len(code_points), merge_filter
        )
        is_fallback = path.pieces == _NO_PIECE
        n_ids = np.where(
            is_fallback, byte_offsets[path.ends] - byte_offsets[path.starts], 1
        )
        ids = np.repeat(path.pieces.astype(np.int32), n_ids)
        fallback_bytes = data[
            arrays.concat_ranges(
                byte_offsets[path.starts[is_fallback]], n_ids[is_fallback]
            )
        ]
        ids[ids == _NO_PIECE] = self._byte_ids[fallback_bytes]
        return arrays.to_list_array(
            ids,
            arrays.lengths_to_offsets(n_ids)[
                np.searchsorted(path.starts, word_offsets)
            ],
        )

    def _compose(self, code_points: np.ndarray, word_offsets: np.ndarray) -> _Lattice:
        """Build the lattice by traversing the trie from all positions at once, stopping at a mismatch or word end."""
        starts = np.arange(len(code_points))
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        states, arcs_by_length = np.zeros_like(starts), []
        while len(starts):
            ends = starts + len(arcs_by_length) + 1
            states = (
                self._arcs.get_indexer(
                    states << _CHARACTER_BITS | code_points[ends - 1]
                )
                + 1
            )
            pieces = self._piece_of_state[states]
            emitting = (
                np.flatnonzero(pieces != _NO_PIECE) if arcs_by_length else slice(None)
            )
            arcs_by_length.append((starts[emitting], ends[emitting], pieces[emitting]))
            active = np.flatnonzero((states > 0) & (ends < word_ends[starts]))
            starts, states = starts[active], states[active]
        return _Lattice(*map(np.concatenate, zip(*reversed(arcs_by_length))))

    def _shortest_path(
        self, lattice: _Lattice, n_chars: int, merge_filter: CachedMergeFilter | None
    ) -> _Lattice:
        """Return the arcs of the lowest-cost path, breaking ties at each position by the longest incoming arc.

        The lattice splits into independent segments at positions that no arc spans, and all segments are relaxed in
        lockstep. One backpointer per position is enough even with the merge filter, which allows only one path to it.
        """
        is_boundary = ~arrays.intervals_to_mask(
            lattice.starts + 1, lattice.ends, n_chars + 1
        )
        depths = arrays.concat_ranges(1, np.diff(np.flatnonzero(is_boundary)))[
            lattice.ends - 1
        ]
        order = arrays.stable_argsort(depths)
        starts, ends, pieces = (field.take(order) for field in lattice)
        sources = np.where(is_boundary[starts], 0, starts)

        distance = np.full(n_chars + 1, np.inf)
        last_piece = np.full(n_chars + 1, _NO_PIECE)
        distance[0], best_arc = 0, np.full(n_chars + 1, len(order))
        step_offsets = arrays.lengths_to_offsets(np.bincount(depths)[1:]).tolist()
        for step in map(slice, step_offsets, step_offsets[1:]):
            source = sources[step]
            end = ends[step]
            piece = pieces[step]
            cost = distance[source] + self._weights[piece]
            if merge_filter:
                prev_piece = last_piece[source]
                to_check = np.flatnonzero(
                    (prev_piece != _NO_PIECE) & (piece != _NO_PIECE)
                )
                cost[
                    to_check[
                        ~merge_filter.admits(prev_piece[to_check], piece[to_check])
                    ]
                ] = np.inf
            np.minimum.at(distance, end, cost)
            min_cost_arcs = np.flatnonzero(cost == distance[end])
            reached = end[min_cost_arcs]
            np.minimum.at(best_arc, reached, step.start + min_cost_arcs)
            last_piece[reached] = pieces[best_arc[reached]]

        on_path = np.zeros(n_chars + 1, bool)
        positions = np.flatnonzero(is_boundary)
        while len(positions := positions[positions > 0]):
            on_path[positions] = True
            positions = sources[best_arc[positions]]
        path_arcs = best_arc[on_path]
        return _Lattice(starts[path_arcs], ends[path_arcs], pieces[path_arcs])


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL
    }
    unsupported = {
        "a word or character model": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "no byte fallback": not trainer.byte_fallback,
        "a character map": bool(normalizer.precompiled_charsmap),
        "spaces as suffixes or unescaped": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": any(
            p.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for p in model.pieces
        ),
        "pieces with characters that are not pieces": not normal_pieces.issuperset(
            "".join(normal_pieces)
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise UsageError(
            f"Cannot compile this SentencePiece model: {', '.join(reasons)}"
        )


def _find_safe_separators(vocab: dict[str, int]) -> bytes:
    """Return the whitespace characters that never follow a visible character within a piece."""
    inner_chars = set(
        "".join(piece.lstrip(_SPACE_MARK)[1:] for piece in vocab).replace(
            _SPACE_MARK, " "
        )
    )
    return "".join(
        separator for separator in " \n\t" if separator not in inner_chars
    ).encode()


def _compile_lexicon(vocab: dict[str, int]) -> tuple[pd.Index, np.ndarray]:
    """Build the trie and return its arcs, keyed by state and character, and the piece id of each state.

    Arc ``n`` leads to state ``n + 1``.
    """
    arcs, final_states = {}, {}
    for piece, piece_id in vocab.items():
        state = 0
        for character in piece:
            state = arcs.setdefault(
                state << _CHARACTER_BITS | ord(character), len(arcs) + 1
            )
        final_states[state] = piece_id
    piece_of_state = [
        final_states.get(state, _NO_PIECE) for state in range(len(arcs) + 1)
    ]
    return pd.Index(list(arcs), dtype=np.int64), np.array(piece_of_state)


def _get_surface_bytes(piece: _Piece, model: ModelProto) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    if piece.type == _Piece.CONTROL:
        return b""
    if piece.type == _Piece.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return piece.piece.replace(_SPACE_MARK, " ").encode()
