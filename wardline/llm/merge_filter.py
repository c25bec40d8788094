"""A finite-state acceptor that constrains shortest-path tokenization to match byte-pair encoding (BPE).

BPE merges greedily, so per-token weights cannot reproduce it. However, a token sequence is the BPE encoding of its text
if and only if every adjacent pair is the BPE encoding of that pair's text; see Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023). An acceptor whose state is the previous token can therefore accept exactly that
sequence. It has an arc for most token pairs, so arcs are computed lazily.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd

from wardline.llm import arrays

_CACHE_BITS = 20


class MergeFilter:
    """Validates token pairs using each token's merge history: each step's cost and the first/last symbols before it."""

    def __init__(self, ids: Mapping[str, int], costs: np.ndarray):
        shape = len(costs), max(map(len, ids))
        self._step_costs = np.full(shape, np.inf, np.float32)
        self._first_symbols = np.zeros(shape, np.int32)
        self._last_symbols = np.zeros(shape, np.int32)
        self.is_reachable = np.zeros(len(costs), bool)
        token_costs = {token: float(costs[token_id]) for token, token_id in ids.items()}
        merges = {}
        for token, token_id in ids.items():
            for split in range(1, len(token)):
                if token[:split] in ids and token[split:] in ids:
                    merges[_pack_pair(ids[token[:split]], ids[token[split:]])] = (
                        token_costs[token]
                    )
            self._record_merges(token, ids, token_costs)
        self._merges = pd.Index(list(merges), dtype=np.int64)
        self._merge_costs = np.array([*merges.values(), np.inf], np.float32)

    def _record_merges(
        self, token: str, ids: Mapping[str, int], token_costs: Mapping[str, float]
    ) -> None:
        token_id, symbols = ids[token], list(token)
        for step in range(len(token)):
            self._first_symbols[token_id, step], self._last_symbols[token_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_costs = [
                token_costs.get(left + right, math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (min_cost := min(pair_costs, default=math.inf)) == math.inf:
                break
            index = pair_costs.index(min_cost)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._step_costs[token_id, step] = min_cost
        self.is_reachable[token_id] = len(symbols) == 1

    def admits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose boundary BPE (lowest cost, then leftmost) never merges across."""
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left * self._step_costs.shape[1]
        right = right * self._step_costs.shape[1]
        while len(pair_indices):
            left_cost = self._step_costs.take(left)
            right_cost = self._step_costs.take(right)
            boundary_keys = _pack_pair(
                self._last_symbols.take(left).astype(np.int64),
                self._first_symbols.take(right),
            )
            boundary_cost = self._merge_costs[self._merges.get_indexer(boundary_keys)]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_valid[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (np.minimum(left_cost, right_cost) < np.inf)
            advance_left = left_cost <= right_cost
            pair_indices = pair_indices[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_valid


class CachedMergeFilter:
    """Wraps a ``MergeFilter`` with a fixed-size, direct-mapped cache of its results."""

    def __init__(self, merge_filter: MergeFilter):
        self._filter = merge_filter
        self._known = np.full(1 << _CACHE_BITS, -1)

    def admits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair(left, right)
        slots = (keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._known.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            codes, _ = pd.factorize(keys[misses])
            unique_misses = misses[arrays.first_occurrence_indices(codes)]
            entries[misses] = (
                keys[misses] << 1
                | self._filter.admits(left[unique_misses], right[unique_misses])[codes]
            )
            self._known[slots[unique_misses]] = entries[unique_misses]
        return entries & 1 == 1


def _pack_pair(left, right):
    return left << 30 | right
