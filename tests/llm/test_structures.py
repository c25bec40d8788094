"""Test the array helpers and succinct data structures against naive reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, split_words
from wardline.llm import arrays, parcels
from wardline.llm.fm_index import FmIndex
from wardline.llm.ngram_trie import Level, NgramTrie
from wardline.llm.succinct import BitVector, EliasFano, WaveletTree, pack_bits
from wardline.llm.words import Words


@pytest.fixture
def rng():
    return np.random.default_rng(1)


def test_words_split_on_ascii_whitespace_and_text_boundaries():
    texts = [
        "skipped",
        *EDGE_CASE_TEXTS,
        "abcdefgh abcdefghi abcdefghj abcdefgh\x00 abcdefgh",
    ]
    words = Words(pa.array(texts)[1:])
    distinct, indices = words.distinct()
    actual = [word.decode() for word in distinct.take(indices).to_pylist()]
    assert [actual[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        split_words(text) for text in texts[1:]
    ]
    assert (
        len(set(zip(actual, words.hashes))) == len(set(words.hashes)) == len(distinct)
    )


def test_stable_argsort_handles_keys_of_any_bit_width(rng):
    narrow = rng.integers(0, 5, 1000)
    wide = rng.choice([0, 7, 2**40, 2**62, 2**62 + 1], 1000)
    assert np.array_equal(
        arrays.stable_argsort(narrow, wide), np.lexsort((wide, narrow))
    )
    assert np.array_equal(
        arrays.stable_argsort(wide, narrow * 0, narrow), np.lexsort((narrow, wide))
    )
    assert np.array_equal(
        arrays.stable_argsort(narrow), np.argsort(narrow, kind="stable")
    )


@pytest.mark.parametrize("n_records", [0, 5, 3000])
def test_responses_return_to_sender_in_request_order(rng, n_records):
    records = rng.integers(0, 2**62, n_records)
    targets = records % 7
    requests = pa.concat_tables(
        [parcels.send(3, targets, records), parcels.send(1, np.arange(7), np.arange(7))]
    )
    responses = []
    for target in rng.permutation(7):
        received, senders = parcels.receive(
            requests.filter(requests["target"].to_numpy() == target), records.dtype
        )
        responses.append(parcels.send(target, senders, received + 1))
    responses = pa.concat_tables(responses)
    actual = parcels.answers(
        responses.filter(responses["target"].to_numpy() == 3), targets, records.dtype
    )
    assert np.array_equal(actual, records + 1)


@pytest.mark.parametrize("density", [0.002, 0.5, 1.0])
def test_rank_and_select(rng, density):
    bits = rng.random(4096) < density
    vector = BitVector(pack_bits(bits))
    assert np.array_equal(vector.rank(np.arange(4097)), arrays.lengths_to_offsets(bits))
    assert np.array_equal(vector.select(np.arange(bits.sum())), np.flatnonzero(bits))


def test_wavelet_tree_counts_symbols_and_finds_minima(rng):
    symbols = rng.integers(0, 37, 500)
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, 37, 200)
    starts = rng.integers(0, 480, 200)
    ends = starts + rng.integers(1, 20, 200)
    counts = tree.descend(query_symbols, ends) - tree.descend(query_symbols, starts)
    assert counts.tolist() == [
        (symbols[a:b] == symbol).sum()
        for symbol, a, b in zip(query_symbols, starts, ends)
    ]
    assert tree.minimum(np.stack([starts, ends])).tolist() == [
        symbols[a:b].min() for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("universe", [1, 50, 10**6, 2**55])
def test_elias_fano_access_successor_and_space_bound(rng, universe):
    values = np.sort(
        np.append(rng.integers(0, universe, 700), np.arange(300) % universe)
    )
    sequence = EliasFano.of(values)
    assert np.array_equal(sequence[np.arange(1000)], values)
    query_values = np.concatenate(
        [values, values + 1, rng.integers(0, 100 * universe, 300)]
    )
    indices, is_match = sequence.successor(query_values)
    assert np.array_equal(indices, np.searchsorted(values, query_values))
    assert np.array_equal(is_match, np.isin(query_values, values))
    assert (sequence.high.nbytes + sequence.low.nbytes) * 8 / 1000 < 2.3 + np.log2(
        max(universe / 1000, 1)
    )


def test_saved_trie_supports_zero_copy_lookup(tmp_path):
    codes = np.arange(1, 4, dtype=np.uint8)
    unigrams = Level.of(np.zeros(3, int), 1, np.array([4, 7, 900]), codes, codes + 10)
    bigrams = Level.of(
        np.array([0, 0, 2]), 3, np.array([5, 900, 0]), codes + 20, codes + 30
    )
    NgramTrie([unigrams, bigrams]).write(str(tmp_path / "trie"))
    allocated = pa.total_allocated_bytes()
    trie = NgramTrie.open(str(tmp_path / "trie"))
    assert pa.total_allocated_bytes() == allocated
    probabilities, backoffs = np.zeros((2, 6, 2), np.uint8)
    trie.look_up(
        np.array([[4, 5], [4, 900], [4, 901], [7, 0], [900, 0], [5, 5]]),
        probabilities,
        backoffs,
    )
    assert probabilities.tolist() == [[1, 21], [1, 22], [1, 0], [2, 0], [3, 23], [0, 0]]
    assert backoffs[4].tolist() == [13, 33]


@pytest.mark.parametrize("depth", [1, 2, 5, 13])
def test_matching_statistics_return_longest_match_among_lower_owner_ids(depth):
    rng = random.Random(depth)
    passages = [
        "".join(rng.choices("012", [6, 3, 1], k=rng.randrange(40))) for _ in range(30)
    ]
    owners = np.array([rng.randrange(8) for _ in passages])
    symbols = np.array([int(symbol) for symbol in "".join(passages)])
    offsets = arrays.lengths_to_offsets([len(passage) for passage in passages])

    def longest_match(suffix, owner):
        earlier_text = "|".join(
            passage for passage, other in zip(passages, owners) if other < owner
        )
        return max(
            n for n in range(min(depth, len(suffix)) + 1) if suffix[:n] in earlier_text
        )

    expected = [
        longest_match(text[i:], owner)
        for text, owner in zip(passages, owners)
        for i in range(len(text))
    ]
    assert (
        FmIndex(symbols, offsets, owners, depth)
        .matching_statistics(symbols, offsets, owners)
        .tolist()
        == expected
    )
