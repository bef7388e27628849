"""Test the executor-side array helpers against pure Python reference implementations."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripyard.llm.count_tree import CountTree, is_similar
from tripyard.llm.ragged import (
    Ragged,
    pack,
    pack_each,
    batch_slices,
    unpack,
    unpack_each,
)
from tripyard.llm.runtime import rebatch_by_key
from tripyard.llm.suffix_array import SuffixArray
from tripyard.llm.words import ALPHANUMERIC, NON_SPACE, hash_words

deterministic_settings = settings(database=None, derandomize=True, deadline=None)


@deterministic_settings
@given(st.lists(st.none() | st.text("aAbÉé1_ \n\x00", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    patterns = {
        NON_SPACE: rb"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for word_bytes, pattern in patterns.items():
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]
        hashes = hash_words(pa.array(["before", *texts], pa.string())[1:], word_bytes)
        assert hashes.lengths.tolist() == list(map(len, expected))
        all_words = [word for words in expected for word in words]
        assert (
            len(set(zip(all_words, hashes.values)))
            == len(set(all_words))
            == len(set(hashes.values))
        )


@deterministic_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.int64)), len(values)).tolist() == values


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1), min_size=1))
def test_batch_packing_matches_individual_packing(sequences):
    ragged = Ragged.from_lengths(np.concatenate(sequences), list(map(len, sequences)))
    assert pack_each(ragged).to_pylist() == list(map(pack, ragged.each()))
    assert np.array_equal(unpack_each(pack_each(ragged), ragged.lengths), ragged.values)


def test_batch_slices_respect_size_limit_without_splitting_items():
    sizes = np.array([3, 3, 50, 0, 4, 4, 4])
    assert [sizes[batch].tolist() for batch in batch_slices(sizes, 8)] == [
        [3, 3],
        [50],
        [0, 4, 4],
        [4],
    ]


@deterministic_settings
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), max_size=4),
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
)
def test_suffix_array_is_sorted_and_finds_every_occurrence(sequences, pattern):
    flat = np.array([symbol for sequence in sequences for symbol in sequence], np.int64)
    index = SuffixArray(Ragged.from_lengths(flat, list(map(len, sequences))))
    symbols = index.symbols.tolist()
    assert index.suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )

    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected_offsets = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.suffixes[low:high]) == expected_offsets


def test_count_tree_candidate_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    threshold = Fraction(3, 5)
    counts = rng.poisson(rng.integers(2, 400, (300, 1)) * rng.random((300, 6)))
    cells = rng.integers(0, 3, 300)
    order = np.lexsort((counts.sum(axis=1), cells))
    counts, cells = counts[order], cells[order]
    actual = [
        pair
        for left, right in CountTree(cells, counts).candidate_pairs(threshold)
        for pair in zip(left.tolist(), right.tolist())
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if cells[a] == cells[b]
        and is_similar(
            np.minimum(counts[a], counts[b]).sum(), counts[[a, b]].sum(), threshold
        )
    ]
    assert sorted(actual) == expected and len(expected) > 100
