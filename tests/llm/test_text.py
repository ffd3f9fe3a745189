"""Test the array helpers against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm import bloom
from barlake.llm.arrays import (
    splitmix64,
    row_sums,
    slice_by_size,
    span_hashes,
    sum_by_key,
)
from barlake.llm.text import TextBatch
from tests.llm.corpus import words


@settings(max_examples=200)
@given(st.lists(st.text("aAbé É\n\t\x00\x1c😀.", max_size=12), max_size=6))
def test_word_offsets_match_regex_and_only_equal_words_share_a_hash(texts):
    tokens = TextBatch([text.encode() for text in texts]).words()
    joined = "".join(f"{text}\n" for text in texts)
    assert [
        joined[start:end] for start, end in zip(tokens.starts, tokens.ends, strict=True)
    ] == words(joined)
    assert tokens.counts.tolist() == [len(words(text)) for text in texts]
    lowercased = words(joined, lowered=True)
    assert (
        len(set(zip(lowercased, tokens.hashes, strict=True)))
        == len(set(lowercased))
        == len(set(tokens.hashes))
    )


def test_terms_ignore_case_and_punctuation_and_tolerate_malformed_bytes():
    terms = TextBatch(["«ÉCOLE», n°7!".encode(), b"\xff\xc3\xa9cole\xfen 7"]).terms()
    assert terms.hashes[:3].tolist() == terms.hashes[3:].tolist()


def test_span_hash_depends_on_order_and_length_but_not_offset():
    hashes = span_hashes(
        np.array([1, 2, 0, 1, 2, 1], np.uint64),
        np.array([0, 3, 4, 0]),
        np.array([2, 5, 6, 3]),
    )
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_empty_rows_sum_to_zero_and_slices_cover_all_rows():
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
    assert slice_by_size(np.array([4, 4, 50, 1, 1]), 10) == [slice(0, 3), slice(3, 5)]
    assert slice_by_size(np.array([], int), 10) == []


def test_sum_by_key_merges_many_batches_without_overflow():
    keys, counts = sum_by_key(
        (np.arange(10**5) % 3, np.full(10**5, 1000, np.int32)) for _ in range(90)
    )
    assert (keys.tolist(), counts.tolist()) == (
        [0, 1, 2],
        [3_000_060_000, 2_999_970_000, 2_999_970_000],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = splitmix64(np.arange(40_000, dtype=np.uint64))
    bloom_filter = np.zeros(20_000 // 8, np.uint64)
    bloom.insert(bloom_filter, keys[:20_000])
    assert bloom.contains(bloom_filter, keys[:20_000]).all()
    assert bloom.contains(bloom_filter, keys[20_000:]).mean() < 0.045
