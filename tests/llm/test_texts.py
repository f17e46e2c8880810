"""Test the vectorized text helpers against per-text reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pacemill.llm.fingerprints import (
    minhash_signatures,
    mix64,
    shingle_sets,
    rolling_hashes,
    winnow,
    hash_words,
)
from pacemill.llm.texts import Texts, Words, release_memory
from tests.llm.corpus import as_texts, shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "\0",
    "eightchr",
    "morethansixteenletters",
    " ",
    " ",
    "\n",
    " ",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
TEXT_LIST_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, min_size=1)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_slices_and_words_respect_text_boundaries(texts):
    encoded = [(text or "").encode() for text in texts]
    view = Texts.of(pa.array(["before", *texts], pa.string())[1:])
    assert [text for _, chunk in view.slices(20) for text in chunk] == encoded
    words = Words.of(view)
    assert words.to_arrow().to_pylist() == [
        word for text in encoded for word in text.split()
    ]
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in encoded]


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(as_texts(texts), 3)]
    unhashed = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_winnowing_covers_each_window_once_with_consistent_keys(texts):
    words = Words.of(as_texts(texts))
    word_list = words.to_arrow().to_pylist()
    fingerprints = winnow(rolling_hashes(hash_words(words), 2), 2, 4, words.offsets)
    windows = [
        (i, key)
        for _, start, n, key in zip(*fingerprints)
        for i in range(start, start + n)
    ]
    bounds = zip(words.offsets, words.offsets[1:])
    assert [i for i, _ in windows] == [
        i for start, end in bounds for i in range(start, end - 3)
    ]
    key_by_window = {}
    assert all(
        key_by_window.setdefault(tuple(word_list[i : i + 4]), key) == key
        for i, key in windows
    )


def test_signature_collisions_are_binomial_in_the_jaccard_index():
    elements = mix64(np.arange(1, 1 + 2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    starts = np.arange(2000) * 35
    subsets = (elements[:, 5:], elements[:, :-5])
    left, right = (
        minhash_signatures(subset.ravel(), starts, 128) for subset in subsets
    )
    collisions = (left == right).sum(axis=0)
    assert abs(collisions.mean() - 96) < 0.5 and abs(collisions.var() - 24) < 3


def test_release_memory_preserves_referenced_texts():
    texts = as_texts(["kept " * 100_000, None, "é"])
    release_memory()
    assert list(texts) == [b"kept " * 100_000, b"", "é".encode()]
