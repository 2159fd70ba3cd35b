"""Tests for the shared array kernels against plain Python reference implementations."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tallyfit.llm.blocks import Block, tokenize_lowercase, slice_by_size
from tallyfit.llm.chains import PackedSequences
from tallyfit.llm.multikey_quicksort import sort_rows
from tallyfit.llm.text_counts import count_words, detect_dominant_scripts
from tests.llm import brute_force as bf

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "#",
    "\0",
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    " ",
    "long" * 5,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
)
FOUR_BYTE_CHUNKS = st.sampled_from([b"\0" * 4, b"aaaa", b"aa\xffa"])
property_settings = settings(deadline=None, database=None)


@property_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in text.encode().split()]
    hashes = Block.of(pa.array(texts)).words().hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@property_settings
@given(TEXTS)
def test_word_counts(texts):
    words = Block.of(pa.array(texts)).words()
    counts = count_words(words, words.hashes())
    assert list(zip(*counts.values())) == list(map(bf.word_counts, texts))


def test_tokenizer_splits_on_unicode_punctuation_and_tracks_offsets():
    texts = ["«Ça» va—BIEN?", "", "İz x_1。好"]
    terms = tokenize_lowercase(pa.array(texts))
    starts, ends = terms.character_offsets(np.arange(len(terms.starts)))
    actual = [
        texts[index][start:end] for index, start, end in zip(terms.owners, starts, ends)
    ]
    assert actual == ["Ça", "va", "BIEN", "İz", "x", "1", "好"]


def test_detects_dominant_script():
    texts = ["plain", "привет ok", "你好世界", "123", "", "héllo Ω"]
    expected = ["Latin", "Cyrillic", "Han", "Other", "Other", "Latin"]
    assert detect_dominant_scripts(Block.of(pa.array(texts))).tolist() == expected


def test_oversized_item_gets_its_own_slice():
    slices = slice_by_size(np.array([3, 3, 50, 4, 4, 4]), 8)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


@property_settings
@given(st.lists(st.lists(FOUR_BYTE_CHUNKS, min_size=6, max_size=6)))
def test_multikey_quicksort(chunks):
    strings = list(map(b"".join, chunks))
    order, lcp_lengths = sort_rows(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    expected = sorted(strings)
    assert [strings[row] for row in order] == expected
    for previous, current, lcp_length in zip(expected, expected[1:], lcp_lengths[1:]):
        assert lcp_length == max(n for n in range(25) if previous[:n] == current[:n])


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    start = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((12, 3))
    state_probs = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    likelihoods = []
    for rows in filter(len, np.split(np.arange(12), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(rows))))
        weights = start[paths[:, 0]] * transitions[paths[:, :-1], paths[:, 1:]].prod(
            axis=1
        )
        weights *= emissions[rows, paths].prod(axis=1)
        likelihoods.append(weights.sum())
        np.add.at(state_probs, (rows, paths), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )

    sequences = PackedSequences(lengths)
    posteriors = sequences.posteriors(sequences.pack(emissions), start, transitions)
    assert sequences.unpack(posteriors.states) == approx(state_probs)
    assert posteriors.transitions == approx(transition_counts)
    assert posteriors.starts == approx(state_probs[[0, 3, 8, 9]].sum(axis=0))
    scales = sequences.unpack(
        sequences.forward(sequences.pack(emissions), start, transitions)
    )
    assert np.multiply.reduceat(scales, [0, 3, 8, 9]) == approx(likelihoods)
