"""Executor-side exact n-gram matching between texts and benchmark items."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tallyfit.llm.blocks import counts_to_offsets
from tallyfit.llm.latent_space import Passages
from tallyfit.llm.scripts import WORD_WEIGHT

_BASE = 0x9E3779B97F4A7C15


class QuotationIndex:
    """A hash index of every n-gram of ``ngram_words`` words in the benchmark items.

    Shorter items are indexed whole, and items with fewer than ``min_item_words`` words are skipped.
    N-grams are compared by hash, so there are no false negatives, but callers must verify each
    match against the terms.
    """

    def __init__(self, items: Passages, ngram_words: int, min_item_words: int) -> None:
        offsets = items.terms.edges
        item_ids = items.terms.owners
        cum_weights = counts_to_offsets(items.weights)
        sizes = np.diff(cum_weights[offsets])[item_ids]
        stops = np.searchsorted(
            cum_weights, cum_weights[:-1] + np.minimum(sizes, ngram_words * WORD_WEIGHT)
        )
        starts = np.flatnonzero(
            (stops <= offsets[item_ids + 1]) & (sizes >= min_item_words * WORD_WEIGHT)
        )
        lengths = stops[starts] - starts
        item_ids = item_ids[starts]
        hasher = _RollingHash(items.hashes)

        self._lengths = np.unique(lengths).tolist()
        self._openings = pd.Index(
            hasher.hashes(starts, min(self._lengths, default=0))
        ).unique()
        ngrams = {
            "run": hasher.hashes(starts, lengths),
            "item": item_ids,
            "in_item": starts,
        }
        ngrams = pd.DataFrame(ngrams).drop_duplicates(["run", "item"])
        ngrams["in_item"] -= offsets[ngrams["item"]]
        self._known = ngrams.set_index("run").sort_index()

    def find(self, texts: Passages) -> Iterator[np.ndarray]:
        """Yield ``[text, item, text offset, item offset, length]`` for each matching n-gram.

        The offsets refer to the n-gram's first occurrence in the text and in the item.
        """
        if not self._lengths:
            return
        offsets = texts.terms.edges
        hasher = _RollingHash(texts.hashes)
        min_length = self._lengths[0]
        starts = np.arange(len(texts.hashes) - min_length + 1)
        starts = starts[
            self._openings.get_indexer(hasher.hashes(starts, min_length)) >= 0
        ]
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        for length in self._lengths:
            in_bounds = starts + length <= offsets[text_ids + 1]
            starts = starts[in_bounds]
            text_ids = text_ids[in_bounds]
            ngrams = pd.DataFrame(
                {"text": text_ids, "in_text": starts - offsets[text_ids]}
            )
            ngrams = ngrams.assign(run=hasher.hashes(starts, length)).drop_duplicates(
                ["run", "text"]
            )
            matches = ngrams.join(self._known, "run", "inner").assign(length=length)
            yield from matches[
                ["text", "item", "in_text", "in_item", "length"]
            ].to_numpy()


class _RollingHash:
    """Polynomial hashes of contiguous subsequences, computed from prefix sums modulo 2**64."""

    def __init__(self, term_hashes: np.ndarray) -> None:
        powers, self._inverses = (
            np.full(len(term_hashes), base, np.uint64).cumprod()
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self._sums = np.append(np.uint64(0), (term_hashes * powers).cumsum())

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        range_sums = self._sums[starts + lengths] - self._sums[starts]
        return (range_sums * self._inverses[starts]).view(np.int64)
