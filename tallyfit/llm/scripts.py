"""Executor-side tokenization that yields comparable terms for scripts with and without spaces.

In Chinese, Japanese or Thai, an unbroken run of letters is a whole clause, so each letter and its
combining marks form one term. Such a term carries less information than a word and is weighted as
a fraction of one.
"""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from tallyfit.llm.blocks import Spans, tokenize_lowercase, concat_ranges

WORD_WEIGHT = 6

# Keyed by Unicode name prefix. A word is about 1.5 ideographs, two kana, or three letters.
_LETTER_WEIGHTS = {
    ("CJK", "YI "): 4,
    ("HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA", "COMBINING KATAKANA"): 3,
    (
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI",
        "JAVANESE",
        "BALINESE",
    ): 2,
}
_WIDTH_FORMS = ("FULLWIDTH", "HALFWIDTH")
_OTHER, _MARK, _SEPARATOR = 0, -1, -2


def weighted_terms(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Tokenize valid, non-null texts and return the lowercase terms and their weights."""
    terms = tokenize_lowercase(texts)
    data = terms.block.data
    char_starts = np.flatnonzero(data >= 0xE0)
    char_ends = char_starts + 3 + (data[char_starts] >= 0xF0)
    chars = Spans(
        terms.block,
        char_starts,
        char_ends,
        np.searchsorted(char_starts, terms.block.edges),
    )
    unique_chars, inverse = np.unique(chars.heads(), return_inverse=True)
    kinds = np.array(
        [_classify_character(packed) for packed in unique_chars.tolist()], np.int8
    )[inverse]
    if not kinds.any():
        return terms, np.full(len(terms.starts), WORD_WEIGHT, np.int8)

    in_term, is_boundary = np.zeros((2, len(data)), bool)
    in_term[terms.starts] = in_term[terms.ends] = True
    in_term = np.logical_xor.accumulate(in_term)
    in_term[
        concat_ranges(
            char_starts[kinds == _SEPARATOR],
            (char_ends - char_starts)[kinds == _SEPARATOR],
        )
    ] = False
    is_boundary[char_starts[kinds != _OTHER]] = is_boundary[
        char_ends[kinds != _OTHER]
    ] = True
    is_boundary[char_starts[kinds == _MARK]] = False
    prev_in_term = np.roll(in_term, 1)
    starts = np.flatnonzero(in_term & (is_boundary | ~prev_in_term))
    stops = np.flatnonzero(prev_in_term & (is_boundary | ~in_term))
    weights = np.full(len(starts), WORD_WEIGHT, np.int8)
    weights[np.searchsorted(starts, char_starts[kinds > 0])] = kinds[kinds > 0]
    return (
        Spans(terms.block, starts, stops, np.searchsorted(starts, terms.block.edges)),
        weights,
    )


@cache
def _classify_character(packed: int) -> int:
    """Return the weight of a single-letter term, or ``_MARK``, ``_SEPARATOR`` or ``_OTHER``."""
    character = packed.to_bytes(4, "little").rstrip(b"\0").decode()
    name = unicodedata.name(character, "")
    category = unicodedata.category(character)[0]
    weights = (
        weight
        for prefixes, weight in _LETTER_WEIGHTS.items()
        if name.startswith(prefixes)
    )
    weight = next(weights, _OTHER)
    if category not in "LMN" and (weight or name.startswith(_WIDTH_FORMS)):
        return _SEPARATOR
    return _MARK if weight and category == "M" else weight
