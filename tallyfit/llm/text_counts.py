"""Task-side text statistics: word, symbol and repetition counts, and script detection."""

import numpy as np
import pandas as pd

from tallyfit.llm.blocks import Block, Spans, splitmix64_mix, sum_segments

COUNT_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
_ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))

# Maps the first code point of each range of Unicode blocks to its script.
_SCRIPT_RANGES = {
    0x0080: "Other",
    0x00C0: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Indic",
    0x0E00: "Thai",
    0x0E80: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xD800: "Other",
}


def count_words(words: Spans, hashes: np.ndarray) -> dict:
    """Compute the ``COUNT_FIELDS`` for each text. Words and lines are compared by 64-bit hash."""
    block, doc_idx = words.block, words.owners
    continuation_bytes = sum_segments(block.data & 0xC0 == 0x80, block.edges)

    lines = block.runs(block.data != ord("\n"))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate_line = pd.Index(
        lines.hashes() + lines.owners.view(np.uint64)
    ).duplicated()

    trigram_prefixes = splitmix64_mix(
        splitmix64_mix(hashes[:-2] + doc_idx[:-2].view(np.uint64)) + hashes[1:-1]
    )
    valid_starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    repeat_starts = valid_starts[
        pd.Index((trigram_prefixes + hashes[2:])[valid_starts]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    ] = True
    return {
        "n_words": words.counts,
        "word_chars": sum_segments(words.ends - words.starts, words.edges)
        - continuation_bytes,
        "n_symbols": sum_segments(block.among(_SYMBOLS), block.edges),
        "n_dup_lines": sum_segments(is_duplicate_line & has_word, lines.edges),
        "n_repeat_words": sum_segments(is_repeated, words.edges),
    }


def detect_dominant_scripts(block: Block) -> np.ndarray:
    """Return the most frequent script in each valid UTF-8 text, or "Other" if it has no letters."""
    codes, names = pd.factorize(np.array(list(_SCRIPT_RANGES.values()), object))
    positions = np.flatnonzero(block.data > 127)
    non_ascii = block.data[positions]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    doc_idx = np.searchsorted(block.edges, positions[non_ascii >= 0xC0], "right") - 1
    scripts = codes[np.searchsorted(list(_SCRIPT_RANGES), code_points, "right") - 1]

    n_docs = len(block.edges) - 1
    counts = np.bincount(
        scripts * n_docs + doc_idx, minlength=len(names) * n_docs
    ).reshape(-1, n_docs)
    counts[names == "Latin"] += sum_segments(block.among(_ASCII_LETTERS), block.edges)
    return names[counts.argmax(axis=0)]
