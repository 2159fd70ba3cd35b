"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import zlib
from collections import Counter

import numpy as np
import xxhash


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def in_fold(doc_id: int | None, fold: int, num_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, their characters, symbols, duplicate lines, and words in repeated trigrams."""
    words = utf8(text).split()
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    num_chars = len(b"".join(words).decode())
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def tokens(text: str | None) -> list[bytes]:
    return [*utf8(text).lower().split(), b" end "]


def compute_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary token count and smoothed log probability."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_text = ([counts[token] for token in tokens(text)] for text in texts)
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.1) / total) for freq in freqs),
        )
        for freqs in freqs_per_text
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = utf8(text).lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = (b" ".join(words[start : start + shingle_words]) for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = (
        ids[np.bitwise_count(values ^ value) <= radius].tolist() for value in values
    )
    return components(
        fingerprints,
        ((a, b) for a, neighbors in zip(fingerprints, adjacency) for b in neighbors),
    )


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""

    def sliding_windows(data: bytes) -> list[bytes]:
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    counts = Counter(window for text in texts for window in sliding_windows(utf8(text)))
    results = []
    for data in map(utf8, texts):
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(sliding_windows(data)):
            if counts[window] > 1:
                removed[start : start + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((list(map(tuple, spans.tolist())), remaining))
    return results


def allocate_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs``, and redistribute the excess."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        shares = {
            s: remaining * weights[s] / total_weight for s in sizes if s not in capped
        }
        over_cap = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def lcs_length(left: list, right: list) -> int:
    previous = [0] * (len(right) + 1)
    for a in left:
        current = [0]
        for i, b in enumerate(right):
            current.append(
                previous[i] + 1 if a == b else max(previous[i + 1], current[-1])
            )
        previous = current
    return previous[-1]
