"""Detect documents contaminated with verbatim or paraphrased benchmark items.

Every document passage is embedded in a latent semantic space and compared with benchmark passages
by cosine similarity. Short quotations barely affect that similarity, so an exact n-gram index of
the items supplies additional candidates. Each candidate is then verified at the term level using
the longest common subsequence (LCS) with the item, the presence of the item's answer nearby, and
verbatim n-gram overlap. Matching ignores case and punctuation. The corpus is scanned in place, and
only matches are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyfit.llm.blocks import counts_to_offsets, iter_text_slices
from tallyfit.llm.documents import join_decisions, row_key, unicode_text, unpack
from tallyfit.llm.latent_space import (
    PASSAGE_TERMS,
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from tallyfit.llm.quotations import QuotationIndex
from tallyfit.llm.scripts import WORD_WEIGHT, weighted_terms
from tallyfit.sources.workspace import materialize_as_parquet

_MATCH_FIELDS = (
    "cosine double, overlap double, has_answer boolean, start long, end long"
)
# Longer items are matched in excerpts of this many terms, so partial leaks are also detected.
_EXCERPT_TERMS = 64
_FALLBACK_ANSWER_WORDS = 5
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a passage as a benchmark leak.

    A passage is a candidate if its similarity is at least ``min_cosine``. It is a leak if at least
    ``min_overlap`` of the item's terms occur in order within a window slightly longer than the
    item, or ``min_overlap_with_answer`` if the answer is also present. The match must cover at
    least ``min_matches`` terms, or all of a shorter item. Quoting ``min_quote`` consecutive terms,
    or all of a shorter item, is a leak regardless of similarity. Items shorter than
    ``min_item_terms`` can match by chance and are never reported.

    Term counts are measured in whole words. In scripts written without spaces, each character
    counts as a fraction of a word, so more terms are required.
    """

    min_cosine: float = 0.4
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    min_matches: int = 9
    min_item_terms: int = 5
    min_quote: int = 13


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return the best match for each document ``key`` and leaked benchmark item.

    Each row has ``item_id``, ``cosine``, ``overlap``, ``has_answer``, and the matched span's
    ``start`` and ``end`` in code points. ``benchmark`` has ``item_id``, ``text`` and an optional
    ``answer``, which defaults to the item's last few words. Null and empty texts never match on
    either side. The benchmark is sent to tasks in blocks of about ``block_bytes``, with one corpus
    scan per block.

    Term frequencies, latent components and the search all use the full corpus.
    """
    texts = docs.select(row_key().alias("key"), unicode_text().alias("text"))
    answer = unicode_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        "item_id", unicode_text().alias("text"), answer.alias("answer")
    )
    items = materialize_as_parquet(items.distinct(), "items")
    space = fit_latent_space(texts, items)

    total_bytes = (
        items.agg(F.sum(octet_length(concat("text", "answer")) + 64)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_results = []
    schema = f"{texts.select('key').schema.toDDL()}, {items.select('item_id').schema.toDDL()}"
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), num_blocks) == block_id
        ).toArrow()
        matches = texts.mapInArrow(
            partial(_search_leaks, space, block, rules), f"{schema}, {_MATCH_FIELDS}"
        )
        block_results.append(materialize_as_parquet(matches, "leaks"))
    best_match = F.max(struct("overlap", "has_answer", "cosine", "start", "end")).alias(
        "best"
    )
    leaks = (
        reduce(DataFrame.unionByName, block_results)
        .groupBy("key", "item_id")
        .agg(best_match)
    )
    return leaks.select("key", "item_id", "best.*")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (leaked item count) and ``leak`` (best match) columns.

    ``leak`` is null for clean documents, and ties are broken by the largest item ID. All rows are
    preserved, and duplicate rows get the same result.
    """
    match = struct("overlap", "has_answer", "item_id", "cosine", "start", "end")
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("key")
    leak_summary = leaks_by_doc.agg(
        count("*").alias("n_items"), F.max(match).alias("leak")
    )
    joined = join_decisions(docs, row_key(), leak_summary, "left").fillna(
        {"n_items": 0}
    )
    return unpack(
        joined.select("doc", isnotnull("leak").alias("contaminated"), "n_items", "leak")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents matched by ``find_leaks`` and return the remaining rows unchanged."""
    contaminated_keys = materialize_as_parquet(
        find_leaks(docs, benchmark, rules).select("key").distinct(), "contaminated"
    )
    return unpack(
        join_decisions(docs, row_key(), contaminated_keys, "anti").select("doc")
    )


def lcs_length(pattern: list[int], sequence: list[int]) -> int:
    """Compute the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    term_masks: dict[int, int] = {}
    for pos, term in enumerate(pattern):
        term_masks[term] = term_masks.get(term, 0) | 1 << pos
    unmatched = full_mask = (1 << len(pattern)) - 1
    for term_mask in filter(None, map(term_masks.get, sequence)):
        matches = unmatched & term_mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()


def _search_leaks(
    space: LatentSpace,
    block: pa.Table,
    rules: LeakRules,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    items = Passages(block["text"].combine_chunks())
    item_vectors = space.embed(items)
    item_terms = np.split(items.hashes, items.terms.edges[1:-1])
    item_weights = np.split(items.weights, items.terms.edges[1:-1])
    answer_terms, _ = weighted_terms(block["answer"].combine_chunks())
    answer_terms = np.split(answer_terms.hashes(), answer_terms.edges[1:-1])
    answers = list(map(_resolve_answer, answer_terms, item_terms, item_weights))
    max_starts = np.maximum(items.terms.counts[items.owners] - _EXCERPT_TERMS, 0)
    excerpt_starts = np.clip(items.offsets - STRIDE, 0, max_starts)
    # Lower the threshold for short items, since the passage's other terms dilute the similarity.
    length_scale = np.sqrt(items.terms.counts[items.owners] / PASSAGE_TERMS).clip(
        0.85, 1
    )
    thresholds = (rules.min_cosine * length_scale).astype(np.float32)
    quotation_index = QuotationIndex(items, rules.min_quote, rules.min_item_terms)

    # Candidates are (cosine, doc index, item index, excerpt start in item, excerpt start in doc).
    def find_similar(passages: Passages, doc_vectors: np.ndarray) -> Iterator[tuple]:
        for cosine, doc_row, item_row in _find_candidates(
            doc_vectors, item_vectors, thresholds
        ):
            doc_start = (
                passages.offsets[doc_row]
                - items.offsets[item_row]
                + excerpt_starts[item_row]
            )
            yield cosine, passages.owners[doc_row], items.owners[
                item_row
            ], excerpt_starts[item_row], doc_start

    def find_quotes(passages: Passages, doc_vectors: np.ndarray) -> Iterator[tuple]:
        for doc_idx, item_idx, doc_pos, item_pos, length in quotation_index.find(
            passages
        ):
            doc_row = passages.holding(doc_idx, doc_pos)
            item_row = items.holding(item_idx, item_pos)
            cosine = float(doc_vectors[doc_row] @ item_vectors[item_row])
            item_start = max(
                excerpt_starts[item_row], item_pos + length - _EXCERPT_TERMS
            )
            yield cosine, doc_idx, item_idx, item_start, doc_pos - item_pos + item_start

    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            passages, matches, seen = Passages(batch["text"][chunk]), [], set()
            term_offsets, doc_vectors = passages.terms.edges, space.embed(passages)
            candidates = chain(
                find_similar(passages, doc_vectors), find_quotes(passages, doc_vectors)
            )
            for cosine, doc_idx, item_idx, item_start, doc_start in candidates:
                if (doc_idx, item_idx, item_start, doc_start) in seen:
                    continue
                seen.add((doc_idx, item_idx, item_start, doc_start))
                terms = passages.hashes[
                    term_offsets[doc_idx] : term_offsets[doc_idx + 1]
                ]
                pattern = item_terms[item_idx][
                    item_start : item_start + _EXCERPT_TERMS
                ].tolist()
                weights = item_weights[item_idx][
                    item_start : item_start + _EXCERPT_TERMS
                ].tolist()
                if match := _verify_leak(
                    terms, doc_start, pattern, weights, answers[item_idx], rules
                ):
                    matches.append((doc_idx, item_idx, cosine, *match))
            if matches:
                doc_indices, item_indices, *metrics, first, last = map(
                    np.array, zip(*matches)
                )
                start = passages.terms.character_offsets(
                    term_offsets[doc_indices] + first
                )[0]
                end = passages.terms.character_offsets(
                    term_offsets[doc_indices] + last
                )[1]
                ids = (
                    batch["key"][chunk].take(doc_indices),
                    block["item_id"].take(item_indices).combine_chunks(),
                )
                column_names = [
                    "key",
                    "item_id",
                    "cosine",
                    "overlap",
                    "has_answer",
                    "start",
                    "end",
                ]
                yield pa.record_batch([*ids, *metrics, start, end], column_names)


def _resolve_answer(
    given: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the given answer terms, falling back to the item's last few words if empty."""
    if len(given):
        return given
    return terms[weights[::-1].cumsum()[::-1] <= _FALLBACK_ANSWER_WORDS * WORD_WEIGHT]


def _find_candidates(
    doc_vectors: np.ndarray, item_vectors: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple]:
    """Yield (cosine, doc row, item row) for each pair of unit vectors that meets its threshold."""
    batch_size = max(1, _COSINE_BATCH_SIZE // max(len(item_vectors), 1))
    for start in range(0, len(doc_vectors), batch_size):
        cosines = doc_vectors[start : start + batch_size] @ item_vectors.T
        hits = np.flatnonzero(cosines >= thresholds)
        cosines = cosines.ravel()
        hits = hits[np.argsort(-cosines[hits])]
        doc_rows, item_rows = np.divmod(hits, len(item_vectors))
        yield from zip(
            cosines[hits].tolist(), (start + doc_rows).tolist(), item_rows.tolist()
        )


def _verify_leak(
    terms: np.ndarray,
    doc_start: int,
    pattern: list[int],
    weights: list[int],
    answer: np.ndarray,
    rules: LeakRules,
) -> tuple[float, bool, int, int] | None:
    """Verify a candidate leak near term offset ``doc_start``.

    Return (overlap, has_answer, first term index, last term index), or None if it is not a leak.
    """
    num_terms = len(pattern)
    num_words = sum(weights) / WORD_WEIGHT
    if not num_terms or num_words < rules.min_item_terms:
        return None
    window_size = num_terms + num_terms // 3
    offset = max(doc_start - PASSAGE_TERMS, 0)
    context = terms[offset : max(doc_start + window_size + PASSAGE_TERMS, 0)].tolist()
    min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
    min_lcs = max(
        min(rules.min_matches * num_terms / num_words, num_terms),
        min_overlap * num_terms,
    )
    context_lcs = lcs_length(pattern, context)
    has_quote = context_lcs >= rules.min_quote and _has_common_ngram(
        pattern, weights, context, rules.min_quote
    )
    min_lcs = min(min_lcs, rules.min_quote) if has_quote else min_lcs
    if context_lcs < min_lcs:
        return None

    # Common words align by chance over long spans, so the match must fit within a short window.
    pattern_terms = set(pattern)
    positions = [pos for pos, term in enumerate(context) if term in pattern_terms]
    best_lcs, first = max(
        (lcs_length(pattern, context[pos : pos + window_size]), pos)
        for pos in positions[: len(positions) - math.ceil(min_lcs) + 1]
    )
    last = max(pos for pos in positions if pos < first + window_size)
    while last > first and lcs_length(pattern, context[first:last]) == best_lcs:
        last -= 1
    has_answer = (
        answer.tobytes()
        in terms[offset + first : offset + last + _EXCERPT_TERMS].tobytes()
    )
    if best_lcs >= min_lcs and (
        has_quote or has_answer or best_lcs >= rules.min_overlap * num_terms
    ):
        return best_lcs / num_terms, has_answer, offset + first, offset + last
    return None


def _has_common_ngram(
    pattern: list[int], weights: list[int], sequence: list[int], min_words: int
) -> bool:
    """Check whether ``sequence`` contains a ``pattern`` n-gram of weighted length ``min_words``."""
    cumulative_weights = counts_to_offsets(weights)
    stops = np.searchsorted(
        cumulative_weights, cumulative_weights + min_words * WORD_WEIGHT
    ).tolist()
    ngrams = {
        tuple(pattern[start:stop])
        for start, stop in enumerate(stops)
        if stop <= len(pattern)
    }
    return any(
        not ngrams.isdisjoint(zip(*(sequence[shift:] for shift in range(length))))
        for length in set(map(len, ngrams))
    )
