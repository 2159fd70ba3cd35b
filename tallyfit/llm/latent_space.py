"""Latent semantic passage embeddings from a distributed randomized SVD of the TF-IDF matrix.

Texts are split into passages of 32 terms with 50% overlap. Document frequencies and the SVD are
both computed over the full corpus. The SVD (Halko, Martinsson and Tropp, 2011) runs a few power
iterations, multiplying a random matrix by the passage matrix and its transpose. Passages are
materialized once as term IDs and stay in their partitions; only terms-by-rank sums are collected.

A truncated SVD cannot represent a passage whose terms occur nowhere else, which is exactly what
identifies a leaked test item. The residual is therefore retained as a random projection (sketch).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.blocks import counts_to_offsets, concat_ranges, iter_text_slices
from tallyfit.llm.scripts import weighted_terms
from tallyfit.llm.sums import sum_arrays
from tallyfit.operators.rows import repartition_small_scan
from tallyfit.sources.workspace import materialize_as_parquet

STRIDE = 16
PASSAGE_TERMS = 2 * STRIDE

_NUM_HASH_BUCKETS = 1 << 20
_PADDING_INDEX = _NUM_HASH_BUCKETS
_COMMON_TERMS = 2048
_ROW_BATCH_SIZE = 1024
_STRIP_BATCH_BYTES = 1 << 18
_RUN_ROWS = 8


class Passages:
    """Executor-side batch of texts, tokenized, hashed and split into overlapping passages.

    A strip is a padded block of ``STRIDE`` terms. Each passage spans two consecutive strips.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.terms, self.weights = weighted_terms(texts)
        self.hashes = self.terms.hashes()
        lengths = self.terms.counts
        passage_counts = np.maximum(-(-lengths // STRIDE) - 1, lengths > 0)
        self.strip_edges = strip_offsets = counts_to_offsets(passage_counts + 1)

        self.strips = np.full((strip_offsets[-1], STRIDE), _PADDING_INDEX, np.int32)
        self.strips.reshape(-1)[
            concat_ranges(strip_offsets[:-1] * STRIDE, lengths)
        ] = self.slots
        self.first_strip = concat_ranges(strip_offsets[:-1], passage_counts)
        self.owners = np.repeat(np.arange(len(texts)), passage_counts)
        self.offsets = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * STRIDE
        )
        self._edges = counts_to_offsets(passage_counts)

    def holding(self, text_idx: int, position: int) -> int:
        """Return the index of the text's last passage that contains the term at ``position``."""
        return min(
            self._edges[text_idx] + position // STRIDE, self._edges[text_idx + 1] - 1
        )

    @property
    def slots(self) -> np.ndarray:
        """The hash bucket of each term."""
        return self.hashes.view(np.int64) & (_NUM_HASH_BUCKETS - 1)


@dataclass(frozen=True)
class LatentSpace:
    """A term embedding table.

    ``vectors`` has one row per vocabulary term, plus a final zero row for padding and unknown
    terms. ``rows`` maps each hash bucket to its row in ``vectors``.
    """

    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Return an L2-normalized embedding per passage, or zeros if it has no vocabulary terms."""
        strip_vectors = _sum_rows(self.vectors, self.rows[passages.strips])
        vectors = strip_vectors[passages.first_strip]
        vectors += strip_vectors[passages.first_strip + 1]
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + np.float32(1e-20))[
            :, None
        ]
        return vectors


def fit_latent_space(
    corpus: DataFrame,
    items: DataFrame,
    rank: int = 96,
    sketch_dim: int = 96,
    power_iterations: int = 2,
    max_terms: int = 50_000,
    seed: int = 0,
) -> LatentSpace:
    """Fit a latent space for searching a corpus for benchmark items.

    Both inputs must have a valid, non-null ``text`` column. The TF-IDF matrix contains every item
    and corpus passage, scaled so that both inputs have equal total weight. The vocabulary consists
    of the most common corpus terms and all item terms. If it exceeds ``max_terms``, the rarer
    terms share columns.
    """
    corpus_freq, num_docs, num_corpus_passages = _document_frequencies(corpus)
    item_freq, _, num_item_passages = _document_frequencies(items)
    common_terms = np.argsort(-corpus_freq, kind="stable")[:_COMMON_TERMS]
    priority = np.where(item_freq > 0, item_freq + corpus_freq / (num_docs + 1), 0)
    priority[common_terms] += corpus_freq[common_terms]
    ranked_terms = np.argsort(-priority, kind="stable")[: np.count_nonzero(priority)]
    vocab, overflow = np.split(ranked_terms, [max_terms])
    term_ids = np.full(
        _NUM_HASH_BUCKETS + 1, len(vocab), np.min_scalar_type(len(vocab))
    )
    term_ids[vocab] = np.arange(len(vocab))
    term_ids[overflow] = len(vocab) - 1 - np.arange(len(overflow)) % (max_terms // 2)
    idf = np.append(np.log1p((num_docs + 1) / (corpus_freq[vocab] + 1)), 0)

    corpus_weight = num_item_passages / max(num_corpus_passages, 1)
    matrix = _build_passage_table(items, term_ids, idf, 1.0).union(
        _build_passage_table(corpus, term_ids, idf, corpus_weight)
    )
    matrix = repartition_small_scan(materialize_as_parquet(matrix, "passages"))

    rng = np.random.default_rng(seed)
    product = rng.standard_normal((len(idf), rank + 8))
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(product)[0]
        weighted_basis = (basis * idf[:, None]).astype(np.float32, order="C")
        accumulate_product = partial(_add_gram_product, term_ids.dtype, weighted_basis)
        product = sum_arrays(matrix, accumulate_product, basis.shape) * idf[:, None]
    components = basis @ np.linalg.eigh(basis.T @ product)[1][:, ::-1][:, :rank]

    residual = rng.standard_normal((len(idf), sketch_dim)) / np.sqrt(max(sketch_dim, 1))
    residual -= components @ (components.T @ residual)
    return LatentSpace(
        term_ids, (np.hstack([components, residual]) * idf[:, None]).astype(np.float32)
    )


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, float, float]:
    """Return the document frequency of each hash bucket, the text count and the passage count."""

    def accumulate_counts(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for chunk in iter_text_slices(batch["text"]):
            passages = Passages(batch["text"][chunk])
            pairs = np.sort(passages.terms.owners * _NUM_HASH_BUCKETS + passages.slots)
            np.add.at(
                totals,
                pairs[np.diff(pairs, prepend=-1) > 0] & (_NUM_HASH_BUCKETS - 1),
                1.0,
            )
            totals[_NUM_HASH_BUCKETS:] += len(passages.terms.counts), len(
                passages.owners
            )

    totals = sum_arrays(
        texts.select("text"), accumulate_counts, (_NUM_HASH_BUCKETS + 2,)
    )
    return totals[:_NUM_HASH_BUCKETS], *totals[_NUM_HASH_BUCKETS:].tolist()


def _build_passage_table(
    texts: DataFrame, term_ids: np.ndarray, idf: np.ndarray, weight: float
) -> DataFrame:
    """Encode each text as packed term IDs (``strips``) and a scale factor per strip (``scales``).

    The scale is ``weight`` divided by the squared TF-IDF norm of the passage starting at that
    strip. It is 0 if no passage starts there or the passage has no vocabulary terms.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                passages = Passages(batch["text"][chunk])
                strips, starts = term_ids[passages.strips], passages.first_strip
                sq_norms = _squared_norms(
                    np.hstack([strips[starts], strips[starts + 1]]), idf
                )
                scales = np.zeros(len(strips), np.float32)
                scales[starts[sq_norms > 0]] = weight / sq_norms[sq_norms > 0]
                packed = [
                    _pack(values, passages.strip_edges) for values in (strips, scales)
                ]
                yield pa.record_batch(packed, ["strips", "scales"])

    return texts.select("text").mapInArrow(
        encode_batches, "strips binary, scales binary"
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def _unpack(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def _squared_norms(term_ids: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each row of term IDs."""
    sorted_ids = np.sort(term_ids.astype(np.int32)).ravel()
    is_run_start = np.diff(sorted_ids, prepend=np.int32(-1)) != 0
    is_run_start[::PASSAGE_TERMS] = True
    starts = np.flatnonzero(is_run_start)
    tfidf = np.diff(starts, append=len(sorted_ids)) * idf.take(sorted_ids.take(starts))
    return np.bincount(starts // PASSAGE_TERMS, tfidf**2, len(term_ids))


def _add_gram_product(
    dtype: np.dtype, basis: np.ndarray, batch: pa.RecordBatch, total: np.ndarray
) -> None:
    """Add ``C.T @ S @ C @ basis`` to ``total``, for passage term counts C and diagonal scales S."""
    for chunk in iter_text_slices(batch["strips"], _STRIP_BATCH_BYTES):
        strips = _unpack(batch["strips"][chunk], dtype).reshape(-1, STRIDE)
        strip_vectors = _sum_rows(basis, strips)
        projections = strip_vectors[:-1] + strip_vectors[1:]
        projections *= _unpack(batch["scales"][chunk], np.float32)[:-1, None]

        # Each term accumulates the projections of both passages that contain its strip.
        updates = np.zeros((len(strips) + 1, basis.shape[1]), np.float32)
        updates[1:-1] = projections
        updates[:-2] += projections
        known_positions = np.flatnonzero(strips.ravel() < len(basis) - 1)
        _scatter_add_rows(
            total, strips.take(known_positions), updates, known_positions // STRIDE
        )


def _scatter_add_rows(
    total: np.ndarray, targets: np.ndarray, table: np.ndarray, indices: np.ndarray
) -> None:
    """Scatter-add rows, as a faster equivalent of ``np.add.at(total, targets, table[indices])``.

    Uses a tree reduction: each target's rows are repeatedly summed in short, padded runs until one
    row remains. The last row of ``table`` is used as padding and must be all zeros.
    """
    indices = indices.take(np.argsort(targets, kind="stable"))
    counts = np.bincount(targets)
    targets = np.flatnonzero(counts)
    counts = counts[counts > 0]
    while len(targets):
        run_counts = -(-counts // _RUN_ROWS)
        offsets = counts_to_offsets(run_counts)
        padded = np.full((offsets[-1] + 1, _RUN_ROWS), len(table) - 1)
        padded.reshape(-1)[concat_ranges(offsets[:-1] * _RUN_ROWS, counts)] = indices
        table = _sum_rows(table, padded)
        is_reduced = run_counts == 1
        total[targets[is_reduced]] += table.take(offsets[:-1][is_reduced], axis=0)
        targets = targets[~is_reduced]
        counts = run_counts[~is_reduced]
        indices = concat_ranges(offsets[:-1][~is_reduced], counts)


def _sum_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in batches."""
    sums = np.empty((len(indices), table.shape[1]), table.dtype)
    chunk_size = _ROW_BATCH_SIZE // indices.shape[1]
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        table.take(indices[chunk].T, axis=0).sum(axis=0, out=sums[chunk])
    return sums
