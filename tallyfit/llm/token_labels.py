"""Token labels for the toxic-span tagger, derived from document-level labels.

A *cue* is a word or word prefix that occurs in toxic documents significantly more often than
expected by chance. In a toxic document, tokens that match a cue are labelled toxic; all other
tokens, and all tokens of clean documents, are labelled clean.

A *page* is a cluster of near-duplicates with the same label. It has the union of their features and
is counted once. Otherwise, harmless words in a heavily duplicated toxic document would become cues.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from tallyfit.llm.blocks import (
    Spans,
    tokenize_lowercase,
    make_block_udf,
    splitmix64_mix,
    iter_text_slices,
)
from tallyfit.llm.components import connected_components
from tallyfit.sources.workspace import materialize_as_parquet

SPANS_TYPE = "array<struct<start: long, end: long>>"
PREFIX_BYTES = (4, 5, 6, 7, 8)
NO_FEATURE = 0

_MIN_PAGES = 3
# A prefix gets one hit for each distinct matching word in a document, capped at this value.
_MAX_HITS = 4
# Approximate expected number of false positives (harmless features selected as cues).
_FALSE_CUES = 0.05
_SHINGLE_TERMS = 5
_MIN_HASHES = ("first", "second", "third")


def token_features(tokens: Spans) -> np.ndarray:
    """Return a column per token: its hash, its shortest prefix plus length, and its prefixes."""
    leading_bytes = tokens.heads()
    lengths = tokens.ends - tokens.starts
    prefixes = [
        (leading_bytes & np.uint64(256**size - 1)) * (lengths >= size)
        for size in PREFIX_BYTES
    ]
    prefix_with_length = (prefixes[0] | lengths.astype(np.uint64) << np.uint64(40)) * (
        prefixes[0] > 0
    )
    return np.stack([tokens.hashes(), prefix_with_length, *prefixes]).view(np.int64)


def lookup_features(index: pd.Index, features: np.ndarray) -> np.ndarray:
    """Return the position of each feature in the index, or -1 if it is absent."""
    return index.get_indexer(features.ravel()).reshape(features.shape)


def mask_to_spans(tokens: Spans, mask: np.ndarray) -> pa.Array:
    """Convert a token mask to code point spans per text, merging consecutive selected tokens."""
    selected = np.flatnonzero(mask)
    is_start = (np.diff(selected, prepend=-2) > 1) | np.isin(selected, tokens.edges)
    starts, ends = tokens.character_offsets(selected)
    spans = pa.StructArray.from_arrays(
        [starts[is_start], ends[np.roll(is_start, -1)]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(selected[is_start], tokens.edges), spans
    )


def spans_to_mask(tokens: Spans, spans: pa.Array) -> np.ndarray:
    """Return a mask of tokens that overlap a span of their text. Inverse of ``mask_to_spans``."""
    starts, ends = tokens.character_offsets(np.arange(len(tokens.starts)))
    mask = np.zeros(len(starts), bool)
    for doc_start, doc_end, doc_spans in zip(
        tokens.edges, tokens.edges[1:], spans.to_pylist()
    ):
        for span in doc_spans or ():
            begin = doc_start + np.searchsorted(
                ends[doc_start:doc_end], span["start"], "right"
            )
            mask[
                begin : doc_start
                + np.searchsorted(starts[doc_start:doc_end], span["end"])
            ] = True
    return mask


def label_tokens(labelled: DataFrame) -> DataFrame:
    """Add ``toxic_spans`` to distinct rows with a valid, non-null ``text`` and a boolean ``toxic``.

    Every feature of every row is counted and tested.
    """
    return labelled.withColumn("toxic_spans", _cue_spans(find_cues(labelled)))


def find_cues(labelled: DataFrame) -> np.ndarray:
    """Select the features that individually indicate a toxic document."""
    docs = _with_pages(labelled)
    counts = materialize_as_parquet(
        _feature_counts(docs).where(col("total") >= _MIN_PAGES), "cues"
    )
    n_tests, base_rate = counts.agg(count("*"), F.sum("toxic") / F.sum("total")).first()
    if not n_tests or not 0 < base_rate < 1:
        return np.zeros(0, np.int64)

    toxic_hits = col("toxic")
    clean_hits = col("total") - col("toxic")
    toxic_rate = least(toxic_hits / col("total"), lit(1 - 1e-9))
    candidates = counts.where(
        (toxic_rate >= (1 + base_rate) / 2) & (col("toxic_pages") >= _MIN_PAGES)
    )
    is_significant = _log_likelihood_ratio(
        toxic_hits, clean_hits, toxic_rate, base_rate, F.log
    ) > math.log(n_tests / _FALSE_CUES)
    cues = candidates.where(is_significant).select("cue").toArrow()["cue"].to_numpy()

    # Toxic documents with no cue yet are rarer and must have some cause, so use a lower threshold.
    uncovered = materialize_as_parquet(
        docs.where("toxic").where(F.size(_cue_spans(cues)) == 0), "unexplained"
    )
    hits = _page_hits(uncovered).join(
        candidates.select("cue", clean_hits.alias("clean")), "cue"
    )
    n_toxic_pages, n_uncovered = (
        df.where("toxic").select("page").distinct().count() for df in (docs, uncovered)
    )
    return np.append(
        cues,
        _select_cues_greedily(
            hits.toArrow(), n_uncovered, n_toxic_pages, base_rate, n_tests
        ),
    )


def _cue_spans(cues: np.ndarray) -> Column:
    """Build a column of the token spans that match any cue. Clean rows get no spans."""
    index = pd.Index(cues)

    def find_spans(texts: pa.Array) -> dict:
        tokens = tokenize_lowercase(texts)
        return {
            "spans": mask_to_spans(
                tokens,
                (lookup_features(index, token_features(tokens)) >= 0).any(axis=0),
            )
        }

    toxic_text = when(col("toxic"), col("text")).otherwise("")
    return make_block_udf(lambda: find_spans, f"spans {SPANS_TYPE}")(toxic_text)[
        "spans"
    ]


def _with_pages(labelled: DataFrame) -> DataFrame:
    """Cluster near-duplicates with MinHash.

    Returns ``text``, ``toxic``, the cluster id ``page`` and the singleton flag ``alone``.
    """

    def compute_signatures(texts: pa.Array) -> dict:
        return _min_hashes(tokenize_lowercase(texts))

    signature = make_block_udf(
        lambda: compute_signatures, ", ".join(f"{name} long" for name in _MIN_HASHES)
    )("text")
    docs = labelled.select("text", "toxic", xxhash64("text", "toxic").alias("node"))
    buckets = array(*(xxhash64("toxic", f"signature.{name}") for name in _MIN_HASHES))
    with_signatures = docs.withColumn("signature", signature)
    members = materialize_as_parquet(
        with_signatures.select("node", explode(buckets).alias("bucket")), "min-hashes"
    )
    representatives = members.groupBy("bucket").agg(F.min("node").alias("b"))
    clusters = connected_components(
        members.withColumnRenamed("node", "a").join(representatives, "bucket")
    )
    page_id = coalesce("component", "node")
    is_singleton = isnull("component")
    joined = docs.join(clusters, "node", "left")
    return joined.select(
        "text", "toxic", page_id.alias("page"), is_singleton.alias("alone")
    )


def _min_hashes(tokens: Spans) -> dict:
    """Compute MinHash values of each text's shingles. Near-duplicates almost always share one."""
    hashes, doc_idx = tokens.hashes(), tokens.owners
    shingles = np.zeros_like(hashes)
    last_token = tokens.edges[doc_idx + 1] - 1
    for offset in range(_SHINGLE_TERMS):
        shingles = splitmix64_mix(
            shingles + hashes[np.minimum(np.arange(len(hashes)) + offset, last_token)]
        )
    signatures = {
        name: np.full(len(tokens.counts), np.iinfo(np.int64).max)
        for name in _MIN_HASHES
    }
    for values in signatures.values():
        shingles = splitmix64_mix(shingles)
        np.minimum.at(values, doc_idx, shingles.view(np.int64))
    return signatures


def _feature_counts(docs: DataFrame) -> DataFrame:
    """Count ``toxic`` hits, ``total`` hits and ``toxic_pages`` for each ``cue``."""
    # Most pages are a single row, and those are pre-aggregated within each task.
    singletons = docs.where("alone").select("text", "toxic")
    singletons = singletons.mapInArrow(
        _count_hits, "cue long, toxic long, total long, toxic_pages long"
    )
    toxic = col("toxic").cast("long")
    duplicates = _page_hits(docs.where("NOT alone")).select(
        "cue", toxic * col("hits"), "hits", toxic
    )
    sums = (F.sum(name).alias(name) for name in singletons.columns[1:])
    return singletons.union(duplicates).groupBy("cue").agg(*sums)


def _page_hits(docs: DataFrame) -> DataFrame:
    """Return ``toxic`` and the maximum per-document ``hits`` for each ``page`` and ``cue``."""
    schema = "page long, toxic boolean, cue long, hits long"
    hits = docs.select("text", "toxic", "page").mapInArrow(_list_hits, schema)
    return hits.groupBy("page", "toxic", "cue").agg(F.max("hits").alias("hits"))


def _log_likelihood_ratio(
    toxic_hits, clean_hits, toxic_rate, expected_rate: float, log
):
    """Compute the log-likelihood ratio of observed vs. expected toxic rate on columns or arrays."""
    return toxic_hits * log(toxic_rate / expected_rate) + clean_hits * log(
        (1 - toxic_rate) / (1 - expected_rate)
    )


def _select_cues_greedily(
    page_hits: pa.Table,
    n_uncovered: int,
    n_toxic_pages: int,
    base_rate: float,
    n_tests: int,
) -> np.ndarray:
    """Greedily select cues from the hits on the ``n_uncovered`` toxic pages that have none yet."""
    page_ids = page_hits["page"].to_numpy()
    hits = page_hits["hits"].to_numpy()
    cues, first_idx, codes = np.unique(
        page_hits["cue"].to_numpy(), return_index=True, return_inverse=True
    )
    clean_hits = page_hits["clean"].to_numpy()[first_idx]
    selected = []
    while len(codes):
        expected_rate = (
            base_rate
            * n_uncovered
            / (base_rate * n_uncovered + (1 - base_rate) * n_toxic_pages)
        )
        support = np.bincount(codes, hits, len(cues))
        toxic_rate = np.clip(
            support / np.maximum(support + clean_hits, 1), 1e-9, 1 - 1e-9
        )
        eligible = (toxic_rate >= expected_rate) & (
            np.bincount(codes, minlength=len(cues)) >= _MIN_PAGES
        )
        scores = (
            _log_likelihood_ratio(
                support, clean_hits, toxic_rate, expected_rate, np.log
            )
            * eligible
        )
        if scores.max() <= math.log(n_tests):
            break
        selected.append(scores.argmax())
        covered_pages = page_ids[codes == selected[-1]]
        is_uncovered = ~np.isin(page_ids, covered_pages)
        n_uncovered = n_uncovered - len(covered_pages)
        page_ids = page_ids[is_uncovered]
        codes = codes[is_uncovered]
        hits = hits[is_uncovered]
    return cues[selected]


def _compute_feature_hits(
    tokens: Spans,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct features and parallel arrays of text index, feature index and hits."""
    features = token_features(tokens)
    doc_idx = tokens.owners
    mask = (features != NO_FEATURE) & ~pd.Index(features[0] + doc_idx).duplicated()
    codes, uniques = pd.factorize(features[mask])
    pairs = np.broadcast_to(doc_idx, features.shape)[mask] * len(uniques) + codes
    pairs, hits = np.unique(pairs, return_counts=True)
    return uniques, *np.divmod(pairs, len(uniques)), np.minimum(hits, _MAX_HITS)


def _count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            cues, doc_idx, codes, hits = _compute_feature_hits(
                tokenize_lowercase(batch["text"][row_slice])
            )
            toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[doc_idx]
            sums = [
                np.bincount(codes, values, len(cues))
                for values in (hits * toxic, hits, toxic)
            ]
            names = ["cue", "toxic", "total", "toxic_pages"]
            yield pa.record_batch([cues, *np.array(sums, np.int64)], names)


def _list_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["page", "toxic", "cue"]
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            cues, doc_idx, codes, hits = _compute_feature_hits(
                tokenize_lowercase(batch["text"][row_slice])
            )
            doc_columns = (
                batch[name][row_slice].take(doc_idx) for name in ("page", "toxic")
            )
            doc_hits = pa.table([*doc_columns, cues[codes], hits], [*keys, "hits"])
            max_hits = doc_hits.group_by(keys, use_threads=False).aggregate(
                [("hits", "max")]
            )
            yield from max_hits.rename_columns({"hits_max": "hits"}).to_batches()
