"""Toxic span detection with a linear-chain conditional random field (CRF).

Each token is tagged clean or toxic based on the token, its prefixes, and the tags of neighbouring
tokens. Running forward-backward over a whole text gives each token's marginal probability of being
toxic. These marginals determine the document's score and the offsets of its toxic spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    desc,
    floor,
    least,
    lit,
    when,
)

from tallyfit.llm.blocks import (
    counts_to_offsets,
    tokenize_lowercase,
    make_block_udf,
    concat_ranges,
    sum_segments,
    iter_text_slices,
)
from tallyfit.llm.chains import PackedSequences, Posteriors
from tallyfit.llm.documents import (
    annotate,
    bounded_sample,
    deterministic_uniform,
    unicode_text,
    unpack,
)
from tallyfit.llm.token_labels import (
    NO_FEATURE,
    SPANS_TYPE,
    label_tokens,
    lookup_features,
    spans_to_mask,
    mask_to_spans,
    token_features,
)
from tallyfit.sources.workspace import materialize_as_parquet

THRESHOLD = 0.5

_BLOCK_BYTES = 1 << 21
_SEQUENCE_TOKENS = 12
# Marginals below this are not summed; otherwise any sufficiently long text would score as toxic.
_NOISE = 0.1
# With this cap, a single token with a 98.5% probability of being toxic always flags its document.
_MAX_EVIDENCE_BITS = 6
# Oversampling factor for sequences with a toxic token. Sample weights correct for the bias.
_TOXIC_PRIORITY = 20.0


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF. ``weights`` holds four transition weights, one per feature, and a trailing 0.

    A token with marginal ``p`` contributes ``-log2(1 - p)`` bits of evidence that its document is
    toxic. ``convicting_bits`` is the amount of evidence at which the score reaches 0.5.
    """

    features: pd.Index
    weights: np.ndarray
    convicting_bits: float = 1.0

    def posteriors(
        self,
        sequences: PackedSequences,
        feature_idx: np.ndarray,
        weights: np.ndarray | float = 1.0,
    ) -> Posteriors:
        """Run forward-backward on the token features, as if each sequence followed a clean tag."""
        transitions = np.exp(self.weights[:4]).reshape(2, 2)
        emissions = np.ones((feature_idx.shape[1], 2))
        emissions[:, 1] = np.exp(
            sequences.pack(self.weights[4:][feature_idx].sum(axis=0))
        )
        return sequences.posteriors(emissions, transitions[0], transitions, weights)

    def tag(self, texts: pa.Array) -> dict:
        """Return the ``toxicity`` score and ``toxic_spans`` of each text."""
        tokens = tokenize_lowercase(texts)
        sequences = PackedSequences(tokens.counts)
        feature_idx = lookup_features(self.features, token_features(tokens))
        marginals = sequences.unpack(
            self.posteriors(sequences, feature_idx).states[:, 1]
        ).clip(0, 1 - 1e-12)
        bits = -np.log1p(-marginals) / np.log(2)
        evidence = sum_segments(bits * (marginals >= _NOISE), tokens.edges)
        np.maximum.at(evidence, tokens.owners, bits)
        scores = evidence / (evidence + self.convicting_bits)
        return {
            "toxicity": scores,
            "toxic_spans": mask_to_spans(tokens, marginals >= THRESHOLD),
        }


def fit_from_document_labels(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> SpanTagger:
    """Fit a tagger from document-level ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    ``token_labels`` derives token labels for a sample of ``max_documents`` per class. Null labels
    and null ids are ignored, and an id with conflicting labels is treated as toxic. If either class
    has no examples, the tagger flags nothing as toxic.
    """
    valid_labels = labels.where(col("toxic").try_cast("int").isin(0, 1)).join(
        docs, "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sample = bounded_sample(valid_labels, "toxic", col("doc_id"), max_documents)
    texts = docs.select("doc_id", unicode_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    labelled = materialize_as_parquet(
        texts.select("text", "toxic", "weight").distinct(), "labelled"
    )
    annotated = materialize_as_parquet(label_tokens(labelled), "annotated")
    return _calibrate_tagger(fit_tagger(annotated, "weight"), labelled)


def fit_tagger(
    annotated: DataFrame,
    weight_col: str | None = None,
    max_sequences: int = 20_000,
    max_features: int = 100_000,
    l2_penalty: float = 0.1,
    iterations: int = 60,
) -> SpanTagger:
    """Fit a tagger on rows of ``text`` and ``toxic_spans`` (code point ranges).

    Spark splits the texts into short sequences and merges those with identical features and tags,
    which covers most clean ones. The conditional likelihood is maximized, with L2 regularization,
    on a weighted sample of at most ``max_sequences`` sequences. Only tokens with one of the
    ``max_features`` features most frequent on toxic tokens get weights.
    """
    weights = (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight")
    docs = annotated.select(unicode_text().alias("text"), "toxic_spans", weights)
    feature_counts = (
        docs.mapInArrow(_extract_toxic_features, "feature long")
        .groupBy("feature")
        .count()
    )
    top_features = (
        feature_counts.orderBy(desc("count"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
    )

    extract_sequences = partial(_extract_sequences, pd.Index(top_features.to_numpy()))
    sequences = docs.mapInArrow(
        extract_sequences, "features array<long>, tags array<boolean>, weight double"
    )
    merged = sequences.groupBy("features", "tags").agg(F.sum("weight").alias("weight"))
    # Priority sampling (Duffield, Lund and Thorup, 2007) keeps the weighted sums unbiased.
    boost = when(array_contains("tags", True), _TOXIC_PRIORITY).otherwise(1.0)
    priority = col("weight") * boost / (1 - deterministic_uniform("features", "tags"))
    ranked = merged.withColumns({"boost": boost, "priority": priority}).orderBy(
        desc("priority")
    )
    sample = ranked.limit(max_sequences + 1).toArrow()
    cutoff = sample["priority"][max_sequences:].to_numpy().sum()
    sample = sample[:max_sequences]
    sample_weights = np.maximum(
        sample["weight"].to_numpy(), cutoff / sample["boost"].to_numpy()
    )
    return _maximize_likelihood(sample, sample_weights, l2_penalty, iterations)


def tag_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_spans`` with ``start`` and ``end`` in code points.

    The score increases with the probability that any suspicious token is toxic, regardless of text
    length. A null text, or one with no letters or digits, scores 0 and has no spans.
    """
    return unpack(annotate(docs, _tag_column(tagger)))


def drop_toxic(
    docs: DataFrame, tagger: SpanTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity is below the threshold, with their columns unchanged."""
    return docs.where(_tag_column(tagger)["toxicity"] < threshold)


def _calibrate_tagger(tagger: SpanTagger, labelled: DataFrame) -> SpanTagger:
    """Choose the evidence threshold (at least one bit) that minimizes weighted error on labels."""
    score = _tag_column(tagger)["toxicity"].alias("score")
    gain = when(col("toxic"), -col("weight")).otherwise(col("weight")).alias("gain")
    bits = floor(col("score") / (1 - col("score"))) + 1
    # Cap higher values instead of filtering them out. A filter would make Spark tag each text
    # twice, in a second Python worker per task, and those workers keep their memory for later jobs.
    bits = least(bits, lit(_MAX_EVIDENCE_BITS + 1)).alias("bits")
    gains = dict(labelled.select(score, gain).groupBy(bits).sum("gain").collect())
    best_idx = np.cumsum(
        [gains.get(bits, 0.0) for bits in range(1, _MAX_EVIDENCE_BITS + 1)]
    ).argmax()
    return replace(tagger, convicting_bits=1.0 + best_idx)


def _tag_column(tagger: SpanTagger) -> Column:
    schema = f"toxicity double, toxic_spans {SPANS_TYPE}"
    return make_block_udf(lambda: tagger.tag, schema, _BLOCK_BYTES)(unicode_text())


def _iter_tagged_blocks(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            tokens = tokenize_lowercase(batch["text"][row_slice])
            yield batch[row_slice], tokens, spans_to_mask(
                tokens, batch["toxic_spans"][row_slice]
            )


def _extract_toxic_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, tokens, tags in _iter_tagged_blocks(batches):
        features = token_features(tokens)[:, tags]
        yield pa.record_batch({"feature": features[features != NO_FEATURE]})


def _extract_sequences(
    suspect: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tokens, tags in _iter_tagged_blocks(batches):
        features = token_features(tokens)
        is_candidate = (lookup_features(suspect, features) >= 0).any(axis=0) | tags
        positions = np.arange(len(tags)) - tokens.edges[tokens.owners]
        offsets = np.append(
            np.flatnonzero(positions % _SEQUENCE_TOKENS == 0), len(tags)
        )
        starts, lengths = offsets[:-1], np.diff(offsets)

        # Sequences with no candidate token differ only in length, so merge them before the shuffle.
        group_keys = np.where(sum_segments(is_candidate, offsets) > 0, starts, -lengths)
        _, first_idx, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        token_idx = concat_ranges(starts[first_idx], lengths[first_idx])
        offsets = counts_to_offsets(lengths[first_idx])
        masked_features = (features[:, token_idx] * is_candidate[token_idx]).T.ravel()
        weights = np.bincount(
            group_ids, batch["weight"].to_numpy()[tokens.owners[starts]]
        ).astype(float)
        columns = {
            "features": pa.ListArray.from_arrays(
                offsets * len(features), masked_features
            ),
            "tags": pa.ListArray.from_arrays(offsets, tags[token_idx]),
            "weight": weights,
        }
        yield pa.record_batch(columns)


def _maximize_likelihood(
    sample: pa.Table, weights: np.ndarray, l2_penalty: float, iterations: int
) -> SpanTagger:
    """Maximize the L2-regularized conditional likelihood with resilient propagation (Rprop)."""
    tags = pc.list_flatten(sample["tags"]).to_numpy()
    if not tags.any():
        return SpanTagger(
            pd.Index([], np.int64), np.array([0.0, -30.0, 0.0, -30.0, 0.0])
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(tags), -1).T
    index = pd.Index(np.unique(features[features != NO_FEATURE]))
    feature_idx = lookup_features(index, features)
    lengths = pc.list_value_length(sample["tags"]).to_numpy()
    row_idx, token_idx = np.nonzero(feature_idx >= 0)
    sequences = PackedSequences(lengths)
    weights = np.repeat(weights, lengths)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_idx[row_idx, token_idx], values[token_idx], len(index) + 1
        )

    prev_tags = np.roll(tags, 1)
    prev_tags[counts_to_offsets(lengths)[:-1]] = False
    observed = np.append(
        np.bincount(2 * prev_tags + tags, weights, 4), sum_by_feature(weights * tags)
    )

    tagger = SpanTagger(index, np.zeros(len(observed)))
    tagger.weights[[1, 3]] = np.log(np.average(tags, weights=weights))
    steps = np.full(len(observed), 0.2)
    direction = np.zeros(len(observed))
    for _ in range(iterations):
        states, start_counts, transition_counts = tagger.posteriors(
            sequences, feature_idx, sequences.pack(weights)
        )
        transition_counts[0] += start_counts
        expected = np.append(
            transition_counts, sum_by_feature(sequences.unpack(states[:, 1]))
        )
        gradient_sign = np.sign(observed - expected - l2_penalty * tagger.weights)
        agreement = gradient_sign * direction
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        direction = np.where(agreement < 0, 0.0, gradient_sign)
        tagger = SpanTagger(index, tagger.weights + direction * steps)
    return tagger
