"""Document quality filtering based on tokenizer fertility.

Public vocabularies are trained on ordinary prose, so tokenization shows how far a text deviates
from it. Tables, markup and all-caps text need more tokens per character, mojibake triggers byte
fallback, and repetition lowers token entropy. Typical values depend on the language, so outlier
bounds are computed over the whole corpus for each language and script.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile,
    size,
    struct,
    when,
)

from tallyfit.llm.blocks import (
    Block,
    counts_to_offsets,
    make_block_udf,
    concat_ranges,
    sum_segments,
)
from tallyfit.llm.documents import join_decisions, row_key, unicode_text, unpack
from tallyfit.llm.text_counts import COUNT_FIELDS, count_words, detect_dominant_scripts
from tallyfit.llm.vocabularies import TokenCache, Vocabulary
from tallyfit.sources.workspace import materialize_as_parquet

MEASURES = ("chars_per_token", "byte_share", "token_entropy")

_ENTROPY_WINDOW = 128
_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated word trigrams. Each metric's bounds are Tukey
    fences over the documents that pass: ``fence`` interquartile ranges beyond the quartiles, or the
    metric's entry in ``margins`` if larger. A language with fewer than ``min_documents`` falls back
    to its script's bounds. If the script also has too few, only ``min_entropy`` applies. Entropy
    has no upper bound.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    margins: tuple[float, float, float] = (0.3, 0.03, 0.06)
    min_documents: int = 20
    min_entropy: float = 0.5


def measure_fertility(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return each row's ``key``, ``lang``, ``script``, word counts and fertility metrics.

    The full text is tokenized word by word, and metrics are averaged over the vocabularies. Entropy
    is computed in windows of up to 128 tokens and normalized by its maximum, making it independent
    of length. Null or blank text has counts and metrics of 0. ``lang`` may be null or absent.
    """
    if not vocabularies:
        raise ValueError("at least one vocabulary is needed")
    schema = ", ".join(
        ["script string", COUNT_FIELDS, *(f"{name} double" for name in MEASURES)]
    )
    measure_udf = make_block_udf(
        partial(_make_fertility_measurer, vocabularies), schema, _BLOCK_BYTES
    )
    metrics = docs.select(
        _quality_key(docs).alias("key"), measure_udf(unicode_text()).alias("measured")
    )
    return metrics.select("key", "key.lang", "measured.*")


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Extend ``measure_fertility`` with ``doc_id``, ``base_failed``, ``outside`` and ``kept``.

    ``outside`` lists the out-of-bounds metrics. A document is kept if that list is empty and it
    passes the base rules. Duplicate rows each count towards the bounds.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    metrics = materialize_as_parquet(measure_fertility(docs, vocabularies), "fertility")
    metrics = metrics.withColumns(
        {"base_failed": base_failed, "doc_id": col("key.doc_id")}
    )

    base_passed = metrics.filter(~col("base_failed"))
    with_bounds = metrics.join(
        _compute_bounds(base_passed, ["lang", "script"], "own", rules),
        ["lang", "script"],
        "left",
    )
    with_bounds = with_bounds.join(
        _compute_bounds(base_passed, ["script"], "shared", rules), "script", "left"
    )
    bounds = coalesce("own", "shared")
    failures = {
        name: ~col(name).between(bounds[name][0], bounds[name][1]) for name in MEASURES
    }
    min_entropy = coalesce(bounds["token_entropy"][0], lit(rules.min_entropy))
    failures["token_entropy"] = col("token_entropy") < min_entropy
    failed_metrics = array_compact(
        array(*(when(failed, name) for name, failed in failures.items()))
    )
    evaluated = with_bounds.select(*metrics.columns, failed_metrics.alias("outside"))
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outside") == 0))


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged."""
    passing_keys = (
        evaluate_quality(docs, vocabularies, rules).filter("kept").select("key")
    )
    return unpack(
        join_decisions(docs, _quality_key(docs), passing_keys, "semi").select("doc")
    )


def _quality_key(docs: DataFrame) -> Column:
    return row_key(
        lang=(col("lang") if "lang" in docs.columns else lit(None)).cast("string")
    )


def _compute_bounds(
    metrics: DataFrame, group_cols: list[str], output_col: str, rules: QualityRules
) -> DataFrame:
    """Compute each metric's lower and upper bounds for groups with enough documents."""

    def compute_fences(metric: str, margin: float) -> Column:
        # Rounding lowers cardinality, so exact quartiles are merged from small histograms.
        quartiles = percentile(F.round(metric, 3), [0.25, 0.75])
        tolerance = greatest(rules.fence * (quartiles[1] - quartiles[0]), lit(margin))
        return array(quartiles[0] - tolerance, quartiles[1] + tolerance).alias(metric)

    fences = struct(*map(compute_fences, MEASURES, rules.margins)).alias(output_col)
    bounds = metrics.groupBy(*group_cols).agg(fences, count("*").alias("documents"))
    return materialize_as_parquet(
        bounds.filter(col("documents") >= rules.min_documents).drop("documents"),
        "bands",
    )


def _make_fertility_measurer(vocabularies: Sequence[Vocabulary]):
    tokenizers = [vocabulary.tokenizer() for vocabulary in vocabularies]
    encoders = [
        (TokenCache(), tokenizer.encode_words, tokenizer.byte_tokens())
        for tokenizer in tokenizers
    ]

    def measure(texts: pa.Array) -> dict:
        words = Block.of(texts).words()
        hashes = words.hashes()
        counts, metrics = count_words(words, hashes), []
        for cache, encode, is_byte in encoders:
            tokens = cache.tokens(words, hashes, encode)
            token_ids = tokens.values.to_numpy()
            offsets = tokens.offsets.to_numpy()[words.edges]
            sums = [
                counts["word_chars"],
                sum_segments(is_byte[token_ids], offsets),
                _entropy_sums(token_ids, offsets),
            ]
            metrics.append(np.array(sums) / np.maximum(np.diff(offsets), 1))
        means = dict(zip(MEASURES, np.mean(metrics, axis=0)))
        return {"script": detect_dominant_scripts(words.block), **counts, **means}

    return measure


def _entropy_sums(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum normalized entropy over each text's evenly sized windows, weighted by token count."""
    lengths = np.diff(offsets)
    window_counts = -(-lengths // _ENTROPY_WINDOW)
    window_indices = concat_ranges(np.zeros_like(window_counts), window_counts)
    window_sizes = (np.repeat(lengths, window_counts) + window_indices) // np.repeat(
        window_counts, window_counts
    )
    key_prefixes = np.arange(len(window_sizes) + 1) << 32
    keys, counts = np.unique(
        np.repeat(key_prefixes[:-1], window_sizes) | token_ids, return_counts=True
    )
    count_range = np.arange(1, _ENTROPY_WINDOW + 1)
    entropy_deficit = sum_segments(
        (count_range * np.log(count_range))[counts - 1],
        np.searchsorted(keys, key_prefixes),
    )
    return sum_segments(
        window_sizes - entropy_deficit / np.log(np.maximum(window_sizes, 2)),
        counts_to_offsets(window_counts),
    )
