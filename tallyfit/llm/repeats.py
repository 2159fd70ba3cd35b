"""Remove all occurrences of long duplicate substrings using a distributed suffix array.

1. Sample the suffixes to choose range boundaries.
2. Range-partition the suffixes by prefix into buckets of bounded size.
3. Sort each bucket with multikey quicksort so that equal substrings are adjacent.
4. For prefixes frequent enough to span multiple buckets, emit each bucket's distinct substrings
   once and compare them across buckets by SHA-256 digest.

Sampling only affects how balanced the buckets are. The result is exact.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyfit.llm.documents import (
    limit_per_key,
    join_decisions,
    row_key,
    text_bytes,
    unpack,
)
from tallyfit.llm.suffix_array import (
    MATCH_FIELDS,
    SUFFIX_FIELDS,
    Buckets,
    Windows,
    search_bucket,
)
from tallyfit.operators.ranking import with_position
from tallyfit.sources.workspace import materialize_as_parquet

# Limits the range boundaries sent to every task. A corpus that needs more gets larger buckets.
MAX_BUCKETS = 1 << 20
_SAMPLES_PER_BUCKET = 128
_SKEWED_ID_ROWS = 16


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = 1 << 16, passes: int = 3
) -> DataFrame:
    """Add ``removed`` (byte spans from ``find_repeated_spans``) and ``kept`` (the remaining bytes).

    ``kept`` is binary because a span may end inside a multi-byte character. Null text is treated as
    empty, and text shorter than ``length`` bytes is left intact. Duplicate rows count as repeats of
    each other.
    """
    spans = find_repeated_spans(docs, length, bucket_suffixes, passes)
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("removed")
    joined = join_decisions(
        docs, row_key(), spans.groupBy("key").agg(sorted_spans), "left"
    )

    # Only send texts with spans to remove to the Python UDF.
    original = coalesce(col("doc.text"), lit("")).cast("binary")
    cleaned = arrow_udf(_remove_spans, "binary")(
        when(isnotnull("removed"), original), "removed"
    )
    removed = coalesce("removed", array()).alias("removed")
    return unpack(
        joined.select("doc", removed, coalesce(cleaned, original).alias("kept"))
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 200, bucket_suffixes: int = 1 << 16, passes: int = 3
) -> DataFrame:
    """Find the maximal byte ranges covered by duplicate substrings of ``length`` bytes.

    Returns the document ``key`` (which contains ``doc_id``), ``start`` and an exclusive ``end``.
    All occurrences count, including overlapping ones within a document. Matches never cross
    document boundaries.

    Each task sorts about ``bucket_suffixes`` suffixes. The suffix data is four times the size of
    the corpus, so it is shuffled in up to ``passes`` passes to reduce peak disk usage, at the cost
    of one scan per pass.
    """
    windows = Windows(length)
    texts = _select_keyed_texts(docs).withColumn("seed", xxhash64("key"))
    buckets = _sample_buckets(texts, windows, bucket_suffixes)

    key_field = f"key {texts.schema['key'].dataType.simpleString()}"
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    buckets_per_pass = max(math.ceil(len(buckets) / passes), parallelism)
    pass_results = []
    for first_bucket in range(0, len(buckets), buckets_per_pass):
        bucket_ids = range(
            first_bucket, min(first_bucket + buckets_per_pass, len(buckets))
        )
        suffixes = texts.mapInArrow(
            partial(buckets.deal, bucket_ids), f"{key_field}, {SUFFIX_FIELDS}"
        )
        partitioned = suffixes.repartitionById(len(bucket_ids), "bucket")
        matches = partitioned.mapInArrow(
            partial(search_bucket, windows), f"{key_field}, {MATCH_FIELDS}"
        )
        pass_results.append(materialize_as_parquet(matches, "repeats"))
    matches = reduce(DataFrame.unionByName, pass_results)

    digest_count = count("*").over(Window.partitionBy("digest"))
    cross_bucket = (
        matches.filter(isnotnull("digest"))
        .withColumn("reports", digest_count)
        .filter("reports > 1")
    )
    return _merge_spans(
        matches.filter(isnull("digest")).unionByName(cross_bucket.drop("reports"))
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, keeping only two copies of heavily duplicated rows.

    Salting can't spread the suffixes of identical rows across buckets, and two copies are enough
    to detect the same repeats.
    """
    texts = docs.select(row_key().alias("key"), text_bytes().alias("text"))
    id_counts = docs.groupBy("doc_id").count()
    skewed_ids = materialize_as_parquet(
        id_counts.filter(col("count") > _SKEWED_ID_ROWS).select("doc_id"), "crowded"
    )
    if skewed_ids.isEmpty():
        return texts
    same_id = col("key.doc_id").eqNullSafe(col("doc_id"))
    capped_texts = materialize_as_parquet(
        limit_per_key(texts.join(skewed_ids, same_id, "semi"), 2), "thinned"
    )
    return texts.join(skewed_ids, same_id, "anti").unionByName(capped_texts)


def _sample_buckets(
    texts: DataFrame, windows: Windows, bucket_suffixes: int
) -> Buckets:
    """Choose bucket boundaries by sampling suffixes from evenly spaced excerpts of all texts."""
    stride = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    width = 2 * windows.length
    first = pmod("seed", stride) * width
    last = F.length("text") - windows.length
    starts = explode(when(first <= last, sequence(first, last, lit(stride * width))))
    excerpts = texts.withColumn("start", starts).select(
        substring("text", col("start") + 1, width + windows.length - 1).alias("text"),
        xxhash64("seed", "start").alias("seed"),
    )
    sample = materialize_as_parquet(
        excerpts.mapInArrow(windows.all_range_keys, "range_key binary"), "suffixes"
    )
    step = max(bucket_suffixes // stride, math.ceil(sample.count() / MAX_BUCKETS))
    quantiles = with_position(sample, "range_key").filter(col("position") % step == 0)
    return Buckets.between(windows, quantiles.toArrow()["range_key"].to_pylist())


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", col("start") > prev_max_end)
    grouped = flagged.withColumn("run", count_if("opens").over(window_spec)).groupBy(
        "key", "run"
    )
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    cleaned = [None] * len(texts)
    for row_idx in np.flatnonzero(texts.is_valid()).tolist():
        text, spans = texts[row_idx].as_py(), removed[row_idx].as_py()
        starts, ends = [span["start"] for span in spans], [
            span["end"] for span in spans
        ]
        cleaned[row_idx] = b"".join(
            text[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(text)])
        )
    return pa.array(cleaned, texts.type)
