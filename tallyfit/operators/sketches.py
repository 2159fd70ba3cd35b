"""Approximate log aggregations that shuffle compact sketches instead of raw hosts or sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from tallyfit.operators.rows import filter_not_null, with_empty_groups
from tallyfit.sources.tables import from_rows

ALL_PERIOD = "all"

# Each task produces a partial sketch, and a single task merges all partial sketches of a group.
_MAX_PARTIAL_SKETCHES = 20_000


def estimate_unique_hosts(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct hosts per day and overall (period ``all``) using HyperLogLog sketches.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of about 0.8%.
    The overall estimate merges the daily sketches, which avoids a second scan.
    """
    daily_sketches = (
        _limit_partitions(filter_not_null(log, "day", "host"))
        .groupBy("day")
        .agg(hll_sketch_agg("host", precision).alias("sketch"))
    )
    period = explode(array(col("day").cast("string"), lit(ALL_PERIOD))).alias("period")
    period_sketches = with_empty_groups(
        daily_sketches.select(period, "sketch"), [(ALL_PERIOD,)], "period string"
    )
    estimate = hll_sketch_estimate(
        hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return period_sketches.groupBy("period").agg(estimate.alias("estimated_hosts"))


def estimate_size_quantiles(
    log: DataFrame, percentiles: Sequence[int], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate response size percentiles per status.

    Each estimate is an observed size. Its rank differs from the exact percentile's rank by at most
    ``rank_error`` times the row count for that status.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    size_quantiles = percentile_approx(
        "reply_bytes", probabilities, round(1 / rank_error)
    )
    per_status = (
        _limit_partitions(filter_not_null(log, "status", "reply_bytes"))
        .groupBy("status")
        .agg(F.count("*").alias("sized_lines"), size_quantiles.alias("reply_bytes"))
        .withColumn("percent", lit(list(percentiles)))
    )
    return per_status.select(
        "status", "sized_lines", inline(arrays_zip("percent", "reply_bytes"))
    ).select("status", "percent", "sized_lines", "reply_bytes")


def find_heavy_hitter_hosts(log: DataFrame, min_share: float) -> DataFrame:
    """Return the hosts that send more than ``min_share`` of the requests, with their counts.

    A frequent-items summary of ``2 / min_share`` counters finds a superset of these hosts. A second
    scan counts only those candidates, so the result is exact without materializing every host.
    """
    hosts = filter_not_null(log.select("host"), "host")
    candidates = _limit_partitions(hosts).freqItems(["host"], min_share / 2).first()[0]
    candidate_host = when(col("host").isin(candidates), col("host"))
    counts = hosts.groupBy(candidate_host).count().collect()
    threshold = min_share * sum(count for _, count in counts)
    heavy_hitters = [
        (host, count)
        for host, count in counts
        if host is not None and count > threshold
    ]
    return from_rows(
        log.sparkSession, heavy_hitters, "host string, estimated_requests bigint"
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a very large input to cap its partition count; smaller inputs are unaffected."""
    return df.coalesce(_MAX_PARTIAL_SKETCHES)
