"""Visitor analytics over the hosts in a parsed log.

Every operator first aggregates map-side to one row per host, or per host and period. A hot key,
such as a proxy that sends a third of all traffic, therefore does not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tallyfit.functions.access_log import NOT_FOUND, truncate_timestamp
from tallyfit.functions.text import after_last, ascii_lower
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ranking import get_top_rows, with_position
from tallyfit.operators.rows import filter_not_null


def count_requests_per_host(log: DataFrame) -> DataFrame:
    """Count ``requests`` per host, excluding rows with a null host."""
    return (
        filter_not_null(log, "host").groupBy("host").agg(count("*").alias("requests"))
    )


def get_top_hosts(log: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` hosts with the most requests, breaking ties by host name."""
    return get_top_rows(count_requests_per_host(log), k, desc("requests"), "host")


def rank_hosts(log: DataFrame) -> DataFrame:
    """Assign each host a ``position`` by descending request count, breaking ties by host name."""
    return with_position(count_requests_per_host(log), desc("requests"), "host")


def summarize_visitors(log: DataFrame) -> DataFrame:
    """Return one row with the exact distinct host count and the busiest host."""
    return count_requests_per_host(log).agg(
        count("*").alias("unique_hosts"),
        _busiest_host().alias("top_host"),
        F.max("requests").alias("top_requests"),
    )


def host_totals(log: DataFrame) -> DataFrame:
    """Return the request count, total bytes, and first and last timestamps per host."""
    return (
        filter_not_null(log, "host")
        .groupBy("host")
        .agg(
            count("*").alias("requests"),
            zeroifnull(F.sum("reply_bytes")).alias("total_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def count_requests_per_day_and_host(log: DataFrame) -> DataFrame:
    """Count ``requests`` for each day and host pair in the log."""
    grouped = filter_not_null(log, "day", "host").groupBy("day", "host")
    return grouped.agg(count("*").alias("requests"))


def daily_unique_hosts(log: DataFrame) -> DataFrame:
    """Return the exact distinct host count per day."""
    return (
        count_requests_per_day_and_host(log)
        .groupBy("day")
        .agg(count("*").alias("unique_hosts"))
    )


def summarize_daily_traffic(log: DataFrame) -> DataFrame:
    """Summarize requests, distinct hosts, 404 errors, bytes and the busiest host per day."""
    per_host = (
        filter_not_null(log, "day")
        .groupBy("day", "host")
        .agg(
            count("*").alias("requests"),
            count_if(col("status") == NOT_FOUND).alias("not_found"),
            F.sum("reply_bytes").alias("total_bytes"),
        )
    )
    return per_host.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        count("host").alias("unique_hosts"),
        F.sum("not_found").alias("not_found"),
        zeroifnull(F.sum("total_bytes")).alias("total_bytes"),
        _busiest_host().alias("top_host"),
    )


def compute_mean_requests(log: DataFrame, *dimensions: str) -> DataFrame:
    """Compute mean requests per value of each dimension, such as ``day`` and ``host``, in one scan.

    Only observed values are counted, so a day without traffic doesn't lower the daily mean.
    """
    per_value = (
        log.select(*dimensions)
        .groupingSets([[dim] for dim in dimensions], *dimensions)
        .count()
    )

    def aggregate_totals(dim: str) -> Column:
        requests = zeroifnull(F.sum(when(col(dim).isNotNull(), col("count"))))
        return struct(
            lit(dim).alias("unit"),
            requests.alias("requests"),
            count(dim).alias("unit_count"),
        )

    per_dimension = per_value.select(inline(array(*map(aggregate_totals, dimensions))))
    return per_dimension.withColumn(
        "mean_requests", try_divide("requests", "unit_count")
    )


def aggregate_traffic_by_area(log: DataFrame, suffix_lookup: DataFrame) -> DataFrame:
    """Count requests and hosts per ``area_name``, joining on the lowercased top-level domain."""
    suffix = ascii_lower(after_last(col("host"), "."))
    hosts = join_lookup(
        count_requests_per_host(log).withColumn("suffix", suffix),
        suffix_lookup,
        ["suffix"],
    )
    return hosts.groupBy(coalesce("area_name", lit("unknown")).alias("area_name")).agg(
        F.sum("requests").alias("requests"), count("*").alias("unique_hosts")
    )


def sessionize(log: DataFrame, gap_seconds: int) -> DataFrame:
    """Group each host's requests into sessions, splitting on gaps longer than ``gap_seconds``.

    Such a gap can't fit within a time bucket of ``gap_seconds``, so the log is pre-aggregated to
    one row per host and bucket. The input to the window that merges buckets into sessions is then
    bounded by the time range (48 rows a day for a 30-minute gap), however busy the host is.
    """
    time_buckets = (
        filter_not_null(log, "host", "ts")
        .groupBy("host", truncate_timestamp(col("ts"), gap_seconds))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            count("*").alias("lines"),
        )
    )
    host_window = Window.partitionBy("host").orderBy("first")
    idle_seconds = unix_seconds("first") - unix_seconds(lag("last").over(host_window))
    cumulative_window = host_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        time_buckets.withColumn("after_silence", idle_seconds > gap_seconds)
        .withColumn("visit", count_if("after_silence").over(cumulative_window))
        .groupBy("host", "visit")
        .agg(
            F.min("first").alias("start_ts"),
            F.max("last").alias("end_ts"),
            F.sum("lines").alias("requests"),
        )
        .drop("visit")
    )


def _busiest_host() -> Column:
    """Aggregate per-host rows to the host with the most ``requests``, breaking ties by name."""
    sort_key = struct((-col("requests")).alias("shortfall"), "host")
    return F.min(when(col("host").isNotNull(), sort_key))["host"]
