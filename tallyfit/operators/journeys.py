"""Page transitions and cohort retention for the visitors in a parsed log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    split_part,
    struct,
    substring_index,
    unix_seconds,
    weekday,
)

from tallyfit.operators.rows import filter_without_pushdown, filter_not_null
from tallyfit.sources.workspace import materialize_as_parquet

PAGE_SUFFIXES = ("/", ".html", ".htm")
PAGE_STATUSES = (200, 304)

_TIME_BUCKET_SECONDS = 300


def extract_page_views(log: DataFrame) -> DataFrame:
    """Return ``line_id``, ``host``, ``time`` (epoch seconds) and ``path`` for each page served."""
    request_target = split_part("request", lit(" "), lit(2))
    paths_df = log.withColumn(
        "path", substring_index(substring_index(request_target, "?", 1), "#", 1)
    )
    is_page = greatest(*(col("path").endswith(suffix) for suffix in PAGE_SUFFIXES))
    pages_df = filter_without_pushdown(
        paths_df, col("status").isin(*PAGE_STATUSES) & is_page
    )
    views_df = filter_not_null(pages_df, "host", "ts")
    return views_df.select("line_id", "host", unix_seconds("ts").alias("time"), "path")


def count_page_transitions(log: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Return the transition count, distinct hosts and transition probability per page pair.

    A host's views are ordered by time, then ``line_id``; consecutive views form a transition when
    at most ``max_gap_seconds`` apart. To limit skew, views are sorted within five-minute buckets
    and only each bucket's first and last views are sorted per host, so a host with a third of all
    lines doesn't overload one task.
    """
    views_df = extract_page_views(log).withColumn(
        "slice", floor(col("time") / _TIME_BUCKET_SECONDS)
    )
    view = struct("slice", "time", "path")
    bucket_window = Window.partitionBy("host", "slice").orderBy("time", "line_id")
    views_df = views_df.withColumns(
        {
            "previous": lag(view).over(bucket_window),
            "is_last": lead("time").over(bucket_window).isNull(),
        }
    )
    host_window = Window.partitionBy("host").orderBy("time", "line_id")
    boundary_df = views_df.filter(isnull("previous") | col("is_last"))
    cross_bucket_df = boundary_df.withColumn(
        "previous", lag(view).over(host_window)
    ).filter("previous.slice < slice")
    transitions_df = views_df.union(cross_bucket_df).filter(
        col("time") - col("previous.time") <= max_gap_seconds
    )

    by_page_pair = transitions_df.groupBy(
        col("previous.path").alias("from_path"), col("path").alias("to_path")
    )
    counts_df = by_page_pair.agg(
        count("*").alias("moves"), count_distinct("host").alias("unique_hosts")
    )
    counts_df = materialize_as_parquet(counts_df, "moves")
    outgoing_df = counts_df.groupBy("from_path").agg(F.sum("moves").alias("share"))
    return counts_df.join(outgoing_df, "from_path").withColumn(
        "share", col("moves") / col("share")
    )


def compute_weekly_retention(log: DataFrame) -> DataFrame:
    """Compute weekly active hosts and retention per cohort of hosts first seen in the same week."""
    week_start = date_sub("day", weekday("day")).alias("week")
    host_weeks_df = (
        filter_not_null(log, "host", "day").select("host", week_start).distinct()
    )
    cohorts_df = host_weeks_df.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("host"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active_df = cohorts_df.groupBy("cohort_week", week_offset).agg(
        count("*").alias("active_hosts")
    )
    cohort_size = F.max("active_hosts").over(Window.partitionBy("cohort_week"))
    return active_df.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_hosts"),
        "active_hosts",
        (col("active_hosts") / cohort_size).alias("retention"),
    )
