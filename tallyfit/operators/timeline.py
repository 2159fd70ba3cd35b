"""Hourly traffic patterns and outage detection.

Every operator first aggregates the parsed log to one row per hour, so later steps process at most
8,784 rows per year of log data, regardless of traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_seconds,
    zeroifnull,
)

from tallyfit.functions.access_log import SECONDS_PER_HOUR, truncate_timestamp
from tallyfit.operators.rows import filter_not_null


def count_hourly_requests(log: DataFrame) -> DataFrame:
    """Count requests per ``day`` and ``hour`` in server local time, omitting empty hours."""
    return (
        filter_not_null(log, "ts")
        .groupBy("day", "hour")
        .agg(count("*").alias("requests"))
    )


def compute_weekly_profile(log: DataFrame) -> DataFrame:
    """Compute total and peak requests per weekday (1 is Monday) and hour."""
    weekday = (F.weekday("day") + 1).alias("weekday")
    return (
        count_hourly_requests(log)
        .groupBy(weekday, "hour")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("active_days"),
            F.max("requests").alias("peak_requests"),
        )
    )


def estimate_hourly_load(log: DataFrame) -> DataFrame:
    """Return actual and Poisson ``expected`` requests for all 24 hours of each active day.

    The model has a log link and one effect per hour and per weekday. Since every day contributes
    every hour, its maximum-likelihood fit has a closed form: the hour's share of all requests times
    the mean daily total of the weekday. That is exact even for an hour that is always empty, where
    an iterative fit would diverge.
    """
    requests_by_hour = map_from_entries(collect_list(struct("hour", "requests")))
    per_day = (
        count_hourly_requests(log)
        .groupBy("day")
        .agg(requests_by_hour.alias("by_hour"), F.sum("requests").alias("day_total"))
        .withColumn(
            "usual_total", avg("day_total").over(Window.partitionBy(F.weekday("day")))
        )
    )
    hourly_grid = per_day.withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    ).withColumn("requests", zeroifnull(try_element_at("by_hour", "hour")))
    hour_window = Window.partitionBy("hour")
    hour_share = F.sum("requests").over(hour_window) / F.sum("day_total").over(
        hour_window
    )
    expected = (hour_share * col("usual_total")).alias("expected")
    return hourly_grid.select("day", "hour", "requests", expected)


def find_outages(log: DataFrame, min_hours: int = 1) -> DataFrame:
    """Find gaps longer than ``min_hours`` between consecutive timestamps across the whole log."""
    if min_hours < 1:
        raise ValueError("min_hours must be at least 1")
    # Such a gap can't fit within an hour, so only each hour's first and last timestamps matter.
    hourly_bounds = (
        filter_not_null(log, "ts")
        .groupBy(truncate_timestamp(col("ts"), SECONDS_PER_HOUR))
        .agg(F.min("ts").alias("next_seen"), F.max("ts").alias("last"))
    )
    last_seen = lag("last").over(Window.orderBy("next_seen"))
    return (
        hourly_bounds.select(last_seen.alias("last_seen"), "next_seen")
        .withColumn(
            "gap_seconds", unix_seconds("next_seen") - unix_seconds("last_seen")
        )
        .filter(col("gap_seconds") > min_hours * SECONDS_PER_HOUR)
    )
