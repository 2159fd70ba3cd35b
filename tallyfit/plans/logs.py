"""Analytics jobs on the ``access_log`` table (``line_id``, ``raw_line``) in a data directory.

Duplicate lines count as separate requests, and each job uses every line that has the fields it
needs. Days and hours are in the server's local time; timestamps have the line's UTC offset applied.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyfit.operators import (
    counting,
    journeys,
    log_store,
    replies,
    sketches,
    timeline,
    visitors,
)
from tallyfit.operators.parsing import parse_log, build_request_table
from tallyfit.operators.ranking import get_top_rows
from tallyfit.operators.rows import filter_contains
from tallyfit.plans.log_files import COUNTRY_MARKERS, JAPAN
from tallyfit.sources.tables import from_rows, read_table, write_table
from tallyfit.sources.workspace import new_scratch_path

WATCHED_HOST = "gateway.zhelvo.example.com"
WATCHED_DAY = date(1995, 8, 15)

# HTTP status code classes as (name, first code, last code).
STATUS_CLASSES = (
    ("informational", 100, 199),
    ("success", 200, 299),
    ("redirect", 300, 399),
    ("client_error", 400, 499),
    ("server_error", 500, 599),
)


def log_parse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into host, timestamp string, request, status and response size."""
    return build_request_table(_read_log_lines(spark, data_dir), keep=["line_id"])


def log_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's timestamp and local date; both are null if the line has no valid time."""
    return _read_parsed_log(spark, data_dir).select("line_id", "ts", "day")


def log_load_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, by_day: bool = False
) -> DataFrame:
    """Write the parsed log and quarantined lines to ``<output>/log`` and return load counters."""
    output = output or new_scratch_path(spark, "log-load")
    return log_store.load(_read_log_lines(spark, data_dir), f"{output}/log", by_day)


def log_search_lines(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = ("15/Aug", " 404 ")
) -> DataFrame:
    """Return the lines that contain all of the search strings."""
    return filter_contains(_read_log_lines(spark, data_dir), "raw_line", *texts)


def log_first_matches(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = (JAPAN,), k: int = 5
) -> DataFrame:
    """Return the first ``k`` matching lines by line ID as a deterministic preview."""
    return get_top_rows(log_search_lines(spark, data_dir, texts), k, "line_id")


def log_traffic_by_field(
    spark: SparkSession,
    data_dir: str,
    host: str = WATCHED_HOST,
    day: date = WATCHED_DAY,
) -> DataFrame:
    """Count requests and 404 errors overall, for a host and for a day, using parsed fields."""
    return counting.count_traffic_by_field(_read_parsed_log(spark, data_dir), host, day)


def log_country_by_host(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = COUNTRY_MARKERS
) -> DataFrame:
    """Count requests, distinct hosts and substring-search false positives per host suffix."""
    return counting.count_requests_by_host_suffix(
        _read_parsed_log(spark, data_dir), markers
    )


def log_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by country or network type using the ``host_suffixes`` lookup table."""
    suffixes_df = read_table(spark, data_dir, "host_suffixes").select(
        "suffix", "area_name"
    )
    return visitors.aggregate_traffic_by_area(
        _read_parsed_log(spark, data_dir), suffixes_df
    )


def log_host_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts by request count."""
    return visitors.rank_hosts(_read_parsed_log(spark, data_dir))


def log_top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts by request count."""
    return visitors.get_top_hosts(_read_parsed_log(spark, data_dir), k)


def log_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct host count per day."""
    return visitors.daily_unique_hosts(_read_parsed_log(spark, data_dir))


def log_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each day's totals and top host to ``<output>/daily_summary``."""
    output = output or new_scratch_path(spark, "log-summary")
    return write_table(
        visitors.summarize_daily_traffic(_read_parsed_log(spark, data_dir)),
        f"{output}/daily_summary",
    )


def log_mean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average number of requests per active day and per host."""
    return visitors.compute_mean_requests(
        _read_parsed_log(spark, data_dir), "day", "host"
    )


def log_visits(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each host's requests with an inactivity timeout of ``gap_seconds``."""
    return visitors.sessionize(_read_parsed_log(spark, data_dir), gap_seconds)


def log_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count per HTTP status code and the number of distinct codes."""
    return replies.count_requests_by_status(_read_parsed_log(spark, data_dir))


def log_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes by HTTP status class."""
    status_classes_df = from_rows(spark, STATUS_CLASSES, replies.STATUS_CLASS_SCHEMA)
    return replies.aggregate_traffic_by_status_class(
        _read_parsed_log(spark, data_dir), status_classes_df
    )


def log_request_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes by method, file type and protocol."""
    return replies.aggregate_traffic_by_request_kind(_read_parsed_log(spark, data_dir))


def log_reply_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the response size."""
    return replies.compute_reply_size_stats(_read_parsed_log(spark, data_dir))


def log_top_missing_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` paths by number of 404 errors."""
    return replies.get_top_paths(_read_parsed_log(spark, data_dir), k)


def log_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request volume by weekday and hour of day."""
    return timeline.compute_weekly_profile(_read_parsed_log(spark, data_dir))


def log_hourly_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly request counts with predictions from a Poisson model of hour and weekday."""
    return timeline.estimate_hourly_load(_read_parsed_log(spark, data_dir))


def log_outages(spark: SparkSession, data_dir: str, min_hours: int = 1) -> DataFrame:
    """Find gaps longer than ``min_hours`` in which the server logged no requests."""
    return timeline.find_outages(_read_parsed_log(spark, data_dir), min_hours)


def log_page_transitions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Count transitions from each page to the next page viewed."""
    return journeys.count_page_transitions(
        _read_parsed_log(spark, data_dir), gap_seconds
    )


def log_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention, grouping hosts by the week of their first request."""
    return journeys.compute_weekly_retention(_read_parsed_log(spark, data_dir))


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct host count per day and overall, without shuffling hosts."""
    return sketches.estimate_unique_hosts(_read_parsed_log(spark, data_dir))


def approx_reply_size_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size percentiles per status code, without sorting."""
    return sketches.estimate_size_quantiles(_read_parsed_log(spark, data_dir), percents)


def approx_heavy_hosts(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters above ``share`` of all requests, without keeping a count for every host."""
    return sketches.find_heavy_hitter_hosts(_read_parsed_log(spark, data_dir), share)


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log").select("line_id", "raw_line")


def _read_parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log(_read_log_lines(spark, data_dir))
