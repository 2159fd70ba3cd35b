"""HTTP response statistics for a parsed log: status codes, response sizes and missing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lower,
    sequence,
    stddev_samp,
    zeroifnull,
)

from tallyfit.functions.access_log import (
    NOT_FOUND,
    SECONDS_PER_HOUR,
    truncate_timestamp,
    extract_request_path,
)
from tallyfit.operators.columns import extract_fields
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.ranking import get_top_rows
from tallyfit.operators.rows import (
    filter_without_pushdown,
    filter_not_null,
    with_empty_groups,
)

STATUS_CLASS_SCHEMA = "status_class string, first_status int, last_status int"
OTHER_CLASS = "other"

# The parts of a request such as "GET /images/logo.gif?size=2 HTTP/1.0".
_REQUEST_PATTERNS = {
    "method": r"\A([A-Z]+) ",
    "file_type": r"\A[^ ]+ [^ ?]*\.([A-Za-z0-9]+)(?:[ ?]|\z)",
    "protocol": r" (HTTP/[0-9.]+)\z",
}


def count_requests_by_status(log: DataFrame) -> DataFrame:
    """Count requests per status code and add the number of distinct codes to each row."""
    counts_df = (
        filter_not_null(log, "status")
        .groupBy("status")
        .agg(count("*").alias("requests"))
    )
    # Referencing `requests` keeps both subplans of `counts_df` identical, so they share one scan.
    distinct_count = counts_df.agg(count_if(col("requests") > 0)).scalar()
    return counts_df.withColumn("distinct_statuses", distinct_count)


def hourly_status_counts(log: DataFrame) -> DataFrame:
    """Count requests per UTC hour and status code."""
    hour_start = truncate_timestamp(col("ts"), SECONDS_PER_HOUR).alias("hour_start")
    groups = filter_not_null(log, "ts", "status").groupBy(hour_start, "status")
    return groups.agg(count("*").alias("requests"))


def aggregate_traffic_by_status_class(
    log: DataFrame, classes_df: DataFrame
) -> DataFrame:
    """Sum requests and bytes per status class, including classes with no traffic.

    Unmatched lines are counted under ``other``. ``classes_df`` follows ``STATUS_CLASS_SCHEMA``; its
    ranges are inclusive and must not overlap.
    """
    status_totals_df = log.groupBy("status").agg(
        count("*").alias("requests"), F.sum("reply_bytes").alias("total_bytes")
    )
    status_codes = explode(sequence("first_status", "last_status")).alias("status")
    labeled_df = join_lookup(
        status_totals_df, classes_df.select("status_class", status_codes), ["status"]
    )
    labeled_df = labeled_df.fillna({"status_class": OTHER_CLASS})
    all_classes_df = with_empty_groups(
        classes_df, [(OTHER_CLASS,)], "status_class string"
    )
    return (
        labeled_df.unionByName(all_classes_df, allowMissingColumns=True)
        .groupBy("status_class")
        .agg(
            zeroifnull(F.sum("requests")).alias("requests"),
            zeroifnull(F.sum("total_bytes")).alias("total_bytes"),
        )
    )


def aggregate_traffic_by_request_kind(log: DataFrame) -> DataFrame:
    """Sum requests and bytes per method, lowercase file type and protocol (each null if absent)."""
    return (
        extract_fields(log, "request", _REQUEST_PATTERNS)
        .withColumn("file_type", lower("file_type"))
        .groupBy(*_REQUEST_PATTERNS)
        .agg(
            count("*").alias("requests"),
            zeroifnull(F.sum("reply_bytes")).alias("total_bytes"),
        )
    )


def compute_reply_size_stats(log: DataFrame) -> DataFrame:
    """Summarize sizes in one row: non-null and null counts, mean and sample standard deviation."""
    return log.agg(
        count("reply_bytes").alias("sized_lines"),
        count_if(col("reply_bytes").isNull()).alias("missing_sizes"),
        avg("reply_bytes").alias("mean_bytes"),
        stddev_samp("reply_bytes").alias("stddev_bytes"),
    )


def get_top_paths(log: DataFrame, k: int, status: int = NOT_FOUND) -> DataFrame:
    """Return the ``k`` most requested paths with the given status, breaking ties by path."""
    matching_df = filter_without_pushdown(log, col("status") == status)
    paths_df = filter_not_null(
        matching_df.select(extract_request_path(col("request")).alias("path")), "path"
    )
    counts_df = paths_df.groupBy("path").agg(count("*").alias("requests"))
    return get_top_rows(counts_df, k, desc("requests"), "path")
