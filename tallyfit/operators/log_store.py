"""Access log storage: typed requests, and a quarantine for malformed lines.

Both are stored in one Parquet table, partitioned by ``outcome`` and optionally by ``day``. One scan
of the input and one commit produce both, so they are always consistent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tallyfit.operators.parsing import parse_log
from tallyfit.operators.rows import with_metrics
from tallyfit.sources.tables import from_rows, write_table
from tallyfit.sources.versions import get_current_version_path

ACCEPTED, REJECTED = "accepted", "rejected"
PARTITION_COLUMNS = ("outcome", "day")
SCHEMA = (
    "line_id bigint, host string, ts timestamp, request string, status int, reply_bytes bigint, "
    "problem string, log_file string, raw_line string, outcome string, day date"
)


def classify_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_id, raw_line`` into ``SCHEMA``; a valid line needs a host, timestamp and status.

    A rejected line keeps its raw text and, if the input has that column, its ``log_file``.
    """
    log_file = (
        col("log_file") if "log_file" in lines_df.columns else lit(None).cast("string")
    )
    rejection_reason = (
        when(col("host").isNull(), "no_host")
        .when(col("ts").isNull(), "no_time")
        .when(col("status").isNull(), "no_status")
    )
    is_valid = col("problem").isNull()
    return (
        parse_log(lines_df)
        .withColumn("problem", rejection_reason)
        .select(
            "line_id",
            "host",
            "ts",
            "request",
            "status",
            "reply_bytes",
            "problem",
            when(~is_valid, log_file).alias("log_file"),
            when(~is_valid, col("raw_line")).alias("raw_line"),
            when(is_valid, ACCEPTED).otherwise(REJECTED).alias("outcome"),
            when(is_valid, col("day")).alias("day"),
        )
    )


def load(lines_df: DataFrame, path: str, partition_by_day: bool = False) -> DataFrame:
    """Store the lines, overwriting any previous load, and return one row of metrics.

    The metrics are collected by the tasks that write the files. Spark only counts the accepted
    attempt of each write task, so retries are never double-counted.

    Daily input files produce Parquet files whose statistics already let a scan skip other days;
    ``partition_by_day`` adds a partition directory per day for readers that need one.
    """
    is_valid = col("outcome") == ACCEPTED
    classified_df, observation = with_metrics(
        classify_log_lines(lines_df),
        lines_read=count("*"),
        accepted=count_if(is_valid),
        rejected=count_if(~is_valid),
        missing_sizes=count_if(is_valid & col("reply_bytes").isNull()),
        total_bytes=zeroifnull(F.sum(when(is_valid, col("reply_bytes")))),
    )
    write_table(
        classified_df, path, PARTITION_COLUMNS if partition_by_day else ["outcome"]
    )
    metrics = observation.get
    schema = ", ".join(f"{name} bigint" for name in metrics)
    return from_rows(lines_df.sparkSession, [tuple(metrics.values())], schema)


def compact(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    first_day: date,
    last_day: date,
) -> None:
    """Copy the requests in an inclusive date range to a stored log with fewer, larger files.

    Other days aren't read. Adaptive query execution coalesces a low-volume day into one file and
    splits a high-volume day across tasks.
    """
    if target_path.rstrip("/") == source_path.rstrip("/"):
        raise ValueError("a compacted part of a log can't take the place of the whole")
    requests_df = _read_by_outcome(spark, source_path, ACCEPTED).filter(
        col("day").between(first_day, last_day)
    )
    rebalanced_df = requests_df.hint("rebalance", "day").sortWithinPartitions(
        *PARTITION_COLUMNS, "ts"
    )
    write_table(rebalanced_df, target_path, PARTITION_COLUMNS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted lines of a stored log as typed requests."""
    columns = ["line_id", "host", "ts", "day", "request", "status", "reply_bytes"]
    return _read_by_outcome(spark, path, ACCEPTED).select(*columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log's rejected lines, with their file, raw text and first missing field."""
    return _read_by_outcome(spark, path, REJECTED).select(
        "line_id", "log_file", "raw_line", "problem"
    )


def _read_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    stored_df = spark.read.schema(SCHEMA).parquet(get_current_version_path(spark, path))
    return stored_df.filter(col("outcome") == outcome)
