"""Streaming jobs over log lines. Each returns its output table once the query has stopped.

Only the alerts job drops late data. The other results are exact however late a line arrives, so
their state holds one row per result key; ``session.SETTINGS`` keeps it on disk, in RocksDB.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, lit

from tallyfit.operators import log_store, replies, visitors
from tallyfit.operators.parsing import parse_log
from tallyfit.operators.rows import filter_not_null
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.streaming.alerts import AlertConfig, ErrorAlertStore
from tallyfit.streaming.runner import append_to_table, publish_batches, read_inbox

LOG_SCHEMA = "line_id bigint, log_file string, raw_line string, arrived_at timestamp"
HOST_BUCKETS = 8


def read_log_inbox(
    spark: SparkSession,
    inbox: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a stream of ``line_id``, ``log_file``, ``raw_line`` and, if present, ``arrived_at``.

    ``line_id`` is null for ``text`` files.
    """
    if file_format != "text":
        return read_inbox(spark, inbox, LOG_SCHEMA, file_format, files_per_batch)
    lines = read_inbox(spark, inbox, "raw_line string", file_format, files_per_batch)
    return lines.select(
        lit(None).cast("bigint").alias("line_id"),
        col("_metadata.file_name").alias("log_file"),
        "raw_line",
    )


def stream_log_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append valid lines exactly once to a typed table partitioned by day; quarantine the rest.

    Both are stored in ``<output>/log``, which ``operators.log_store`` reads.
    """
    path = f"{output}/log"
    append_to_table(
        log_store.classify_log_lines(lines),
        path,
        output,
        every,
        log_store.PARTITION_COLUMNS,
    )
    return log_store.read_requests(lines.sparkSession, path)


def hourly_status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``stream_hourly_status`` maintains; it can be read at any time."""
    schema = "hour_start timestamp, status int, requests bigint"
    four_week_bucket = "floor(unix_seconds(hour_start) / 2419200)"
    path = f"{output}/hourly_status"
    return KeyedTable(spark, path, schema, ["hour_start", "status"], four_week_bucket)


def stream_hourly_status(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert running request counts per UTC hour and status code."""
    table = hourly_status_table(lines.sparkSession, output)
    publish_batches(
        replies.hourly_status_counts(parse_log(lines)), table.upsert, output, every
    )
    return table.read()


def host_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``stream_host_totals`` maintains; it can be read at any time."""
    schema = "host string, requests bigint, total_bytes bigint, first_ts timestamp, last_ts timestamp"
    # Spark partitions the streaming state by the same hash, so each task writes to few buckets.
    bucket = f"pmod(hash(host), {HOST_BUCKETS})"
    return KeyedTable(spark, f"{output}/host_totals", schema, ["host"], bucket)


def stream_host_totals(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Upsert each host's running request count, total bytes and first and last timestamps."""
    table = host_totals_table(lines.sparkSession, output)
    publish_batches(visitors.host_totals(parse_log(lines)), table.upsert, output, every)
    return table.read()


def daily_unique_hosts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``stream_daily_unique_hosts`` maintains; it can be read at any time."""
    schema = "day date, unique_hosts bigint"
    return KeyedTable(spark, f"{output}/daily_hosts", schema, ["day"], "year(day)")


def stream_daily_unique_hosts(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain an exact count of distinct hosts per day."""
    # `dropDuplicates` would shuffle every line of a hot host to one task, whereas an aggregation
    # shuffles one row per task. The state tracks the first and last batch containing each
    # (day, host) pair by batch timestamp, which is checkpointed for replays. A pair is new when
    # the two timestamps are equal.
    sightings = (
        filter_not_null(parse_log(lines), "day", "host")
        .withColumn("batch_time", current_timestamp())
        .groupBy("day", "host")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    table = daily_unique_hosts_table(lines.sparkSession, output)
    publish_batches(sightings, partial(_add_new_hosts, table), output, every)
    return table.read()


def stream_error_alerts(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    min_errors: int = 5,
    min_share: float = 0.1,
    late_minutes: int = 15,
    file_zone: str = "-12:00",
) -> DataFrame:
    """Write one final alert to ``<output>/alerts`` for each hour with too many 404 errors.

    An alert needs at least ``min_errors`` errors making up at least ``min_share`` of the hour's
    requests. An hour is evaluated, and its state evicted, once event time is ``late_minutes`` past
    its end. Lines for it that arrive later are dropped. An outlier timestamp doesn't advance event
    time: it must be confirmed by ``arrived_at`` or, without that column, many lines in one batch.

    To bound the number of open windows, a line is also dropped if it is dated after the end of its
    daily file's day in ``file_zone``, or in the future when the file name has no date. The default
    time zone is the one whose day ends last.
    """
    config = AlertConfig(min_errors, min_share, late_minutes, file_zone)
    alert_store = ErrorAlertStore(lines.sparkSession, output, config)
    publish_batches(lines, alert_store.judge, output, every, mode="append")
    return alert_store.table.read()


def _add_new_hosts(table: KeyedTable, sightings: DataFrame, batch_number: int) -> bool:
    new_host_counts = sightings.groupBy("day").agg(
        count_if("is_new").alias("unique_hosts")
    )
    return table.add(new_host_counts, batch_number)
