"""Jobs that read raw access log files, either plain text or gzip-compressed.

Gzip is not splittable, so each file is decompressed by a single task. For a few very large files,
set ``partitions`` to repartition the lines before parsing.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyfit.operators import counting, log_store, visitors
from tallyfit.operators.parsing import parse_log, build_request_table
from tallyfit.sources import folders
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.tables import (
    from_rows,
    read_stored_table,
    table_path,
    write_report,
    write_table,
)
from tallyfit.sources.text import read_lines, read_numbered_lines

logger = logging.getLogger(__name__)

JAPAN, UNITED_KINGDOM = ".jp", ".uk"
COUNTRY_MARKERS = (JAPAN, UNITED_KINGDOM)

_DELIVERY_SCHEMA = "delivery string, path string"
_LOAD_HISTORY_SCHEMA = f"{_DELIVERY_SCHEMA}, version bigint"


def log_import(spark: SparkSession, log_path: str, data_dir: str) -> DataFrame:
    """Ingest log files into the ``access_log`` table in ``data_dir``, assigning each line an ID."""
    lines_df = read_numbered_lines(spark, log_path, "line_id")
    return write_table(lines_df, table_path(data_dir, "access_log"))


def log_compact(
    spark: SparkSession, stored_log: str, output: str, first_day: date, last_day: date
) -> DataFrame:
    """Compact a date range of a stored log into a few large files and return their requests.

    Streaming writes one file per task, day and micro-batch. The source table is not modified, so
    the stream can keep running, and compacting the same days again picks up late-arriving lines.
    """
    log_store.compact(spark, stored_log, output, first_day, last_day)
    return log_store.read_requests(spark, output)


def log_japan_count(spark: SparkSession, log_path: str) -> DataFrame:
    """Count all log lines and those that contain the substring ``.jp``."""
    return read_lines(spark, log_path).agg(
        count("*").alias("line_count"),
        count_if(col("raw_line").contains(JAPAN)).alias("japan_requests"),
    )


def log_country_report(
    spark: SparkSession,
    log_path: str,
    output: str,
    markers: Sequence[str] = COUNTRY_MARKERS,
) -> DataFrame:
    """Write the number of lines containing each country marker to ``<output>/countries``."""
    counts_df = counting.count_requests_by_marker(read_lines(spark, log_path), markers)
    return write_report(counts_df, f"{output}/countries")


def log_traffic_report(
    spark: SparkSession, log_path: str, output: str, host: str, day: date
) -> DataFrame:
    """Count requests and 404 errors overall, for a host and for a day, using substring matching.

    All six counts are computed in a single scan and written to ``<output>/traffic``.
    """
    counts_df = counting.count_traffic_by_text(read_lines(spark, log_path), host, day)
    return write_report(counts_df, f"{output}/traffic")


def log_visitor_report(
    spark: SparkSession, log_path: str, partitions: int | None = None
) -> DataFrame:
    """Parse a log and return its distinct host count and most frequent host."""
    return visitors.summarize_visitors(
        build_request_table(read_lines(spark, log_path, partitions))
    )


def log_incremental_load(
    spark: SparkSession, inbox: str, output: str, partitions: int | None = None
) -> DataFrame:
    """Incrementally load new deliveries into a table of request counts per day and host.

    A delivery is a file or directory in ``inbox``. Deliveries are deduplicated by name, so one that
    was already loaded is skipped, even if it comes from another inbox. Late-arriving lines
    increment the counts for their event date.

    Each run records its deliveries in a ledger, then writes one new table version. A ledger entry
    takes effect only once its version is committed, so a run can be retried after any failure.
    """
    schema = "day date, host string, requests bigint"
    table = KeyedTable(spark, f"{output}/requests", schema, ["day", "host"], part="day")
    next_version = table.latest_version() + 1
    ledger_path = f"{output}/ledger"
    loaded_df = from_rows(spark, [], _LOAD_HISTORY_SCHEMA)
    if next_version:
        loaded_df = read_stored_table(spark, ledger_path).filter(
            col("version") < next_version
        )

    inbox_df = from_rows(
        spark, folders.children(spark, inbox).items(), _DELIVERY_SCHEMA
    )
    new_deliveries = dict(inbox_df.join(loaded_df, "delivery", "left_anti").collect())
    logger.info("%d new deliveries in %s", len(new_deliveries), inbox)

    if new_deliveries:
        entries_df = from_rows(
            spark,
            [(*entry, next_version) for entry in new_deliveries.items()],
            _LOAD_HISTORY_SCHEMA,
        )
        write_table(loaded_df.union(entries_df).hint("rebalance"), ledger_path)
        lines_df = read_lines(
            spark,
            [folders.escape_glob(path) for path in new_deliveries.values()],
            partitions,
        )
        table.add(
            visitors.count_requests_per_day_and_host(parse_log(lines_df)), next_version
        )
    return table.read()
