"""Error alerts on a log stream, evaluated once per hourly window using a custom event-time clock.

Spark's built-in watermark follows the maximum event time seen, so one corrupt timestamp could close
future windows. Here a line can advance the clock no further than its arrival time. For a batch
without arrival times, the clock advances to a percentile of its event times to exclude outliers.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tallyfit.functions.access_log import (
    NOT_FOUND,
    SECONDS_PER_HOUR,
    file_end_timestamp,
)
from tallyfit.operators.parsing import parse_log
from tallyfit.operators.rows import filter_without_pushdown
from tallyfit.sources import folders
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.manifest import Manifest
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import cached

SCHEMA = "hour_start timestamp, requests bigint, not_found bigint, error_share double"

_COUNTS_SCHEMA = "hour bigint, requests bigint, not_found bigint"
# Batches with at least this many lines use the p95 event time; smaller ones use the median.
_LARGE_BATCH_THRESHOLD = 100
_MIN_EVENT_TIME = -(2**62)


@dataclass(frozen=True)
class AlertConfig:
    """Alert settings. See ``logs.stream_error_alerts`` for details."""

    min_errors: int
    min_share: float
    late_minutes: int
    file_zone: str


class ErrorAlertStore:
    """Persisted alerts and streaming state: the event-time clock and counts per open window."""

    def __init__(self, spark: SparkSession, output: str, rules: AlertConfig) -> None:
        year_expr = "floor(unix_seconds(hour_start) / 31557600)"
        self.table = KeyedTable(
            spark, f"{output}/alerts", SCHEMA, ["hour_start"], year_expr
        )
        self._spark = spark
        self._path = f"{output}/open_hours"
        self.state = Manifest(spark, self._path)
        self._rules = rules
        self._grace = 60 * rules.late_minutes

    def open_hours(self) -> DataFrame:
        """Return ``requests`` and ``not_found`` counts for each open ``hour`` (epoch seconds)."""
        state = self.state.read() or {"hours": []}
        # Backward compatibility: earlier releases stored the counts inline in the state.
        if "hours" in state:
            return from_rows(self._spark, state["hours"], _COUNTS_SCHEMA)
        return self._stored(state["folder"]).filter("is_open").drop("is_open")

    def judge(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Update the hourly counts from a micro-batch and evaluate the windows it closes.

        Returns False if the batch was already processed.
        """
        state = self.state.read() or {"batch": -1, "clock": _MIN_EVENT_TIME}
        if batch_id <= state["batch"]:
            return False
        state_dir = f"{batch_id:012d}-{uuid.uuid4().hex}"
        close_time = col("hour") + SECONDS_PER_HOUR + self._grace
        error_rate = col("not_found") / col("requests")
        should_alert = (col("not_found") >= self._rules.min_errors) & (
            error_rate >= self._rules.min_share
        )

        with cached(self._timed(batch_df)) as lines:
            on_time_df = lines.filter(
                greatest("arrived", lit(state["clock"])) < close_time
            )
            stream_time = max(state["clock"], _get_batch_event_time(on_time_df))
            increments = on_time_df.select(
                "hour", lit(1).alias("requests"), col("not_found").cast("int")
            )
            hourly_counts = increments.union(self.open_hours()).groupBy("hour")
            hourly_counts = hourly_counts.agg(
                *(F.sum(name).alias(name) for name in ("requests", "not_found"))
            )
            hourly_counts = hourly_counts.withColumn(
                "is_open", close_time > stream_time
            ).filter(col("is_open") | should_alert)
            hourly_counts.write.parquet(f"{self._path}/{state_dir}")

        # Commit alerts before state. If the job fails in between, the replayed upsert is a no-op.
        alerts_df = self._stored(state_dir).filter("NOT is_open")
        if not alerts_df.isEmpty():
            alert_columns = {
                "hour_start": timestamp_seconds("hour"),
                "error_share": error_rate,
            }
            self.table.upsert(alerts_df.withColumns(alert_columns), batch_id)
        self.state.publish(
            {"batch": batch_id, "clock": stream_time, "folder": state_dir}
        )
        return True

    def _stored(self, state_dir: str) -> DataFrame:
        """Read the counts for windows that a batch left open or closed with an alert."""
        path = folders.escape_glob(f"{self._path}/{state_dir}")
        return self._spark.read.schema(f"{_COUNTS_SCHEMA}, is_open boolean").parquet(
            path
        )

    def _timed(self, batch_df: DataFrame) -> DataFrame:
        """Parse log lines, dropping those whose timestamp is missing or too far in the future.

        Returns the event time, hour and arrival time in epoch seconds, plus a ``not_found`` flag.
        """
        event_time = unix_seconds("ts")
        file_end = file_end_timestamp(col("log_file"), self._rules.file_zone)
        max_valid_time = (
            unix_seconds(coalesce(file_end, current_timestamp())) + self._grace
        )
        arrival_time = (
            unix_seconds("arrived_at")
            if "arrived_at" in batch_df.columns
            else lit(None)
        )
        return filter_without_pushdown(
            parse_log(batch_df), event_time <= max_valid_time
        ).select(
            event_time.alias("time"),
            (event_time - pmod(event_time, SECONDS_PER_HOUR)).alias("hour"),
            arrival_time.cast("bigint").alias("arrived"),
            col("status").eqNullSafe(NOT_FOUND).alias("not_found"),
        )


def _get_batch_event_time(lines: DataFrame) -> int:
    max_capped_time = F.max(when(isnotnull("arrived"), least("time", "arrived")))
    percentile_time = percentile_approx("time", [0.5, 0.95])[
        (count("*") >= _LARGE_BATCH_THRESHOLD).cast("int")
    ]
    return lines.agg(
        coalesce(max_capped_time, percentile_time, lit(_MIN_EVENT_TIME))
    ).first()[0]
