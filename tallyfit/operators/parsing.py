"""Parsing raw log lines into the typed DataFrame used by all traffic queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyfit.functions import access_log

REQUEST_SCHEMA = (
    "host string, time_text string, request string, status int, reply_bytes bigint"
)


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Add the fields parsed from ``raw_line`` to a batch or streaming DataFrame, keeping every row.

    The ``REQUEST_SCHEMA`` columns are extracted from the line. The timestamp ``ts`` and the
    server-local ``day`` and ``hour`` are derived from ``time_text``. Spark's column pruning skips
    fields that a query doesn't use.
    """
    line = col("raw_line")
    time_text = col("time_text")
    ts = col("ts")
    fields = {
        "host": access_log.host(line),
        "time_text": access_log.time_text(line),
        "request": access_log.extract_request(line),
        "status": access_log.status(line),
        "reply_bytes": access_log.reply_bytes(line),
    }
    local_time_fields = {
        "day": access_log.local_day(ts, time_text),
        "hour": access_log.local_hour(ts, time_text),
    }
    parsed_df = lines_df.withColumns(fields).withColumn(
        "ts", access_log.instant(time_text)
    )
    return parsed_df.withColumns(local_time_fields)


def build_request_table(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every line and return the ``keep`` columns followed by those of ``REQUEST_SCHEMA``."""
    fields = [
        *(lines_df.schema[name] for name in keep),
        *StructType.fromDDL(REQUEST_SCHEMA),
    ]
    return parse_log(lines_df).to(StructType(fields))
