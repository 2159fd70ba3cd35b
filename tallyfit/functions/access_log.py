"""Column expressions for parsing web-server access logs.

A well-formed line reads ``host - - [15/Aug/1995:22:03:09 -0400] "GET /path HTTP/1.0" 200 1234``.
Each field is extracted independently and is null when missing or malformed, so a corrupt line
still yields its valid fields and never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_substr,
    split_part,
    substring,
    substring_index,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tallyfit.functions.text import after_last, before_last, null_if_empty

NOT_FOUND = 404
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Format and expected length of a log timestamp string.
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
TIME_LENGTH = len("15/Aug/1995:22:03:09 -0400")


def host(line: Column) -> Column:
    """Extract the host: the text before the last `` - -``."""
    return null_if_empty(before_last(line, " - -"))


def time_text(line: Column) -> Column:
    """Extract the timestamp string between the last ``]`` and the preceding `` - - [``."""
    prefix = before_last(line, "]")
    ts_text = substring_index(prefix, " - - [", -1)
    return when((ts_text != prefix) & (ts_text != ""), ts_text)


def extract_request(line: Column) -> Column:
    """Extract the HTTP request line between the last two double quotes."""
    return null_if_empty(substring_index(after_last(line, '"', 2), '"', 1))


def status(line: Column) -> Column:
    """Parse the status code from the second-last space-separated token, if it is 1 to 9 digits."""
    last_two_tokens = substring_index(line, " ", -2)
    return regexp_substr(last_two_tokens, lit(r"\A\d{1,9}(?= )")).cast("int")


def reply_bytes(line: Column) -> Column:
    """Parse the response size from the last token, if it is 1 to 12 digits; ``-`` becomes null."""
    last_token = substring_index(line, " ", -1)
    return regexp_substr(last_token, lit(r"\A\d{1,12}\z")).cast("bigint")


def extract_request_path(request_text: Column) -> Column:
    """Extract the request path (the second space-separated token) without URL-decoding it."""
    return null_if_empty(split_part(request_text, lit(" "), lit(2)))


def instant(ts_text: Column) -> Column:
    """Parse a log timestamp, applying its UTC offset; return null if it is invalid."""
    # Spark's parser is strict except for the year, which may be signed, over four digits or 0000.
    has_valid_year = (octet_length(ts_text) == TIME_LENGTH) & ~ts_text.contains("/0000")
    return try_to_timestamp(when(has_valid_year, ts_text), lit(TIME_FORMAT))


def local_day(ts: Column, ts_text: Column) -> Column:
    """Return the server-local date, given a parsed timestamp and its original string."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(ts, ts_text) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(ts: Column, ts_text: Column) -> Column:
    """Return the server-local hour, from 0 to 23."""
    return (
        pmod(_local_epoch_seconds(ts, ts_text), SECONDS_PER_DAY) / SECONDS_PER_HOUR
    ).cast("int")


def file_end_timestamp(log_file: Column, time_zone: str) -> Column:
    """Return the end-of-day timestamp for the yyyy-MM-dd date in a file name, or null if absent."""
    file_date = regexp_substr(log_file, lit(r"\d{4}-\d\d-\d\d"))
    day_start = concat(file_date, lit(f" 00:00:00 {time_zone}")).try_cast("timestamp")
    return timestamp_seconds(unix_seconds(day_start) + SECONDS_PER_DAY)


def truncate_timestamp(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch, regardless of time zone."""
    return timestamp_seconds(floor(unix_seconds(ts) / seconds) * seconds)


def _local_epoch_seconds(ts: Column, ts_text: Column) -> Column:
    """Return epoch seconds plus the server's UTC offset, regardless of the session time zone."""
    offset = substring(ts_text, -5, 5).try_cast("int")
    return (
        unix_seconds(ts)
        + (offset / 100).cast("int") * SECONDS_PER_HOUR
        + offset % 100 * 60
    )
