"""Counting requests for any number of conditions in one scan."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyfit.functions.access_log import NOT_FOUND

# Month abbreviations used in access logs, independent of the system locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def count_requests(
    log: DataFrame, conditions: Mapping[str, Column], key_col: str = "question"
) -> DataFrame:
    """Return one row per named condition with its count of matching ``requests``; 0 if none."""
    count_structs = (
        struct(lit(name).alias(key_col), count_if(condition).alias("requests"))
        for name, condition in conditions.items()
    )
    return log.select(inline(array(*count_structs)))


def count_requests_by_marker(lines_df: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Count lines containing each marker. Needs no parsing, but ``.jp`` also matches ``.jpg``."""
    conditions = {marker: col("raw_line").contains(marker) for marker in markers}
    return count_requests(lines_df, conditions, "marker")


def count_requests_by_host_suffix(log: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Count requests and distinct hosts per host suffix.

    ``false_matches`` counts the extra lines that ``count_requests_by_marker`` would include.
    """
    line, host = col("raw_line"), col("host")
    substring_matches = [line.contains(suffix) for suffix in suffixes]
    host_counts_df = (
        log.filter(array_contains(array(*substring_matches), True))
        .groupBy("host")
        .agg(array(*map(count_if, substring_matches)).alias("mentions"))
    )

    def build_totals_struct(index: int, suffix: str) -> Column:
        line_count = col("mentions")[index]
        has_suffix = host.endswith(suffix)
        return struct(
            lit(suffix).alias("marker"),
            zeroifnull(F.sum(when(has_suffix, line_count))).alias("requests"),
            count_if(has_suffix).alias("unique_hosts"),
            zeroifnull(F.sum(when(has_suffix, 0).otherwise(line_count))).alias(
                "false_matches"
            ),
        )

    return host_counts_df.select(
        inline(array(*(build_totals_struct(*pair) for pair in enumerate(suffixes))))
    )


def count_traffic_by_text(
    lines_df: DataFrame, host: str, day: date, status: int = NOT_FOUND
) -> DataFrame:
    """Compute the six traffic counts by substring matching on the raw lines.

    Matching text inside a request is counted too. The per-day error counts match the given day
    and month in any year.
    """
    line = col("raw_line")
    day_and_month = f"{day.day:02d}/{MONTHS[day.month - 1]}"
    conditions = _build_traffic_conditions(
        from_host=line.contains(host),
        on_day=line.contains(f"{day_and_month}/{day.year:04d}"),
        failed=line.contains(f" {status} "),
        on_error_day=line.contains(day_and_month),
    )
    return count_requests(lines_df, conditions)


def count_traffic_by_field(
    log: DataFrame, host: str, day: date, status: int = NOT_FOUND
) -> DataFrame:
    """Compute the six traffic counts by exact matching on parsed fields."""
    on_day = col("day") == lit(day)
    conditions = _build_traffic_conditions(
        from_host=col("host") == host,
        on_day=on_day,
        failed=col("status") == status,
        on_error_day=on_day,
    )
    return count_requests(log, conditions)


def _build_traffic_conditions(
    from_host: Column, on_day: Column, failed: Column, on_error_day: Column
) -> dict[str, Column]:
    return {
        "total": lit(True),
        "host": from_host,
        "day": on_day,
        "not_found": failed,
        "not_found_day": failed & on_error_day,
        "not_found_day_host": failed & on_error_day & from_host,
    }
