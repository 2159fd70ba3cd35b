"""Tests for log field and number parsing on handwritten and generated input. All data is synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyfit.functions.numbers import split_numbers
from tallyfit.operators.columns import cast_numbers, get_column_range, extract_fields
from tallyfit.operators.parsing import parse_log
from tallyfit.sources.tables import from_rows
from tests.support import brute_force as bf
from tests.support.awkward_tables import make_log_line
from tests.support.compare import assert_rows_equal, collect_rows, settings

FIELDS = ("host", "time_text", "request", "status", "reply_bytes")


def text_lists_strategy(*fragments: str):
    text = st.lists(st.sampled_from(fragments), max_size=10).map("".join)
    return st.lists(text, min_size=40, max_size=80)


def parse_lines(spark, lines: list[str]):
    return parse_log(from_rows(spark, [(line,) for line in lines], "raw_line string"))


def parse_reference_fields(line: str) -> tuple:
    def parse_int(token: str, max_digits: int) -> int | None:
        return (
            int(token)
            if token.isascii() and token.isdigit() and len(token) <= max_digits
            else None
        )

    _, separator, time_text = line.rpartition("]")[0].rpartition(" - - [")
    quote_parts = line.split('"')
    tokens = ["", *line.split(" ")]
    return (
        line.rpartition(" - -")[0] or None,
        time_text if separator and time_text else None,
        quote_parts[-2] or None if len(quote_parts) > 2 else None,
        parse_int(tokens[-2], 9),
        parse_int(tokens[-1], 12),
    )


def test_parses_well_formed_line(spark):
    assert collect_rows(
        parse_lines(spark, [make_log_line(size="-")]).select(*FIELDS)
    ) == [
        (
            "a.example.com",
            "15/Aug/1995:10:00:00 -0400",
            "GET /index.html HTTP/1.0",
            200,
            None,
        )
    ]


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    text_lists_strategy(
        " - -", " - - [", " -", " ", "[", "]", '"', "404", "12345", "語", "\u2028"
    )
)
def test_parsed_fields_match_reference_parser(spark, lines):
    assert_rows_equal(
        parse_lines(spark, lines).select(*FIELDS),
        [parse_reference_fields(line) for line in lines],
    )


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    text_lists_strategy(
        "1", "07", "999", "1", "5", ".", "e", "-", "+", " ", "d", "\t", "NaN"
    )
)
def test_cast_numbers_matches_reference_parser(spark, cells):
    df = from_rows(spark, [(cell, cell) for cell in cells], "cell string, value string")
    assert_rows_equal(
        cast_numbers(df, ["value"]), [(cell, bf.number(cell)) for cell in cells]
    )


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    text_lists_strategy(
        "1", "07", "999", "5", ",", ",", ".", "e", "-", "+", " ", "d", "?"
    )
)
def test_split_numbers_matches_reference_parser_per_field(spark, lines):
    df = from_rows(spark, [(line,) for line in lines], "line string")
    for line, values in df.select("line", split_numbers(df.line)).collect():
        assert list(map(bf.number, values)) == list(map(bf.number, line.split(",")))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_logged_date_is_independent_of_session_time_zone_and_ansi_mode(
    spark, zone, ansi
):
    times = [
        "30/Dec/2011:22:00:00 -0400",
        "02/Apr/1995:02:30:00 +0530",
        "31/Jun/1995:00:00:00 +0000",
    ]
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        parsed_df = parse_lines(
            spark, [make_log_line(time=time) for time in times]
        ).select("ts", "day", "hour")
        assert collect_rows(parsed_df) == [
            (datetime(2011, 12, 31, 2), date(2011, 12, 30), 22),
            (datetime(1995, 4, 1, 21), date(1995, 4, 2), 2),
            (None, None, None),
        ]


def test_extract_fields_returns_null_when_pattern_does_not_match(spark):
    lines_df = from_rows(spark, [("id=7 user=ann",), ("id=8",), (None,)], "line string")
    fields_df = extract_fields(
        lines_df, "line", {"id": r"id=(\d+)", "user": r"user=(\w+)"}
    )
    assert_rows_equal(fields_df.drop("line"), [("7", "ann"), ("8", None), (None, None)])


def test_column_range_follows_schema_order(spark):
    df = from_rows(spark, [], "c int, a int, b int, d int")
    assert get_column_range(df, "a", "d") == ["a", "b", "d"]
    with pytest.raises(ValueError, match="comes after"):
        get_column_range(df, "b", "c")
