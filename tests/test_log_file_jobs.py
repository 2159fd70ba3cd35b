"""Test the jobs that read log files, using synthetic log lines."""

from collections import Counter
from datetime import date

import pytest

from tallyfit.plans import log_files, logs
from tallyfit.sources.keyed_table import KeyedTable
from tests.support.awkward_tables import make_log_line
from tests.support.compare import assert_rows_equal
from tests.support.files import read_report, write_lines

SAMPLE_LOG_LINES = [
    make_log_line("b.example.jp"),
    make_log_line("b.example.jp", status="404", size="-"),
    make_log_line("a.example.uk", request="GET /photo.jpg HTTP/1.0"),
    make_log_line("a.example.uk", time="15/Aug/1996:00:00:00 -0400", status="404"),
    make_log_line(
        "C.EXAMPLE.JP", time="16/Aug/1995:00:00:00 -0400", request="GET /error 404 help"
    ),
    "",
]


@pytest.fixture
def log_path(tmp_path) -> str:
    write_lines(tmp_path / "logs" / "first.log.gz", SAMPLE_LOG_LINES[:2])
    write_lines(tmp_path / "logs" / "second.log", SAMPLE_LOG_LINES[2:])
    return str(tmp_path / "logs")


def test_japan_count_searches_whole_lines(spark, log_path):
    assert_rows_equal(log_files.log_japan_count(spark, log_path), [(6, 3)])


def test_country_report_is_stored(spark, log_path, tmp_path):
    report = log_files.log_country_report(
        spark, log_path, str(tmp_path), [".jp", ".uk", ".fr"]
    )
    assert_rows_equal(report, [(".jp", 3), (".uk", 2), (".fr", 0)])
    assert {"marker": ".uk", "requests": 2} in read_report(tmp_path / "countries")


def test_traffic_report_matches_error_days_in_any_year(spark, log_path, tmp_path):
    report = log_files.log_traffic_report(
        spark, log_path, str(tmp_path), "b.example.jp", date(1995, 8, 15)
    )
    assert dict(report.collect()) == {
        "total": 6,
        "host": 2,
        "day": 3,
        "not_found": 3,
        "not_found_day": 2,
        "not_found_day_host": 1,
    }


def test_visitor_report_breaks_ties_by_name(spark, log_path):
    assert_rows_equal(
        log_files.log_visitor_report(spark, log_path), [(3, "a.example.uk", 2)]
    )


def test_visitor_report_without_hosts(spark, tmp_path):
    path = write_lines(tmp_path / "junk.log", ["", "junk"])
    assert_rows_equal(log_files.log_visitor_report(spark, path), [(0, None, None)])


def test_invalid_utf8_does_not_corrupt_other_fields(spark, tmp_path):
    (tmp_path / "latin.log").write_bytes(
        make_log_line(request="GET /café").encode("latin-1")
    )
    log_files.log_import(spark, str(tmp_path / "latin.log"), str(tmp_path))
    row = logs.log_parse_table(spark, str(tmp_path)).first()
    assert (row.host, row.status, row.reply_bytes) == ("a.example.com", 200, 100)


def test_imported_log_can_be_queried(spark, log_path, tmp_path):
    log_files.log_import(spark, log_path, str(tmp_path))
    matches = logs.log_first_matches(spark, str(tmp_path), [".uk"])
    assert_rows_equal(
        matches, [(1, 3, SAMPLE_LOG_LINES[2]), (2, 4, SAMPLE_LOG_LINES[3])]
    )


def write_log_file(input_dir, name: str, requests: list[tuple[int, str]]) -> Counter:
    lines = [
        make_log_line(host, f"{day}/Aug/1995:23:00:00 -0400") for day, host in requests
    ]
    write_lines(input_dir / name, [*lines, "junk"])
    return Counter((date(1995, 8, day), host) for day, host in requests)


def assert_loaded(spark, input_dir, expected: Counter) -> None:
    loaded_df = log_files.log_incremental_load(
        spark, str(input_dir), str(input_dir.parent / "output")
    )
    assert_rows_equal(
        loaded_df, [(*key, requests) for key, requests in expected.items()]
    )


def test_incremental_load_processes_each_input_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    assert_loaded(spark, input_dir, Counter())
    expected = write_log_file(input_dir, "14.log", [(14, "a"), (14, "a"), (13, "b")])
    assert_loaded(spark, input_dir, expected)

    write_log_file(input_dir, "14.log", [(14, "ignored")])
    expected += write_log_file(
        input_dir, "15[1].log.gz", [(15, "a"), (14, "a"), (14, "late")]
    )
    expected += write_log_file(input_dir / "folder", "part-0", [(15, "a")])
    assert_loaded(spark, input_dir, expected)
    assert_loaded(spark, input_dir, expected)


def test_incremental_load_recovers_from_failure_after_ledger_write(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    input_dir = tmp_path / "inbox"
    expected = write_log_file(input_dir, "14.log", [(14, "a")])
    assert_loaded(spark, input_dir, expected)

    expected += write_log_file(input_dir, "15.log", [(14, "a"), (15, "a")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "add", raise_interrupted)
        assert_loaded(spark, input_dir, expected)

    expected += write_log_file(input_dir, "16.log", [(16, "a")])
    assert_loaded(spark, input_dir, expected)
    assert_loaded(spark, input_dir, expected)
