"""Streaming tests covering multiple micro-batches, restarts and replays, on synthetic logs."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tallyfit.models.experiment import save_model
from tallyfit.models.logistic import fit_text_classifier, score_binary
from tallyfit.operators import log_store, replies, visitors
from tallyfit.operators.parsing import parse_log
from tallyfit.plans.log_files import log_compact
from tallyfit.sources.csv import read_csv
from tallyfit.sources.tables import from_rows
from tallyfit.sources.text import read_lines
from tallyfit.streaming import logs, models
from tallyfit.streaming.alerts import AlertConfig, ErrorAlertStore
from tallyfit.streaming.runner import append_to_table, read_inbox
from tests.support import brute_force as bf
from tests.support.awkward_tables import (
    LOG_LINES,
    LONG,
    TEXT,
    make_log_line,
    write_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows, settings
from tests.support.files import write_csv, write_lines


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def remove_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after publishing a batch."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "batch_version"),
    [
        (logs.stream_hourly_status, replies.hourly_status_counts),
        (logs.stream_host_totals, visitors.host_totals),
        (logs.stream_daily_unique_hosts, visitors.daily_unique_hosts),
    ],
    ids=["hourly_status", "host_totals", "daily_unique_hosts"],
)
def test_stream_output_matches_batch_result_after_each_run(
    spark, inbox, output, job, batch_version
):
    def run_and_compare() -> None:
        stream_df = logs.read_log_inbox(spark, str(inbox), "text", files_per_batch=1)
        expected_df = batch_version(parse_log(read_lines(spark, str(inbox))))
        assert_rows_equal(job(stream_df, output), collect_rows(expected_df))

    write_lines(inbox / "0.log", LOG_LINES[0::3])
    write_lines(inbox / "1.log", LOG_LINES[1::3])
    run_and_compare()

    remove_last_commit(output)
    write_lines(inbox / "2.log.gz", LOG_LINES[2::3] + LOG_LINES[:20])
    write_lines(inbox / "3.log", ["junk"])
    run_and_compare()


def test_table_is_readable_while_stream_is_running(spark, inbox, output):
    table = logs.host_totals_table(spark, output)
    stream_df = logs.read_log_inbox(spark, str(inbox), "text")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            logs.stream_host_totals, stream_df, output, "200 milliseconds"
        )
        try:
            for version in range(2):
                Path(write_lines(inbox / "_incomplete", [make_log_line()])).rename(
                    inbox / f"{version}"
                )
                deadline = time.monotonic() + 120
                while table.latest_version() < version:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                assert table.read().first().requests == version + 1
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().requests == 2


def test_ingest_writes_each_line_exactly_once(spark, inbox, output):
    rows = [(line_id, "access.log", line) for line_id, line in enumerate(LOG_LINES)]
    schema = {"line_id": LONG, "log_file": TEXT, "raw_line": TEXT}
    write_rows(inbox / "0.parquet", schema, rows[::2])
    logs.stream_log_ingest(logs.read_log_inbox(spark, str(inbox)), output)
    remove_last_commit(output)
    write_rows(inbox / "1.parquet", schema, rows[1::2])

    requests_df = logs.stream_log_ingest(logs.read_log_inbox(spark, str(inbox)), output)

    batch_dir = f"{output}/batch"
    log_store.load(spark.read.parquet(str(inbox)), batch_dir)
    assert_rows_equal(
        requests_df, collect_rows(log_store.read_requests(spark, batch_dir))
    )
    quarantine_df = log_store.read_quarantine(spark, f"{output}/log")
    assert_rows_equal(
        quarantine_df, collect_rows(log_store.read_quarantine(spark, batch_dir))
    )
    assert Path(output, "log", "outcome=accepted", f"day={date(1995, 8, 15)}").is_dir()


@pytest.mark.parametrize(
    "job", [logs.stream_log_ingest, logs.stream_host_totals, logs.stream_error_alerts]
)
def test_empty_inbox_produces_empty_table(spark, inbox, output, job):
    assert_rows_equal(job(logs.read_log_inbox(spark, str(inbox)), output), [])


def test_alerts_are_final_and_ignore_late_and_future_events(spark, inbox, output):
    def make_lines(
        time_of_day: str, errors: int, successes: int = 0, day: int = 15
    ) -> list[str]:
        event_time = f"{day}/Aug/1995:{time_of_day}:00 +0000"
        return [make_log_line(time=event_time, status="404")] * errors + [
            make_log_line(time=event_time)
        ] * successes

    def run_batch(batch_id: int, lines: list[str]) -> list[tuple]:
        write_lines(inbox / f"access-1995-08-15.{batch_id}.log", lines)
        stream_df = logs.read_log_inbox(spark, str(inbox), "text")
        alerts_df = logs.stream_error_alerts(
            stream_df, output, min_errors=3, min_share=0.5
        )
        return sorted(collect_rows(alerts_df))

    below_min_errors = make_lines("08:30", 2)
    below_min_share = make_lines("09:30", 3, 4)
    future_dated = make_lines("10:00", 1, day=30)
    assert (
        run_batch(
            0,
            below_min_errors
            + below_min_share
            + make_lines("10:30", 2, 1)
            + future_dated,
        )
        == []
    )

    hour_10_alert = (datetime(1995, 8, 15, 10), 4, 3, 0.75)
    assert run_batch(1, make_lines("10:45", 1) + make_lines("11:20", 3)) == [
        hour_10_alert
    ]

    hour_11_alert = (datetime(1995, 8, 15, 11), 3, 3, 1.0)
    assert run_batch(2, make_lines("10:50", 9) + make_lines("12:30", 0, 1)) == [
        hour_10_alert,
        hour_11_alert,
    ]


def test_single_outlier_timestamp_does_not_close_windows(spark, inbox, output):
    def make_lines(time_of_day: str, count: int = 1, status: str = "200") -> list[str]:
        return [
            make_log_line(time=f"15/Aug/1995:{time_of_day}:00 +0000", status=status)
        ] * count

    batches = [
        make_lines("01:00") + make_lines("23:00"),
        make_lines("10:30", 50, "404"),
        make_lines("23:30"),
    ]
    for batch_id, batch in enumerate(batches):
        write_lines(inbox / f"access-1995-08-15.{batch_id}.log", batch)
        alerts_df = logs.stream_error_alerts(
            logs.read_log_inbox(spark, str(inbox), "text"), output
        )
        remove_last_commit(output)
    assert_rows_equal(alerts_df, [(datetime(1995, 8, 15, 10), 50, 50, 1.0)])


def test_lateness_uses_arrival_time_and_state_keeps_only_open_windows(spark, output):
    store = ErrorAlertStore(
        spark, output, AlertConfig(3, 0.5, late_minutes=15, file_zone="UTC")
    )
    midnight = datetime(1995, 8, 15, tzinfo=timezone.utc)

    def process_batch(
        batch_id: int, minute_offsets: list[tuple[int, int]]
    ) -> list[int]:
        """Process one error per (event minute, arrival minute) pair and return the open hours."""
        timestamps = [
            [midnight + timedelta(minutes=offset) for offset in pair]
            for pair in minute_offsets
        ]
        rows = [
            (
                0,
                "access-1995-08-15.log",
                make_log_line(time=f"{event_time:%d/%b/%Y:%X %z}", status="404"),
                arrival_time,
            )
            for event_time, arrival_time in timestamps
        ]
        assert store.judge(from_rows(spark, rows, logs.LOG_SCHEMA), batch_id)
        return sorted(
            window_start // 3600 % 24
            for window_start, _, _ in store.open_hours().collect()
        )

    assert process_batch(0, [(23 * 60, 5)]) == [23]
    assert process_batch(1, [(30, 30), (40, 74), (50, 50), (55, 75), (70, 70)]) == [
        0,
        1,
        23,
    ]
    assert process_batch(2, [(200, 200)]) == [3, 23]
    assert process_batch(3, [(10, 10)] * 5) == [3, 23]
    assert_rows_equal(store.table.read(), [(datetime(1995, 8, 15, 0), 3, 3, 1.0)])


def test_open_windows_migrate_from_state_record_to_table_and_survive_restarts(
    spark, output
):
    def reopen_store() -> ErrorAlertStore:
        return ErrorAlertStore(
            spark, output, AlertConfig(3, 0.5, late_minutes=15, file_zone="UTC")
        )

    window_start = int(datetime(1995, 8, 15, 10, tzinfo=timezone.utc).timestamp())
    reopen_store().state.publish(
        {"batch": 0, "clock": window_start, "hours": [[window_start, 3, 2]]}
    )
    for batch_id, time_of_day in enumerate(["10:30", "12:30", "12:40"], 1):
        line = make_log_line(time=f"15/Aug/1995:{time_of_day}:00 +0000", status="404")
        batch_df = from_rows(
            spark, [(0, "access-1995-08-15.log", line, None)], logs.LOG_SCHEMA
        )
        assert reopen_store().judge(batch_df, batch_id)
        assert "hours" not in reopen_store().state.read()
    assert_rows_equal(reopen_store().open_hours(), [(window_start + 7200, 2, 2)])
    assert_rows_equal(
        reopen_store().table.read(), [(datetime(1995, 8, 15, 10), 4, 3, 0.75)]
    )


def test_quarantined_text_line_includes_source_file(spark, inbox, output):
    write_lines(inbox / "monday.log", [make_log_line(), "junk"])
    logs.stream_log_ingest(logs.read_log_inbox(spark, str(inbox), "text"), output)
    quarantine_df = log_store.read_quarantine(spark, f"{output}/log")
    assert_rows_equal(quarantine_df, [(None, "monday.log", "junk", "no_host")])


def test_compaction_merges_batch_files_for_selected_days(
    spark, inbox, output, tmp_path
):
    for batch_id in range(3):
        event_times = (
            f"{day}/Aug/1995:0{batch_id}:00:00 -0400" for day in (14, 15, 16)
        )
        write_lines(
            inbox / f"{batch_id}.log",
            ["junk", *(make_log_line(time=ts) for ts in event_times)],
        )
    stream_df = logs.read_log_inbox(spark, str(inbox), "text", files_per_batch=1)
    requests_df = logs.stream_log_ingest(stream_df, output)
    archive_dir = tmp_path / "archive"
    date_range = date(1995, 8, 14), date(1995, 8, 15)

    for _ in range(2):
        compacted_df = log_compact(
            spark, f"{output}/log", str(archive_dir), *date_range
        )
        assert_rows_equal(
            compacted_df, collect_rows(requests_df.filter("day < '1995-08-16'"))
        )
        assert len(list(archive_dir.rglob("*.parquet"))) == 2
    with pytest.raises(ValueError, match="place of the whole"):
        log_compact(spark, f"{output}/log", f"{output}/log/", *date_range)
    assert requests_df.count() == 9


def test_streaming_csv_read_matches_batch_read(spark, inbox, output):
    write_lines(inbox / "t.csv", ["n,v", "1,", '2,""', '3,"a,""b"""', '4,"c:\\"'])
    stream_df = read_inbox(spark, str(inbox), "n string, v string", "csv")
    append_to_table(stream_df, f"{output}/rows", output, None)
    assert_rows_equal(
        spark.read.parquet(f"{output}/rows"), collect_rows(read_csv(spark, str(inbox)))
    )


def test_post_scoring_is_exactly_once_and_rejects_model_change(
    spark, inbox, output, tmp_path
):
    def run_scoring(model_name: str):
        stream_df = models.read_post_inbox(spark, str(inbox))
        return models.stream_post_scoring(stream_df, output, str(tmp_path / model_name))

    train_df = from_rows(
        spark, [("a query", 1.0), ("a soup", 0.0)], "text string, label double"
    )
    model = fit_text_classifier(train_df, width=64)
    save_model(spark, model, str(tmp_path / "model"))
    save_model(spark, fit_text_classifier(train_df, width=32), str(tmp_path / "other"))
    schema = {"post_id": LONG, "text": TEXT}

    write_rows(inbox / "0.parquet", schema, [(1, "query"), (2, None)])
    run_scoring("model")
    remove_last_commit(output)
    write_rows(inbox / "1.parquet", schema, [(3, "soup"), (4, "QUERY")])
    with pytest.raises(ValueError, match="was started with the model"):
        run_scoring("other")

    expected_df = score_binary(model, spark.read.parquet(str(inbox))).drop("text")
    assert_rows_equal(run_scoring("model"), collect_rows(expected_df))


def test_regression_refresh_matches_fit_on_cumulative_data(spark, inbox, output):
    columns = ["market_id", "tv", "radio", "newspaper", "units_sold"]
    values = np.random.default_rng(3).uniform(0, 100, size=(60, 4))
    records = [
        dict(zip(columns, [market_id, *row]))
        for market_id, row in enumerate(values.tolist())
    ]
    invalid_records = [records[0] | {"tv": None}, records[0] | {"units_sold": "NaN"}]

    for end in (20, 40, 60):
        write_csv(inbox / f"{end}.csv", records[end - 20 : end] + invalid_records)
        stream_df = models.read_market_inbox(spark, str(inbox), "csv")
        rows = models.stream_regression_refresh(stream_df, output).collect()
        weights = bf.fit_linear(values[:end, :3], values[:end, 3])
        expected = dict(zip([*columns[1:4], "intercept"], weights))
        assert {row.term: row.weight for row in rows} == approx(expected)
        assert {row.rows_used for row in rows} == {end}
        remove_last_commit(output)


def test_model_fit_on_empty_data_scores_empty_then_nonempty_inbox(
    spark, inbox, tmp_path
):
    def run_scoring():
        stream_df = models.read_post_inbox(spark, str(inbox))
        return models.stream_post_scoring(
            stream_df, str(tmp_path / "out"), str(tmp_path / "model")
        )

    empty_df = from_rows(spark, [], "text string, label double")
    save_model(spark, fit_text_classifier(empty_df, width=64), str(tmp_path / "model"))
    assert_rows_equal(run_scoring(), [])
    write_rows(inbox / "0.parquet", {"post_id": LONG, "text": TEXT}, [(1, "query")])
    assert_rows_equal(run_scoring(), [(1, 0.5, 0.0)])


def test_regression_refresh_returns_all_terms_without_valid_rows(spark, inbox, output):
    write_lines(
        inbox / "0.csv", ["market_id,tv,radio,newspaper,units_sold", "1,,2,3,NaN"]
    )
    stream_df = models.read_market_inbox(spark, str(inbox), "csv")
    weights_df = models.stream_regression_refresh(stream_df, output)
    terms = ["tv", "radio", "newspaper", "intercept"]
    assert_rows_equal(
        weights_df.select("term", "rows_used"), [(term, 0) for term in terms]
    )
