"""Test that sketches stay within error bounds and the load model is the maximum-likelihood fit."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when
from pytest import approx

from tallyfit.operators import sketches
from tallyfit.plans import logs
from tallyfit.plans.logs_sql import WITH_PARSED_LOG
from tests.support.compare import collect_by_key, query_duckdb


def read_parsed_fields(data_dir: str, *fields: str) -> list[tuple]:
    rows = query_duckdb(
        data_dir, f"{WITH_PARSED_LOG} SELECT {', '.join(fields)} FROM log"
    )[1]
    return [row for row in rows if None not in row]


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return requests whose distinct hosts and sizes far exceed sketch capacity.

    The heavy hitters are in the last partitions.
    """
    row_id = col("id")
    host = (
        when(row_id >= 200_000, "hot")
        .when(row_id >= 198_400, "warm")
        .otherwise(row_id.cast("string"))
    )
    return spark.range(300_000, numPartitions=12).select(
        host.alias("host"),
        date_from_unix_date((row_id % 2).cast("int")).alias("day"),
        lit(200).alias("status"),
        row_id.alias("reply_bytes"),
    )


def test_unique_host_estimates(spark, any_dir):
    hosts_by_period = defaultdict(set, all=set())
    for day, host in read_parsed_fields(any_dir, "day", "host"):
        hosts_by_period[day.isoformat()].add(host)
        hosts_by_period["all"].add(host)
    expected = {period: len(hosts) for period, hosts in hosts_by_period.items()}
    assert dict(logs.approx_unique_hosts(spark, any_dir).collect()) == approx(
        expected, rel=0.03
    )


def test_size_quantiles(spark, any_dir):
    sizes = defaultdict(list)
    for status, size in read_parsed_fields(any_dir, "status", "reply_bytes"):
        sizes[status].append(size)
    rows = collect_by_key(
        logs.approx_reply_size_quantiles(spark, any_dir), "status", "percent"
    )
    assert set(rows) == {
        (status, percentile) for status in sizes for percentile in (50, 90, 99)
    }
    for (status, percentile), row in rows.items():
        values = np.array(sizes[status])
        assert row.sized_lines == len(values) and row.reply_bytes in values
        assert np.mean(values < row.reply_bytes) <= percentile / 100 + 0.001
        assert np.mean(values <= row.reply_bytes) >= percentile / 100 - 0.001


def test_heavy_hitter_hosts(spark, any_dir):
    counts = Counter(host for (host,) in read_parsed_fields(any_dir, "host"))
    threshold = 0.005 * counts.total()
    expected = {host: count for host, count in counts.items() if count > threshold}
    assert dict(logs.approx_heavy_hosts(spark, any_dir).collect()) == expected


def test_sketches_stay_within_error_bounds_on_long_tail_data(long_tail):
    assert dict(sketches.find_heavy_hitter_hosts(long_tail, 0.005).collect()) == {
        "hot": 100_000,
        "warm": 1600,
    }
    expected = {"1970-01-01": 99_202, "1970-01-02": 99_202, "all": 198_402}
    assert dict(sketches.estimate_unique_hosts(long_tail).collect()) == approx(
        expected, rel=0.03
    )
    quantiles = sketches.estimate_size_quantiles(long_tail, [50, 99]).collect()
    assert [row.reply_bytes for row in quantiles] == approx([150_000, 297_000], abs=300)


def test_expected_load_is_multiplicative_and_matches_marginal_totals(spark, any_dir):
    counts = Counter(read_parsed_fields(any_dir, "day", "hour"))
    days = sorted({day for day, _ in counts})
    rows = collect_by_key(logs.log_hourly_poisson(spark, any_dir), "day", "hour")
    assert {key: row.requests for key, row in rows.items()} == {
        (day, hour): counts[day, hour] for day in days for hour in range(24)
    }

    residuals, load_by_weekday_hour = Counter(), {}
    for (day, hour), row in rows.items():
        residuals["hour", hour] += row.requests - row.expected
        residuals["weekday", day.weekday()] += row.requests - row.expected
        assert load_by_weekday_hour.setdefault(
            (day.weekday(), hour), row.expected
        ) == approx(row.expected)
    assert all(abs(residual) < 1e-6 for residual in residuals.values())
    expected = [[rows[day, hour].expected for hour in range(24)] for day in days]
    assert not days or np.linalg.matrix_rank(expected, tol=1e-8) == 1
