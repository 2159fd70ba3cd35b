"""Test loading log lines into the typed requests table and the quarantine table."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from tallyfit.operators import log_store
from tallyfit.sources.tables import read_table
from tests.support.awkward_tables import make_log_line


@pytest.mark.parametrize("by_day", [False, True])
def test_load_counters_match_stored_rows(spark, awkward_dir, tmp_path, by_day):
    lines = read_table(spark, awkward_dir, "access_log")
    path = str(tmp_path / "log")
    log_store.load(lines.limit(3), path)
    counters = log_store.load(lines, path, by_day).first()

    requests = log_store.read_requests(spark, path).drop("ts").collect()
    quarantine = log_store.read_quarantine(spark, path).collect()
    raw_lines_by_id = {row.line_id: row.raw_line for row in lines.collect()}
    assert (counters.accepted, counters.rejected) == (len(requests), len(quarantine))
    assert counters.total_bytes == sum(row.reply_bytes or 0 for row in requests)
    assert sorted(row.line_id for row in requests + quarantine) == sorted(
        raw_lines_by_id
    )
    assert all(row.raw_line == raw_lines_by_id[row.line_id] for row in quarantine)
    assert {row.problem for row in quarantine} == {"no_host", "no_time", "no_status"}
    assert date(1995, 8, 15) in {row.day for row in requests}


def test_retried_tasks_are_not_double_counted(spark, tmp_path):
    @udf("bigint", useArrow=False)
    def fail_late_in_first_attempt(line_id):
        if line_id == 4_900 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise InterruptedError
        return line_id

    lines = spark.range(10_000, numPartitions=2).select(
        fail_late_in_first_attempt("id").alias("line_id"),
        lit(make_log_line()).alias("raw_line"),
    )
    counters = log_store.load(lines, str(tmp_path / "log")).first()

    assert (tmp_path / "failed").exists()
    assert tuple(counters) == (10_000, 10_000, 0, 0, 1_000_000)
    assert log_store.read_requests(spark, str(tmp_path / "log")).count() == 10_000
