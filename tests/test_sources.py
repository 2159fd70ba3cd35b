"""Tests for file readers, table overwrites, upserts and the shared working directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, rand, spark_partition_id

from tallyfit.sources import folders, versions, workspace
from tallyfit.sources.csv import column_names, read_csv
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.manifest import Manifest
from tallyfit.sources.tables import (
    from_rows,
    read_stored_table,
    write_report,
    write_table,
)
from tallyfit.sources.text import read_lines, read_numbered_lines
from tests.support.awkward_tables import LOG_LINES
from tests.support.compare import assert_rows_equal, collect_rows, settings
from tests.support.files import read_report, write_lines


def with_injected_failure(df):
    """Return the DataFrame with a filter that raises an error at execution time."""
    return df.repartition(1).filter(assert_true(rand() < 0).isNull())


@pytest.mark.parametrize("name", ["access.log", "access.log.gz"])
def test_lines_round_trip_through_file(spark, tmp_path, name):
    lines_df = read_lines(spark, write_lines(tmp_path / name, LOG_LINES), partitions=3)
    assert lines_df.rdd.getNumPartitions() == 3
    assert_rows_equal(lines_df, [(line,) for line in LOG_LINES])


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 5) for n in range(1, 601)]
    files = {"a.txt": lines[:50], "b.txt.gz": lines[50:200], "c.txt": lines[200:]}
    for name, file_lines in files.items():
        write_lines(tmp_path / name, file_lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert_rows_equal(
            read_numbered_lines(spark, str(tmp_path), "n"), list(enumerate(lines, 1))
        )


def test_csv_preserves_null_empty_and_padded_values(spark, tmp_path):
    path = write_lines(
        tmp_path / "t.csv", [",v", "1,", '2,""', "3, x ", '4,"a,""b""\nc"']
    )
    df = read_csv(spark, path, multiline=True)
    assert df.columns == ["_c0", "v"]
    assert sorted(collect_rows(df)) == [
        ("1", None),
        ("2", ""),
        ("3", " x "),
        ("4", 'a,"b"\nc'),
    ]


def test_single_multiline_csv_is_repartitioned(spark, tmp_path):
    path = write_lines(
        tmp_path / "t.csv", ["n,v", *(f'{n},"a\nb"' for n in range(200))]
    )
    rows = collect_rows(
        read_csv(spark, path, multiline=True).select("v", spark_partition_id())
    )
    assert [value for value, _ in rows] == ["a\nb"] * 200
    assert (
        len({partition_id for _, partition_id in rows})
        == spark.sparkContext.defaultParallelism
    )


def test_csv_schema_can_be_inferred_or_explicit(spark, tmp_path):
    path = write_lines(tmp_path / "t.csv", ["1,2.5", "2,"])
    inferred_df = read_csv(spark, path, header=False, infer=True)
    explicit_df = read_csv(spark, path, header=False, schema="a bigint, b float")
    assert inferred_df.dtypes == [("_c0", "int"), ("_c1", "double")]
    assert (
        collect_rows(inferred_df) == collect_rows(explicit_df) == [(1, 2.5), (2, None)]
    )


def create_sidecar_df(spark, *lines: str):
    return from_rows(
        spark, list(enumerate(lines))[::-1], "line_no bigint, raw_line string"
    )


def test_column_names_sanitizes_punctuation_and_renames_label(spark):
    sidecar_df = create_sidecar_df(
        spark, "f_;: a.", "f_(: a: b.", "f_$: a.", "junk: b."
    )
    assert column_names(sidecar_df, 4, "labels") == [
        "f_semicolon",
        "f_leftp",
        "f_$",
        "labels",
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["a: x", "y: x"], "has 2"),
        (["a: x", "b: x", "c: x", "y: x"], "has more"),
        (["a: x", "no colon", "y: x"], "lack a name"),
        (["a;: x", "asemicolon: x", "y: x"], "collide"),
        (["a: x", "A: x", "y: x"], "collide"),
        (["a: x", "labels: x", "y: x"], "collide"),
        (["a: x", "id: x", "y: x"], "collide"),
    ],
)
def test_column_names_rejects_invalid_sidecar_file(spark, lines, complaint):
    with pytest.raises(ValueError, match=complaint):
        column_names(create_sidecar_df(spark, *lines), 3, "labels", reserved=["id"])


def test_table_is_overwritten_only_by_successful_write(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        write_table(with_injected_failure(spark.range(9)), path)
    assert spark.read.parquet(path).count() == 3

    assert_rows_equal(write_table(spark.range(5, 6), path), [(5,)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3


@pytest.mark.parametrize(("renames", "visible"), [(0, 3), (1, 5), (2, 5)])
def test_overwrite_interrupted_at_any_step_leaves_complete_table(
    spark, tmp_path, monkeypatch, renames, visible
):
    def move_or_interrupt(*args):
        if not next(allowed_moves, False):
            raise InterruptedError
        original_move(*args)

    path = str(tmp_path / "table")
    original_move = folders.move
    allowed_moves = iter([True] * renames)
    write_table(spark.range(3), path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", move_or_interrupt)
        write_table(spark.range(5), path)
    assert read_stored_table(spark, path).count() == visible

    write_table(spark.range(7), path)
    assert (
        read_stored_table(spark, path).count() == spark.read.parquet(path).count() == 7
    )


def test_object_store_overwrite_only_swaps_version_pointer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "OBJECT_STORES", {"file"})
    for row_count in (3, 5):
        assert (
            write_table(spark.range(row_count), str(tmp_path / "table")).count()
            == row_count
        )
    assert read_stored_table(spark, str(tmp_path / "table")).count() == 5
    assert [folder.name for folder in tmp_path.iterdir()] == ["_versions"]


def test_manifest_rejects_conflicting_concurrent_publish(spark, tmp_path):
    first, second = (Manifest(spark, str(tmp_path)) for _ in range(2))
    assert first.read() is second.read() is None
    first.publish({"by": "first"})
    with pytest.raises(OSError, match="could not move"):
        second.publish({"by": "second"})
    assert second.read() == {"by": "first"}


def test_report_is_single_file_and_preserves_nulls(spark, tmp_path):
    report_df = from_rows(
        spark, [("a", 0.1), ("", None)], "name string, value double", partitions=2
    )
    assert_rows_equal(
        write_report(report_df, str(tmp_path / "report")), [("a", 0.1), ("", None)]
    )
    assert {"name": "", "value": None} in read_report(tmp_path / "report")


@pytest.fixture
def counts(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path / "t"), "day int, n bigint", ["day"], max_chain=3
    )


def test_upserts_keep_latest_row_across_compactions(spark, counts):
    assert_rows_equal(counts.read(), [])
    expected = {}
    for version in range(5):
        changes = {version: version, 99: None if version == 4 else -version}
        assert counts.upsert(from_rows(spark, changes.items(), counts.schema), version)
        expected |= changes
        assert_rows_equal(counts.read(), list(expected.items()))
    (layers,) = Manifest(spark, counts.path).read()["parts"].values()
    assert [version_count for _, version_count in layers] == [4, 1]


def test_commit_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "day int, n bigint", ["day"], "day", max_chain=2
    )
    table.add(from_rows(spark, [(1, 10), (2, 20), (None, 30)], table.schema), 0)
    (unaffected_file,) = tmp_path.glob("*/part=p1/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Deliberately corrupt the file so that any read of this partition fails.
    unaffected_file.write_bytes(b"not a Parquet file")
    for version in (1, 2, 3):
        table.add(from_rows(spark, [(2, 1)], table.schema), version)
    unaffected_file.write_bytes(original_bytes)
    assert list(tmp_path.glob("*/part=p1/*.parquet")) == [unaffected_file]
    assert_rows_equal(table.read(), [(1, 10), (2, 23), (None, 30)])


def test_commit_cost_does_not_grow_with_version_history(
    spark, counts, tmp_path, monkeypatch
):
    def count_exists_calls_for_upsert(version: int) -> int:
        calls, original_exists = [], folders.exists
        with monkeypatch.context() as patch:
            patch.setattr(
                folders,
                "exists",
                lambda *args: calls.append(args) or original_exists(*args),
            )
            assert counts.upsert(
                from_rows(spark, [(1, version)], counts.schema), version
            )
        return len(calls)

    count_exists_calls_for_upsert(0)
    baseline_calls = count_exists_calls_for_upsert(1)
    manifest_dir = tmp_path / "t" / "_manifest"
    for number in range(3, 10_080):
        (manifest_dir / f"{number:012d}.json").write_text(
            (manifest_dir / f"{2:012d}.json").read_text()
        )
    assert count_exists_calls_for_upsert(10_080) < 30
    assert count_exists_calls_for_upsert(10_081) == baseline_calls


def test_failed_and_replayed_commits_leave_table_unchanged(spark, counts):
    increments_df = from_rows(spark, [(1, 5), (2, 7)], counts.schema)
    counts.add(from_rows(spark, [(0, 1), (1, 1)], counts.schema), 0)
    with pytest.raises(PySparkException):
        counts.upsert(with_injected_failure(increments_df), 1)
    assert counts.latest_version() == 0

    assert counts.add(increments_df, 1)
    assert not counts.add(increments_df, 1)
    assert_rows_equal(counts.read(), [(0, 1), (1, 6), (2, 7)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
