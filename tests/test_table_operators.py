"""Tests for splits, ranking, lookup joins, categorical encoding, scaling and vectors."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, repeat, when
from pytest import approx

from tallyfit.operators import categories, matrix
from tallyfit.operators.lookup import fits_broadcast, join_lookup
from tallyfit.operators.ranking import get_top_rows, with_position
from tallyfit.operators.rows import (
    filter_contains,
    repartition_small_scan,
    with_metrics,
)
from tallyfit.operators.running_totals import with_preceding_sums
from tallyfit.operators.scaling import standardize
from tallyfit.operators.split import split, with_fold, with_train_test_split
from tallyfit.sources.tables import from_rows, read_table
from tallyfit.sources.workspace import cached
from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_rows, settings


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_disjoint_complete_and_proportional(spark, key):
    split_ids = [
        collect_sorted_ids(df)
        for df in split(spark.range(5000), [6, 3, 1], seed=6012, key=key)
    ]
    assert sorted(sum(split_ids, [])) == list(range(5000))
    assert [len(ids) for ids in split_ids] == approx([3000, 1500, 500], abs=150)


def test_keyed_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    train_ids = collect_sorted_ids(split(df, [0.7, 0.3], key="id")[0])
    assert train_ids == collect_sorted_ids(
        split(df.repartition(7), [0.7, 0.3], key="id")[0]
    )
    assert train_ids == collect_sorted_ids(
        with_train_test_split(df, "id", 0.7).filter("side = 'train'")
    )
    assert train_ids != collect_sorted_ids(split(df, [0.7, 0.3], seed=1, key="id")[0])


def test_folds_are_assigned_by_key_hash(spark):
    expected = [(n, bf.hash_key(n) % 3) for n in range(-20, 20)]
    assert_rows_equal(with_fold(spark.range(-20, 20), "id", 3), expected)


def test_positions_are_consecutive_across_range_partitions_with_many_ties(spark):
    df = spark.range(3000).withColumn("score", when(col("id") % 3 == 0, col("id") % 50))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = with_position(df.fillna(1), desc("score"), "id").collect()
    ranked.sort(key=lambda row: (-row.score, row.id))
    assert [row.position for row in ranked] == list(range(1, 3001))


def test_top_rows_returns_all_rows_when_limit_exceeds_row_count(spark):
    assert_rows_equal(get_top_rows(spark.range(2), 5, desc("id")), [(1, 1), (2, 0)])


@pytest.mark.parametrize("max_bytes", [1_000_000, 10])
def test_lookup_keeps_unmatched_and_null_keys_with_or_without_broadcast(
    spark, max_bytes
):
    df = from_rows(spark, [("a",), ("a",), ("x",), (None,)], "key string")
    lookup_df = from_rows(spark, [("a", 1), ("b", 2), (None, 3)], "key string, n int")
    expected = [("a", 1), ("a", 1), ("x", None), (None, None)]
    assert_rows_equal(join_lookup(df, lookup_df, ["key"], max_bytes), expected)


def test_broadcast_check_accounts_for_row_count_and_row_size(spark):
    assert fits_broadcast(spark.range(10), 10_000)
    assert not fits_broadcast(spark.range(10**12), 10_000)
    assert not fits_broadcast(spark.range(1).select(repeat(lit("x"), 20_000)), 10_000)


@pytest.mark.parametrize("max_local", [100, 2], ids=["in_memory", "joined"])
def test_string_indices_are_ordered_by_frequency_then_code_point(spark, max_local):
    train_values = ["b", "b", "a", "", "B", None, None, None]
    train_df = from_rows(
        spark, [(value, None) for value in train_values], "`c.1` string, blank string"
    )
    expected_indices = {"b": 0, "": 1, "B": 2, "a": 3, "new": 4, None: 4}
    df = from_rows(spark, [(value, "x") for value in expected_indices], train_df.schema)
    indexed_df = categories.add_string_indices(
        df, train_df, ["c.1", "blank"], max_local
    ).drop("blank")
    assert_rows_equal(
        indexed_df, [(value, index, 0) for value, index in expected_indices.items()]
    )


@pytest.mark.parametrize("max_local", [100, 2], ids=["in_memory", "joined"])
def test_one_hot_orders_categories_numerically_and_skips_constant_columns(
    spark, max_local
):
    schema = "a double, fixed double, b double"
    train_df = from_rows(
        spark, [(10.0, 1.0, 0.0), (2.0, 1.0, 1.0), (-1.5, 1.0, 1.0)], schema
    )
    unseen_df = from_rows(spark, [(3.0, 2.0, None), (None, None, -0.0)], schema)
    encoded_df = categories.one_hot(
        train_df.union(unseen_df), train_df, ["a", "fixed", "b"], max_local
    )
    expected = [
        (10.0, 3, [2]),
        (2.0, 3, [1]),
        (-1.5, 3, [0]),
        (3.0, 3, []),
        (None, 3, [2]),
    ]
    assert_rows_equal(encoded_df.select("a", "width", "slots"), expected)


def test_standardize_uses_training_statistics_only(spark):
    train_df = from_rows(
        spark, [(float(n), 0.1) for n in range(21)], "x double, fixed double", 3
    )
    test_df = from_rows(spark, [(1000.0, 5.0)], train_df.schema)
    expected = [(1000.0, 5.0, 990 / np.std(range(21), ddof=1), 0.0)]
    assert_rows_equal(standardize(test_df, train_df, ["x", "fixed"]), expected)
    for train_size in (0, 1):
        assert standardize(test_df, train_df.limit(train_size), ["x"]).first().x_z == 0


def test_vector_conversions_are_lossless(spark, awkward_dir):
    points_df = read_table(spark, awkward_dir, "labeled_points")
    sparse_df = matrix.to_sparse(points_df)
    assert_rows_equal(matrix.to_sparse(sparse_df), collect_rows(sparse_df))
    assert_rows_equal(
        matrix.to_dense(sparse_df), collect_rows(matrix.to_dense(points_df))
    )


def test_dense_and_sparse_mllib_vectors_unpack_to_matrix(spark):
    vectors = [(Vectors.dense(1, 0, 3),), (Vectors.sparse(3, [0, 2], [1, 3]),)]
    matrix_df = matrix.unpack(spark.createDataFrame(vectors, ["features"]), "features")
    assert_rows_equal(matrix.to_dense(matrix_df), [([1.0, 0.0, 3.0],)] * 2)
    assert_rows_equal(matrix.compute_matrix_shape(matrix_df), [(2, 3, 0, 4, 0)])


def test_label_defaults_to_last_column(spark):
    df = from_rows(spark, [(7, 1, 2.5, 9)], "id int, a int, b double, y int")
    row = matrix.to_labeled(df, keep=["id"]).first()
    assert (row.id, list(row.features), row.label) == (7, [1.0, 2.5], 9.0)
    assert list(matrix.to_labeled(df, label="a").first().features) == [7.0, 2.5, 9.0]


def test_filter_contains_matches_literally_and_requires_all_substrings(spark):
    lines_df = from_rows(
        spark, [("a.c %",), ("abc %",), ("A.C %",), ("a.c",), (None,)], "line string"
    )
    assert_rows_equal(filter_contains(lines_df, "line", "%", "a.c"), [("a.c %",)])


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(1000, numPartitions=n) for n in (1, parallelism + 1)
    )
    assert (
        repartition_small_scan(single_partition_df).rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_small_scan(multi_partition_df) is multi_partition_df


def test_metrics_are_observed_during_action(spark):
    df, observation = with_metrics(spark.range(5), rows=count("*"), total=F.sum("id"))
    df.collect()
    assert observation.get == {"rows": 5, "total": 10}


def test_cache_is_released_after_an_error(spark):
    df = spark.range(5)
    with pytest.raises(InterruptedError), cached(df):
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert not df.storageLevel.useDisk


def test_nested_cached_block_does_not_unpersist_outer_cache(spark):
    with cached(spark.range(6)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useDisk


def test_running_totals_continue_across_range_partitions(spark):
    group_col = when(col("id") % 10 > 0, "hot").alias("source")
    df = spark.range(1000).select("id", group_col, lit(2).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_preceding_sums(
            df, {"before": "value"}, ["id"], ["source"]
        ).collect()
    expected = {n: 2 * (n - n // 10 - 1 if n % 10 else n // 10) for n in range(1000)}
    assert {row.id: row.before for row in totals} == expected
