"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, md5, when

from tallyfit.models.features import fit_features
from tallyfit.operators.lookup import join_lookup
from tallyfit.operators.validation import find_invalid_rows
from tallyfit.plans import bikes, cards, logs, points, posts
from tallyfit.sources.csv import parse_labeled_lines
from tallyfit.sources.tables import read_table
from tests.support.compare import get_final_plan, settings

ROW_WISE_JOBS = [
    logs.log_parse_table,
    logs.log_request_times,
    logs.log_search_lines,
    bikes.bike_typed_table,
    bikes.bike_feature_vectors,
    bikes.bike_one_hot,
    bikes.bike_standardized,
    cards.card_category_index,
    cards.card_random_split,
    points.points_to_dense,
    points.points_to_sparse,
    posts.post_hashed_counts,
]
AGGREGATION_JOBS = [
    logs.log_traffic_by_field,
    logs.log_country_by_host,
    logs.log_top_hosts,
    logs.log_daily_unique_hosts,
    logs.log_mean_requests,
    logs.log_visits,
    logs.log_status_codes,
    logs.log_status_classes,
    logs.log_top_missing_paths,
    logs.log_hourly_profile,
    logs.log_hourly_poisson,
    logs.log_outages,
    logs.log_visitor_retention,
    logs.approx_unique_hosts,
    logs.approx_reply_size_quantiles,
    points.points_matrix_shape,
    points.matrix_column_profile,
]


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Exchange|Python|Pandas", get_final_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("job", AGGREGATION_JOBS, ids=lambda job: job.__name__)
def test_reports_scan_and_parse_once_and_aggregate_before_shuffling(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("gettimestamp") <= 1
    assert "Aggregate" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_search_filters_are_pushed_down(spark, sample_dir):
    assert "StringContains(raw_line,15/Aug)" in get_final_plan(
        logs.log_search_lines(spark, sample_dir)
    )


def test_unused_columns_and_fields_are_pruned(spark, sample_dir):
    plan = get_final_plan(logs.log_top_hosts(spark, sample_dir))
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "regexp" not in plan


def test_wide_table_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys
):
    columns = [f"cell_{n}" for n in range(58)]
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        mail_df = parse_labeled_lines(
            read_table(spark, sample_dir, "mail_rows"), columns, "mail_id"
        )
        fit_features(mail_df, columns[:-1]).transform(mail_df).select(
            "features"
        ).explain("codegen")
        bikes.bike_typed_table(spark, sample_dir).explain("codegen")
        find_invalid_rows(
            read_table(spark, sample_dir, "bike_hours"), bikes.VALIDATION_RULES
        ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) >= 3 and max(map(int, method_sizes)) <= 8000


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, md5(col("id").cast("string"))
    )
    lookup_df = spark.range(60_000).select(col("id").alias("key"), "id")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        plan = get_final_plan(
            join_lookup(skewed_df, lookup_df, ["key"], max_broadcast_bytes=1000)
        )
    assert "skew=true" in plan and "Broadcast" not in plan
