"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from tallyfit.plans import (
    advertising,
    advertising_sql,
    bikes,
    bikes_sql,
    cards,
    cards_sql,
    logs,
    logs_sql,
    mail,
    mail_sql,
    points,
    points_sql,
    posts,
    posts_sql,
)
from tests.support.compare import assert_matches_sql

SQL_BY_JOB = {
    logs.log_parse_table: logs_sql.PARSED_FIELDS,
    logs.log_request_times: logs_sql.REQUEST_TIMES,
    logs.log_load_audit: logs_sql.LOAD_COUNTERS,
    logs.log_search_lines: logs_sql.MATCHING_LINES,
    logs.log_first_matches: logs_sql.FIRST_MATCHES,
    logs.log_traffic_by_field: logs_sql.TRAFFIC_BY_FIELD,
    logs.log_country_by_host: logs_sql.REQUESTS_BY_HOST_SUFFIX,
    logs.log_area_lookup: logs_sql.TRAFFIC_BY_AREA,
    logs.log_host_ranking: logs_sql.HOST_RANKING,
    logs.log_top_hosts: logs_sql.TOP_HOSTS,
    logs.log_daily_unique_hosts: logs_sql.DAILY_UNIQUE_HOSTS,
    logs.log_daily_summary: logs_sql.DAILY_SUMMARY,
    logs.log_mean_requests: logs_sql.MEAN_REQUESTS,
    logs.log_visits: logs_sql.VISITS,
    logs.log_status_codes: logs_sql.STATUS_COUNTS,
    logs.log_status_classes: logs_sql.TRAFFIC_BY_STATUS_CLASS,
    logs.log_request_kinds: logs_sql.TRAFFIC_BY_REQUEST_KIND,
    logs.log_reply_size_stats: logs_sql.REPLY_SIZE_STATS,
    logs.log_top_missing_paths: logs_sql.TOP_MISSING_PATHS,
    logs.log_hourly_profile: logs_sql.WEEKLY_PROFILE,
    logs.log_outages: logs_sql.OUTAGES,
    logs.log_page_transitions: logs_sql.PAGE_TRANSITIONS,
    logs.log_visitor_retention: logs_sql.WEEKLY_RETENTION,
    advertising.ad_derived_columns: advertising_sql.DERIVED_COLUMNS,
    advertising.ad_labeled_vectors: advertising_sql.LABELED_VECTORS,
    bikes.bike_typed_table: bikes_sql.TYPED_TABLE,
    bikes.bike_validation_report: bikes_sql.VALIDATION_COUNTS,
    bikes.bike_feature_vectors: bikes_sql.FEATURE_VECTORS,
    bikes.bike_one_hot: bikes_sql.ONE_HOT_SLOTS,
    bikes.bike_standardized: bikes_sql.STANDARDIZED_MEASURES,
    cards.card_random_split: cards_sql.ACCOUNT_SPLITS,
    cards.card_category_index: cards_sql.CATEGORY_INDICES,
    mail.mail_column_profile: mail_sql.COLUMN_PROFILE,
    mail.mail_prepare_sets: mail_sql.PREPARED_SPLITS,
    posts.post_tokens: posts_sql.TOKENS,
    points.points_to_dense: points_sql.DENSE_VECTORS,
    points.points_to_sparse: points_sql.SPARSE_VECTORS,
    points.points_matrix_shape: points_sql.MATRIX_SHAPE,
    points.matrix_column_profile: points_sql.MATRIX_PROFILE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), any_dir, SQL_BY_JOB[job])
