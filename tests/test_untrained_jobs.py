"""Test each model job's output shape with no training data: empty tables or an all-test split."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfit.plans import advertising, bikes, cards, flowers, mail, points, posts
from tallyfit.sources.tables import read_table

# Expected output row count for each job when its input tables are empty.
ROWS = {
    advertising.ad_sales_regression: 0,
    advertising.ad_ridge_comparison: 4,
    advertising.ad_linear_weights: 4,
    advertising.ad_ridge_cross_validation: 4,
    advertising.glm_gaussian_links: 3,
    advertising.glm_gamma_links: 3,
    bikes.bike_lasso_path: 78,
    bikes.bike_demand_factors: 5,
    bikes.bike_errors_by_hour: 0,
    bikes.glm_poisson_links: 3,
    bikes.bike_poisson_regression: 13,
    bikes.bike_poisson_one_hot: 2,
    bikes.bike_solver_comparison: 4,
    bikes.bike_scaling_comparison: 8,
    bikes.bike_prepared_comparison: 8,
    cards.card_default_classifier: 0,
    cards.card_default_factors: 6,
    cards.glm_binomial_links: 3,
    cards.glm_tweedie_payments: 0,
    flowers.flower_species_classifier: 0,
    flowers.flower_species_weights: 0,
    flowers.flower_species_metrics: 0,
    mail.mail_spam_classifier: 2,
    mail.mail_penalty_comparison: 15,
    mail.mail_weights: 116,
    mail.mail_unscaled_penalty: 2,
    mail.mail_label_metrics: 4,
    mail.mail_roc_curve: 0,
    mail.mail_feature_correlations: 1653,
    mail.mail_model_selection: 45,
    mail.mail_saved_model_scoring: 0,
    points.points_sparse_classifier: 0,
    posts.post_classifier: 0,
    posts.post_holdout_accuracy: 4,
    posts.post_top_tokens: 0,
    posts.post_influential_tokens: 0,
    posts.post_sparse_selection: 0,
}
PER_TEST_ROW_JOBS = {
    advertising.ad_sales_regression,
    bikes.bike_errors_by_hour,
    cards.card_default_classifier,
    cards.glm_tweedie_payments,
    flowers.flower_species_metrics,
}
CSV_TABLES = {advertising: "ad_markets", bikes: "bike_hours", cards: "card_accounts"}
TRAIN_TEST_SPLIT_JOBS = [
    job for job in ROWS if "train_share" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def emptied(samples_root, tmp_path_factory) -> str:
    """Return a directory of empty sample tables. Only mail_names (column names) keeps its rows."""
    data_dir = tmp_path_factory.mktemp("emptied")
    for path in Path(samples_root, "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "mail_names" else table[:0], data_dir / path.name
        )
    return str(data_dir)


def run(spark, job, input_dir: str, tmp_dir, **options) -> list:
    parameters = inspect.signature(job).parameters
    if "output" in parameters:
        options["output"] = str(tmp_dir / "output")
    if "csv_path" in parameters:
        df = read_table(spark, input_dir, CSV_TABLES[inspect.getmodule(job)])
        df.write.csv(input_dir := str(tmp_dir / "csv"), header=True)
    return job(spark, input_dir, **options).collect()


@pytest.mark.parametrize("job", ROWS, ids=lambda job: job.__name__)
def test_job_handles_empty_tables(spark, emptied, tmp_path, job):
    assert len(run(spark, job, emptied, tmp_path)) == ROWS[job]


@pytest.mark.parametrize("job", TRAIN_TEST_SPLIT_JOBS, ids=lambda job: job.__name__)
def test_job_handles_empty_training_split(spark, sample_dir, tmp_path, job):
    rows = run(spark, job, sample_dir, tmp_path, train_share=0.0, seed=7)
    assert rows if job in PER_TEST_ROW_JOBS else len(rows) == ROWS[job]
