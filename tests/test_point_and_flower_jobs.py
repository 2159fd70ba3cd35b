"""Tests comparing the point and flower species classifiers with single-machine reference fits."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.models.evaluation import class_metrics
from tallyfit.plans import flowers, points, points_sql
from tallyfit.sources.tables import from_rows
from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_by_key, query_duckdb
from tests.support.files import read_report

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def test_dense_and_sparse_point_scores_match_reference(spark, sample_dir):
    vectors = [
        row
        for row in query_duckdb(sample_dir, points_sql.DENSE_VECTORS)[1]
        if len(row[2]) == 32
    ]
    keys, labels, features = zip(*vectors)
    x = np.array(features)
    y = np.array(labels, dtype=float)
    is_labeled = np.isin(y, (0, 1))
    expected = bf.sigmoid(
        bf.linear_predictor(bf.fit_logistic(x[is_labeled], y[is_labeled], 0.01, 0.5), x)
    )

    rows = points.points_sparse_classifier(spark, sample_dir).collect()

    probabilities = {row.point_id: row.probability for row in rows}
    assert probabilities == approx(dict(zip(keys, expected)), abs=1e-4)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


@pytest.fixture(scope="module")
def measured(sample_dir) -> bf.Sample:
    records = bf.table(sample_dir, "flower_samples")
    sample = bf.Sample.of(records, "sample_id", MEASUREMENT_COLUMNS, "sample_id")
    species_by_id = {record["sample_id"]: record["species"] for record in records}
    return bf.Sample(
        sample.keys, sample.x, np.array([species_by_id[key] for key in sample.keys])
    )


def split_labeled_samples(samples: bf.Sample) -> tuple[bf.Sample, bf.Sample]:
    return samples[[name is not None for name in samples.y]].split(0.7)


def test_species_weights_match_reference(spark, sample_dir, measured):
    train, _ = split_labeled_samples(measured)
    classes = sorted(set(train.y))
    rows = collect_by_key(
        flowers.flower_species_weights(spark, sample_dir), "term", "species"
    )
    weights = [
        [rows[term, name].weight for name in classes]
        for term in [*MEASUREMENT_COLUMNS, "intercept"]
    ]
    expected = bf.fit_logistic(train.x, bf.one_hot_encode(train.y, classes), 0.01)
    assert np.array(weights) == approx(expected, abs=1e-3)


def test_classifier_returns_probability_per_sample_and_species(
    spark, sample_dir, measured, tmp_path
):
    train, test = split_labeled_samples(measured)
    classes = sorted(set(train.y))
    weights = bf.fit_logistic(train.x, bf.one_hot_encode(train.y, classes), 0.01)
    expected = bf.softmax(bf.linear_predictor(weights, measured.x))

    scored_df = flowers.flower_species_classifier(spark, sample_dir, str(tmp_path))
    rows = collect_by_key(scored_df, "sample_id", "candidate")

    assert len(rows) == expected.size
    probabilities = np.array(
        [[rows[key, name].probability for name in classes] for key in measured.keys]
    )
    is_predicted = np.array(
        [[rows[key, name].is_predicted for name in classes] for key in measured.keys]
    )
    assert probabilities == approx(expected, abs=1e-4)
    assert np.array_equal(probabilities[is_predicted], probabilities.max(axis=1))
    accuracy = np.mean(
        [rows[key, name].is_predicted for key, name in zip(test.keys, test.y)]
    )
    expected_report = [{"test_rows": len(test.y), "test_accuracy": approx(accuracy)}]
    assert read_report(tmp_path / "accuracy") == expected_report


def test_species_metrics_with_custom_split(spark, sample_dir, measured):
    splits = measured[[name is not None for name in measured.y]].split(0.5, seed=3)
    classes = sorted(set(splits[0].y))
    weights = bf.fit_logistic(
        splits[0].x, bf.one_hot_encode(splits[0].y, classes), 0.01
    )
    report_df = flowers.flower_species_metrics(
        spark, sample_dir, train_share=0.5, seed=3
    )
    rows = collect_by_key(report_df, "side", "species")
    assert len(rows) == 2 * len(classes)
    for split, sample in zip(("train", "test"), splits):
        predictions = np.array(classes)[
            bf.linear_predictor(weights, sample.x).argmax(axis=1)
        ]
        accuracy = np.mean(predictions == sample.y)
        for name in classes:
            y_true = sample.y == name
            y_pred = predictions == name
            metrics = (
                y_true[y_pred].mean(),
                y_pred[y_true].mean(),
                y_pred[~y_true].mean(),
                accuracy,
            )
            assert rows[split, name][2:] == approx(
                (y_true.sum(), y_pred.sum(), (y_true & y_pred).sum(), *metrics)
            )


def test_class_metrics_include_every_class_in_both_splits(spark):
    rows = [("train", "a", "a"), ("test", "A ", "a"), ("test", "A ", None)]
    scored_df = from_rows(spark, rows, "side string, y string, guess string")
    assert_rows_equal(
        class_metrics(scored_df, "y", "guess"),
        [
            ("train", "a", 1, 1, 1, 1.0, 1.0, 0.0, 1.0),
            ("train", "A ", 0, 0, 0, 0.0, 0.0, 0.0, 1.0),
            ("test", "a", 0, 1, 0, 0.0, 0.0, 0.5, 0.0),
            ("test", "A ", 2, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )
