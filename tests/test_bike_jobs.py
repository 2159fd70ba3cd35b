"""Test the bike demand models against single-machine reference fits, and invalid record quarantine."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.plans import bikes
from tests.support import brute_force as bf
from tests.support.awkward_tables import BIKE_COLUMNS
from tests.support.compare import collect_by_key
from tests.support.files import write_modified_table, write_csv

FEATURES = BIKE_COLUMNS[1:13]


def load_demand(sample_dir: str, features: list[str]) -> bf.Sample:
    hours = bf.Sample.of(bf.table(sample_dir, "bike_hours"), "instant", features, "cnt")
    return hours[hours.y >= 0]


@pytest.fixture(scope="module")
def hours(sample_dir) -> bf.Sample:
    return load_demand(sample_dir, FEATURES)


@pytest.fixture
def export(sample_dir, tmp_path) -> str:
    return write_csv(tmp_path / "hours.csv", bf.table(sample_dir, "bike_hours"))


def fit_poisson_weights(train: bf.Sample) -> np.ndarray:
    return bf.fit_glm(train.x, train.y, lambda mu: mu, "log", reg=0.01)


def poisson_rmse(hours: bf.Sample) -> float:
    train, test = hours.split(0.7)
    return bf.rmse(
        test.y, np.exp(bf.linear_predictor(fit_poisson_weights(train), test.x))
    )


def linear_rmses(hours: bf.Sample, l1_ratio: float) -> list[float]:
    train, test = hours.split(0.7)
    weights = bf.fit_linear(train.x, train.y, 0.01, l1_ratio)
    return [
        bf.rmse(split.y, bf.linear_predictor(weights, split.x))
        for split in (train, test)
    ]


def test_poisson_regression(spark, hours, export):
    expected = dict(
        zip([*FEATURES, "intercept"], fit_poisson_weights(hours.split(0.7)[0]))
    )
    rows = bikes.bike_poisson_regression(spark, export).collect()
    assert {row.term: row.weight for row in rows} == approx(expected, abs=1e-6)
    assert list({row.test_rmse for row in rows}) == [approx(poisson_rmse(hours))]


def test_one_hot_encoding_drops_largest_training_value_per_column(spark, hours, export):
    train, test = hours.split(0.7)
    blocks = [
        bf.one_hot_encode(hours.x[:, n], np.unique(train.x[:, n])[:-1])
        for n in range(8)
    ]
    encoded = bf.Sample(hours.keys, np.column_stack([*blocks, hours.x[:, 8:]]), hours.y)
    assert [
        tuple(row) for row in bikes.bike_poisson_one_hot(spark, export).collect()
    ] == [
        ("numeric", len(test.y), approx(poisson_rmse(hours))),
        ("one_hot", len(test.y), approx(poisson_rmse(encoded))),
    ]


def test_every_solver_matches_reference_rmse(spark, hours, export):
    l1_ratios = {
        "l1_owlqn": 1.0,
        "elastic_net_owlqn": 0.5,
        "l2_lbfgs": 0.0,
        "l2_irls": 0.0,
    }
    rows = bikes.bike_solver_comparison(spark, export).collect()
    assert {row.setting: [row.train_rmse, row.test_rmse] for row in rows} == {
        setting: approx(linear_rmses(hours, l1_ratio))
        for setting, l1_ratio in l1_ratios.items()
    }


def test_scaling_changes_only_the_poisson_model(spark, hours, export):
    numeric_x = hours.split(0.7)[0].x[:, 8:]
    scaled = (hours.x[:, 8:] - numeric_x.mean(axis=0)) / numeric_x.std(axis=0, ddof=1)
    standardized = bf.Sample(
        hours.keys, np.column_stack([hours.x[:, :8], scaled]), hours.y
    )
    expected = {
        ("poisson", False): poisson_rmse(hours),
        ("poisson", True): poisson_rmse(standardized),
    }
    for model, l1_ratio in {"l1": 1.0, "elastic_net": 0.5, "l2": 0.0}.items():
        expected[model, False] = expected[model, True] = linear_rmses(hours, l1_ratio)[
            1
        ]

    rows = collect_by_key(
        bikes.bike_scaling_comparison(spark, export), "model", "standardized"
    )
    assert {key: row.test_rmse for key, row in rows.items()} == approx(expected)


def test_prepared_features_with_custom_split(spark, hours, export):
    train, _ = hours.split(0.8, seed=5)
    blocks = [
        bf.one_hot_encode(hours.x[:, n], np.unique(train.x[:, n])[:-1])
        for n in range(8)
    ]
    scaled = (hours.x - train.x.mean(axis=0))[:, 8:] / train.x[:, 8:].std(
        axis=0, ddof=1
    )
    report = bikes.bike_prepared_comparison(
        spark, export, train_share=0.8, seed=5, max_iter=30
    )
    rows = collect_by_key(report, "model", "standardized")

    assert len(rows) == 8
    for standardized, numeric_x in ((False, hours.x[:, 8:]), (True, scaled)):
        splits = bf.Sample(
            hours.keys, np.column_stack([*blocks, numeric_x]), hours.y
        ).split(0.8, 5)
        fits = {"poisson": (fit_poisson_weights(splits[0]), np.exp)}
        for model, l1_ratio in {"l1": 1.0, "elastic_net": 0.5, "l2": 0.0}.items():
            fits[model] = (
                bf.fit_linear(splits[0].x, splits[0].y, 0.01, l1_ratio),
                np.asarray,
            )
        for model, (weights, inverse_link) in fits.items():
            rmses = [
                bf.rmse(split.y, inverse_link(bf.linear_predictor(weights, split.x)))
                for split in splits
            ]
            assert rows[model, standardized][2:] == approx(
                (len(splits[1].y), *rmses), rel=1e-4
            )


def test_poisson_models_handle_count_outlier(spark, samples_root, tmp_path):
    data_dir = write_modified_table(
        samples_root / "sf0.01", tmp_path, "bike_hours", 6, cnt="99999999"
    )
    csv_path = write_csv(tmp_path / "hours.csv", bf.table(data_dir, "bike_hours"))
    train, test = load_demand(data_dir, FEATURES).split(0.7)

    def poisson_loss(z):
        return np.exp(z) - train.y * z, np.exp(z) - train.y, np.exp(z)

    weights = bf.minimize(
        train.x, poisson_loss, np.log(train.y.mean()), ridge=0.01 * train.y.sum()
    )
    expected_rmse = bf.rmse(test.y, np.exp(bf.linear_predictor(weights, test.x)))
    assert expected_rmse == approx(259_760.4, abs=0.1)

    rows = bikes.bike_poisson_regression(spark, csv_path).collect()
    assert [row.weight for row in rows] == approx(weights, abs=1e-4)
    encodings = collect_by_key(bikes.bike_poisson_one_hot(spark, csv_path), "coding")
    assert [rows[0].test_rmse, encodings["numeric"].test_rmse] == approx(
        [expected_rmse] * 2, rel=1e-4
    )
    assert np.isfinite(encodings["one_hot"].test_rmse)


def test_malformed_keys_are_quarantined(spark, sample_dir, hours, tmp_path):
    records = bf.table(sample_dir, "bike_hours")
    malformed = [records[0] | {"instant": key} for key in ("12x", "1.5", "a\nb")]
    csv_path = write_csv(tmp_path / "hours.csv", records + malformed)
    quarantine_path = str(tmp_path / "aside")
    report = bikes.bike_poisson_regression(
        spark, csv_path, multiline=True, quarantine=quarantine_path
    )
    assert report.first().test_rmse == approx(poisson_rmse(hours))
    assert {row.instant for row in spark.read.parquet(quarantine_path).collect()} == {
        "12x",
        "1.5",
        "a\nb",
    }


def test_lasso_path_matches_reference_fits(spark, sample_dir, hours):
    rows = collect_by_key(
        bikes.bike_lasso_path(spark, sample_dir), "mix", "reg", "term"
    )
    assert len(rows) == 6 * 13
    for l1_ratio in (1.0, 0.5):
        for reg in (0.01, 1.0, 10.0):
            weights = np.array(
                [rows[l1_ratio, reg, term].weight for term in [*FEATURES, "intercept"]]
            )
            assert weights == approx(
                bf.fit_linear(hours.x, hours.y, reg, l1_ratio), rel=1e-5, abs=1e-6
            )
            objective = bf.linear_objective(weights, hours.x, hours.y, reg, l1_ratio)
            assert rows[l1_ratio, reg, "hr"].objective == approx(objective, rel=1e-9)
    assert any(rows[1.0, 10.0, term].weight == 0 for term in FEATURES)


def test_demand_factors_label_weights_by_category(spark, sample_dir, hours):
    levels = [np.unique(hours.x[:, n])[:-1] for n in range(8)]
    blocks = [
        bf.one_hot_encode(hours.x[:, n], col_levels)
        for n, col_levels in enumerate(levels)
    ]
    weights = bf.fit_linear(np.column_stack([*blocks, hours.x[:, 8:]]), hours.y, 0.01)
    names = [
        f"{name}={level}"
        for name, col_levels in zip(FEATURES, levels)
        for level in col_levels
    ]
    expected = dict(zip([*names, *FEATURES[8:], "intercept"], weights))
    rows = bikes.bike_demand_factors(spark, sample_dir).collect()
    assert {row.term: row.weight for row in rows} == approx(expected, abs=1e-4)


def test_errors_by_hour(spark, sample_dir, hours):
    train, test = hours.split(0.7)
    weights = fit_poisson_weights(train)
    rows = collect_by_key(bikes.bike_errors_by_hour(spark, sample_dir), "hr")
    assert set(rows) == set(test.x[:, 3])
    for hour, row in rows.items():
        subset = test[test.x[:, 3] == hour]
        mu = np.exp(bf.linear_predictor(weights, subset.x))
        assert row[1:] == approx(
            (len(mu), subset.y.mean(), mu.mean(), bf.rmse(subset.y, mu))
        )


def test_poisson_links_match_maximum_likelihood_fits(spark, sample_dir):
    train, test = load_demand(sample_dir, ["temp", "hum", "windspeed"]).split(0.7)
    rows = collect_by_key(bikes.glm_poisson_links(spark, sample_dir), "link")
    assert set(rows) == {"log", "identity", "sqrt"}
    for link, row in rows.items():
        weights = bf.fit_glm(train.x, train.y, lambda mu: mu, link)
        mu, test_mu = (
            bf.INVERSE_LINKS[link](bf.linear_predictor(weights, s.x))
            for s in (train, test)
        )
        deviance = (
            2
            * (
                train.y * np.log(np.where(train.y, train.y, 1) / mu) - train.y + mu
            ).sum()
        )
        assert (row.train_deviance, row.test_rmse) == approx(
            (deviance, bf.rmse(test.y, test_mu))
        )


def test_quarantine_preserves_raw_values_and_lists_invalid_columns(
    spark, awkward_dir, tmp_path
):
    bikes.bike_validation_report(spark, awkward_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    errors_by_hour = {
        row.hr: [tuple(error) for error in row.problems] for row in quarantine
    }
    assert errors_by_hour[None] == [("hr", "null")]
    assert errors_by_hour["NA"] == [("hr", "not_number")]
    assert errors_by_hour["25"] == errors_by_hour[".5"] == [("hr", "out_of_range")]
    assert "07" not in errors_by_hour
    assert all(errors_by_hour.values())
