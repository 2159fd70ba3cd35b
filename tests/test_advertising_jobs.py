"""Tests for the advertising sales models against single-machine reference implementations."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.plans import advertising
from tests.support import brute_force as bf
from tests.support.compare import collect_by_key
from tests.support.files import read_report, write_csv, write_lines

MEDIA = ("tv", "radio", "newspaper")


@pytest.fixture(scope="module")
def markets(sample_dir) -> bf.Sample:
    return bf.Sample.of(
        bf.table(sample_dir, "ad_markets"), "market_id", MEDIA, "units_sold"
    )


@pytest.fixture
def export(sample_dir, tmp_path) -> str:
    header = ["", "TV", "radio", "newspaper", "sales"]
    return write_csv(
        tmp_path / "markets.csv", bf.table(sample_dir, "ad_markets"), header
    )


def ridge_rmse(train: bf.Sample, test: bf.Sample, reg: float) -> float:
    return bf.rmse(
        test.y, bf.linear_predictor(bf.fit_linear(train.x, train.y, reg), test.x)
    )


def test_profile_counts_invalid_values_as_missing(spark, tmp_path):
    lines = [
        ",tv,radio,newspaper,units_sold",
        "1,1.5,NaN,,4",
        "2,2.5,oops,,Infinity",
        "2,5,3,,",
    ]
    path = write_lines(tmp_path / "markets.csv", lines)
    profile = {
        row[0]: row[1:] for row in advertising.ad_csv_profile(spark, path).collect()
    }
    assert profile == {
        "tv": (3, 0, 3.0, approx(np.std([1.5, 2.5, 5], ddof=1)), 1.5, 5.0),
        "radio": (1, 2, 3.0, None, 3.0, 3.0),
        "newspaper": (0, 3, None, None, None, None),
        "units_sold": (1, 2, 4.0, None, 4.0, 4.0),
    }


def test_rejects_csv_with_unexpected_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="expected the columns"):
        advertising.ad_csv_profile(
            spark, write_lines(tmp_path / "markets.csv", ["a,b", "1,2"])
        )


def test_sales_regression_predicts_every_held_out_row(spark, markets, export, tmp_path):
    train, test = markets.split(0.6)
    expected = bf.linear_predictor(bf.fit_linear(train.x, train.y), test.x)

    rows = advertising.ad_sales_regression(spark, export, str(tmp_path)).collect()

    assert sorted(row.market_id for row in rows) == sorted(test.keys)
    actual = {row.market_id: row.prediction for row in rows}
    assert actual == approx(dict(zip(test.keys, expected)))
    assert list({row.test_rmse for row in rows}) == [approx(bf.rmse(test.y, expected))]
    assert len(read_report(tmp_path / "profile")) == 4


def test_ridge_comparison(spark, markets, export):
    train, test = markets.split(0.6)
    rows = advertising.ad_ridge_comparison(spark, export).collect()
    assert [tuple(row) for row in rows] == [
        (reg, len(train.y), len(test.y), approx(ridge_rmse(train, test, reg)))
        for reg in (0, 0.1, 0.2, 0.5)
    ]


def test_linear_weights_are_ranked_by_magnitude(spark, sample_dir, markets):
    expected = dict(zip([*MEDIA, "intercept"], bf.fit_linear(markets.x, markets.y)))
    rows = collect_by_key(advertising.ad_linear_weights(spark, sample_dir), "term")
    assert {term: row.weight for term, row in rows.items()} == approx(expected)
    ranked = sorted(MEDIA, key=lambda term: -abs(expected[term]))
    assert [rows[term].position for term in [*ranked, "intercept"]] == [1, 2, 3, None]


def test_ridge_cross_validation(spark, sample_dir, markets):
    train, test = markets.split(0.6)
    fold = train.draws % 5
    cv_rmse = {
        reg: np.mean(
            [ridge_rmse(train[fold != n], train[fold == n], reg) for n in range(5)]
        )
        for reg in (0, 0.1, 0.2, 0.5)
    }
    best_reg = min(cv_rmse, key=cv_rmse.get)
    rows = advertising.ad_ridge_cross_validation(spark, sample_dir).collect()
    assert {row.reg: row.cv_rmse for row in rows} == approx(cv_rmse)
    assert [row.reg for row in rows if row.is_best] == [best_reg]
    test_rmse = {row.reg: row.test_rmse for row in rows if row.test_rmse is not None}
    assert test_rmse == approx({best_reg: ridge_rmse(train, test, best_reg)})


@pytest.mark.parametrize(
    ("job", "power", "deviance"),
    [
        (advertising.glm_gaussian_links, 0, lambda y, mu: (y - mu) ** 2),
        (
            advertising.glm_gamma_links,
            2,
            lambda y, mu: 2 * ((y - mu) / mu - np.log(y / mu)),
        ),
    ],
    ids=["gaussian", "gamma"],
)
def test_glm_converges_to_maximum_likelihood_for_each_link(
    spark, sample_dir, markets, job, power, deviance
):
    train, test = markets[markets.y > 0].split(0.6)
    rows = collect_by_key(job(spark, sample_dir), "link")
    assert set(rows) == {"identity", "log", "inverse"}
    for link, row in rows.items():
        weights = bf.fit_glm(train.x, train.y, lambda mu: mu**power, link)
        train_pred, test_pred = (
            bf.INVERSE_LINKS[link](bf.linear_predictor(weights, s.x))
            for s in (train, test)
        )
        assert row.train_deviance == approx(deviance(train.y, train_pred).sum())
        assert row.test_rmse == approx(bf.rmse(test.y, test_pred))
        assert 1 <= row.iterations <= 50


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (advertising.ad_linear_weights, 4),
        (advertising.ad_ridge_cross_validation, 4),
        (advertising.glm_gamma_links, 3),
    ],
    ids=["weights", "cross_validation", "links"],
)
def test_reports_preserve_row_count_without_valid_input_rows(
    spark, awkward_dir, job, rows
):
    assert job(spark, awkward_dir).count() == rows
