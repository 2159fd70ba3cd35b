"""Test the credit card default and payment models against single-machine reference fits."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.plans import cards
from tests.support import brute_force as bf
from tests.support.compare import collect_by_key
from tests.support.files import read_report, write_modified_table, write_csv

AMOUNTS = ("credit_limit", "age", "months_late", "bill_amount", "paid_amount")
CATEGORIES = ("education", "marital_status", "card_product")


@pytest.fixture(scope="module")
def records(sample_dir) -> list[dict]:
    return bf.table(sample_dir, "card_accounts")


@pytest.fixture(scope="module")
def accounts(records) -> bf.Sample:
    sample = bf.Sample.of(records, "account_id", AMOUNTS, "defaulted")
    return sample[np.isin(sample.y, (0, 1))]


def encode_features(
    train: bf.Sample, records: list[dict]
) -> tuple[list[str], np.ndarray]:
    """Return feature names and values, one-hot encoding categoricals with the last level dropped."""
    records_by_id = {record["account_id"]: record for record in records}
    names, blocks = list(AMOUNTS), [train.x]
    for name in CATEGORIES:
        values = [records_by_id[key][name] for key in train.keys]
        levels = sorted(set(values), key=lambda value: (value is None, value))[:-1]
        names += [f"{name}={level}" for level in levels]
        blocks.append(bf.one_hot_encode(values, levels))
    return names, np.column_stack(blocks)


def test_default_classifier_log_loss_is_near_optimal(
    spark, records, accounts, tmp_path
):
    records = [
        record | {name: record[name] or None for name in CATEGORIES}
        for record in records
    ]
    csv_path = write_csv(tmp_path / "accounts.csv", records)
    train, test = accounts.split(0.7)
    _, x = encode_features(train, records)
    min_loss = bf.log_loss(bf.fit_logistic(x, train.y, reg=1e-6), x, train.y)

    rows = collect_by_key(
        cards.card_default_classifier(spark, csv_path, str(tmp_path)), "account_id"
    )

    expected_splits = dict.fromkeys(train.keys, "train") | dict.fromkeys(
        test.keys, "test"
    )
    assert {key: row.side for key, row in rows.items()} == expected_splits
    assert all(row.prediction == (row.probability > 0.5) for row in rows.values())
    probs = np.array([rows[key].probability for key in train.keys])
    assert -np.log(np.where(train.y, probs, 1 - probs)).mean() == approx(
        min_loss, abs=1e-3
    )
    accuracy_by_split = {
        line["side"]: line["accuracy"] for line in read_report(tmp_path / "accuracy")
    }
    predicted = [rows[key].prediction for key in test.keys]
    assert accuracy_by_split["test"] == approx(np.mean(predicted == test.y))


def test_default_factors_label_weights_by_category(
    spark, sample_dir, records, accounts
):
    train, _ = accounts.split(0.7)
    names, x = encode_features(train, records)
    expected = dict(zip([*names, "intercept"], bf.fit_logistic(x, train.y, reg=0.01)))
    rows = cards.card_default_factors(spark, sample_dir).collect()
    assert {row.term: row.weight for row in rows} == approx(expected, abs=1e-3)


def test_binomial_links_match_maximum_likelihood_fits(spark, sample_dir, accounts):
    train, test = accounts.split(0.7)
    rows = collect_by_key(cards.glm_binomial_links(spark, sample_dir), "link")
    assert set(rows) == {"logit", "probit", "cloglog"}
    for link, row in rows.items():
        weights = bf.fit_glm(train.x, train.y, lambda mu: mu * (1 - mu), link)
        mu, test_mu = (
            bf.INVERSE_LINKS[link](bf.linear_predictor(weights, s.x))
            for s in (train, test)
        )
        deviance = -2 * np.log(np.where(train.y, mu, 1 - mu)).sum()
        assert (row.train_deviance, row.test_rmse) == approx(
            (deviance, bf.rmse(test.y, test_mu))
        )


def test_cloglog_fit_handles_months_late_outlier(spark, samples_root, tmp_path):
    data_dir = write_modified_table(
        samples_root / "sf0.01", tmp_path, "card_accounts", 1, months_late=20
    )
    rows = collect_by_key(cards.glm_binomial_links(spark, data_dir), "link")
    assert rows["cloglog"].train_deviance == approx(2742.07, abs=0.01)
    assert rows["logit"].iterations < 25 < rows["cloglog"].iterations <= 50


def test_scores_every_account_with_high_cardinality_feature(spark, records, tmp_path):
    valid_fields = dict.fromkeys(AMOUNTS, 1) | {
        "education": "school",
        "marital_status": "single",
    }
    accounts = [
        records[0]
        | valid_fields
        | {"account_id": n, "card_product": f"p{n}", "defaulted": n % 2}
        for n in range(75_000)
    ]
    csv_path = write_csv(tmp_path / "accounts.csv", accounts)
    scores = cards.card_default_classifier(spark, csv_path, str(tmp_path))
    assert scores.filter("probability BETWEEN 0 AND 1").count() == 75_000
    assert scores.filter("side = 'train' AND prediction = defaulted").count() > 50_000


def test_tweedie_model_keeps_zero_payments(spark, sample_dir, records):
    payments = bf.Sample.of(records, "account_id", AMOUNTS[:3], "paid_amount")
    train, test = payments[payments.y >= 0].split(0.7)
    assert (train.y == 0).any()
    weights = bf.fit_glm(train.x, train.y, lambda mu: mu**1.5, "log")
    expected = dict(zip(test.keys, np.exp(bf.linear_predictor(weights, test.x))))
    rows = cards.glm_tweedie_payments(spark, sample_dir).collect()
    assert {row.account_id: row.prediction for row in rows} == approx(expected)
