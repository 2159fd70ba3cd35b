"""Test the spam classifiers against single-machine reference fits."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.operators.moments import compute_correlations
from tallyfit.plans import mail
from tests.support import brute_force as bf
from tests.support.compare import collect_by_key, count_spark_jobs, settings
from tests.support.files import read_report, write_lines


def read_expected_feature_records(data_dir: str) -> list[dict]:
    rows = bf.table(data_dir, "mail_rows")
    lines = [(row["mail_id"], row["raw_line"].split(",")) for row in rows]
    return [
        {"id": key, **dict(enumerate(fields))}
        for key, fields in lines
        if len(fields) == 58
    ]


def read_sidecar_lines(data_dir: str) -> list[str]:
    rows = sorted(bf.table(data_dir, "mail_names"), key=lambda row: row["line_no"])
    return [row["raw_line"] for row in rows]


@pytest.fixture(scope="module")
def messages(sample_dir) -> bf.Sample:
    sample = bf.Sample.of(
        read_expected_feature_records(sample_dir), "id", range(57), 57
    )
    return sample[np.isin(sample.y, (0, 1))]


@pytest.fixture(scope="module")
def names(sample_dir) -> list[str]:
    raw_names = [line.split(":")[0] for line in read_sidecar_lines(sample_dir)[:-1]]
    return [name.replace(";", "semicolon").replace("(", "leftp") for name in raw_names]


def accuracy(weights: np.ndarray, sample: bf.Sample):
    """Return the expected accuracy, with a tolerance for rows near the decision boundary."""
    z = bf.linear_predictor(weights, sample.x)
    return approx(np.mean((z > 0) == sample.y), abs=np.mean(np.abs(z) < 1e-4) + 1e-12)


def test_spam_classifier(spark, sample_dir, messages, names, tmp_path):
    train, test = messages.split(0.7)
    rows = collect_by_key(
        mail.mail_spam_classifier(spark, sample_dir, output=str(tmp_path)), "penalty"
    )
    for penalty, reg in {"none": 0.0, "l1": 0.01}.items():
        weights = bf.fit_logistic(train.x, train.y, reg, 1.0)
        top_feature = names[np.abs(weights[:-1]).argmax()]
        assert rows[penalty][1:] == (
            accuracy(weights, train),
            accuracy(weights, test),
            top_feature,
        )
    train_df = spark.read.parquet(str(tmp_path / "sets" / "side=train"))
    assert (train_df.columns, train_df.count()) == (
        ["mail_id", *names, "labels"],
        len(train.y),
    )


def test_text_files_and_punctuated_names_work_end_to_end(
    spark, sample_dir, awkward_dir, tmp_path
):
    lines = [row["raw_line"] for row in bf.table(sample_dir, "mail_rows")]
    write_lines(tmp_path / "mail.data", lines)
    write_lines(tmp_path / "mail.names", read_sidecar_lines(awkward_dir))
    job_args = (spark, str(tmp_path), "mail.data", "mail.names", str(tmp_path / "out"))

    report = mail.mail_spam_classifier(*job_args).collect()
    prepared_rows = collect_by_key(mail.mail_prepare_sets(*job_args), "mail_id")

    assert all(row.test_accuracy > 0.7 for row in report)
    for line_number, row in prepared_rows.items():
        assert [*row.features, row.label] == list(
            map(float, lines[line_number - 1].split(","))
        )


def test_penalty_comparison(spark, sample_dir, messages, names):
    train, test = messages.split(0.7)
    rows = collect_by_key(
        mail.mail_penalty_comparison(spark, sample_dir), "penalty", "position"
    )
    assert len(rows) == 15
    for penalty, l1_ratio in {"l1": 1.0, "l2": 0.0, "elastic_net": 0.5}.items():
        weights = bf.fit_logistic(train.x, train.y, 0.01, l1_ratio)
        for rank, n in enumerate(np.argsort(-np.abs(weights[:-1]))[:5], 1):
            expected = (
                names[n],
                approx(abs(weights[n]), rel=1e-4),
                accuracy(weights, test),
            )
            assert rows[penalty, rank][2:] == expected


def test_weights_minimize_objective_and_include_zeros(
    spark, sample_dir, messages, names
):
    train, _ = messages.split(0.7)
    rows = collect_by_key(mail.mail_weights(spark, sample_dir), "penalty", "term")
    assert len(rows) == 2 * 58
    for penalty, reg in {"none": 0.0, "l1": 0.01}.items():
        actual_weights = np.array(
            [rows[penalty, term].weight for term in [*names, "intercept"]]
        )
        for weights in (actual_weights, bf.fit_logistic(train.x, train.y, reg, 1.0)):
            objective = bf.logistic_objective(weights, train.x, train.y, reg, 1.0)
            assert rows[penalty, "intercept"].objective == approx(objective, rel=1e-8)
    assert any(rows["l1", name].weight == 0 for name in names)


def test_penalty_on_raw_weights_differs_from_standardized(spark, sample_dir, messages):
    train, test = messages.split(0.7)
    rows = collect_by_key(mail.mail_unscaled_penalty(spark, sample_dir), "standardized")
    for standardized in (True, False):
        weights = bf.fit_logistic(train.x, train.y, 0.01, standardized=standardized)
        expected = (
            approx(bf.log_loss(weights, train.x, train.y)),
            accuracy(weights, test),
        )
        assert rows[standardized][1:] == expected


def test_label_metrics(spark, sample_dir, messages):
    splits = dict(zip(("train", "test"), messages.split(0.7)))
    weights = bf.fit_logistic(splits["train"].x, splits["train"].y, 0.01, 1.0)
    rows = collect_by_key(mail.mail_label_metrics(spark, sample_dir), "side", "label")
    assert len(rows) == 4
    for (split, label), row in rows.items():
        y_true = splits[split].y == label
        y_pred = (bf.linear_predictor(weights, splits[split].x) > 0) == label
        counts = (y_true.sum(), y_pred.sum(), (y_true & y_pred).sum())
        assert row[2:] == approx(
            (
                *counts,
                y_true[y_pred].mean(),
                y_pred[y_true].mean(),
                y_pred[~y_true].mean(),
            )
        )


def test_model_selection(spark, sample_dir, messages, tmp_path):
    train, test = messages.split(0.7)
    fold_ids = train.draws % 3

    def compute_fold_accuracy(fold: int, reg: float, l1_ratio: float) -> float:
        fold_train = train[fold_ids != fold]
        validation = train[fold_ids == fold]
        weights = bf.fit_logistic(fold_train.x, fold_train.y, reg, l1_ratio)
        return np.mean((bf.linear_predictor(weights, validation.x) > 0) == validation.y)

    cv_results = mail.mail_model_selection(spark, sample_dir, output=str(tmp_path))
    rows = collect_by_key(cv_results, "mix", "reg", "max_iter")

    assert len(rows) == 45
    for l1_ratio, reg in {key[:2] for key in rows}:
        expected = np.mean(
            [compute_fold_accuracy(fold, reg, l1_ratio) for fold in range(3)]
        )
        assert rows[l1_ratio, reg, 100].cv_accuracy == approx(
            expected, abs=1.1 / len(train.y)
        )
    best_params = min(rows, key=lambda key: (-rows[key].cv_accuracy, key))
    assert [key for key, row in rows.items() if row.is_best] == [best_params]
    assert [key for key, row in rows.items() if row.test_accuracy is not None] == [
        best_params
    ]
    refit_weights = bf.fit_logistic(
        train.x, train.y, reg=best_params[1], mix=best_params[0]
    )
    assert rows[best_params].test_accuracy == accuracy(refit_weights, test)
    (saved_params,) = read_report(tmp_path / "best_parameters")
    assert (
        saved_params["elasticNetParam"],
        saved_params["regParam"],
        saved_params["maxIter"],
    ) == best_params
    assert saved_params["fitIntercept"] is True


def test_saved_model_scores_all_rows_with_valid_features(
    spark, sample_dir, awkward_dir, messages, tmp_path
):
    weights = bf.fit_logistic(messages.x, messages.y, 0.01)
    scores_by_dir = {
        sample_dir: mail.mail_saved_model_scoring(
            spark, sample_dir, output=str(tmp_path)
        ),
        awkward_dir: mail.mail_score(
            spark, awkward_dir, f"{tmp_path}/model", f"{tmp_path}/odd"
        ),
    }
    for data_dir, scores in scores_by_dir.items():
        rows = collect_by_key(scores, "mail_id")
        valid_sample = bf.Sample.of(
            read_expected_feature_records(data_dir), "id", range(57), 0
        )
        expected = dict.fromkeys(
            row["mail_id"] for row in bf.table(data_dir, "mail_rows")
        )
        expected |= dict(
            zip(
                valid_sample.keys,
                bf.sigmoid(bf.linear_predictor(weights, valid_sample.x)),
            )
        )
        assert {key: row.probability for key, row in rows.items()} == approx(
            expected, abs=1e-4
        )
        for row in rows.values():
            assert row.prediction == (
                None if row.probability is None else row.probability > 0.5
            )


def test_roc_curve_is_consistent_with_predicted_probabilities(
    spark, sample_dir, messages
):
    train, test = messages.split(0.6, seed=9)
    rows = collect_by_key(
        mail.mail_roc_curve(spark, sample_dir, train_share=0.6, seed=9), "mail_id"
    )
    assert set(rows) == set(test.keys)
    probs = np.array([rows[key].probability for key in test.keys])
    is_spam = test.y == 1
    weights = bf.fit_logistic(train.x, train.y, 0.01, 1.0)
    assert probs == approx(bf.sigmoid(bf.linear_predictor(weights, test.x)), abs=1e-3)

    auc = (1 + np.sign(probs[is_spam, None] - probs[~is_spam]).mean()) / 2
    for key, label, y_pred in zip(test.keys, test.y, probs >= probs[:, None]):
        metrics = (
            y_pred[is_spam].mean(),
            y_pred[~is_spam].mean(),
            is_spam[y_pred].mean(),
            auc,
        )
        assert (rows[key].label, *rows[key][3:]) == approx((label, *metrics))


def test_feature_correlations(spark, sample_dir, messages, names):
    expected = np.corrcoef(messages.x.T, messages.y)
    columns = [*names, "labels"]
    rows = mail.mail_feature_correlations(spark, sample_dir).collect()
    assert list(map(tuple, rows)) == [
        (
            i + 1,
            j + 1,
            columns[i],
            columns[j],
            approx(expected[i, j], abs=1e-9),
            len(messages.y),
        )
        for i, j in zip(*np.triu_indices(58, 1))
    ]


def test_correlations_are_scale_and_shift_invariant_and_null_for_constants(spark):
    df = spark.range(100).selectExpr(
        "id * 1e-12 AS tiny", "1e12 - id AS far", "0.1 AS fixed"
    )
    actual = [row.correlation for row in compute_correlations(df, df.columns).collect()]
    assert actual == [approx(-1), None, None]


def test_correlations_are_computed_in_a_single_pass(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS weekday", "0 AS unused")
    # Disable adaptive query execution, which would materialize the cache in a separate job.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            count_spark_jobs(spark, lambda: compute_correlations(df, df.columns)) == 1
        )


@pytest.mark.parametrize("moved", ["id + 1e12", "id * 1e-160", "1e150 + id * 1e145"])
def test_correlations_are_numerically_stable_for_extreme_values_in_sparse_rows(
    spark, moved
):
    zero_cols = [f"0 AS unused_{n}" for n in range(4)]
    df = spark.range(100).selectExpr(
        f"{moved} AS moved", "id % 7 AS weekday", *zero_cols
    )
    expected = np.corrcoef(np.arange(100), np.arange(100) % 7)[0, 1]
    assert compute_correlations(df, df.columns).first().correlation == approx(
        expected, abs=1e-11
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_correlations_are_null_with_fewer_than_two_distinct_rows(spark, copies):
    df = spark.range(copies).selectExpr("0.1 AS small", "1e308 AS large", "0 AS unused")
    actual = (
        compute_correlations(df, df.columns)
        .select("correlation", "rows_used")
        .collect()
    )
    assert actual == [(None, copies)] * 3


def test_correlations_include_duplicates_and_skip_malformed_lines(spark, tmp_path):
    # All lines, including the malformed ones, are synthetic test data.
    valid = [(1, 0), (2, 1), (2, 1), (7, 1)]
    malformed = [(3, 2), (3, ""), ("NA", 1), ("", 0), ("1,2", 1)]
    lines = [
        f"{first_feature},{'0,' * 56}{label}"
        for first_feature, label in [*valid, *malformed]
    ]
    write_lines(tmp_path / "mail.csv", [*lines, ""])
    write_lines(tmp_path / "mail.names", [f"cell_{n}: continuous." for n in range(58)])
    rows = mail.mail_feature_correlations(
        spark, str(tmp_path), "mail.csv", "mail.names"
    ).collect()
    assert len(rows) == 1653 and {row.rows_used for row in rows} == {4}
    actual = {row[:2]: row.correlation for row in rows if row.correlation is not None}
    assert actual == {(1, 58): approx(np.corrcoef(valid, rowvar=False)[0, 1])}
