"""Tests for model fitting, evaluation and tuning on synthetic data with known coefficients."""

import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.linalg import SparseVector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col, count, exp, floor, sin, spark_partition_id, when
from pytest import approx

from tallyfit.models import glm, least_squares, linear, tuning
from tallyfit.models.damped_fit import fit_damped, get_coefficients
from tallyfit.models.evaluation import ACCURACY, RMSE, Metric, label_metrics, roc_curve
from tallyfit.models.experiment import fit_pipeline, load_model, prepare, save_model
from tallyfit.models.features import fit_features
from tallyfit.models.inspection import LinearFunction
from tallyfit.models.logistic import (
    Penalty,
    fit_logistic,
    fit_multiclass,
    logistic,
    score_binary,
    score_classes,
)
from tallyfit.operators.categories import JoinIndexer
from tallyfit.operators.matrix import pack
from tallyfit.operators.moments import compute_moments, compute_moments_by_group
from tallyfit.operators.rows import with_metrics
from tallyfit.operators.split import (
    get_test_rows,
    get_training_rows,
    with_fold,
    with_train_test_split,
)
from tallyfit.sources.tables import from_rows
from tests.support import brute_force as bf
from tests.support.compare import assert_rows_equal, collect_by_key, collect_rows

FEATURES = ["a", "b", "noise", "fixed"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    a, noise, error = rng.normal(size=(3, 800))
    b = 10 * (0.6 * a + rng.normal(size=800))
    kind = rng.choice(["x", "", None], 800)
    signal = 1 + 0.5 * a - 0.03 * b
    columns = {
        "id bigint": np.arange(800),
        "a double": a,
        "b double": b,
        "noise double": noise,
        "fixed double": np.full(800, 0.1),
        "kind string": kind,
        "y double": signal + 0.05 * error,
        "shifted double": signal + 2 * (kind == "x") - (kind == ""),
        "events bigint": rng.poisson(np.exp(signal)),
        "flag bigint": rng.binomial(1, 1 / (1 + np.exp(-4 * (signal - 1)))),
    }
    rows = zip(*(values.tolist() for values in columns.values()))
    return from_rows(spark, rows, ", ".join(columns), partitions=3)


@pytest.mark.parametrize(
    ("reg", "mix"), [(0.0, 0.0), (0.3, 0.0), (0.05, 0.5), (0.05, 1.0)]
)
def test_fit_from_moments_matches_mllib(planted, reg, mix):
    actual = least_squares.solve(compute_moments(planted, [*FEATURES, "y"]), reg, mix)
    expected = LinearFunction.of(
        linear.fit_linear(planted, FEATURES[:3], "y", reg, mix)
    )
    assert dict(actual.terms()) == approx(
        dict(expected.terms()) | {"fixed": 0.0}, abs=1e-6
    )


def test_pooled_moments_match_full_dataset_moments(planted):
    columns = [*FEATURES, "y"]
    first, second, empty = compute_moments_by_group(planted, columns, "flag", [0, 1, 2])
    pooled = empty + first + second
    expected = compute_moments(planted, columns)
    assert pooled.count == expected.count == 800
    assert pooled.mean == approx(expected.mean)
    assert pooled.covariance == approx(expected.covariance)


def test_least_squares_handles_large_offsets_and_duplicate_features(planted):
    df = planted.withColumns({"far": col("a") + 1e8, "copy": col("b")})
    moments = compute_moments(df, ["far", "b", "copy", "y"])
    linear_fn = least_squares.solve(moments)
    assert linear_fn.weights == approx([0.5, -0.015, -0.015], abs=0.005)
    assert least_squares.rmse(linear_fn, moments) == approx(0.05, rel=0.1)


def test_null_and_empty_string_are_distinct_categories(planted):
    model = linear.fit_linear(
        planted, ["a", "b", "kind"], "shifted", categorical=["kind"]
    )
    expected = {"a": 0.5, "b": -0.03, "kind=": -1.0, "kind=x": 2.0, "intercept": 1.0}
    assert dict(LinearFunction.of(model).terms()) == approx(expected)


def test_poisson_model_recovers_true_coefficients(planted):
    linear_fn = LinearFunction.of(
        glm.fit_glm(planted, ["a", "b"], "events", glm.POISSON)
    )
    assert [*linear_fn.weights, linear_fn.intercept] == approx(
        [0.5, -0.03, 1.0], rel=0.12
    )


@pytest.mark.parametrize(
    ("family", "link", "label"),
    [
        (glm.POISSON, None, "a"),
        (glm.GAMMA, None, "events"),
        (glm.BINOMIAL, None, "events"),
        (glm.GAUSSIAN, "log", "events"),
        (glm.tweedie(1.5), None, "a"),
        (glm.tweedie(2.5), None, "events"),
    ],
)
def test_glm_rejects_out_of_range_labels(planted, family, link, label):
    with pytest.raises(ValueError, match="labels must be"):
        glm.fit_glm(planted, ["b"], label, family, link)


def test_glm_rejects_unsupported_link():
    with pytest.raises(ValueError, match="takes the links"):
        glm.POISSON.estimator("logit")


@pytest.mark.parametrize("family", [glm.GAMMA, glm.GAUSSIAN], ids=["gamma", "gaussian"])
def test_inverse_link_handles_labels_near_zero(planted, family):
    amount = when(col("id") % 100 == 0, 1e-4).otherwise(col("y") + 5)
    df = planted.select("a", "b", amount.alias("amount"))
    values = np.array(collect_rows(df))
    x, y = values[:, :2], values[:, 2]
    expected = bf.fit_glm(x, y, lambda mean: mean**family.variance_power, "inverse")

    linear_fn = LinearFunction.of(
        glm.fit_glm(df, ["a", "b"], "amount", family, "inverse")
    )

    assert [*linear_fn.weights, linear_fn.intercept] == approx(expected, rel=1e-5)


def test_compare_links_includes_links_without_an_optimum(planted):
    df = with_train_test_split(planted, "id", 0.7).withColumn(
        "spike", floor(exp(4 * col("a")))
    )
    report = collect_by_key(glm.compare_links(df, ["a"], "spike", glm.POISSON), "link")
    assert set(report) == {"log", "identity", "sqrt"}
    assert report["log"].iterations < 50

    x, y = np.array(collect_rows(get_training_rows(df).select("a", "spike"))).T
    weights = bf.minimize(
        x[:, None], lambda z: (np.exp(z) - y * z, np.exp(z) - y, np.exp(z)), 0
    )
    min_deviance, null_deviance = (
        2 * (y * np.log(np.where(y, y, 1) / mean) - y + mean).sum()
        for mean in (np.exp(bf.linear_predictor(weights, x[:, None])), y.mean())
    )
    assert report["log"].train_deviance == approx(min_deviance)
    assert all(
        min_deviance < report[link].train_deviance < null_deviance
        for link in ("identity", "sqrt")
    )


def test_tweedie_deviance_matches_mllib(planted):
    family = glm.tweedie(1.3)
    feature_pipeline = fit_features(planted, ["a", "b"])
    with prepare(planted, "events", feature_pipeline, is_split=False) as experiment:
        model = experiment.fit(family.estimator())
        (scores,) = experiment.measure([model], Metric("deviance", family.deviance))
        assert scores == {
            "train_deviance": approx(model.summary.deviance),
            "test_deviance": None,
        }


@pytest.mark.parametrize(
    ("rows", "partitions"), [(400_000, 1), (500, 16)], ids=["lump", "crumbs"]
)
def test_prepare_balances_partition_sizes(spark, rows, partitions):
    df = spark.range(rows, numPartitions=partitions).withColumn("y", 2 * col("id"))
    with prepare(df, "y", fit_features(df, ["id"]), is_split=False) as experiment:
        partition_sizes = (
            experiment.vectors.groupBy(spark_partition_id()).count().collect()
        )
        assert experiment.fit(linear.linear()).coefficients[0] == approx(2)
    assert sum(size for _, size in partition_sizes) == experiment.train_rows == rows
    assert max(size for _, size in partition_sizes) <= 3 * rows / experiment.tasks
    assert len(partition_sizes) <= experiment.tasks <= 7


def test_aggregation_depth_increases_with_task_count(planted):
    with prepare(
        planted, "flag", fit_features(planted, ["a"]), is_split=False
    ) as experiment:
        baseline = experiment.fit(logistic())
        deep = replace(experiment, tasks=100_000).fit(logistic())
    assert (baseline.getAggregationDepth(), deep.getAggregationDepth()) == (2, 3)
    assert deep.coefficients[0] == approx(baseline.coefficients[0])


def test_fit_on_empty_input_warns_and_predicts_uniform_probability(planted, caplog):
    model = fit_logistic(planted.limit(0), ["a"], "flag")
    assert "no training rows" in caplog.text
    assert_rows_equal(
        score_binary(model, planted).select("probability").distinct(), [(0.5,)]
    )


def test_join_based_indexing_matches_map_based_indexing(spark, planted, tmp_path):
    train_df = planted.filter("events < 9")
    scores = []
    terms = []
    for max_local in (100, 2):
        feature_pipeline = fit_features(
            train_df, ["a", "kind", "events"], ["kind", "events"], (), max_local
        )
        model = fit_pipeline(
            train_df, "flag", feature_pipeline, logistic(Penalty(0.01))
        )
        scores.append(
            {row.id: row.probability for row in score_binary(model, planted).collect()}
        )
        terms.append(dict(LinearFunction.of(model).terms()))
    assert any(isinstance(stage, JoinIndexer) for stage in model.stages)
    assert scores[1] == approx(scores[0]) and terms[1] == approx(terms[0])

    save_model(spark, model, str(tmp_path / "model"))
    loaded_scores = score_binary(
        load_model(spark, str(tmp_path / "model")), planted
    ).collect()
    assert {row.id: row.probability for row in loaded_scores} == approx(scores[0])


def test_glm_rejects_too_many_features(spark):
    with pytest.raises(
        ValueError, match="at most 4096 features, .* but there are 4999"
    ):
        glm.fit_glm(spark.range(5000), ["id"], "id", glm.POISSON, categorical=["id"])


def test_max_iter_applies_across_both_solvers(planted, caplog):
    with prepare(
        planted, "events", fit_features(planted, ["a"]), is_split=False
    ) as experiment:
        assert glm.fit(experiment, glm.POISSON, max_iter=2)[1] == 2
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("link", glm.BINOMIAL.links)
def test_damped_fit_converges_to_mllib_solution(planted, link):
    with prepare(
        planted, "flag", fit_features(planted, ["a"]), is_split=False
    ) as experiment:
        expected = get_coefficients(experiment.fit(glm.BINOMIAL.estimator(link)))
        likelihood = glm.BINOMIAL.likelihood(link)
        coefficients, _, converged = fit_damped(
            experiment.vectors, likelihood, np.zeros(2), None, 0.0, 20
        )
    assert converged and coefficients == approx(expected, abs=1e-5)


def test_lasso_raises_when_not_converged(planted, monkeypatch):
    monkeypatch.setattr(least_squares, "_MAX_SWEEPS", 1)
    with pytest.raises(least_squares.ConvergenceError, match="after 1 sweeps"):
        least_squares.solve(compute_moments(planted, [*FEATURES, "y"]), 0.05, 1.0)


def test_wide_sparse_vectors_stay_sparse_when_cached(spark):
    rows = [(n % 2, 4096, [n, 4095], [0.1 + 0.2, 1e-300]) for n in range(40)]
    schema = "label int, dim int, indices array<int>, entries array<double>"
    df = from_rows(spark, rows, schema)
    with prepare(
        pack(df, 4096), "label", PipelineModel([]), is_split=False
    ) as experiment:
        vectors = {row.features for row in experiment.vectors.collect()}
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    assert vectors == {SparseVector(*row[1:]) for row in rows}


def test_prepare_caches_once_and_limits_concurrency_by_memory(spark, monkeypatch):
    def count_cached_rdds() -> int:
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    monkeypatch.setattr(
        "tallyfit.models.experiment._storage_bytes", lambda _: 100_000_000
    )
    df = spark.range(400_000, numPartitions=1)
    initial_count = count_cached_rdds()
    with prepare(df, "id", fit_features(df, ["id"]), is_split=False) as experiment:
        assert count_cached_rdds() == initial_count + 1
        assert (
            len(set(experiment.side_by_side(lambda _: threading.get_ident(), range(6))))
            == 1
        )
    assert (count_cached_rdds(), experiment.fits_in_memory) == (initial_count, 1)


def test_roc_curve_treats_ties_as_positive_with_half_credit_in_auc(spark):
    rows = [(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)]
    scored_df = from_rows(spark, rows, "label int, probability double")
    tie = (0.5, 1.0, 0.5, 2 / 3)
    expected = [(1, 0.9, 0.5, 0.0, 1.0), (0, *tie), (1, *tie), (0, 0.1, 1.0, 1.0, 0.5)]
    assert_rows_equal(roc_curve(scored_df), [(*row, 0.875) for row in expected])
    assert_rows_equal(
        roc_curve(scored_df.filter("probability > 0.5")),
        [(1, 0.9, 1.0, None, 1.0, None)],
    )


def test_sparse_l1_weights_align_with_feature_names(planted):
    df = planted.withColumns({f"noise_{n}": sin(col("id") * n) for n in range(1, 9)})
    features = [*(f"noise_{n}" for n in range(1, 9)), "a", "b"]
    linear_fn = LinearFunction.of(
        fit_logistic(df, features, "flag", Penalty(0.05, 1.0))
    )
    assert [name for name, weight in linear_fn.top_features() if weight] == ["a", "b"]


def test_saved_model_round_trips_and_scores_incomplete_rows_as_null(
    spark, planted, tmp_path
):
    model = fit_logistic(planted, ["a", "b", "kind"], "flag", categorical=["kind"])
    for _ in range(2):
        save_model(spark, model, str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    new_rows = [(1.0, 0.0, "x"), (0.0, 0.0, "unseen"), (None, 0.0, "x")]
    df = from_rows(spark, new_rows, "a double, b double, kind string")

    scores = collect_rows(score_binary(model, df))

    assert_rows_equal(score_binary(loaded_model, df), scores)
    assert [probability is None for *_, probability, _ in scores] == [
        False,
        False,
        True,
    ]
    assert LinearFunction.of(loaded_model) == LinearFunction.of(model)


def test_classifier_scores_in_session_with_observed_metrics(planted):
    with_metrics(planted, rows=count("*"))[0].collect()
    assert (
        len(score_binary(fit_logistic(planted, ["a"], "flag"), planted).collect())
        == 800
    )


def test_single_class_is_predicted_with_probability_one(planted):
    model = fit_multiclass(planted.filter("kind = 'x'"), ["a"], "kind")
    scored_df = score_classes(model, planted.select("a").limit(2)).drop("a")
    assert_rows_equal(scored_df, [("x", 1.0, True)] * 2)


def test_accuracy_matches_mllib_evaluator(planted):
    df = with_train_test_split(planted, "id", 0.7)
    with prepare(df, "flag", fit_features(df, FEATURES)) as experiment:
        models = experiment.fit_all([logistic(), logistic(Penalty(0.15, 1.0))])
        for model, scores in zip(models, experiment.measure(models, ACCURACY)):
            scored_df = model.transform(get_test_rows(experiment.vectors))
            expected = MulticlassClassificationEvaluator(
                metricName="accuracy"
            ).evaluate(scored_df)
            assert scores["test_accuracy"] == approx(expected)


def test_label_metrics_are_zero_when_denominator_is_zero(spark):
    rows = [("train", 0.0, 0.0), ("train", 1.0, 0.0)]
    report_df = label_metrics(
        from_rows(spark, rows, "side string, label double, prediction double")
    )
    assert_rows_equal(
        report_df,
        [
            ("train", 0, 1, 2, 1, 0.5, 1.0, 1.0),
            ("train", 1, 1, 0, 0, 0.0, 0.0, 0.0),
            ("test", 0, 0, 0, 0, 0.0, 0.0, 0.0),
            ("test", 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_grid_search_matches_cross_validator_with_fewer_fits(planted):
    fitted_max_iters = []

    def build_estimator(reg: float, max_iter: int):
        fitted_max_iters.append(max_iter)
        return linear.linear(reg, max_iter=max_iter, solver="l-bfgs")

    df = with_fold(with_train_test_split(planted, "id", 0.7), "id", 2)
    grid = tuning.build_param_grid(reg=[0.5, 0.001], max_iter=[1, 50, 100])
    with prepare(df, "y", fit_features(df, FEATURES[:3])) as experiment:
        search = tuning.cross_validate(experiment, build_estimator, grid, RMSE, folds=2)
        estimator = linear.linear(solver="l-bfgs")
        param_maps = [
            {estimator.regParam: p["reg"], estimator.maxIter: p["max_iter"]}
            for p in grid
        ]
        validator = CrossValidator(
            estimator=estimator,
            estimatorParamMaps=param_maps,
            evaluator=RegressionEvaluator(),
            numFolds=2,
            foldCol="fold",
        )
        expected = validator.fit(get_training_rows(experiment.vectors)).avgMetrics

    assert search.scores == approx(expected)
    assert search.settings[search.best] == {"reg": 0.001, "max_iter": 50}
    assert sorted(fitted_max_iters) == [1] * 4 + [50] + [100] * 4
