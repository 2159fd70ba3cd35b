"""Test classifiers fitted with shared scans against individually fitted MLlib models."""

import numpy as np
import pytest
from pytest import approx

from tallyfit.models import tuning
from tallyfit.models.evaluation import ACCURACY
from tallyfit.models.experiment import prepare
from tallyfit.models.features import fit_features
from tallyfit.models.fold_fits import can_share_scans, fit_fold_models
from tallyfit.models.logistic import Penalty, logistic
from tallyfit.sources.tables import from_rows

FEATURE_NAMES = [f"x{n}" for n in range(8)]


def make_experiment(spark, assign_fold=lambda n, label: n % 2):
    """Build an experiment with sparse, correlated features; one is constant, one has a large offset."""
    rng = np.random.default_rng(1)
    x = np.maximum(rng.normal(size=(600, 8)) + rng.normal(size=(600, 1)), 0) ** 2
    labels = (
        (x @ rng.normal(size=8) + rng.logistic(size=600) > 0).astype(float).tolist()
    )
    x[:, 0], x[:, 1] = 0.1, 1e4 + x[:, 1]
    rows = [
        ("train", assign_fold(n, label), label, *x[n]) for n, label in enumerate(labels)
    ]
    schema = ", ".join(
        [
            "side string, fold int, y double",
            *(f"{name} double" for name in FEATURE_NAMES),
        ]
    )
    df = from_rows(spark, rows, schema)
    return prepare(df, "y", fit_features(df, FEATURE_NAMES))


def classifier(reg: float, mix: float = 0.0, max_iter: int = 100):
    return logistic(Penalty(reg, mix), max_iter)


def test_weights_match_mllib_whether_or_not_max_iter_is_reached(spark):
    param_grid = tuning.build_param_grid(
        reg=[0.003], mix=[0.0, 0.5, 1.0], max_iter=[3, 100]
    )
    estimators = [classifier(**params) for params in param_grid]
    with make_experiment(spark) as experiment:
        models = fit_fold_models(experiment, estimators, folds=2)
        for index, estimator in enumerate(estimators):
            fold = index // 2 % 2
            model, expected = models[fold, index], experiment.without_fold(fold).fit(
                estimator
            )
            assert model.coefficients.toArray() == approx(
                expected.coefficients.toArray(), abs=1e-8
            )
            assert model.intercept == approx(expected.intercept)


def test_larger_param_grid_needs_no_extra_scans(spark):
    def count_cv_jobs(job_group: str, reg_params: list[float]) -> int:
        param_grid = tuning.build_param_grid(reg=reg_params, max_iter=[4])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            tuning.cross_validate(experiment, classifier, param_grid, ACCURACY, folds=2)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with make_experiment(spark) as experiment:
        baseline_jobs = count_cv_jobs("one setting", [0.01])
        grid_jobs = count_cv_jobs("four settings", [0.01, 0.02, 0.03, 0.04])
    assert grid_jobs <= baseline_jobs + 2


def test_fold_with_single_class_training_data_is_still_scored(spark):
    with make_experiment(spark, lambda n, label: 0 if label else n % 2) as experiment:
        assert set(fit_fold_models(experiment, [classifier(0.1, max_iter=1)], 2)) == {
            (1, 0)
        }
        param_grid = tuning.build_param_grid(reg=[0.1], max_iter=[1])
        (score,) = tuning.cross_validate(
            experiment, classifier, param_grid, ACCURACY, 2
        ).scores
    assert 0 < score < 1


def test_unsupported_classifiers_cannot_share_scans(spark):
    unsupported = [
        logistic(Penalty(0.1, standardized=False)),
        logistic(family="multinomial"),
        logistic().setFitIntercept(False),
        logistic().setWeightCol("x2"),
    ]
    assert can_share_scans(classifier(0.1, 0.5, 7))
    assert not any(map(can_share_scans, unsupported))
