"""Hyperparameter tuning with cross-validation."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql.functions import col, lit

from tallyfit.models.evaluation import Metric, measure
from tallyfit.models.experiment import PARALLEL_FITS, Experiment, side_by_side
from tallyfit.models.fold_fits import (
    can_share_scans,
    fit_fold_models,
    is_narrow_and_binary,
)
from tallyfit.operators.split import FOLD, SIDE, TEST, get_test_rows, get_training_rows

Setting = dict[str, Any]

_MAX_ITER_PARAM = "max_iter"


@dataclass(frozen=True)
class TuningResult:
    """Cross-validation scores for each setting, with the refitted best model and its test score."""

    settings: Sequence[Setting]
    scores: Sequence[float | None]
    best: int
    model: PipelineModel
    test_score: float | None

    def rows(self) -> list[tuple]:
        """Return ``(*values, cv_score, is_best, test_score)`` for each setting.

        ``test_score`` is None for all but the best setting.
        """
        return [
            (
                *setting.values(),
                score,
                i == self.best,
                self.test_score if i == self.best else None,
            )
            for i, (setting, score) in enumerate(zip(self.settings, self.scores))
        ]

    def parameters_json(self) -> str:
        """Serialize the best model's parameters, including defaults, to JSON."""
        parameters = self.model.stages[-1].extractParamMap().items()
        return json.dumps(
            {param.name: value for param, value in parameters}, sort_keys=True
        )


def build_param_grid(**param_values: Iterable) -> list[Setting]:
    """Return the Cartesian product of the distinct parameter values, in ascending order."""
    axes = [sorted(set(values)) for values in param_values.values()]
    return [dict(zip(param_values, values)) for values in product(*axes)]


def cross_validate(
    experiment: Experiment,
    make_estimator: Callable[..., Estimator],
    settings: Sequence[Setting],
    metric: Metric,
    folds: int,
    parallelism: int = PARALLEL_FITS,
) -> TuningResult:
    """Cross-validate ``make_estimator(**setting)`` on the training split; ties go to the first setting.

    Matches MLlib's ``CrossValidator`` with fewer fits and scans. Settings that differ only in
    ``max_iter`` reuse a model that converges within their limits, and each fold's models are
    evaluated in one scan. Binary logistic classifiers on low-dimensional vectors also share their
    training scans.
    """
    spark = experiment.vectors.sparkSession
    train_df = get_training_rows(experiment.vectors)
    metric_key = f"{TEST}_{metric.name}"

    def fit_group(task: tuple[int, dict[int, Setting]]) -> dict[tuple[int, int], Model]:
        fold, group = task
        group_models = _fit_max_iter_variants(
            make_estimator, group, experiment.without_fold(fold)
        )
        return {(fold, i): model for i, model in group_models.items()}

    models = {}
    if is_narrow_and_binary(experiment):
        estimators = [make_estimator(**setting) for setting in settings]
        if all(map(can_share_scans, estimators)):
            models = fit_fold_models(experiment, estimators, folds)
    remaining_folds = [fold for fold in range(folds) if (fold, 0) not in models]
    tasks = product(remaining_folds, _group_ignoring_max_iter(settings))
    for task_models in experiment.side_by_side(fit_group, tasks, parallelism):
        models |= task_models

    def evaluate_fold(fold: int) -> list[float | None]:
        validation_df = train_df.filter(col(FOLD) == fold).withColumn(SIDE, lit(TEST))
        fold_models = [models[fold, i] for i in range(len(settings))]
        unique_models = list(dict.fromkeys(fold_models))
        scores_by_model = dict(
            zip(unique_models, measure(validation_df, unique_models, metric))
        )
        return [scores_by_model[model][metric_key] for model in fold_models]

    scores_by_fold = side_by_side(spark, evaluate_fold, range(folds), parallelism)
    scores = [mean_score(setting_scores) for setting_scores in zip(*scores_by_fold)]
    best_index = best_score_index(scores, metric.larger_is_better)
    best_model = experiment.fit(make_estimator(**settings[best_index]))
    test_score = measure(get_test_rows(experiment.vectors), [best_model], metric)[0][
        metric_key
    ]
    return TuningResult(
        settings, scores, best_index, experiment.pipeline(best_model), test_score
    )


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the unweighted mean score over non-empty folds, or None if all folds are empty."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None


def best_score_index(scores: Sequence[float | None], larger_is_better: bool) -> int:
    """Return the index of the best score (the first on ties), or 0 if there are no scores."""
    sign = -1 if larger_is_better else 1
    candidates = [
        (sign * score, i) for i, score in enumerate(scores) if score is not None
    ]
    return min(candidates)[1] if candidates else 0


def _group_ignoring_max_iter(settings: Sequence[Setting]) -> list[dict[int, Setting]]:
    groups = defaultdict(dict)
    for i, setting in enumerate(settings):
        groups[tuple(item for item in setting.items() if item[0] != _MAX_ITER_PARAM)][
            i
        ] = setting
    return list(groups.values())


def _fit_max_iter_variants(
    make_estimator: Callable[..., Estimator],
    group: dict[int, Setting],
    experiment: Experiment,
) -> dict[int, Model]:
    """Fit the highest ``max_iter`` first, refitting only when a lower limit would stop earlier."""
    models, model, iterations = {}, None, 0
    for i, setting in sorted(
        group.items(), key=lambda item: -item[1].get(_MAX_ITER_PARAM, 0)
    ):
        if model is None or iterations > setting.get(_MAX_ITER_PARAM, 0):
            model, iterations = experiment.fit_counting_iterations(
                make_estimator(**setting)
            )
        models[i] = model
    return models
