"""Fit binary logistic regressions for all hyperparameter settings and folds using shared scans.

The training rows are packed and cached once. In each scan, tasks multiply their rows by the weights
of all active fits, and a shuffle sums the losses and gradients. The slowest fit thus determines the
number of scans, regardless of how many fits there are, and only model-sized sums are collected.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from tallyfit.models.descent import QuasiNewtonOptimizer, run_optimizers
from tallyfit.models.evaluation import LABEL
from tallyfit.models.experiment import Experiment, build_model_from_weights
from tallyfit.models.features import FEATURES
from tallyfit.operators.split import FOLD, get_training_rows
from tallyfit.sources.workspace import cached

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks multiply dense blocks, which would be wasteful for wide sparse vectors.
_MAX_WIDTH = 256
_BLOCK_ROWS = 1024
_SUPPORTED = {"regParam", "elasticNetParam", "maxIter", "tol", "family"}


@dataclass(frozen=True)
class _TrainingStats:
    """Positive-class rate, feature means and inverse standard deviations with one fold held out."""

    positive: float
    means: np.ndarray
    scales: np.ndarray

    def start(self) -> np.ndarray:
        return np.append(
            np.zeros_like(self.means), np.log(self.positive / (1 - self.positive))
        )

    def raw_weights(self, standardized_coefs: np.ndarray) -> np.ndarray:
        weights = standardized_coefs[:-1] * self.scales
        return np.append(weights, standardized_coefs[-1] - weights @ self.means)

    def standardized_gradient(self, raw_grad: np.ndarray) -> np.ndarray:
        return np.append(
            (raw_grad[:-1] - raw_grad[-1] * self.means) * self.scales, raw_grad[-1]
        )


def is_narrow_and_binary(experiment: Experiment) -> bool:
    """Return whether ``fit_fold_models`` supports the label range and feature count."""
    return experiment.label_range == (0, 1) and 0 < experiment.width <= _MAX_WIDTH


def can_share_scans(estimator: Estimator) -> bool:
    """Check for an unweighted binary logistic regression with standardization and an intercept."""
    if (
        type(estimator) is not LogisticRegression
        or estimator.getFamily().lower() == "multinomial"
    ):
        return False
    defaults = {
        key.name: value for key, value in LogisticRegression().extractParamMap().items()
    }
    return all(
        param.name in _SUPPORTED
        or (param.name in defaults and defaults[param.name] == value)
        for param, value in estimator.extractParamMap().items()
    )


def fit_fold_models(
    experiment: Experiment, estimators: Sequence[LogisticRegression], folds: int
) -> dict[tuple[int, int], Model]:
    """Fit each estimator with each fold held out; return models keyed by (fold, estimator index).

    Estimators that differ only in ``maxIter`` share an optimizer run. A fold is omitted unless the
    remaining rows have finite features and their distinct labels are exactly 0 and 1.
    """
    train_df = get_training_rows(experiment.vectors)
    train_df = train_df.select(
        FOLD, LABEL, vector_to_array(train_df[FEATURES]).alias(FEATURES)
    )
    schema = "fold long, width long, labels binary, present binary, values binary"
    max_iters = {}
    for estimator in estimators:
        max_iters[_optimization_key(estimator)] = max(
            estimator.getMaxIter(), max_iters.get(_optimization_key(estimator), 0)
        )

    with cached(train_df.mapInArrow(_pack, schema)) as blocks:
        stats_by_fold = _summarize(blocks, folds, experiment.width)
        penalty_mask = np.append(np.ones(experiment.width), 0)
        runs = {}
        for (reg_param, l1_ratio, tolerance), max_iter in max_iters.items():
            optimizer = QuasiNewtonOptimizer(
                reg_param * l1_ratio * penalty_mask,
                reg_param * (1 - l1_ratio) * penalty_mask,
                max_iter,
                tolerance,
            )
            for fold, stats in stats_by_fold.items():
                runs[fold, (reg_param, l1_ratio, tolerance)] = optimizer.run(
                    stats.start()
                )
        paths = run_optimizers(runs, partial(_evaluate, blocks, stats_by_fold))

    models = {}
    for (fold, params), path in paths.items():
        models_by_iteration = {}
        for index, estimator in enumerate(estimators):
            if _optimization_key(estimator) != params:
                continue
            iteration = min(estimator.getMaxIter(), len(path) - 1)
            if iteration not in models_by_iteration:
                *weights, intercept = stats_by_fold[fold].raw_weights(path[iteration])
                models_by_iteration[iteration] = build_model_from_weights(
                    estimator, Vectors.dense(weights), intercept
                )
            models[fold, index] = models_by_iteration[iteration]
    return models


def _optimization_key(estimator: LogisticRegression) -> tuple[float, float, float]:
    return estimator.getRegParam(), estimator.getElasticNetParam(), estimator.getTol()


def _summarize(
    blocks: DataFrame, folds: int, num_features: int
) -> dict[int, _TrainingStats]:
    """Compute training statistics per fold, using two passes to keep small variances accurate."""
    means = np.zeros((folds, num_features))
    for _ in range(2):
        totals = _sum_blocks(
            blocks, partial(_add_moments, means), (folds, 3 + 2 * num_features)
        )
        (counts, positives, negatives), (sums, sum_squares) = totals[
            :, :3
        ].T, np.hsplit(totals[:, 3:], 2)
        mean_deltas = sums / np.maximum(counts, 1)[:, None]
        means = means + mean_deltas
    stddevs = np.sqrt(
        np.maximum(sum_squares - sums * mean_deltas, 0)
        / np.maximum(counts - 1, 1)[:, None]
    )
    has_variance = stddevs > np.spacing(np.abs(means))
    scales = np.divide(1, stddevs, np.zeros_like(stddevs), where=has_variance)
    is_valid = (
        (positives > 0)
        & (negatives > 0)
        & (positives + negatives == counts)
        & np.isfinite(totals).all(axis=1)
    )
    return {
        fold: _TrainingStats(positives[fold] / counts[fold], means[fold], scales[fold])
        for fold in np.flatnonzero(is_valid).tolist()
    }


def _evaluate(
    blocks: DataFrame, trainings: dict[int, _TrainingStats], points: dict
) -> dict:
    """Compute each point's mean log loss and gradient in one scan, excluding its held-out fold."""
    held_out = np.array([fold for fold, _ in points])
    weights = np.array(
        [trainings[fold].raw_weights(x) for (fold, _), x in points.items()]
    )
    shape = (len(points), 2 + weights.shape[1])
    totals = _sum_blocks(blocks, partial(_add_losses, held_out, weights), shape)
    return {
        (fold, params): (means[1], trainings[fold].standardized_gradient(means[2:]))
        for (fold, params), means in zip(points, totals / totals[:, :1])
    }


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into single-fold blocks of labels, a nonzero bitmap and nonzero feature values."""
    for batch in batches:
        folds, labels = (
            batch[name].to_numpy(zero_copy_only=False) for name in (FOLD, LABEL)
        )
        features = batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1)
        for fold in batch[FOLD].drop_null().unique().to_pylist():
            fold_indices = np.flatnonzero(folds == fold)
            for block_indices in np.array_split(
                fold_indices, -(-len(fold_indices) // _BLOCK_ROWS)
            ):
                block = features[block_indices]
                arrays = (
                    labels[block_indices],
                    np.packbits(block != 0),
                    block[block != 0],
                )
                columns = [
                    [fold],
                    [block.shape[1]],
                    *([array.tobytes()] for array in arrays),
                ]
                yield pa.record_batch(
                    columns, ["fold", "width", "labels", "present", "values"]
                )


def _sum_blocks(
    blocks: DataFrame, accumulate: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Sum over all blocks; ``accumulate(fold, labels, features, total)`` adds each one in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row in zip(*batch.columns):
                fold, num_features, labels, bitmap, values = (
                    scalar.as_py() for scalar in row
                )
                labels = np.frombuffer(labels)
                bitmap = np.frombuffer(bitmap, np.uint8)
                features = np.zeros(len(labels) * num_features)
                features[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = (
                    np.frombuffer(values)
                )
                accumulate(fold, labels, features.reshape(-1, num_features), total)
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = blocks.mapInArrow(sum_partition, "place long, value double")
    indices, sums = partial_sums_df.groupBy("place").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def _add_moments(
    centres: np.ndarray,
    fold: int,
    labels: np.ndarray,
    features: np.ndarray,
    total: np.ndarray,
) -> None:
    counts = len(labels), np.sum(labels == 1), np.sum(labels == 0)
    for held_out, centre in enumerate(centres):
        if held_out != fold:
            centred = features - centre
            total[held_out] += np.hstack(
                [counts, centred.sum(axis=0), (centred**2).sum(axis=0)]
            )


def _add_losses(
    held_out: np.ndarray,
    weights: np.ndarray,
    fold: int,
    labels: np.ndarray,
    features: np.ndarray,
    total: np.ndarray,
) -> None:
    is_training = held_out != fold
    margins = weights[is_training, :-1] @ features.T
    margins += weights[is_training, -1:]
    abs_margins = np.abs(margins)
    # Use the larger class probability for stability: it never overflows and its log is finite.
    max_probs = 1 / (1 + np.exp(-abs_margins))
    losses = (
        abs_margins.sum(axis=1) / 2
        + margins @ (0.5 - labels)
        - np.log(max_probs).sum(axis=1)
    )
    residuals = np.copysign(max_probs - 0.5, margins) + (0.5 - labels)
    counts = np.full(len(losses), len(labels))
    total[is_training] += np.column_stack(
        [counts, losses, residuals @ features, residuals.sum(axis=1)]
    )
