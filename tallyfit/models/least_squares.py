"""Least-squares fitting and evaluation in a single scan, for any number of settings and folds.

Means and covariances are sufficient statistics for squared error. Spark aggregates them per split
or fold; fitting and evaluation then only need a matrix with one row per feature. The label is the
last column of every ``Moments`` in this module.

The objective matches MLlib's ``LinearRegression``. With ``u`` the weights scaled by their features'
standard deviations and ``sy`` the label's standard deviation, it is
``MSE / 2 + reg * (mix * sum|u| + (1 - mix) * sum(u^2) / (2 * sy))``.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyfit.models.inspection import LinearFunction
from tallyfit.models.tuning import best_score_index, mean_score
from tallyfit.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
)
from tallyfit.operators.split import FOLD, SIDE, TEST, TRAIN
from tallyfit.sources.tables import from_rows

_MAX_SWEEPS = 20_000
_SWEEP_TOLERANCE = 1e-11
_OPTIMALITY_TOLERANCE = 1e-6


class ConvergenceError(ArithmeticError):
    """Raised when coordinate descent stops before satisfying the optimality conditions."""


def solve(train: Moments, reg: float = 0.0, mix: float = 0.0) -> LinearFunction:
    """Return the linear function that minimizes the objective.

    Constant features get weight 0. Underdetermined systems use the minimum-norm solution.
    """
    if reg < 0 or not 0 <= mix <= 1:
        raise ValueError("reg must not be negative, and mix must lie between 0 and 1")
    feature_std = train.deviation[:-1]
    label_std = train.deviation[-1]
    nonconstant = np.flatnonzero(feature_std)
    weights = np.zeros(len(feature_std))
    if label_std and nonconstant.size:
        scale = feature_std[nonconstant]
        hessian = train.covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
            scale, scale
        )
        hessian += np.eye(nonconstant.size) * reg * (1 - mix) / label_std
        rhs = train.covariance[nonconstant, -1] / scale
        weights[nonconstant] = _minimize_quadratic(hessian, rhs, reg * mix) / scale
    intercept = train.mean[-1] - train.mean[:-1] @ weights
    return LinearFunction(train.names[:-1], weights.tolist(), float(intercept))


def rmse(function: LinearFunction, rows: Moments) -> float | None:
    """Compute the root mean squared error from moments, or return None if there are no rows."""
    if not rows.count:
        return None
    residual_coefs = np.append(np.negative(function.weights), 1.0)
    variance = max(residual_coefs @ rows.covariance @ residual_coefs, 0.0)
    return math.sqrt(variance + (residual_coefs @ rows.mean - function.intercept) ** 2)


def objective(
    function: LinearFunction, train: Moments, reg: float, mix: float
) -> float | None:
    """Evaluate the objective for ``function``, or return None if there are no rows."""
    if not train.count:
        return None
    scaled_weights = train.deviation[:-1] * function.weights
    l2_term = (
        scaled_weights @ scaled_weights / (2 * train.deviation[-1])
        if train.deviation[-1]
        else 0.0
    )
    penalty = reg * (mix * np.abs(scaled_weights).sum() + (1 - mix) * l2_term)
    return float(rmse(function, train) ** 2 / 2 + penalty)


def compare_ridge(
    rows: DataFrame, features: Sequence[str], label: str, regs: Sequence[float]
) -> DataFrame:
    """Return the test RMSE for each ridge strength. Requires a ``side`` column."""
    train, test = compute_moments_by_group(
        rows, [*features, label], SIDE, [TRAIN, TEST]
    )
    results = [
        (reg, train.count, test.count, rmse(solve(train, reg), test)) for reg in regs
    ]
    schema = "reg double, train_rows bigint, test_rows bigint, test_rmse double"
    return from_rows(rows.sparkSession, results, schema)


def cross_validate_ridge(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    regs: Sequence[float],
    folds: int,
) -> DataFrame:
    """Return each ridge strength's cross-validated RMSE and the refitted best model's test RMSE.

    Requires ``side`` and ``fold`` columns. Ties go to the smaller strength.
    """
    folds_df = rows.withColumn(FOLD, when(col(SIDE) == TRAIN, col(FOLD)))
    test, *fold_moments = compute_moments_by_group(
        folds_df, [*features, label], FOLD, [None, *range(folds)]
    )
    train_moments = [
        reduce(add, fold_moments[:i] + fold_moments[i + 1 :]) for i in range(folds)
    ]

    regs = sorted(regs)
    cv_rmses = [
        mean_score(
            rmse(solve(train, reg), validation)
            for train, validation in zip(train_moments, fold_moments)
        )
        for reg in regs
    ]
    best_index = best_score_index(cv_rmses, larger_is_better=False)
    test_rmse = rmse(solve(reduce(add, fold_moments), regs[best_index]), test)
    results = [
        (reg, cv_rmse, i == best_index, test_rmse if i == best_index else None)
        for i, (reg, cv_rmse) in enumerate(zip(regs, cv_rmses))
    ]
    schema = "reg double, cv_rmse double, is_best boolean, test_rmse double"
    return from_rows(rows.sparkSession, results, schema)


def regularization_path(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    mixes: Sequence[float],
    regs: Sequence[float],
) -> DataFrame:
    """Fit on all rows and return the weights and objective value for each ``(mix, reg)`` pair."""
    train = compute_moments(rows, [*features, label])
    results = []
    for mix, reg in product(mixes, regs):
        function = solve(train, reg, mix)
        objective_value = objective(function, train, reg, mix)
        results += [
            (mix, reg, term, weight, objective_value)
            for term, weight in function.terms()
        ]
    schema = "mix double, reg double, term string, weight double, objective double"
    return from_rows(rows.sparkSession, results, schema)


def _minimize_quadratic(hessian: np.ndarray, rhs: np.ndarray, l1: float) -> np.ndarray:
    """Minimize ``u'Hu / 2 - rhs'u + l1 * sum|u|``, using coordinate descent if ``l1`` is nonzero."""
    u = np.linalg.lstsq(hessian, rhs, rcond=1e-13)[0]
    if not l1:
        return u
    for _ in range(_MAX_SWEEPS):
        u_prev = u.copy()
        for i, row in enumerate(hessian):
            partial_residual = rhs[i] - row @ u + row[i] * u[i]
            u[i] = (partial_residual - min(max(partial_residual, -l1), l1)) / row[i]
        if np.abs(u - u_prev).max() <= _SWEEP_TOLERANCE * np.abs(rhs).max():
            break

    # KKT conditions: -gradient = l1 * sign(u) for nonzero weights, and |gradient| <= l1 otherwise.
    neg_gradient = rhs - hessian @ u
    kkt_violation = np.where(
        u, np.abs(neg_gradient - l1 * np.sign(u)), np.abs(neg_gradient) - l1
    ).max()
    if kkt_violation > _OPTIMALITY_TOLERANCE * max(np.abs(rhs).max(), l1):
        raise ConvergenceError(
            f"the lasso is still off by {kkt_violation:.3g} after {_MAX_SWEEPS} sweeps; "
            "drop nearly equal features, or mix in an L2 penalty"
        )
    return u
