"""Damped IRLS: a slower but more robust fallback for fits where MLlib's solver diverges.

MLlib initializes by applying the link function to the labels and always takes full steps. One
extreme count, or a few near-zero labels under the inverse link, can make it diverge. This solver
starts from the overall mean and uses a line search to reduce the penalized deviance while keeping
all fitted means in range. Each iteration runs one weighted regression and one scan that evaluates
all step sizes.
"""

import numpy as np
from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    sqrt,
    transform,
    unwrap_udt,
)

from tallyfit.models.evaluation import LABEL
from tallyfit.models.features import FEATURES
from tallyfit.models.likelihood import Likelihood

_STEP_LENGTHS = (0.0, 0.0001, 0.001, 0.01, 0.1, 0.25, 0.5, 1.0, 2.0)
_TOLERANCE = 1e-12
_LEAST_TRUST = 1e-100


def fit_damped(
    train_df: DataFrame,
    likelihood: Likelihood,
    initial_coefs: np.ndarray,
    warm_start: np.ndarray | None,
    reg_param: float,
    max_iter: int,
) -> tuple[np.ndarray, int, bool]:
    """Fit a GLM to ``label`` and ``features`` and return (coefficients, iterations, converged).

    Coefficients are the weights followed by the intercept. ``initial_coefs`` must give means in the
    valid range. If ``warm_start`` is given and finite, the fit begins with a line search towards
    it. As in MLlib, the penalty on the deviance is ``reg_param`` times the total working weight
    times the sum of the squared weights.
    """
    label = col(LABEL)
    predictor = col("predictor")
    score, curvature = likelihood.pull_and_curvature(label, predictor)
    working_weight = greatest(curvature, lit(_LEAST_TRUST))
    working_columns = {
        "target": predictor + score / working_weight,
        "trust": working_weight,
    }
    step_size = explode(lit(list(_STEP_LENGTHS)))
    trial_predictor = expr("predictor + length * step")
    aggregates = likelihood.deviance(label, col("moved")), F.sum("trust")

    def line_search(coefs: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the best coefficients towards ``target`` and whether the gain exceeds tolerance."""
        df = train_df.withColumns(
            {
                "predictor": linear_predictor(coefs),
                "step": linear_predictor(target - coefs),
            }
        )
        trials_df = df.withColumn("trust", working_weight).withColumn(
            "length", step_size
        )
        totals = (
            trials_df.withColumn("moved", trial_predictor)
            .groupBy("length")
            .agg(*aggregates)
            .collect()
        )
        step_sizes, deviances, weight_sums = np.array(sorted(totals), dtype=float).T
        candidates = coefs + np.outer(step_sizes, target - coefs)
        losses = deviances + reg_param * weight_sums * (candidates[:, :-1] ** 2).sum(
            axis=1
        )
        best_index = np.nanargmin(losses)
        return candidates[best_index], losses[0] - losses[
            best_index
        ] > _TOLERANCE * abs(losses[0])

    coefs = (
        initial_coefs
        if warm_start is None or not np.isfinite(warm_start).all()
        else line_search(initial_coefs, warm_start)[0]
    )
    for iteration in range(1, max_iter + 1):
        working_df = train_df.withColumn(
            "predictor", linear_predictor(coefs)
        ).withColumns(working_columns)
        coefs, improved = line_search(coefs, _fit_weighted_ridge(working_df, reg_param))
        if not improved:
            return coefs, iteration, True
    return coefs, max_iter, False


def get_coefficients(model: Model) -> np.ndarray:
    """Return a fitted model's weights followed by its intercept."""
    return np.append(model.coefficients.toArray(), model.intercept)


def linear_predictor(coefs: np.ndarray) -> Column:
    """Return the dot product of ``features`` and the weights, plus the intercept."""
    # Use a SQL expression so it takes one JVM call regardless of the number of weights.
    *weights, intercept = (f"{coef!r}D" for coef in coefs.tolist())
    vector = unwrap_udt(FEATURES)
    weight_array = expr(f"array({', '.join(weights)})")
    products = transform(
        vector["values"],
        lambda x, i: x * weight_array[coalesce(get(vector["indices"], i), i)],
    )
    return aggregate(products, expr(intercept), lambda acc, x: acc + x)


def _fit_weighted_ridge(working_df: DataFrame, reg_param: float) -> np.ndarray:
    if reg_param:
        # Unlike its IRLS, MLlib's least squares divides the penalty by the label's stddev.
        mean, mean_square = (
            expr(f"sum(trust * pow(target, {n})) / sum(trust)") for n in (1, 2)
        )
        reg_param *= working_df.agg(sqrt(F.abs(mean_square - mean * mean))).first()[0]
    regression = LinearRegression(
        labelCol="target",
        weightCol="trust",
        regParam=reg_param,
        standardization=False,
        solver="normal",
    )
    return get_coefficients(regression.fit(working_df))
