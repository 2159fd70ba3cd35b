"""Model metrics as aggregate expressions, so one scan can evaluate many models and groups.

Each metric takes the label and a model output column, and returns null for empty input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(F.pow(label - prediction, 2)))


def accuracy(label: Column, prediction: Column) -> Column:
    """Compute the fraction of correct predictions."""
    return avg((label == prediction).cast("double"))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Compute mean natural-log loss for 0/1 labels. Log-odds keep confident errors finite."""
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return avg(softplus - label * log_odds)


def binomial_deviance(label: Column, mean: Column) -> Column:
    """Compute the total binomial deviance for proportions between 0 and 1."""
    return 2 * F.sum(
        _times_log_ratio(label, mean) + _times_log_ratio(1 - label, 1 - mean)
    )


def tweedie_deviance(label: Column, mean: Column, power: float) -> Column:
    """Compute the total deviance for variance ``mean ** power``: 0 Gaussian, 1 Poisson, 2 gamma."""
    if power == 0:
        return F.sum(F.pow(label - mean, 2))
    if power == 1:
        half_deviance = _times_log_ratio(label, mean) - label + mean
    elif power == 2:
        ratio = try_divide(label, mean)
        half_deviance = ratio - 1 - log(ratio)
    else:
        half_deviance = (
            F.pow(label, 2 - power) / ((1 - power) * (2 - power))
            - label * F.pow(mean, 1 - power) / (1 - power)
            + F.pow(mean, 2 - power) / (2 - power)
        )
    return 2 * F.sum(half_deviance)


def _times_log_ratio(value: Column, mean: Column) -> Column:
    """Return ``value * ln(value / mean)``, or 0 when ``value`` is 0."""
    return when(value == 0, 0.0).otherwise(value * log(try_divide(value, mean)))
