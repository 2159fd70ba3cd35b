"""GLM likelihoods as column expressions of the linear predictor.

Computing from the linear predictor preserves precision when a row's mean is too close to 0 or 1
to represent as a double.
"""

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    tanh,
    when,
    zeroifnull,
)

from tallyfit.functions import metrics

# Bound on the predictor's magnitude that keeps exp() from underflowing or overflowing.
_MAX_EXPONENT = 700.0

# Chebyshev fit of ln(erfc(z) / t) + z^2 in ascending powers of t = 2 / (2 + z), accurate to 1.2e-7.
_ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


@dataclass(frozen=True)
class PowerLikelihood:
    """Likelihood with a power variance function and a power link; link power 0 is the log link."""

    variance_power: float
    link_power: float

    def predictor_of(self, mean: float) -> float | None:
        """Apply the link function to ``mean``, or return None if it is out of range."""
        if mean <= 0:
            return None
        return mean ** self.link_power if self.link_power else math.log(mean)

    def deviance(self, label: Column, predictor: Column) -> Column:
        """Return an aggregate expression for the total deviance; null if any mean is out of range."""
        is_valid = (
            F.min(predictor) > 0
            if self.link_power
            else F.max(F.abs(predictor)) < _MAX_EXPONENT
        )
        total = metrics.tweedie_deviance(
            label, self._mean(predictor), self.variance_power
        )
        return (
            total
            if (self.variance_power, self.link_power) == (0, 1)
            else when(is_valid, total)
        )

    def pull_and_curvature(
        self, label: Column, predictor: Column
    ) -> tuple[Column, Column]:
        """Return the per-row score (log-likelihood gradient) and expected Fisher information."""
        mean = self._mean(predictor)
        mean_derivative = (
            mean / (self.link_power * predictor) if self.link_power else mean
        )
        score_factor = mean_derivative * mean**-self.variance_power
        return (label - mean) * score_factor, mean_derivative * score_factor

    def _mean(self, predictor: Column) -> Column:
        return (
            F.pow(predictor, 1 / self.link_power) if self.link_power else exp(predictor)
        )


@dataclass(frozen=True)
class BinomialLikelihood:
    """Binomial likelihood for proportions with a logit, probit or cloglog link."""

    link: str

    def predictor_of(self, mean: float) -> float | None:
        """Apply the link function to ``mean``, or return None if it is out of range."""
        if not 0 < mean < 1:
            return None
        if self.link == "probit":
            return NormalDist().inv_cdf(mean)
        return math.log(
            mean / (1 - mean) if self.link == "logit" else -math.log1p(-mean)
        )

    def deviance(self, label: Column, predictor: Column) -> Column:
        """Return an aggregate expression for the total deviance."""
        log_p1, log_p0, _, _ = self._logs(predictor)
        saturated_loglik = zeroifnull(label * log(label) + (1 - label) * log(1 - label))
        return 2 * F.sum(saturated_loglik - label * log_p1 - (1 - label) * log_p0)

    def pull_and_curvature(
        self, label: Column, predictor: Column
    ) -> tuple[Column, Column]:
        """Return the per-row score (log-likelihood gradient) and observed information.

        Expected information would give almost no weight to confidently misclassified rows.
        """
        log_p1, log_p0, log_pdf, log_pdf_grad = self._logs(predictor)
        reverse_hazard = exp(log_pdf - log_p1)
        hazard = exp(log_pdf - log_p0)
        information = label * reverse_hazard * (reverse_hazard - log_pdf_grad) + (
            1 - label
        ) * hazard * (hazard + log_pdf_grad)
        return label * reverse_hazard - (1 - label) * hazard, information

    def _logs(self, x: Column) -> tuple[Column, Column, Column, Column]:
        """Return ``log(p)``, ``log(1 - p)``, ``log(p')`` and ``d/dx log(p')`` for the mean ``p(x)``."""
        if self.link == "logit":
            log_normalizer = log1p(exp(-F.abs(x)))
            log_p1, log_p0 = (
                least(logit, lit(0.0)) - log_normalizer for logit in (x, -x)
            )
            return log_p1, log_p0, log_p1 + log_p0, -tanh(x / 2)
        if self.link == "probit":
            return (
                _log_normal_cdf(x),
                _log_normal_cdf(-x),
                -(x * x + math.log(math.tau)) / 2,
                -x,
            )
        x = greatest(least(x, lit(25.0)), lit(-_MAX_EXPONENT))
        return log(-expm1(-exp(x))), -exp(x), x - exp(x), -expm1(x)


Likelihood = PowerLikelihood | BinomialLikelihood


def _log_normal_cdf(x: Column) -> Column:
    t = 2 / (2 + F.abs(x) / math.sqrt(2))
    polynomial = reduce(lambda acc, coef: acc * t + coef, reversed(_ERFC_COEFFICIENTS))
    log_tail = log(t / 2) - x * x / 2 + polynomial
    return when(x < 0, log_tail).otherwise(log1p(-exp(log_tail)))
