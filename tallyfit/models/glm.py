"""Generalized linear models: Gaussian, binomial, Poisson, gamma and Tweedie."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.ml import Model, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tallyfit.functions import metrics
from tallyfit.models.damped_fit import fit_damped, linear_predictor, get_coefficients
from tallyfit.models.evaluation import LABEL, RMSE
from tallyfit.models.experiment import (
    Experiment,
    build_model_from_weights,
    prepare,
    side_by_side,
)
from tallyfit.models.features import fit_features
from tallyfit.models.likelihood import BinomialLikelihood, Likelihood, PowerLikelihood
from tallyfit.operators.split import get_training_rows
from tallyfit.sources.tables import from_rows

logger = logging.getLogger(__name__)

# A link function name, or a link power for the Tweedie family; power 0 is the log link.
Link = str | float

MAX_ITER = 50

# MLlib's feature limit for IRLS, which solves an n_features x n_features system per iteration.
MAX_FEATURES = 4096

# Exponents of the named power links.
_LINK_POWERS = {"identity": 1.0, "sqrt": 0.5, "log": 0.0, "inverse": -1.0}

# MLlib clamps a predicted mean to this value when it falls below the family's valid range.
_CLAMPED_MEAN = 1e-16

# A predicted probability whose absolute error reaches this threshold has lost most of its precision.
_ALMOST_ONE = 1 - 1e-10

# Substrings of the errors MLlib raises when IRLS leaves the domain of the link or weight function.
_DIVERGENCE_MESSAGES = (
    "requirement failed",
    "assertion failed",
    "breeze.optimize",
    "SingularMatrix",
)


class DivergenceError(ArithmeticError):
    """Raised when a fit fails for numerical reasons."""


@dataclass(frozen=True)
class Family:
    """A label distribution and its supported links; the first link is the default.

    For every family except binomial, the variance function is ``mean ** variance_power``.
    """

    name: str
    links: tuple[Link, ...]
    variance_power: float | None

    def estimator(
        self, link: Link | None = None, reg: float = 0.0, max_iter: int = MAX_ITER
    ) -> GeneralizedLinearRegression:
        """Build an IRLS estimator with L2 penalty ``reg``. Each iteration scans the data once."""
        link = self.links[0] if link is None else link
        if self.name == "tweedie":
            family_params = {"variancePower": self.variance_power, "linkPower": link}
        elif link in self.links:
            family_params = {"link": link}
        else:
            raise ValueError(
                f"the {self.name} family takes the links {self.links}, not {link!r}"
            )
        # The tolerance applies to unscaled weights, which are tiny for large features and inverse links.
        return GeneralizedLinearRegression(
            family=self.name, regParam=reg, maxIter=max_iter, tol=1e-8, **family_params
        )

    def check_labels(self, experiment: Experiment, link: Link) -> None:
        """Raise ``ValueError`` if a training label is out of range for the family and link."""
        if experiment.label_range is None:
            return
        low, high = experiment.label_range
        if self.variance_power is None:
            is_valid = low >= 0 and high <= 1
            requirement = "between 0 and 1"
        elif 1 <= self.variance_power < 2:
            is_valid, requirement = low >= 0, "zero or more"
        elif self.variance_power >= 2 or _link_power(link) != 1:
            is_valid, requirement = low > 0, "positive"
        else:
            return
        if not is_valid:
            raise ValueError(
                f"{self.name} labels must be {requirement}, but run from {low} to {high}"
            )

    def likelihood(self, link: Link) -> Likelihood:
        """Return this family's likelihood for the given link."""
        if self.variance_power is None:
            return BinomialLikelihood(link)
        return PowerLikelihood(self.variance_power, _link_power(link))

    def deviance(self, label: Column, mean: Column) -> Column:
        """Return an aggregate expression for the total deviance of the fitted means."""
        if self.variance_power is None:
            return metrics.binomial_deviance(label, mean)
        return metrics.tweedie_deviance(label, mean, self.variance_power)


GAUSSIAN = Family("gaussian", ("identity", "log", "inverse"), 0.0)
BINOMIAL = Family("binomial", ("logit", "probit", "cloglog"), None)
POISSON = Family("poisson", ("log", "identity", "sqrt"), 1.0)
GAMMA = Family("gamma", ("inverse", "identity", "log"), 2.0)


def tweedie(variance_power: float, link_powers: Sequence[float] = (0.0,)) -> Family:
    """Build a Tweedie family. Powers between 1 and 2 suit non-negative labels with many zeros."""
    return Family("tweedie", tuple(link_powers), variance_power)


def fit(
    experiment: Experiment,
    family: Family,
    link: Link | None = None,
    reg: float = 0.0,
    max_iter: int = MAX_ITER,
) -> tuple[Model, int]:
    """Fit a GLM on the training split and return the model and its iteration count.

    All GLM fits use this function. MLlib's IRLS runs for up to half of ``max_iter``. If it diverges,
    clamps a mean or hits that limit, the damped solver runs for the remaining iterations.
    Raises ``ValueError`` for out-of-range labels or too many features.
    """
    link = family.links[0] if link is None else link
    family.check_labels(experiment, link)
    if experiment.width > MAX_FEATURES:
        raise ValueError(
            f"a generalized linear model takes at most {MAX_FEATURES} features, indicators "
            f"included, but there are {experiment.width}; linear and logistic models take more"
        )
    irls_max_iter = (max_iter + 1) // 2
    estimator = family.estimator(link, reg, irls_max_iter)
    if not experiment.train_rows or (
        family.variance_power == 0 and _link_power(link) == 1
    ):
        return experiment.fit_counting_iterations(estimator)

    try:
        with _divergence_as_error():
            model, irls_iters = experiment.fit_counting_iterations(estimator)
        if irls_iters < irls_max_iter and not _has_clamped_mean(
            experiment, model, link
        ):
            return model, irls_iters
        warm_start = get_coefficients(model)
    except DivergenceError:
        warm_start, irls_iters = None, irls_max_iter

    train_df = get_training_rows(experiment.vectors)
    likelihood = family.likelihood(link)
    intercept = likelihood.predictor_of(train_df.agg(avg(LABEL)).first()[0])
    if intercept is None:
        if warm_start is None:
            raise DivergenceError("all labels lie at the end of their range")
        logger.warning(
            "the %s fit has no optimum, since all labels are the same", family.name
        )
        return model, irls_iters
    initial_coefs = np.append(np.zeros(experiment.width), intercept)
    with _divergence_as_error():
        coefs, damped_iters, converged = fit_damped(
            train_df, likelihood, initial_coefs, warm_start, reg, max_iter - irls_iters
        )
    if not converged:
        logger.warning(
            "the %s fit under the %s link did not converge", family.name, link
        )
    return (
        build_model_from_weights(estimator, Vectors.dense(coefs[:-1]), coefs[-1]),
        irls_iters + damped_iters,
    )


def fit_glm(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    family: Family,
    link: Link | None = None,
    reg: float = 0.0,
    categorical: Sequence[str] = (),
    max_iter: int = MAX_ITER,
) -> PipelineModel:
    """Validate the labels and fit a pipeline of feature preprocessing and a GLM with an intercept."""
    preprocessor = fit_features(train_df, features, categorical)
    with prepare(train_df, label, preprocessor, is_split=False) as experiment:
        model, _ = fit(experiment, family, link, reg, max_iter)
    return experiment.pipeline(model)


def compare_links(
    df: DataFrame, features: Sequence[str], label: str, family: Family
) -> DataFrame:
    """Return the training deviance, test RMSE and iteration count of an unregularized fit per link.

    Links that cannot be fitted are included with null metrics.
    """
    spark = df.sparkSession
    results = dict.fromkeys(family.links, (None, None, None))
    with prepare(
        df, label, fit_features(get_training_rows(df), features)
    ) as experiment:
        attempts = side_by_side(
            spark, partial(_try_fit, experiment, family), family.links
        )
        if fits := {
            link: fitted for link, fitted in zip(family.links, attempts) if fitted
        }:
            model_scores = experiment.measure(
                [model for model, _ in fits.values()], RMSE
            )
            deviance_exprs = (
                family.likelihood(link).deviance(col(LABEL), col(f"predictor_{i}"))
                for i, link in enumerate(fits)
            )
            predictors = {
                f"predictor_{i}": linear_predictor(get_coefficients(model))
                for i, (model, _) in enumerate(fits.values())
            }
            deviances = (
                get_training_rows(experiment.vectors)
                .withColumns(predictors)
                .agg(*deviance_exprs)
                .first()
            )
            for (link, (_, iterations)), deviance, scores in zip(
                fits.items(), deviances, model_scores
            ):
                results[link] = (deviance, scores["test_rmse"], iterations)
    schema = "link string, train_deviance double, test_rmse double, iterations int"
    return from_rows(
        spark, [(str(link), *values) for link, values in results.items()], schema
    )


def _link_power(link: Link) -> float | None:
    return _LINK_POWERS.get(link) if isinstance(link, str) else link


def _try_fit(
    experiment: Experiment, family: Family, link: Link
) -> tuple[Model, int] | None:
    try:
        return fit(experiment, family, link) if experiment.train_rows else None
    except DivergenceError:
        logger.warning(
            "the %s fit under the %s link diverged", family.name, link, exc_info=True
        )
        return None


def _has_clamped_mean(experiment: Experiment, model: Model, link: Link) -> bool:
    """Return whether MLlib clamped any training row's mean. The log link needs no clamping."""
    if not np.isfinite(get_coefficients(model)).all():
        return True
    if _link_power(link) == 0:
        return False
    if link in BINOMIAL.links:
        is_clamped = F.max(F.abs(col(LABEL) - col("prediction"))) >= _ALMOST_ONE
    else:
        is_clamped = F.min("prediction") <= _CLAMPED_MEAN
    return (
        model.transform(get_training_rows(experiment.vectors))
        .agg(is_clamped)
        .first()[0]
    )


@contextmanager
def _divergence_as_error() -> Iterator[None]:
    """Raise numerical failures as ``DivergenceError``; propagate others, such as cluster errors."""
    try:
        yield
    except (IllegalArgumentException, Py4JJavaError) as error:
        if any(message in str(error) for message in _DIVERGENCE_MESSAGES):
            raise DivergenceError("the fit left the range of its link") from error
        raise
