"""Linear regression as reusable MLlib models, with solver and feature scaling comparisons."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tallyfit.functions.names import column
from tallyfit.models import glm
from tallyfit.models.evaluation import RMSE, ROWS, Scores
from tallyfit.models.experiment import Experiment, fit_pipeline, prepare, side_by_side
from tallyfit.models.features import fit_features
from tallyfit.operators.split import SIDE, get_training_rows
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import cached

Fitter = Callable[[Experiment], Model]


def linear(
    reg: float = 0.0, mix: float = 0.0, max_iter: int = 500, solver: str = "auto"
) -> LinearRegression:
    """Build a least-squares estimator with elastic net strength ``reg`` and L1 ratio ``mix``.

    The ``auto`` solver fits up to 4,096 features in one scan by solving the normal equations with
    Cholesky, or with OWL-QN if there is an L1 term. ``l-bfgs`` scans the data on every iteration.
    """
    # The default tolerance stops early along the nearly flat directions of correlated features.
    return LinearRegression(
        regParam=reg, elasticNetParam=mix, maxIter=max_iter, solver=solver, tol=1e-9
    )


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    reg: float = 0.0,
    mix: float = 0.0,
    categorical: Sequence[str] = (),
) -> PipelineModel:
    """Fit a pipeline of feature preprocessing and a linear model with an intercept."""
    return fit_pipeline(
        train_df, label, fit_features(train_df, features, categorical), linear(reg, mix)
    )


def linear_fitter(reg: float, mix: float = 0.0, **options) -> Fitter:
    """Return a callable that fits ``linear`` on an experiment, for model comparisons."""
    return lambda experiment: experiment.fit(linear(reg, mix, **options))


def glm_fitter(family: glm.Family, reg: float, max_iter: int = glm.MAX_ITER) -> Fitter:
    """Return a callable that fits a GLM with its default link, for model comparisons."""
    return lambda experiment: glm.fit(experiment, family, reg=reg, max_iter=max_iter)[0]


def compare_solvers(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    reg: float,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Compare train and test RMSE for lasso and elastic net (OWL-QN) and ridge (L-BFGS, IRLS)."""
    fitters = {
        "l1_owlqn": linear_fitter(reg, mix=1.0),
        "elastic_net_owlqn": linear_fitter(reg, mix=0.5),
        "l2_lbfgs": linear_fitter(reg, solver="l-bfgs"),
        "l2_irls": glm_fitter(glm.GAUSSIAN, reg),
    }
    errors = _compute_errors(
        df, label, fit_features(get_training_rows(df), features, categorical), fitters
    )
    results = [
        (setting, scores.get("train_rmse"), scores.get("test_rmse"))
        for setting, scores in errors.items()
    ]
    schema = "setting string, train_rmse double, test_rmse double"
    return from_rows(df.sparkSession, results, schema)


def compare_scaling(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    continuous: Sequence[str],
    fitters: Mapping[str, Fitter],
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Compare each model's RMSE with and without standardizing the ``continuous`` features.

    The ``categorical`` features are one-hot encoded in both cases.
    """
    with cached(df.select(SIDE, *map(column, [*features, label]))) as cached_df:

        def evaluate_scaling(standardized_cols: Sequence[str]) -> dict[str, Scores]:
            preprocessor = fit_features(
                get_training_rows(cached_df), features, categorical, standardized_cols
            )
            return _compute_errors(cached_df, label, preprocessor, fitters)

        errors_by_scaling = side_by_side(
            df.sparkSession, evaluate_scaling, [(), continuous]
        )
    results = [
        (
            name,
            scaled,
            scores["test_rows"] or 0,
            scores.get("train_rmse"),
            scores.get("test_rmse"),
        )
        for scaled, errors in zip((False, True), errors_by_scaling)
        for name, scores in errors.items()
    ]
    schema = "model string, standardized boolean, test_rows bigint, train_rmse double, test_rmse double"
    return from_rows(df.sparkSession, results, schema)


def _compute_errors(
    df: DataFrame,
    label: str,
    preprocessor: PipelineModel,
    fitters: Mapping[str, Fitter],
) -> dict[str, Scores]:
    """Return each model's row count and RMSE per split, omitting RMSE if there is no training data."""
    with prepare(df, label, preprocessor) as experiment:
        models = experiment.side_by_side(
            lambda fitter: fitter(experiment), fitters.values()
        )
        metrics = [ROWS, RMSE] if experiment.train_rows else [ROWS]
        return dict(zip(fitters, experiment.measure(models, *metrics)))
