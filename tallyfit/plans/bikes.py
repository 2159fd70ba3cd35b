"""Model hourly bike rental demand, from an untyped CSV or the string-typed ``bike_hours`` table.

Models use the records with numeric features and a non-negative count. ``casual`` and ``registered``
sum to the label, so they are never used as features. CSV records with an invalid ``instant`` are
excluded from both splits and written to ``quarantine``, if given.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tallyfit.functions import metrics
from tallyfit.models import glm, least_squares, linear
from tallyfit.models.evaluation import RMSE, ROWS, Scores
from tallyfit.models.experiment import prepare, side_by_side
from tallyfit.models.features import fit_features
from tallyfit.models.inspection import LinearFunction, coefficients
from tallyfit.operators.categories import one_hot
from tallyfit.operators.columns import cast_numbers, get_column_range
from tallyfit.operators.rows import filter_without_pushdown, filter_not_null
from tallyfit.operators.scaling import standardize, standardized_name
from tallyfit.operators.split import (
    DEFAULT_SEED,
    SIDE,
    get_test_rows,
    get_training_rows,
    with_train_test_split,
)
from tallyfit.operators.validation import ColumnRule, validate, with_integer_key
from tallyfit.sources.csv import read_csv
from tallyfit.sources.tables import from_rows, read_table
from tallyfit.sources.workspace import cached, new_scratch_path

KEY = "instant"
CODES = ("season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit")
MEASURES = ("temp", "atemp", "hum", "windspeed")
FEATURES = (*CODES, *MEASURES)
WEATHER = ("temp", "hum", "windspeed")
RENTALS = "cnt"
TRAIN_SHARE = 0.7
REG_PARAM = 0.01

VALIDATION_RULES = {
    "season": ColumnRule(1, 4, whole=True),
    "yr": ColumnRule(0, 1, whole=True),
    "mnth": ColumnRule(1, 12, whole=True),
    "hr": ColumnRule(0, 23, whole=True),
    "holiday": ColumnRule(0, 1, whole=True),
    "weekday": ColumnRule(0, 6, whole=True),
    "workingday": ColumnRule(0, 1, whole=True),
    "weathersit": ColumnRule(1, 4, whole=True),
    **dict.fromkeys(MEASURES, ColumnRule(0, 1)),
    "casual": ColumnRule(0, whole=True),
    "registered": ColumnRule(0, whole=True),
    RENTALS: ColumnRule(0, whole=True, sum_of=("casual", "registered")),
}


def bike_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all feature and count columns to double; non-numeric values become null."""
    raw_df = _read_bike_hours(spark, data_dir)
    columns = get_column_range(raw_df, CODES[0], RENTALS)
    return cast_numbers(raw_df.select(KEY, *columns), columns)


def bike_validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count invalid values per column, and write the invalid records to ``<output>/quarantine``."""
    output = output or new_scratch_path(spark, "bike-validation")
    return validate(
        _read_bike_hours(spark, data_dir), VALIDATION_RULES, f"{output}/quarantine"
    )


def bike_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assembled feature vector and the label of each complete record."""
    complete_df = _select_complete_records(
        _read_bike_hours(spark, data_dir), [*FEATURES, RENTALS]
    )
    assembled_df = fit_features(complete_df, FEATURES).transform(complete_df)
    features = vector_to_array(col("features")).alias("features")
    return assembled_df.select(KEY, features, col(RENTALS).alias("label"))


def bike_one_hot(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """One-hot encode the eight categorical columns as a sparse vector, fitted on training rows."""
    split_df = with_train_test_split(
        _select_complete_records(_read_bike_hours(spark, data_dir), CODES),
        KEY,
        train_share,
        seed,
    )
    return one_hot(split_df, get_training_rows(split_df), CODES).select(
        KEY, SIDE, "width", "slots"
    )


def bike_standardized(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Standardize the continuous features of both splits using training set statistics."""
    split_df = with_train_test_split(
        _select_complete_records(_read_bike_hours(spark, data_dir), MEASURES),
        KEY,
        train_share,
        seed,
    )
    scaled_df = standardize(split_df, get_training_rows(split_df), MEASURES)
    return scaled_df.select(KEY, SIDE, *map(standardized_name, MEASURES))


def bike_lasso_path(
    spark: SparkSession,
    data_dir: str,
    mixes: Sequence[float] = (1.0, 0.5),
    strengths: Sequence[float] = (0.01, 1.0, 10.0),
) -> DataFrame:
    """Compute the lasso and elastic-net regularization paths of a linear demand model."""
    demand_df = _prepare_demand(_read_bike_hours(spark, data_dir))
    return least_squares.regularization_path(
        demand_df, FEATURES, RENTALS, mixes, strengths
    )


def bike_demand_factors(
    spark: SparkSession, data_dir: str, reg: float = REG_PARAM
) -> DataFrame:
    """Return the coefficients of a linear demand model fitted on all valid records.

    Each categorical feature uses its largest value as the reference level. A small ridge penalty
    handles collinearity between features such as ``weekday`` and ``workingday``.
    """
    demand_df = _prepare_demand(_read_bike_hours(spark, data_dir))
    model = linear.fit_linear(demand_df, FEATURES, RENTALS, reg, categorical=CODES)
    return coefficients(spark, LinearFunction.of(model))


def bike_errors_by_hour(
    spark: SparkSession,
    data_dir: str,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the Poisson model's test error by hour of day."""
    split_df = with_train_test_split(
        _prepare_demand(_read_bike_hours(spark, data_dir)), KEY, train_share, seed
    )
    model = glm.fit_glm(
        get_training_rows(split_df), FEATURES, RENTALS, glm.POISSON, reg=reg
    )
    predictions = model.transform(get_test_rows(split_df))
    return predictions.groupBy("hr").agg(
        count("*").alias("test_rows"),
        avg(RENTALS).alias("mean_actual"),
        avg("prediction").alias("mean_predicted"),
        metrics.rmse(col(RENTALS), col("prediction")).alias("rmse"),
    )


def glm_poisson_links(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare Poisson regressions of rentals on weather under the log, identity and sqrt links."""
    split_df = with_train_test_split(
        _prepare_demand(_read_bike_hours(spark, data_dir), WEATHER),
        KEY,
        train_share,
        seed,
    )
    return glm.compare_links(split_df, WEATHER, RENTALS, glm.POISSON)


def bike_poisson_regression(
    spark: SparkSession,
    csv_path: str,
    reg: float = REG_PARAM,
    multiline: bool = False,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a Poisson demand model on a CSV, and return its coefficients and test RMSE."""
    split_df = with_train_test_split(
        _read_csv_demand(spark, csv_path, multiline, quarantine), KEY, train_share, seed
    )
    linear_function, scores = _fit_and_evaluate_poisson(split_df, reg)
    results = [
        (term, weight, scores["test_rmse"]) for term, weight in linear_function.terms()
    ]
    return from_rows(spark, results, "term string, weight double, test_rmse double")


def bike_poisson_one_hot(
    spark: SparkSession,
    csv_path: str,
    reg: float = REG_PARAM,
    multiline: bool = False,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare Poisson test RMSE under numeric and one-hot encodings of the categorical features."""
    encodings = {"numeric": (), "one_hot": CODES}
    split_df = with_train_test_split(
        _read_csv_demand(spark, csv_path, multiline, quarantine), KEY, train_share, seed
    )
    with cached(split_df):

        def evaluate_encoding(encoding: str) -> tuple:
            _, scores = _fit_and_evaluate_poisson(split_df, reg, encodings[encoding])
            return encoding, scores["test_rows"] or 0, scores["test_rmse"]

        results = side_by_side(spark, evaluate_encoding, encodings)
    return from_rows(
        spark, results, "coding string, test_rows bigint, test_rmse double"
    )


def bike_solver_comparison(
    spark: SparkSession,
    csv_path: str,
    reg: float = REG_PARAM,
    multiline: bool = False,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare lasso, elastic-net and two ridge fits, each with its own optimizer."""
    split_df = with_train_test_split(
        _read_csv_demand(spark, csv_path, multiline, quarantine), KEY, train_share, seed
    )
    return linear.compare_solvers(split_df, FEATURES, RENTALS, reg)


def bike_scaling_comparison(
    spark: SparkSession,
    csv_path: str,
    reg: float = REG_PARAM,
    multiline: bool = False,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare Poisson and linear models with and without standardizing the continuous features."""
    split_df = with_train_test_split(
        _read_csv_demand(spark, csv_path, multiline, quarantine), KEY, train_share, seed
    )
    comparison_df = linear.compare_scaling(
        split_df, FEATURES, RENTALS, MEASURES, _build_demand_fitters(reg)
    )
    return comparison_df.select("model", "standardized", "test_rmse")


def bike_prepared_comparison(
    spark: SparkSession,
    csv_path: str,
    reg: float = REG_PARAM,
    multiline: bool = False,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
    max_iter: int = glm.MAX_ITER,
) -> DataFrame:
    """Compare Poisson and linear models using one-hot encoding, with and without standardization.

    ``max_iter`` limits the number of scans in a Poisson fit. A linear fit needs only one.
    """
    split_df = with_train_test_split(
        _read_csv_demand(spark, csv_path, multiline, quarantine), KEY, train_share, seed
    )
    fitters = _build_demand_fitters(reg, max_iter)
    return linear.compare_scaling(
        split_df, FEATURES, RENTALS, MEASURES, fitters, categorical=CODES
    )


def _read_bike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bike_hours")


def _select_complete_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the key and ``columns`` as doubles, dropping rows with null or non-numeric values."""
    typed_df = cast_numbers(df.select(KEY, *columns), columns)
    return filter_not_null(typed_df, *columns)


def _prepare_demand(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return filter_without_pushdown(
        _select_complete_records(df, [*features, RENTALS]), col(RENTALS) >= 0
    )


def _read_csv_demand(
    spark: SparkSession, csv_path: str, multiline: bool, quarantine: str | None
) -> DataFrame:
    raw_df = read_csv(spark, csv_path, multiline=multiline)
    return _prepare_demand(with_integer_key(raw_df, KEY, quarantine))


def _build_demand_fitters(
    reg: float, max_iter: int = glm.MAX_ITER
) -> dict[str, linear.Fitter]:
    return {
        "poisson": linear.glm_fitter(glm.POISSON, reg, max_iter),
        "l1": linear.linear_fitter(reg, mix=1.0),
        "elastic_net": linear.linear_fitter(reg, mix=0.5),
        "l2": linear.linear_fitter(reg),
    }


def _fit_and_evaluate_poisson(
    rows: DataFrame, reg: float, categorical: Sequence[str] = ()
) -> tuple[LinearFunction, Scores]:
    feature_pipeline = fit_features(get_training_rows(rows), FEATURES, categorical)
    with prepare(rows, RENTALS, feature_pipeline) as experiment:
        model, _ = glm.fit(experiment, glm.POISSON, reg=reg)
        (scores,) = experiment.measure([model], ROWS, RMSE)
    return LinearFunction.of(experiment.pipeline(model)), scores
