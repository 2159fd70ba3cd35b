"""Model the effect of advertising spend on sales, from a CSV export or the ``ad_markets`` table.

Models use the rows in which all spend and sales values are finite. The train/test split is keyed
by market, so duplicate rows never leak between the training and test sets.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfit.functions.numbers import all_finite
from tallyfit.models import glm, least_squares
from tallyfit.models.inspection import coefficients
from tallyfit.operators.matrix import to_labeled
from tallyfit.operators.moments import compute_moments, compute_moments_by_group
from tallyfit.operators.profile import profile_columns
from tallyfit.operators.split import (
    DEFAULT_SEED,
    SIDE,
    TEST,
    TRAIN,
    get_test_rows,
    with_fold,
    with_train_test_split,
)
from tallyfit.operators.validation import with_integer_key
from tallyfit.sources.csv import read_csv
from tallyfit.sources.tables import read_table, write_report, write_table
from tallyfit.sources.workspace import cached

KEY = "market_id"
MEDIA = ("tv", "radio", "newspaper")
SALES = "units_sold"
SCHEMA = (
    "market_id bigint, tv double, radio double, newspaper double, units_sold double"
)
TRAIN_SHARE = 0.6
RIDGE_STRENGTHS = (0.0, 0.1, 0.2, 0.5)


def ad_csv_profile(spark: SparkSession, csv_path: str) -> DataFrame:
    """Profile the spend and sales columns of a CSV export."""
    return profile_columns(_read_csv_export(spark, csv_path).drop(KEY), [*MEDIA, SALES])


def ad_sales_regression(
    spark: SparkSession,
    csv_path: str,
    output: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit least squares on a CSV export, and return the test predictions with their RMSE.

    Writes the predictions to ``<output>/predictions`` and an input profile to ``<output>/profile``.
    Rows with an invalid key are excluded from both splits and written to ``<output>/quarantine``.
    """
    with cached(_read_csv_export(spark, csv_path)) as markets:
        write_report(profile_columns(markets, [*MEDIA, SALES]), f"{output}/profile")

        split_df = _split_train_test(
            with_integer_key(markets, KEY, f"{output}/quarantine"), train_share, seed
        )
        train_moments, test_moments = compute_moments_by_group(
            split_df, [*MEDIA, SALES], SIDE, [TRAIN, TEST]
        )
        linear_function = least_squares.solve(train_moments)
        test_rmse = lit(least_squares.rmse(linear_function, test_moments)).cast(
            "double"
        )
        predictions = get_test_rows(split_df).select(
            KEY,
            SALES,
            linear_function.value().alias("prediction"),
            test_rmse.alias("test_rmse"),
        )
        return write_table(predictions, f"{output}/predictions")


def ad_ridge_comparison(
    spark: SparkSession,
    csv_path: str,
    strengths: Sequence[float] = RIDGE_STRENGTHS,
    quarantine: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare the sales model's test error across ridge regularization strengths.

    Rows with an invalid key are excluded from both splits and written to ``quarantine``, if given.
    """
    markets = with_integer_key(_read_csv_export(spark, csv_path), KEY, quarantine)
    split_df = _split_train_test(markets, train_share, seed)
    return least_squares.compare_ridge(split_df, MEDIA, SALES, strengths)


def ad_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the total spend and each channel's squared spend for every row."""
    tv, radio, newspaper = map(col, MEDIA)
    squared_cols = ((col(name) * col(name)).alias(f"{name}_squared") for name in MEDIA)
    total_spend = (tv + radio + newspaper).alias("total_spend")
    return _read_markets(spark, data_dir).select(KEY, SALES, total_spend, *squared_cols)


def ad_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid row to a feature vector of spend values, with sales as the label."""
    labeled_df = to_labeled(
        _filter_valid_markets(_read_markets(spark, data_dir)).select(
            KEY, *MEDIA, SALES
        ),
        keep=[KEY],
    )
    return labeled_df.withColumn("features", vector_to_array(col("features")))


def ad_linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the media channels by their least-squares coefficients, fitted on all valid rows."""
    moments = compute_moments(
        _filter_valid_markets(_read_markets(spark, data_dir)), [*MEDIA, SALES]
    )
    return coefficients(spark, least_squares.solve(moments))


def ad_ridge_cross_validation(
    spark: SparkSession,
    data_dir: str,
    strengths: Sequence[float] = RIDGE_STRENGTHS,
    folds: int = 5,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the ridge strength by cross-validation, then refit and evaluate on the test set."""
    split_df = with_fold(
        _split_train_test(_read_markets(spark, data_dir), train_share, seed),
        KEY,
        folds,
        seed,
    )
    return least_squares.cross_validate_ridge(split_df, MEDIA, SALES, strengths, folds)


def glm_gaussian_links(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare Gaussian models of positive sales under the identity, log and inverse links."""
    return _compare_links(spark, data_dir, glm.GAUSSIAN, train_share, seed)


def glm_gamma_links(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare gamma models of positive sales under the inverse, identity and log links."""
    return _compare_links(spark, data_dir, glm.GAMMA, train_share, seed)


def _compare_links(
    spark: SparkSession,
    data_dir: str,
    family: glm.Family,
    train_share: float,
    seed: int,
) -> DataFrame:
    split_df = _split_train_test(
        _read_markets(spark, data_dir).filter(col(SALES) > 0), train_share, seed
    )
    return glm.compare_links(split_df, MEDIA, SALES, family)


def _read_csv_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the CSV export: an unnamed index column, three spend columns and a sales column.

    Columns are mapped by position, regardless of their header names.
    """
    raw_df = read_csv(spark, csv_path, infer=True)
    columns = [KEY, *MEDIA, SALES]
    if len(raw_df.columns) != len(columns):
        raise ValueError(f"expected the columns {columns}, but found {raw_df.columns}")
    # Schema inference falls back to string for a column that is empty or has a malformed value.
    numeric_cols = (col(name).try_cast("double") for name in columns[1:])
    return raw_df.toDF(*columns).select(KEY, *numeric_cols)


def _read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_markets")


def _filter_valid_markets(markets: DataFrame) -> DataFrame:
    return markets.filter(all_finite([*MEDIA, SALES]))


def _split_train_test(markets: DataFrame, train_share: float, seed: int) -> DataFrame:
    return with_train_test_split(_filter_valid_markets(markets), KEY, train_share, seed)
