"""Default and payment models for credit card accounts, from a CSV or the ``card_accounts`` table."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.functions import metrics
from tallyfit.functions.numbers import all_finite
from tallyfit.models import glm
from tallyfit.models.inspection import LinearFunction, coefficients
from tallyfit.models.logistic import Penalty, fit_logistic, score_binary
from tallyfit.operators.categories import add_string_indices
from tallyfit.operators.columns import cast_numbers
from tallyfit.operators.rows import filter_without_pushdown
from tallyfit.operators.split import (
    DEFAULT_SEED,
    SIDE,
    get_test_rows,
    get_training_rows,
    with_train_test_split,
)
from tallyfit.operators.validation import with_integer_key
from tallyfit.sources.csv import read_csv
from tallyfit.sources.tables import read_table, write_report, write_table
from tallyfit.sources.workspace import cached

KEY = "account_id"
CATEGORIES = ("education", "marital_status", "card_product")
AMOUNTS = ("credit_limit", "age", "months_late", "bill_amount", "paid_amount")
PAYMENT_FEATURES = ("credit_limit", "age", "months_late")
PAYMENT = "paid_amount"
DEFAULTED = "defaulted"
TRAIN_SHARE = 0.7
MAX_ITER = 50


def card_random_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each account to the training or test split, deterministically for a given seed."""
    return with_train_test_split(
        _read_accounts(spark, data_dir).select(KEY), KEY, train_share, seed
    )


def card_category_index(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Index the categorical columns by descending frequency in the training set."""
    split_df = with_train_test_split(
        _read_accounts(spark, data_dir), KEY, train_share, seed
    )
    return add_string_indices(split_df, get_training_rows(split_df), CATEGORIES).select(
        KEY,
        SIDE,
        "education_index",
        col("marital_status_index").alias("marital_index"),
        col("card_product_index").alias("product_index"),
    )


def card_default_classifier(
    spark: SparkSession,
    csv_path: str,
    output: str,
    multiline: bool = False,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict default for both splits from the numeric and categorical features in a CSV.

    Writes scores to ``<output>/scores`` and per-split accuracy to ``<output>/accuracy``. Records
    with an invalid ID are quarantined in ``<output>/quarantine``.
    """
    accounts_df = read_csv(spark, csv_path, multiline=multiline)
    keyed_df = with_integer_key(accounts_df, KEY, f"{output}/quarantine")
    with cached(
        _split_labeled_accounts(
            cast_numbers(keyed_df, [*AMOUNTS, DEFAULTED]), train_share, seed
        )
    ) as split_df:
        scored_df = score_binary(
            _fit_default_model(split_df, Penalty()), split_df
        ).select(KEY, SIDE, col(DEFAULTED).cast("int"), "probability", "prediction")
        stored_df = write_table(scored_df, f"{output}/scores")
    accuracy = metrics.accuracy(col(DEFAULTED), col("prediction")).alias("accuracy")
    write_report(stored_df.groupBy(SIDE).agg(accuracy), f"{output}/accuracy")
    return stored_df


def card_default_factors(
    spark: SparkSession,
    data_dir: str,
    reg: float = 0.01,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the effect of each numeric feature and category on the log-odds of default.

    Light L2 regularization keeps the coefficients of rare categories finite.
    """
    split_df = _split_labeled_accounts(
        _read_accounts(spark, data_dir), train_share, seed
    )
    model = _fit_default_model(split_df, Penalty(reg))
    return coefficients(spark, LinearFunction.of(model))


def glm_binomial_links(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare binomial GLMs of default with the logit, probit and cloglog link functions."""
    split_df = _split_labeled_accounts(
        _read_accounts(spark, data_dir), train_share, seed
    )
    return glm.compare_links(split_df, AMOUNTS, DEFAULTED, glm.BINOMIAL)


def glm_tweedie_payments(
    spark: SparkSession,
    data_dir: str,
    variance_power: float = 1.5,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict held-out payments, which are often exactly zero, with a log-link Tweedie model."""
    is_valid = all_finite([*PAYMENT_FEATURES, PAYMENT]) & (col(PAYMENT) >= 0)
    split_df = with_train_test_split(
        _read_accounts(spark, data_dir).filter(is_valid), KEY, train_share, seed
    )
    model = glm.fit_glm(
        get_training_rows(split_df),
        PAYMENT_FEATURES,
        PAYMENT,
        glm.tweedie(variance_power),
    )
    return model.transform(get_test_rows(split_df)).select(KEY, PAYMENT, "prediction")


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_accounts")


def _split_labeled_accounts(
    accounts_df: DataFrame, train_share: float, seed: int
) -> DataFrame:
    valid_df = filter_without_pushdown(
        accounts_df, all_finite(AMOUNTS) & col(DEFAULTED).isin(0, 1)
    )
    return with_train_test_split(valid_df, KEY, train_share, seed)


def _fit_default_model(rows: DataFrame, penalty: Penalty) -> PipelineModel:
    feature_columns = [*AMOUNTS, *CATEGORIES]
    return fit_logistic(
        get_training_rows(rows),
        feature_columns,
        DEFAULTED,
        penalty,
        MAX_ITER,
        CATEGORIES,
    )
