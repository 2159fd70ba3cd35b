"""Standardizing continuous columns using statistics from the training data."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_samp, struct

from tallyfit.functions.names import column, quote


def standardized_name(name: str) -> str:
    """Return the output column name for a column's standardized values."""
    return f"{name}_z"


def fit_standardizer(train_df: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a stage that adds z-scores as ``<name>_z``, using the training mean and sample stddev.

    A column that is constant in training yields 0. Unlike ``StandardScaler``, the stage keeps
    separate, named columns and is saved with a model as plain SQL arithmetic.
    """
    statistics = (
        # Rounding can give a constant column a tiny nonzero stddev, so compare min and max.
        struct(avg(value), stddev_samp(value), F.min(value) < F.max(value))
        for value in (column(name).cast("double") for name in columns)
    )
    scaled_exprs = []
    for name, (mean, stddev, has_variance) in zip(
        columns, train_df.agg(*statistics).first()
    ):
        z_score = "double(0)"
        if has_variance and stddev:
            z_score = f"({quote(name)} - double('{mean!r}')) / double('{stddev!r}')"
        scaled_exprs.append(f"{z_score} AS {quote(standardized_name(name))}")
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
    )


def standardize(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<name>_z`` to ``df``, using the mean and standard deviation from ``train_df``."""
    return fit_standardizer(train_df, columns).transform(df)
