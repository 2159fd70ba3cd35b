"""Deterministic, hash-based train/test splits and cross-validation folds.

``DataFrame.randomSplit`` returns different rows for the same seed when the partitioning changes.
Here each row is assigned by a hash of the seed and its key, so the result is stable across clusters
and retries, duplicate rows land in the same split, and no sort or shuffle is needed.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from tallyfit.functions.names import column

SIDE, TRAIN, TEST = "side", "train", "test"
FOLD = "fold"
DEFAULT_SEED = 42
_HASH_RANGE = 2**32


def hash_key(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash ``seed:key`` to a uniform integer below 2^32, using the first eight MD5 hex digits."""
    digest = md5(concat_ws(":", lit(str(seed)), column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def with_train_test_split(
    df: DataFrame, key: str, train_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``side``: ``train`` for about ``train_share`` of the keys and ``test`` for the rest."""
    if not 0 <= train_share <= 1:
        raise ValueError("train_share must lie between 0 and 1")
    is_train = hash_key(key, seed) / _HASH_RANGE < train_share
    return df.withColumn(SIDE, when(is_train, TRAIN).otherwise(TEST))


def with_fold(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a cross-validation ``fold`` from 0 to ``num_folds - 1``."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    return df.withColumn(FOLD, (hash_key(key, seed) % num_folds).cast("int"))


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``side`` is ``train``."""
    return df.filter(col(SIDE) == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``side`` is ``test``."""
    return df.filter(col(SIDE) == TEST)


def split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int = DEFAULT_SEED,
    key: str | None = None,
) -> list[DataFrame]:
    """Split the rows into disjoint DataFrames in proportion to ``weights``.

    Without a ``key`` this uses ``randomSplit``, reproducible only under the same partitioning.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must not be negative, nor all zero")
    if key is None:
        return df.randomSplit([float(weight) for weight in weights], seed)
    normalized_hash = hash_key(key, seed) / _HASH_RANGE
    cumulative_weights = list(accumulate(weights, initial=0))
    bounds = pairwise(total / cumulative_weights[-1] for total in cumulative_weights)
    return [
        df.filter((normalized_hash >= low) & (normalized_hash < high))
        for low, high in bounds
    ]
