"""Means and covariances of numeric columns: the sufficient statistics for a least-squares fit.

One scan computes them for any number of groups, which can then be pooled without rereading rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, posexplode

from tallyfit.functions.names import column
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import cached

# Uncentered sums of products are accurate if each column's sum of squared deviations from its mean
# is at least this fraction of its sum of squares, and is far from underflow.
_LEAST_SHARE, _LEAST_SCATTER = 0.01, 1e-200


@dataclass(frozen=True)
class Moments:
    """The row count, means, ranges and population covariances of a set of columns."""

    names: Sequence[str]
    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_rows(cls, names: Sequence[str], rows: Iterable[Row]) -> "Moments":
        """Build from one group of ``compute_covariance_rows``; empty input gives empty moments."""
        sorted_rows = sorted(rows, key=lambda row: row.position)
        if not sorted_rows:
            zeros = np.zeros(len(names))
            return cls(names, 0, zeros, zeros + np.inf, zeros - np.inf, np.diag(zeros))
        fields = ("mean", "low", "high", "covariances")
        return cls(
            names,
            sorted_rows[0].rows,
            *(np.array([row[f] for row in sorted_rows]) for f in fields)
        )

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column, despite rounding."""
        return np.where(
            self.low < self.high, np.sqrt(np.abs(self.covariance.diagonal())), 0.0
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Return the pooled moments of both sets of rows."""
        count = self.count + other.count
        weight = other.count / count if count else 0.0
        mean_diff = other.mean - self.mean
        within_covariance = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            self.names,
            count,
            self.mean + weight * mean_diff,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            within_covariance + weight * (1 - weight) * np.outer(mean_diff, mean_diff),
        )


def compute_covariance_rows(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the covariance matrix of finite columns, one row per group and column ``position``.

    Also supports streaming DataFrames. Aggregating one matrix row at a time keeps the plan linear
    in the number of columns, and Spark's covariance stays accurate for columns far from zero.
    """
    values = array(*(column(name).cast("double") for name in columns)).alias("values")
    cells_df = df.select(*group_cols, values).select(
        "*", posexplode("values").alias("position", "value")
    )
    covariances = (covar_pop("value", col("values")[i]) for i in range(len(columns)))
    return cells_df.groupBy(*group_cols, "position").agg(
        F.count("*").alias("rows"),
        avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        array(*covariances).alias("covariances"),
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of the given columns over all rows."""
    return Moments.from_rows(columns, compute_covariance_rows(df, columns).collect())


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str, groups: Sequence
) -> list[Moments]:
    """Compute the moments for each listed value of ``group_col`` in one scan."""
    rows_by_group = defaultdict(list)
    for row in compute_covariance_rows(df, columns, [group_col]).collect():
        rows_by_group[row[group_col]].append(row)
    return [Moments.from_rows(columns, rows_by_group[group]) for group in groups]


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns, keyed by their 1-based positions.

    The correlation is null if either column is constant. Tasks sum the outer products of whole
    rows, which for dozens of columns is far cheaper than an aggregate per pair. One pass is enough
    unless a column's offset or scale would lose precision, in which case the products are
    recomputed from standardized values.
    """
    # Prepend a constant 1 so that the Gramian also holds the row count and each column's sum.
    terms = array(lit(1.0), *(column(name).cast("double") for name in columns))
    with cached(df.select(array_to_vector(terms).alias("terms"))) as vectors_df:
        count, sum_squares, scatter = _compute_scatter_matrix(vectors_df, len(columns))
        has_variance = sum_squares != 0
        is_accurate = scatter.diagonal() > np.maximum(
            _LEAST_SHARE * sum_squares, _LEAST_SCATTER
        )
        if not is_accurate[has_variance].all():
            standardized_df, has_variance = _standardize(vectors_df, len(columns))
            _, _, scatter = _compute_scatter_matrix(standardized_df, len(columns))
    norms = np.sqrt(scatter.diagonal())
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = scatter / np.outer(norms, norms)
    results = [
        (
            a + 1,
            b + 1,
            columns[a],
            columns[b],
            corr[a, b] if has_variance[a] and has_variance[b] else None,
            count,
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    schema = (
        "position_a int, position_b int, name_a string, name_b string, "
        "correlation double, rows_used bigint"
    )
    return from_rows(df.sparkSession, results, schema)


def _compute_scatter_matrix(
    vectors_df: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, sums of squares and scatter matrix of ``terms[1:]`` in one pass."""
    # MLlib fails on an empty matrix, so add a row of zeros, which doesn't affect the sums.
    zeros_df = from_rows(
        vectors_df.sparkSession, [([0.0] * (width + 1),)], "terms array<double>"
    )
    padded_df = vectors_df.union(zeros_df.select(array_to_vector(col("terms"))))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(padded_df), numCols=width + 1)
    gramian = matrix.computeGramianMatrix().toArray()
    count = int(gramian[0, 0])
    sums = gramian[0, 1:]
    products = gramian[1:, 1:]
    with np.errstate(over="ignore", invalid="ignore"):
        return (
            count,
            products.diagonal(),
            products - np.outer(sums, sums / max(count, 1)),
        )


def _standardize(vectors_df: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Center and scale ``terms[1:]``, also returning a mask of those with nonzero variance."""
    scaler = StandardScaler(
        withMean=True, withStd=False, inputCol="terms", outputCol="centred"
    )
    # Fit with the constant term set to 0 so that the model leaves the leading 1 unchanged.
    model = scaler.fit(_scale(vectors_df, np.append(0.0, np.ones(width))))
    centered_df = model.transform(vectors_df).select(col("centred").alias("terms"))
    stddev = model.std.toArray()[1:]
    has_variance = stddev > 0
    return (
        _scale(centered_df, np.append(1.0, 1 / np.where(has_variance, stddev, np.inf))),
        has_variance,
    )


def _scale(vectors_df: DataFrame, factors: np.ndarray) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=factors, inputCol="terms", outputCol="scaled"
    )
    return scaler.transform(vectors_df).select(col("scaled").alias("terms"))
