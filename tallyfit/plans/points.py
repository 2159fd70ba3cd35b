"""Matrix and classification jobs on the vectors in ``labeled_points`` and ``embeddings``."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.models.experiment import fit_pipeline
from tallyfit.models.logistic import Penalty, logistic, score_binary
from tallyfit.operators import matrix
from tallyfit.operators.profile import profile_matrix
from tallyfit.sources.tables import read_table

KEY = "point_id"


def points_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid vector to dense format."""
    return matrix.to_dense(_read_points(spark, data_dir)).select(
        KEY, "label", "features"
    )


def points_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid vector to sparse format: its width and nonzero indices and values."""
    sparse_df = matrix.to_sparse(_read_points(spark, data_dir))
    return sparse_df.select(
        KEY, "label", col("dim").alias("width"), "indices", "entries"
    )


def points_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the matrix whose rows are the valid vectors."""
    return matrix.compute_matrix_shape(_read_points(spark, data_dir))


def matrix_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the embedding matrix."""
    return profile_matrix(read_table(spark, data_dir, "embeddings"), col("embedding"))


def points_sparse_classifier(
    spark: SparkSession,
    data_dir: str,
    width: int = 32,
    reg: float = 0.01,
    mix: float = 0.5,
) -> DataFrame:
    """Train an elastic-net classifier on labeled vectors and score all vectors of that width."""
    points = matrix.pack(_read_points(spark, data_dir), width)
    labeled_df = points.filter(col("label").isin(0, 1))
    model = fit_pipeline(
        labeled_df, "label", PipelineModel([]), logistic(Penalty(reg, mix))
    )
    return score_binary(model, points).select(KEY, "probability", "prediction")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_points")
