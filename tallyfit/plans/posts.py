"""Text features and classification of the ``train_posts`` and ``new_posts`` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from tallyfit.models.evaluation import confusion_counts
from tallyfit.models.experiment import save_model
from tallyfit.models.inspection import top_tokens
from tallyfit.models.logistic import fit_text_classifier, score_binary
from tallyfit.models.selection import select_slots
from tallyfit.operators import tokens
from tallyfit.operators.rows import repartition_small_scan
from tallyfit.operators.split import (
    DEFAULT_SEED,
    SIDE,
    get_test_rows,
    get_training_rows,
    with_train_test_split,
)
from tallyfit.sources.tables import read_stored_table, read_table, write_table
from tallyfit.sources.workspace import new_scratch_path

TRAIN_TABLE = "train_posts"
NEW_TABLE = "new_posts"
NEW_POSTS_SCHEMA = "post_id bigint, text string"
KEY = "post_id"
TRAIN_SHARE = 0.7


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each new post into lowercase tokens."""
    return tokens.tokenize(read_table(spark, data_dir, NEW_TABLE)).select(KEY, "tokens")


def post_hashed_counts(
    spark: SparkSession, data_dir: str, width: int = tokens.DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Convert each new post to a sparse vector of hashed token counts."""
    posts = read_table(spark, data_dir, NEW_TABLE)
    return tokens.with_hashed_counts(posts, width=width).select(KEY, "slots", "counts")


def document_hash_collisions(
    spark: SparkSession,
    data_dir: str,
    table: str = "documents",
    widths: Sequence[int] = (1024, 16_384, 262_144),
) -> DataFrame:
    """Count token hash collisions at each width to help choose the number of features."""
    return tokens.count_hash_collisions(
        repartition_small_scan(read_table(spark, data_dir, table).select("text")),
        widths,
    )


def post_classifier(
    spark: SparkSession,
    data_dir: str,
    train_table: str = TRAIN_TABLE,
    new_table: str = NEW_TABLE,
) -> DataFrame:
    """Train on the labeled posts and predict a probability and label for each new post."""
    model = fit_text_classifier(read_table(spark, data_dir, train_table))
    predictions = score_binary(model, read_table(spark, data_dir, new_table))
    return predictions.select(KEY, "probability", "prediction")


def post_train_model(
    spark: SparkSession, data_dir: str, model_path: str, train_table: str = TRAIN_TABLE
) -> None:
    """Train on the labeled posts and save the model for streaming inference."""
    save_model(
        spark, fit_text_classifier(read_table(spark, data_dir, train_table)), model_path
    )


def post_holdout_accuracy(
    spark: SparkSession,
    data_dir: str,
    train_table: str = TRAIN_TABLE,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the classifier's confusion matrix counts and accuracy on held-out labeled posts."""
    posts = with_train_test_split(
        _read_labeled_posts(spark, data_dir, train_table), KEY, train_share, seed
    )
    predictions = score_binary(
        fit_text_classifier(get_training_rows(posts)), get_test_rows(posts)
    )

    split_window = Window.partitionBy(SIDE)
    correct_count = F.sum(when(col("label") == col("prediction"), col("rows")))
    return get_test_rows(confusion_counts(predictions)).select(
        "label",
        "prediction",
        col("rows").alias("posts"),
        F.sum("rows").over(Window.partitionBy(SIDE, "label")).alias("label_posts"),
        try_divide(
            correct_count.over(split_window), F.sum("rows").over(split_window)
        ).alias("accuracy"),
    )


def post_top_tokens(
    spark: SparkSession, data_dir: str, train_table: str = TRAIN_TABLE, k: int = 50
) -> DataFrame:
    """Return the tokens that hash to the ``k`` features with the largest classifier weights."""
    labeled_df = _read_labeled_posts(spark, data_dir, train_table)
    return top_tokens(fit_text_classifier(labeled_df), labeled_df, k)


def post_influential_tokens(
    spark: SparkSession, data_dir: str, train_table: str = TRAIN_TABLE, k: int = 50
) -> DataFrame:
    """Return the top tokens by standardized weight, so that rare tokens don't dominate."""
    labeled_df = _read_labeled_posts(spark, data_dir, train_table)
    return top_tokens(fit_text_classifier(labeled_df), labeled_df, k, standardized=True)


def post_store_counts(
    spark: SparkSession,
    data_dir: str,
    counts_path: str,
    train_table: str = TRAIN_TABLE,
    width: int = tokens.DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Write the labeled posts as hashed counts: ``label``, ``dim``, ``indices`` and ``entries``."""
    hashed_df = tokens.with_hashed_counts(
        _read_labeled_posts(spark, data_dir, train_table), width=width
    )
    counts_df = hashed_df.select("label", lit(width), "slots", "counts")
    return write_table(
        counts_df.toDF("label", "dim", "indices", "entries"), counts_path
    )


def post_select_slots(
    spark: SparkSession, counts_path: str, reg: float = 0.01
) -> DataFrame:
    """Train an L1 classifier on any stored table of sparse counts and return feature weights."""
    return select_slots(read_stored_table(spark, counts_path), reg).withColumnRenamed(
        "rows", "posts"
    )


def post_sparse_selection(
    spark: SparkSession, data_dir: str, output: str | None = None, reg: float = 0.01
) -> DataFrame:
    """Write the posts' hashed counts to ``<output>/counts`` and run feature selection on them."""
    counts_path = f"{output or new_scratch_path(spark, 'post-selection')}/counts"
    post_store_counts(spark, data_dir, counts_path)
    return post_select_slots(spark, counts_path, reg)


def _read_labeled_posts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).filter(col("label").isin(0, 1))
