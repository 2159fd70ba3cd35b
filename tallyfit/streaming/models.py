"""Streaming jobs that score with a saved model or refit a model incrementally."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyfit.functions.numbers import all_finite
from tallyfit.models import least_squares
from tallyfit.models.experiment import load_model
from tallyfit.models.logistic import score_binary
from tallyfit.operators.moments import Moments, compute_covariance_rows
from tallyfit.plans import advertising, posts
from tallyfit.sources import folders
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.tables import from_rows
from tallyfit.streaming.runner import append_to_table, publish_batches, read_inbox


def read_post_inbox(
    spark: SparkSession,
    inbox: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a stream of posts with ``post_id`` and ``text`` columns."""
    return read_inbox(
        spark, inbox, posts.NEW_POSTS_SCHEMA, file_format, files_per_batch
    )


def read_market_inbox(
    spark: SparkSession,
    inbox: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a stream of markets with their advertising spend and sales."""
    return read_inbox(spark, inbox, advertising.SCHEMA, file_format, files_per_batch)


def stream_post_scoring(
    new_posts: DataFrame, output: str, model_path: str, every: str | None = None
) -> DataFrame:
    """Classify posts with a saved model, appending each exactly once to ``<output>/predictions``.

    The output is bound to its initial model; resuming with another raises ``ValueError``.
    """
    spark = new_posts.sparkSession
    model = load_model(new_posts.sparkSession, model_path)
    _bind_output_to_model(spark, output, model)
    scored = score_binary(model, new_posts).select(
        posts.KEY, "probability", "prediction"
    )
    path = f"{output}/predictions"
    append_to_table(scored, path, output, every)
    return spark.read.schema(scored.schema).parquet(path)


def sales_weights_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``stream_regression_refresh`` maintains; it can be read at any time."""
    schema = "term string, weight double, rows_used bigint"
    return KeyedTable(spark, f"{output}/weights", schema, ["term"], max_chain=1)


def stream_regression_refresh(
    markets: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Refit and publish the least-squares sales model over all rows so far after each batch.

    The streaming state is the running covariance matrix, so old rows are never read again.
    """
    spark = markets.sparkSession
    columns = [*advertising.MEDIA, advertising.SALES]
    table = sales_weights_table(spark, output)

    def refit(covariance: DataFrame, batch_number: int) -> bool:
        moments = Moments.from_rows(columns, covariance.collect())
        terms = [
            (*term, moments.count) for term in least_squares.solve(moments).terms()
        ]
        return table.upsert(
            from_rows(spark, terms, table.schema).coalesce(1), batch_number
        )

    covariance = compute_covariance_rows(markets.filter(all_finite(columns)), columns)
    publish_batches(covariance, refit, output, every, mode="complete")
    return table.read()


def _bind_output_to_model(
    spark: SparkSession, output: str, model: PipelineModel
) -> None:
    """Record the model ID in the output, raising ``ValueError`` if it already has another."""
    model_id = model.stages[-1].uid
    conflicting_ids = set(folders.children(spark, f"{output}/model_id")) - {model_id}
    if conflicting_ids:
        raise ValueError(
            f"{output} was started with the model {conflicting_ids.pop()}, not {model_id}"
        )
    folders.create(spark, f"{output}/model_id/{model_id}")
