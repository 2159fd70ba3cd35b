"""Fit multiple models on feature vectors that are prepared and cached once."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vector, Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    unwrap_udt,
    zeroifnull,
)

from tallyfit.functions.names import column
from tallyfit.models.evaluation import LABEL, Metric, Scores, measure
from tallyfit.models.features import FEATURES
from tallyfit.operators.split import FOLD, SIDE, TRAIN, get_training_rows
from tallyfit.sources.versions import get_current_version_path, replacing
from tallyfit.sources.workspace import cached

logger = logging.getLogger(__name__)

# An iterative fit leaves the cluster idle between passes, so several run concurrently. Each
# logistic or L-BFGS fit caches its own copy of the vectors, so concurrency is reduced when those
# copies would not fit in executor memory.
PARALLEL_FITS = 6
_BYTES_PER_COST = 12

# Cost is the number of stored values plus a fixed overhead per row. A task below the minimum takes
# longer to schedule on every iteration than to run, so small datasets get fewer tasks.
_ROW_COST = 16
_MIN_TASK_COST = 1_000_000

# Skew threshold: repartition when a partition exceeds this multiple of the average task cost.
_MAX_IMBALANCE = 3

# Every task produces a model-sized gradient. Limit how many one task sums in tree aggregation.
_MAX_FAN_IN = 64

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Experiment:
    """Cached ``side``, ``label`` and ``features`` columns, with their preprocessing pipeline."""

    preparation: PipelineModel
    vectors: DataFrame
    train_rows: int
    label_range: tuple[float, float] | None
    tasks: int
    width: int
    fits_in_memory: int

    def fit(self, estimator: Estimator) -> Model:
        """Fit an estimator on the training split."""
        return self.fit_counting_iterations(estimator)[0]

    def fit_counting_iterations(self, estimator: Estimator) -> tuple[Model, int]:
        """Fit an estimator on the training split and return the model and its iteration count.

        With no training rows, all weights and the intercept are 0, so reports keep their structure.
        """
        if not self.train_rows:
            logger.warning(
                "there are no training rows, so the model has learned nothing"
            )
            return (
                build_model_from_weights(
                    estimator, Vectors.sparse(self.width, {}), 0.0
                ),
                0,
            )
        depth = math.ceil(math.log(self.tasks, _MAX_FAN_IN))
        needs_deeper_tree = depth > estimator.getAggregationDepth()
        params = {estimator.aggregationDepth: depth} if needs_deeper_tree else None
        model = estimator.fit(get_training_rows(self.vectors), params)
        iterations = _get_iteration_count(model)
        _drop_summary(model)
        return model, iterations

    def fit_all(self, estimators: Iterable[Estimator]) -> list[Model]:
        """Fit estimators concurrently on the training split."""
        return self.side_by_side(self.fit, estimators)

    def side_by_side(
        self,
        fit: Callable[[Item], Result],
        items: Iterable[Item],
        parallelism: int = PARALLEL_FITS,
    ) -> list[Result]:
        """Map ``fit`` over items concurrently, limited by executor memory for vector copies."""
        return side_by_side(
            self.vectors.sparkSession, fit, items, min(parallelism, self.fits_in_memory)
        )

    def without_fold(self, fold: int) -> "Experiment":
        """Return a copy of this experiment with the given fold held out."""
        return replace(self, vectors=self.vectors.filter(col(FOLD) != fold))

    def measure(self, models: Sequence[Model], *eval_metrics: Metric) -> list[Scores]:
        """Evaluate models on the training and test splits in one scan."""
        return measure(self.vectors, models, *eval_metrics)

    def pipeline(self, model: Model) -> PipelineModel:
        """Combine the preprocessing stages and a fitted model, ready to save or score raw rows."""
        return PipelineModel([*self.preparation.stages, model])


@contextmanager
def prepare(
    rows: DataFrame, label: str, preparation: PipelineModel, is_split: bool = True
) -> Iterator[Experiment]:
    """Read, parse and vectorize the input once, caching it for all fits in the ``with`` block.

    If ``is_split`` is true, the input needs a ``side`` column, plus ``fold`` for cross-validation.
    Otherwise all rows are used for training.
    """
    split_cols = (
        [SIDE, *({FOLD} & set(rows.columns))] if is_split else [lit(TRAIN).alias(SIDE)]
    )
    target = column(label).cast("double").alias(LABEL)
    with ExitStack() as cache_stack:
        vectors_df = preparation.transform(rows).select(*split_cols, target, FEATURES)
        vectors_df = cache_stack.enter_context(cached(vectors_df))
        stats = _compute_training_stats(vectors_df)
        vectors_df, num_tasks = _rebalance_partitions(vectors_df, stats, cache_stack)
        logger.info("fitting %s on %d rows in %d tasks", label, stats.rows, num_tasks)
        label_range = (stats.low, stats.high) if stats.rows else None
        max_copies = _storage_bytes(rows.sparkSession) // max(
            stats.cost * _BYTES_PER_COST, 1
        )
        num_features = stats.width or _declared_width(vectors_df)
        parallelism = max(max_copies - 1, 1)
        yield Experiment(
            preparation,
            vectors_df,
            stats.rows,
            label_range,
            num_tasks,
            num_features,
            parallelism,
        )


def build_model_from_weights(
    estimator: Estimator, weights: Vector, intercept: float
) -> Model:
    """Build a linear, logistic or generalized linear estimator's model from the given weights."""
    class_name = estimator._java_obj.getClass().getName() + "Model"
    java_model = JavaWrapper._new_java_obj(
        class_name, estimator.uid, weights, float(intercept)
    )
    return estimator._copyValues(estimator._create_model(java_model))


def fit_pipeline(
    train_df: DataFrame, label: str, preparation: PipelineModel, estimator: Estimator
) -> PipelineModel:
    """Fit an estimator and return it with its preprocessing stages as one reusable pipeline."""
    with prepare(train_df, label, preparation, is_split=False) as experiment:
        return experiment.pipeline(experiment.fit(estimator))


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, replacing any previous version. Read it back with ``load_model``."""
    with replacing(spark, path) as version_path:
        model.save(version_path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest fully saved model at ``path``."""
    return PipelineModel.load(get_current_version_path(spark, path))


def side_by_side(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = PARALLEL_FITS,
) -> list[Result]:
    """Map ``func`` over items in threads that inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _compute_training_stats(vectors_df: DataFrame) -> Row:
    """Compute the training row count, vector size, label range, and total and maximum task cost."""
    vector = unwrap_udt(FEATURES)
    row_cost = array_size(vector["values"]) + _ROW_COST
    partition_stats_df = (
        get_training_rows(vectors_df)
        .groupBy(spark_partition_id())
        .agg(
            count("*").alias("rows"),
            F.sum(row_cost).alias("cost"),
            F.min(LABEL).alias("low"),
            F.max(LABEL).alias("high"),
            F.max(coalesce(vector["size"], array_size(vector["values"]))).alias(
                "width"
            ),
        )
    )
    return partition_stats_df.agg(
        count("*").alias("tasks"),
        zeroifnull(F.sum("rows")).alias("rows"),
        zeroifnull(F.sum("cost")).alias("cost"),
        zeroifnull(F.max("cost")).alias("heaviest"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("width").alias("width"),
    ).first()


def _declared_width(vectors_df: DataFrame) -> int:
    return vectors_df.schema[FEATURES].metadata.get("ml_attr", {}).get("num_attrs", 0)


def _storage_bytes(spark: SparkSession) -> int:
    """Estimate the cluster's total storage memory, assuming identically sized executors."""
    memory_status = spark.sparkContext._jsc.sc().getExecutorMemoryStatus()
    return memory_status.size() * memory_status.values().last()._1()


def _rebalance_partitions(
    vectors_df: DataFrame, stats: Row, cache_stack: ExitStack
) -> tuple[DataFrame, int]:
    """Return the cached vectors in balanced partitions, along with the target task count.

    Every iteration waits for its slowest task, so one shuffle pays off when a non-splittable file
    has left much of the data in one partition. Data without skew isn't shuffled.
    """
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(1 + stats.cost // _MIN_TASK_COST, max(stats.tasks, num_cores))
    if stats.heaviest <= _MAX_IMBALANCE * stats.cost / num_tasks:
        return (
            vectors_df.coalesce(num_tasks)
            if num_tasks < max(stats.tasks, num_cores)
            else vectors_df
        ), num_tasks
    with cache_stack.pop_all():
        repartitioned_df = cache_stack.enter_context(
            cached(vectors_df.repartition(num_tasks))
        )
        # Materialize the cache before the skewed copy is unpersisted and concurrent fits start.
        repartitioned_df.count()
    return repartitioned_df, num_tasks


def _get_iteration_count(model: Model) -> int:
    summary = model.summary
    return (
        summary.totalIterations
        if hasattr(summary, "totalIterations")
        else summary.numIterations
    )


def _drop_summary(model: Model) -> None:
    """Remove a classifier's training summary, which references the session that fitted it.

    The summary would be shipped with the model to every scoring task, and in Spark 4.1 it can't be
    serialized once the session has used an ``Observation``.
    """
    if isinstance(model, LogisticRegressionModel):
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
