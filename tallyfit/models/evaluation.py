"""Model evaluation: overall metrics for many models at once, and per-label counts and rates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tallyfit.functions import metrics
from tallyfit.operators.rows import with_empty_groups
from tallyfit.operators.running_totals import with_preceding_sums
from tallyfit.operators.split import SIDE, TEST, TRAIN
from tallyfit.sources.workspace import materialize_as_parquet

LABEL = "label"

Scores = dict[str, float | None]


@dataclass(frozen=True)
class Metric:
    """An aggregate over the label and either the prediction or the positive-class log-odds."""

    name: str
    aggregate: Callable[[Column, Column], Column]
    larger_is_better: bool = False
    on_log_odds: bool = False


ROWS = Metric("rows", lambda label, _: count(label))
RMSE = Metric("rmse", metrics.rmse)
ACCURACY = Metric("accuracy", metrics.accuracy, larger_is_better=True)
LOG_LOSS = Metric("log_loss", metrics.log_loss, on_log_odds=True)


def measure(
    vectors_df: DataFrame, models: Sequence[Model], *eval_metrics: Metric
) -> list[Scores]:
    """Evaluate all models in one scan of a DataFrame with ``side``, ``label`` and ``features``.

    Each model's scores have keys like ``train_rmse`` and ``test_rmse``; an empty split gives None.
    """
    if not models:
        return []
    aggregates = []
    for index, model in enumerate(models):
        prediction_col = f"prediction_{index}"
        raw_col = f"raw_{index}"
        vectors_df = model.transform(vectors_df).drop("probability")
        vectors_df = vectors_df.withColumnsRenamed(
            {"prediction": prediction_col, "rawPrediction": raw_col}
        )
        for metric in eval_metrics:
            output = (
                vector_to_array(col(raw_col))[1]
                if metric.on_log_odds
                else col(prediction_col)
            )
            score = metric.aggregate(col(LABEL), output)
            aggregates.append(score.alias(f"{metric.name}_{index}"))

    scores_by_split = {
        row[SIDE]: row.asDict()
        for row in vectors_df.groupBy(SIDE).agg(*aggregates).collect()
    }
    return [
        {
            f"{split}_{metric.name}": scores_by_split.get(split, {}).get(
                f"{metric.name}_{index}"
            )
            for split, metric in product((TRAIN, TEST), eval_metrics)
        }
        for index in range(len(models))
    ]


def confusion_counts(
    scored_df: DataFrame, classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Count ``rows`` for every ``side``, ``label`` and ``prediction``, including zero counts."""
    group_cols = (
        SIDE,
        col(LABEL).cast("int").alias(LABEL),
        col("prediction").cast("int"),
    )
    observed_df = scored_df.select(*group_cols, lit(True).alias("seen"))
    all_groups = product((TRAIN, TEST), classes, classes)
    return (
        with_empty_groups(
            observed_df, all_groups, f"{SIDE} string, {LABEL} int, prediction int"
        )
        .groupBy(SIDE, LABEL, "prediction")
        .agg(count("seen").alias("rows"))
    )


def label_metrics(scored_df: DataFrame, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Compute precision, recall and false-positive rate per split and label; 0 where undefined."""
    return _rates_per_label(confusion_counts(scored_df, classes)).drop("accuracy")


def class_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``label_metrics`` plus per-split accuracy for all classes found in either split.

    Classes may be of any type. A null prediction counts as incorrect, but not as a prediction of
    any class.
    """
    group_cols = (
        SIDE,
        col(label_col).alias(LABEL),
        col(prediction_col).alias("prediction"),
    )
    confusion_df = scored_df.groupBy(*group_cols).agg(count("*").alias("rows"))
    return _rates_per_label(confusion_df).withColumnRenamed(LABEL, label_col)


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Add metrics using each row's ``probability`` as the threshold, plus the overall ``auc``.

    ``recall``, ``false_positive_rate`` and ``precision`` treat rows at or above the threshold as
    predicted positive. Ties count half in the AUC. A rate with a zero denominator is null. Rows are
    aggregated by probability first, then accumulated with a distributed running total.
    """
    scored_df = materialize_as_parquet(scored_df, "scores")
    counts = [
        count_if(col(LABEL) == n).alias(name) for n, name in ((1, "ones"), (0, "zeros"))
    ]
    positives, negatives = map(float, scored_df.agg(*counts).first())
    thresholds_df = scored_df.groupBy("probability").agg(*counts)
    sum_cols = {"ones_above": "ones", "zeros_above": "zeros"}
    cumulative_df = with_preceding_sums(thresholds_df, sum_cols, [desc("probability")])

    tp = col("ones_above") + col("ones")
    fp = col("zeros_above") + col("zeros")
    rates_df = cumulative_df.select(
        "probability",
        try_divide(tp, lit(positives)).alias("recall"),
        try_divide(fp, lit(negatives)).alias("false_positive_rate"),
        try_divide(tp, tp + fp).alias("precision"),
        (col("zeros") * (tp - col("ones") / 2)).alias("pairs_won"),
    )
    rates_df = materialize_as_parquet(rates_df, "rates")
    auc = (
        rates_df.agg(try_divide(F.sum("pairs_won"), lit(positives * negatives)))
        .scalar()
        .alias("auc")
    )
    curve_df = scored_df.join(rates_df, "probability")
    return curve_df.select(
        *scored_df.columns, "recall", "false_positive_rate", "precision", auc
    )


def _rates_per_label(confusion_df: DataFrame) -> DataFrame:
    """Aggregate confusion matrix counts into counts and rates per split and label."""
    row_count = col("rows")
    zero = lit(0)
    count_cols = ("actual", "predicted", "correct")
    correct_count = when(col(LABEL) == col("prediction"), row_count).otherwise(0)
    other_split = when(col(SIDE) == TRAIN, TEST).otherwise(TRAIN)

    def build_counts(*values: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, (SIDE, LABEL, *count_cols))
            )
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    count_structs = array(
        build_counts(col(SIDE), col(LABEL), row_count, zero, correct_count),
        build_counts(col(SIDE), col("prediction"), zero, row_count, zero),
        build_counts(other_split, col(LABEL), zero, zero, zero),
    )
    per_label = (
        confusion_df.select(inline(count_structs))
        .filter(isnotnull(LABEL))
        .groupBy(SIDE, LABEL)
    )
    actual, predicted, correct = map(col, count_cols)
    window = Window.partitionBy(SIDE)
    rates = {
        "precision": safe_divide(correct, predicted),
        "recall": safe_divide(correct, actual),
        "false_positive_rate": safe_divide(
            predicted - correct, F.sum(actual).over(window) - actual
        ),
        "accuracy": safe_divide(
            F.sum(correct).over(window), F.sum(actual).over(window)
        ),
    }
    return per_label.agg(*(F.sum(name).alias(name) for name in count_cols)).withColumns(
        rates
    )
