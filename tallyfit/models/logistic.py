"""Logistic classifiers for numeric, categorical and text features."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get,
    isnan,
    lit,
    posexplode,
    unwrap_udt,
    when,
)

from tallyfit.functions.names import column
from tallyfit.models.evaluation import ACCURACY, LOG_LOSS, Scores
from tallyfit.models.experiment import Experiment, fit_pipeline
from tallyfit.models.features import FEATURES, fit_features, text_features
from tallyfit.models.inspection import LinearFunction
from tallyfit.operators import categories
from tallyfit.operators.tokens import DEFAULT_NUM_FEATURES


@dataclass(frozen=True)
class Penalty:
    """Elastic net penalty ``reg * sum(mix * |u| + (1 - mix) * u^2 / 2)`` over the weights ``u``.

    When ``standardized``, each weight is first multiplied by its feature's sample standard
    deviation, which makes the penalty invariant to feature scale.
    """

    reg: float = 0.0
    mix: float = 0.0
    standardized: bool = True

    def at(self, weights: Sequence[float], feature_std: np.ndarray | float) -> float:
        """Evaluate the penalty for weights on the original feature scale."""
        u = np.multiply(weights, feature_std if self.standardized else 1.0)
        return float(
            self.reg * (self.mix * np.abs(u).sum() + (1 - self.mix) * (u @ u) / 2)
        )


@dataclass(frozen=True)
class EvaluatedClassifier:
    """A fitted classifier's log-odds function, with its train and test accuracy and log loss."""

    function: LinearFunction
    scores: Scores


def logistic(
    penalty: Penalty = Penalty(), max_iter: int = 100, family: str = "binomial"
) -> LogisticRegression:
    """Build an estimator that minimizes mean log loss plus ``penalty``.

    ``family`` is binomial, multinomial or auto.
    """
    return LogisticRegression(
        regParam=penalty.reg,
        elasticNetParam=penalty.mix,
        standardization=penalty.standardized,
        maxIter=max_iter,
        family=family,
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty = Penalty(),
    max_iter: int = 100,
    categorical: Sequence[str] = (),
    family: str = "binomial",
) -> PipelineModel:
    """Fit a pipeline of feature preprocessing and a classifier on zero-based class indices."""
    preprocessor = fit_features(train_df, features, categorical)
    return fit_pipeline(
        train_df, label, preprocessor, logistic(penalty, max_iter, family)
    )


def fit_multiclass(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: Penalty = Penalty(),
) -> PipelineModel:
    """Index the class labels and fit a multinomial classifier on rows with a non-null label.

    The model maps its predictions back to the class labels in ``predicted_class``.
    """
    labeled_df = train_df.filter(column(label).isNotNull())
    indexers, _ = categories.fit_indexers(labeled_df, [label])
    index_col = label + categories.INDEX_SUFFIX
    indexed_df = PipelineModel(indexers).transform(labeled_df)
    # Clear the indexer's metadata, which would declare an extra class for unseen values.
    no_metadata_df = indexed_df.withMetadata(index_col, {})
    model = fit_logistic(
        no_metadata_df, features, index_col, penalty, family="multinomial"
    )
    levels = categories.get_indexer_levels(indexers)[label]
    classes = [level.removeprefix(categories.LEVEL_PREFIX) for level in levels]
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    return PipelineModel([*model.stages, label_decoder])


def fit_text_classifier(
    train_df: DataFrame,
    text: str = "text",
    label: str = "label",
    reg: float = 0.001,
    max_iter: int = 10,
    width: int = DEFAULT_NUM_FEATURES,
) -> PipelineModel:
    """Fit a tokenization, feature hashing and classification pipeline on rows labeled 0 or 1."""
    labeled_df = train_df.filter(column(label).isin(0, 1))
    classifier = logistic(Penalty(reg), max_iter)
    return fit_pipeline(labeled_df, label, text_features(text, width), classifier)


def compare_penalties(
    experiment: Experiment, penalties: Mapping[str, Penalty], max_iter: int
) -> dict[str, EvaluatedClassifier]:
    """Fit one classifier per penalty on the same data and evaluate them all in a single scan."""
    models = experiment.fit_all(
        [logistic(penalty, max_iter) for penalty in penalties.values()]
    )
    functions = (LinearFunction.of(experiment.pipeline(model)) for model in models)
    scores = experiment.measure(models, ACCURACY, LOG_LOSS)
    return dict(zip(penalties, map(EvaluatedClassifier, functions, scores)))


def score_binary(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` (1 if above 0.5, otherwise 0).

    No label column is required. Both outputs are null for rows with a missing numeric feature.
    """
    # The assembler turns a missing value into NaN, which sorts above every number.
    has_missing = isnan(array_max(unwrap_udt(FEATURES)["values"]))
    probability = when(~has_missing, vector_to_array(col("probability"))[1])
    scored_df = model.transform(df).select(
        *map(column, df.columns), probability.alias("probability")
    )
    return scored_df.withColumn("prediction", (col("probability") > 0.5).cast("double"))


def predict_classes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_class`` from a ``fit_multiclass`` model; null if the model has no classes."""
    predicted_class = get(_class_labels(model), col("prediction").cast("int")).alias(
        "predicted_class"
    )
    scored_df = PipelineModel(model.stages[:-1]).transform(df)
    return scored_df.select(*map(column, df.columns), predicted_class)


def score_classes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return ``fit_multiclass`` probabilities, with one row per input row and ``candidate`` class."""
    return (
        PipelineModel(model.stages[:-1])
        .transform(df)
        .withColumn("probability", vector_to_array(col("probability")))
        .select("*", posexplode(_class_labels(model)).alias("_class", "_name"))
        .select(
            *map(column, df.columns),
            col("_name").alias("candidate"),
            get("probability", "_class").alias("probability"),
            (col("_class") == col("prediction")).alias("is_predicted"),
        )
    )


def _class_labels(model: PipelineModel) -> Column:
    return from_json(lit(json.dumps(model.stages[-1].getLabels())), "array<string>")
