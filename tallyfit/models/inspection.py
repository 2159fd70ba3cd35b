"""Model inspection: coefficients by feature name, and token lookup for hashed features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit, nullifzero

from tallyfit.functions.names import column
from tallyfit.models.features import feature_deviations, feature_names
from tallyfit.operators.rows import filter_not_null
from tallyfit.operators.tokens import build_vocabulary, with_hash_index
from tallyfit.sources.tables import from_rows

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearFunction:
    """An intercept and one weight per named feature, on the original feature scale."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def of(cls, model: PipelineModel) -> "LinearFunction":
        """Extract the linear predictor of a linear, generalized linear or binomial logistic model."""
        predictor = model.stages[-1]
        # Convert to a dense array: L1 fits can produce sparse vectors, which omit zero weights.
        weights = predictor.coefficients.toArray().tolist()
        return cls(feature_names(model), weights, predictor.intercept)

    @classmethod
    def per_class(cls, model: PipelineModel) -> dict[str, "LinearFunction"]:
        """Return the decision function for each class label of a ``fit_multiclass`` model."""
        *_, classifier, label_decoder = model.stages
        class_params = zip(
            classifier.coefficientMatrix.toArray().tolist(), classifier.interceptVector
        )
        functions = (
            cls(feature_names(model), weights, float(intercept))
            for weights, intercept in class_params
        )
        return dict(zip(label_decoder.getLabels(), functions))

    def terms(self) -> list[tuple[str, float]]:
        """Return ``(name, weight)`` pairs in feature order, followed by the intercept."""
        return [
            *zip(self.features, self.weights, strict=True),
            (INTERCEPT, self.intercept),
        ]

    def top_features(self, k: int | None = None) -> list[tuple[str, float]]:
        """Return the top ``k`` ``(name, weight)`` pairs by absolute weight, breaking ties by name."""
        return sorted(self.terms()[:-1], key=lambda term: (-abs(term[1]), term[0]))[:k]

    def value(self) -> Column:
        """Return a column expression that evaluates the function on the feature columns."""
        products = (
            column(name) * weight for name, weight in zip(self.features, self.weights)
        )
        return sum(products, lit(self.intercept))


def coefficients(spark: SparkSession, function: LinearFunction) -> DataFrame:
    """Return each ``term`` and ``weight``; ``position`` ranks features by descending absolute weight."""
    ranked = [(*term, rank) for rank, term in enumerate(function.top_features(), 1)]
    rows = [*ranked, (INTERCEPT, function.intercept, None)]
    return from_rows(spark, rows, "term string, weight double, position int")


def top_tokens(
    model: PipelineModel,
    corpus: DataFrame,
    k: int,
    text: str = "text",
    standardized: bool = False,
) -> DataFrame:
    """Return the tokens in ``corpus`` that map to a text model's ``k`` largest absolute weights.

    Feature hashing is not invertible, so the corpus vocabulary is rehashed. Tokens that collide in
    a slot share its ``position`` and ``weight``; ``occurrences`` gives each token's frequency.

    The largest weights tend to belong to rare tokens. ``standardized`` ranks by weight times the
    slot's standard deviation in the corpus, which favors tokens that affect the most predictions.
    """
    *feature_stages, classifier = model.stages
    weights = classifier.coefficients.toArray()
    importance = np.abs(weights)
    if standardized:
        importance *= feature_deviations(
            PipelineModel(feature_stages).transform(corpus)
        )
    top_indices = np.argsort(-importance, kind="stable")[
        : min(k, np.count_nonzero(importance))
    ]

    slots = lit(top_indices.tolist()).cast("array<int>")
    rank = nullifzero(array_position(slots, col("slot"))).cast("int")
    tokens_df = with_hash_index(
        build_vocabulary(corpus, text), len(weights)
    ).withColumn("position", rank)
    weight = element_at(
        lit(weights[top_indices].tolist()).cast("array<double>"), col("position")
    )
    return filter_not_null(tokens_df, "position").select(
        "position", "slot", weight.alias("weight"), "token", "occurrences"
    )
