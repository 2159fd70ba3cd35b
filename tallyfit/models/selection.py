"""Feature selection for high-dimensional sparse vectors using L1 logistic regression."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyfit.functions.vectors import StoredVector
from tallyfit.models.evaluation import LABEL, LOG_LOSS
from tallyfit.models.experiment import prepare
from tallyfit.models.features import FEATURES
from tallyfit.models.logistic import Penalty, logistic
from tallyfit.operators import matrix
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import cached

INTERCEPT_SLOT = -1
_SCHEMA = "slot int, rows bigint, weight double, objective double"


def select_slots(df: DataFrame, reg: float, max_iter: int = 200) -> DataFrame:
    """Fit an L1 classifier and return one row per feature index (``slot``) with nonzero values.

    Each row has the slot's nonzero count (``rows``), its ``weight`` and the final ``objective``.
    Slot -1 is the intercept.

    ``df`` must have a ``label`` and the ``StoredVector`` columns, with all vectors the same size.
    Training uses rows with a valid vector and a label of 0 or 1. The result is empty unless both
    classes are present.
    """
    spark = df.sparkSession
    vector = StoredVector()
    penalty = Penalty(reg, mix=1.0)
    valid_df = df.filter(col(LABEL).isin(0, 1) & vector.is_valid())
    has_both_classes, min_width, width = valid_df.agg(
        F.min(LABEL) < F.max(LABEL), F.min(vector.width()), F.max(vector.width())
    ).first()
    if min_width != width:
        raise ValueError(
            f"the vectors must have one width, but have from {min_width} to {width}"
        )
    if not has_both_classes:
        return from_rows(spark, [], _SCHEMA)

    with cached(matrix.pack(valid_df, width).select(LABEL, FEATURES)) as vectors_df:
        summary = Summarizer.metrics("numNonZeros", "normL1", "std").summary(
            col(FEATURES)
        )
        row_count, statistics = vectors_df.agg(count("*"), summary).first()
        nonzero_counts, l1_norms, feature_std = (
            statistic.toArray() for statistic in statistics
        )
        # Safe screening: |residual| <= 1, so a feature with an L1 norm below this bound has weight 0.
        # Dropping these features preserves the solution and greatly reduces the problem size.
        candidate_indices = np.flatnonzero(
            l1_norms > row_count * reg * feature_std
        ).tolist() or [0]
        slicer = VectorSlicer(
            inputCol="wide", outputCol=FEATURES, indices=candidate_indices
        )
        wide_df = vectors_df.withColumnRenamed(FEATURES, "wide")
        with prepare(
            wide_df, LABEL, PipelineModel([slicer]), is_split=False
        ) as experiment:
            model = experiment.fit(logistic(penalty, max_iter))
            (scores,) = experiment.measure([model], LOG_LOSS)

    weights = np.zeros(width)
    weights[candidate_indices] = model.coefficients.toArray()
    objective = scores["train_log_loss"] + penalty.at(weights, feature_std)
    results = [
        (slot, int(nonzero_counts[slot]), weights[slot])
        for slot in np.flatnonzero(nonzero_counts).tolist()
    ]
    results.append((INTERCEPT_SLOT, row_count, model.intercept))
    return from_rows(spark, [(*row, objective) for row in results], _SCHEMA)
