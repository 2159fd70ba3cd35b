"""Preprocessing stages that assemble DataFrame columns into a feature vector."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, OneHotEncoder, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyfit.functions.names import quote, unquote
from tallyfit.operators import categories
from tallyfit.operators.scaling import fit_standardizer, standardized_name
from tallyfit.operators.tokens import DEFAULT_NUM_FEATURES, build_tokenizer_stages

FEATURES = "features"

_INDICATORS = "_indicators"


def fit_features(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    standardized_cols: Sequence[str] = (),
    max_local_categories: int = categories.MAX_LOCAL_CATEGORIES,
) -> PipelineModel:
    """Fit a pipeline on the training data that assembles ``feature_cols`` into one vector.

    ``standardized_cols`` are centred and scaled. ``categorical_cols`` are one-hot encoded, dropping
    a reference level that unseen values also map to: null if present in training, otherwise the
    largest value. If both are empty, ``train_df`` isn't read. Above ``max_local_categories`` in
    total, categories are indexed with a join instead of a per-task map, with the same result.
    """
    stages, encoded_cols = (
        [fit_standardizer(train_df, standardized_cols)] if standardized_cols else []
    ), []
    if categorical_cols:
        indexers, sizes = categories.fit_indexers(
            train_df, categorical_cols, False, True, max_local_categories
        )
        # Skip constant columns, which have only the reference level.
        encoded_cols = [name for name in categorical_cols if sizes[name]]
    if encoded_cols:
        # The reference level and unseen values get the last index, which the encoder drops.
        encoder = OneHotEncoder(
            inputCols=[quote(name + categories.INDEX_SUFFIX) for name in encoded_cols],
            outputCols=[name + _INDICATORS for name in encoded_cols],
        )
        stages += [*indexers, encoder]

    input_cols = []
    for name in feature_cols:
        if name in encoded_cols:
            input_cols.append(quote(name + _INDICATORS))
        elif name not in categorical_cols:
            input_cols.append(
                quote(standardized_name(name) if name in standardized_cols else name)
            )
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol=FEATURES, handleInvalid="keep"
    )
    return Pipeline(stages=[*stages, assembler]).fit(train_df)


def text_features(
    text_col: str = "text", num_features: int = DEFAULT_NUM_FEATURES
) -> PipelineModel:
    """Build a pipeline that converts a text column to a sparse vector of hashed token counts."""
    hasher = HashingTF(inputCol="tokens", outputCol=FEATURES, numFeatures=num_features)
    return PipelineModel([*build_tokenizer_stages(text_col), hasher])


def feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names of a ``fit_features`` vector; one-hot names are ``name=value``."""
    one_hot_names = {
        name + _INDICATORS: [name + level for level in levels]
        for name, levels in categories.get_indexer_levels(model.stages).items()
    }
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            input_cols = map(unquote, stage.getInputCols())
            return [
                name for col in input_cols for name in one_hot_names.get(col, [col])
            ]
    raise ValueError("the model has no named features")


def feature_deviations(vectors_df: DataFrame) -> np.ndarray | float:
    """Return the sample standard deviation of each feature, or 0 if the DataFrame is empty."""
    rows = (
        vectors_df.groupBy(lit(True))
        .agg(Summarizer.std(vectors_df[FEATURES]))
        .collect()
    )
    return rows[0][1].toArray() if rows else 0.0
