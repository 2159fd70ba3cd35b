"""Spam classification from a headerless CSV with 57 features and a binary label per message.

``data_file`` contains the records and ``names_file`` is a sidecar with the column names. Both are
in ``data_dir``, and each may be a text file or a Parquet table of numbered lines. Models use only
the lines that have 58 numeric fields and end in a label of 0 or 1.
"""

import posixpath
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, lit, when

from tallyfit.functions.names import column
from tallyfit.functions.numbers import split_numbers
from tallyfit.models import logistic, tuning
from tallyfit.models.evaluation import ACCURACY, label_metrics, roc_curve
from tallyfit.models.experiment import (
    PARALLEL_FITS,
    Experiment,
    load_model,
    prepare,
    save_model,
)
from tallyfit.models.features import feature_deviations, fit_features
from tallyfit.models.logistic import Penalty
from tallyfit.operators.moments import compute_correlations
from tallyfit.operators.profile import profile_named_cells
from tallyfit.operators.rows import filter_without_pushdown
from tallyfit.operators.split import (
    DEFAULT_SEED,
    SIDE,
    get_test_rows,
    get_training_rows,
    with_fold,
    with_train_test_split,
)
from tallyfit.sources import csv
from tallyfit.sources.tables import from_rows, write_table
from tallyfit.sources.text import read_numbered_lines, write_text
from tallyfit.sources.workspace import cached, new_scratch_path

DATA_FILE = "mail_rows.parquet"
NAMES_FILE = "mail_names.parquet"
KEY = "mail_id"
LABEL = "labels"
NUM_COLUMNS = 58
TRAIN_SHARE = 0.7
MAX_ITER = 50
REG_PARAM = 0.01


def mail_column_profile(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
) -> DataFrame:
    """Name and profile all 58 columns, ignoring lines with a different field count."""
    parsed_df = _read_mail_lines(spark, data_dir, data_file).withColumn(
        "cells", split_numbers(col("raw_line"))
    )
    complete_cells = when(array_size("cells") == NUM_COLUMNS, col("cells"))
    names_df = read_numbered_lines(
        spark, posixpath.join(data_dir, names_file), "line_no"
    )
    return profile_named_cells(
        parsed_df, complete_cells, csv.column_names(names_df, NUM_COLUMNS, LABEL)
    )


def mail_feature_correlations(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
) -> DataFrame:
    """Compute pairwise feature and label correlations to find redundant or predictive features."""
    messages_df = _filter_labeled(
        _read_named_messages(spark, data_dir, data_file, names_file)
    )
    return compute_correlations(
        messages_df, [*_get_feature_columns(messages_df), LABEL]
    )


def mail_prepare_sets(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
    output: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write training and test sets with named, typed columns and return the rows read back.

    The sets are the Parquet partitions ``side=train`` and ``side=test`` under ``<output>/sets``.
    """
    split_df = _split_train_test(
        _read_named_messages(spark, data_dir, data_file, names_file), train_share, seed
    )
    stored_df = _write_splits(split_df, output)
    features = array(*map(column, _get_feature_columns(stored_df))).alias("features")
    return stored_df.select(KEY, SIDE, features, col(LABEL).alias("label"))


def mail_spam_classifier(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
    output: str | None = None,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the splits, fit unregularized and L1 models, and return accuracies and top features."""
    split_df = _split_train_test(
        _read_named_messages(spark, data_dir, data_file, names_file), train_share, seed
    )
    stored_df = _write_splits(split_df, output)
    with _prepare_experiment(stored_df) as experiment:
        fits_by_penalty = logistic.compare_penalties(
            experiment, _build_penalties(reg), MAX_ITER
        )
    results = [
        (
            penalty_name,
            fit.scores["train_accuracy"],
            fit.scores["test_accuracy"],
            feature,
        )
        for penalty_name, fit in fits_by_penalty.items()
        for feature, _ in fit.function.top_features(1)
    ]
    schema = "penalty string, train_accuracy double, test_accuracy double, top_feature string"
    return from_rows(spark, results, schema)


def mail_penalty_comparison(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
    reg: float = REG_PARAM,
    k: int = 5,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare L1, L2 and elastic-net classifiers by test accuracy and top ``k`` features."""
    penalties = {
        "l1": Penalty(reg, 1.0),
        "l2": Penalty(reg),
        "elastic_net": Penalty(reg, 0.5),
    }
    split_df = _split_train_test(
        _read_named_messages(spark, data_dir, data_file, names_file), train_share, seed
    )
    with _prepare_experiment(split_df) as experiment:
        fits_by_penalty = logistic.compare_penalties(experiment, penalties, MAX_ITER)
    results = [
        (penalty_name, rank, feature, abs(weight), fit.scores["test_accuracy"])
        for penalty_name, fit in fits_by_penalty.items()
        for rank, (feature, weight) in enumerate(fit.function.top_features(k), 1)
    ]
    schema = "penalty string, position int, feature string, abs_weight double, test_accuracy double"
    return from_rows(spark, results, schema)


def mail_weights(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    names_file: str = NAMES_FILE,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the coefficients and final objective values of the unregularized and L1 models."""
    penalties = _build_penalties(reg)
    split_df = _split_train_test(
        _read_named_messages(spark, data_dir, data_file, names_file), train_share, seed
    )
    with _prepare_experiment(split_df) as experiment:
        fits_by_penalty = logistic.compare_penalties(experiment, penalties, MAX_ITER)
        feature_stddevs = feature_deviations(get_training_rows(experiment.vectors))
    results = []
    for penalty_name, fit in fits_by_penalty.items():
        reg_loss = penalties[penalty_name].at(fit.function.weights, feature_stddevs)
        objective = (
            fit.scores["train_log_loss"] + reg_loss if experiment.train_rows else None
        )
        results += [
            (penalty_name, term, weight, objective)
            for term, weight in fit.function.terms()
        ]
    return from_rows(
        spark, results, "penalty string, term string, weight double, objective double"
    )


def mail_unscaled_penalty(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare L2 regularization with and without feature standardization."""
    penalties = {"standardized": Penalty(reg), "raw": Penalty(reg, standardized=False)}
    split_df = _split_train_test(
        _read_unnamed_messages(spark, data_dir, data_file), train_share, seed
    )
    with _prepare_experiment(split_df) as experiment:
        # Without standardization the problem is ill-conditioned and needs more iterations to converge.
        fits_by_penalty = logistic.compare_penalties(
            experiment, penalties, max_iter=500
        )
    results = [
        (
            penalties[penalty_name].standardized,
            fit.scores["train_log_loss"],
            fit.scores["test_accuracy"],
        )
        for penalty_name, fit in fits_by_penalty.items()
    ]
    schema = "standardized boolean, train_log_loss double, test_accuracy double"
    return from_rows(spark, results, schema)


def mail_label_metrics(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the L1 classifier's precision, recall and false-positive rate per split and label."""
    split_df = _split_train_test(
        _read_unnamed_messages(spark, data_dir, data_file), train_share, seed
    )
    with _prepare_experiment(split_df) as experiment:
        model = experiment.fit(logistic.logistic(Penalty(reg, 1.0)))
        metrics_df = label_metrics(model.transform(experiment.vectors))
        return from_rows(spark, metrics_df.collect(), metrics_df.schema)


def mail_roc_curve(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the L1 classifier's ROC curve on the test set.

    Returns one row per test message, or no rows if either label is missing from the training set.
    """
    with cached(
        _split_train_test(
            _read_unnamed_messages(spark, data_dir, data_file), train_share, seed
        )
    ) as split_df:
        with _prepare_experiment(get_training_rows(split_df)) as experiment:
            model = experiment.pipeline(
                experiment.fit(logistic.logistic(Penalty(reg, 1.0)))
            )
        test_df = get_test_rows(split_df).filter(lit(experiment.label_range == (0, 1)))
        scored_df = logistic.score_binary(model, test_df)
        return roc_curve(
            scored_df.select(KEY, col(LABEL).cast("int").alias("label"), "probability")
        )


def mail_model_selection(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    output: str | None = None,
    mixes: Sequence[float] = (0.0, 0.2, 0.5, 0.7, 1.0),
    strengths: Sequence[float] = (0.001, 0.01, 0.1),
    iteration_caps: Sequence[int] = (25, 50, 100),
    folds: int = 3,
    parallelism: int = PARALLEL_FITS,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a cross-validated grid search on the training set, then refit and test the best model.

    Writes all of the best model's parameters to ``<output>/best_parameters`` as JSON.
    """

    def build_classifier(mix: float, reg: float, max_iter: int) -> Estimator:
        return logistic.logistic(Penalty(reg, mix), max_iter)

    param_grid = tuning.build_param_grid(
        mix=mixes, reg=strengths, max_iter=iteration_caps
    )
    split_df = _split_train_test(
        _read_unnamed_messages(spark, data_dir, data_file), train_share, seed
    )
    with _prepare_experiment(with_fold(split_df, KEY, folds, seed)) as experiment:
        cv_result = tuning.cross_validate(
            experiment, build_classifier, param_grid, ACCURACY, folds, parallelism
        )

    output = output or new_scratch_path(spark, "mail-tuning")
    write_text(spark, cv_result.parameters_json(), f"{output}/best_parameters")
    schema = (
        "mix double, reg double, max_iter int, "
        "cv_accuracy double, is_best boolean, test_accuracy double"
    )
    return from_rows(spark, cv_result.rows(), schema)


def mail_train_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    data_file: str = DATA_FILE,
    reg: float = REG_PARAM,
) -> None:
    """Fit an L2 classifier on all labeled lines and save it with its feature pipeline."""
    _train_and_save(_read_unnamed_messages(spark, data_dir, data_file), model_path, reg)


def mail_score(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output: str,
    data_file: str = DATA_FILE,
) -> DataFrame:
    """Score every line, labeled or not, with a saved model and write to ``<output>/predictions``.

    Lines with malformed features are kept, with null predictions.
    """
    return _score_and_write(
        _read_unnamed_messages(spark, data_dir, data_file), model_path, output
    )


def mail_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    data_file: str = DATA_FILE,
    output: str | None = None,
) -> DataFrame:
    """Fit a classifier, save it to ``<output>/model``, then reload it and score all messages."""
    output = output or new_scratch_path(spark, "mail-scoring")
    messages_df = _read_unnamed_messages(spark, data_dir, data_file)
    _train_and_save(messages_df, f"{output}/model", REG_PARAM)
    return _score_and_write(messages_df, f"{output}/model", output)


def _train_and_save(messages_df: DataFrame, model_path: str, reg: float) -> None:
    model = logistic.fit_logistic(
        _filter_labeled(messages_df),
        _get_feature_columns(messages_df),
        LABEL,
        Penalty(reg),
    )
    save_model(messages_df.sparkSession, model, model_path)


def _score_and_write(messages_df: DataFrame, model_path: str, output: str) -> DataFrame:
    scored_df = logistic.score_binary(
        load_model(messages_df.sparkSession, model_path), messages_df
    )
    return write_table(
        scored_df.select(KEY, "probability", "prediction"), f"{output}/predictions"
    )


def _build_penalties(reg: float) -> dict[str, Penalty]:
    return {"none": Penalty(), "l1": Penalty(reg, 1.0)}


def _read_mail_lines(spark: SparkSession, data_dir: str, data_file: str) -> DataFrame:
    return read_numbered_lines(spark, posixpath.join(data_dir, data_file), KEY)


def _read_unnamed_messages(
    spark: SparkSession, data_dir: str, data_file: str
) -> DataFrame:
    """Read all lines with positional column names, for jobs that do not output feature names."""
    column_names = [*(f"cell_{position}" for position in range(1, NUM_COLUMNS)), LABEL]
    return csv.parse_labeled_lines(
        _read_mail_lines(spark, data_dir, data_file), column_names, KEY
    )


def _read_named_messages(
    spark: SparkSession, data_dir: str, data_file: str, names_file: str
) -> DataFrame:
    data_path = posixpath.join(data_dir, data_file)
    names_path = posixpath.join(data_dir, names_file)
    return csv.read_named_csv(
        spark, data_path, names_path, NUM_COLUMNS, KEY, LABEL, reserved=[SIDE]
    )


def _get_feature_columns(messages_df: DataFrame) -> list[str]:
    return messages_df.columns[1:NUM_COLUMNS]


def _filter_labeled(messages_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(messages_df, col(LABEL).isin(0, 1))


def _split_train_test(
    messages_df: DataFrame, train_share: float, seed: int
) -> DataFrame:
    return with_train_test_split(_filter_labeled(messages_df), KEY, train_share, seed)


def _write_splits(split_df: DataFrame, output: str | None) -> DataFrame:
    output = output or new_scratch_path(split_df.sparkSession, "mail-sets")
    return write_table(split_df, f"{output}/sets", partition_by=[SIDE])


def _prepare_experiment(split_df: DataFrame) -> AbstractContextManager[Experiment]:
    return prepare(
        split_df,
        LABEL,
        fit_features(get_training_rows(split_df), _get_feature_columns(split_df)),
    )
