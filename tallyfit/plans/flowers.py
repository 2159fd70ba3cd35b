"""Species classification from the four measurements in the ``flower_samples`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyfit.functions import metrics
from tallyfit.functions.numbers import all_finite
from tallyfit.models.evaluation import class_metrics
from tallyfit.models.inspection import LinearFunction
from tallyfit.models.logistic import (
    Penalty,
    fit_multiclass,
    predict_classes,
    score_classes,
)
from tallyfit.operators.split import (
    DEFAULT_SEED,
    get_test_rows,
    get_training_rows,
    with_train_test_split,
)
from tallyfit.sources.tables import from_rows, read_table, write_report
from tallyfit.sources.workspace import new_scratch_path

KEY = "sample_id"
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SPECIES = "species"
TRAIN_SHARE = 0.7
REG_PARAM = 0.01


def flower_species_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict per-species probabilities for each flower with complete measurements.

    Writes the accuracy on labeled test rows to ``<output>/accuracy``.
    """
    flowers_df = _read_and_split_flowers(spark, data_dir, train_share, seed)
    model = fit_multiclass(
        get_training_rows(flowers_df), MEASURES, SPECIES, Penalty(reg)
    )

    report_df = predict_classes(model, get_test_rows(flowers_df)).agg(
        count(SPECIES).alias("test_rows"),
        metrics.accuracy(col(SPECIES), col("predicted_class")).alias("test_accuracy"),
    )
    output = output or new_scratch_path(spark, "flowers")
    write_report(report_df, f"{output}/accuracy")
    return score_classes(model, flowers_df).select(
        KEY, "candidate", "probability", "is_predicted"
    )


def flower_species_weights(
    spark: SparkSession,
    data_dir: str,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the model coefficients for each species, per centimetre of each measurement."""
    train_df = get_training_rows(
        _read_and_split_flowers(spark, data_dir, train_share, seed)
    )
    class_functions = LinearFunction.per_class(
        fit_multiclass(train_df, MEASURES, SPECIES, Penalty(reg))
    )
    results = [
        (species, *term)
        for species, function in class_functions.items()
        for term in function.terms()
    ]
    return from_rows(spark, results, "species string, term string, weight double")


def flower_species_metrics(
    spark: SparkSession,
    data_dir: str,
    reg: float = REG_PARAM,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute precision, recall and false-positive rate per split and species."""
    labeled_df = _read_and_split_flowers(spark, data_dir, train_share, seed).filter(
        col(SPECIES).isNotNull()
    )
    model = fit_multiclass(
        get_training_rows(labeled_df), MEASURES, SPECIES, Penalty(reg)
    )
    return class_metrics(predict_classes(model, labeled_df), SPECIES, "predicted_class")


def _read_and_split_flowers(
    spark: SparkSession, data_dir: str, train_share: float, seed: int
) -> DataFrame:
    valid_df = read_table(spark, data_dir, "flower_samples").filter(
        all_finite(MEASURES)
    )
    return with_train_test_split(valid_df, KEY, train_share, seed)
