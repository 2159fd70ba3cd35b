"""CSV readers that take column names from a header row or a sidecar file."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_size, col, get, when
from pyspark.sql.types import StructType

from tallyfit.functions.numbers import finite_or_null, split_numbers
from tallyfit.sources.text import read_numbered_lines

# Replacements for characters that some Parquet tools reject in column names.
SPECIAL_CHAR_NAMES = {";": "semicolon", "(": "leftp"}

# Spark reads both a missing field and a quoted "" as null unless nullValue is set to a sentinel.
# Batch and streaming readers share these options so that they parse files identically.
CSV_OPTIONS = {"escape": '"', "nullValue": "\0null\0"}


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer: bool = False,
    schema: str | StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV with string columns, an inferred schema (one extra scan) or an explicit schema.

    A missing field is null and a quoted ``""`` is an empty string; whitespace is preserved. Blank
    headers get positional names such as ``_c0``. ``multiline`` allows line breaks in quoted fields
    but makes files unsplittable, so each is read by one task. If the files are few or large, the
    rows are then repartitioned to restore parallelism downstream.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        header=header,
        inferSchema=infer,
        multiLine=multiline,
        **CSV_OPTIONS,
    )
    return _repartition_unsplittable_scan(df) if multiline else df


def read_named_csv(
    spark: SparkSession,
    path: str,
    names_path: str,
    width: int,
    key: str = "line_id",
    label: str = "label",
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Read a headerless CSV of ``width`` numeric columns, taking names from a sidecar file.

    See ``column_names`` for the naming rules and ``parse_labeled_lines`` for the parsing rules.
    """
    sidecar = read_numbered_lines(spark, names_path, "line_no")
    names = column_names(sidecar, width, label, [key, *reserved])
    return parse_labeled_lines(read_numbered_lines(spark, path, key), names, key)


def column_names(
    sidecar: DataFrame, width: int, label: str, reserved: Sequence[str] = ()
) -> list[str]:
    """Parse column names from a sidecar (``line_no``, ``raw_line``) of ``name: type.`` lines.

    The last column is renamed to ``label``. Raises ``ValueError`` unless there are exactly
    ``width`` unique names, none of them in ``reserved``. As in Spark, names are case-insensitive.
    """
    lines = [row.raw_line for row in sidecar.orderBy("line_no").take(width + 1)]
    if len(lines) != width:
        found = "more" if len(lines) > width else len(lines)
        raise ValueError(f"the names file must have {width} lines, but has {found}")
    malformed_lines = [line for line in lines if line.find(":") < 1]
    if malformed_lines:
        raise ValueError(
            f"lines of the names file lack a name and colon: {malformed_lines}"
        )

    translation_table = str.maketrans(SPECIAL_CHAR_NAMES)
    names = [
        line.partition(":")[0].translate(translation_table) for line in lines[:-1]
    ] + [label]
    name_counts = Counter(name.lower() for name in [*names, *reserved])
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {duplicates}")
    return names


def parse_labeled_lines(lines: DataFrame, names: Sequence[str], key: str) -> DataFrame:
    """Parse each ``raw_line`` of a headerless numeric CSV whose last field is the label.

    Returns one row per line: ``key`` and one double per name. All doubles are null unless the line
    has one field per name and every feature is finite. An invalid label nulls only the label.
    """
    *feature_names, label_name = names
    cells = col("cells")
    features = F.slice(cells, 1, len(feature_names))
    # NaN sorts above infinity, and array_contains returns null if it finds nulls but no match.
    is_valid = (
        (array_size(cells) == len(names))
        & (array_max(features) < math.inf)
        & ~array_contains(features, -math.inf)
    )
    return (
        lines.select(key, split_numbers(col("raw_line")).alias("cells"))
        .withColumn("cells", when(is_valid, cells))
        .select(
            key,
            *(get(cells, i).alias(name) for i, name in enumerate(feature_names)),
            finite_or_null(get(cells, len(feature_names))).alias(label_name),
        )
    )


def _repartition_unsplittable_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of unsplittable files to match the parallelism of a splittable one."""
    spark = df.sparkSession
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    num_splits = (
        size_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = max(num_splits, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )
