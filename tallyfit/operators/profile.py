"""Count, mean, standard deviation and range of numeric columns, in one scan.

Null, NaN and infinite values are excluded from the statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    stddev_samp,
)

from tallyfit.functions.names import column
from tallyfit.functions.numbers import finite_or_null
from tallyfit.operators.rows import with_empty_groups


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of statistics per given column, including finite and missing value counts."""
    array_col = array(*(column(name).cast("double") for name in columns))
    return profile_named_cells(df, array_col, columns).drop("position")


def profile_named_cells(
    df: DataFrame, array_col: Column, names: Sequence[str]
) -> DataFrame:
    """Profile an array with one number per name; each row starts with its 1-based ``position``."""
    cells_df = with_empty_groups(
        _explode_cells(df, array_col), [(i,) for i in range(len(names))], "position int"
    )
    profile_df = _aggregate_cell_stats(
        cells_df, (count("seen") - count("value")).alias("missing_count")
    )
    return profile_df.select(
        (col("position") + 1).alias("position"),
        get(lit(list(names)), "position").alias("column_name"),
        *profile_df.columns[1:],
    )


def profile_matrix(df: DataFrame, array_col: Column) -> DataFrame:
    """Return one row of statistics per 0-based ``position`` present in any numeric array."""
    return _aggregate_cell_stats(
        _explode_cells(df, array_col),
        count_if(col("value") != 0).alias("nonzero_count"),
    )


def _explode_cells(df: DataFrame, array_col: Column) -> DataFrame:
    """Explode the array into one row per element.

    This keeps the plan small for any array length; partial aggregation runs before the shuffle.
    """
    cells_df = df.select(posexplode(array_col).alias("position", "value"))
    return cells_df.withColumns(
        {"value": finite_or_null(col("value")), "seen": lit(True)}
    )


def _aggregate_cell_stats(cells_df: DataFrame, extra_count: Column) -> DataFrame:
    return cells_df.groupBy("position").agg(
        count("value").alias("value_count"),
        extra_count,
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
