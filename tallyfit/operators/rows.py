"""Filtering, repartitioning and metrics collection for any DataFrame."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, explode, lit, when

from tallyfit.functions.names import column
from tallyfit.functions.text import contains_all
from tallyfit.sources.tables import from_rows


def filter_contains(df: DataFrame, input_col: str, *substrings: str) -> DataFrame:
    """Keep rows where ``input_col`` contains every substring (literal, case-sensitive match)."""
    return df.filter(contains_all(column(input_col), *substrings))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a ``where`` below the projection that defines its columns, so text is parsed once
    for the filter and again for the result. Exploding to zero or one rows prevents the pushdown.
    For stored columns use ``where``, which is pushed down to the scan.
    """
    match_array = when(condition, array(lit(True)))
    return df.withColumn("_kept", explode(match_array)).drop("_kept")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given computed columns."""
    return filter_without_pushdown(
        df, reduce(and_, (column(name).isNotNull() for name in columns))
    )


def with_empty_groups(
    df: DataFrame, keys: Iterable[Sequence], schema: str
) -> DataFrame:
    """Add a row of nulls for each key, so that a subsequent ``groupBy`` yields all these groups.

    Aggregates skip nulls and are unaffected, except for ``count("*")``.
    """
    return df.unionByName(
        from_rows(df.sparkSession, keys, schema), allowMissingColumns=True
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has at most that many partitions.

    Most partitions of such a scan may be empty, as when a Parquet file has a single row group.
    Larger inputs aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Observe named aggregates during the returned DataFrame's next action, with no extra scan."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.observe(observation, *metrics), observation
