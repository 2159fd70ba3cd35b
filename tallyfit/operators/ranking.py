"""Global row numbering without moving all rows to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, spark_partition_id

from tallyfit.sources.numbering import with_row_number_by_block


def get_top_rows(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows, with their 1-based ``position`` as the first column.

    Each task keeps only its local top ``k``. The result is deterministic if ``order_by`` has no
    ties.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive 1-based row number as ``position``, using a distributed sort."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return with_row_number_by_block(sorted_df, ["_range"], "position").drop("_range")
