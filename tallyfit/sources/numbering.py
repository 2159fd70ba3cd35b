"""Consecutive row numbers for data that is already ordered within blocks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import materialize


def with_row_number_by_block(
    df: DataFrame, block_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number column without sorting the rows.

    A block is a contiguous run of rows in one partition, such as a file split or a sorted range.
    Blocks are ordered by ``block_cols``. Only one row per block is collected to the driver.
    """
    # The IDs are consecutive within a partition. Materialize them so that the block sizes and the
    # final row numbers are computed from the same rows, even if tasks are retried in between.
    indexed_df = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    block_stats = (
        indexed_df.groupBy(*block_cols).agg(F.min(output_col), count("*")).collect()
    )

    offsets, next_row_number = [], 1
    for *key, first_id, row_count in sorted(block_stats):
        offsets.append((*key, next_row_number - first_id))
        next_row_number += row_count

    # Spark knows the size of a local relation and broadcasts it only if it is below the threshold.
    schema = indexed_df.select(*block_cols, col(output_col).alias("_shift")).schema
    joined_df = indexed_df.join(
        from_rows(df.sparkSession, offsets, schema), list(block_cols), "left"
    )
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_shift"
    )
