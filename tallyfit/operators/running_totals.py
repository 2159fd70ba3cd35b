"""Global or per-group running totals that don't require a whole group to fit in one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tallyfit.sources.workspace import materialize_as_parquet


def with_preceding_sums(
    df: DataFrame,
    sum_cols: Mapping[str, str],
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running totals within each group, excluding the current row.

    ``sum_cols`` maps each output column to the input column to sum. Rows are range-partitioned
    evenly, and only the partition totals are combined in a single task. Use integer or decimal
    columns, whose sums don't depend on the partition boundaries.
    """
    range_key = struct(*group_cols, spark_partition_id().alias("_range"))
    ranges_df = materialize_as_parquet(
        df.repartitionByRange(*group_cols, *order_by).withColumn("_piece", range_key),
        "ranges",
    )

    totals_df = ranges_df.groupBy("_piece").agg(
        *(F.sum(src).alias(dst) for dst, src in sum_cols.items())
    )
    group_window = Window.partitionBy(
        *(f"_piece.{name}" for name in group_cols)
    ).orderBy("_piece._range")
    offsets_df = totals_df.withColumns(
        {dst: F.sum(dst).over(group_window) - col(dst) for dst in sum_cols}
    )
    local_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        dst: col(dst) + F.sum(src).over(local_window) - col(src)
        for dst, src in sum_cols.items()
    }
    return (
        ranges_df.join(offsets_df, "_piece").withColumns(preceding_sums).drop("_piece")
    )
