"""Helpers for Parquet tables, DataFrames built from local rows, and small reports."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.sources.versions import get_current_version_path, replacing


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from ``data_dir``."""
    return read_stored_table(spark, table_path(data_dir, name))


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, using the latest committed version if ``write_table`` wrote it."""
    return spark.read.parquet(get_current_version_path(spark, path))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a Parquet table and return a DataFrame that reads it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(
        get_current_version_path(df.sparkSession, path)
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a small report as one JSON Lines file and return a DataFrame that reads it back."""
    spark = report.sparkSession
    with replacing(spark, path) as staging_path:
        report.repartition(1).write.json(staging_path, ignoreNullFields=False)
    return spark.read.schema(report.schema).json(get_current_version_path(spark, path))


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str | StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Create a DataFrame from local rows with an explicit schema.

    Rows are passed via Arrow and embedded in the plan, so reading them starts no Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.repartition(partitions) if partitions else df
