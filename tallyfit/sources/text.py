"""Read plain or compressed text files as DataFrames of lines, and write short text outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.sources.numbering import with_row_number_by_block
from tallyfit.sources.tables import from_rows, read_stored_table
from tallyfit.sources.versions import replacing


def read_lines(
    spark: SparkSession, path: str | Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Read text files as one ``raw_line`` row per line, decompressing ``.gz`` files.

    Gzip files are unsplittable, so each is read by one task. Pass ``partitions`` to repartition a
    few large files when the downstream work costs more than a shuffle.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths, recursiveFileLookup=True).toDF("raw_line")
    return lines.repartition(partitions) if partitions else lines


def read_numbered_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read lines as ``raw_line``, with a stable line number in the ``key`` column.

    Lines are numbered from 1 across all files in path order, regardless of how Spark splits them. A
    path ending in ``.parquet`` is read as a pre-numbered table that already has both columns.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_stored_table(spark, path).select(key, "raw_line")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("raw_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return with_row_number_by_block(
        lines, ["file_path", "file_block_start"], key
    ).select(key, "raw_line")


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a short string as a single file under ``path``, replacing any previous output."""
    with replacing(spark, path) as staging_path:
        from_rows(spark, [(text,)], "value string").write.text(staging_path)
