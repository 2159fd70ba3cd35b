"""Helpers for reading an input directory as a stream and writing a stream to a table.

Every job checkpoints to ``<output>/progress``. With ``every`` unset it processes the available
files and returns; with a trigger interval such as ``"1 minute"`` it runs until it is stopped.
Either way, restarting with the same output resumes without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.sources.csv import CSV_OPTIONS

# The file source tracks processed file names for this long, and skips any file whose timestamp is
# this much older than the newest file's. Spark's default of a week would drop backfills.
MAX_FILE_AGE = "400d"


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files under a directory as a stream. They must appear atomically, e.g. by rename."""
    options = {"recursiveFileLookup": True, "maxFileAge": MAX_FILE_AGE}
    if file_format == "csv":
        options |= {"header": True, **CSV_OPTIONS}
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(inbox, file_format, schema, **options)


def append_to_table(
    df: DataFrame,
    path: str,
    output: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> None:
    """Append to a Parquet table. Its commit log hides the files of failed attempts from readers."""
    writer = df.writeStream.format("parquet").option("path", path)
    _run_query(writer.partitionBy(*partition_by), output, every)


def publish_batches(
    df: DataFrame,
    publish: Callable[[DataFrame, int], bool],
    output: str,
    every: str | None,
    mode: str = "update",
) -> None:
    """Pass each micro-batch and its number to ``publish``, which returns False on a replay."""

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        if not publish(batch, batch_number):
            # Force evaluation: Spark commits streaming state only when the batch is computed.
            batch.write.format("noop").mode("append").save()

    _run_query(
        df.writeStream.outputMode(mode).foreachBatch(process_batch), output, every
    )


def _run_query(writer: DataStreamWriter, output: str, every: str | None) -> None:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start(checkpointLocation=f"{output}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
