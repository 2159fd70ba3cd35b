"""Document column expressions and helpers for joining per-key decisions back to documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallyfit.functions.names import quote
from tallyfit.sources.workspace import materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"
# Maximum duplicate rows per key for a single task. Larger groups are split across tasks.
MAX_REPEATS_PER_TASK = 10_000


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def unicode_text(name: str = "text") -> Column:
    """Return a text column with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def in_fold(fold: int, folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``folds`` equals ``fold``.

    Evaluates to false for a null ID.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def row_key(**extra_fields: Column) -> Column:
    """Build a compact join key so that decisions can be shuffled without the text.

    The key is never null and distinguishes different texts with a null or duplicate ``doc_id``.
    """
    extra_cols = (value.alias(name) for name, value in extra_fields.items())
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"), *extra_cols
    )


def whole_row_key(docs: DataFrame, **extra_fields: Column) -> Column:
    """Build a ``row_key`` shared only by rows that are equal in every column.

    Rows with the same key are interchangeable, so no further tie-breaker is needed.
    """
    metadata_json = to_json(struct(*map(quote, docs.drop("text").columns)))
    return row_key(**extra_fields, others_hash=xxhash64(metadata_json))


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each document into a ``doc`` struct and join it to ``decisions`` on ``key``.

    This is the only shuffle of the text. Spark's skew join optimization splits hot keys.
    """
    return _pack_documents(docs, key, decisions).join(decisions, "key", how)


def join_decisions_deduplicated(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Like ``join_decisions``, but deduplicate the documents by key first."""
    return limit_per_key(_pack_documents(docs, key, decisions), 1).join(
        decisions, "key"
    )


def join_decisions_numbered(
    docs: DataFrame, key: Column, decisions: DataFrame, key_counts: DataFrame
) -> DataFrame:
    """Like ``join_decisions``, but add ``occurrence``, a 1-based row number within each key.

    ``key_counts`` is the output of ``count_by_key``. If a key has too many rows for one task, rows
    are numbered within each input partition and offset by the key's count in earlier partitions.
    """
    packed = _pack_documents(docs, key, decisions)
    if (key_counts.agg(F.max("rows")).first()[0] or 0) <= MAX_REPEATS_PER_TASK:
        return packed.join(decisions, "key").withColumn(
            "occurrence", _row_number_within("key")
        )

    # Materialize so that each row's partition ID stays stable across task retries.
    partitioned = materialize_as_parquet(
        packed.withColumn("part", spark_partition_id()), "parts"
    )
    counts = partitioned.groupBy("key", "part").agg(count("*").alias("in_part"))
    running_total = F.sum("in_part").over(Window.partitionBy("key").orderBy("part"))
    offsets = counts.select(
        "key", "part", (running_total - col("in_part")).alias("occurrence")
    )
    # Repartition both sides, otherwise the window could reuse their partitioning by key alone.
    offsets = offsets.join(decisions, "key").repartition("key", "part")
    joined = partitioned.repartition("key", "part").join(offsets, ["key", "part"])
    occurrence = col("occurrence") + _row_number_within("key", "part")
    return joined.withColumn("occurrence", occurrence).drop("part")


def count_by_key(docs: DataFrame, key: Column, size: Column) -> DataFrame:
    """Materialize a table of each ``key``, its per-row ``size`` and its row count (``rows``)."""
    grouped = docs.groupBy(key.alias("key"), size.alias("size"))
    return materialize_as_parquet(grouped.agg(count("*").alias("rows")), "sizes")


def limit_per_key(rows: DataFrame, max_rows: int) -> DataFrame:
    """Keep at most ``max_rows`` rows per ``key``. Small limits also apply before the shuffle."""
    numbered = rows.withColumn("occurrence", _row_number_within("key"))
    return numbered.filter(col("occurrence") <= max_rows).drop("occurrence")


def annotate(docs: DataFrame, fields: Column) -> DataFrame:
    """Pack each document into a ``doc`` struct and expand the ``fields`` struct into columns."""
    return docs.select(struct("*").alias("doc"), fields.alias("new")).select(
        "doc", "new.*"
    )


def unpack(rows: DataFrame) -> DataFrame:
    """Flatten ``doc`` and append the other columns, which take precedence on name collisions."""
    added_cols = [name for name in rows.columns if name != "doc"]
    doc_fields = [
        name
        for name in rows.schema["doc"].dataType.names
        if name.lower() not in added_cols
    ]
    return rows.select(
        *(col("doc")[name].alias(name) for name in doc_fields), *added_cols
    )


def bounded_sample(
    rows: DataFrame, stratum_col: str, identity: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows per non-null stratum, using a hash of ``identity``.

    Adds a pseudorandom 1-based ``rank`` and a sampling ``weight``, the number of input rows each
    sampled row represents. Rows are prefiltered before the ranking shuffle, so a skewed stratum
    sends no more rows to a single task than any other.
    """
    sizes = materialize_as_parquet(
        rows.groupBy(stratum_col).agg(count("*").alias("weight")), "strata"
    )
    candidates = rows.join(sizes, stratum_col).filter(
        deterministic_uniform(identity) * col("weight") < 1.2 * max_rows + 50
    )
    rank = row_number().over(
        Window.partitionBy(stratum_col).orderBy(deterministic_uniform(identity))
    )
    weight = greatest(col("weight") / max_rows, lit(1.0))
    return candidates.withColumns({"rank": rank, "weight": weight}).filter(
        col("rank") <= max_rows
    )


def _pack_documents(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    # Match the key types exactly so that a window by key and the join can share a partitioning.
    key = key.cast(decisions.schema["key"].dataType)
    return docs.select(struct("*").alias("doc"), key.alias("key"))


def _row_number_within(*group: str) -> Column:
    return row_number().over(Window.partitionBy(*group).orderBy(lit(0)))
