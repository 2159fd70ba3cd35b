"""Incrementally maintained token totals by source, language and tokenizer version.

A batch never recounts the corpus. It appends a changelog entry for each new or updated count, and a
retraction (a negated entry) for each earlier count that it replaces or deletes. These deltas are
added to the previous totals, and the entries and totals are published in one atomic commit.
"""

import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    zeroifnull,
)

from tallyfit.llm.blocks import make_block_udf
from tallyfit.llm.documents import unicode_text
from tallyfit.llm.vocabularies import Vocabulary
from tallyfit.sources import folders
from tallyfit.sources.manifest import Manifest
from tallyfit.sources.tables import from_rows

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

_BLOCK_BYTES = 1 << 21
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in COUNT_COLUMNS),
    ]
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count bytes and tokens, returning one row per input row and vocabulary.

    Output columns are ``doc_id``, ``source``, ``lang``, ``tokenizer_version``, ``n_bytes`` and
    ``n_tokens``. Texts are encoded in full without special tokens. A null text counts as zero bytes
    and zero tokens.
    """
    schema = ", ".join(f"count_{i} long" for i in range(len(vocabularies)))
    count_udf = make_block_udf(
        partial(_make_token_counter, vocabularies), schema, _BLOCK_BYTES
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    versions = lit([vocabulary.version for vocabulary in vocabularies])
    by_version = explode(map_from_arrays(versions, array("counts.*")))
    counts = docs.select(
        "doc_id", "source", "lang", n_bytes, count_udf(unicode_text()).alias("counts")
    )
    return counts.select("*", by_version.alias("tokenizer_version", "n_tokens")).drop(
        "counts"
    )


class TokenRollup:
    """A directory of changelog entries and totals, updated by a single writer in numbered batches.

    When there are more than ``max_parts`` entry directories, a commit compacts them into one.
    Directories no longer referenced by the manifest are never read again and may be expired.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 64) -> None:
        self._spark = spark
        self._path = path
        self._max_parts = max_parts
        self._manifest = Manifest(spark, path)

    def totals(self) -> DataFrame:
        """Return document, byte and token totals per non-empty group, including null keys."""
        return self._scan(self._state()["totals"], _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if it or a later one is already committed.

        ``deletes`` are applied first, across all tokenizer versions; unknown ids are ignored. Then
        ``counts``, as returned by ``count_tokens``, is upserted by id and version. Duplicate ids
        within a batch are all counted. Rows with a null id are counted and can never be retracted.
        """
        state = self._state()
        if state["batch"] is not None and batch_id <= state["batch"]:
            return False
        attempt_dir = f"batch-{batch_id}-{uuid.uuid4().hex}"
        empty_df = self._scan([], _ENTRIES_SCHEMA)
        counts = empty_df if counts is None else counts.withColumn("n_docs", lit(1))
        deletes = empty_df if deletes is None else deletes
        added_parts = self._write(counts.to(empty_df.schema), f"{attempt_dir}/added")
        history = self._scan(state["entries"], _ENTRIES_SCHEMA)
        retractions = _build_retractions(
            history, self._scan(added_parts, _ENTRIES_SCHEMA), deletes.select("doc_id")
        )
        delta_parts = added_parts + self._write(retractions, f"{attempt_dir}/retracted")

        deltas = self._scan(delta_parts, _TOTALS_SCHEMA)
        totals = _aggregate_entries(
            self._scan(state["totals"], _TOTALS_SCHEMA).unionByName(deltas),
            *GROUP_COLUMNS,
        )
        totals = self._write(totals, f"{attempt_dir}/totals")
        entry_parts = state["entries"] + delta_parts
        if len(entry_parts) > self._max_parts:
            compacted = _aggregate_entries(
                self._scan(entry_parts, _ENTRIES_SCHEMA), "doc_id", *GROUP_COLUMNS
            )
            entry_parts = self._write(
                compacted.orderBy("doc_id"), f"{attempt_dir}/netted"
            )
        self._manifest.publish(
            {"batch": batch_id, "entries": entry_parts, "totals": totals}
        )
        return True

    def _state(self) -> dict:
        return self._manifest.read() or {"batch": None, "entries": [], "totals": []}

    def _write(self, df: DataFrame, part: str) -> list[str]:
        df.write.parquet(f"{self._path}/{part}")
        return [part]

    def _scan(self, parts: list[str], schema: str) -> DataFrame:
        if not parts:
            return from_rows(self._spark, [], schema)
        paths = (folders.escape_glob(f"{self._path}/{part}") for part in parts)
        return self._spark.read.schema(schema).parquet(*paths)


def _build_retractions(
    history: DataFrame, upserts: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Build negated entries that cancel the current counts of deleted and updated documents."""
    # The id range filter is pushed down to the scan, so a batch of new ids skips the history.
    min_id, max_id = (
        upserts.select("doc_id")
        .union(deletes)
        .agg(F.min("doc_id"), F.max("doc_id"))
        .first()
    )
    history = history.filter(col("doc_id").between(lit(min_id), lit(max_id)))
    superseded = history.join(upserts, ["doc_id", "tokenizer_version"], "semi")
    affected = history.join(deletes, "doc_id", "semi").unionByName(
        superseded.join(deletes, "doc_id", "anti")
    )
    return _aggregate_entries(affected, "doc_id", *GROUP_COLUMNS).withColumns(
        {name: -col(name) for name in COUNT_COLUMNS}
    )


def _aggregate_entries(entries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return entries.groupBy(*keys).agg(*sums).filter("n_docs != 0")


def _make_token_counter(vocabularies: Sequence[Vocabulary]):
    tokenizers = [vocabulary.tokenizer() for vocabulary in vocabularies]

    def count_block_tokens(texts: pa.Array) -> dict:
        return {
            f"count_{i}": tokenizer.count(texts)
            for i, tokenizer in enumerate(tokenizers)
        }

    return count_block_tokens
