"""Idempotent upserts into a directory of Parquet files."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    max_by,
    regexp_replace,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyfit.sources import folders
from tallyfit.sources.manifest import Manifest
from tallyfit.sources.tables import from_rows
from tallyfit.sources.workspace import cached

# (data directory, number of versions it covers). A partition's layers are ordered oldest first.
Layer = tuple[str, int]


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key and increasing version numbers.

    Rows are partitioned by ``part``, a SQL expression over the keys, such as the day. Each version
    appends a layer of changed rows to the affected partitions without reading or writing the
    others. A version is committed once the manifest references it, so a failed write leaves the
    previous version intact and a replayed version is ignored.

    When a partition exceeds ``max_chain`` layers, its newest layers are compacted. An older layer
    is included only once the newer layers cover at least as many versions, so old rows are
    rewritten less and less often. Directories that the manifest no longer references may be
    expired by a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: str = "0",
        max_chain: int = 20,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._part = expr(part).cast("string")
        self._max_chain = max_chain
        self._manifest = Manifest(spark, path)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return self._state()[0]

    def read(self) -> DataFrame:
        """Read the current snapshot. Only partitions with multiple layers need a shuffle."""
        return self._current(self._state()[1].values())

    def upsert(self, changes: DataFrame, version: int) -> bool:
        """Upsert rows (at most one per key). Return False if the version is already committed."""
        latest_version, partitions = self._state()
        if version <= latest_version:
            return False
        df = changes.to(StructType.fromDDL(self.schema))
        new_dirs = self._write(
            df.withColumn("_version", lit(version).cast("bigint")), version
        )
        partitions |= {
            name: [*partitions.get(name, []), (layer_dir, 1)]
            for name, layer_dir in new_dirs.items()
        }

        to_compact = {
            name: _select_layers_to_compact(partitions[name])
            for name in new_dirs
            if len(partitions[name]) > self._max_chain
        }
        if to_compact:
            compacted_dirs = self._write(
                self._newest_per_key(self._scan(to_compact.values())), version
            )
            for name, layers in to_compact.items():
                num_versions = sum(count for _, count in layers)
                partitions[name][-len(layers) :] = [
                    (compacted_dirs[name], num_versions)
                ]
        self._manifest.publish({"version": version, "parts": partitions})
        return True

    def add(self, increments: DataFrame, version: int) -> bool:
        """Like ``upsert``, but increment each non-key column, starting from 0 for new keys."""
        latest_version, partitions = self._state()
        if latest_version < 0 or version <= latest_version:
            return self.upsert(increments, version)
        with cached(increments):
            affected_partitions = (
                increments.select(self._part_name()).distinct().collect()
            )
            existing_df = self._current(
                [
                    partitions[name]
                    for (name,) in affected_partitions
                    if name in partitions
                ]
            )
            sums = (
                (increments[name] + zeroifnull(existing_df[name])).alias(name)
                for name in existing_df.columns
                if name not in self.keys
            )
            joined_df = increments.join(existing_df.hint("merge"), self.keys, "left")
            return self.upsert(joined_df.select(*self.keys, *sums), version)

    def _state(self) -> tuple[int, dict[str, list[Layer]]]:
        record = self._manifest.read()
        return (record["version"], record["parts"]) if record else (-1, {})

    def _part_name(self) -> Column:
        """Return the partition name, sanitized so that it needs no escaping in a path."""
        return concat_ws("", lit("p"), regexp_replace(self._part, "[^0-9A-Za-z-]", "_"))

    def _write(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write rows to a new directory and return the subdirectory of each partition written."""
        attempt_dir = f"{version:012d}-{uuid.uuid4().hex}"
        output_df = df.withColumn("part", self._part_name())
        output_df = output_df.sortWithinPartitions("part", *self.keys)
        output_df.write.parquet(f"{self.path}/{attempt_dir}", partitionBy="part")
        partition_dirs = folders.children(self.spark, f"{self.path}/{attempt_dir}")
        return {
            name.removeprefix("part="): f"{attempt_dir}/{name}"
            for name in partition_dirs
        }

    def _current(self, partitions: Iterable[list[Layer]]) -> DataFrame:
        single_layer_df = self._scan(
            layers for layers in partitions if len(layers) == 1
        )
        multi_layer_df = self._scan(layers for layers in partitions if len(layers) > 1)
        return single_layer_df.unionByName(self._newest_per_key(multi_layer_df)).drop(
            "_version"
        )

    def _scan(self, partitions: Iterable[list[Layer]]) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = [
            folders.escape_glob(f"{self.path}/{layer_dir}")
            for layers in partitions
            for layer_dir, _ in layers
        ]
        if not paths:
            return from_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        latest_values = (max_by(name, "_version").alias(name) for name in value_columns)
        return df.groupBy(*self.keys).agg(*latest_values).select(*df.columns)


def _select_layers_to_compact(layers: list[Layer]) -> list[Layer]:
    """Select the newest layers for compaction.

    Starts with the last two, then adds each preceding layer as long as it covers no more versions
    than all newer layers combined.
    """
    start = len(layers) - 2
    while start and layers[start - 1][1] <= sum(count for _, count in layers[start:]):
        start -= 1
    return layers[start:]
