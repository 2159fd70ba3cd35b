"""A versioned manifest that tracks a table's current files."""

import json

from pyspark.sql import SparkSession

from tallyfit.sources import folders


class Manifest:
    """A JSON record under ``<table>/_manifest``, updated atomically by a single writer.

    Each version is a new, sequentially numbered file, so a failed write leaves the previous version
    current. The latest version is found by exponential search rather than a directory listing: one
    existence check if this instance has already seen it, otherwise O(log n). All versions must be
    retained.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._spark = spark
        self._folder = f"{table_path.rstrip('/')}/_manifest"
        self._edition = 0

    def read(self) -> dict | None:
        """Return the latest record, or None if nothing has been published."""
        version, step = self._edition, 1
        while self._exists(version + step):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._exists(version + step):
                version += step
        self._edition = max(self._edition, version)
        return (
            json.loads(folders.read_text(self._spark, self._path(version)))
            if version
            else None
        )

    def publish(self, record: dict) -> None:
        """Commit ``record`` as the next version.

        Raises ``OSError`` if another writer has committed since the last read.
        """
        version = self._edition + 1
        folders.write_text(self._spark, self._path(version), json.dumps(record))
        self._edition = version

    def _exists(self, version: int) -> bool:
        return folders.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
