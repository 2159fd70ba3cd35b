"""Crash-safe overwrites of tables, reports and models that always leave a complete version.

Spark's overwrite mode deletes first, so a failed job or a mistyped path destroys data. Instead,
each new version is written to its own directory under ``_versions`` and committed by updating a
small manifest.

Where renames are cheap, the new directory is then moved to the target path so that any reader can
find it, and the old one moves to ``_replaced``, where a retention policy may expire it. On an
object store a rename is a copy, so the data stays in place and readers locate it with
``get_current_version_path``.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyfit.sources import folders
from tallyfit.sources.manifest import Manifest

OBJECT_STORES = {"cos", "gs", "oss", "s3", "s3a", "s3n", "swift", "wasb", "wasbs"}


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory containing the latest committed version of ``path``."""
    versions_dir = _get_versions_dir(path)
    record = Manifest(spark, versions_dir).read()
    if record and folders.exists(spark, f"{versions_dir}/{record['folder']}"):
        return f"{versions_dir}/{record['folder']}"
    return path


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and, on success, commit its contents as the new version of ``path``."""
    versions_dir = _get_versions_dir(path)
    version_id = uuid.uuid4().hex
    manifest = Manifest(spark, versions_dir)
    is_first_write = manifest.read() is None and not folders.exists(spark, path)
    can_rename = folders.get_filesystem_scheme(spark, path) not in OBJECT_STORES
    yield f"{versions_dir}/{version_id}"

    if not (is_first_write and can_rename):
        manifest.publish({"folder": version_id})
    if can_rename:
        parent, name = posixpath.split(path.rstrip("/"))
        if folders.exists(spark, path):
            folders.move(
                spark, path, posixpath.join(parent, "_replaced", f"{name}-{version_id}")
            )
        folders.move(spark, f"{versions_dir}/{version_id}", path)


def _get_versions_dir(path: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, "_versions", name)
