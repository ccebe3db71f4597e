"""Utilities for Hadoop-compatible file systems and scratch storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from fraudlake.errors import StorageError
from fraudlake.session import session_settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, a cached DataFrame keeps all its shuffle partitions, and each write produces that many files.
_COALESCE_BEFORE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that non-Spark readers resolve the same location."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", location)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches a glob pattern."""
    return len(_glob_status(spark, folder, pattern)) > 0


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def move_file(
    spark: SparkSession, source: str, target: str, modified_ms: int | None = None
) -> None:
    """Move a file within one file system, optionally setting its modification time."""
    file_system, path = _get_fs_and_path(spark, source)
    if modified_ms is not None:
        file_system.setTimes(path, modified_ms, -1)
    if not file_system.rename(path, _hadoop_path(spark, target)):
        raise StorageError(f"could not move {source} to {target}")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage that is deleted when its :func:`scratch_scope` or the application exits."""
    location = f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created within this context on exit, so that they do not accumulate.

    Yields :func:`materialize` bound to the enclosing scope, for results that must outlive this one.
    """
    scoped_folders: list[str] = []
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scoped_folders:
            file_system, path = _get_fs_and_path(spark, location)
            file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The copy survives executor loss, pins non-deterministic values, and
    gives the planner accurate size statistics.
    """
    location = f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    with session_settings(rows.sparkSession, _COALESCE_BEFORE_CACHING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise StorageError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return _local_temp_root()


@cache
def _local_temp_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='fraudlake-')}"


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(path) or []


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
