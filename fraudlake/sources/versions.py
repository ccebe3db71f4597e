"""Versioned tables with atomic commits, stored as numbered folders that become visible only once fully written.

Readers see the previous version until the next one is committed, and keep seeing it if the write fails. Full
snapshots rotate through a fixed set of ``copy-`` folders, so rebuilds do not accumulate. An incremental version
is written to a ``changes-`` folder, with a manifest of the earlier files that still belong to the table.
Only one job at a time may publish to a table.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.sources.tables import (
    read_if_exists,
    overwrite_table,
    require_replaceable,
)
from fraudlake.storage import escape_glob, exists, find, has_glob_match, make_folder

RETAINED_VERSIONS = 3

_FINISHED = "_SUCCESS"
_VERSION = "_version"
_KEPT_FILES = "_kept_files"


def list_numbered_folders(
    spark: SparkSession, root: str, pattern: str
) -> dict[int, str]:
    """Return ``<label>=<number>`` folders matching a glob, directly or via ``_SUCCESS``, keyed by number."""
    folders = [
        match.removesuffix(f"/{_FINISHED}") for match in find(spark, root, pattern)
    ]
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def list_committed_folders(
    spark: SparkSession, root: str, label: str
) -> dict[int, str]:
    """Return the ``<label>=<number>`` folders under ``root`` that have a ``_SUCCESS`` marker, keyed by number."""
    return list_numbered_folders(spark, root, f"{label}=*/{_FINISHED}")


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains a version folder, committed or not."""
    return has_glob_match(spark, root, "{copy,changes}-*")


def publish_version(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    retained_versions: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Atomically replace a table and return it. The last ``retained_versions`` snapshots stay for active readers."""
    if retained_versions < 2:
        raise ValueError(
            "the current copy has to be retained beside the one being written"
        )
    spark = df.sparkSession
    if not is_versioned(spark, root):
        require_replaceable(spark, root)
    versions = _list_versions(spark, root)
    oldest_folder = min(
        (f"copy-{slot}" for slot in range(retained_versions)),
        key=lambda folder: versions.get(folder, 0),
    )
    written_df = overwrite_table(df, f"{root}/{oldest_folder}", fmt=fmt)
    _commit_version(spark, root, oldest_folder)
    return written_df


def publish_changes(
    df: DataFrame, root: str, replaced_files: Collection[str]
) -> DataFrame:
    """Publish a Parquet table version in which ``df`` replaces ``replaced_files``; return the newly written rows."""
    spark = df.sparkSession
    folder = f"changes-{max(_list_versions(spark, root).values(), default=0) + 1}"
    retained_files = pa.array(
        sorted(set(_list_current_files(spark, root)) - set(replaced_files)), pa.string()
    )
    written_df = overwrite_table(df, f"{root}/{folder}")
    spark.createDataFrame(pa.table({"file": retained_files})).coalesce(1).write.text(
        f"{root}/{folder}/{_KEPT_FILES}/list"
    )
    _commit_version(spark, root, folder)
    return written_df


def read_current(
    spark: SparkSession, root: str, fmt: str = "parquet"
) -> DataFrame | None:
    """Read the latest committed version, or ``root`` itself if unversioned. Return None if neither exists."""
    folder = _current_folder(spark, root)
    if folder is None:
        return read_if_exists(spark, root, fmt)
    if exists(spark, f"{root}/{folder}/{_KEPT_FILES}"):
        return spark.read.parquet(
            *[
                escape_glob(f"{root}/{file}")
                for file in _list_current_files(spark, root)
            ]
        )
    return read_if_exists(spark, f"{root}/{folder}", fmt)


def source_file_path() -> Column:
    """Return the source file of a :func:`read_current` row, as the relative path :func:`publish_changes` expects."""
    return F.substring_index("_metadata.file_path", "/", -2)


def _list_versions(spark: SparkSession, root: str) -> dict[str, int]:
    markers = [
        marker.rsplit("/", 2)
        for marker in find(spark, root, f"{{copy,changes}}-*/{_VERSION}.*")
    ]
    return {folder: int(marker.rpartition(".")[2]) for _, folder, marker in markers}


def _current_folder(spark: SparkSession, root: str) -> str | None:
    versions = _list_versions(spark, root)
    return max(versions, key=versions.get, default=None)


def _commit_version(spark: SparkSession, root: str, folder: str) -> None:
    make_folder(
        spark,
        f"{root}/{folder}/{_VERSION}.{max(_list_versions(spark, root).values(), default=0) + 1}",
    )


def _list_current_files(spark: SparkSession, root: str) -> list[str]:
    folder = _current_folder(spark, root)
    if folder is None:
        return []
    added_files = [
        f"{folder}/{file.rpartition('/')[2]}"
        for file in find(spark, f"{root}/{folder}", "part-*")
    ]
    manifest_df = read_if_exists(spark, f"{root}/{folder}/{_KEPT_FILES}/list", "text")
    return (
        added_files
        if manifest_df is None
        else added_files + [file for [file] in manifest_df.collect()]
    )
