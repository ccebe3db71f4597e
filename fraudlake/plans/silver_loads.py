"""Incremental silver loads: append the bronze objects that no earlier load has processed.

Loads are numbered. Load *n* creates the marker ``<checkpoint>/started=n``, writes its rows to
``<silver>/year=/month=/day=/load=n``, and only then commits its keys to ``<checkpoint>/load=n``. If it is
interrupted, the next run overwrites the same silver partition, even on a later day, instead of appending to it.
No other load is ever overwritten, even if the checkpoint is lost. The marker ``<checkpoint>/published=n``
records that downstream layers include all loads up to *n*.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.errors import MissingColumnsError
from fraudlake.functions.record_rules import EVENT_FIELDS
from fraudlake.functions.times import date_partition_path, time_literal, utc_now
from fraudlake.plans import silver
from fraudlake.sources.bronze import ENRICHED, get_enriched_objects, in_lanes
from fraudlake.sources.key_index import KeyIndex
from fraudlake.sources.tables import (
    SCHEMAS,
    create_empty_df,
    read_or_empty,
    overwrite_table,
)
from fraudlake.sources.versions import list_committed_folders, list_numbered_folders
from fraudlake.storage import cached, find, make_folder

log = logging.getLogger(__name__)

_LOAD = "load"
_STARTED = "started"
_PUBLISHED = "published"
_APPENDED_COLUMNS = (*silver.EVENT_COLUMNS, *silver.FEATURE_COLUMNS, "object_key")


def read_loaded_keys(spark: SparkSession, checkpoint_location: str) -> DataFrame:
    """Read the ``object_key`` of every object loaded so far. A missing checkpoint is treated as empty."""
    folders = list_committed_folders(spark, checkpoint_location, _LOAD).values()
    if not folders:
        return create_empty_df(spark, SCHEMAS["processed_files"])
    return spark.read.schema(SCHEMAS["processed_files"]).parquet(*folders)


def mark_loaded(keys: DataFrame, checkpoint_location: str, number: int) -> None:
    """Commit a load's keys to the checkpoint. Load 0 is reserved for migrating a previous loader's checkpoint."""
    overwrite_table(
        keys.select("object_key"), f"{checkpoint_location}/{_LOAD}={number}"
    )


def load_new_objects(
    writes: DataFrame,
    silver_location: str,
    checkpoint_location: str,
    unreadable_location: str,
    loaded_at: datetime | None = None,
    skip_known_events: bool = False,
    quarantine_location: str | None = None,
) -> DataFrame:
    """Append the enriched objects that are not in the checkpoint, and return the appended rows.

    Events are deduplicated within the load. An event already loaded under another key is appended again unless
    ``skip_known_events`` is set; ``silver.deduplicate_across_loads`` removes such duplicates afterwards.
    If ``quarantine_location`` is set, rows that would fail the quality gate are written there instead.
    """
    spark = writes.sparkSession
    loaded_at = loaded_at or utc_now()
    # Keys sort by date, so when the input covers only recent days, the scan skips most of the checkpoint.
    [min_key] = writes.filter(in_lanes(ENRICHED)).agg(F.min("object_key")).first()
    loaded_keys = (
        read_loaded_keys(spark, checkpoint_location)
        .filter(F.col("object_key") >= min_key)
        .distinct()
    )
    new_objects = (
        get_enriched_objects(writes)
        .select("object_key", "body")
        .join(loaded_keys, "object_key", "left_anti")
    )
    with cached(silver.parse_objects(new_objects)) as parsed:
        events = silver.with_features(silver.deduplicate_events(parsed)).select(
            *_APPENDED_COLUMNS
        )
        if not _count_and_check_fields(parsed):
            log.info("No new bronze objects")
            return create_empty_df(spark, events.schema)

        number = _allocate_load_number(spark, checkpoint_location, silver_location)
        if skip_known_events:
            events = _get_event_index(
                silver_location, checkpoint_location, quarantine_location
            ).unknown(events, number)

        partition = f"{_LOAD}={number}"
        uncommitted = find(spark, silver_location, f"*/*/*/{partition}")
        folder = (
            uncommitted[0]
            if uncommitted
            else f"{silver_location}/{date_partition_path(loaded_at)}/{partition}"
        )
        quarantine_folder = quarantine_location and f"{quarantine_location}/{partition}"
        with silver.screened(
            events.withColumn("loaded_at", time_literal(loaded_at)), quarantine_folder
        ) as rows:
            appended = overwrite_table(rows, folder)
        overwrite_table(
            silver.get_unreadable_objects(parsed), f"{unreadable_location}/{partition}"
        )
        mark_loaded(parsed, checkpoint_location, number)
    return appended.drop("loaded_at")


def read_load_progress(
    spark: SparkSession, checkpoint_location: str
) -> tuple[int, int]:
    """Return the last published and the last committed load numbers, each 0 if there is none."""
    published = list_numbered_folders(spark, checkpoint_location, f"{_PUBLISHED}=*")
    return max(published, default=0), max(
        list_committed_folders(spark, checkpoint_location, _LOAD), default=0
    )


def mark_published(spark: SparkSession, checkpoint_location: str, number: int) -> None:
    """Record that all downstream layers contain the loads up to and including ``number``."""
    make_folder(spark, f"{checkpoint_location}/{_PUBLISHED}={number}")


def read_unpublished_rows(
    spark: SparkSession, silver_location: str, checkpoint_location: str
) -> DataFrame:
    """Read the rows of committed but unpublished loads. All other load partitions are pruned."""
    last_published, last_committed = read_load_progress(spark, checkpoint_location)
    stored = read_or_empty(
        spark, silver_location, f"{SCHEMAS['silver_events']}, {_LOAD} bigint"
    )
    return stored.filter(F.col(_LOAD).between(last_published + 1, last_committed)).drop(
        _LOAD
    )


def _get_event_index(
    silver_location: str, checkpoint_location: str, quarantine_location: str | None
) -> KeyIndex:
    """Return the index of known event ids.

    Quarantined events count as known so that a later duplicate cannot replace them, matching a full rebuild.
    """
    load_patterns = {silver_location: f"*/*/*/{_LOAD}="}
    if quarantine_location:
        load_patterns[quarantine_location] = f"{_LOAD}="
    return KeyIndex(
        f"{checkpoint_location}/event_ids", "event_id string", "event_id", load_patterns
    )


def _allocate_load_number(
    spark: SparkSession, checkpoint_location: str, silver_location: str
) -> int:
    """Return the uncommitted load's number, or allocate an unused number and mark it as started."""
    last_started = max(
        list_numbered_folders(spark, checkpoint_location, f"{_STARTED}=*"), default=0
    )
    if last_started and last_started not in list_committed_folders(
        spark, checkpoint_location, _LOAD
    ):
        return last_started
    number = (
        max(
            [
                last_started,
                *list_numbered_folders(spark, silver_location, f"*/*/*/{_LOAD}=*"),
            ]
        )
        + 1
    )
    make_folder(spark, f"{checkpoint_location}/{_STARTED}={number}")
    return number


def _count_and_check_fields(parsed: DataFrame) -> int:
    """Count a load's objects. Raise if all readable records lack a field, which signals an upstream schema change."""
    object_count, readable_count, *field_presence = parsed.agg(
        F.count("*"),
        F.count_if("readable"),
        *[F.bool_or(f"has.{name}") for name in EVENT_FIELDS],
    ).first()
    missing = [
        name for name, is_present in zip(EVENT_FIELDS, field_presence) if not is_present
    ]
    if readable_count and missing:
        raise MissingColumnsError("the bronze load", missing)
    return object_count
