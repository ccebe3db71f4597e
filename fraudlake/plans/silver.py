"""Full rebuilds, merges and rewrites of the silver table, which holds one typed row per event."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.errors import SchemaMismatchError, StorageError
from fraudlake.functions.features import TRAINING_PROFILE
from fraudlake.functions.json_values import json_string, parse_lenient_number
from fraudlake.functions.record_rules import EVENT_FIELDS
from fraudlake.functions.times import (
    DATE_PARTITION_COLUMNS,
    date_partition_columns,
    parse_event_time,
)
from fraudlake.functions.values import has_text, null_as_zero, explode_records
from fraudlake.operators.dedup import first_per_key, last_per_key
from fraudlake.operators.json_records import with_json_fields
from fraudlake.plans import quality
from fraudlake.plans.bronze import record_is_high_value, record_risk_score
from fraudlake.sources.bronze import (
    ENRICHED,
    WRITE_ORDER,
    get_enriched_objects,
    in_lanes,
)
from fraudlake.sources.tables import (
    rebalance_by_partition,
    create_empty_df,
    read_mixed_parquet,
    overwrite_table,
    require_columns,
)
from fraudlake.sources.versions import (
    source_file_path,
    is_versioned,
    publish_changes,
    publish_version,
    read_current,
)
from fraudlake.storage import cached, has_glob_match, materialize

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "amount",
    "device_type",
    "country",
    "event_time",
    "risk_score",
    "is_high_value",
)
EVENT_SCHEMA = """event_id string, user_id string, amount double, device_type string, country string,
    event_time string, risk_score double, is_high_value boolean"""
FEATURE_COLUMNS = ("device_risk_score", "country_risk_flag")
INVALID_TIME_PARTITION = "unreadable"

_MERGE_COLUMNS = ("merge_action", "replaced_rows")
_FILE_COLUMN = "_file"


def read_silver(
    spark: SparkSession, location: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read silver from Parquet: the current version of a versioned table, or all files of an append-only one."""
    current = read_current(spark, location) if is_versioned(spark, location) else None
    return require_columns(
        current or read_mixed_parquet(spark, location), required, location
    )


def parse_objects(objects: DataFrame) -> DataFrame:
    """Parse each bronze ``body`` into typed event columns.

    A field of the wrong type becomes null. ``readable`` indicates whether the body is a JSON object, and
    ``has`` flags which event fields are present. Only unreadable rows keep their body.
    """
    fields = F.col("members")
    parsed_columns = {
        "event_id": json_string(fields["event_id"]),
        "user_id": json_string(fields["user_id"]),
        "amount": parse_lenient_number(fields["amount"]),
        "device_type": json_string(fields["device_type"]),
        "country": json_string(fields["country"]),
        "event_time": json_string(fields["timestamp"]),
        "risk_score": record_risk_score(fields),
        "has": F.struct(
            *[fields[name].isNotNull().alias(name) for name in EVENT_FIELDS]
        ),
        "readable": fields.isNotNull(),
        "body": F.when(fields.isNull(), F.col("body")),
    }
    records = with_json_fields(objects, "body").withColumns(parsed_columns)
    return records.withColumn(
        "is_high_value", record_is_high_value(fields, "amount")
    ).drop("members")


def get_unreadable_objects(parsed: DataFrame) -> DataFrame:
    """Return the key and body of each object that :func:`parse_objects` could not parse."""
    return parsed.filter(~F.col("readable")).select("object_key", "body")


def deduplicate_events(parsed: DataFrame) -> DataFrame:
    """Keep the readable row with the smallest ``object_key`` per event, which is the earliest day's copy."""
    readable = parsed.filter("readable").select(*EVENT_COLUMNS, "object_key")
    return first_per_key(readable, ["event_id"], ["object_key"])


def with_features(events: DataFrame) -> DataFrame:
    """Add the two risk features that the fraud model is trained on."""
    return events.withColumns(TRAINING_PROFILE.features())


def extract_bronze_events(writes: DataFrame) -> DataFrame:
    """Return the event columns that a full rebuild would store."""
    return deduplicate_events(parse_objects(get_enriched_objects(writes))).select(
        *EVENT_COLUMNS
    )


def rebuild_silver(
    writes: DataFrame,
    silver_location: str,
    unreadable_location: str,
    quarantine_location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Rebuild silver from the entire enriched lane, writing unparseable objects to ``unreadable_location``."""
    objects = get_enriched_objects(writes).select("object_key", "body")
    with cached(parse_objects(objects).drop("has")) as parsed:
        overwrite_table(get_unreadable_objects(parsed), unreadable_location)
        return publish_silver(
            deduplicate_events(parsed), silver_location, quarantine_location, fmt
        )


def publish_silver(
    events: DataFrame,
    silver_location: str,
    quarantine_location: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Atomically replace silver with the events and their features, filtered through :func:`screened`."""
    with screened(
        with_features(events.select(*EVENT_COLUMNS)), quarantine_location
    ) as rows:
        return publish_version(rows, silver_location, fmt)


@contextmanager
def screened(rows: DataFrame, quarantine_location: str | None) -> Iterator[DataFrame]:
    """Yield the rows to write to silver, for use within the ``with`` block.

    If ``quarantine_location`` is set, rows that would fail the quality gate are written there instead, with
    the rules they violate.
    """
    if quarantine_location is None:
        yield rows
        return
    with cached(rows):
        invalid_rows = rows.filter(quality.violates_any_rule()).withColumn(
            "broken_rules", quality.broken_rules()
        )
        overwrite_table(invalid_rows, quarantine_location)
        yield rows.filter(~quality.violates_any_rule())


def compute_rebuild_funnel(writes: DataFrame) -> DataFrame:
    """Count the rows removed and remaining at each rebuild step, starting from all writes to the enriched lane."""
    latest = last_per_key(
        writes.filter(in_lanes(ENRICHED)),
        ["object_key"],
        WRITE_ORDER,
        count_as="writes",
    )
    objects = parse_objects(latest.withColumn("visible", F.col("body").isNotNull()))
    events = objects.groupBy("event_id").agg(
        F.sum("writes").alias("writes"),
        F.count_if("visible").alias("visible"),
        F.count_if("readable").alias("readable"),
        F.min_by(
            ~quality.violates_any_rule(), F.when(F.col("readable"), F.col("object_key"))
        ).alias("passes"),
    )
    remaining = {
        "written": null_as_zero(F.sum("writes")),
        "visible": null_as_zero(F.sum("visible")),
        "readable": null_as_zero(F.sum("readable")),
        "deduplicated": F.count("passes"),
        "passing": F.count_if("passes"),
    }
    steps = [
        {
            "step_no": step_no,
            "step_name": name,
            "rows_removed": rows_in - remaining[name],
            "rows_left": remaining[name],
        }
        for step_no, (name, rows_in) in enumerate(
            zip(remaining, [remaining["written"], *remaining.values()]), start=1
        )
    ]
    return events.select(explode_records(*steps))


def deduplicate_across_loads(silver: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per event and count its ``copies``. The result is independent of row order."""
    return first_per_key(
        silver, ["event_id"], ["loaded_at", *EVENT_COLUMNS[1:]], count_as="copies"
    )


def rewrite_by_event_date(silver: DataFrame, location: str) -> DataFrame:
    """Add ``event_ts`` and write silver partitioned by event date. Unparseable times go to a separate partition."""
    timestamped = silver.withColumn("event_ts", parse_event_time("event_time"))
    dated = timestamped.withColumns(date_partition_columns("event_ts")).fillna(
        INVALID_TIME_PARTITION, list(DATE_PARTITION_COLUMNS)
    )
    return overwrite_table(
        rebalance_by_partition(dated, DATE_PARTITION_COLUMNS),
        location,
        DATE_PARTITION_COLUMNS,
    )


def merge_events(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source``, which must be unique on ``event_id``, into ``target``, replacing all matching rows.

    ``merge_action`` is ``inserted``, ``updated`` or ``kept``; ``replaced_rows`` counts the rows replaced.
    Matching ids are computed first. As long as they fit in a broadcast, full rows are never shuffled.
    """
    target_counts = target.groupBy("event_id").agg(F.count("*").alias("replaced_rows"))
    matched_ids = materialize(target_counts.join(source, "event_id", "left_semi"))
    action = F.when(F.col("replaced_rows").isNull(), "inserted").otherwise("updated")
    merged = source.join(matched_ids, "event_id", "left").select(
        *target.columns,
        action.alias("merge_action"),
        null_as_zero("replaced_rows").alias("replaced_rows"),
    )
    return merged.unionByName(
        _mark_as_kept(target.join(matched_ids, "event_id", "left_anti"))
    )


def upsert_silver(
    source: DataFrame, versions_location: str, missing_id_location: str
) -> DataFrame:
    """Upsert events into a versioned silver table, publish the next version and return all of its rows.

    Only files that contain a matching event are rewritten; the others are only scanned for ids. Source
    rows without an event id cannot be matched and are written to ``missing_id_location``.
    """
    target = _read_current_events(source.sparkSession, versions_location)
    mismatched_columns = sorted(
        {name for name, _ in set(source.dtypes) ^ set(target.drop(_FILE_COLUMN).dtypes)}
    )
    if mismatched_columns:
        raise SchemaMismatchError(
            f"the source does not fit silver in columns: {', '.join(mismatched_columns)}"
        )
    source = materialize(source)
    overwrite_table(source.filter(~has_text("event_id")), missing_id_location)
    rows_with_id = source.filter(has_text("event_id"))

    matches = (
        target.select("event_id", _FILE_COLUMN)
        .join(rows_with_id, "event_id", "left_semi")
        .select(_FILE_COLUMN)
    )
    files_to_rewrite = [file for [file] in matches.distinct().collect()]
    is_rewritten = F.col(_FILE_COLUMN).isin(files_to_rewrite)
    merged = merge_events(target.filter(is_rewritten).drop(_FILE_COLUMN), rows_with_id)
    unchanged = _mark_as_kept(target.filter(~is_rewritten).drop(_FILE_COLUMN))
    return publish_changes(merged, versions_location, files_to_rewrite).unionByName(
        unchanged
    )


def _mark_as_kept(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"merge_action": F.lit("kept"), "replaced_rows": F.lit(0)})


def _read_current_events(spark: SparkSession, versions_location: str) -> DataFrame:
    if has_glob_match(spark, versions_location, "*") and not is_versioned(
        spark, versions_location
    ):
        raise StorageError(
            f"{versions_location} is not a versioned table; publish its rows as a version first"
        )
    current = read_current(spark, versions_location)
    if current is None:
        return create_empty_df(spark, f"{EVENT_SCHEMA}, {_FILE_COLUMN} string")
    return current.withColumn(_FILE_COLUMN, source_file_path()).drop(*_MERGE_COLUMNS)
