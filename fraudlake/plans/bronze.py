"""Maintenance jobs and audits for the bronze lanes. ``writes`` is the bronze write log; see ``sources.bronze``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.json_values import (
    json_boolean,
    json_number,
    json_string,
    json_type,
    parse_lenient_number,
)
from fraudlake.functions.record_rules import (
    ENRICHED_SCHEMA,
    ENRICHED_SCHEMA_VERSION,
    record_error_codes,
)
from fraudlake.functions.scoring import is_high_risk, is_high_value, risk_label
from fraudlake.operators.json_records import (
    compute_once,
    with_json_fields,
    with_typed_fields,
)
from fraudlake.sources.bronze import (
    ENRICHED,
    FRAUD_ALERTS,
    LANES,
    get_current_objects,
    get_enriched_objects,
    in_lanes,
    lane_from_key,
    key_within_lane,
)
from fraudlake.sources.tables import (
    rebalance_by_partition,
    read_or_empty,
    overwrite_table,
)
from fraudlake.storage import materialize

_DATED_KEY_PATTERN = r"(?s)\Abronze/[^/]+/year=((?!0000)[0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/.+\.json\z"
_UPGRADED_SCHEMA = """object_key string, upgraded boolean,
    record struct<risk_score: double, risk_label: string, is_high_value: boolean>"""


def record_risk_score(fields: Column) -> Column:
    """Return an enriched record's risk score, falling back to the fraud score assigned at ingestion."""
    return F.coalesce(
        parse_lenient_number(fields["risk_score"]),
        parse_lenient_number(fields["fraud_score"]),
    )


def record_is_high_value(fields: Column, amount: Column | str) -> Column:
    """Return an enriched record's high-value flag, falling back to one derived from ``amount``."""
    return F.coalesce(json_boolean(fields["is_high_value"]), is_high_value(amount))


def check_enriched_schema(writes: DataFrame) -> DataFrame:
    """Validate each enriched object against the current record schema and report its error codes."""
    records = with_typed_fields(
        with_json_fields(get_enriched_objects(writes), "body"), ENRICHED_SCHEMA
    )
    error_codes = F.when(F.col("members").isNull(), "unreadable")
    error_codes = error_codes.otherwise(
        record_error_codes(ENRICHED_SCHEMA, allow_extra=True)
    )
    return records.withColumn("error_codes", error_codes).select(
        "object_key",
        F.lit(ENRICHED_SCHEMA_VERSION).alias("schema_version"),
        (F.col("error_codes") == "").alias("conforms"),
        "error_codes",
    )


def upgrade_enriched(writes: DataFrame, location: str) -> DataFrame:
    """Write every readable enriched record with a risk score, risk label and high-value flag.

    The output is JSON Lines with ``object_key``, ``written_at``, ``upgraded`` and ``record``, which retains all
    other fields. ``read_bronze`` reads it as the ``upgraded`` layout. Returns the three risk fields as written.
    """
    fields = F.col("members")
    records = with_json_fields(get_enriched_objects(writes), "body").filter(
        fields.isNotNull()
    )
    records = compute_once(records, {"score": record_risk_score(fields)})
    risk_fields = {
        "risk_score": F.col("score"),
        "risk_label": F.coalesce(
            json_string(fields["risk_label"]), risk_label("score")
        ),
        "is_high_value": record_is_high_value(
            fields, parse_lenient_number(fields["amount"])
        ),
    }
    record = F.map_concat(
        F.map_filter(fields, lambda name, _: ~name.isin(*risk_fields)),
        F.map_from_arrays(
            F.lit(list(risk_fields)),
            F.array(*[value.cast("variant") for value in risk_fields.values()]),
        ),
    )
    is_upgraded = F.greatest(
        *[
            field.read(fields[field.name]).isNull()
            for field in ENRICHED_SCHEMA
            if field.name in risk_fields
        ]
    )
    output = records.select(
        "object_key",
        "written_at",
        is_upgraded.alias("upgraded"),
        record.alias("record"),
    )
    overwrite_table(output, location, fmt="json")
    written = read_or_empty(writes.sparkSession, location, _UPGRADED_SCHEMA, "json")
    return written.select("object_key", "record.*", "upgraded")


def get_dated_objects(writes: DataFrame) -> DataFrame:
    """Return the current objects whose key contains a lane and a valid date, with their write counts."""
    key = F.col("object_key")
    lane_date = F.when(
        key.rlike(_DATED_KEY_PATTERN),
        F.regexp_replace(key, _DATED_KEY_PATTERN, "$1-$2-$3").try_cast("date"),
    )
    current = get_current_objects(writes.filter(in_lanes(*LANES)), count_as="writes")
    dated = compute_once(
        current, {"lane": lane_from_key(), "lane_date": lane_date}
    ).dropna(subset="lane_date")
    return dated.select(
        "object_key", "lane", "lane_date", "version_id", "written_at", "body", "writes"
    )


def compact(writes: DataFrame, location: str) -> DataFrame:
    """Compact the current objects of all lanes into the bronze ``log`` layout, partitioned by lane and date."""
    partition_columns = ["lane", "lane_date"]
    objects = get_dated_objects(writes)
    if dict(objects.dtypes)["version_id"] != "bigint":
        # Ingested lines are versioned by partition and offset, which is unnecessary once each key has one write.
        objects = objects.withColumn("version_id", F.lit(0).cast("bigint"))
    return overwrite_table(
        rebalance_by_partition(objects, partition_columns), location, partition_columns
    )


def summarize_folders(lines: DataFrame) -> DataFrame:
    """Summarize ``read_lane_lines`` output by lane and date: records, unreadable records, distinct events and amount."""
    fields = F.col("members")
    partition_columns = [
        F.col(part).alias(f"folder_{part}") for part in ("year", "month", "day")
    ]
    return (
        with_json_fields(lines, "body")
        .groupBy("lane", *partition_columns)
        .agg(
            F.count("*").alias("records"),
            F.count_if(fields.isNull()).alias("unreadable"),
            F.count_distinct(json_string(fields["event_id"])).alias("distinct_events"),
            F.coalesce(F.sum(json_number(fields["amount"])), F.lit(0.0)).alias(
                "total_amount"
            ),
        )
    )


def profile_schema(writes: DataFrame) -> DataFrame:
    """Profile the top-level fields across all writes to each lane: type, frequency, and first and last seen."""
    records = with_json_fields(writes.filter(in_lanes(*LANES)), "body").filter(
        F.col("members").isNotNull()
    )
    # Append a null entry to each record to get lane totals without parsing the JSON twice.
    entries = F.explode(F.array_append(F.map_entries("members"), None))
    counts = materialize(
        records.select(
            lane_from_key().alias("lane"), "written_at", entries.alias("entry")
        )
        .groupBy(
            "lane",
            F.col("entry.key").alias("member_name"),
            json_type(F.col("entry.value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("objects"),
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
        )
    )
    is_total = F.col("member_name").isNull()
    lane_totals = counts.filter(is_total).select(
        "lane", F.col("objects").alias("lane_objects")
    )
    share = (F.col("objects") / F.col("lane_objects")).alias("lane_share")
    profile = counts.filter(~is_total).join(F.broadcast(lane_totals), "lane")
    return profile.select(
        "lane", "member_name", "json_type", "objects", share, "first_seen", "last_seen"
    )


def reconcile_alerts(writes: DataFrame) -> DataFrame:
    """Return mismatches between the enriched and alert lanes, which indicate a lost write."""
    # Get the latest write for both lanes in one aggregation, so the bodies are shuffled only once.
    latest_bodies = [
        F.max_by(
            "body", F.when(in_lanes(lane), F.struct("written_at", "version_id"))
        ).alias(lane)
        for lane in (ENRICHED, FRAUD_ALERTS)
    ]
    paired = (
        writes.filter(in_lanes(ENRICHED, FRAUD_ALERTS))
        .groupBy(key_within_lane().alias("object_path"))
        .agg(*latest_bodies)
    )
    score = F.coalesce(
        *[json_number(F.col("members")[name]) for name in ("risk_score", "fraud_score")]
    )
    event = F.col(ENRICHED)
    alert = F.col(FRAUD_ALERTS)
    should_alert = is_high_risk("enriched_score")
    problem = (
        F.when(event.isNull() & alert.isNotNull(), "orphan_alert")
        .when(alert.isNull() & should_alert, "missing_alert")
        .when(event != alert, "body_differs")
        .when(alert.isNotNull() & ~should_alert, "below_threshold")
    )
    scored = compute_once(with_json_fields(paired, event), {"enriched_score": score})
    return scored.select(
        "object_path", problem.alias("problem"), "enriched_score"
    ).dropna(subset="problem")


def audit_backlog(writes: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Count the enriched keys per date partition that are loaded, pending, or marked as loaded but missing."""
    # Only the presence of a body matters, so shuffle a flag instead of the body.
    write_metadata = F.struct(
        "written_at", "version_id", F.col("body").isNotNull().alias("present")
    )
    combined = writes.select("object_key", write_metadata.alias("write")).unionByName(
        loaded_keys.select("object_key"), allowMissingColumns=True
    )
    key_status = (
        combined.filter(in_lanes(ENRICHED))
        .groupBy("object_key")
        .agg(
            F.max("write").alias("write"),
            F.bool_or(F.col("write").isNull()).alias("listed"),
        )
    )
    is_present = F.col("write.present").eqNullSafe(True)
    is_loaded = F.col("listed")
    return (
        key_status.filter(is_present | is_loaded)
        .groupBy(
            F.regexp_extract(key_within_lane(), r"(?s)\A(.*)/", 1).alias("day_folder")
        )
        .agg(
            F.count_if(is_present & is_loaded).alias("loaded"),
            F.count_if(is_present & ~is_loaded).alias("waiting"),
            F.count_if(~is_present).alias("vanished"),
            F.min(F.when(~is_loaded, F.col("write.written_at"))).alias(
                "oldest_waiting"
            ),
        )
    )
