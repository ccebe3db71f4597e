"""Batch jobs on stored event topic messages: rejection reports, dead-letter replay and republishing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.json_values import parse_quoted_number
from fraudlake.functions.record_rules import (
    EVENT_FIELDS,
    EventRules,
    record_error_codes,
)
from fraudlake.functions.times import truncate_to_hour, format_iso_timestamp
from fraudlake.operators.json_records import (
    FAILURE_TYPES,
    SUCCESS,
    compute_once,
    validate_messages,
)
from fraudlake.sources.tables import read_or_empty, overwrite_table
from fraudlake.storage import materialize

POSITION_COLUMNS = ("partition_id", "msg_offset")

# Known aliases sent by producers, mapped to the values that the event schema accepts.
DEVICE_REPAIRS = {"desktop": "web"}
COUNTRY_REPAIRS = {"India": "IN", "Germany": "DEU"}


def event_json() -> Column:
    """Serialize the six event fields as a single-line JSON string."""
    return F.to_json(F.struct(*EVENT_FIELDS))


def count_hourly_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages per hour and outcome, with running totals of successes and dead letters."""
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_count")
        for name in (SUCCESS, *FAILURE_TYPES)
    ]
    hourly = (
        validate_messages(messages)
        .groupBy(truncate_to_hour("arrived_at").alias("hour_start"))
        .agg(*counts)
    )
    failure_count = sum(F.col(f"{name}_count") for name in FAILURE_TYPES)
    # An unpartitioned window is safe here: there is only one row per hour, regardless of message volume.
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hourly.withColumns(
        {
            "processed_total": F.sum("success_count").over(cumulative_window),
            "dlq_size": F.sum(failure_count).over(cumulative_window),
        }
    )


def summarize_daily_rejections(messages: DataFrame) -> DataFrame:
    """Report messages, single-error messages, distinct senders and share of daily volume per day and error code."""
    # Append a null code to each message to get daily totals without parsing the payload twice.
    error_codes = F.array_remove(F.split("error_codes", ","), "")
    exploded = validate_messages(messages).select(
        F.col("arrived_at").cast("date").alias("arrival_date"),
        (F.size(error_codes) == 1).alias("is_only_reason"),
        "msg_key",
        F.explode(F.array_append(error_codes, None)).alias("error_code"),
    )
    per_code = exploded.groupBy("arrival_date", "error_code").agg(
        F.count("*").alias("messages"),
        F.count_if("is_only_reason").alias("only_reason"),
        F.count_distinct(
            F.when(F.col("error_code").isNotNull(), F.col("msg_key"))
        ).alias("senders"),
    )
    day_total = F.max("messages").over(Window.partitionBy("arrival_date"))
    with_share = per_code.withColumn("share_of_day", F.col("messages") / day_total)
    return with_share.filter(F.col("error_code").isNotNull())


def repair_dead_letters(
    messages: DataFrame, rules: EventRules = EventRules()
) -> DataFrame:
    """Repair recoverable errors in invalid messages and revalidate them. Missing values are not imputed.

    Recoverable errors are extra fields, a quoted amount, surrounding spaces and known aliases.
    ``is_valid`` and ``error_codes`` describe the repaired record; its event fields are null unless it is valid.
    """
    repairs = {
        "amount": F.coalesce("amount", parse_quoted_number(F.col("members")["amount"])),
        "device_type": _normalize_spelling(
            F.translate("device_type", ascii_uppercase, ascii_lowercase), DEVICE_REPAIRS
        ),
        "country": _normalize_spelling(F.col("country"), COUNTRY_REPAIRS),
    }
    remaining_errors = F.when(F.col("members").isNull(), F.col("error_codes"))
    remaining_errors = remaining_errors.otherwise(
        record_error_codes(rules.schema(), allow_extra=True)
    )
    dead_letters = validate_messages(messages, rules).filter(~F.col("is_valid"))
    return (
        compute_once(dead_letters, repairs)
        .withColumn("error_codes", remaining_errors)
        .withColumn("is_valid", F.col("error_codes") == "")
        .withColumns(
            {name: F.when(F.col("is_valid"), F.col(name)) for name in EVENT_FIELDS}
        )
        .drop("members", "outcome")
    )


def replay_dead_letters(
    messages: DataFrame, replay_location: str, dlq_location: str
) -> DataFrame:
    """Append recoverable dead letters to ``replay_location`` for ingestion, and write the rest to ``dlq_location``.

    Replay is idempotent: messages keep their topic partition and offset, and those already replayed
    are skipped. Returns the recovery status of every dead letter.
    """
    repair_results = materialize(repair_dead_letters(messages)).withColumnRenamed(
        "is_valid", "recovered"
    )
    recovered = repair_results.filter("recovered").withColumn(
        "payload", event_json().cast("binary")
    )
    replayed = read_or_empty(messages.sparkSession, replay_location, messages.schema)
    to_replay = recovered.join(replayed, list(POSITION_COLUMNS), "left_anti").select(
        *messages.columns
    )
    to_replay.write.parquet(replay_location, mode="append")
    overwrite_table(
        repair_results.filter(~F.col("recovered")).select(
            *messages.columns, "error_codes"
        ),
        dlq_location,
    )
    return repair_results.select(
        *POSITION_COLUMNS,
        "recovered",
        "event_id",
        "user_id",
        "amount",
        "device_type",
        "country",
    )


def republish(
    transactions: DataFrame, location: str, rules: EventRules = EventRules()
) -> DataFrame:
    """Write the valid transactions as topic messages keyed by user, in the ingestion format."""
    valid = transactions.filter(rules.is_valid()).withColumn(
        "timestamp", format_iso_timestamp("event_ts")
    )
    messages = valid.select(
        F.lit(0).cast("bigint").alias("partition_id"),
        F.col("ingest_id").alias("msg_offset"),
        F.col("user_id").alias("msg_key"),
        event_json().cast("binary").alias("payload"),
        F.col("received_at").alias("arrived_at"),
        F.col("timestamp").alias("time_text"),
    )
    return overwrite_table(messages, location)


def _normalize_spelling(text: Column, aliases: dict[str, str]) -> Column:
    trimmed = F.trim(text)
    return F.coalesce(
        *[F.when(trimmed == alias, canonical) for alias, canonical in aliases.items()],
        trimmed,
    )
