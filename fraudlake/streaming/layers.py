"""Update the silver and gold layers incrementally from streams instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.times import DATE_PARTITION_COLUMNS, date_partition_columns
from fraudlake.functions.values import has_text, alias_columns
from fraudlake.operators.dedup import first_per_key
from fraudlake.plans import gold, silver
from fraudlake.sources.bronze import ENRICHED, WRITE_ORDER, in_lanes
from fraudlake.sources.key_index import KeyIndex
from fraudlake.sources.tables import read_or_empty, overwrite_partitions
from fraudlake.storage import cached
from fraudlake.streaming.runtime import BATCH, StreamConfig, write_batch

_SILVER_SCHEMA = f"{silver.EVENT_SCHEMA}, device_risk_score double, country_risk_flag int, version_id bigint"


def append_to_silver(
    bronze_writes: DataFrame,
    silver_location: str,
    rejects_location: str,
    stream_config: StreamConfig,
) -> DataFrame:
    """Deduplicate bronze writes, append each event's first write to silver, and return the full silver table.

    Unparseable bodies and records without an event id go to ``rejects_location`` with a ``reason``.
    """
    is_valid_event = F.col("readable") & has_text("event_id")
    reason = F.when(F.col("readable"), "no_event_id").otherwise("unreadable")
    partition_columns = date_partition_columns("loaded_at")
    batch_globs = {silver_location: f"*/*/*/{BATCH}="}
    event_id_index = KeyIndex(
        f"{stream_config.checkpoint}/event_ids",
        "event_id string",
        "event_id",
        batch_globs,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejects = (
                batch_df.filter(~is_valid_event)
                .withColumn("reason", reason)
                .drop("readable")
            )
            write_batch(rejects, rejects_location, batch_id)

            events = batch_df.filter(is_valid_event).select(
                *silver.EVENT_COLUMNS, *WRITE_ORDER
            )
            new_events = event_id_index.unknown(
                first_per_key(events, ["event_id"], WRITE_ORDER), batch_id
            )
            silver_df = (
                silver.with_features(new_events)
                .withColumnRenamed("written_at", "loaded_at")
                .withColumns(partition_columns)
            )
            write_batch(silver_df, silver_location, batch_id, DATE_PARTITION_COLUMNS)

    parsed_df = silver.parse_objects(bronze_writes.filter(in_lanes(ENRICHED))).drop(
        "has"
    )
    stream_config.run(
        parsed_df, process_batch, appends_to=[silver_location, rejects_location]
    )
    return read_or_empty(bronze_writes.sparkSession, silver_location, _SILVER_SCHEMA)


def upsert_gold(
    silver_df: DataFrame, gold_location: str, stream_config: StreamConfig
) -> DataFrame:
    """Upsert per-country totals from a stream of silver rows into the gold table, and return the table.

    The table is partitioned by a hash of the country, because null, empty and differently cased names need
    separate partitions. Each batch overwrites the partitions of its countries with their running totals, so
    retries are idempotent.
    """
    totals = silver_df.groupBy("country").agg(
        *alias_columns(gold.metrics()), F.max("loaded_at").alias("last_loaded_at")
    )
    partition_key = F.coalesce(F.sha2("country", 256), F.lit("none"))

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        overwrite_partitions(
            updates.withColumn("country_key", partition_key),
            gold_location,
            ["country_key"],
        )

    stream_config.run(totals, upsert_batch, mode="update")
    return read_or_empty(silver_df.sparkSession, gold_location, totals.schema)
