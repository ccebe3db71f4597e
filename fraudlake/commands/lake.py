"""Commands that build and validate the bronze, silver and gold layers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fraudlake import runs
from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.times import utc_now
from fraudlake.ml.models import DEFAULT_VERSION
from fraudlake.plans import quality
from fraudlake.plans.bronze import compact, upgrade_enriched
from fraudlake.plans.gold import merge_loads, rebuild_gold, write_snapshot
from fraudlake.plans.messages import replay_dead_letters, republish
from fraudlake.plans.silver import (
    EVENT_COLUMNS,
    extract_bronze_events,
    deduplicate_across_loads,
    read_silver,
    rebuild_silver,
    rewrite_by_event_date,
    upsert_silver,
)
from fraudlake.plans.silver_history import get_snapshot_as_of, build_event_history
from fraudlake.plans.silver_loads import load_new_objects
from fraudlake.plans.transactions import backfill_scores, split_by_validity
from fraudlake.sources.bronze import LANES, Layout, read_bronze
from fraudlake.sources.replay import stream_table
from fraudlake.sources.tables import read_mixed_parquet, read_table, overwrite_table
from fraudlake.sources.versions import read_current
from fraudlake.streaming.ingest import read_dead_letters

log = logging.getLogger(__name__)


def hourly_run(
    spark: SparkSession,
    root: str,
    bronze: str | None = None,
    layout: Layout = "lines",
    quarantine: bool = False,
    version: str = DEFAULT_VERSION,
    table_format: str = "parquet",
) -> None:
    """Run the silver, quality gate, gold and training steps in order, failing if any step fails.

    The bronze path defaults to <root>/bronze.
    """
    lake = runs.Lake.under(root)
    bronze_df = read_bronze(spark, bronze or lake.bronze, layout)
    runs.require_success(
        runs.run_hourly(bronze_df, lake, quarantine, version, table_format)
    )


def incremental_run(
    spark: SparkSession,
    root: str,
    bronze: str | None = None,
    layout: Layout = "lines",
    since: date | None = None,
    version: str = DEFAULT_VERSION,
) -> None:
    """Incrementally process new bronze objects through the silver, quality gate, daily gold and training steps.

    The bronze path defaults to <root>/bronze.
    """
    lake = runs.IncrementalLake.under(root)
    bronze_df = read_bronze(spark, bronze or lake.bronze, layout, since)
    runs.require_success(runs.run_incremental(bronze_df, lake, version))


def topic_to_gold(spark: SparkSession, messages: str, root: str) -> None:
    """Ingest new messages, then rebuild silver and gold from the enriched bronze records."""
    runs.run_from_topic(
        stream_table(spark, messages, "topic_messages"), runs.Lake.under(root)
    )


def silver_rebuild(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rejects: str,
    layout: Layout = "lines",
    quarantine: bool = False,
    table_format: str = "parquet",
) -> None:
    """Overwrite silver with one typed row per enriched bronze event."""
    quarantine_path = f"{rejects}/quarantine" if quarantine else None
    rebuild_silver(
        read_bronze(spark, bronze, layout),
        silver,
        f"{rejects}/unreadable",
        quarantine_path,
        table_format,
    )


def silver_load(
    spark: SparkSession,
    bronze: str,
    silver: str,
    checkpoint: str,
    rejects: str,
    layout: Layout = "lines",
    since: date | None = None,
    skip_known_events: bool = False,
) -> None:
    """Incrementally append unprocessed bronze objects to silver."""
    bronze_df = read_bronze(spark, bronze, layout, since)
    load_new_objects(
        bronze_df, silver, checkpoint, rejects, skip_known_events=skip_known_events
    )


def silver_upsert(
    spark: SparkSession,
    bronze: str,
    silver: str,
    rejects: str,
    layout: Layout = "lines",
    since: date | None = None,
) -> None:
    """Upsert bronze events into a versioned silver table, so that resent events replace their existing rows."""
    upsert_silver(
        extract_bronze_events(read_bronze(spark, bronze, layout, since)),
        silver,
        rejects,
    )


def silver_dedup(spark: SparkSession, silver: str, output: str) -> None:
    """Write a copy of silver deduplicated across incremental loads, keeping each event's earliest load."""
    overwrite_table(
        deduplicate_across_loads(
            read_silver(spark, silver, [*EVENT_COLUMNS, "loaded_at"])
        ),
        output,
    )


def silver_by_date(spark: SparkSession, silver: str, output: str) -> None:
    """Write a copy of silver partitioned by event date."""
    rewrite_by_event_date(read_silver(spark, silver, ["event_time"]), output)


def silver_history(
    spark: SparkSession, bronze: str, history: str, layout: Layout = "log"
) -> None:
    """Reconstruct the state of silver after each hourly rebuild from versioned bronze."""
    overwrite_table(build_event_history(read_bronze(spark, bronze, layout)), history)


def silver_as_of(spark: SparkSession, history: str, at: datetime, output: str) -> None:
    """Write a point-in-time snapshot of silver from its reconstructed history."""
    overwrite_table(
        get_snapshot_as_of(
            read_mixed_parquet(spark, history, ["valid_from", "valid_to"]), at
        ),
        output,
    )


def gate(spark: SparkSession, silver: str, table_format: str = "parquet") -> None:
    """Run the data quality checks on silver, failing with a list of all violated rules if there are any."""
    quality.run_quality_gate(spark, silver, table_format)


def gold_rebuild(
    spark: SparkSession, silver: str, gold: str, table_format: str = "parquet"
) -> None:
    """Overwrite the gold table with per-country metrics aggregated over all of silver."""
    rebuild_gold(spark, silver, gold, table_format)


def gold_snapshot(
    spark: SparkSession, silver: str, gold: str, run_date: date | None = None
) -> None:
    """Write a dated snapshot of country metrics over all of silver. A rerun overwrites only that date's partition."""
    silver_df = _read_silver_if_exists(spark, silver)
    if silver_df is not None:
        write_snapshot(silver_df, gold, run_date or utc_now().date())


def gold_merge(spark: SparkSession, silver: str, gold: str) -> None:
    """Merge silver loads into the daily country metrics, skipping loads that were already merged."""
    silver_df = _read_silver_if_exists(spark, silver)
    if silver_df is not None:
        merge_loads(silver_df, gold)


def bronze_compact(
    spark: SparkSession, bronze: str, output: str, layout: Layout = "objects"
) -> None:
    """Compact the current objects of all bronze datasets into one table with a few large files."""
    compact(read_bronze(spark, bronze, layout, lanes=LANES), output)


def bronze_upgrade(
    spark: SparkSession, bronze: str, output: str, layout: Layout = "lines"
) -> None:
    """Rewrite enriched records, backfilling missing risk scores, risk labels and high-value flags."""
    upgrade_enriched(read_bronze(spark, bronze, layout), output)


def dlq_replay(spark: SparkSession, bronze: str, messages: str, rejects: str) -> None:
    """Repair records in the ingest dead-letter queue and append the recovered ones to a message directory."""
    replay_dead_letters(read_dead_letters(spark, bronze), messages, rejects)


def republish_events(spark: SparkSession, transactions: str, output: str) -> None:
    """Write the valid stored transactions as messages, to replay history through ingest."""
    republish(read_table(spark, transactions, "card_events"), output)


def validate(
    spark: SparkSession,
    transactions: str,
    output: str,
    devices: Sequence[str] = EventRules.devices,
    min_country_length: int = EventRules.min_country_length,
    max_country_length: int = EventRules.max_country_length,
) -> None:
    """Split decoded transactions into accepted and quarantined rows."""
    rules = EventRules(tuple(devices), min_country_length, max_country_length)
    split_by_validity(read_table(spark, transactions, "card_events"), output, rules)


def backfill(
    spark: SparkSession,
    transactions: str,
    output: str,
    window_minutes: int = FraudRule.window_minutes,
    velocity_threshold: int = FraudRule.velocity_threshold,
    alert_threshold: float = FraudRule.alert_threshold,
) -> None:
    """Score stored transactions by event time, and write scores, alerts and dead-letter records."""
    rule = FraudRule(window_minutes, velocity_threshold, alert_threshold)
    backfill_scores(read_table(spark, transactions, "card_events"), output, rule)


def _read_silver_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    silver_df = read_current(spark, location)
    if silver_df is None:
        log.warning("No silver at %s; gold stays as it is", location)
    return silver_df
