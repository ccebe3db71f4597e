"""Streaming metrics: totals, throughput, heavy hitters and lag alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.times import period_index, period_start
from fraudlake.functions.values import has_text, is_true, null_as_zero
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.ordered import OrderedGroups, lead_value, max_before, lag_value
from fraudlake.plans.monitoring import (
    EVALUATION_INTERVAL,
    PARTITION_KEYS,
    RATE_WINDOW,
    LagAlert,
    lag_messages,
)
from fraudlake.plans.transactions import compute_counters
from fraudlake.session import session_settings
from fraudlake.sources.tables import (
    rebalance_by_partition,
    read_partitions,
    read_or_empty,
    overwrite_table,
)
from fraudlake.storage import cached, materialize
from fraudlake.streaming.runtime import BATCH, StreamConfig, read_latest, write_batch

_RATE_SCHEMA = """window_start timestamp_ntz, processed bigint, rejected bigint,
    rate_per_second double, rejected_share double"""
_HEAVY_USERS_SCHEMA = (
    "received_date date, user_id string, estimated_events bigint, day_events bigint"
)
_NOTICE_SCHEMA = """consumer_group string, partition_no int, changed_at timestamp_ntz, alert_state string,
    lag_messages bigint, pending_since timestamp_ntz"""
# Rank limits up to this threshold are applied per task before the shuffle. Above it, one task sorts a whole day.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def publish_counters(
    transactions: DataFrame, location: str, stream_config: StreamConfig
) -> DataFrame:
    """Overwrite the totals by country, device and outcome after every batch, and return the final table."""

    def write_totals(totals: DataFrame, _batch_id: int) -> None:
        overwrite_table(totals, location)

    totals = compute_counters(transactions)
    stream_config.run(totals, write_totals, mode="complete")
    return read_or_empty(transactions.sparkSession, location, totals.schema)


def track_event_rate(
    transactions: DataFrame, location: str, stream_config: StreamConfig
) -> DataFrame:
    """Track throughput and rejection rate over sliding five-minute windows; return each window's latest values.

    Each batch adds its counts to the latest stored counts for its windows and writes the updated totals. Unlike
    with a watermark, the newest windows are available before they close, and late rows are never dropped.
    """
    is_valid = EventRules().is_valid()
    processed = F.sum("processed")
    rejected = F.sum("rejected")
    count_aggs = [processed.alias("processed"), rejected.alias("rejected")]
    first_window_index = F.col("tick") - (RATE_WINDOW // EVALUATION_INTERVAL - 1)
    window_date = F.col("window_start").cast("date").alias("window_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = materialize(
            batch_df.groupBy(
                period_index("received_at", EVALUATION_INTERVAL).alias("tick")
            )
            .agg(
                F.count_if(is_valid).alias("processed"),
                F.count_if(~is_valid).alias("rejected"),
            )
            .withColumn("start", F.explode(F.sequence(first_window_index, "tick")))
            .groupBy(period_start("start", EVALUATION_INTERVAL).alias("window_start"))
            .agg(*count_aggs)
        )
        stored_rates = read_partitions(
            location, f"{_RATE_SCHEMA}, {BATCH} bigint", increments.select(window_date)
        )
        previous_rates = last_per_key(
            stored_rates.filter(F.col(BATCH) < batch_id), ["window_start"], [BATCH]
        )
        combined_df = increments.unionByName(
            previous_rates.join(increments, "window_start", "left_semi").select(
                *increments.columns
            )
        )
        rates = combined_df.groupBy(window_date, "window_start").agg(
            *count_aggs,
            (processed / RATE_WINDOW.total_seconds()).alias("rate_per_second"),
            (rejected / (processed + rejected)).alias("rejected_share"),
        )
        write_batch(
            rebalance_by_partition(rates, ["window_date"]),
            location,
            batch_id,
            ["window_date"],
        )

    stream_config.run(transactions, process_batch, appends_to=[location])
    return read_latest(
        transactions.sparkSession, location, _RATE_SCHEMA, ["window_start"]
    )


def track_heavy_users(
    transactions: DataFrame,
    location: str,
    stream_config: StreamConfig,
    share: float = 0.01,
    capacity: int = 800,
) -> DataFrame:
    """After every batch, publish the users who may account for at least ``share`` of a day's events.

    State holds a Misra-Gries summary per day with fewer than ``capacity`` counters. A batch's exact counts are
    merged in, then all counters are decremented by the count at rank ``capacity`` (Agarwal et al.,
    "Mergeable Summaries", 2012). Estimates undercount by at most the day's total divided by ``capacity``.
    """
    # The row with a null user_id holds the exact daily total. It sorts first, as no user's count can exceed it.
    state_store = stream_config.carried_rows(
        "received_date date, user_id string, events bigint"
    )
    event_count = F.col("events")
    is_total = F.col("user_id").isNull()
    day_window = Window.partitionBy("received_date")
    rank = F.row_number().over(
        day_window.orderBy(event_count.desc(), F.col("user_id").asc_nulls_first())
    )
    decrement = null_as_zero(
        F.max(F.when(F.col("place") == capacity + 1, event_count)).over(day_window)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.filter(has_text("user_id")).select(
            F.col("received_at").cast("date").alias("received_date"),
            F.explode(F.array("user_id", F.lit(None))).alias("user_id"),
            F.lit(1).alias("events"),
        )
        merged_counts = (
            state_store.with_batch(increments, batch_id)
            .groupBy("received_date", "user_id")
            .agg(F.sum(event_count).alias("events"))
            .withColumn("place", rank)
            .filter(F.col("place") <= capacity + 1)
            .withColumn(
                "events",
                F.when(is_total, event_count).otherwise(event_count - decrement),
            )
        )
        summaries = state_store.keep(
            merged_counts.filter(event_count > 0), batch_id
        ).withColumn("day_events", F.max(event_count).over(day_window))
        heavy_hitters = summaries.filter(
            ~is_total & (event_count >= F.col("day_events") * (share - 1 / capacity))
        )
        overwrite_table(
            heavy_hitters.withColumnRenamed("events", "estimated_events"), location
        )

    with session_settings(
        transactions.sparkSession, {_WINDOW_GROUP_LIMIT_CONF: str(capacity + 1)}
    ):
        stream_config.run(transactions, process_batch)
    return read_or_empty(transactions.sparkSession, location, _HEAVY_USERS_SCHEMA)


def notify_lag_changes(
    polls: DataFrame,
    location: str,
    stream_config: StreamConfig,
    alert: LagAlert = LagAlert(),
) -> DataFrame:
    """Append a notification whenever a partition's lag alert changes to ``firing`` or ``resolved``; return them all.

    State holds each partition's latest poll and the start time of its ongoing threshold breach, if any.
    """
    state_store = stream_config.carried_rows(
        "consumer_group string, partition_no int, sampled_at timestamp_ntz, lag bigint, since timestamp_ntz"
    )
    sampled_at = F.col("sampled_at")
    is_breaching = F.col("lag") > alert.threshold
    was_breaching = is_true(F.col("before.lag") > alert.threshold)
    breach_start = F.coalesce(
        "since", F.when(is_breaching & ~was_breaching, sampled_at)
    )
    is_firing = is_true(sampled_at >= F.col("since") + F.lit(alert.duration))
    was_firing = was_breaching & (
        F.col("before.sampled_at") >= F.col("last_start") + F.lit(alert.duration)
    )
    notification_columns = [
        *PARTITION_KEYS,
        sampled_at.alias("changed_at"),
        F.when(is_firing, "firing").otherwise("resolved").alias("alert_state"),
        F.col("lag").alias("lag_messages"),
        F.coalesce("since", "last_start").alias("pending_since"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = state_store.with_batch(batch_df, batch_id)
        polls_by_partition = (
            OrderedGroups.of(
                combined_df.distinct(),
                PARTITION_KEYS,
                ["sampled_at", "is_new"],
                sized_like=combined_df,
            )
            .scan(
                before=lag_value(F.struct(sampled_at, "lag")),
                next_at=lead_value(sampled_at),
            )
            .scan(last_start=max_before(breach_start))
            .with_columns(
                since=F.when(is_breaching, F.coalesce(breach_start, "last_start"))
            )
        )
        with cached(polls_by_partition.rows) as annotated_polls:
            write_batch(
                annotated_polls.filter(
                    F.col("is_new") & (is_firing != was_firing)
                ).select(notification_columns),
                location,
                batch_id,
            )
            state_store.keep(
                annotated_polls.filter(F.col("next_at").isNull()), batch_id
            )

    lag_samples = polls.select(
        *PARTITION_KEYS, sampled_at, lag_messages().alias("lag")
    ).dropna()
    stream_config.run(lag_samples, process_batch, appends_to=[location])
    return read_or_empty(polls.sparkSession, location, _NOTICE_SCHEMA)
