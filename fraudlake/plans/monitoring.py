"""Health monitoring for the ingest consumers, based on scraped metrics and polled offsets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.times import (
    truncate_to_hour,
    ceil_period_index,
    period_start,
    interval_to_seconds,
)
from fraudlake.functions.values import is_finite, is_true, alias_columns, null_as_zero
from fraudlake.operators.json_records import SUCCESS
from fraudlake.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_max,
    group_sum,
    min_before,
    lag_value,
)

SERIES_KEYS = ("consumer_name", "metric_name", "label_value")
PARTITION_KEYS = ("consumer_group", "partition_no")

# Rules are evaluated at whole multiples of the interval; a gauge's last value is used until it goes stale.
EVALUATION_INTERVAL = timedelta(seconds=30)
STALE_AFTER = timedelta(minutes=5)
RATE_WINDOW = timedelta(minutes=5)

PROCESSED = "events_processed_total"
FAILED = "events_failed_total"
LAG = "consumer_lag"
OFFSET, ALERTS = "consumer_offset", "ALERTS"


@dataclass(frozen=True)
class LagAlert:
    """Alert rule that fires once lag has stayed above ``threshold`` messages for ``duration``."""

    threshold: float = 10_000
    duration: timedelta = timedelta(minutes=5)
    name: str = "HighConsumerLag"
    severity: str = "warning"
    summary: str = "High consumer lag"


def lag_messages() -> Column:
    """Return a partition's consumer lag in messages, or null before its first commit."""
    return F.when(
        F.col("committed_offset") != 0, F.col("end_offset") - F.col("committed_offset")
    )


def partition_lag(polls: DataFrame) -> DataFrame:
    """Compute lag per partition and poll, with the consumer group's total and maximum lag at that poll."""
    lags = polls.select(
        *PARTITION_KEYS,
        "sampled_at",
        "end_offset",
        lag_messages().alias("lag_messages"),
    )
    by_poll = OrderedGroups.of(
        lags.distinct(),
        ["sampled_at", "consumer_group"],
        ["partition_no"],
        sized_like=lags,
    )
    return by_poll.scan(
        group_lag_total=group_sum("lag_messages"),
        group_lag_max=group_max("lag_messages"),
    ).rows


def build_lag_gauges(polls: DataFrame) -> DataFrame:
    """Convert polls to ``metric_samples``: end offset per partition and, where known, maximum lag per group."""
    valid_polls = polls.dropna(subset="end_offset")
    end_offsets = valid_polls.groupBy(*PARTITION_KEYS, "sampled_at").agg(
        F.max("end_offset").alias("reading")
    )
    max_lag = (
        valid_polls.groupBy("consumer_group", "sampled_at")
        .agg(F.max(lag_messages()).alias("reading"))
        .dropna()
    )
    offsets = end_offsets.select(
        _sample_columns(
            "consumer_group",
            OFFSET,
            F.col("partition_no"),
            "sampled_at",
            F.col("reading"),
        )
    )
    return offsets.union(
        max_lag.select(
            _sample_columns(
                "consumer_group", LAG, F.lit(""), "sampled_at", F.col("reading")
            )
        )
    )


def compute_lag_age(polls: DataFrame) -> DataFrame:
    """Compute a lower bound on the age of the oldest uncommitted message, per partition and poll.

    ``waiting_since`` is the first poll at which the log end offset exceeded the committed offset. Committed
    and end offsets are sorted into one sequence, which avoids joining each poll to all earlier polls.
    """
    by_end_offset = polls.dropna(subset="end_offset").groupBy(
        *PARTITION_KEYS, (-F.col("end_offset")).alias("depth")
    )
    commits = polls.select(
        *PARTITION_KEYS,
        "sampled_at",
        "committed_offset",
        lag_messages().alias("lag_messages"),
    ).dropna()
    # On ties, end offsets sort after commits, because only a greater end offset implies a pending message.
    offsets = commits.distinct().withColumn("depth", -F.col("committed_offset"))
    offsets = offsets.unionByName(
        by_end_offset.agg(F.min("sampled_at").alias("reached_at")),
        allowMissingColumns=True,
    )
    offsets_desc = OrderedGroups.of(
        offsets, PARTITION_KEYS, ["depth", "reached_at", "sampled_at"], sized_like=polls
    )

    since = F.when(F.col("lag_messages") > 0, F.col("passed_at"))
    age_seconds = null_as_zero(interval_to_seconds(F.col("sampled_at") - since))
    ages = offsets_desc.scan(passed_at=min_before("reached_at")).rows.dropna(
        subset="sampled_at"
    )
    return ages.select(
        *PARTITION_KEYS,
        "sampled_at",
        "lag_messages",
        since.alias("waiting_since"),
        age_seconds.alias("seconds"),
    )


def detect_stall_episodes(
    polls: DataFrame, min_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find the periods in which a partition's committed offset did not change despite a backlog."""
    valid_polls = polls.filter(F.col("end_offset").isNotNull()).select(
        *PARTITION_KEYS,
        "sampled_at",
        null_as_zero("committed_offset").alias("committed"),
        "end_offset",
    )
    partitions = (
        OrderedGroups.of(
            valid_polls.distinct(),
            PARTITION_KEYS,
            ["sampled_at"],
            sized_like=valid_polls,
        )
        .scan(before=lag_value("committed"), next_at=lead_value("sampled_at"))
        .with_run_start(
            "sampled_at", starts=~F.col("committed").eqNullSafe(F.col("before"))
        )
    )
    runs = partitions.rows.groupBy(
        *PARTITION_KEYS, F.col("run_start").alias("stalled_from")
    ).agg(
        F.max("sampled_at").alias("stalled_until"),
        F.max("committed").alias("stuck_offset"),
        F.count("*").alias("polls"),
        F.max_by(F.col("end_offset") - F.col("committed"), "sampled_at").alias(
            "backlog"
        ),
        F.max_by("next_at", "sampled_at").alias("moved_at"),
    )
    meets_min_duration = F.col("stalled_until") >= F.col("stalled_from") + F.lit(
        min_duration
    )
    return runs.filter(meets_min_duration & (F.col("backlog") > 0))


def compute_counter_rate(samples: DataFrame, metric: str = PROCESSED) -> DataFrame:
    """Compute a counter's per-second rate over the five minutes before each evaluation, adjusting for resets."""
    ticks_per_window = RATE_WINDOW // EVALUATION_INTERVAL
    first_tick = ceil_period_index("scraped_at", EVALUATION_INTERVAL)
    exploded = _compute_counter_deltas(samples, metric).select(
        "*",
        ceil_period_index("earlier.scraped_at", EVALUATION_INTERVAL).alias(
            "earlier_tick"
        ),
        F.explode(F.sequence(first_tick, first_tick + ticks_per_window - 1)).alias(
            "tick"
        ),
    )
    pair_in_window = F.col("tick") - F.col("earlier_tick") < ticks_per_window
    windows = exploded.groupBy(*SERIES_KEYS, "tick").agg(
        F.count("*").alias("samples"),
        F.count_if(pair_in_window & F.col("restarted")).alias("restarts"),
        F.sum(F.when(pair_in_window, F.col("step"))).alias("increase"),
        interval_to_seconds(F.max("scraped_at") - F.min("scraped_at")).alias("seconds"),
    )
    return windows.filter(F.col("samples") >= 2).select(
        "consumer_name",
        "label_value",
        period_start("tick", EVALUATION_INTERVAL).alias("evaluated_at"),
        "samples",
        "restarts",
        F.try_divide("increase", "seconds").alias("rate_per_second"),
    )


def compute_hourly_outcome_shares(samples: DataFrame) -> DataFrame:
    """Sum processed and failed events across consumers per hour and label, with their share of the hourly total."""
    hourly_counts = (
        _compute_counter_deltas(samples, PROCESSED, FAILED)
        .filter(F.col("earlier").isNotNull())
        .groupBy(*SERIES_KEYS, truncate_to_hour("scraped_at").alias("hour_start"))
        .agg(F.sum("step").alias("events"))
        .groupBy("hour_start", "metric_name", "label_value")
        .agg(F.sum("events").alias("events"), F.count("*").alias("consumers"))
    )
    hourly_total = F.sum("events").over(Window.partitionBy("hour_start"))
    return hourly_counts.withColumn(
        "share_of_hour", F.try_divide("events", hourly_total)
    )


def detect_alert_episodes(
    samples: DataFrame, alert: LagAlert = LagAlert()
) -> DataFrame:
    """Find each consumer's lag threshold breaches that lasted long enough to fire the alert.

    Each reading represents the range of evaluations that use it, so the full evaluation grid is never built.
    """
    readings = _filter_valid_samples(samples, LAG).filter(F.col("label_value") == "")
    latest_per_tick = readings.groupBy(
        "consumer_name",
        ceil_period_index("scraped_at", EVALUATION_INTERVAL).alias("tick"),
    ).agg(F.max_by("reading", "scraped_at").alias("lag"))
    fresh_ticks = STALE_AFTER // EVALUATION_INTERVAL
    continues_run = (F.col("before.lag") > alert.threshold) & (
        F.col("tick") - F.col("before.tick") <= fresh_ticks
    )
    consumers = (
        OrderedGroups.of(
            latest_per_tick, ["consumer_name"], ["tick"], sized_like=readings
        )
        .scan(before=lag_value(F.struct("tick", "lag")), next_tick=lead_value("tick"))
        .with_run_start("tick", starts=~is_true(continues_run))
    )
    last_valid_tick = F.least("next_tick", F.col("tick") + fresh_ticks) - 1
    breaches = (
        consumers.rows.filter(F.col("lag") > alert.threshold)
        .groupBy("consumer_name", "run_start")
        .agg(F.max(last_valid_tick).alias("run_end"), F.max("lag").alias("peak_lag"))
    )
    fired_tick = F.col("run_start") + math.ceil(alert.duration / EVALUATION_INTERVAL)
    return breaches.filter(fired_tick <= F.col("run_end")).select(
        "consumer_name",
        period_start("run_start", EVALUATION_INTERVAL).alias("pending_since"),
        period_start(fired_tick, EVALUATION_INTERVAL).alias("fired_at"),
        period_start("run_end", EVALUATION_INTERVAL).alias("last_firing_at"),
        "peak_lag",
        F.lit(alert.name).alias("alert_name"),
        F.lit(alert.severity).alias("severity"),
        F.lit(alert.summary).alias("summary"),
    )


def group_alerts(episodes: DataFrame) -> DataFrame:
    """Aggregate all consumers' episodes into one notification state per alert name and evaluation."""
    step = F.lit(EVALUATION_INTERVAL)
    evaluations = F.explode(
        F.sequence("fired_at", F.col("last_firing_at") + step, step)
    )
    is_firing = F.col("evaluated_at") <= F.col("last_firing_at")
    return (
        episodes.withColumn("evaluated_at", evaluations)
        .groupBy("alert_name", "evaluated_at")
        .agg(
            F.count_if(is_firing).alias("firing"),
            F.count_if(F.col("evaluated_at") == F.col("fired_at")).alias(
                "newly_firing"
            ),
            F.count_if(~is_firing).alias("resolved"),
            F.min(F.when(is_firing, F.col("fired_at"))).alias("oldest_fired_at"),
        )
    )


def build_alert_samples(episodes: DataFrame) -> DataFrame:
    """Expand the output of :func:`detect_alert_episodes` into one ``metric_samples`` row per firing evaluation."""
    evaluations = F.explode(
        F.sequence("fired_at", "last_firing_at", F.lit(EVALUATION_INTERVAL))
    )
    firing = episodes.withColumn("evaluated_at", evaluations)
    return firing.select(
        _sample_columns(
            "consumer_name", ALERTS, F.col("alert_name"), "evaluated_at", F.lit(1)
        )
    )


def summarize_lane_write_failures(traces: DataFrame) -> DataFrame:
    """Count stored writes, lost writes and lost writes reported as successful, per hour, lane and last error.

    A write covers all of a message's attempts on one lane and is lost if the last attempt failed. Attempts are
    aggregated within each trace row, so only the summary values are shuffled.
    """
    lanes = F.array_compact(F.array_distinct("uploads.lane"))

    def summarize_lane(lane: Column) -> Column:
        errors = F.filter("uploads", lambda attempt: attempt["lane"] == lane)[
            "error_type"
        ]
        return F.struct(
            lane.alias("lane"),
            F.try_element_at(F.array_compact(errors), F.lit(-1)).alias("error_type"),
            F.size(errors).alias("attempts"),
            F.element_at(errors, -1).isNotNull().alias("is_lost"),
        )

    hour = truncate_to_hour("received_at").alias("hour_start")
    is_lost = F.col("is_lost")
    writes = traces.select(
        "trace_id", hour, "outcome", F.inline(F.transform(lanes, summarize_lane))
    ).distinct()
    return writes.groupBy("hour_start", "lane", "error_type").agg(
        F.sum("attempts").alias("attempts"),
        F.count_if(~is_lost).alias("stored_writes"),
        F.count_if(is_lost).alias("lost_writes"),
        F.count_if(is_lost & (F.col("outcome") == SUCCESS)).alias("lost_as_success"),
    )


def _sample_columns(
    consumer_col: str, metric: str, label: Column, time_col: str, reading: Column
) -> list[Column]:
    values = (
        F.col(consumer_col),
        F.lit(metric),
        label.cast("string"),
        F.col(time_col),
        reading.cast("double"),
    )
    return alias_columns(dict(zip((*SERIES_KEYS, "scraped_at", "reading"), values)))


def _filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    is_valid = F.col("metric_name").isin(*metrics) & is_finite("reading")
    return samples.filter(is_valid).select(*SERIES_KEYS, "scraped_at", "reading")


def _compute_counter_deltas(samples: DataFrame, *metrics: str) -> DataFrame:
    """Deduplicate samples and add ``step``, the delta from the ``earlier`` one. A decrease means a reset to zero."""
    readings = _filter_valid_samples(samples, *metrics)
    series = OrderedGroups.of(
        readings.distinct(), SERIES_KEYS, ["scraped_at"], sized_like=readings
    )
    paired = series.scan(earlier=lag_value(F.struct("scraped_at", "reading"))).rows
    reading = F.col("reading")
    previous = F.col("earlier.reading")
    is_reset = reading < previous
    return paired.withColumns(
        {
            "restarted": is_reset,
            "step": F.when(is_reset, reading).otherwise(reading - previous),
        }
    )
