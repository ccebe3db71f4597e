"""Consumer lag monitoring: publish polled offsets as gauges and evaluate the lag alert on the stored gauges."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.times import period_index
from fraudlake.plans.monitoring import (
    STALE_AFTER,
    LagAlert,
    detect_alert_episodes,
    build_alert_samples,
    build_lag_gauges,
)
from fraudlake.sources.tables import (
    SCHEMAS,
    rebalance_by_partition,
    read_partitions,
    read_or_empty,
    overwrite_partitions,
    overwrite_table,
)
from fraudlake.storage import exists, materialize
from fraudlake.streaming.runtime import StreamConfig, write_batch

_PERIOD = "hour_no"
_PERIOD_LENGTH = timedelta(hours=1)


def publish_lag_gauges(
    polls: DataFrame,
    location: str,
    stream_config: StreamConfig,
    alert: LagAlert = LagAlert(),
) -> DataFrame:
    """Maintain and return a ``metric_samples`` table of lag and offset gauges and their firing alerts.

    A poll can span batches, and a later poll can move the end of an alert earlier. Polls are therefore stored
    in hourly partitions, and each batch recomputes only the hours it affects. Each sample appears in the table
    exactly once, even with duplicate or out-of-order polls.
    """
    polls_location = f"{stream_config.checkpoint}/polls"
    gauges_location = f"{location}/kind=gauges"
    alerts_location = f"{location}/kind=alerts"
    margin_periods = math.ceil((alert.duration + 2 * STALE_AFTER) / _PERIOD_LENGTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_polls = _with_period(batch_df, "sampled_at")
        write_batch(
            rebalance_by_partition(new_polls, [_PERIOD]),
            polls_location,
            batch_id,
            [_PERIOD],
        )
        batch_periods = materialize(new_polls.select(_PERIOD).distinct())
        _write_samples(
            build_lag_gauges(
                read_partitions(
                    polls_location, SCHEMAS["offset_snapshots"], batch_periods
                )
            ),
            gauges_location,
        )

        stored_gauges = read_partitions(
            gauges_location,
            SCHEMAS["metric_samples"],
            _expand_periods(batch_periods, -margin_periods, margin_periods),
        )
        affected_periods = _expand_periods(batch_periods, 0, margin_periods)
        alert_samples = _with_period(
            build_alert_samples(detect_alert_episodes(stored_gauges, alert)),
            "scraped_at",
        )
        alert_samples = materialize(
            alert_samples.join(affected_periods, _PERIOD, "left_semi")
        )
        _write_samples(alert_samples, alerts_location)
        for [period_to_clear] in affected_periods.subtract(
            alert_samples.select(_PERIOD)
        ).collect():
            if exists(
                batch_df.sparkSession, f"{alerts_location}/{_PERIOD}={period_to_clear}"
            ):
                overwrite_table(
                    alert_samples.drop(_PERIOD).limit(0),
                    f"{alerts_location}/{_PERIOD}={period_to_clear}",
                )

    stream_config.run(polls, process_batch, appends_to=[location])
    return read_or_empty(polls.sparkSession, location, SCHEMAS["metric_samples"])


def _with_period(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(_PERIOD, period_index(time_col, _PERIOD_LENGTH))


def _expand_periods(
    periods: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    period_range = F.sequence(
        F.col(_PERIOD) + start_offset, F.col(_PERIOD) + end_offset
    )
    return periods.select(F.explode(period_range).alias(_PERIOD)).distinct()


def _write_samples(samples: DataFrame, location: str) -> None:
    overwrite_partitions(
        rebalance_by_partition(_with_period(samples, "scraped_at"), [_PERIOD]),
        location,
        [_PERIOD],
    )
