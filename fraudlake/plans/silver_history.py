"""Silver's history across hourly rebuilds, reconstructed from versioned bronze without running any rebuild."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.times import ceil_period_index, period_start, time_literal
from fraudlake.functions.values import is_true
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.joins import lookup_join
from fraudlake.operators.ordered import OrderedGroups, lead_value
from fraudlake.plans.silver import EVENT_COLUMNS, parse_objects
from fraudlake.sources.bronze import ENRICHED, WRITE_ORDER, in_lanes
from fraudlake.storage import materialize


def build_event_history(
    writes: DataFrame, rebuild_interval: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Build an SCD Type 2 history with one row per event version, valid from ``valid_from`` until ``valid_to``.

    An event can only change at a rebuild where one of its objects appears or disappears. Only those rebuilds are
    evaluated, so the windows process at most one row per event and rebuild, however many objects an event has.
    """
    event_window = Window.partitionBy("event").orderBy("rebuild")
    content = F.least(F.min("lasting").over(event_window), "passing")["content"]
    states = _get_min_key_objects(
        _compute_visibility_intervals(writes, rebuild_interval)
    ).withColumn("held", content)
    changes = states.withColumn("before", F.lag("held").over(event_window)).filter(
        "NOT held <=> before"
    )
    periods = changes.withColumn("until", F.lead("rebuild").over(event_window)).dropna(
        subset="held"
    )
    return periods.select(
        "held.*",
        period_start("rebuild", rebuild_interval).alias("valid_from"),
        period_start("until", rebuild_interval).alias("valid_to"),
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the silver snapshot from the last rebuild at or before ``as_of``."""
    has_ended = is_true(F.col("valid_to") <= time_literal(as_of))
    return history.filter(
        (F.col("valid_from") <= time_literal(as_of)) & ~has_ended
    ).select(*EVENT_COLUMNS)


def _compute_visibility_intervals(
    writes: DataFrame, rebuild_interval: timedelta
) -> DataFrame:
    """Return the readable ``object`` with the smallest key per event and visibility interval ``[since, until)``."""
    enriched = writes.filter(in_lanes(ENRICHED)).withColumn(
        "since", ceil_period_index("written_at", rebuild_interval)
    )
    latest = last_per_key(enriched, ["object_key", "since"], WRITE_ORDER)
    versions = (
        OrderedGroups.of(latest, ["object_key"], ["since"], sized_like=enriched)
        .scan(until=lead_value("since"))
        .rows
    )
    min_key_object = F.min(
        F.struct("object_key", F.struct(*EVENT_COLUMNS).alias("content"))
    ).alias("object")
    # Wrap event_id in a struct to make the join key null-safe.
    intervals = (
        parse_objects(versions)
        .filter("readable")
        .groupBy(F.struct("event_id").alias("event"), "since", "until")
    )
    return materialize(intervals.agg(min_key_object))


def _get_min_key_objects(intervals: DataFrame) -> DataFrame:
    """Return the objects with the smallest keys, per event and rebuild at which an interval starts or ends.

    ``lasting`` covers open-ended intervals that start at the rebuild; ``passing`` covers bounded ones that contain it.
    """
    rebuild = F.col("rebuild")
    since = F.col("since")
    until = F.col("until")
    endpoints = intervals.select(
        "event", F.explode(F.array(since, until)).alias("rebuild")
    )
    boundaries = endpoints.groupBy("event").agg(
        F.collect_set(rebuild).alias("rebuilds")
    )
    rebuilds_in_interval = F.filter(
        "rebuilds", lambda boundary: boundary.between(since, until)
    )
    affected_rebuilds = F.when(until.isNull(), F.array(since)).otherwise(
        rebuilds_in_interval
    )
    candidates = lookup_join(intervals, boundaries, ["event"]).withColumn(
        "rebuild", F.explode(affected_rebuilds)
    )
    return candidates.groupBy("event", rebuild).agg(
        F.min(F.when(until.isNull(), F.col("object"))).alias("lasting"),
        F.min(F.when(rebuild < until, F.col("object"))).alias("passing"),
    )
