"""Ingest counters and histograms, published as rows that ``plans.monitoring`` can evaluate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.times import time_literal, utc_now
from fraudlake.functions.values import explode_records
from fraudlake.operators.dedup import last_per_key
from fraudlake.operators.json_records import SUCCESS
from fraudlake.plans.monitoring import FAILED, PROCESSED, SERIES_KEYS, build_lag_gauges
from fraudlake.plans.transactions import SCORE_BUCKETS, VELOCITY_BUCKETS
from fraudlake.sources.bronze import DEAD_LETTERS, ENRICHED
from fraudlake.sources.tables import SCHEMAS, read_or_empty
from fraudlake.streaming.runtime import BATCH, StreamConfig, write_batch


@dataclass(frozen=True)
class IngestMetrics:
    """Appends a ``metric_samples`` row per series after every batch. Totals persist across restarts."""

    location: str
    consumer_name: str = "ingest"

    def publish(
        self, records: DataFrame, stream_config: StreamConfig, batch_id: int
    ) -> None:
        """Update the running totals from a batch's lane records and write them as one scrape."""
        state_store = stream_config.carried_rows(
            "metric_name string, label_value string, reading double", "totals"
        )
        grouped_by_series = state_store.with_batch(
            _compute_increments(records), batch_id
        ).groupBy("metric_name", "label_value")
        totals = state_store.keep(
            grouped_by_series.agg(F.sum("reading").alias("reading")), batch_id
        )
        scrape_columns = {
            "consumer_name": F.lit(self.consumer_name),
            "scraped_at": time_literal(utc_now()),
        }
        write_batch(totals.withColumns(scrape_columns), self.location, batch_id)

    def publish_poll(self, poll: DataFrame) -> None:
        """Append the lag and offset gauges from one poll of the job's own offsets, outside of any batch."""
        build_lag_gauges(poll).coalesce(1).write.parquet(
            f"{self.location}/{BATCH}=-1", mode="append"
        )

    def latest(self, spark: SparkSession) -> DataFrame:
        """Return the latest sample for each series."""
        return last_per_key(
            read_or_empty(spark, self.location, SCHEMAS["metric_samples"]),
            SERIES_KEYS,
            ["scraped_at"],
        )


def _compute_increments(records: DataFrame) -> DataFrame:
    """Compute the increments for each series, aggregating the records before exploding them into series."""
    count = F.count("*")
    # Dashboards and alert rules depend on these metric names.
    series = [
        _build_series(DEAD_LETTERS, FAILED, F.col("error_type"), count),
        _build_series(DEAD_LETTERS, "dlq_events_total", "", count),
        _build_series(DEAD_LETTERS, "events_in_dlq", "", count),
        _build_series(ENRICHED, PROCESSED, SUCCESS, count),
        _build_series(ENRICHED, "events_by_country", F.col("country"), count),
        _build_series(ENRICHED, "events_by_device", F.col("device_type"), count),
        *_build_histogram("fraud_score_distribution", "fraud_score", SCORE_BUCKETS),
        *_build_histogram("user_velocity_10min", "velocity", VELOCITY_BUCKETS),
    ]
    increments = records.groupBy("lane", "error_type", "country", "device_type").agg(
        explode_records(*series)
    )
    return increments.filter(F.col("lane") == F.col("counted_lane")).select(
        "metric_name", "label_value", "reading"
    )


def _build_histogram(name: str, value_col: str, bounds: Sequence[float]) -> list[dict]:
    return [
        *[
            _build_series(
                ENRICHED,
                f"{name}_bucket",
                str(bound),
                F.count_if(F.col(value_col) <= bound),
            )
            for bound in bounds
        ],
        _build_series(ENRICHED, f"{name}_bucket", "+Inf", F.count(value_col)),
        _build_series(ENRICHED, f"{name}_count", "", F.count(value_col)),
        _build_series(ENRICHED, f"{name}_sum", "", F.sum(value_col)),
    ]


def _build_series(lane: str, name: str, label: Column | str, value: Column) -> dict:
    return {
        "counted_lane": lane,
        "metric_name": name,
        "label_value": label,
        "reading": value.cast("double"),
    }
