"""Commands that evaluate the monitoring rules and run the named queries."""

from __future__ import annotations

import inspect
from datetime import timedelta

from pyspark.sql import SparkSession

from fraudlake.commands import get_public_functions
from fraudlake.errors import FraudLakeError
from fraudlake.plans.monitoring import (
    LagAlert,
    detect_alert_episodes,
    compute_counter_rate,
    group_alerts,
)
from fraudlake.queries import (
    bronze,
    gold,
    ingest,
    monitoring,
    serving,
    silver,
    sketches,
    streams,
    training,
    transactions,
)
from fraudlake.sources.tables import read_table, overwrite_table

QUERIES = get_public_functions(
    ingest,
    bronze,
    silver,
    gold,
    transactions,
    sketches,
    monitoring,
    serving,
    training,
    streams,
)


def record_rate(spark: SparkSession, samples: str, output: str) -> None:
    """Record events processed per second over a five-minute window, evaluated every 30 seconds."""
    overwrite_table(
        compute_counter_rate(read_table(spark, samples, "metric_samples")), output
    )


def lag_alerts(
    spark: SparkSession,
    samples: str,
    output: str,
    lag_threshold: float = LagAlert.threshold,
    duration_minutes: float = 5,
) -> None:
    """Detect sustained consumer lag; write alerts to <output>/episodes and cross-consumer groups to <output>/groups."""
    alert = LagAlert(lag_threshold, timedelta(minutes=duration_minutes))
    episodes_df = overwrite_table(
        detect_alert_episodes(read_table(spark, samples, "metric_samples"), alert),
        f"{output}/episodes",
    )
    overwrite_table(group_alerts(episodes_df), f"{output}/groups")


def report(
    spark: SparkSession,
    query: str | None = None,
    data_dir: str = ".",
    output: str | None = None,
) -> None:
    """Run a named query over a directory of input tables, and write its result or show the first rows."""
    if query is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:34}{inspect.getdoc(query_fn)}")
    elif query not in QUERIES:
        raise FraudLakeError(f"there is no query named {query}")
    elif output is None:
        QUERIES[query](spark, data_dir).show(truncate=False)
    else:
        overwrite_table(QUERIES[query](spark, data_dir), output)
