"""Audits that check the integrity of the bronze lanes after restarts and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.sources.bronze import DEAD_LETTERS, ENRICHED, FRAUD_ALERTS


def audit_lanes(records: DataFrame) -> DataFrame:
    """Compute statistics per partition and lane to detect missing or duplicate messages and lost velocity state."""
    return records.groupBy("partition_id", "lane").agg(
        F.count("*").alias("records"),
        F.count_distinct("msg_offset").alias("distinct_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("velocity").alias("velocity_sum"),
    )


def summarize_stored_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's lane counts and next offset, for comparison with the broker's end offset."""
    lane_by_column = {
        "processed": ENRICHED,
        "dead_lettered": DEAD_LETTERS,
        "alerts": FRAUD_ALERTS,
    }
    return records.groupBy("partition_id").agg(
        *[
            F.count_if(F.col("lane") == lane).alias(name)
            for name, lane in lane_by_column.items()
        ],
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
