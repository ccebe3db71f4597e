"""Check that block decisions were enforced by matching the decision stream against the charge stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.scoring import is_high_risk
from fraudlake.functions.times import time_literal
from fraudlake.functions.values import is_true
from fraudlake.ml.models import LogisticModel
from fraudlake.operators.intervals import match_intervals
from fraudlake.operators.joins import lookup_join
from fraudlake.plans.serving import rejection_reason
from fraudlake.storage import materialize
from fraudlake.streaming.runtime import StreamConfig, read_latest, write_batch

CHARGE_COLUMNS = ("user_id", "amount", "event_ts", "received_at")

_PAYMENT_JOIN_KEYS = ("user_id", "amount")
_PENDING_SCHEMA = """request_id bigint, user_id string, amount double, requested_at timestamp_ntz, blocked boolean,
    event_ts timestamp_ntz, received_at timestamp_ntz"""
_FINDING_SCHEMA = "request_id bigint, user_id string, matches bigint, first_charged_at timestamp_ntz, is_final boolean"


def find_blocked_but_charged(
    requests: DataFrame,
    transactions: DataFrame,
    model: LogisticModel,
    location: str,
    stream_config: StreamConfig,
    charged_within: timedelta = timedelta(minutes=10),
    received_within: timedelta = timedelta(hours=1),
) -> DataFrame:
    """For each blocked request, count subsequent charges with the same user and amount.

    A finding is written when a blocked request arrives, updated as charges in its time range arrive, and marked
    ``is_final`` once both streams have advanced past it. Returns the latest finding per request. State holds
    the pending blocked requests, the charges that could still match, and the latest request, which tracks the
    request stream's progress. Spark's stream-stream join is avoided because it would emit every matching pair
    and delay unmatched requests until the watermark passed.
    """
    is_blocked = (rejection_reason() == "") & is_high_risk(model.probability())
    decisions = requests.select(
        "request_id", *_PAYMENT_JOIN_KEYS, "requested_at", is_blocked.alias("blocked")
    )
    charges = transactions.select(*CHARGE_COLUMNS)
    state_store = stream_config.carried_rows(_PENDING_SCHEMA)
    requested_at = F.col("requested_at")
    event_ts = F.col("event_ts")
    received_at = F.col("received_at")
    interval_columns = {
        "opens": F.greatest(
            event_ts - F.lit(charged_within), received_at - F.lit(received_within)
        ),
        "closes": F.least(event_ts, received_at + F.lit(received_within)),
        "stamp": event_ts,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = state_store.with_batch(batch_df, batch_id)
        max_requested_at, max_received_at = combined_df.agg(
            F.max(requested_at), F.max(received_at)
        ).first()
        watermark = time_literal(
            max_requested_at
            and max_received_at
            and min(max_requested_at, max_received_at - received_within)
        )
        is_final = is_true(requested_at < watermark)
        may_change = F.col("is_new") | (
            requested_at <= time_literal(max_received_at) + F.lit(received_within)
        )

        blocked_df = combined_df.filter(F.col("blocked") & may_change).select(
            "request_id", *_PAYMENT_JOIN_KEYS, requested_at
        )
        blocked_df = materialize(blocked_df.distinct())
        candidate_charges = lookup_join(
            combined_df.dropna(subset="event_ts"),
            blocked_df.select(*_PAYMENT_JOIN_KEYS).distinct(),
            _PAYMENT_JOIN_KEYS,
            "semi",
        )
        intervals = candidate_charges.withColumns(interval_columns)
        findings = match_intervals(
            blocked_df, intervals, _PAYMENT_JOIN_KEYS, "requested_at", "request_id"
        )
        findings = findings.withColumnRenamed(
            "first_stamp", "first_charged_at"
        ).withColumn("is_final", is_final)
        write_batch(findings, location, batch_id)

        is_pending = F.col("blocked") & ~is_final
        can_match = received_at.isNotNull() & ~is_true(
            received_at < watermark - F.lit(received_within)
        )
        state_store.keep(
            combined_df.filter(
                is_pending
                | can_match
                | (requested_at == time_literal(max_requested_at))
            ),
            batch_id,
        )

    stream_config.run(
        decisions.unionByName(charges, allowMissingColumns=True),
        process_batch,
        appends_to=[location],
    )
    return read_latest(requests.sparkSession, location, _FINDING_SCHEMA, ["request_id"])
