"""Late-event routing, velocity tracking and deduplication for the decoded transaction stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.record_rules import EventRules
from fraudlake.functions.scoring import FraudRule
from fraudlake.functions.values import has_text, is_true
from fraudlake.operators.joins import lookup_join
from fraudlake.operators.ordered import OrderedGroups, max_before
from fraudlake.operators.velocity import with_velocity_on_arrival
from fraudlake.plans.transactions import ARRIVAL_ORDER
from fraudlake.sources.bronze import DEAD_LETTERS, ENRICHED
from fraudlake.sources.key_index import KeyIndex
from fraudlake.sources.tables import SCHEMAS, read_or_empty
from fraudlake.storage import cached
from fraudlake.streaming.runtime import BATCH, StreamConfig, write_batch

LATE = "late"

_EVENT_TIMES_SCHEMA = ("is_new", *ARRIVAL_ORDER)
_TIMES_SCHEMA = "user_id string, event_ts timestamp_ntz, received_at timestamp_ntz, ingest_id bigint"


def route_by_event_time(
    transactions: DataFrame,
    output_path: str,
    progress: StreamConfig,
    rule: FraudRule = FraudRule(),
    allowed_lateness: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Compute per-user event-time velocity on an out-of-order stream and return the rows written to all lanes.

    Rows more than ``allowed_lateness`` behind their user's latest event are routed to ``late``, and invalid rows
    to ``dlq``. A Spark watermark is unsuitable: it is global, so one clock running ahead would make every other
    user's events late, and it drops rows silently. User state never expires. Timestamps that can still fall within
    an on-time row's velocity window are kept in an index of the output; each batch looks up only its own users.
    """
    is_valid = EventRules().is_valid()
    event_ts = F.col("event_ts")
    is_late = F.col("is_new") & is_true(
        event_ts < F.col("so_far") - F.lit(allowed_lateness)
    )

    def drop_expired_events(events_df: DataFrame) -> DataFrame:
        with_latest_df = lookup_join(
            events_df,
            events_df.groupBy("user_id").agg(F.max(event_ts).alias("newest")),
            ["user_id"],
        )
        return with_latest_df.filter(
            event_ts > F.col("newest") - F.lit(allowed_lateness + rule.window)
        ).drop("newest")

    on_time_prefixes = {output_path: f"lane={ENRICHED}/{BATCH}="}
    user_index = KeyIndex(
        f"{progress.checkpoint}/users",
        _TIMES_SCHEMA,
        "user_id",
        on_time_prefixes,
        drop_expired_events,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid).withColumn("is_new", F.lit(True))
        history_df = user_index.look_up(valid_df, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        user_groups = OrderedGroups.of(
            valid_df.unionByName(history_df, allowMissingColumns=True),
            ["user_id"],
            _EVENT_TIMES_SCHEMA,
        )
        with cached(
            user_groups.scan(so_far=max_before(event_ts)).rows.withColumn(
                "is_late", is_late
            )
        ) as flagged_df:
            on_time_df = flagged_df.filter(~F.col("is_late")).select(
                *batch_df.columns, "is_new"
            )
            velocity_df = with_velocity_on_arrival(
                on_time_df, "event_ts", _EVENT_TIMES_SCHEMA, rule.window
            )
            routed_df = (
                velocity_df.filter("is_new")
                .withColumn("lane", F.lit(ENRICHED))
                .unionByName(
                    flagged_df.filter("is_late").withColumn("lane", F.lit(LATE)),
                    allowMissingColumns=True,
                )
                .unionByName(
                    batch_df.filter(~is_valid).withColumn("lane", F.lit(DEAD_LETTERS)),
                    allowMissingColumns=True,
                )
                .select(
                    *batch_df.columns,
                    "velocity",
                    is_true(rule.is_burst()).alias("is_alert"),
                    "lane",
                )
            )
            write_batch(routed_df, output_path, batch_id, ["lane"])

    progress.run(transactions, process_batch, appends_to=[output_path])
    schema = f"{SCHEMAS['card_events']}, velocity bigint, is_alert boolean, lane string"
    return read_or_empty(transactions.sparkSession, output_path, schema)


def drop_redeliveries(
    transactions: DataFrame,
    output_path: str,
    progress: StreamConfig,
    ttl: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Drop rows whose ``event_id`` was already seen within ``ttl`` and return the written output.

    Unlike Spark's ``dropDuplicatesWithinWatermark``, a dropped duplicate refreshes the TTL of its ID.
    Rows without an ID are always kept. State holds the latest arrival time of each unexpired ID.
    """
    dedup_state = progress.carried_rows("event_id string, received_at timestamp_ntz")
    received_at = F.col("received_at")
    has_id = has_text("event_id")
    is_first_within_ttl = F.col("is_new") & ~is_true(
        received_at < F.col("last_seen") + F.lit(ttl)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = dedup_state.with_batch(batch_df.filter(has_id), batch_id)
        event_groups = OrderedGroups.of(
            deliveries_df, ["event_id"], _EVENT_TIMES_SCHEMA
        )
        deduped_df = event_groups.scan(last_seen=max_before(received_at)).rows.filter(
            is_first_within_ttl
        )
        write_batch(
            deduped_df.select(*batch_df.columns).unionByName(batch_df.filter(~has_id)),
            output_path,
            batch_id,
        )
        recent_df = _filter_recent_arrivals(deliveries_df, ttl)
        dedup_state.keep(
            recent_df.groupBy("event_id").agg(F.max(received_at).alias("received_at")),
            batch_id,
        )

    progress.run(transactions, process_batch, appends_to=[output_path])
    return read_or_empty(transactions.sparkSession, output_path, transactions.schema)


def _filter_recent_arrivals(df: DataFrame, ttl: timedelta) -> DataFrame:
    max_received_at = df.select(F.max("received_at")).scalar()
    return df.filter(F.col("received_at") > max_received_at - F.lit(ttl))
