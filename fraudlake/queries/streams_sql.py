"""Expected final results of the streaming queries, in DuckDB SQL over the full tables."""

from fraudlake.queries.serving_sql import RESPONSE, SCORED_REQUESTS
from fraudlake.queries.shared_sql import (
    GOLD_METRICS,
    IS_ENRICHED_KEY,
    IS_VALID_TRANSACTION,
    TRAINING_RISKS,
    TYPED_EVENT,
    VALID_TRANSACTIONS,
    strict_json,
)

EVENT_TIME_LANES = f"""
WITH marked AS (
    SELECT *, row_number() OVER arrived AS arrival,
        event_ts < max(event_ts) OVER arrived - INTERVAL 10 MINUTE AS is_late
    FROM {VALID_TRANSACTIONS} WINDOW arrived AS (PARTITION BY user_id ORDER BY received_at, ingest_id)),
on_time AS (SELECT * FROM marked WHERE NOT is_late)
SELECT own.ingest_id, 'enriched' AS lane, count(*) AS velocity, count(*) > 5 AS is_alert
FROM on_time own JOIN on_time seen ON seen.user_id = own.user_id AND seen.arrival <= own.arrival
    AND seen.event_ts <= own.event_ts AND seen.event_ts > own.event_ts - INTERVAL 10 MINUTE
GROUP BY own.ingest_id
UNION ALL SELECT ingest_id, 'late', NULL, false FROM marked WHERE is_late
UNION ALL SELECT ingest_id, 'dlq', NULL, false FROM card_events WHERE NOT {IS_VALID_TRANSACTION}"""

DEDUPLICATED_TRANSACTIONS = """
SELECT ingest_id, event_id, user_id, amount, received_at FROM card_events
QUALIFY NOT coalesce(
    event_id <> ''
    AND received_at < lag(received_at) OVER (PARTITION BY event_id ORDER BY received_at, ingest_id) + INTERVAL 1 HOUR,
    false)"""

EVENT_RATE = f"""
SELECT window_start, count(*) FILTER (is_valid) AS processed, count(*) FILTER (NOT is_valid) AS rejected,
    processed / 300 AS rate_per_second, rejected / count(*) AS rejected_share
FROM (SELECT time_bucket(INTERVAL 30 SECOND, received_at) - to_seconds(30 * unnest(range(10))) AS window_start,
          {IS_VALID_TRANSACTION} AS is_valid
      FROM card_events)
GROUP BY window_start"""

LAG_NOTICES = """
WITH lags AS (
    SELECT DISTINCT consumer_group, partition_no, sampled_at, end_offset - committed_offset AS behind
    FROM offset_snapshots WHERE end_offset IS NOT NULL AND committed_offset <> 0),
numbered AS (
    SELECT *, count(*) FILTER (behind <= 10000) OVER in_order AS breach,
        lead(sampled_at) OVER in_order AS next_at, lead(behind) OVER in_order AS next_behind
    FROM lags WINDOW in_order AS (PARTITION BY consumer_group, partition_no ORDER BY sampled_at)),
firing AS (
    SELECT *, min(sampled_at) OVER (PARTITION BY consumer_group, partition_no, breach) AS pending_since
    FROM numbered WHERE behind > 10000 QUALIFY sampled_at >= pending_since + INTERVAL 5 MINUTE)
SELECT consumer_group, partition_no, min(sampled_at) AS changed_at, 'firing' AS alert_state,
    arg_min(behind, sampled_at) AS lag_messages, pending_since
FROM firing GROUP BY consumer_group, partition_no, pending_since
UNION ALL
SELECT consumer_group, partition_no, next_at, 'resolved', next_behind, pending_since
FROM firing WHERE next_behind <= 10000"""

FIRST_WRITES = f"""
SELECT * EXCLUDE (written_at, version_id), {TRAINING_RISKS}, version_id
FROM (SELECT {TYPED_EVENT}, written_at, version_id
      FROM (SELECT *, {strict_json("body")} AS doc FROM bronze_objects WHERE {IS_ENRICHED_KEY}))
WHERE event_id <> '' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY written_at, version_id) = 1"""

CURRENT_GOLD = f"SELECT country, {GOLD_METRICS}, max(loaded_at) AS last_loaded_at FROM silver_events GROUP BY country"

ROLLOUT_RESPONSES = f"""
SELECT * FROM (
    SELECT DISTINCT request_id FROM score_requests
    WHERE user_id IS NOT NULL AND device_type IS NOT NULL AND country IS NOT NULL AND isfinite(amount))
LEFT JOIN (
    SELECT request_id, model_version, {RESPONSE} FROM {SCORED_REQUESTS} WHERE trained_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trained_at DESC, model_version DESC) = 1
) USING (request_id)"""

BLOCKED_BUT_CHARGED = f"""
SELECT request_id, asked.user_id, count(ingest_id) AS matches, min(event_ts) AS first_charged_at
FROM (SELECT * FROM {SCORED_REQUESTS} WHERE model_version = 'v1' AND p >= 0.8) asked
LEFT JOIN card_events paid ON paid.user_id = asked.user_id AND paid.amount = asked.amount
    AND event_ts BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
    AND received_at BETWEEN requested_at - INTERVAL 1 HOUR AND requested_at + INTERVAL 1 HOUR
GROUP BY ALL"""
