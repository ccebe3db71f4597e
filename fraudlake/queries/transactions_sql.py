"""Expected results of the transaction queries, in DuckDB SQL."""

from fraudlake.queries.shared_sql import (
    FRAUD_REASON,
    FRAUD_SCORE,
    IS_VALID_TRANSACTION,
    VALID_TRANSACTIONS,
    velocity,
)

_WITH_VELOCITY = f"(SELECT *, {velocity('event_ts', 'ingest_id')} AS velocity FROM {VALID_TRANSACTIONS})"
_ALERTS = f"(SELECT * FROM {_WITH_VELOCITY} WHERE velocity > 5)"

FAILED_FIELDS = f"""
SELECT ingest_id, {IS_VALID_TRANSACTION} AS is_valid,
    concat_ws(',', if(event_id <> '', NULL, 'event_id'), if(user_id <> '', NULL, 'user_id'),
        if(isfinite(amount) AND amount >= 0, NULL, 'amount'),
        if(device_type IN ('mobile', 'web', 'tablet'), NULL, 'device_type'),
        if(length(country) IN (2, 3), NULL, 'country'), if(event_ts IS NULL, 'event_ts', NULL)) AS failed_fields,
    is_valid OR coalesce(failed_fields = 'country' AND length(country) > 3, false) AS valid_with_long_country
FROM card_events"""

FRAUD_SCORES = f"""
SELECT ingest_id, event_id, user_id, velocity, {FRAUD_SCORE} AS fraud_score, {FRAUD_REASON} AS fraud_reason,
    fraud_score >= 0.8 AS is_alert
FROM {_WITH_VELOCITY}"""

RISK_WEIGHTS = """
WITH weights AS (
    SELECT * FROM risk_lookups WHERE isfinite(weight)
    QUALIFY row_number() OVER (PARTITION BY field_name, field_value ORDER BY updated_at DESC, weight DESC) = 1)
SELECT ingest_id, coalesce(d.weight, 0.2) AS device_weight, coalesce(c.weight, 0) AS country_weight,
    d.weight IS NOT NULL AS device_known, c.weight IS NOT NULL AS country_known
FROM card_events
LEFT JOIN weights d ON d.field_name = 'device_type' AND d.field_value = device_type
LEFT JOIN weights c ON c.field_name = 'country' AND c.field_value = country"""

SCORE_HISTOGRAM = f"""
WITH scores AS (SELECT {FRAUD_SCORE} AS score FROM {_WITH_VELOCITY})
SELECT upper_bound, (SELECT count(*) FROM scores WHERE score <= upper_bound::DOUBLE) AS cumulative_count,
    (SELECT count(*) FROM scores) AS score_count, (SELECT coalesce(sum(score), 0) FROM scores) AS score_sum
FROM (SELECT unnest(['0.1', '0.2', '0.3', '0.5', '0.7', '0.8', '0.9', '1.0', '+Inf']) AS upper_bound)"""

VELOCITY_HISTOGRAM = f"""
SELECT received_at::DATE AS received_date, upper_bound,
    count(*) FILTER (velocity <= upper_bound::DOUBLE) AS cumulative_count,
    count(*) AS velocity_count, sum(velocity)::BIGINT AS velocity_sum
FROM (SELECT *, unnest(['1', '2', '3', '5', '10', '20', '+Inf']) AS upper_bound
      FROM (SELECT *, {velocity("received_at", "ingest_id")} AS velocity FROM {VALID_TRANSACTIONS}))
GROUP BY ALL"""

COUNTERS = f"""
SELECT metric_name, label_value, count(*) AS total FROM (
    SELECT 'events_by_country' AS metric_name, country AS label_value FROM {VALID_TRANSACTIONS}
    UNION ALL SELECT 'events_by_device', device_type FROM {VALID_TRANSACTIONS}
    UNION ALL SELECT 'events_processed_total', 'success' FROM {VALID_TRANSACTIONS}
    UNION ALL SELECT 'events_failed_total', 'schema_validation' FROM card_events WHERE NOT {IS_VALID_TRANSACTION})
GROUP BY ALL"""

_DIFFERING_FIELDS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in ("user_id", "amount", "device_type", "country", "event_ts")
)

REDELIVERY_CONFLICTS = f"""
SELECT event_id, count(*) AS deliveries,
    count(DISTINCT row(user_id, amount, device_type, country, event_ts)) AS variants,
    concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT received_at::DATE) AS delivery_days
FROM card_events WHERE event_id <> '' GROUP BY event_id HAVING count(*) > 1"""

ARRIVAL_DELAYS = """
WITH days AS (
    SELECT received_at::DATE AS received_date, count(*) AS events,
        list_sort(list(epoch_us(received_at) - epoch_us(event_ts))) AS delays
    FROM card_events WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT received_date, events, len([d FOR d IN delays IF d < 0]) AS ahead_count,
    len([d FOR d IN delays IF d > 600000000]) AS over_10min_count,
    delays[(events * 50 + 99) // 100] AS p50_delay_us, delays[(events * 95 + 99) // 100] AS p95_delay_us,
    delays[(events * 99 + 99) // 100] AS p99_delay_us, delays[-1] AS max_delay_us
FROM days"""

REDELIVERY_ALERT_CLASSIFICATION = f"""
WITH originals AS (
    SELECT * FROM {VALID_TRANSACTIONS}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ingest_id) = 1),
clean AS (SELECT ingest_id, {velocity("event_ts", "ingest_id")} AS clean_velocity FROM originals)
SELECT ingest_id, user_id, velocity, clean_velocity,
    CASE WHEN clean_velocity > 5 THEN 'genuine' WHEN clean_velocity <= 5 THEN 'inflated' ELSE 'repeat' END AS verdict
FROM {_ALERTS} LEFT JOIN clean USING (ingest_id)"""

_VELOCITY_PER_WINDOW = " UNION ALL ".join(
    f"""SELECT user_id, amount, {minutes} AS span, {velocity("event_ts", "ingest_id", minutes)} AS velocity
        FROM {VALID_TRANSACTIONS}"""
    for minutes in (1, 10, 60, 1440)
)

VELOCITY_BACKTEST = f"""
SELECT window_minutes, threshold, count(user_id) AS alerts, count(DISTINCT user_id) AS alerted_users,
    coalesce(sum(amount), 0) AS alerted_amount
FROM (SELECT *, unnest([3, 5, 10, 20]) AS threshold FROM (SELECT unnest([1, 10, 60, 1440]) AS window_minutes))
LEFT JOIN ({_VELOCITY_PER_WINDOW}) ON span = window_minutes AND velocity > threshold
GROUP BY ALL"""

INCIDENTS = f"""
WITH spaced AS (
    SELECT *, event_ts >= lag(event_ts) OVER in_order + INTERVAL 10 MINUTE AS follows_pause FROM {_ALERTS}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, ingest_id)),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_ts, ingest_id) AS incident
    FROM spaced)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS alerts,
    sum(amount) AS total_amount, max(velocity) AS peak_velocity, count(DISTINCT country) AS countries
FROM numbered GROUP BY user_id, incident"""

REVIEW_QUEUE = f"""
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, user_id))::INT AS place,
    user_id, count(*) AS alerts, sum(amount) AS alerted_amount, max(event_ts) AS last_alert_at
FROM {_ALERTS} GROUP BY country, user_id QUALIFY place <= 10"""
