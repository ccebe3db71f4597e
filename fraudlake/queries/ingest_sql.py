"""DuckDB reference SQL for the event topic queries."""

from fraudlake.queries.shared_sql import (
    FRAUD_REASON,
    FRAUD_SCORE,
    json_field_type,
    lenient_number,
    json_field,
    strict_json,
    velocity,
)

_VALUE_CHECKS = {
    "event_id": "WHEN event_id = '' THEN 'min_length'",
    "user_id": "WHEN user_id = '' THEN 'min_length'",
    "amount": "WHEN NOT isfinite(amount) THEN 'type' WHEN amount < 0 THEN 'minimum'",
    "device_type": "WHEN device_type NOT IN ('mobile', 'web', 'tablet') THEN 'enum'",
    "country": "WHEN length(country) NOT BETWEEN 2 AND 3 THEN 'length'",
    "timestamp": "",
}
_FIELDS = ", ".join(
    f'{json_field(name, "NUMBER" if name == "amount" else "VARCHAR")} AS "{name}"'
    for name in _VALUE_CHECKS
)
_FIELD_ERROR_CODES = ", ".join(
    f"""CASE WHEN {json_field_type(repr(name))} IS NULL THEN 'missing' WHEN "{name}" IS NULL THEN 'type' {checks} END
        || ':{name}'"""
    for name, checks in _VALUE_CHECKS.items()
)

_VALIDATED = f"""
WITH decoded AS MATERIALIZED (SELECT *, try(decode(payload)) AS line FROM topic_messages),
parsed AS MATERIALIZED (SELECT *, {strict_json("line")} AS doc FROM decoded),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN line IS NULL THEN 'undecodable'
        WHEN doc IS NULL THEN 'json_decode'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        ELSE concat_ws(',', {_FIELD_ERROR_CODES},
            CASE WHEN NOT list_has_all({list(_VALUE_CHECKS)}, json_keys(doc)) THEN 'unknown_field' END)
        END AS error_codes
    FROM (SELECT *, {_FIELDS} FROM parsed))"""

_SCORED = f"""{_VALIDATED},
scored AS (
    SELECT *, {FRAUD_SCORE} AS fraud_score, {FRAUD_REASON} AS fraud_reason
    FROM (SELECT *, {velocity("arrived_at", "partition_id, msg_offset")} AS velocity
          FROM judged WHERE error_codes = ''))"""

MESSAGE_ERROR_CODES = f"""{_VALIDATED}
SELECT partition_id, msg_offset, error_codes = '' AS is_valid, error_codes FROM judged"""

LANE_RECORDS = f"""{_SCORED}
SELECT partition_id, msg_offset, lane, arrived_at::DATE AS lane_date, event_id, user_id, velocity,
    fraud_score, fraud_reason
FROM (
    SELECT *, 'enriched' AS lane FROM scored
    UNION ALL BY NAME SELECT *, 'fraud_alerts' AS lane FROM scored WHERE fraud_score >= 0.8
    UNION ALL BY NAME SELECT partition_id, msg_offset, arrived_at, 'dlq' AS lane FROM judged WHERE error_codes <> '')"""

_HISTOGRAMS = " UNION ALL ".join(
    f"""SELECT '{name}_bucket', bound, ({column} <= bound::DOUBLE)::INT
        FROM (SELECT {column}, unnest({[*bounds.split(), "+Inf"]}) AS bound FROM scored)
    UNION ALL SELECT '{name}_count', '', 1 FROM scored
    UNION ALL SELECT '{name}_sum', '', {column} FROM scored"""
    for name, column, bounds in (
        ("fraud_score_distribution", "fraud_score", "0.1 0.2 0.3 0.5 0.7 0.8 0.9 1.0"),
        ("user_velocity_10min", "velocity", "1 2 3 5 10 20"),
    )
)

PUBLISHED_METRICS = f"""{_SCORED}
SELECT metric_name, label_value, sum(added)::DOUBLE AS reading FROM (
    SELECT 'events_processed_total' AS metric_name, 'success' AS label_value, 1 AS added FROM scored
    UNION ALL SELECT 'events_by_country', country, 1 FROM scored
    UNION ALL SELECT 'events_by_device', device_type, 1 FROM scored
    UNION ALL SELECT unnest(['dlq_events_total', 'events_in_dlq']), '', 1 FROM judged WHERE error_codes <> ''
    UNION ALL SELECT 'events_failed_total',
        CASE WHEN line IS NULL THEN 'unknown' WHEN doc IS NULL THEN 'json_decode' ELSE 'schema_validation' END, 1
        FROM judged WHERE error_codes <> ''
    UNION ALL {_HISTOGRAMS})
GROUP BY ALL"""

GOLD_FROM_TOPIC = f"""{_SCORED},
kept AS (
    SELECT * FROM scored QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY arrived_at::DATE, arrived_at DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT country, sum(amount) AS total_amount, count(*) AS transaction_count, avg(fraud_score) AS avg_risk_score,
    count(*) FILTER (amount >= 300) AS high_value_count
FROM kept WHERE amount > 0 GROUP BY country"""

HOURLY_OUTCOMES = f"""{_VALIDATED}
SELECT *, (sum(success_count) OVER so_far)::BIGINT AS processed_total,
    (sum(schema_validation_count + json_decode_count + unknown_count) OVER so_far)::BIGINT AS dlq_size
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) FILTER (error_codes = '') AS success_count,
        count(*) FILTER (error_codes NOT IN ('', 'json_decode', 'undecodable')) AS schema_validation_count,
        count(*) FILTER (error_codes = 'json_decode') AS json_decode_count,
        count(*) FILTER (error_codes = 'undecodable') AS unknown_count
    FROM judged GROUP BY ALL)
WINDOW so_far AS (ORDER BY hour_start)"""

DAILY_REJECTION_REASONS = f"""{_VALIDATED},
dated AS (SELECT *, arrived_at::DATE AS arrival_date, count(*) OVER (PARTITION BY arrived_at::DATE) AS n FROM judged)
SELECT arrival_date, error_code, count(*) AS messages, count(*) FILTER (error_code = error_codes) AS only_reason,
    count(DISTINCT msg_key) AS senders, count(*) / max(n) AS share_of_day
FROM (SELECT *, unnest(string_split(error_codes, ',')) AS error_code FROM dated WHERE error_codes <> '')
GROUP BY ALL"""

REPAIRED_DEAD_LETTERS = f"""{_VALIDATED},
cleaned AS (
    SELECT partition_id, msg_offset, event_id, user_id, "timestamp", {lenient_number("amount")} AS amount,
        lower(trim(device_type, ' ')) AS device, trim(country, ' ') AS place
    FROM judged WHERE error_codes <> ''),
recovered AS (
    SELECT *, if(device = 'desktop', 'web', device) AS device_type,
        CASE place WHEN 'India' THEN 'IN' WHEN 'Germany' THEN 'DEU' ELSE place END AS country
    FROM cleaned
    WHERE event_id <> '' AND user_id <> '' AND isfinite(amount) AND amount >= 0 AND "timestamp" IS NOT NULL
        AND device_type IN ('mobile', 'web', 'tablet') AND length(country) BETWEEN 2 AND 3)
SELECT partition_id, msg_offset, r.event_id IS NOT NULL AS recovered, r.event_id, r.user_id, r.amount,
    r.device_type, r.country
FROM cleaned LEFT JOIN recovered r USING (partition_id, msg_offset)"""
