"""DuckDB reference SQL for the gold queries."""

from fraudlake.queries.shared_sql import (
    BREAKS_QUALITY_RULE,
    GOLD_METRICS,
    SILVER_WITH_EVENT_TS,
)
from fraudlake.queries.silver_sql import APPENDED_EVENTS, REBUILT_SILVER

COUNTRY_METRICS = """
SELECT country, sum(amount) AS total_amount, count(event_id) AS transaction_count,
    avg(risk_score) AS avg_risk_score, sum(is_high_value::INT)::BIGINT AS high_value_count
FROM silver_events GROUP BY country"""

DAILY_SNAPSHOTS = """
SELECT run_date, country, coalesce(sum(amount) FILTER (NOT isnan(amount)), 0) AS total_amount,
    count(event_id) AS transaction_count, avg(risk_score) FILTER (NOT isnan(risk_score)) AS avg_risk_score,
    count(*) FILTER (is_high_value) AS high_value_count
FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM silver_events)
JOIN silver_events ON loaded_at::DATE <= run_date
WHERE country IS NOT NULL GROUP BY ALL"""

EVENT_DAY_ROLLUP = f"""
SELECT (3 - bit_count(grouping(event_date, country, device_type)))::INT AS depth, event_date, country,
    device_type, {GOLD_METRICS}
FROM (SELECT *, event_ts::DATE AS event_date FROM {SILVER_WITH_EVENT_TS})
GROUP BY ROLLUP (event_date, country, device_type) HAVING count(*) > 0"""

MERGED_DAILY_METRICS = f"""
SELECT event_ts::DATE AS event_date, country, {GOLD_METRICS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT *, loaded_at > max(loaded_at) OVER () - INTERVAL 24 HOUR AS is_new FROM {SILVER_WITH_EVENT_TS})
GROUP BY ALL"""

USER_PROFILES = """
WITH payments AS (
    SELECT *, count(device_type) OVER (PARTITION BY user_id, device_type) AS device_uses FROM silver_events
    WHERE user_id <> '' AND event_id IS NOT NULL AND country IS NOT NULL AND isfinite(amount) AND amount > 0)
SELECT user_id, count(*) AS transaction_count, count(DISTINCT event_id) AS distinct_events,
    sum(amount) AS total_amount, max(amount) AS max_amount,
    avg(risk_score) FILTER (isfinite(risk_score)) AS avg_risk_score,
    count(*) FILTER (isfinite(risk_score) AND risk_score >= 0.8) AS high_risk_count,
    count(*) FILTER (is_high_value) AS high_value_count, count(DISTINCT country) AS countries,
    first(device_type ORDER BY device_uses DESC, device_type) AS usual_device
FROM payments GROUP BY user_id"""

HOURLY_STEP_RESULTS = f"""
WITH facts AS (
    SELECT count(*) AS n, count(*) FILTER ({BREAKS_QUALITY_RULE}) AS bad, count(DISTINCT country) AS countries,
        count(*) FILTER (isfinite(amount)) AS usable,
        count(DISTINCT is_high_value) FILTER (isfinite(amount)) AS labels
    FROM ({REBUILT_SILVER}))
SELECT 1 AS step_no, 'silver' AS step_name, 'success' AS status, n AS row_count FROM facts
UNION ALL SELECT 2, 'gate', if(bad > 0, 'failed', 'success'), bad FROM facts
UNION ALL SELECT 3, 'gold', CASE WHEN bad > 0 THEN 'blocked' WHEN n = 0 THEN 'skipped' ELSE 'success' END,
    if(bad = 0 AND n > 0, countries, NULL) FROM facts
UNION ALL SELECT 4, 'training', CASE WHEN bad > 0 THEN 'blocked' WHEN labels < 2 THEN 'failed' ELSE 'success' END,
    if(bad = 0, usable, NULL) FROM facts"""

GOLD_AFTER_QUARANTINE = f"""
SELECT country, {GOLD_METRICS} FROM ({REBUILT_SILVER}) WHERE NOT {BREAKS_QUALITY_RULE} GROUP BY country"""

DAILY_METRICS_OF_NEW_OBJECTS = f"""
WITH silver_events AS (SELECT * FROM ({APPENDED_EVENTS}) WHERE NOT {BREAKS_QUALITY_RULE})
SELECT event_ts::DATE AS event_date, country, {GOLD_METRICS} FROM {SILVER_WITH_EVENT_TS} GROUP BY ALL"""
