"""DuckDB reference SQL for the bronze queries."""

from fraudlake.queries.shared_sql import (
    ENRICHED_DOCUMENTS,
    IS_ENRICHED_KEY,
    RECORD_IS_HIGH_VALUE,
    RECORD_RISK_SCORE,
    VISIBLE_OBJECTS,
    json_field_type,
    json_field,
    strict_json,
)

_FIELD_TYPES = {
    "event_id": "VARCHAR",
    "user_id": "VARCHAR",
    "amount": "NUMBER",
    "device_type": "VARCHAR",
    "country": "VARCHAR",
    "timestamp": "VARCHAR",
    "risk_score": "NUMBER",
    "risk_label": "VARCHAR",
    "is_high_value": "BOOLEAN",
}
_FIELD_ERROR_CODES = ", ".join(
    f"""CASE WHEN {json_field_type(repr(name))} IS NULL THEN 'missing:{name}'
        WHEN {json_field_type(repr(name))} <> '{expected_type}' THEN 'type:{name}' END"""
    for name, expected_type in _FIELD_TYPES.items()
)

ENRICHED_SCHEMA_CHECK = f"""
SELECT object_key, 'v2' AS schema_version, error_codes = '' AS conforms, error_codes
FROM (SELECT object_key, if(json_type(doc) = 'OBJECT', concat_ws(',', {_FIELD_ERROR_CODES}), 'unreadable') AS error_codes
      FROM {ENRICHED_DOCUMENTS})"""

UPGRADED_RECORDS = f"""
SELECT object_key, {RECORD_RISK_SCORE} AS risk_score,
    coalesce({json_field("risk_label", "VARCHAR")},
        CASE WHEN risk_score >= 0.8 THEN 'HIGH' WHEN risk_score < 0.8 THEN 'LOW' END) AS risk_label,
    {RECORD_IS_HIGH_VALUE} AS is_high_value,
    {json_field("risk_score", "NUMBER")} IS NULL OR {json_field("risk_label", "VARCHAR")} IS NULL
        OR {json_field("is_high_value", "BOOLEAN")} IS NULL AS upgraded
FROM {ENRICHED_DOCUMENTS} WHERE json_type(doc) = 'OBJECT'"""

COMPACTED_OBJECTS = rf"""
SELECT object_key, part.lane AS lane, try_cast(concat_ws('-', part.y, part.m, part.d) AS DATE) AS lane_date,
    version_id, body, writes
FROM (
    SELECT *, regexp_extract(
        object_key, '(?s)^bronze/(enriched|fraud_alerts|dlq)/year=(\d\d\d\d)/month=(\d\d)/day=(\d\d)/.+\.json$',
        ['lane', 'y', 'm', 'd']) AS part
    FROM {VISIBLE_OBJECTS})
WHERE lane_date IS NOT NULL"""

SCHEMA_PROFILE = f"""
WITH parsed AS MATERIALIZED (
    SELECT split_part(object_key, '/', 2) AS lane, written_at, {strict_json("body")} AS doc FROM bronze_objects
    WHERE regexp_matches(object_key, '^bronze/(enriched|fraud_alerts|dlq)/') AND ends_with(object_key, '.json')),
records AS (SELECT *, count(*) OVER (PARTITION BY lane) AS n FROM parsed WHERE json_type(doc) = 'OBJECT'),
members AS (SELECT *, unnest(json_keys(doc)) AS member_name FROM records)
SELECT lane, member_name, replace(lower({json_field_type("member_name")}), 'varchar', 'string') AS json_type,
    count(*) AS objects, count(*) / max(n) AS lane_share, min(written_at) AS first_seen, max(written_at) AS last_seen
FROM members GROUP BY ALL"""

ALERT_LANE_MISMATCHES = f"""
WITH enriched AS (
    SELECT object_key[len('bronze/enriched/') + 1:] AS object_path, body,
        coalesce({json_field("risk_score", "NUMBER")}, {json_field("fraud_score", "NUMBER")}) AS enriched_score
    FROM {ENRICHED_DOCUMENTS}),
alerts AS (
    SELECT object_key[len('bronze/fraud_alerts/') + 1:] AS object_path, body FROM {VISIBLE_OBJECTS}
    WHERE starts_with(object_key, 'bronze/fraud_alerts/') AND ends_with(object_key, '.json'))
SELECT object_path,
    CASE WHEN enriched.body IS NULL THEN 'orphan_alert'
        WHEN alerts.body IS NULL THEN if(enriched_score >= 0.8, 'missing_alert', NULL)
        WHEN enriched.body <> alerts.body THEN 'body_differs'
        WHEN enriched_score < 0.8 THEN 'below_threshold' END AS problem,
    enriched_score
FROM enriched FULL JOIN alerts USING (object_path) WHERE problem IS NOT NULL"""

LOAD_BACKLOG = f"""
WITH present AS (SELECT object_key, written_at FROM {VISIBLE_OBJECTS}),
listed AS (SELECT DISTINCT object_key, true AS is_listed FROM processed_files)
SELECT coalesce(array_to_string(string_split(object_key, '/')[3:-2], '/'), '') AS day_folder,
    count(*) FILTER (written_at IS NOT NULL AND is_listed) AS loaded,
    count(*) FILTER (is_listed IS NULL) AS waiting,
    count(*) FILTER (written_at IS NULL) AS vanished,
    min(written_at) FILTER (is_listed IS NULL) AS oldest_waiting
FROM present FULL JOIN listed USING (object_key) WHERE {IS_ENRICHED_KEY} GROUP BY ALL"""
