"""Expected results of the silver queries, in DuckDB SQL."""

from fraudlake.queries.shared_sql import (
    BREAKS_QUALITY_RULE,
    ENRICHED_DOCUMENTS,
    IS_ENRICHED_KEY,
    SILVER_WITH_EVENT_TS,
    TRAINING_RISKS,
    TYPED_EVENT,
    strict_json,
)

_PARSED_OBJECTS = f"(SELECT {TYPED_EVENT}, object_key FROM {ENRICHED_DOCUMENTS} WHERE json_type(doc) = 'OBJECT')"
_IS_MIN_OBJECT_KEY = "row_number() OVER (PARTITION BY event_id ORDER BY object_key) = 1"

REBUILT_SILVER = (
    f"SELECT * EXCLUDE (object_key) FROM {_PARSED_OBJECTS} QUALIFY {_IS_MIN_OBJECT_KEY}"
)

REBUILD_FUNNEL = f"""
WITH steps(step_no, step_name, rows_left) AS (
    SELECT 1, 'written', count(*) FROM bronze_objects WHERE {IS_ENRICHED_KEY}
    UNION ALL SELECT 2, 'visible', count(*) FROM {ENRICHED_DOCUMENTS}
    UNION ALL SELECT 3, 'readable', count(*) FROM {_PARSED_OBJECTS}
    UNION ALL SELECT 4, 'deduplicated', count(*) FROM ({REBUILT_SILVER})
    UNION ALL SELECT 5, 'passing', count(*) FROM ({REBUILT_SILVER}) WHERE NOT {BREAKS_QUALITY_RULE})
SELECT step_no, step_name, lag(rows_left, 1, rows_left) OVER (ORDER BY step_no) - rows_left AS rows_removed, rows_left
FROM steps"""

APPENDED_EVENTS = f"""
SELECT * EXCLUDE (object_key), {TRAINING_RISKS}, object_key FROM {_PARSED_OBJECTS}
WHERE object_key NOT IN (SELECT object_key FROM processed_files) QUALIFY {_IS_MIN_OBJECT_KEY}"""

MERGED_SILVER = f"""
WITH source AS (SELECT * FROM ({REBUILT_SILVER}) WHERE event_id <> ''),
counted AS (SELECT *, (SELECT count(*) FROM silver_events t WHERE t.event_id = s.event_id) AS n FROM source s)
SELECT * EXCLUDE (n), if(n > 0, 'updated', 'inserted') AS merge_action, n AS replaced_rows FROM counted
UNION ALL
SELECT * EXCLUDE (loaded_at), 'kept', 0 FROM silver_events ANTI JOIN source USING (event_id)"""

EVENT_HISTORY = f"""
WITH writes AS MATERIALIZED (
    SELECT *, {strict_json("body")} AS doc,
        lead(written_at) OVER (PARTITION BY object_key ORDER BY written_at, version_id) AS replaced_at
    FROM bronze_objects WHERE {IS_ENRICHED_KEY}),
objects AS MATERIALIZED (
    SELECT {TYPED_EVENT}, object_key, written_at, replaced_at FROM writes WHERE json_type(doc) = 'OBJECT'),
rebuilds AS (
    SELECT rebuilt_at, lead(rebuilt_at) OVER in_turn AS next_at, row_number() OVER in_turn AS n
    FROM (SELECT DISTINCT date_trunc('hour', written_at) + to_hours(unnest([0, 1])) AS rebuilt_at FROM writes)
    WINDOW in_turn AS (ORDER BY rebuilt_at)),
held AS (
    SELECT struct_pack(event_id, user_id, amount, device_type, country, event_time, risk_score, is_high_value) AS event,
        rebuilds.*
    FROM objects JOIN rebuilds ON written_at <= rebuilt_at AND rebuilt_at < coalesce(replaced_at, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY event_id, n ORDER BY object_key) = 1),
stretches AS (SELECT *, n - row_number() OVER (PARTITION BY event ORDER BY n) AS stretch FROM held)
SELECT event.*, valid_from, valid_to FROM (
    SELECT event, min(rebuilt_at) AS valid_from, last(next_at ORDER BY n) AS valid_to
    FROM stretches GROUP BY event, stretch)"""

DEDUPLICATED_SILVER = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM silver_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at, user_id NULLS FIRST, amount NULLS FIRST, device_type NULLS FIRST, country NULLS FIRST,
        event_time NULLS FIRST, risk_score NULLS FIRST, is_high_value NULLS FIRST) = 1"""

EVENT_DATE_PARTITIONS = f"""
SELECT event_id, event_time, event_ts, strftime(event_ts, 'year=%Y/month=%m/day=%d') AS folder FROM {SILVER_WITH_EVENT_TS}"""

GATE_REPORT = """
WITH counts AS (
    SELECT count(*) AS rows_checked, count(*) FILTER (event_id IS NULL) AS "Null event_id found",
        count(*) FILTER (amount <= 0) AS "Invalid amount values",
        count(*) FILTER (country IS NULL) AS "Null country found"
    FROM silver_events)
SELECT rule_name, violations, rows_checked, violations = 0 AS rule_passed,
    sum(violations) OVER () = 0 AS gate_passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME rule_name VALUE violations)"""

QUALITY_BY_LOAD = f"""
WITH loads AS (
    SELECT loaded_at, count(*) AS row_count, count(*) FILTER (event_id IS NULL) AS null_event_ids,
        count(*) FILTER (amount <= 0) AS invalid_amounts, count(*) FILTER (country IS NULL) AS null_countries,
        count(*) FILTER ({BREAKS_QUALITY_RULE}) AS bad_rows, bad_rows = 0 AS gate_passed,
        count(*) FILTER (event_id <> '' AND first_load < loaded_at) AS reloaded_rows
    FROM (SELECT *, min(loaded_at) OVER (PARTITION BY event_id) AS first_load FROM silver_events)
    GROUP BY loaded_at)
SELECT *, (
    SELECT sum(bad_rows) / sum(row_count) FROM loads recent
    WHERE recent.loaded_at <= loads.loaded_at AND recent.loaded_at > loads.loaded_at - INTERVAL 24 HOUR
) AS bad_share_24h
FROM loads"""

MISSED_LOADS = """
SELECT lag(loaded_at) OVER (ORDER BY loaded_at) AS last_loaded_at, loaded_at AS resumed_at,
    date_diff('hour', last_loaded_at, loaded_at) - 1 AS missed_loads,
    count(*) OVER (PARTITION BY date_trunc('hour', loaded_at)) AS catch_up_rows
FROM silver_events QUALIFY missed_loads > 0"""
