"""DuckDB SQL fragments shared by the expected-result queries, written for clarity over performance."""


def strict_json(text_expr: str) -> str:
    """An expression for ``text`` as JSON, or null. DuckDB alone admits NaN, trailing commas, repeated names."""
    masked_text = rf"""regexp_replace({text_expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE
        WHEN NOT json_valid({text_expr}) OR regexp_matches({masked_text}, '(?i)nan|inf|,\s*[}}\]]') THEN NULL
        WHEN len(json_keys({text_expr})) = len(list_distinct(json_keys({text_expr}))) THEN {text_expr}::JSON END"""


def json_field_type(name_expr: str) -> str:
    """Return SQL for the JSON type of a field in ``doc``, yielding null if the field is missing."""
    return f"regexp_replace(json_type(doc, {name_expr}), 'U?BIGINT|DOUBLE', 'NUMBER')"


def json_field(name: str, json_type: str) -> str:
    """Return SQL that extracts a field from ``doc`` if it matches ``json_type`` (VARCHAR, NUMBER or BOOLEAN)."""
    sql_type = "DOUBLE" if json_type == "NUMBER" else json_type
    return f"CASE WHEN {json_field_type(repr(name))} = '{json_type}' THEN try_cast(doc ->> '{name}' AS {sql_type}) END"


def lenient_number(name: str) -> str:
    """Return SQL that parses a field holding either a JSON number or a plain decimal string."""
    text_expr = json_field(name, "VARCHAR")
    cast_expr = rf"CASE WHEN regexp_full_match({text_expr}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({text_expr} AS DOUBLE) END"
    return f"coalesce({json_field(name, 'NUMBER')}, {cast_expr})"


def velocity(time_column: str, tiebreak_column: str, window_minutes: int = 10) -> str:
    """Return a SQL window expression for per-user velocity.

    Counts the earlier rows in the window, plus rows with the same timestamp up to and including the current row.
    """
    return f"""count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us({time_column})
            RANGE BETWEEN {window_minutes * 60_000_000 - 1} PRECEDING AND 1 PRECEDING
        ) + row_number() OVER (PARTITION BY user_id, {time_column} ORDER BY {tiebreak_column})"""


IS_VALID_TRANSACTION = """coalesce(
    event_id <> '' AND user_id <> '' AND isfinite(amount) AND amount >= 0 AND event_ts IS NOT NULL
    AND device_type IN ('mobile', 'web', 'tablet') AND length(country) BETWEEN 2 AND 3, false)"""

VALID_TRANSACTIONS = f"(SELECT * FROM card_events WHERE {IS_VALID_TRANSACTION})"

FRAUD_SCORE = "CASE WHEN velocity > 5 THEN 0.9::DOUBLE ELSE least(amount * 0.001::DOUBLE, 0.5) END"

FRAUD_REASON = """CASE WHEN velocity > 5 THEN 'High velocity: ' || velocity || ' transactions in 10m'
    ELSE 'Amount-based scoring' END"""

GOLD_METRICS = """sum(amount) AS total_amount, count(event_id) AS transaction_count,
    avg(risk_score) AS avg_risk_score, count(*) FILTER (is_high_value) AS high_value_count"""

BREAKS_QUALITY_RULE = (
    "(event_id IS NULL OR coalesce(amount <= 0, false) OR country IS NULL)"
)

TRAINING_DEVICE_RISK = "(CASE device_type WHEN 'mobile' THEN 0.3 WHEN 'desktop' THEN 0.1 ELSE 0.2 END)::DOUBLE"
TRAINING_COUNTRY_RISK = "(CASE WHEN country IN ('Nigeria', 'Russia') THEN 1 ELSE 0 END)"
TRAINING_RISKS = f"{TRAINING_DEVICE_RISK} AS device_risk_score, {TRAINING_COUNTRY_RISK} AS country_risk_flag"

IS_ENRICHED_KEY = (
    "starts_with(object_key, 'bronze/enriched/') AND ends_with(object_key, '.json')"
)

VISIBLE_OBJECTS = """(
    SELECT *, count(*) OVER (PARTITION BY object_key) AS writes FROM bronze_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY written_at DESC, version_id DESC) = 1
        AND body IS NOT NULL)"""

ENRICHED_DOCUMENTS = f"(SELECT *, {strict_json('body')} AS doc FROM {VISIBLE_OBJECTS} WHERE {IS_ENRICHED_KEY})"

RECORD_RISK_SCORE = (
    f"coalesce({lenient_number('risk_score')}, {lenient_number('fraud_score')})"
)
RECORD_IS_HIGH_VALUE = f"coalesce({json_field('is_high_value', 'BOOLEAN')}, {lenient_number('amount')} >= 300, false)"

TYPED_EVENT = f"""{json_field("event_id", "VARCHAR")} AS event_id, {json_field("user_id", "VARCHAR")} AS user_id,
    {lenient_number("amount")} AS amount, {json_field("device_type", "VARCHAR")} AS device_type,
    {json_field("country", "VARCHAR")} AS country, {json_field("timestamp", "VARCHAR")} AS event_time,
    {RECORD_RISK_SCORE} AS risk_score, {RECORD_IS_HIGH_VALUE} AS is_high_value"""

SILVER_WITH_EVENT_TS = r"""(
    SELECT * EXCLUDE (part),
        try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00:00') AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(part.sign || part.h AS INT) * 60 + try_cast(part.sign || part.m AS INT), 0))
        AS event_ts
    FROM (
        SELECT *, regexp_extract(
            event_time,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'sign', 'h', 'm']) AS part
        FROM silver_events))"""
