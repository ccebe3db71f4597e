"""Expected results of the training-data queries that can be checked exactly, in DuckDB SQL."""

ALL_LABELLED_EVENTS = "SELECT * FROM labelled_events"

ONE_HOT_POSITIONS = """
WITH levels AS (
    SELECT DISTINCT 0 AS column_no, 'device_type_' || device_type AS indicator FROM labelled_events
    WHERE device_type > (SELECT min(device_type) FROM labelled_events)
    UNION ALL
    SELECT DISTINCT 1, 'country_' || country FROM labelled_events
    WHERE country > (SELECT min(country) FROM labelled_events)),
numbered AS (SELECT indicator, (row_number() OVER (ORDER BY column_no, indicator) - 1)::INT AS n FROM levels)
SELECT case_id, d.indicator AS device_indicator, d.n AS device_position, c.indicator AS country_indicator,
    c.n AS country_position, (SELECT count(*) FROM levels)::INT AS indicator_count
FROM labelled_events
LEFT JOIN numbered d ON d.indicator = 'device_type_' || device_type
LEFT JOIN numbered c ON c.indicator = 'country_' || country"""
