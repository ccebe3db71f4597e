"""DuckDB reference SQL for the monitoring queries."""

# One row per sample and evaluation time whose five-minute lookback window contains that sample.
_SAMPLES_BY_EVALUATION = """(
    SELECT * FROM (
        SELECT *, unnest(generate_series(
            time_bucket(INTERVAL 30 SECOND, scraped_at), scraped_at + INTERVAL 5 MINUTE, INTERVAL 30 SECOND
        )) AS evaluated_at
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading)))
    WHERE scraped_at <= evaluated_at AND scraped_at > evaluated_at - INTERVAL 5 MINUTE)"""

PARTITION_LAG = """
SELECT *, (sum(lag_messages) OVER poll)::BIGINT AS group_lag_total, max(lag_messages) OVER poll AS group_lag_max
FROM (SELECT DISTINCT consumer_group, partition_no, sampled_at, end_offset,
          end_offset - nullif(committed_offset, 0) AS lag_messages
      FROM offset_snapshots)
WINDOW poll AS (PARTITION BY consumer_group, sampled_at)"""

LAG_AGE = """
SELECT *, coalesce(epoch(sampled_at - waiting_since), 0) AS seconds
FROM (
    SELECT consumer_group, partition_no, sampled_at, end_offset - committed_offset AS lag_messages, (
        SELECT min(other.sampled_at) FROM offset_snapshots other
        WHERE other.consumer_group = poll.consumer_group AND other.partition_no = poll.partition_no
            AND other.end_offset > poll.committed_offset AND poll.end_offset > poll.committed_offset) AS waiting_since
    FROM (SELECT DISTINCT * FROM offset_snapshots WHERE committed_offset <> 0 AND end_offset IS NOT NULL) poll)"""

STALL_EPISODES = """
WITH answered AS (
    SELECT DISTINCT consumer_group, partition_no, sampled_at, coalesce(committed_offset, 0) AS stuck_offset, end_offset
    FROM offset_snapshots WHERE end_offset IS NOT NULL),
numbered AS (
    SELECT *, lead(sampled_at) OVER in_order AS next_at,
        row_number() OVER in_order
        - row_number() OVER (PARTITION BY consumer_group, partition_no, stuck_offset ORDER BY sampled_at) AS run
    FROM answered WINDOW in_order AS (PARTITION BY consumer_group, partition_no ORDER BY sampled_at))
SELECT consumer_group, partition_no, min(sampled_at) AS stalled_from, max(sampled_at) AS stalled_until,
    stuck_offset, count(*) AS polls, last(end_offset ORDER BY sampled_at) - stuck_offset AS backlog,
    last(next_at ORDER BY sampled_at) AS moved_at
FROM numbered GROUP BY consumer_group, partition_no, stuck_offset, run
HAVING stalled_until >= stalled_from + INTERVAL 5 MINUTE AND backlog > 0"""

PROCESSED_RATE = f"""
SELECT consumer_name, label_value, evaluated_at, count(*) AS samples, count(*) FILTER (reading < earlier) AS restarts,
    sum(if(reading < earlier, reading, reading - earlier))
        / ((epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 1e6) AS rate_per_second
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY consumer_name, label_value, evaluated_at ORDER BY scraped_at) AS earlier
    FROM {_SAMPLES_BY_EVALUATION} WHERE metric_name = 'events_processed_total')
GROUP BY ALL HAVING count(*) >= 2"""

HOURLY_OUTCOME_SHARES = """
WITH paired AS (
    SELECT *, lag(reading) OVER (PARTITION BY consumer_name, metric_name, label_value ORDER BY scraped_at) AS earlier
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric_name IN ('events_processed_total', 'events_failed_total') AND isfinite(reading)),
hourly AS (
    SELECT date_trunc('hour', scraped_at) AS hour_start, metric_name, label_value,
        sum(if(reading < earlier, reading, reading - earlier)) AS events, count(DISTINCT consumer_name) AS consumers
    FROM paired WHERE earlier IS NOT NULL GROUP BY ALL)
SELECT *, events / nullif(sum(events) OVER (PARTITION BY hour_start), 0) AS share_of_hour FROM hourly"""

ALERT_EPISODES = f"""
WITH breaching AS (
    SELECT consumer_name, evaluated_at, arg_max(reading, scraped_at) AS seen FROM {_SAMPLES_BY_EVALUATION}
    WHERE metric_name = 'consumer_lag' AND label_value = '' GROUP BY ALL HAVING seen > 10000),
numbered AS (
    SELECT *, epoch(evaluated_at) - 30 * row_number() OVER (PARTITION BY consumer_name ORDER BY evaluated_at) AS run
    FROM breaching)
SELECT consumer_name, min(evaluated_at) AS pending_since, min(evaluated_at) + INTERVAL 5 MINUTE AS fired_at,
    max(evaluated_at) AS last_firing_at, max(seen) AS peak_lag, 'HighConsumerLag' AS alert_name,
    'warning' AS severity, 'High consumer lag' AS summary
FROM numbered GROUP BY consumer_name, run HAVING count(*) >= 11"""

ALERT_GROUPS = f"""
WITH episodes AS ({ALERT_EPISODES}),
states AS (
    SELECT alert_name, unnest(generate_series(fired_at, last_firing_at, INTERVAL 30 SECOND)) AS evaluated_at, fired_at
    FROM episodes
    UNION ALL SELECT alert_name, last_firing_at + INTERVAL 30 SECOND, NULL FROM episodes)
SELECT alert_name, evaluated_at, count(fired_at) AS firing, count(*) FILTER (fired_at = evaluated_at) AS newly_firing,
    count(*) - count(fired_at) AS resolved, min(fired_at) AS oldest_fired_at
FROM states GROUP BY ALL"""

GAUGES_AND_ALERTS = f"""
WITH metric_samples AS (
    SELECT DISTINCT consumer_group AS consumer_name, 'consumer_offset' AS metric_name,
        partition_no::VARCHAR AS label_value, sampled_at AS scraped_at, end_offset::DOUBLE AS reading
    FROM offset_snapshots WHERE end_offset IS NOT NULL
    UNION ALL
    SELECT consumer_group, 'consumer_lag', '', sampled_at, max(end_offset - committed_offset)
    FROM offset_snapshots WHERE end_offset IS NOT NULL AND committed_offset <> 0 GROUP BY ALL)
SELECT * FROM metric_samples
UNION ALL
SELECT consumer_name, 'ALERTS', alert_name, unnest(generate_series(fired_at, last_firing_at, INTERVAL 30 SECOND)), 1
FROM ({ALERT_EPISODES})"""

FAILED_LANE_WRITES = """
WITH attempts AS (
    SELECT trace_id, received_at, outcome, unnest(uploads) AS attempt, generate_subscripts(uploads, 1) AS place
    FROM (SELECT DISTINCT * FROM ingest_traces)),
writes AS (
    SELECT trace_id, received_at, outcome, attempt.lane AS lane, count(*) AS attempts,
        last(attempt.error_type ORDER BY place) FILTER (attempt.error_type IS NOT NULL) AS error_type,
        last(attempt.error_type ORDER BY place) IS NOT NULL AS lost
    FROM attempts WHERE attempt.lane IS NOT NULL GROUP BY ALL)
SELECT date_trunc('hour', received_at) AS hour_start, lane, error_type, sum(attempts)::BIGINT AS attempts,
    count(*) FILTER (NOT lost) AS stored_writes, count(*) FILTER (lost) AS lost_writes,
    count(*) FILTER (lost AND outcome = 'success') AS lost_as_success
FROM writes GROUP BY ALL"""
