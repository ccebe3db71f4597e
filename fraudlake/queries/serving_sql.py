"""Expected results of the serving and evaluation queries, in DuckDB SQL."""

from fraudlake.queries.shared_sql import (
    TRAINING_COUNTRY_RISK,
    TRAINING_DEVICE_RISK,
    TRAINING_RISKS,
    VALID_TRANSACTIONS,
)

_WITH_FEATURES = """* REPLACE (coalesce(velocity_10min, 0) AS velocity_10min),
    (CASE device_type WHEN 'mobile' THEN 0.8 WHEN 'web' THEN 0.3 ELSE 0.5 END)::DOUBLE AS device_risk_score,
    if(country IN ('USA', 'India', 'Germany'), 0, 1) AS country_risk_flag, (amount >= 300)::INT AS is_high_value"""
_FEATURE_NAMES = "['amount', 'velocity_10min', 'device_risk_score', 'country_risk_flag', 'is_high_value']"
_FEATURE_VALUES = (
    "[amount, velocity_10min, device_risk_score, country_risk_flag, is_high_value]"
)
_MARGIN = f"""list_sum([intercept] || [
    weights[i] * {_FEATURE_VALUES}[list_position({_FEATURE_NAMES}, features[i])]
    FOR i IN range(1, len(features) + 1)])"""
_USABLE_MODELS = f"""(
    SELECT * FROM model_versions
    WHERE len(features) = len(weights) AND isfinite(intercept)
        AND len([w FOR w IN weights IF isfinite(w)]) = len(weights)
        AND len([f FOR f IN features IF f IN {_FEATURE_NAMES}]) = len(features))"""
_REQUESTS = f"""(
    SELECT DISTINCT {_WITH_FEATURES} FROM score_requests
    WHERE user_id IS NOT NULL AND device_type IS NOT NULL AND country IS NOT NULL AND isfinite(amount))"""
_LABELLED_EVENTS = f"(SELECT {_WITH_FEATURES} FROM labelled_events WHERE is_fraud IS NOT NULL AND isfinite(amount))"


def _score_with_all_models(relation: str) -> str:
    return f"(SELECT *, 1 / (1 + exp(-z)) AS p FROM (SELECT *, {_MARGIN} AS z FROM {relation}, {_USABLE_MODELS}))"


SCORED_REQUESTS = _score_with_all_models(_REQUESTS)
_SCORED_LABELLED_EVENTS = _score_with_all_models(_LABELLED_EVENTS)

RESPONSE = """round(p, 4) AS risk_score, if(p >= 0.8, 'HIGH', 'LOW') AS risk_label,
    if(p >= 0.8, 'BLOCK', 'ALLOW') AS decision"""

RESPONSES = f"SELECT request_id, user_id, {RESPONSE} FROM {SCORED_REQUESTS} WHERE model_version = 'v1'"

LINEAR_SCORES = """
SELECT DISTINCT request_id, user_id,
    if(isfinite(amount), amount, 0) / 1000 * 0.5 + coalesce(velocity_10min, 0) / 5 * 0.5 AS linear_score
FROM score_requests"""

FEATURE_TABLE = f"""
SELECT request_id, amount, velocity_10min, device_risk_score, country_risk_flag, is_high_value,
    {TRAINING_DEVICE_RISK} AS training_device_risk_score, {TRAINING_COUNTRY_RISK} AS training_country_risk_flag
FROM {_REQUESTS}"""

OBSERVED_VELOCITY = f"""
SELECT request_id, coalesce(velocity_10min, 0) AS claimed_velocity, count(ingest_id) AS observed_velocity,
    coalesce(sum(paid.amount), 0) AS observed_amount, claimed_velocity < observed_velocity AS understated
FROM (SELECT DISTINCT * FROM score_requests) asked
LEFT JOIN {VALID_TRANSACTIONS} paid ON paid.user_id = asked.user_id
    AND received_at <= requested_at AND received_at > requested_at - INTERVAL 10 MINUTE
GROUP BY request_id, velocity_10min"""

FEATURE_SKEW = f"""
SELECT s.device_type, s.country, count(*) AS requests, avg(s.p) AS avg_serving, avg(t.p) AS avg_training,
    count(*) FILTER (s.p >= 0.8 AND t.p >= 0.8) AS blocked_both,
    count(*) FILTER (s.p >= 0.8 AND t.p < 0.8) AS blocked_serving_only,
    count(*) FILTER (s.p < 0.8 AND t.p >= 0.8) AS blocked_training_only
FROM {SCORED_REQUESTS} s
JOIN {_score_with_all_models(f"(SELECT * REPLACE ({TRAINING_RISKS}) FROM {_REQUESTS})")} t
    USING (request_id, model_version)
WHERE model_version = 'v1' GROUP BY ALL"""

VERSION_COMPARISON = f"""
WITH scored AS (
    SELECT *, max(p) FILTER (model_version = 'v1') OVER (PARTITION BY request_id) AS live FROM {SCORED_REQUESTS}),
totals AS (
    SELECT model_version, count(p) AS requests, avg(p) AS avg_probability, count(*) FILTER (p >= 0.8) AS blocked,
        count(*) FILTER (p >= 0.8 AND live < 0.8) AS newly_blocked,
        count(*) FILTER (p < 0.8 AND live >= 0.8) AS newly_allowed
    FROM {_USABLE_MODELS} LEFT JOIN scored USING (model_version) GROUP BY ALL)
SELECT model_version, requests IS NOT NULL AS usable, totals.* EXCLUDE (model_version)
FROM model_versions LEFT JOIN totals USING (model_version)"""

AMOUNT_DRIFT = """
WITH baseline AS (SELECT amount FROM silver_events WHERE isfinite(amount)),
cuts AS (
    SELECT [sorted[(n * k + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT list_sort(list(amount)) AS sorted, count(*) AS n FROM baseline)),
amounts AS (
    SELECT NULL::DATE AS request_date, amount FROM baseline
    UNION ALL SELECT requested_at::DATE, amount FROM (SELECT DISTINCT * FROM score_requests) WHERE isfinite(amount)),
shares AS (
    SELECT request_date, bin, count(*) AS n, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS part
    FROM (SELECT *, len([e FOR e IN edges IF e < amount]) AS own_bin, unnest(range(10)) AS bin FROM amounts, cuts)
    GROUP BY ALL)
SELECT d.request_date, d.n AS requests,
    sum((d.part - coalesce(b.part, 0.1)) * ln(d.part / coalesce(b.part, 0.1))) AS stability_index
FROM shares d LEFT JOIN shares b ON b.bin = d.bin AND b.request_date IS NULL
WHERE d.request_date IS NOT NULL GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH cases AS (SELECT is_fraud, p >= 0.8 AS predicted FROM {_SCORED_LABELLED_EVENTS} WHERE model_version = 'v1'),
tallies AS (
    SELECT class, count(*) FILTER (is_fraud = class AND predicted = class) AS hits,
        count(*) FILTER (predicted = class) AS predictions, count(*) FILTER (is_fraud = class) AS support
    FROM (SELECT *, unnest([false, true]) AS class FROM cases) GROUP BY class HAVING predictions + support > 0),
classes AS (
    SELECT class::VARCHAR AS row_name, if(hits = 0, 0, hits / predictions) AS precision_score,
        if(hits = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score, support
    FROM tallies)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, avg((is_fraud = predicted)::INT), count(*) FROM cases HAVING count(*) > 0
UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
    FROM classes HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT FROM classes HAVING count(*) > 0"""

THRESHOLD_CURVE = f"""
SELECT DISTINCT threshold_points, count(*) FILTER (is_fraud) OVER blocked AS true_blocks,
    count(*) FILTER (NOT is_fraud) OVER blocked AS false_blocks,
    true_blocks / (true_blocks + false_blocks) AS precision_score,
    true_blocks / greatest(count(*) FILTER (is_fraud) OVER (), 1) AS recall_score,
    coalesce(sum(amount) FILTER (is_fraud AND amount > 0) OVER blocked, 0) AS fraud_amount_blocked
FROM (SELECT *, round(p * 10000)::INT AS threshold_points FROM {_SCORED_LABELLED_EVENTS} WHERE model_version = 'v1')
WINDOW blocked AS (ORDER BY threshold_points DESC)"""

# Compute ROC AUC with the rank-sum formula, assigning tied scores their mean rank.
SCORER_RANKING = f"""
WITH scores AS (
    SELECT 'velocity_rule' AS scorer, is_fraud, if(velocity_10min > 5, 0.9, least(amount * 0.001, 0.5)) AS score
        FROM {_LABELLED_EVENTS}
    UNION ALL SELECT 'linear_rule', is_fraud, amount / 1000 * 0.5 + velocity_10min / 5 * 0.5 FROM {_LABELLED_EVENTS}
    UNION ALL SELECT 'model:' || model_version, is_fraud, z FROM {_SCORED_LABELLED_EVENTS}),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank FROM scores
    WINDOW by_score AS (PARTITION BY scorer ORDER BY score)),
scorers AS (
    SELECT unnest(['velocity_rule', 'linear_rule']) AS scorer
    UNION ALL SELECT 'model:' || model_version FROM {_USABLE_MODELS})
SELECT scorer, count(*) FILTER (is_fraud) AS fraud_cases, count(*) FILTER (NOT is_fraud) AS honest_cases,
    (sum(mean_rank) FILTER (is_fraud) - fraud_cases * (fraud_cases + 1) / 2)
        / nullif(fraud_cases * honest_cases, 0) AS roc_area
FROM scorers LEFT JOIN ranked USING (scorer) GROUP BY scorer"""
