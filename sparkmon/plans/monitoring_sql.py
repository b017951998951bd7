"""DuckDB SQL equivalents of the exact (non-approximate) monitoring jobs."""

from sparkmon.plans.common_sql import DAILY_TRAFFIC, DAY, FEATURES, NUMERIC, long_form

_PERIODS = "unnest(['hour', 'day', 'all']) AS period"
_IN_PERIOD = """ts >= CASE period WHEN 'hour' THEN TIMESTAMPTZ '2025-03-16 23:00:00+00'
    WHEN 'day' THEN TIMESTAMPTZ '2025-03-16 00:00:00+00' ELSE ts END"""

MONITORING_SUMMARY = f"""
WITH scored AS (SELECT * FROM (SELECT *, {_PERIODS} FROM predictions) WHERE {_IN_PERIOD}),
failed AS (SELECT * FROM (SELECT *, {_PERIODS} FROM service_events) WHERE {_IN_PERIOD}),
figures AS (
    SELECT model_name, period, count(*) AS n, avg(probability) AS mean_probability, min(probability) AS min_probability,
        max(probability) AS max_probability, avg(latency_ms) AS mean_latency_ms
    FROM scored GROUP BY ALL),
versions AS (
    SELECT model_name, period, list(struct_pack(model_version, n) ORDER BY model_version) AS versions
    FROM (SELECT model_name, period, model_version, count(*) AS n FROM scored GROUP BY ALL) GROUP BY ALL),
kinds AS (
    SELECT model_name, period, list(struct_pack(kind, n) ORDER BY kind) AS kinds
    FROM (SELECT model_name, period, kind, count(*) AS n FROM failed GROUP BY ALL) GROUP BY ALL)
SELECT model_name, period, coalesce(n, 0) AS n_predictions, mean_probability, min_probability, max_probability,
    mean_latency_ms, coalesce(versions, []) AS by_model_version, coalesce(kinds, []) AS events
FROM (SELECT DISTINCT model_name, {_PERIODS} FROM model_versions)
NATURAL LEFT JOIN figures NATURAL LEFT JOIN versions NATURAL LEFT JOIN kinds"""

APPEND_MONITORING_STORE = f"""
SELECT store_table, {DAY} AS day, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
    min(id) AS min_id, max(id) AS max_id
FROM (SELECT 'predictions' AS store_table, id, ts, request_id FROM predictions
    UNION ALL SELECT 'events', id, ts, request_id FROM service_events)
GROUP BY ALL"""

RECENT_PREDICTIONS = f"""
SELECT id, model_name, model_version,
    (row_number() OVER (PARTITION BY model_name, model_version ORDER BY id))::INT AS row_no,
    ts, probability, prediction, {FEATURES}
FROM (FROM predictions QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY id DESC) <= 2000)"""

PREDICTION_COUNTERS = f"""
SELECT *, (sum(n_predictions) OVER so_far)::BIGINT AS total_predictions,
    (sum(n_positive) OVER so_far)::BIGINT AS total_positive
FROM (
    SELECT model_name, model_version, day, count(*) AS n_predictions, count(*) FILTER (prediction = 1) AS n_positive,
        count(*) FILTER (prediction = 0) AS n_negative, avg(prediction) AS positive_rate
    FROM {DAILY_TRAFFIC} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model_name, model_version ORDER BY day)"""

LEVEL_COUNTERS = f"""
SELECT model_name, feature, level, count(*) AS n, count(*)
    / sum(count(*)) OVER (PARTITION BY model_name, feature) AS share
FROM {long_form('predictions', 'model_name', ['sex', 'race', 'workclass', 'relationship'])}
WHERE level IS NOT NULL GROUP BY model_name, feature, level"""

FEATURE_HISTOGRAMS = f"""
WITH edges AS (
    SELECT feature, generate_subscripts(bucket_edges || [NULL], 1)::INT AS bucket, unnest(bucket_edges || [NULL]) AS le
    FROM feature_specs)
SELECT model_name, feature, bucket, le, count(*) FILTER (le IS NULL OR value <= le) AS cumulative_count,
    count(*) AS total_count, sum(value) AS total_sum
FROM {long_form('predictions', 'model_name', NUMERIC)} JOIN edges
    USING (feature) WHERE value IS NOT NULL GROUP BY ALL"""

RELOAD_FAILURE_ALERTS = """
SELECT id, model_name, ts,
    count(*) OVER (PARTITION BY model_name ORDER BY epoch_us(ts)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS n_recent,
    IF(n_recent >= 3, 'alert', 'warn') AS severity
FROM service_events WHERE kind = 'model_reload_failed'"""

VERSION_LATENCY_RATIO = """
WITH timings AS (
    SELECT model_name, model_version, created_at, count(latency_ms) AS n_timings,
        quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
    FROM model_versions LEFT JOIN (FROM predictions WHERE batch_size = 1)
        USING (model_name, model_version) GROUP BY ALL)
SELECT model_name, model_version, lag(model_version) OVER history AS incumbent_version, n_timings, p50_ms, p95_ms,
    coalesce(nullif(p50_ms, 0) / nullif(lag(p50_ms) OVER history, 0),
        nullif(p95_ms, 0) / nullif(lag(p95_ms) OVER history, 0)) AS latency_ratio,
    coalesce(latency_ratio > 1.5, false) AS too_slow
FROM timings WINDOW history AS (PARTITION BY model_name ORDER BY created_at, model_version)"""
