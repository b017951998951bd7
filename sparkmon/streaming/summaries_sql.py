"""DuckDB reference queries for the final state of the summary streams."""

from sparkmon.operators.histograms import SCORE_EDGES
from sparkmon.plans.common_sql import IN_BASELINE_PERIOD, buckets, window_start

STREAM_PREDICTION_SUMMARY = f"""
SELECT {window_start(3600)}, model_name, model_version, count(*) AS n_predictions,
    sum(prediction)::BIGINT AS n_positive,
    avg(probability) AS mean_probability, min(probability) AS min_probability, max(probability) AS max_probability,
    avg(latency_ms) AS mean_latency_ms
FROM predictions GROUP BY ALL"""

STREAM_EVENT_COUNTS = f"""
SELECT {window_start(300)}, kind, count(*) AS n_events,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_server_errors, max(ts) AS last_ts
FROM service_events GROUP BY ALL"""

STREAM_SCORE_HISTOGRAM = f"""
SELECT model_name, model_version, bucket, le, count(*) FILTER (le IS NULL OR probability <= le) AS cumulative_count,
    count(*) AS total_count, sum(probability) AS total_sum
FROM (SELECT model_name, model_version, probability, {buckets(SCORE_EDGES)} FROM predictions) GROUP BY ALL"""

STREAM_SCORE_SHIFT_ALERTS = f"""
SELECT model_name, window_start, n_predictions, baseline_mean, current_mean,
    abs(current_mean - baseline_mean) / nullif(baseline_mean, 0) AS mean_shift,
    CASE WHEN mean_shift < 0.1 THEN 'none' WHEN mean_shift < 0.25 THEN 'warn' ELSE 'alert' END AS severity
FROM (
    SELECT model_name, {window_start(21600)}, count(*) AS n_predictions, avg(probability) AS current_mean
    FROM predictions WHERE NOT {IN_BASELINE_PERIOD} GROUP BY ALL)
NATURAL LEFT JOIN (SELECT model_name, avg(probability) AS baseline_mean FROM predictions WHERE {IN_BASELINE_PERIOD} GROUP BY ALL)"""

STREAM_ERROR_RATE = """
SELECT to_timestamp((floor(epoch(started_at) / 60) - back) * 60) AS window_start, count(*) AS n_requests,
    count(*) FILTER (status_code BETWEEN 400 AND 599) AS n_errors, n_errors / n_requests AS error_rate,
    CASE WHEN error_rate > 0.05 THEN 'alert' WHEN error_rate > 0.01 THEN 'warn' ELSE 'none' END AS severity
FROM (SELECT DISTINCT log_id, started_at, status_code, unnest(range(5)) AS back FROM request_log) GROUP BY 1"""

STREAM_LATE_ROWS = """
SELECT model_name, count(*) AS n_rows, count(*) FILTER (lateness > 600) AS n_late, n_late / n_rows AS late_rate,
    max(lateness) AS max_lateness_seconds
FROM (
    SELECT model_name, (max(epoch_us(ts)) OVER (PARTITION BY model_name ORDER BY id) - epoch_us(ts)) / 1e6 AS lateness
    FROM predictions)
GROUP BY model_name"""
