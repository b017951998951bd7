"""DuckDB SQL equivalents of the traffic jobs that produce exact results."""

from sparkmon.operators.histograms import LATENCY_EDGES
from sparkmon.plans.common_sql import buckets

CALLS = "(SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros, micros / 1000 AS ms FROM request_log)"

_LATENCY_METRICS = """quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.9) AS p90_ms,
    quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms, avg(ms) AS mean_ms"""

REQUEST_COUNTERS = f"""
SELECT *, n_requests / sum(n_requests) OVER (PARTITION BY model_name, endpoint) AS share,
    status_code BETWEEN 400 AND 599 AS is_error
FROM (
    SELECT model_name, endpoint, method, status_code, coalesce(error_type, '') AS error_type, count(*) AS n_requests
    FROM {CALLS} GROUP BY ALL)"""

LATENCY_HISTOGRAM = f"""
SELECT model_name, endpoint, bucket, le, count(*) FILTER (le IS NULL OR micros <= round(le * 1e6)) AS cumulative_count,
    count(*) AS total_count, sum(micros) / 1e6 AS total_seconds
FROM (SELECT model_name, endpoint, micros, {buckets(LATENCY_EDGES)} FROM {CALLS}) GROUP BY ALL"""

LATENCY_PERCENTILES = f"""
SELECT model_name, coalesce(batch_size, 0) AS batch_size, count(*) AS n_calls, {_LATENCY_METRICS}
FROM {CALLS} WHERE endpoint = '/predict' AND status_code = 200 GROUP BY ALL"""

LATENCY_ALERTS = f"""
SELECT *, CASE WHEN p95_ms > 50 OR p99_ms > 100 THEN 'alert'
    WHEN p95_ms > 15 OR p99_ms > 30 THEN 'warn' ELSE 'none' END AS severity
FROM (
    SELECT model_name, to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
        quantile_cont(micros, 0.95) / 1000 AS p95_ms, quantile_cont(micros, 0.99) / 1000 AS p99_ms
    FROM {CALLS} WHERE endpoint = '/predict' AND batch_size = 1 GROUP BY ALL)"""

LOAD_TEST_REPORT = f"""
SELECT load_run, load_scenario, count(*) AS requests_total, count(*) FILTER (status_code = 200) AS requests_ok,
    requests_total - requests_ok AS requests_failed,
    coalesce(sum(batch_size) FILTER (status_code = 200), 0)::BIGINT AS records_scored,
    requests_failed / requests_total AS error_rate,
    (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS duration_seconds,
    IF(duration_seconds > 0, requests_total / duration_seconds, NULL) AS throughput_rps,
    IF(duration_seconds > 0, records_scored / duration_seconds, NULL) AS records_per_second, {_LATENCY_METRICS}
FROM {CALLS} WHERE load_run IS NOT NULL AND load_scenario IS NOT NULL AND warmup IS NOT TRUE
GROUP BY load_run, load_scenario"""

_CALL_JOIN_CONDITION = "request_id = slow.request_id AND model_name = slow.model_name AND ts BETWEEN started_at AND ended_at"

SLOW_REQUEST_TRACE = f"""
SELECT log_id, request_id, model_name, status_code, ms AS latency_ms,
    (SELECT count(*) FROM predictions WHERE {_CALL_JOIN_CONDITION}) AS n_predictions,
    (SELECT count(*) FROM service_events WHERE {_CALL_JOIN_CONDITION}) AS n_events,
    (SELECT avg(probability) FROM predictions WHERE {_CALL_JOIN_CONDITION}) AS mean_probability
FROM {CALLS} AS slow WHERE endpoint = '/predict' AND ms > 50"""

TRAFFIC_GAPS = """
SELECT model_name, lag(started_at) OVER (PARTITION BY model_name ORDER BY started_at) AS gap_start,
    started_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM request_log WHERE endpoint = '/predict' QUALIFY gap_seconds >= 300"""

SWITCH_CONTINUITY_REPORT = f"""
SELECT action_id, switch.model_name, count(log_id) AS requests, count(*) FILTER (status_code = 200) AS succeeded,
    requests - succeeded AS failed, failed / nullif(requests, 0) AS failure_rate,
    coalesce([struct_pack(status_code := e.key, n := e.value::BIGINT) FOR e IN map_entries(histogram(status_code))], [])
        AS status_counts,
    coalesce(list_sort(list(DISTINCT model_version) FILTER (status_code = 200 AND model_version <> '')),
        []) AS versions_observed
FROM registry_actions AS switch LEFT JOIN (FROM {CALLS} WHERE endpoint = '/predict') AS scoring
    ON scoring.model_name = switch.model_name AND scoring.ended_at >= switch.started_at
        AND scoring.started_at <= switch.ended_at
GROUP BY action_id, switch.model_name"""

SILENT_MODELS = """
SELECT model_name, max(started_at) AS last_call_at,
    (epoch_us(TIMESTAMPTZ '2025-03-17 00:00:00+00') - epoch_us(last_call_at)) / 1e6 AS silent_seconds,
    coalesce(silent_seconds >= 300, true) AS silent
FROM (
    SELECT model_name, started_at FROM request_log
    WHERE endpoint = '/predict' AND started_at <= TIMESTAMPTZ '2025-03-17 00:00:00+00'
    UNION ALL SELECT model_name, NULL FROM model_versions)
GROUP BY model_name"""
