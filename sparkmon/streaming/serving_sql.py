"""DuckDB reference queries for the final state of the serving streams."""

from sparkmon.plans.common_sql import FEATURES
from sparkmon.plans.registry_sql import PROMOTE_AND_ROLL_BACK
from sparkmon.plans.serving_sql import REQUESTS

STREAM_REQUEST_QUARANTINE = f"""
WITH {REQUESTS}
SELECT call_id, status_code,
    CASE status_code WHEN 200 THEN 'accepted' WHEN 413 THEN 'payload_too_large' WHEN 422 THEN 'validation_error'
        ELSE 'model_not_loaded' END AS outcome,
    IF(status_code = 422, NULL, n_records) AS n_records
FROM statuses"""

STREAM_SCORE_AND_LOG = f"""
WITH {REQUESTS}
SELECT call_id, record_index, received_at AS ts, model_name, model_version, probability, prediction, {FEATURES}
FROM logged"""

STREAM_SCORE_BY_ALIAS = f"""
WITH switches AS (FROM ({PROMOTE_AND_ROLL_BACK}) NATURAL JOIN registry_actions WHERE outcome = 'applied'),
routed AS (
    SELECT own.* REPLACE (production_version AS model_version)
    FROM predict_calls AS own LEFT JOIN switches ON own.model_name = switches.model_name AND ended_at <= received_at
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY started_at DESC, action_id DESC) = 1),
{REQUESTS.replace("predict_calls", "routed")},
totals AS (
    SELECT call_id, count(*)::INT AS n_scored, avg(probability) AS mean_probability, sum(prediction)::INT AS n_positive
    FROM logged GROUP BY call_id)
SELECT call_id, model_name, model_version, status_code, n_scored AS n_records, mean_probability, n_positive
FROM statuses LEFT JOIN totals USING (call_id)"""
