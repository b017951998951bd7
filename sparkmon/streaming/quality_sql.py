"""DuckDB reference queries for the final state of the drift and accuracy streams."""

from sparkmon.plans.common_sql import DAILY_TRAFFIC, LATEST_LABELS, window_start
from sparkmon.plans.drift_sql import SEVERITY, build_comparison_ctes

_WINDOWS = f"(SELECT *, {window_start(21600)} FROM predictions)"

STREAM_DRIFT_WATCH = f"""
WITH {build_comparison_ctes(_WINDOWS, 'window_start')}
SELECT window_start, feature, current_n, n_rows - current_n AS n_null, psi, {SEVERITY} FROM stability"""

STREAM_LABEL_CONFUSION = f"""
SELECT model_name, day, count(*) AS n_predictions, count(label) AS n_labelled,
    count(*) FILTER (prediction = 0 AND label = 0) AS tn, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 1 AND label = 1) AS tp,
    avg((prediction = label)::INT) AS accuracy
FROM {DAILY_TRAFFIC} LEFT JOIN {LATEST_LABELS} ON id = prediction_id GROUP BY ALL"""
