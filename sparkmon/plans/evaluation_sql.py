"""DuckDB SQL equivalents of the exact evaluation jobs."""

from sparkmon.income import INCOME_CONTRACT
from sparkmon.plans.common_sql import (
    IN_BASELINE_PERIOD,
    DAILY_TRAFFIC,
    LABELLED_PREDICTIONS,
    LATEST_LABELS,
    POSITIVE,
    VALID_RESPONDENTS,
    long_form,
    metrics,
    scores,
)


def _build_scoring_ctes(source: str, versions_expr: str) -> str:
    return f"""
        offered AS (SELECT *, {POSITIVE} AS label, 'income-core' AS model_name,
            unnest({versions_expr}) AS model_version FROM {source}),
        scored AS (SELECT * FROM offered NATURAL JOIN {scores('offered', 'record_id')})"""


_THIRD_VERSION = "['3']"
_ALL_VERSIONS = (
    "(SELECT list(model_version) FROM model_versions WHERE model_name = 'income-core')"
)
_FEATURES_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in INCOME_CONTRACT.names
)
_HOLDOUT = f"{VALID_RESPONDENTS} WHERE role = 'test'"

EVALUATE_STORED_MODEL = f"WITH {_build_scoring_ctes(VALID_RESPONDENTS, _THIRD_VERSION)} SELECT * FROM {metrics('scored', 'role')}"

HOLDOUT_COMPARISON = f"""
WITH {_build_scoring_ctes(_HOLDOUT, _ALL_VERSIONS)}
SELECT model_version, n_rows, roc_auc, accuracy, brier,
    roc_auc - max(roc_auc) FILTER (model_version = '3') OVER () AS auc_delta,
    coalesce(roc_auc >= 0.85 AND auc_delta >= 0.002, false) AS better
FROM {metrics('scored', 'model_version')}"""

SCORE_EXTRACTS = f"""
WITH {_build_scoring_ctes('respondents', _THIRD_VERSION)},
extracts AS (SELECT extract_id, bool_and({_FEATURES_NOT_NULL}) AS scorable, avg(probability) AS mean FROM scored GROUP BY ALL)
SELECT extract_id, n_rows, scorable, IF(scorable, mean, NULL) AS mean_probability,
    IF(scorable, roc_auc, NULL) AS roc_auc, IF(scorable, accuracy, NULL) AS accuracy
FROM extracts JOIN {metrics('scored', 'extract_id')} USING (extract_id)"""

MERGE_LATE_LABELS = f"""
SELECT prediction_id, model_name, model_version, probability, label, outcome_id, observed_at
FROM predictions JOIN {LATEST_LABELS} ON id = prediction_id"""

LIVE_VERSION_METRICS = (
    f"SELECT * FROM {metrics(LABELLED_PREDICTIONS, 'model_name, model_version')}"
)

DAILY_PERFORMANCE = f"""
WITH calm AS (SELECT *, 1 AS pool FROM {LABELLED_PREDICTIONS} WHERE {IN_BASELINE_PERIOD})
SELECT day, n_predictions, coalesce(n_rows, 0) AS n_labelled, positive_rate, accuracy, roc_auc,
    roc_auc - (SELECT roc_auc FROM {metrics('calm', 'pool')}) AS auc_delta
FROM (SELECT day, count(*) AS n_predictions FROM {DAILY_TRAFFIC} GROUP BY day)
LEFT JOIN {metrics(LABELLED_PREDICTIONS, 'day')} USING (day)"""

SEGMENT_METRICS = f"""
WITH labelled AS {LABELLED_PREDICTIONS},
segments AS (
    SELECT * FROM {long_form('labelled', 'model_name, probability, label', ['sex', 'race', 'workclass'])}
    WHERE level IS NOT NULL)
SELECT model_name, feature, level, n_rows, tn, fp, fn, tp, accuracy, "precision", recall, f1, roc_auc
FROM {metrics('segments', 'model_name, feature, level')}"""

EXACT_ROC_AUC = f"""
SELECT model_name, tp + fn AS n_positive, tn + fp AS n_negative, roc_auc FROM {metrics(LABELLED_PREDICTIONS, 'model_name')}"""
