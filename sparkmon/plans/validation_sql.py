"""DuckDB SQL equivalents of the validation jobs."""

from sparkmon.plans.common_sql import (
    ALLOWED,
    DAILY_TRAFFIC,
    FEATURES,
    POSITIVE,
    long_form,
    metrics,
)

_FEATURE_VALUES = long_form("respondents", f"extract_id, {POSITIVE} AS label")


def _profile_query(feature_values: str, group_key: str) -> str:
    return f"""
        SELECT {group_key}, feature, count(*) AS n_rows, count(*) - count(value) - count(level) AS n_null,
            count(*) FILTER (value < minimum) AS n_below, count(*) FILTER (value > maximum) AS n_above,
            count(DISTINCT level) FILTER (NOT {ALLOWED}) AS n_unknown_levels,
            min(value) AS observed_min, max(value) AS observed_max
        FROM {feature_values} JOIN feature_specs USING (feature) GROUP BY ALL"""


VALIDATE_SERVING_DAYS = f"""
SELECT *, n_null + n_below + n_above + n_unknown_levels = 0 AS ok
FROM ({_profile_query(long_form(DAILY_TRAFFIC, 'day'), 'day')})"""

CONTRACT_BREAKING_ROWS = f"""
SELECT record_id, extract_id, list(feature ORDER BY ordinal) AS broken_features
FROM {long_form('respondents', 'record_id, extract_id')} JOIN feature_specs USING (feature)
WHERE (value IS NULL AND level IS NULL) OR value < minimum OR value > maximum OR NOT {ALLOWED} GROUP BY ALL"""

UNKNOWN_LEVELS = f"""
SELECT extract_id, feature, count(DISTINCT level) AS n_unknown, count(*) AS n_rows,
    list_sort(list(DISTINCT level))[:20] AS first_levels
FROM {_FEATURE_VALUES} JOIN feature_specs USING (feature) WHERE level IS NOT NULL AND NOT {ALLOWED} GROUP BY ALL"""

DUPLICATE_RATES = f"""
SELECT extract_id, count(*) AS n_rows, n_rows - count(DISTINCT ({FEATURES}, income)) AS duplicate_rows,
    duplicate_rows / n_rows AS duplicate_rate, duplicate_rate > 0.25 AS warn
FROM respondents GROUP BY extract_id"""

LEVEL_POSITIVE_RATES = f"""
SELECT extract_id, feature, level, count(*) AS n_rows, sum(label)::BIGINT AS n_positive, avg(label) AS positive_rate
FROM {_FEATURE_VALUES} WHERE level IS NOT NULL GROUP BY ALL"""

_RANKABLE = f"""(
    SELECT * FROM (
        SELECT *, IF(level IS NULL, value, sum(label) OVER own / count(*) OVER own) AS probability
        FROM {_FEATURE_VALUES} WINDOW own AS (PARTITION BY extract_id, feature, level))
    WINDOW whole AS (PARTITION BY extract_id, feature)
    QUALIFY count(probability) OVER whole = count(*) OVER whole
        AND min(probability) OVER whole < max(probability) OVER whole)"""

LEAKAGE_AUC = f"""
SELECT extract_id, feature, greatest(roc_auc, 1 - roc_auc) AS auc, round(auc, 6) >= 0.99 AS leaks
FROM {metrics(_RANKABLE, 'extract_id, feature')} WHERE roc_auc IS NOT NULL"""

_TARGETS = f"""
    SELECT extract_id, count(*) AS n_rows, count(*) - count(income) AS n_null, sum({POSITIVE})::BIGINT AS n_positive,
        count(DISTINCT income) FILTER (income IN ('<=50K', '>50K')) AS n_classes,
        count(DISTINCT income) - n_classes AS n_unknown, IF(n_classes = 2, n_positive / n_rows, NULL) AS positive_rate
    FROM respondents GROUP BY extract_id"""

VALIDATE_EXTRACTS = f"""
WITH features AS ({_profile_query(_FEATURE_VALUES, 'extract_id')}), targets AS ({_TARGETS}),
errors(extract_id, check_name, column_name, n_found, observed) AS (
    SELECT extract_id, 'missing.nulls', feature, n_null, NULL::DOUBLE FROM features WHERE n_null > 0
    UNION ALL SELECT extract_id, 'range.below_minimum', feature, n_below, observed_min FROM features WHERE n_below > 0
    UNION ALL SELECT extract_id, 'range.above_maximum', feature, n_above, observed_max FROM features WHERE n_above > 0
    UNION ALL SELECT extract_id, 'categories.unknown_level', feature, n_unknown_levels, NULL
        FROM features WHERE n_unknown_levels > 0
    UNION ALL SELECT extract_id, 'target.nulls', 'income', n_null, NULL FROM targets WHERE n_null > 0
    UNION ALL SELECT extract_id, 'target.unknown_class', 'income', n_unknown, NULL FROM targets WHERE n_unknown > 0
    UNION ALL SELECT extract_id, 'target.single_class', 'income', n_classes, NULL FROM targets WHERE n_classes < 2)
SELECT extract_id, check_name, column_name, 'error' AS severity, n_found, observed FROM errors
UNION ALL SELECT extract_id, 'target.prevalence', 'income', 'warning', n_positive, positive_rate
    FROM targets WHERE positive_rate < 0.05 OR positive_rate > 0.6
UNION ALL SELECT extract_id, 'duplicates.rate', '*', 'warning', duplicate_rows, duplicate_rate
    FROM ({DUPLICATE_RATES}) WHERE warn
UNION ALL SELECT extract_id, 'leakage.univariate_auc', feature, 'error', 1, auc
    FROM ({LEAKAGE_AUC}) WHERE leaks AND extract_id NOT IN (SELECT extract_id FROM errors)"""

VALIDATION_VERDICTS = f"""
SELECT extract_id, n_rows, positive_rate, count(*) FILTER (severity = 'error') = 0 AS ok,
    count(*) FILTER (severity = 'error') AS n_errors, count(*) FILTER (severity = 'warning') AS n_warnings,
    coalesce(list_sort(list(DISTINCT check_name) FILTER (severity = 'error')), []) AS failed_checks
FROM ({_TARGETS}) LEFT JOIN ({VALIDATE_EXTRACTS}) USING (extract_id) GROUP BY ALL"""
