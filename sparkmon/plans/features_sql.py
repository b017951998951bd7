"""DuckDB SQL equivalents of the feature engineering jobs."""

from sparkmon.plans.common_sql import CATEGORICAL, DEVELOPMENT, NUMERIC, long_form

ENCODE_LABELS = """
SELECT record_id, income, CASE income WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label,
    CASE WHEN income IS NULL THEN 'null_label' WHEN label IS NULL THEN 'unknown_class' END AS problem
FROM respondents"""

DERIVED_FEATURES = """
SELECT record_id, capital_gain::DOUBLE - capital_loss AS net_capital,
    coalesce(capital_gain > 0 OR capital_loss > 0, false)::INT AS has_capital_flow,
    ln(1 + CASE WHEN capital_gain < 0 THEN 0 ELSE capital_gain END) AS log_capital_gain,
    CASE WHEN hours_per_week <= 34 THEN 'part_time' WHEN hours_per_week <= 44 THEN 'full_time'
        WHEN hours_per_week > 44 THEN 'overtime' END AS hours_band
FROM respondents"""

_LEVEL_COUNTS = f"""(
    SELECT feature, level, count(*) AS n FROM {long_form(DEVELOPMENT, 'record_id', CATEGORICAL)}
    WHERE level IS NOT NULL GROUP BY ALL)"""
_CATEGORICAL_VALUES = long_form("respondents", "record_id", CATEGORICAL)
_ENCODED_COLUMNS = ", ".join(
    f"coalesce(max(code) FILTER (feature = '{name}'), -1)::INT AS {name}_code"
    for name in CATEGORICAL
)

ORDINAL_ENCODING = f"""
WITH vocabulary AS (SELECT *, rank() OVER (PARTITION BY feature ORDER BY level) - 1 AS code FROM {_LEVEL_COUNTS})
SELECT record_id, {_ENCODED_COLUMNS} FROM {_CATEGORICAL_VALUES} LEFT JOIN vocabulary USING (feature, level) GROUP BY record_id"""

ONE_HOT_ENCODING = f"""
WITH slots AS (
    SELECT feature, level, (dense_rank() OVER (ORDER BY ordinal, IF(n >= 10, level, NULL) NULLS LAST) - 1)::INT AS slot
    FROM {_LEVEL_COUNTS} JOIN feature_specs USING (feature))
SELECT record_id, (SELECT count(DISTINCT slot)::INT FROM slots) AS n_slots,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM {_CATEGORICAL_VALUES} LEFT JOIN slots USING (feature, level) GROUP BY record_id"""

_SCALED_COLUMNS = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM {DEVELOPMENT}))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM {DEVELOPMENT}) AS {name}_z"""
    for name in NUMERIC
)

STANDARD_SCALING = f"SELECT record_id, {_SCALED_COLUMNS} FROM respondents"
