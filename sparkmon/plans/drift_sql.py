"""DuckDB reference queries for the drift statistics. For simplicity, the baseline is replicated per window."""

from __future__ import annotations

from sparkmon.income import INCOME_CONTRACT
from sparkmon.plans.common_sql import DAILY_TRAFFIC, DEVELOPMENT, long_form

SEVERITY = "CASE WHEN psi IS NULL OR psi >= 0.25 THEN 'alert' WHEN psi >= 0.1 THEN 'warn' ELSE 'none' END AS severity"

_BASELINE = f"""
reference AS (SELECT * FROM {long_form(DEVELOPMENT, 'record_id')} WHERE value IS NOT NULL OR level IS NOT NULL),
sorted AS (
    SELECT feature, value, lead(value, 1, value) OVER rising AS next, row_number() OVER rising - 1 AS place,
        count(*) OVER (PARTITION BY feature) AS m, count(*) OVER (PARTITION BY feature, value) AS equal
    FROM reference WHERE value IS NOT NULL WINDOW rising AS (PARTITION BY feature ORDER BY value, record_id)),
deciles AS (
    SELECT feature, list(value + (next - value) * ((m - 1) * k % 10) / 10 ORDER BY k) AS cuts
    FROM (SELECT *, unnest(range(11)) AS k FROM sorted) WHERE place = (m - 1) * k // 10 GROUP BY feature),
rules AS (
    SELECT feature, IF(list_unique(cuts) = 11, 'quantile', 'value') AS binning,
        IF(binning = 'quantile', cuts[2:10], frequent) AS edges
    FROM deciles LEFT JOIN (
        SELECT feature, list_sort(list(DISTINCT value)) AS frequent FROM sorted WHERE equal / m >= 0.005 GROUP BY ALL)
    USING (feature))"""

_BIN = """IF(binning = 'quantile', len([edge FOR edge IN edges IF edge <= value]),
    coalesce(list_position(edges, value) - 1, len(edges)))"""


def build_comparison_ctes(current_source: str, keys: str) -> str:
    """Build the comparison CTEs: ``sizes`` (row counts), ``aligned`` (value counts) and ``stability`` (PSI)."""
    return f"""{_BASELINE},
    windows AS (SELECT * FROM {current_source}),
    cells AS (SELECT * FROM {long_form('windows', keys)}),
    sizes AS (SELECT {keys}, feature, count(*) AS n_rows,
        count(value) + count(level) AS current_n FROM cells GROUP BY ALL),
    aligned AS (
        SELECT *, sum(r) OVER own AS m, sum(c) OVER own AS n FROM (
            SELECT {keys}, feature, value, level, sum(r) AS r, sum(c) AS c FROM (
                SELECT {keys}, feature, value, level, 0 AS r, 1 AS c FROM cells
                WHERE value IS NOT NULL OR level IS NOT NULL
                UNION ALL SELECT {keys}, feature, value, level, r, 0
                FROM sizes JOIN (SELECT feature, value, level, count(*) AS r FROM reference GROUP BY ALL)
                    USING (feature))
            GROUP BY ALL)
        WINDOW own AS (PARTITION BY {keys}, feature) QUALIFY m > 0 AND n > 0),
    shares AS (
        SELECT {keys}, feature, binning, {_BIN} AS bin, level,
            greatest(sum(r) / max(m), 1e-6) AS p, greatest(sum(c) / max(n), 1e-6) AS q
        FROM aligned LEFT JOIN rules USING (feature) GROUP BY ALL),
    stability AS (
        SELECT * FROM sizes NATURAL LEFT JOIN (
            SELECT {keys}, feature, binning, count(*) AS n_levels,
                sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY ALL))"""


_DAILY_COMPARISON = build_comparison_ctes(DAILY_TRAFFIC, "day")

DRIFT_BASELINE_BINS = f"""
WITH {_BASELINE},
filled AS (SELECT feature, {_BIN} AS bin, count(*) AS found FROM reference JOIN rules USING (feature) GROUP BY ALL)
SELECT feature, bin::INT AS bin, binning, IF(binning = 'quantile', edges[bin], edges[bin + 1]) AS low,
    edges[bin + 1] AS high, coalesce(found, 0) AS n, coalesce(found, 0)
        / sum(found) OVER (PARTITION BY feature) AS share
FROM (SELECT *, unnest(range(len(edges) + 1)) AS bin FROM rules) LEFT JOIN filled USING (feature, bin)"""

NUMERIC_PSI = f"WITH {_DAILY_COMPARISON} SELECT day, feature, binning, psi, {SEVERITY} FROM stability WHERE binning IS NOT NULL"

CATEGORICAL_PSI = f"""
WITH {_DAILY_COMPARISON} SELECT day, feature, n_levels, psi, {SEVERITY} FROM stability WHERE binning IS NULL AND psi IS NOT NULL"""

KS_WASSERSTEIN = f"""
WITH {_DAILY_COMPARISON},
gaps AS (
    SELECT *, abs(sum(r) OVER rising / m - sum(c) OVER rising / n) AS gap,
        lead(value, 1, value) OVER rising - value AS width
    FROM aligned WHERE value IS NOT NULL WINDOW rising AS (PARTITION BY day, feature ORDER BY value))
SELECT day, feature, m::BIGINT AS reference_n, n::BIGINT AS current_n, max(gap) AS ks_statistic,
    sum(gap * width) AS wasserstein, sum(value * r / m) AS reference_mean, sum(value * c / n) AS current_mean
FROM gaps GROUP BY ALL"""

# Compute the p-value by integrating the density's upper tail with Simpson's rule, on the sqrt(statistic) scale.
CHI_SQUARE_TEST = f"""
WITH {_DAILY_COMPARISON},
pooled AS (
    SELECT day, feature, m, n, IF((r + c) * least(m, n) < 5 * (m + n), NULL, level) AS cell,
        count(*) AS levels, sum(r) AS a, sum(c) AS b
    FROM aligned WHERE level IS NOT NULL GROUP BY ALL),
tests AS (
    SELECT day, feature, count(*) AS n_cells, coalesce(max(levels) FILTER (cell IS NULL), 0) AS n_pooled,
        sum((a - expected_a) ^ 2 / expected_a + (b - expected_b) ^ 2 / expected_b) AS statistic
    FROM (SELECT *, (a + b) * m / (m + n) AS expected_a, (a + b) * n / (m + n) AS expected_b FROM pooled) GROUP BY ALL),
grid AS (
    SELECT *, sqrt(statistic) + step / 1000 + 1e-300 AS x, greatest(n_cells - 1, 1) AS k
    FROM (SELECT *, unnest(range(60001)) AS step FROM tests)),
tails AS (
    SELECT day, feature, n_cells, n_pooled, statistic, sum(IF(step = 0, 1, 2 + 2 * (step % 2))
        * exp((k - 1) * ln(x) - x * x / 2 - (k / 2 - 1) * ln(2) - lgamma(k / 2))) / 3000 AS tail
    FROM grid GROUP BY ALL)
SELECT * EXCLUDE (tail), CASE WHEN n_cells < 2 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value FROM tails"""

SCHEMA_FAILURES = f"""
SELECT day, feature, 'null_values' AS failure, count(*) AS n_rows, n_rows - count(value) - count(level) AS n_null,
    n_null / n_rows AS null_rate, n_null < n_rows AS testable
FROM {long_form(DAILY_TRAFFIC, 'day')} GROUP BY day, feature HAVING n_null > 0"""

_RECENT_PREDICTIONS = "predictions QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY id DESC) <= 2000"

RECENT_WINDOW_DRIFT = f"""
WITH {build_comparison_ctes(_RECENT_PREDICTIONS, 'model_name')}
SELECT model_name, feature, n_rows AS window_rows, (n_rows - current_n) / n_rows AS null_rate, psi, {SEVERITY}
FROM stability"""

_PSI_COLUMNS = ", ".join(
    f"max(psi) FILTER (feature = '{name}') AS {name}" for name in INCOME_CONTRACT.names
)

PSI_MATRIX = f"""
WITH {build_comparison_ctes('predictions', 'model_name, model_version')}
SELECT model_name, model_version, n_rows, {_PSI_COLUMNS} FROM stability GROUP BY ALL"""
