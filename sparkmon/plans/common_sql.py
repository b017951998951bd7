"""Shared DuckDB SQL fragments used to build the jobs' reference queries."""

from __future__ import annotations

from collections.abc import Sequence

from sparkmon.income import INCOME_CONTRACT

FEATURES = ", ".join(INCOME_CONTRACT.names)
NUMERIC = [feature.name for feature in INCOME_CONTRACT.numeric]
CATEGORICAL = [feature.name for feature in INCOME_CONTRACT.categorical]

DAY = "(ts AT TIME ZONE 'UTC')::DATE"
IN_BASELINE_PERIOD = "ts < TIMESTAMPTZ '2025-03-10 00:00:00+00'"
POSITIVE = "(income IS NOT DISTINCT FROM '>50K')::INT"
DEVELOPMENT = "(SELECT * FROM respondents WHERE role = 'development')"
DAILY_TRAFFIC = f"(SELECT *, {DAY} AS day FROM predictions)"
ALLOWED = (
    "(list_contains(allowed, level) OR (allows_missing AND level = '__missing__'))"
)
ASCII_SPACE = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"
PLAIN_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
DECIMAL = PLAIN_DECIMAL + r"([eE][+-]?\d+)?"


def long_form(
    source: str, id_columns: str, features: Sequence[str] = tuple(INCOME_CONTRACT.names)
) -> str:
    """Build a subquery that unpivots ``source`` to one row per record and feature, with ``value`` or ``level``."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS feature, "
        + f"{name if name in NUMERIC else 'NULL'}::DOUBLE AS value, "
        + f"{'NULL' if name in NUMERIC else name}::TEXT AS level"
        + f" FROM {source}"
        for name in features
    )
    return "(" + " UNION ALL ".join(selects) + ")"


VALID_FEATURE_RECORD_IDS = f"""(
    SELECT record_id FROM {long_form('respondents', 'record_id')} JOIN feature_specs USING (feature)
    WHERE IF(kind = 'numeric', value BETWEEN coalesce(minimum, value) AND coalesce(maximum, value), {ALLOWED})
    GROUP BY record_id HAVING count(*) = 12)"""

VALID_RESPONDENTS = f"(SELECT * FROM respondents WHERE record_id IN {VALID_FEATURE_RECORD_IDS} AND income IN ('<=50K', '>50K'))"

LATEST_LABELS = f"""(
    SELECT prediction_id, outcome_id, observed_at, {POSITIVE} AS label FROM outcomes WHERE income IN ('<=50K', '>50K')
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY observed_at DESC, outcome_id DESC) = 1)"""

LABELLED_PREDICTIONS = (
    f"(SELECT * FROM {DAILY_TRAFFIC} JOIN {LATEST_LABELS} ON id = prediction_id)"
)


def scores(source: str, key: str) -> str:
    """Build a subquery that predicts each row's ``probability`` using its ``model_name`` and ``model_version``."""
    return f"""(
        SELECT {key}, model_name, model_version,
            1 / (1 + exp(least(700, -(max(intercept) + coalesce(sum(weight * coalesce(value, 1)), 0))))) AS probability
        FROM {long_form(source, f'{key}, model_name, model_version')} AS cell
        JOIN model_versions USING (model_name, model_version)
        LEFT JOIN (SELECT model_name AS m, model_version AS v,
            unnest(terms, recursive := true) FROM model_versions) AS term
            ON m = model_name AND v = model_version AND term.feature = cell.feature
            AND term.level IS NOT DISTINCT FROM cell.level
        GROUP BY ALL)"""


def metrics(source: str, keys: str) -> str:
    """Build a subquery for classification metrics from ``probability`` and ``label``, using rank-sum ROC AUC."""
    return f"""(
        SELECT {keys}, count(*) AS n_rows, avg(label) AS positive_rate,
            (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
            IF(min(label) < max(label), sum(label * precision_here) / sum(label), NULL) AS pr_auc,
            avg((said = label)::INT) AS accuracy,
            coalesce(sum(said * label) / nullif(sum(said), 0), 0) AS "precision",
            coalesce(sum(said * label) / nullif(sum(label), 0), 0) AS recall,
            coalesce(2 * sum(said * label) / nullif(sum(said + label), 0), 0) AS f1,
            avg((probability - label) ^ 2) AS brier,
            IF(min(label) < max(label), -avg(ln(IF(label = 1, clipped, 1 - clipped))), NULL) AS log_loss,
            sum((1 - said) * (1 - label))::BIGINT AS tn, sum(said * (1 - label))::BIGINT AS fp,
            sum((1 - said) * label)::BIGINT AS fn, sum(said * label)::BIGINT AS tp
        FROM (
            SELECT *, (probability >= 0.5)::INT AS said,
                least(greatest(probability, pow(2, -52)), 1 - pow(2, -52)) AS clipped,
                (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                avg(label) OVER (PARTITION BY {keys} ORDER BY probability DESC) AS precision_here
            FROM {source} WINDOW rising AS (PARTITION BY {keys} ORDER BY probability))
        GROUP BY {keys})"""


def buckets(edges: Sequence[float]) -> str:
    """Build SELECT expressions that explode a row into one per histogram ``bucket``, with upper bound ``le``."""
    edges_expr = f"{list(edges)}::DOUBLE[] || [NULL]"
    return f"generate_subscripts({edges_expr}, 1)::INT AS bucket, unnest({edges_expr}) AS le"


def window_start(seconds: int) -> str:
    """Build a SELECT expression for the start of the tumbling window of length ``seconds`` containing ``ts``."""
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds}) AS window_start"
