"""DuckDB SQL equivalents of the study jobs."""

from __future__ import annotations

from collections.abc import Iterable

from sparkmon.operators.claims import CLAIMS, NEGATIONS, QUALIFIERS
from sparkmon.operators.evaluation import METRICS
from sparkmon.plans.common_sql import DECIMAL
from sparkmon.plans.studies import JSON_SOURCES, LOAD_TEST_COLUMNS, TRIAL_COLUMNS

_DOCUMENTS = """(
    FROM (SELECT *, IF(json_valid(content), content, NULL) AS doc FROM result_files) WHERE json_type(doc) = 'OBJECT')"""
_INTEGER = "[+-]?[0-9]+"
_CELL_PATTERNS = {
    "string": ".+",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": DECIMAL,
    "boolean": "True|False",
}


def _json_number_expr(doc: str, path: str) -> str:
    is_number = f"json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"IF({is_number}, try_cast({doc} ->> '$.{path}' AS DOUBLE), NULL)"


def _csv_rows_query(kind: str, columns: dict[str, str]) -> str:
    cell_template = "cells[list_position(header, '{}')]"
    typed_columns = ", ".join(
        f"try_cast(IF({cell_template.format(name)} SIMILAR TO '{_CELL_PATTERNS[data_type]}', {cell_template.format(name)}, NULL) AS {data_type}) {name}"
        for name, data_type in columns.items()
    )
    return f"""(
        SELECT path, study, {typed_columns} FROM (
            SELECT *, string_split(line, ',') AS cells FROM (
                SELECT path, study, string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line
                FROM (SELECT *, string_split(content, chr(10)) AS lines FROM result_files WHERE kind = '{kind}'))
            WHERE line <> ''))"""


def _contains_any(text_expr: str, phrases: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text_expr}, $${phrase}$$)" for phrase in phrases)
        + ")"
    )


_RUNS = f"""(
    SELECT path, doc ->> '$.selected_run' AS selected_run, unnest(runs) AS run,
        (generate_subscripts(runs, 1) - 1)::INT AS run_index
    FROM (SELECT *, json_extract(doc, '$.runs[*]') AS runs FROM {_DOCUMENTS} WHERE kind = 'training'))"""

COLLECT_EVALUATION_RESULTS = f"""
SELECT path, run_index, split, run ->> 'run_name' AS run_name, run ->> 'estimator' AS estimator,
    run ->> 'dataset_version' AS dataset_version, {_json_number_expr('run', 'training_seconds')} AS training_seconds,
    {_json_number_expr('figures', 'n_rows')}::BIGINT AS n_rows,
    {', '.join(_json_number_expr('figures', name) + ' AS ' + name for name in ('positive_rate', 'threshold', *METRICS))},
    coalesce(run_name = selected_run, false) AS selected
FROM (SELECT *, run -> 'evaluations' -> split AS figures
    FROM (SELECT *, unnest(json_keys(run, '$.evaluations')) AS split FROM {_RUNS}))"""

_WIDE_METRIC_COLUMNS = ", ".join(
    f"{_json_number_expr('run', f'evaluations.{split}.{metric}')} AS {split}_{metric}"
    for split in ("train", "validation", "test")
    for metric in METRICS
)

RUN_METRICS_WIDE = f"""
SELECT path, run_index, run ->> 'run_name' AS run_name, {_WIDE_METRIC_COLUMNS},
    train_roc_auc - validation_roc_auc AS auc_gap FROM {_RUNS}"""

RETRAINING_OUTCOME_ROWS = f"""
SELECT path, case_name, (entry ->> 'triggered')::BOOLEAN AS triggered,
    {_json_number_expr('entry', 'drift.n_drifted')}::INT AS n_drifted,
    coalesce(json_array_length(entry, '$.drift.schema_failures'), 0)::INT AS n_schema_failures,
    entry ->> '$.decision.decision' AS decision,
    coalesce(array_to_string(entry ->> '$.decision.failed_criteria[*]', ';'), '') AS failed_criteria,
    entry ->> 'promoted_version' AS promoted_version,
    {_json_number_expr('entry', 'decision.candidate_holdout_metrics.roc_auc')} AS candidate_roc_auc,
    {_json_number_expr('entry', 'decision.incumbent_holdout_metrics.roc_auc')} AS incumbent_roc_auc,
    candidate_roc_auc - incumbent_roc_auc AS roc_auc_delta,
    {_json_number_expr('entry', 'decision.candidate_latency.p95_ms')} AS candidate_p95_ms, entry ->> 'error' AS error
FROM (
    SELECT *, doc -> 'details' -> case_name AS entry
    FROM (SELECT *, unnest(json_keys(doc, '$.details')) AS case_name FROM {_DOCUMENTS} WHERE kind = 'retraining'))
WHERE json_type(entry, '$.triggered') = 'BOOLEAN'"""

SERVING_BENCHMARKS = f"SELECT * FROM {_csv_rows_query('load_test', LOAD_TEST_COLUMNS)}"

COLLECT_RESULTS_SUMMARY = f"""
WITH lines AS ({SERVING_BENCHMARKS}),
sources AS (
    SELECT study, list(kind) AS kinds, max(doc ->> 'selected_run') FILTER (kind = 'training') AS selected_run,
        max({_json_number_expr('doc', 'overall_traffic.failed')}::BIGINT) FILTER (kind = 'rollback') AS probe_failed
    FROM {_DOCUMENTS} GROUP BY study),
serving AS (
    SELECT study, count(*) AS n, sum(requests_failed)::BIGINT AS total_errors,
        min(cold_start_seconds) AS cold_start_seconds, bool_or(host_busy_before_run) AS any_busy_host
    FROM lines GROUP BY study),
best AS (
    SELECT study, scenario AS best_scenario, throughput_rps AS best_rps FROM lines
    WHERE server_thread_pin = 1 AND concurrency = 1 AND batch_size = 1 AND throughput_rps IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study ORDER BY throughput_rps DESC, scenario NULLS LAST) = 1)
SELECT study, [source FOR source IN {list(JSON_SOURCES)}
    IF list_contains(kinds, source) IS NOT TRUE] AS missing_sources,
    selected_run, probe_failed, coalesce(n, 0) AS serving_rows, total_errors, cold_start_seconds, any_busy_host,
    best_scenario, best_rps
FROM (SELECT DISTINCT study FROM result_files) NATURAL LEFT JOIN sources
NATURAL LEFT JOIN serving NATURAL LEFT JOIN best"""

_TRIALS = f"(FROM {_csv_rows_query('drift_trials', TRIAL_COLUMNS)} WHERE scenario IS NOT NULL)"

TRIAL_SUMMARY = f"""
SELECT study, scenario, count(*) AS trials, count(*) FILTER (expect_drift) > 0 AS expect_drift,
    avg(input_drift_detected::INT) AS detection_rate,
    IF(count(*) FILTER (expect_drift) = 0, detection_rate, NULL) AS false_positive_rate,
    avg(prediction_drift_detected::INT) AS prediction_detection_rate, avg(n_drifted_features) AS mean_drifted_features,
    avg(max_psi) AS mean_max_psi, avg(roc_auc) FILTER (scorable) AS mean_roc_auc,
    mean_roc_auc - max(IF(scenario = 'no_drift', mean_roc_auc, NULL)) OVER (PARTITION BY study) AS auc_delta,
    count(*) FILTER (scorable) = count(*) AS all_scorable
FROM {_TRIALS} GROUP BY study, scenario"""

_DELAYS = _csv_rows_query(
    "drift_latency", {"scenario": "string", "windows_to_detection": "double"}
)

DETECTION_LATENCY_SUMMARY = f"""
SELECT * FROM (SELECT study, scenario, count(*) AS trials FROM {_TRIALS} GROUP BY ALL) NATURAL LEFT JOIN (
    SELECT study, scenario, count(*) AS latency_trials, count(*) - count(windows_to_detection) AS never_detected,
        avg(windows_to_detection) AS mean_windows, max(windows_to_detection) AS max_windows
    FROM {_DELAYS} GROUP BY ALL)"""

UNQUALIFIED_CLAIMS = rf"""
WITH lines AS (
    SELECT path, generate_subscripts(lines, 1)::INT AS line_no, lower(unnest(lines)) AS line
    FROM (SELECT path, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
        FROM result_files WHERE kind = 'notes')),
contexts AS (
    SELECT *, concat_ws(' ', lag(line) OVER text, line, lead(line) OVER text, lead(line, 2) OVER text) AS context
    FROM lines WINDOW text AS (PARTITION BY path ORDER BY line_no))
SELECT path, line_no, phrase FROM (SELECT *, unnest({list(CLAIMS)}) AS phrase FROM contexts)
WHERE contains(line, phrase) AND NOT contains(line, '?') AND NOT {_contains_any('context', NEGATIONS)}
    AND NOT (regexp_matches(line, '^\s*\|') AND contains(line, '**no**'))
    AND NOT (phrase = 'fully reproducible' AND {_contains_any('line', QUALIFIERS['fully reproducible'])})"""
