"""DuckDB SQL equivalents of the registry jobs."""

from sparkmon.plans.common_sql import (
    ASCII_SPACE,
    DECIMAL,
    POSITIVE,
    VALID_RESPONDENTS,
    metrics,
    scores,
)

PROMOTE_AND_ROLL_BACK = """
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY started_at, action_id) AS step
    FROM registry_actions
    LEFT JOIN (SELECT model_name, list(model_version) AS versions FROM model_versions GROUP BY ALL) USING (model_name)),
journal(model_name, step, action_id, outcome, production_version, previous_version) AS (
    SELECT DISTINCT model_name, 0::BIGINT, NULL::BIGINT, NULL::TEXT, NULL::TEXT, NULL::TEXT FROM steps
    UNION ALL
    SELECT model_name, step, action_id, verdict,
        IF(verdict = 'applied', target, production_version),
        IF(verdict = 'applied', production_version, previous_version)
    FROM (
        SELECT steps.*, production_version, previous_version,
            IF(action = 'rollback', coalesce(target_version, previous_version), target_version) AS target,
            CASE WHEN list_contains(versions, target) IS NOT TRUE THEN 'refused'
                WHEN action = 'promote' THEN IF(target = production_version, 'unchanged', 'applied')
                WHEN action = 'rollback' AND target <> production_version THEN 'applied'
                ELSE 'refused' END AS verdict
        FROM journal JOIN steps ON steps.model_name = journal.model_name AND steps.step = journal.step + 1))
SELECT action_id, model_name, outcome, production_version, previous_version FROM journal WHERE step > 0"""

REGISTERED_VERSIONS = f"""
WITH final AS (
    FROM ({PROMOTE_AND_ROLL_BACK}) NATURAL JOIN registry_actions
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, action_id DESC) = 1)
SELECT model_name, model_version, created_at,
    CASE model_version WHEN production_version THEN 'production' WHEN previous_version THEN 'previous' END AS alias,
    count(id) AS n_predictions, max(ts) AS last_served
FROM model_versions LEFT JOIN final USING (model_name) LEFT JOIN predictions USING (model_name, model_version)
GROUP BY ALL"""

SERVED_VERSION_AUDIT = f"""
WITH switches AS (
    SELECT action_id, model_name AS model, production_version, ended_at AS since,
        lead(ended_at) OVER (PARTITION BY model_name ORDER BY ended_at, action_id) AS until
    FROM ({PROMOTE_AND_ROLL_BACK}) NATURAL JOIN registry_actions WHERE outcome = 'applied')
SELECT action_id, model AS model_name, production_version, since, count(id) AS n_predictions,
    count(*) FILTER (model_version <> production_version) AS n_stale,
    min(ts) FILTER (model_version = production_version) AS first_served
FROM switches LEFT JOIN predictions ON model = model_name AND ts >= since AND ts < coalesce(until, 'infinity')
GROUP BY action_id, model, production_version, since"""

PROMOTION_GATE = """
WITH cycles AS (
    SELECT *, coalesce(n_drifted > 0 OR n_schema_failures > 0 OR forced, false) AS triggered,
        candidate_auc - incumbent_auc AS delta,
        coalesce(nullif(candidate_p50_ms, 0) / nullif(incumbent_p50_ms, 0),
            nullif(candidate_p95_ms, 0) / nullif(incumbent_p95_ms, 0)) AS latency_ratio,
        CASE WHEN NOT triggered THEN [] WHEN fit_error IS NOT NULL OR candidate_auc IS NULL THEN ['retraining_failed']
        ELSE [name FOR name IN [
            IF(validation_errors > 0, 'require_clean_validation', NULL),
            IF(coalesce(train_rows, 0) < 5000, 'min_training_rows', NULL),
            IF(candidate_auc < 0.85, 'min_candidate_roc_auc', NULL),
            IF(latency_ratio > 1.5, 'max_latency_ratio', NULL),
            IF(latency_ratio IS NULL AND candidate_p95_ms > 50, 'max_p95_latency_ms', NULL),
            IF(delta < 0, 'max_allowed_degradation', NULL),
            IF(delta >= 0 AND delta < 0.002, 'min_absolute_improvement', NULL)]
                IF name IS NOT NULL] END AS failed_criteria
    FROM (SELECT run_id, train_rows, evidence.* FROM training_runs WHERE evidence IS NOT NULL))
SELECT run_id, CASE WHEN NOT triggered THEN 'not_triggered'
    WHEN len(failed_criteria) > 0 THEN 'reject' ELSE 'promote' END AS decision,
    failed_criteria, delta, latency_ratio
FROM cycles"""

BEST_RUN = """
SELECT experiment, run_id, run_name, estimator, start_time, validation_roc_auc,
    count(*) OVER (PARTITION BY experiment) AS n_eligible
FROM training_runs WHERE status = 'FINISHED' AND validation_roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY validation_roc_auc DESC, start_time DESC, run_id) = 1"""

RUN_LISTING = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS run_no,
        IF(json_valid(params), params, NULL) AS doc
    FROM training_runs)
SELECT run_id, unnest(['estimator', 'dataset_version', 'seed', 'n_train_rows']) AS param,
    unnest([estimator, dataset_version, random_state::TEXT, coalesce(train_rows, 0)::TEXT]) AS value, experiment, run_no
FROM runs
UNION ALL SELECT run_id, 'model.' || name, doc ->> name, experiment, run_no
FROM (SELECT *, unnest(json_keys(doc)) AS name FROM runs)"""

VERSION_TAG_METRICS = f"""
SELECT model_name, model_version, tag.key AS metric, trim(tag.value, {ASCII_SPACE})::DOUBLE AS value
FROM (SELECT *, unnest(tags) AS tag FROM model_versions)
WHERE regexp_matches(tag.key, '(roc_auc|pr_auc|accuracy|f1)$') AND trim(tag.value, {ASCII_SPACE}) SIMILAR TO '{DECIMAL}'
    AND isfinite(try_cast(tag.value AS DOUBLE))"""

LAST_SWITCHES = f"""(
    FROM ({PROMOTE_AND_ROLL_BACK}) NATURAL JOIN registry_actions WHERE outcome = 'applied'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY started_at DESC, action_id DESC) = 1)"""

_PROVENANCE = ", ".join(
    f"[tag.value FOR tag IN tags IF tag.key = '{key}'][1] AS {key}"
    for key in ("dataset_version", "code_version", "git_commit", "training_fingerprint")
)

PRODUCTION_PROVENANCE = f"""
WITH serving AS (
    SELECT model_name, production_version AS model_version, previous_version, ended_at AS in_production_since
    FROM {LAST_SWITCHES}),
used AS (
    SELECT model_name, model_version, list(feature ORDER BY ordinal) AS used
    FROM (SELECT DISTINCT model_name, model_version, unnest([term.feature FOR term IN terms]) AS feature
        FROM model_versions) JOIN feature_specs USING (feature)
    GROUP BY ALL),
recorded AS (
    SELECT model_name, model_version, list({{'metric': metric, 'value': value}} ORDER BY metric) AS recorded
    FROM ({VERSION_TAG_METRICS}) GROUP BY ALL),
described AS (
    SELECT serving.*, created_at, {_PROVENANCE}, coalesce(used, []) AS features, coalesce(recorded, []) AS metrics
    FROM serving NATURAL JOIN model_versions NATURAL LEFT JOIN used NATURAL LEFT JOIN recorded)
FROM (SELECT DISTINCT model_name FROM model_versions) NATURAL LEFT JOIN described"""

REVIEW_CANDIDATES = f"""
WITH models AS MATERIALIZED (
    SELECT model_name, nullif(model_version, production_version) AS candidate, production_version, previous_version
    FROM model_versions LEFT JOIN {LAST_SWITCHES} USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, model_version DESC) = 1),
rivals AS (SELECT list({{'model_name': model_name, 'model_version': model_version}}) AS rivals
    FROM model_versions JOIN models USING (model_name) WHERE model_version IN (candidate, production_version)),
offered AS (SELECT *, {POSITIVE} AS label, unnest((FROM rivals), recursive := true) FROM {VALID_RESPONDENTS} WHERE role = 'test'),
scored AS (FROM offered NATURAL JOIN {scores('offered', 'record_id')}),
quality AS MATERIALIZED {metrics('scored', 'model_name, model_version')},
reviews AS (
    SELECT models.*, own.roc_auc AS own_auc, rival.roc_auc AS rival_auc, CASE
        WHEN candidate IS NULL THEN NULL WHEN own_auc IS NULL THEN 'pending'
        WHEN own_auc < 0.85 OR own_auc - rival_auc < 0.002 THEN 'reject' ELSE 'promote' END AS verdict
    FROM models
    LEFT JOIN quality AS own ON own.model_name = models.model_name AND own.model_version = candidate
    LEFT JOIN quality AS rival ON rival.model_name = models.model_name AND rival.model_version = production_version),
judged AS (
    SELECT *, IF(model_version = candidate, verdict, NULL) AS decision,
        [{{'key': 'decision', 'value': decision}}, {{'key': 'promoted', 'value': 'false'}}]
            [:CASE decision WHEN 'promote' THEN 1 WHEN 'reject' THEN 2 ELSE 0 END] AS new_tags
    FROM model_versions JOIN reviews USING (model_name))
SELECT model_name, model_version, decision, IF(decision IS NULL, NULL, own_auc) AS candidate_auc,
    IF(decision IS NULL, NULL, rival_auc) AS incumbent_auc,
    [name FOR name IN [
        IF(decision = 'pending', 'candidate', NULL),
        IF(model_version = IF(verdict = 'promote', production_version, previous_version), 'previous', NULL),
        IF(model_version = IF(verdict = 'promote', candidate, production_version), 'production', NULL)]
            IF name IS NOT NULL] AS aliases,
    list_sort(list_concat(
        [tag FOR tag IN tags IF NOT list_contains([later.key FOR later IN new_tags], tag.key)], new_tags)) AS tags
FROM judged"""
