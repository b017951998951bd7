"""Model registry and run tracking jobs: alias updates, gate decisions, best runs and recorded metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract
from sparkmon.functions import documents, text
from sparkmon.functions.sql import array, literal, struct
from sparkmon.income import HOLDOUT_FILTER, INCOME_CONTRACT
from sparkmon.operators import gate
from sparkmon.operators.evaluation import METRICS, evaluate
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.intervals import as_of
from sparkmon.operators.ordered import add_row_index
from sparkmon.operators.scoring import VERSION_KEY, evaluate_versions
from sparkmon.operators.splitting import SPLITS
from sparkmon.plans.datasets import read_valid_respondents
from sparkmon.session import materialize, materialize_with_count, resolve_output_folder
from sparkmon.sources.increments import KeyedTable
from sparkmon.sources.registry import ALIASES, ModelRegistry, load_bundle
from sparkmon.sources.sinks import write_table
from sparkmon.sources.tables import read_contract, read_table

__all__ = [
    "promote_and_roll_back",
    "registered_versions",
    "served_version_audit",
    "production_provenance",
    "review_candidates",
    "promotion_gate",
    "best_run",
    "run_listing",
    "version_tag_metrics",
]

# A tag holds a metric if its key ends with one of these suffixes.
METRIC_SUFFIXES = ("roc_auc", "pr_auc", "accuracy", "f1")

_LOSS_METRICS = ("brier", "log_loss")
_NEWEST_FIRST = ("-unix_micros(start_time)", "run_id")
_PROVENANCE_TAGS = (
    "dataset_version",
    "code_version",
    "git_commit",
    "training_fingerprint",
)
_REVIEW_SCHEMA = """model_name string, model_version string, decision string, candidate_auc double, incumbent_auc double,
    incumbent_version string, holdout_rows bigint, min_roc_auc double, min_improvement double"""


def tag_value(key: str) -> str:
    """Return a SQL expression for the value of a version's ``key`` tag, which is null if the tag is missing."""
    return f"get(filter(tags, tag -> tag.key = {literal(key)}), 0).value"


def _tag_metrics() -> str:
    """Return a SQL expression for a version's numeric metric tags, as a sorted array of ``(metric, value)`` structs."""
    is_metric = " OR ".join(
        f"endswith(tag.key, {literal(suffix)})" for suffix in METRIC_SUFFIXES
    )
    metric_struct = struct(
        {"metric": "tag.key", "value": text.as_double(text.strip("tag.value"))}
    )
    metrics = f"transform(filter(tags, tag -> {is_metric}), tag -> {metric_struct})"
    return f"sort_array(filter({metrics}, found -> found.value IS NOT NULL))"


def _sync_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ModelRegistry:
    registry = ModelRegistry(spark, f"{resolve_output_folder(spark, out_dir)}/registry")
    registry.adopt(read_table(spark, data_dir, "model_versions"))
    registry.apply(read_table(spark, data_dir, "registry_actions"))
    return registry


def promote_and_roll_back(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply promotions and rollbacks in order, updating each model's production and previous aliases.

    Upserts ``registry/aliases`` and appends to ``registry/journal``, which also records why an action
    was refused. Actions already applied by an earlier run are skipped.
    """
    journal = (
        _sync_registry(spark, data_dir, out_dir)
        .journal.read()
        .filter("action_id IS NOT NULL")
    )
    return journal.select(
        "action_id", "model_name", "outcome", "production_version", "previous_version"
    )


def registered_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every version with its current alias, prediction count and last served time."""
    registry = _sync_registry(spark, data_dir, out_dir)
    traffic_stats = summarize(
        read_table(spark, data_dir, "predictions"),
        VERSION_KEY,
        n="count(1)",
        last_served="max(ts)",
    )
    versions = registry.versions.read().join(
        registry.aliases.read().filter("alias != 'candidate'"), VERSION_KEY, "left"
    )
    return versions.join(traffic_stats, VERSION_KEY, "left").selectExpr(
        *VERSION_KEY,
        "created_at",
        "alias",
        "coalesce(n, 0) AS n_predictions",
        "last_served",
    )


def served_version_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that each applied promotion or rollback took effect in the service.

    Once a deployment completes, its version should score every record until the model's next
    deployment completes. Predictions from any other version count as stale.
    """
    applied_actions = (
        _sync_registry(spark, data_dir, out_dir)
        .journal.read()
        .filter("outcome = 'applied'")
    )
    end_times = read_table(spark, data_dir, "registry_actions").selectExpr(
        "action_id", "ended_at AS since"
    )
    deployments = applied_actions.join(end_times, "action_id")
    deployments = materialize(
        deployments.select("action_id", "model_name", "production_version", "since")
    )
    prediction_counts = summarize(
        read_table(spark, data_dir, "predictions"), [*VERSION_KEY, "ts"], n="count(1)"
    )
    matched_counts = as_of(prediction_counts, deployments, ["model_name"]).filter(
        "since IS NOT NULL"
    )
    return summarize(
        union_by_name(deployments, matched_counts),
        deployments.columns,
        n_predictions="coalesce(sum(n), 0)",
        n_stale="coalesce(sum(IF(model_version = production_version, 0, n)), 0)",
        first_served="min(IF(model_version = production_version, ts, NULL))",
    )


def production_provenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alias: str = "production",
    registry_dir: str | None = None,
) -> DataFrame:
    """Return each model's production version with its deployment time, training lineage and metrics.

    Pass a different ``alias`` to describe that version instead. Reads the registry in ``registry_dir`` if set,
    such as one written by the training jobs; otherwise builds it by replaying the logged actions.
    """
    if alias not in ALIASES:
        raise ValueError(f"the alias must be one of {ALIASES}")
    registry = (
        ModelRegistry(spark, registry_dir)
        if registry_dir
        else _sync_registry(spark, data_dir, out_dir)
    )
    aliased_versions = extend(
        registry.aliases_by_model(), model_version=f"{alias}_version"
    )
    applied_actions = extend(
        registry.journal.read().filter("outcome = 'applied'"),
        model_version="production_version",
    )
    deployment_times = summarize(
        applied_actions,
        VERSION_KEY,
        in_production_since="max(struct(started_at, action_id, ended_at)).ended_at",
    )
    versions = extend(
        registry.tagged_versions(),
        run_id=f"IF(bundle IS NULL, NULL, {tag_value('run_id')})",
    )
    runs = registry.runs.read().select("run_id", "input_columns")
    provenance = (
        aliased_versions.join(versions, VERSION_KEY)
        .join(deployment_times, VERSION_KEY, "left")
        .join(runs, "run_id", "left")
    )
    provenance = provenance.selectExpr(
        *(*VERSION_KEY, "previous_version", "in_production_since", "created_at"),
        *(f"{tag_value(key)} AS {key}" for key in _PROVENANCE_TAGS),
        f"array_intersect({literal(INCOME_CONTRACT.names)}, coalesce(input_columns, terms.feature, array())) AS features",
        f"{_tag_metrics()} AS metrics",
    )
    return (
        registry.versions.read()
        .select("model_name")
        .distinct()
        .join(provenance, "model_name", "left")
    )


def _holdout_metrics(
    versions: DataFrame, holdout: DataFrame, contract: Contract
) -> DataFrame:
    """Recompute each version's metrics on the holdout set. Linear models are evaluated together to share scans."""
    metrics = [evaluate_versions(holdout, versions.filter("bundle IS NULL"), contract)]
    for name, version, bundle in (
        versions.filter("bundle IS NOT NULL")
        .select(*VERSION_KEY, "bundle")
        .toLocalIterator()
    ):
        version_metrics = evaluate(
            load_bundle(bundle, contract.features).score(holdout),
            label=contract.target.label(),
        )
        metrics.append(
            extend(
                version_metrics,
                model_name=literal(name),
                model_version=literal(version),
            )
        )
    return union_by_name(*metrics)


def _evaluate_candidates(
    registry: ModelRegistry,
    holdout: DataFrame,
    contract: Contract,
    criteria: AcceptanceCriteria,
) -> DataFrame:
    """Return the promotion decision and supporting metrics for each version with the 'candidate' alias."""
    aliases = registry.aliases.read().filter("alias != 'previous'")
    versions_to_compare = materialize(
        aliases.join(
            aliases.filter("alias = 'candidate'").select("model_name"), "model_name"
        )
    )
    metrics = _holdout_metrics(
        registry.versions.read().join(versions_to_compare, VERSION_KEY, "left_semi"),
        holdout,
        contract,
    )
    evidence = summarize(
        versions_to_compare.join(metrics, VERSION_KEY, "left").withColumnRenamed(
            "model_version", "version"
        ),
        ["model_name"],
        model_version="max(IF(alias = 'candidate', version, NULL))",
        candidate_auc="max(IF(alias = 'candidate', roc_auc, NULL))",
        incumbent_version="max(IF(alias = 'production', version, NULL))",
        incumbent_auc="max(IF(alias = 'production', roc_auc, NULL))",
        holdout_rows="coalesce(max(n_rows), 0)",
        min_roc_auc=literal(criteria.min_candidate_roc_auc),
        min_improvement=literal(criteria.min_absolute_improvement),
    )
    meets_criteria = "candidate_auc >= min_roc_auc AND (candidate_auc - incumbent_auc < min_improvement) IS NOT TRUE"
    return extend(
        evidence,
        decision=f"IF(candidate_auc IS NULL, 'pending', IF({meets_criteria}, 'promote', 'reject'))",
    )


def review_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Stage each model's latest version as its candidate, evaluate it against production, and promote or reject it.

    A promoted or rejected version loses the alias, is tagged with its ``decision``, and is not re-evaluated.
    If the holdout set is missing a class, the candidate stays pending. Results are upserted into ``reviews``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)
    registry = (
        ModelRegistry(spark, registry_dir)
        if registry_dir
        else _sync_registry(spark, data_dir, output_folder)
    )
    reviews = KeyedTable(spark, f"{output_folder}/reviews", _REVIEW_SCHEMA, VERSION_KEY)
    latest_version_expr = "max(struct(created_at, model_version)).model_version"
    latest_versions = summarize(
        registry.versions.read(), ["model_name"], model_version=latest_version_expr
    )
    latest_versions = latest_versions.join(
        reviews.read().filter("decision != 'pending'"), VERSION_KEY, "left_anti"
    )
    is_new = "NOT (model_version <=> production_version OR model_version <=> candidate_version)"
    registry.stage(
        latest_versions.join(registry.aliases_by_model(), "model_name", "left").filter(
            is_new
        )
    )

    holdout = read_valid_respondents(spark, data_dir, contract).filter(HOLDOUT_FILTER)
    decisions, n_decisions = materialize_with_count(
        _evaluate_candidates(registry, holdout, contract, criteria)
    )
    if n_decisions:
        reviews.upsert(decisions)
        final_decisions = decisions.filter("decision != 'pending'")
        rejection_tags = extend(
            final_decisions.filter("decision = 'reject'"),
            key="'promoted'",
            value="'false'",
        )
        registry.set_tags(
            union_by_name(
                extend(final_decisions, key="'decision'", value="decision"),
                rejection_tags,
            )
        )
        registry.conclude(
            final_decisions.selectExpr(*VERSION_KEY, "decision = 'promote' AS passed")
        )

    aliases = summarize(
        registry.aliases.read(), VERSION_KEY, aliases="sort_array(collect_list(alias))"
    )
    versions = (
        registry.tagged_versions()
        .join(aliases, VERSION_KEY, "left")
        .join(reviews.read(), VERSION_KEY, "left")
    )
    review_cols = "decision", "candidate_auc", "incumbent_auc"
    return versions.selectExpr(
        *VERSION_KEY, *review_cols, "coalesce(aliases, array()) AS aliases", "tags"
    )


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Decide for every retraining cycle whether its candidate may replace the production model.

    Writes each decision to ``gate_decisions`` with its evidence, the criteria and a reason per failed criterion.
    """
    retraining_runs = read_table(spark, data_dir, "training_runs").filter(
        "evidence IS NOT NULL"
    )
    decisions = gate.apply_acceptance_criteria(
        retraining_runs.select("run_id", "train_rows", "evidence.*"), criteria
    )
    saved_decisions = write_table(
        decisions, resolve_output_folder(spark, out_dir), "gate_decisions"
    )
    return saved_decisions.select(
        "run_id", "decision", "failed_criteria", "delta", "latency_ratio"
    )


def _read_training_runs(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> DataFrame:
    """Read the runs recorded by the training jobs in ``registry_dir`` if set, otherwise the training_runs table."""
    if registry_dir:
        return ModelRegistry(spark, registry_dir).runs.read()
    return read_table(spark, data_dir, "training_runs")


def select_best_runs(runs: DataFrame, metric: str) -> DataFrame:
    """Select each experiment's best finished run by ``<split>_<metric>``: lowest for losses, highest otherwise."""
    split, _, metric_name = metric.partition("_")
    if (
        split not in SPLITS
        or metric_name not in METRICS
        or not {metric, "evaluations"} & set(runs.columns)
    ):
        raise ValueError(f"these runs have no metric {metric!r}")
    if metric not in runs.columns:
        runs = extend(runs, **{metric: f"evaluations['{split}']['{metric_name}']"})
    eligible_runs = runs.filter(f"status = 'FINISHED' AND {metric} IS NOT NULL")
    run_struct = f"struct(run_id, run_name, estimator, start_time, {metric})"
    sort_key = f"struct({metric if metric_name in _LOSS_METRICS else '-' + metric}, {', '.join(_NEWEST_FIRST)})"
    experiments = summarize(
        eligible_runs,
        ["experiment"],
        best=f"min_by({run_struct}, {sort_key})",
        n_eligible="count(1)",
    )
    return experiments.select("experiment", "best.*", "n_eligible")


def best_run(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "validation_roc_auc",
    registry_dir: str | None = None,
) -> DataFrame:
    """Return each experiment's best finished run by ``metric``, breaking ties by latest start time."""
    return select_best_runs(_read_training_runs(spark, data_dir, registry_dir), metric)


def run_listing(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """List each experiment's runs for comparison, numbered newest first, with one row per parameter."""
    runs = _read_training_runs(spark, data_dir, registry_dir)
    ranked_runs = add_row_index(runs, ["experiment"], *_NEWEST_FIRST)
    parsed_runs = documents.with_json_object(ranked_runs, "params", "members")
    parsed_runs = documents.with_json_object(
        parsed_runs, documents.quote_numbers("params"), "spelled"
    )

    def build_param_struct(param: str, value: str) -> str:
        return struct({"param": param, "value": documents.as_text(value)})

    param_exprs = {
        "estimator": "estimator",
        "dataset_version": "dataset_version",
        "seed": "random_state",
        "n_train_rows": "coalesce(train_rows, 0)",
    }
    run_params = array(
        build_param_struct(literal(param), expr) for param, expr in param_exprs.items()
    )
    raw_value = f"IF({documents.is_number('members[key]')}, spelled[key], members[key])"
    model_params = (
        "transform(map_keys(members), key -> "
        + build_param_struct("concat('model.', key)", raw_value)
        + ")"
    )
    exploded_params = f"inline(concat({run_params}, coalesce({model_params}, array())))"
    return parsed_runs.selectExpr(
        "run_id", exploded_params, "experiment", "place + 1 AS run_no"
    )


def version_tag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse offline metrics from the string tags of model versions, skipping non-numeric values."""
    return read_table(spark, data_dir, "model_versions").selectExpr(
        *VERSION_KEY, f"inline({_tag_metrics()})"
    )
