"""Retraining job: check for drift, train a candidate, compare it with the incumbent, and promote or reject it."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract
from sparkmon.functions.sql import literal
from sparkmon.income import MODEL_NAME, SEED, WINDOW_ROWS
from sparkmon.operators import drift, gate
from sparkmon.operators.baseline import Baseline
from sparkmon.operators.cells import absent
from sparkmon.operators.drift import DriftThresholds
from sparkmon.operators.estimators import BoostedTrees
from sparkmon.operators.evaluation import evaluate
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.operators.grouping import extend
from sparkmon.operators.splitting import TEST, TRAIN
from sparkmon.plans.drift import read_raw_predictions, load_reference
from sparkmon.plans.training import Run, TrainingData
from sparkmon.session import resolve_output_folder
from sparkmon.sources.registry import ModelRegistry, save_bundle
from sparkmon.sources.sinks import records, write_json
from sparkmon.sources.tables import read_contract, read_table

__all__ = ["retrain_on_drift"]

_LOG = logging.getLogger(__name__)

_CYCLE_SCHEMA = f"model_name string, incumbent_version string, drift_report string, holdout_rows bigint, {gate.EVIDENCE_SCHEMA}"


def _check_recent_drift(
    predictions: DataFrame,
    reference: DataFrame | Baseline,
    contract: Contract,
    thresholds: DriftThresholds,
) -> dict:
    """Return drift and schema failure counts for the latest prediction window, with the full report as JSON.

    An empty window is treated as no drift and has no report.
    """
    window = predictions.orderBy(predictions.id.desc()).limit(WINDOW_ROWS)
    comparison = drift.compare(
        reference, window, contract.features, n_bins=thresholds.n_bins
    )
    report_json_expr = drift.report_json(
        contract.features, absent(predictions, contract.features)
    )
    report = drift.feature_report(comparison, thresholds)
    drift_summary = drift.window_verdicts(
        report, comparison, thresholds, drift_report=report_json_expr
    ).first()
    if not drift_summary.current_rows:
        return {"n_drifted": 0, "n_schema_failures": 0}
    return {
        name: drift_summary[name]
        for name in ("n_drifted", "n_schema_failures", "drift_report")
    }


def _train_and_evaluate_candidate(
    data: TrainingData,
    registry: ModelRegistry,
    model_name: str,
    incumbent_version: str | None,
    trees: BoostedTrees,
    seed: int,
) -> tuple[Run | None, dict]:
    """Validate the training data, fit a candidate, and evaluate it and the incumbent on the same holdout set."""
    evidence = {
        "train_rows": data.size(TRAIN),
        "holdout_rows": data.size(TEST),
        "validation_errors": data.validation.errors().count(),
    }
    if incumbent_version is not None:
        scored_holdout = registry.load(
            model_name, incumbent_version, data.contract.features
        ).score(data.rows(TEST))
        evidence["incumbent_auc"] = (
            evaluate(scored_holdout, label=data.contract.target.label()).first().roc_auc
        )
    try:
        (candidate,) = data.train_all([trees], seed, model_name, "retraining")
    except (ValueError, PySparkException, Py4JJavaError) as error:
        _LOG.exception("the candidate for %s could not be fitted", model_name)
        return None, evidence | {"fit_error": f"{type(error).__name__}: {error}"}
    return candidate, evidence | {"candidate_auc": candidate.metric(TEST, "roc_auc")}


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MODEL_NAME,
    first_incumbent: str = "1",
    force: bool = False,
    register: bool = True,
    seed: int = SEED,
    trees: BoostedTrees = BoostedTrees(),
    thresholds: DriftThresholds = DriftThresholds(),
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Retrain a model if its recent traffic has drifted, and promote the candidate if it passes the promotion gate.

    The incumbent is the registry's production version, falling back to ``first_incumbent`` if there is none.
    Rejected candidates are also registered, tagged with the decision; a failed fit counts as a rejection. Writes
    the drift report, evidence and reasons to ``retraining_outcome``. Set ``baseline_dir`` and ``store_dir`` to
    check for drift using a saved baseline and a monitoring store instead of the input tables.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)
    predictions = read_raw_predictions(spark, data_dir, store_dir).filter(
        f"model_name = {literal(model_name)}"
    )
    reference = load_reference(spark, data_dir, contract.features, baseline_dir)
    cycle_record = {"model_name": model_name, "forced": force} | _check_recent_drift(
        predictions, reference, contract, thresholds
    )
    should_retrain = (
        force or cycle_record["n_drifted"] > 0 or cycle_record["n_schema_failures"] > 0
    )

    registry = ModelRegistry(spark, f"{output_folder}/registry")
    candidate = candidate_version = production_version = None
    if should_retrain:
        registry.adopt(
            read_table(spark, data_dir, "model_versions").filter(
                f"model_name = {literal(model_name)}"
            )
        )
        production_version = registry.resolve(model_name)
        if production_version is None and first_incumbent:
            production_version = (
                registry.promote(model_name, first_incumbent)
                if register
                else first_incumbent
            )
        data = TrainingData.of_respondents(spark, data_dir, contract, seed)
        candidate, evidence = _train_and_evaluate_candidate(
            data, registry, model_name, production_version, trees, seed
        )
        cycle_record |= evidence | {"incumbent_version": production_version}

    outcome = gate.apply_acceptance_criteria(
        records(spark, [cycle_record], _CYCLE_SCHEMA), criteria
    )
    if candidate and register:
        decision = outcome.first().decision
        registry.record_runs([candidate.record])
        bundle = save_bundle(spark, output_folder, candidate.model, candidate.record)
        candidate_version = registry.register(
            model_name, bundle, candidate.tags() | {"decision": decision}
        )
        if decision == "promote":
            production_version = registry.promote(model_name, candidate_version)

    outcome = extend(
        outcome,
        triggered=literal(should_retrain),
        decision="IF(trigger IS NULL, NULL, decision)",
        failed_criteria="IF(trigger IS NULL, NULL, failed_criteria)",
        candidate_version=f"string({literal(candidate_version)})",
        production_version=f"string({literal(production_version)})",
    )
    write_json(outcome, output_folder, "retraining_outcome")
    return outcome.select(
        *(
            "model_name",
            "n_drifted",
            "n_schema_failures",
            "triggered",
            "train_rows",
            "holdout_rows",
        ),
        *(
            "validation_errors",
            "incumbent_auc",
            "candidate_auc",
            "decision",
            "failed_criteria",
            "production_version",
        ),
    )
