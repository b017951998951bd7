"""End-to-end model lifecycle jobs. Each stage reads only the persisted output of the previous stage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import literal
from sparkmon.income import INCOME_CONTRACT, MODEL_NAME, SEED
from sparkmon.operators import drift
from sparkmon.operators.drift import DriftThresholds
from sparkmon.operators.estimators import BoostedTrees
from sparkmon.operators.grouping import join_lookup, extend, full_outer_join, summarize
from sparkmon.plans.drift import build_drift_records, load_reference
from sparkmon.plans.registry import select_best_runs, tag_value
from sparkmon.plans.serving import build_request_handler
from sparkmon.plans.studies import evaluation_results, study_summaries
from sparkmon.plans.training import train_on_census
from sparkmon.session import resolve_output_folder
from sparkmon.sources import results
from sparkmon.sources.registry import ModelRegistry
from sparkmon.sources.stores import MonitoredServingLog, ServingLog
from sparkmon.sources.tables import read_table, repartition_small_scan

__all__ = ["score_and_monitor", "train_and_serve", "train_and_report"]


def monitor_deliveries(
    spark: SparkSession,
    request_batches: Iterable[DataFrame],
    data_dir: str,
    folder: str,
    registry_dir: str | None = None,
    baseline_dir: str | None = None,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Score request batches, log them in ``folder`` and report drift per model as in :func:`score_and_monitor`."""
    serving_log = MonitoredServingLog(
        spark, folder, build_request_handler(spark, data_dir, registry_dir)
    )
    for requests in request_batches:
        serving_log.log(repartition_small_scan(requests))

    predictions = serving_log.store.read("predictions")
    reference = load_reference(spark, data_dir, INCOME_CONTRACT.features, baseline_dir)
    comparison = drift.compare(
        reference,
        predictions,
        INCOME_CONTRACT.features,
        ["model_name"],
        n_bins=thresholds.n_bins,
    )
    drift_reports = build_drift_records(
        drift.feature_report(comparison, thresholds), comparison, thresholds
    )
    serving_log.store.log_drift_reports(drift_reports, "model_drift_reports")

    partial_aggs = {
        "n": "count(1)",
        "scores": "sum(probability)",
        "positives": "sum(prediction)",
        "latest": "max(ts)",
    }
    traffic_stats = summarize(
        summarize(predictions, ["model_name", "batch_size"], **partial_aggs),
        ["model_name"],
        n_accepted="sum(n DIV batch_size)",
        n_predictions="sum(n)",
        mean_probability="sum(scores) / sum(n)",
        positive_rate="sum(positives) / sum(n)",
        last_scored_at="max(latest)",
    )
    rejection_counts = summarize(
        serving_log.store.read("events"), ["model_name"], n_rejected="count(1)"
    )
    return full_outer_join(
        ["model_name"],
        traffic_stats,
        rejection_counts,
        serving_log.store.read("model_drift_reports"),
    ).selectExpr(
        "model_name",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("n_accepted", "n_rejected", "n_predictions")
        ),
        *("mean_probability", "positive_rate", "last_scored_at"),
        *("drifted_features", "max_psi", "mean_psi", "drift_detected"),
    )


def score_and_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    baseline_dir: str | None = None,
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Score new requests, log them to the monitoring store and check each model's logged traffic for drift.

    Appends to ``predictions``, ``events`` and ``quarantine``, and keeps the latest report per model in
    ``model_drift_reports``. To read this store from other jobs, pass ``out_dir`` as their ``store_dir``.
    """
    requests = read_table(spark, data_dir, "predict_calls")
    folder = resolve_output_folder(spark, out_dir)
    return monitor_deliveries(
        spark, [requests], data_dir, folder, registry_dir, baseline_dir, thresholds
    )


def train_and_serve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    model_name: str = MODEL_NAME,
    seed: int = SEED,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train a model from the raw files, load its production version and serve all prediction requests.

    ``offline_probability`` is the fitted model's score before serialization, so any difference from the
    served score is training-serving skew. If ``registry_dir`` is set, training is skipped and that column
    is null. If no version can be loaded, all requests are rejected. Appends to ``predictions``,
    ``quarantine`` and ``events``.
    """
    folder = resolve_output_folder(spark, out_dir)
    selected_run = (
        None
        if registry_dir
        else train_on_census(spark, data_dir, folder, seed, model_name, trees=trees)[0]
    )
    registry_dir = registry_dir or f"{folder}/registry"
    registry = ModelRegistry(spark, registry_dir)
    model_identity = {
        "model_name": literal(model_name),
        "model_version": f"string({literal(registry.resolve(model_name))})",
    }
    handler = build_request_handler(spark, data_dir, registry_dir)
    serving_log = ServingLog(
        spark, folder, handler, ["predictions", "quarantine", "events"]
    )
    serving_log.log(
        extend(
            repartition_small_scan(read_table(spark, data_dir, "predict_calls")),
            **model_identity,
        )
    )

    served = (
        serving_log.tables["predictions"]
        .read()
        .withColumnRenamed("probability", "served")
    )
    offline_scored = (
        selected_run.model.score(served)
        if selected_run
        else extend(served, probability="double(NULL)")
    )
    estimator_lookup = registry.tagged_versions().selectExpr(
        *model_identity, f"{tag_value('estimator')} AS estimator"
    )
    return join_lookup(
        offline_scored, estimator_lookup, list(model_identity)
    ).selectExpr(
        *("call_id", "record_index", "model_version", "estimator"),
        *("served AS probability", "prediction", "probability AS offline_probability"),
    )


def train_and_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train: bool = True,
    metric: str = "validation_roc_auc",
    seed: int = SEED,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Train, then report each run's lineage, metrics and production status using only stored artifacts.

    If ``train`` is false, only reports on the existing artifacts in ``out_dir``. Writes
    ``evaluation_results`` and ``study_summaries``, which describe the latest training in that directory.
    """
    folder = resolve_output_folder(spark, out_dir)
    if train:
        train_on_census(spark, data_dir, folder, seed, trees=trees)
    registry = ModelRegistry(spark, f"{folder}/registry")
    study_files = results.read_study(spark, folder)
    production_versions = registry.aliases.read().filter("alias = 'production'")
    production_versions = registry.tagged_versions().join(
        production_versions, ["model_name", "model_version"]
    )
    runs = full_outer_join(
        ["run_id"],
        extend(
            registry.runs.read(), test_roc_auc="evaluations['test']['roc_auc']"
        ).drop("evaluations", "overlap"),
        select_best_runs(registry.runs.read(), metric).selectExpr(
            "run_id", "TRUE AS best"
        ),
        production_versions.selectExpr(
            f"{tag_value('run_id')} AS run_id", "TRUE AS in_production"
        ).filter("run_id IS NOT NULL"),
    )
    join_keys = ["run_name", "training_seconds"]
    evaluation_counts = summarize(
        evaluation_results(study_files, folder), join_keys, n_evaluations="count(1)"
    )
    summary = study_summaries(study_files, folder).select(
        "selected_run", "missing_sources"
    )
    return join_lookup(
        runs.join(evaluation_counts, join_keys, "left"), summary, []
    ).selectExpr(
        *(
            "estimator",
            "dataset_version",
            "random_state AS seed",
            "train_rows",
            "validation_rows",
            "test_rows",
        ),
        *(
            "shared_records",
            "input_columns",
            "model_features",
            "split_id",
            "fingerprint",
        ),
        *(
            "validation_roc_auc",
            "test_roc_auc",
            "coalesce(n_evaluations, 0) AS n_evaluations",
            "best IS TRUE AS best",
        ),
        "(n_evaluations > 0 AND run_name = selected_run) IS TRUE AS selected",
        "in_production IS TRUE AS in_production",
        "missing_sources",
    )
