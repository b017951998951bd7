"""Model evaluation jobs for labelled extracts and for live predictions with ground-truth labels.

When ``store_dir`` is set, jobs read predictions from the monitoring store at that path.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.clock import timestamp_literal, utc_date
from sparkmon.functions.sql import literal
from sparkmon.income import (
    BASELINE_END,
    HOLDOUT_FILTER,
    INCOME,
    INCOME_CONTRACT,
    MODEL_NAME,
    MODEL_VERSION,
)
from sparkmon.operators.cells import cells
from sparkmon.operators.evaluation import (
    CONFUSION,
    DECISION_THRESHOLD,
    binned_roc_auc,
    evaluate,
    window_quality,
)
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.operators.labels import with_labels
from sparkmon.operators.scoring import VERSION_KEY, evaluate_versions
from sparkmon.plans.datasets import read_valid_respondents
from sparkmon.plans.serving import ModelChoice
from sparkmon.session import materialize, resolve_output_folder
from sparkmon.sources.sinks import write_json
from sparkmon.sources.stores import LabelledPredictions, read_log
from sparkmon.sources.tables import read_contract, read_table

__all__ = [
    "evaluate_stored_model",
    "holdout_comparison",
    "score_extracts",
    "merge_late_labels",
    "live_version_metrics",
    "daily_performance",
    "segment_metrics",
    "approx_roc_auc",
]

SEGMENTS = ("sex", "race", "workclass")


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    predictions = read_log(spark, data_dir, "predictions", store_dir)
    return with_labels(predictions, read_table(spark, data_dir, "outcomes"), INCOME)


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: ModelChoice = ModelChoice(),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Score valid labelled rows with a registered model version and return all metrics per role.

    Writes the metrics, model identifiers and threshold to ``evaluation_report``.
    """
    scorer, model_identity = model.load(spark, data_dir)
    scored = scorer.score(
        read_valid_respondents(spark, data_dir, read_contract(spark, data_dir))
    )
    metrics = materialize(
        evaluate(scored, ["role"], label=INCOME.label(), threshold=threshold)
    )
    report = extend(metrics, **model_identity, threshold=literal(threshold))
    write_json(report, resolve_output_folder(spark, out_dir), "evaluation_report")
    return metrics


def holdout_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = MODEL_NAME,
    incumbent: str = MODEL_VERSION,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Re-evaluate every version of a model on the same holdout set and compare each with the incumbent."""
    contract = read_contract(spark, data_dir)
    holdout = read_valid_respondents(spark, data_dir, contract).filter(HOLDOUT_FILTER)
    versions = read_table(spark, data_dir, "model_versions").filter(
        f"model_name = {literal(model_name)}"
    )
    metrics = evaluate_versions(holdout, versions, contract)
    metrics = materialize(
        metrics.select("model_version", "n_rows", "roc_auc", "accuracy", "brier")
    )
    incumbent_auc = metrics.filter(f"model_version = {literal(incumbent)}").selectExpr(
        "roc_auc AS to_beat"
    )
    comparison = extend(
        join_lookup(metrics, incumbent_auc, []), auc_delta="roc_auc - to_beat"
    ).drop("to_beat")
    min_auc = literal(criteria.min_candidate_roc_auc)
    min_improvement = literal(criteria.min_absolute_improvement)
    return extend(
        comparison,
        better=f"coalesce(roc_auc >= {min_auc} AND auc_delta >= {min_improvement}, FALSE)",
    )


def score_extracts(
    spark: SparkSession, data_dir: str, *, model: ModelChoice = ModelChoice()
) -> DataFrame:
    """Return a model version's metrics per extract, flagging extracts with null features as unscorable."""
    scorer, _ = model.load(spark, data_dir)
    scored = scorer.score(read_table(spark, data_dir, "respondents"))
    metrics = window_quality(scored, ["extract_id"], f"int({INCOME.is_positive()})")
    return metrics.select(
        "extract_id", "n_rows", "scorable", "mean_probability", "roc_auc", "accuracy"
    )


def merge_outcomes(
    predictions: DataFrame, outcome_batches: Iterable[DataFrame], folder: str
) -> DataFrame:
    """Upsert batches of outcomes into the labelled predictions table and return the updated table."""
    table = LabelledPredictions(predictions.sparkSession, folder, INCOME)
    for outcomes in outcome_batches:
        table.merge(outcomes, predictions)
    return table.labels.read()


def merge_late_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert late-arriving outcomes and corrections into ``labelled_predictions``.

    Unusable outcomes are written to ``outcome_quarantine``. Those quarantined only because they have
    no matching prediction are released once that prediction is logged.
    """
    predictions = read_log(spark, data_dir, "predictions", store_dir)
    return merge_outcomes(
        predictions,
        [read_table(spark, data_dir, "outcomes")],
        resolve_output_folder(spark, out_dir),
    )


def live_version_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DECISION_THRESHOLD,
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate each served model version on its own predictions, using the labels received so far."""
    return evaluate(
        _read_labelled_predictions(spark, data_dir, store_dir),
        VERSION_KEY,
        threshold=threshold,
    )


def daily_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: datetime = BASELINE_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare daily metrics on labelled predictions with the baseline period to detect concept drift."""
    # Duplicate baseline rows under a null day so daily and baseline scores are ranked in a single pass.
    day_expr = utc_date("ts")
    group_expr = f"explode(IF(ts < {timestamp_literal(baseline_end)}, array({day_expr}, NULL), array({day_expr}))) AS day"
    labelled = _read_labelled_predictions(spark, data_dir, store_dir)
    metrics = evaluate(labelled.selectExpr("probability", "label", group_expr), ["day"])
    metrics = materialize(
        metrics.select("day", "n_rows", "positive_rate", "accuracy", "roc_auc")
    )
    comparison = join_lookup(
        metrics, metrics.filter("day IS NULL").selectExpr("roc_auc AS baseline_auc"), []
    )
    predictions = read_log(spark, data_dir, "predictions", store_dir)
    daily_counts = summarize(
        extend(predictions, day=day_expr), ["day"], n_predictions="count(1)"
    )
    return daily_counts.join(comparison, "day", "left").selectExpr(
        *(
            "day",
            "n_predictions",
            "coalesce(n_rows, 0) AS n_labelled",
            "positive_rate",
            "accuracy",
            "roc_auc",
        ),
        "roc_auc - baseline_auc AS auc_delta",
    )


def segment_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DECISION_THRESHOLD,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each model's live metrics by sex, race and work class to find segments where it underperforms."""
    group_keys = ["model_name", "feature", "level"]
    labelled = _read_labelled_predictions(spark, data_dir, store_dir)
    segments = cells(
        labelled,
        INCOME_CONTRACT.select(*SEGMENTS),
        ["model_name", "probability", "label"],
    )
    metrics = evaluate(
        segments.filter("level IS NOT NULL"), group_keys, threshold=threshold
    )
    return metrics.select(
        *group_keys,
        "n_rows",
        *CONFUSION,
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def approx_roc_auc(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.001,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate each model's live ROC-AUC within a guaranteed tolerance, without sorting its scores."""
    return binned_roc_auc(
        _read_labelled_predictions(spark, data_dir, store_dir),
        ["model_name"],
        tolerance,
    )
