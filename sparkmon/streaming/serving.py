"""Streaming validation and scoring of prediction requests, using the same rules as the batch job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import literal
from sparkmon.operators.evaluation import DECISION_THRESHOLD
from sparkmon.operators.grouping import union_by_name
from sparkmon.operators.requests import RequestHandler
from sparkmon.operators.scoring import VERSION_KEY
from sparkmon.plans.serving import build_request_handler
from sparkmon.session import resolve_output_folder
from sparkmon.sources.registry import ModelRegistry
from sparkmon.sources.served import ServedVersionResolver
from sparkmon.sources.stores import ServingLog
from sparkmon.sources.tables import read_contract, read_table, repartition_small_scan
from sparkmon.streaming.job import TriggerConfig

__all__ = ["stream_request_quarantine", "stream_score_and_log", "stream_score_by_alias"]


def _serve(
    requests: DataFrame,
    handler: RequestHandler,
    folder: str,
    outputs: Sequence[str],
    pace: TriggerConfig,
) -> ServingLog:
    """Log a request stream. Call ids are deduplicated against the serving log rather than streaming state."""
    serving_log = ServingLog(requests.sparkSession, folder, handler, outputs)
    pace.run(
        requests,
        folder,
        "-".join(outputs),
        lambda batch_df, _: serving_log.log(repartition_small_scan(batch_df)),
    )
    return serving_log


def score_and_log(
    requests: DataFrame,
    handler: RequestHandler,
    folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score a request stream, append the results to the prediction log in ``folder``, and return the log."""
    predictions = (
        _serve(requests, handler, folder, ["predictions"], pace)
        .tables["predictions"]
        .read()
    )
    scoring_columns = [
        "call_id",
        "record_index",
        "ts",
        *VERSION_KEY,
        "probability",
        "prediction",
    ]
    return predictions.select(*scoring_columns, *handler.contract.names)


def stream_request_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate incoming requests and route each to ``accepted`` or ``quarantine`` exactly once.

    A rejected request is stored with its body and violations, and adds one row to ``events``.
    """
    requests = pace.read(spark, data_dir, "predict_calls")
    handler = build_request_handler(spark, data_dir, registry_dir)
    serving_log = _serve(
        requests,
        handler,
        resolve_output_folder(spark, out_dir),
        ["accepted", "quarantine", "events"],
        pace,
    )
    routed = union_by_name(
        serving_log.tables["accepted"].read(), serving_log.tables["quarantine"].read()
    )
    return routed.select("call_id", "status_code", "outcome", "n_records")


def stream_score_and_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming requests and append every accepted record to ``predictions`` exactly once.

    When a registry is used, it is reread for each batch, so new versions are served without a restart.
    """
    requests = pace.read(spark, data_dir, "predict_calls")
    handler = build_request_handler(spark, data_dir, registry_dir)
    return score_and_log(requests, handler, resolve_output_folder(spark, out_dir), pace)


def _apply_due_actions(
    registry: ModelRegistry, data_dir: str, requests: DataFrame
) -> None:
    """Import new model versions and replay registry actions up to the last one in effect for any request."""
    registry.adopt(read_table(registry.spark, data_dir, "model_versions"))
    actions = read_table(registry.spark, data_dir, "registry_actions")
    (max_received_at,) = requests.selectExpr("unix_micros(max(received_at))").first()
    completed_actions = actions.filter(
        f"unix_micros(ended_at) <= {literal(max_received_at)}"
    )
    (max_started_at,) = completed_actions.selectExpr(
        "unix_micros(max(started_at))"
    ).first()
    registry.apply(
        actions.filter(f"unix_micros(started_at) <= {literal(max_started_at)}")
    )


def score_by_alias(
    requests: DataFrame,
    data_dir: str,
    folder: str,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score a request stream as described in :func:`stream_score_by_alias` and return one row per request."""
    spark = requests.sparkSession
    contract = read_contract(spark, data_dir)
    registry = ModelRegistry(spark, registry_dir or f"{folder}/registry")
    handler = RequestHandler(
        contract, ServedVersionResolver(registry, contract.features).in_production
    )
    serving_log = ServingLog(
        spark, folder, handler, ["predictions", "quarantine", "events"]
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not registry_dir:
            _apply_due_actions(registry, data_dir, batch_df)
        serving_log.log(repartition_small_scan(batch_df))

    pace.run(requests, folder, "by-alias", score_batch)
    return serving_log.calls.read().selectExpr(
        *("call_id", *VERSION_KEY, "status_code", "array_size(scored) AS n_records"),
        "aggregate(scored.probability, 0D, (total, p) -> total + p) / array_size(scored) AS mean_probability",
        f"array_size(filter(scored.probability, p -> p >= {literal(DECISION_THRESHOLD)})) AS n_positive",
    )


def stream_score_by_alias(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score requests with each model's production version, picking up promotions and rollbacks without a restart.

    Each request uses the production version as of its ``received_at``, even if it arrives late. If that version
    fails to load, the job falls back to the previous one and records a failed reload in ``events``. The job uses
    the registry in ``registry_dir`` if given, and otherwise syncs its own registry from the logged actions.
    Appends to ``predictions``, and for rejected requests to ``quarantine`` and ``events``.
    """
    requests = pace.read(spark, data_dir, "predict_calls")
    return score_by_alias(
        requests, data_dir, resolve_output_folder(spark, out_dir), registry_dir, pace
    )
