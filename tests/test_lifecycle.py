"""Integration tests for jobs that read the output of upstream jobs. All requests and models are synthetic."""

import math
import os

import pytest

from sparkmon.plans import drift, evaluation, monitoring
from sparkmon.plans.lifecycle import score_and_monitor
from sparkmon.plans.registry import review_candidates
from sparkmon.plans.serving import score_requests
from sparkmon.sources.registry import ModelRegistry
from sparkmon.sources.stores import MonitoringStore
from sparkmon.streaming.job import TriggerConfig
from sparkmon.streaming.serving import stream_score_by_alias
from tests.made_up import (
    CORE_MODEL_NAME,
    VALID_FEATURES,
    TABLES,
    at,
    body,
    make_predict_call,
    make_df,
    collect_sorted_rows,
    write,
)


def version(
    number, weight: float, model_name: str = CORE_MODEL_NAME, **overrides
) -> dict:
    terms = [{"feature": "age", "level": None, "weight": weight}]
    metadata = {
        "model_name": model_name,
        "model_version": str(number),
        "created_at": at(minutes=number),
    }
    return metadata | {"intercept": 0.0, "terms": terms} | overrides


def make_promotion(
    action_id: int,
    target_version: str | None,
    minutes: int,
    model_name: str = CORE_MODEL_NAME,
) -> dict:
    action = {
        "action_id": action_id,
        "model_name": model_name,
        "action": "promote" if target_version else "rollback",
    }
    return action | {
        "target_version": target_version,
        "started_at": at(minutes=minutes - 1),
        "ended_at": at(minutes=minutes),
    }


HOLDOUT = [
    VALID_FEATURES
    | {
        "record_id": age,
        "extract_id": 0,
        "role": "test",
        "age": age,
        "income": ">50K" if age > 40 else "<=50K",
    }
    for age in (20, 30, 50, 60)
]


@pytest.fixture
def broken_registry(spark, tmp_path):
    """Return a registry where version 1 is a linear model and version 2 has missing artifacts."""
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.adopt(make_df(spark, "model_versions", [version(1, 0.0)]))
    registry.register(CORE_MODEL_NAME, f"{tmp_path}/lost", {})
    return registry


def test_model_load_failure_rejects_only_requests_for_that_version(
    spark, broken_registry, tmp_path
):
    write(tmp_path, feature_specs=TABLES["feature_specs"])
    for calls in (
        [
            make_predict_call(1, body(VALID_FEATURES), "1"),
            make_predict_call(2, body(VALID_FEATURES), "2"),
        ],
        [make_predict_call(3, body(VALID_FEATURES), "1")],
    ):
        data_dir = write(tmp_path, predict_calls=calls)
        log_df = score_requests(
            spark, data_dir, tmp_path, registry_dir=f"{tmp_path}/registry"
        )
    assert sorted(log_df.select("call_id", "probability").collect()) == [
        (1, 0.5),
        (3, 0.5),
    ]
    for table in ("quarantine", "events"):
        assert spark.read.parquet(f"{tmp_path}/{table}").select(
            "call_id", "status_code"
        ).collect() == [(2, 503)]


def test_failed_reload_falls_back_to_last_good_version(
    spark, broken_registry, tmp_path
):
    broken_registry.apply(
        make_df(
            spark,
            "registry_actions",
            [make_promotion(1, "1", 1), make_promotion(2, "2", 5)],
        )
    )
    calls = [make_predict_call(minute, body(VALID_FEATURES)) for minute in (4, 5, 6)]
    data_dir = write(
        tmp_path, feature_specs=TABLES["feature_specs"], predict_calls=calls
    )
    responses_df = stream_score_by_alias(
        spark, data_dir, tmp_path, registry_dir=f"{tmp_path}/registry"
    )
    assert (
        responses_df.select("model_version", "status_code").collect()
        == [("1", 200)] * 3
    )
    (event,) = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/events"))
    assert (event["kind"], event["ts"]) == ("model_reload_failed", at(minutes=5))


def test_running_stream_switches_version_on_promotion_and_rollback(spark, tmp_path):
    actions = [
        make_promotion(1, "1", 10),
        make_promotion(2, "2", 20),
        make_promotion(3, None, 30),
    ]
    versions = [version(1, 0.0), version(2, -0.05)]
    write(
        tmp_path,
        feature_specs=TABLES["feature_specs"],
        model_versions=versions,
        registry_actions=actions,
    )
    for minutes in ([9, 10], [20], [19, 30]):
        write(
            tmp_path,
            predict_calls=[
                make_predict_call(minute, body(VALID_FEATURES, VALID_FEATURES))
                for minute in minutes
            ],
        )
    for index, path in enumerate(
        sorted((tmp_path / "predict_calls.parquet").iterdir())
    ):
        os.utime(path, (1_700_000_000 + index,) * 2)
    responses_df = stream_score_by_alias(
        spark, tmp_path, tmp_path, pace=TriggerConfig(files_per_batch=1)
    ).drop("model_name")
    assert sorted(responses_df.collect()) == [
        (9, None, 503, None, None, None),
        (10, "1", 200, 2, 0.5, 2),
        (19, "1", 200, 2, 0.5, 2),
        (20, "2", 200, 2, pytest.approx(1 / (1 + math.e)), 0),
        (30, "1", 200, 2, 0.5, 2),
    ]
    assert ModelRegistry(spark, f"{tmp_path}/registry").journal.next_number() == 3


def test_scored_requests_are_stored_and_read_by_downstream_jobs(spark, tmp_path):
    input_tables = {
        name: TABLES[name]
        for name in ("feature_specs", "model_versions", "respondents")
    }
    data_dir = write(tmp_path, **input_tables)
    store_dir = str(tmp_path / "store")
    ids = []
    unknown_model_call = make_predict_call(50, body(VALID_FEATURES)) | {
        "model_name": "stranger"
    }
    for calls in (
        TABLES["predict_calls"][:22],
        [*TABLES["predict_calls"], unknown_model_call],
    ):
        report = collect_sorted_rows(
            score_and_monitor(spark, write(data_dir, predict_calls=calls), store_dir),
            "model_name",
        )
        ids.append(
            {
                (row.id, row.ts)
                for row in MonitoringStore(spark, store_dir)
                .read("predictions")
                .collect()
            }
        )
    assert (len(ids[0]), len(dict(ids[1]))) == (4, 516) and ids[0] < ids[1]
    core_row, unknown_row = report
    assert list(unknown_row.values()) == ["stranger", 0, 1, 0, *[None] * 7]
    assert [
        core_row[name] for name in ("n_accepted", "n_rejected", "n_predictions")
    ] == [4, 12, 516]
    assert (core_row["last_scored_at"], core_row["drift_detected"]) == (
        at(minutes=6),
        True,
    )
    assert MonitoringStore(spark, store_dir).read("model_drift_reports").select(
        "current_rows"
    ).collect() == [(516,)]

    (verdict,) = drift.daily_drift_verdict(
        spark, data_dir, store_dir=store_dir
    ).collect()
    assert (verdict.drifted_features, verdict.max_psi) == (
        core_row["drifted_features"],
        pytest.approx(core_row["max_psi"]),
    )
    summary = (
        monitoring.monitoring_summary(spark, data_dir, store_dir=store_dir)
        .filter("n_predictions > 0")
        .first()
    )
    assert summary.mean_probability == pytest.approx(core_row["mean_probability"])
    assert sum(n for _, n in summary.events) == 12
    outcome = {
        "outcome_id": 1,
        "prediction_id": max(ids[1])[0],
        "income": ">50K",
        "observed_at": at(),
    }
    labels_df = evaluation.merge_late_labels(
        spark, write(data_dir, outcomes=[outcome]), store_dir=store_dir
    )
    assert labels_df.select("model_version", "label").collect() == [("3", 1)]


def test_candidate_review_requires_both_classes_and_is_idempotent(spark, tmp_path):
    old_tags = [{"key": "note", "value": None}, {"key": "promoted", "value": "true"}]
    versions = [
        version(1, -0.1),
        version(2, 0.1),
        version(1, 0.1, "side"),
        version(2, 0.2, "side", tags=old_tags),
    ]
    actions = [make_promotion(1, "1", 0), make_promotion(2, "1", 0, "side")]
    write(
        tmp_path,
        feature_specs=TABLES["feature_specs"],
        model_versions=versions,
        registry_actions=actions,
    )

    def run_review(respondents):
        return sorted(
            review_candidates(
                spark, write(tmp_path, respondents=respondents), tmp_path
            ).collect()
        )

    initial_decisions = [(row.decision, row.aliases) for row in run_review(HOLDOUT[:2])]
    assert initial_decisions == [(None, ["production"]), ("pending", ["candidate"])] * 2
    expected = [
        (CORE_MODEL_NAME, "1", None, None, None, ["previous"], []),
        (
            CORE_MODEL_NAME,
            "2",
            "promote",
            1.0,
            0.0,
            ["production"],
            [("decision", "promote")],
        ),
        ("side", "1", None, None, None, ["production"], []),
        (
            "side",
            "2",
            "reject",
            1.0,
            1.0,
            [],
            [("decision", "reject"), ("note", None), ("promoted", "false")],
        ),
    ]
    assert run_review(HOLDOUT[2:]) == expected
    assert run_review([]) == expected


def test_holdout_comparison_supports_more_than_1000_versions(spark, tmp_path):
    versions = [version(number, 0.1 if number % 2 else -0.1) for number in range(1001)]
    data_dir = write(
        tmp_path,
        feature_specs=TABLES["feature_specs"],
        model_versions=versions,
        respondents=HOLDOUT,
    )
    comparison_df = evaluation.holdout_comparison(
        spark, data_dir, incumbent="0"
    ).select("model_version", "auc_delta")
    assert dict(comparison_df.collect()) == {
        str(number): number % 2 for number in range(1001)
    }
    assert evaluation.holdout_comparison(spark, data_dir, model_name="nobody").isEmpty()
