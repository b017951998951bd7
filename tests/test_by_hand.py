"""Boundary cases with manually calculated expected results. All test data is synthetic."""

import json
import math
from datetime import timedelta

import pytest

from sparkmon.operators.evaluation import evaluate
from sparkmon.operators.intervals import filter_candidate_points
from sparkmon.plans import evaluation, monitoring, registry, serving, studies, traffic
from sparkmon.streaming import summaries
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


def make_request_log_row(
    log_id: int, offset_seconds: float, latency_ms: float = 1, **overrides
) -> dict:
    started_at = at(seconds=offset_seconds)
    base_row = {
        "log_id": log_id,
        "request_id": "r",
        "model_name": CORE_MODEL_NAME,
        "endpoint": "/predict",
        "method": "POST",
    }
    timing = {
        "started_at": started_at,
        "ended_at": started_at + timedelta(milliseconds=latency_ms),
    }
    return base_row | timing | {"status_code": 200, "batch_size": 1} | overrides


def record(record_id: int, probability: float, version: str = "1", **offset) -> dict:
    base_row = {
        "id": record_id,
        "request_id": "r",
        "model_name": CORE_MODEL_NAME,
        "model_version": version,
    }
    return base_row | {
        "ts": at(**offset),
        "probability": probability,
        "prediction": int(probability >= 0.5),
    }


def outcome(prediction_id: int, label: int) -> dict:
    income = ("<=50K", ">50K")[label]
    return {
        "outcome_id": prediction_id,
        "prediction_id": prediction_id,
        "income": income,
        "observed_at": at(days=9),
    }


def values(df, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_sorted_rows(df.select(*columns), columns[0])
    ]


def test_traffic_gap_is_detected_at_exactly_five_minutes(spark, tmp_path):
    requests = [
        make_request_log_row(1, 1),
        make_request_log_row(2, 301),
        make_request_log_row(3, 600.999999),
        make_request_log_row(4, 150, endpoint="/health"),
    ]
    gaps = traffic.traffic_gaps(spark, write(tmp_path, request_log=requests))
    assert values(gaps, "gap_start", "gap_seconds") == [(at(seconds=1), 300)]


def test_model_is_silent_at_exactly_five_minutes_or_if_never_called(spark, tmp_path):
    requests = [
        make_request_log_row(1, 0),
        make_request_log_row(2, 301),
        make_request_log_row(3, 0.000001, model_name="side"),
        make_request_log_row(4, 300, model_name="new"),
    ]
    requests += [make_request_log_row(5, 299, model_name="idle", endpoint="/health")]
    data_dir = write(
        tmp_path, request_log=requests, model_versions=TABLES["model_versions"]
    )
    models = traffic.silent_models(spark, data_dir, as_of=at(minutes=5))
    actual = values(models, "model_name", "silent_seconds", "silent")
    assert actual == [
        ("idle", None, True),
        (CORE_MODEL_NAME, 300, True),
        ("new", 0, False),
        ("side", 299.999999, False),
    ]


def test_latency_budgets_are_inclusive(spark, tmp_path):
    requests = [
        make_request_log_row(hour, 3600 * hour, ms)
        for hour, ms in enumerate([15, 15.001, 50, 50.001])
    ]
    alerts = values(
        traffic.latency_alerts(spark, write(tmp_path, request_log=requests)),
        "hour_start",
        "severity",
    )
    assert [severity for _, severity in alerts] == ["none", "warn", "warn", "alert"]


def test_percentiles_interpolate_and_counters_deduplicate_requests(spark, tmp_path):
    requests = [make_request_log_row(n, n, 10 * n) for n in (1, 2, 3, 4, 4)] + [
        make_request_log_row(5, 5, 999, status_code=400)
    ]
    data_dir = write(tmp_path, request_log=requests)
    (actual,) = values(
        traffic.latency_percentiles(spark, data_dir),
        "n_calls",
        "p50_ms",
        "p90_ms",
        "max_ms",
        "mean_ms",
    )
    assert actual == pytest.approx((4, 25, 37, 40, 25))
    counters = values(
        traffic.request_counters(spark, data_dir),
        "status_code",
        "n_requests",
        "share",
        "is_error",
    )
    assert counters == [(200, 4, 0.8, False), (400, 1, 0.2, True)]


def test_slow_request_trace_joins_predictions_on_inclusive_time_range(spark, tmp_path):
    predictions = [
        record(n, n / 10, microseconds=offset_us)
        for n, offset_us in enumerate([-1, 0, 60_000, 60_001])
    ]
    requests = [make_request_log_row(1, 0, 60), make_request_log_row(2, 0, 50)]
    trace = traffic.slow_request_trace(
        spark,
        write(
            tmp_path, request_log=requests, predictions=predictions, service_events=[]
        ),
    )
    assert values(trace, "log_id", "n_predictions", "n_events", "mean_probability") == [
        (1, 2, 0, pytest.approx(0.15))
    ]


def test_long_range_does_not_widen_candidate_filter_for_other_ranges(spark):
    minute_us = 60 * 10**6
    year_us = 365 * 86_400 * 10**6
    ranges = make_df(
        spark,
        "k string, low bigint, high bigint",
        [("busy", 0, 1000), ("stray", 0, year_us)],
    )
    points = make_df(
        spark,
        "k string, at bigint",
        [("busy", 500), ("busy", minute_us), ("stray", year_us // 2)],
    )
    assert sorted(filter_candidate_points(points, ranges, ["k"]).collect()) == [
        ("busy", 500),
        ("stray", year_us // 2),
    ]


def test_tied_scores_count_half_in_roc_auc_and_as_one_step_in_average_precision(spark):
    scored_df = make_df(
        spark,
        "probability double, label int",
        [(0.9, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.1, 1), (0.1, 0)],
    )
    metrics = evaluate(scored_df).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx(
        ((3 + 2 + 0.5) / 9, (1 + 2 / 4 + 3 / 6) / 3)
    )
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (1, 2, 1, 2)


def test_live_metrics_by_version_and_by_day(spark, tmp_path):
    predictions = [
        record(1, 0.8),
        record(2, 0.4),
        record(3, 0.5, "2", days=1),
        record(4, 0.5, "2", days=1),
    ]
    outcomes = [outcome(1, 1), outcome(2, 0), outcome(3, 1), outcome(4, 0)]
    data_dir = write(
        tmp_path,
        predictions=[*predictions, record(5, 0.1, "2", days=1)],
        outcomes=outcomes,
    )
    v1_metrics, v2_metrics = values(
        evaluation.live_version_metrics(spark, data_dir),
        "brier",
        "log_loss",
        "roc_auc",
        "f1",
    )
    assert v1_metrics == pytest.approx((0.1, -math.log(0.8 * 0.6) / 2, 1, 1))
    assert v2_metrics == pytest.approx((0.25, math.log(2), 0.5, 2 / 3))
    daily_metrics = values(
        evaluation.daily_performance(spark, data_dir),
        "n_predictions",
        "n_labelled",
        "accuracy",
        "auc_delta",
    )
    assert daily_metrics == [(2, 2, 1, 0), (3, 2, 0.5, -0.5)]
    counters = values(
        monitoring.prediction_counters(spark, data_dir),
        "model_version",
        "n_positive",
        "n_negative",
    )
    assert counters == [("1", 1, 1), ("2", 2, 1)]


def test_old_version_prediction_at_promotion_end_is_stale(spark, tmp_path):
    action = {
        "action_id": 1,
        "model_name": CORE_MODEL_NAME,
        "action": "promote",
        "target_version": "2",
    }
    actions = [action | {"started_at": at(), "ended_at": at(seconds=1)}]
    predictions = [
        record(1, 0.5, seconds=0.999999),
        record(2, 0.5, seconds=1),
        record(3, 0.5, "2", seconds=2),
    ]
    data_dir = write(
        tmp_path,
        registry_actions=actions,
        predictions=predictions,
        model_versions=TABLES["model_versions"],
    )
    audit = registry.served_version_audit(spark, data_dir)
    assert values(audit, "n_predictions", "n_stale", "first_served") == [
        (2, 1, at(seconds=2))
    ]


def test_best_run_breaks_ties_by_latest_start_then_lowest_id(spark, tmp_path):
    runs = [
        ("a", 0, "FINISHED", 0.9),
        ("c", 1, "FINISHED", 0.9),
        ("b", 1, "FINISHED", 0.9),
        ("d", 2, "FAILED", 0.99),
    ]
    rows = [
        {
            "run_id": run_id,
            "experiment": "e",
            "start_time": at(hours=hour),
            "status": status,
            "validation_roc_auc": auc,
        }
        for run_id, hour, status, auc in runs
    ]
    assert values(
        registry.best_run(spark, write(tmp_path, training_runs=rows)),
        "run_id",
        "n_eligible",
    ) == [("b", 3)]


def test_reload_failure_window_excludes_events_exactly_ten_minutes_old(spark, tmp_path):
    failure = {"model_name": CORE_MODEL_NAME, "kind": "model_reload_failed"}
    events = [
        failure | {"id": n, "ts": at(seconds=seconds)}
        for n, seconds in enumerate([0, 1, 600, 600, 1200])
    ]
    alerts = monitoring.reload_failure_alerts(
        spark, write(tmp_path, service_events=events)
    )
    assert values(alerts, "id", "n_recent") == [(0, 1), (1, 2), (2, 3), (3, 3), (4, 1)]
    assert values(alerts.filter("severity = 'alert'"), "id") == [(2,), (3,)]


def test_negation_qualifies_claim_from_one_line_before_to_two_lines_after(
    spark, tmp_path
):
    def make_notes_file(negation_offset: int) -> dict:
        lines = [
            (
                "Battle-Tested"
                if offset == 0
                else "never" if offset == negation_offset else ""
            )
            for offset in range(-2, 4)
        ]
        return {
            "path": str(negation_offset),
            "study": "one",
            "kind": "notes",
            "content": "\n".join(lines),
        }

    claims = studies.unqualified_claims(
        spark, write(tmp_path, result_files=list(map(make_notes_file, (-2, -1, 2, 3))))
    )
    assert values(claims, "path", "line_no", "phrase") == [
        ("-2", 3, "battle-tested"),
        ("3", 3, "battle-tested"),
    ]


def test_promotion_gate_thresholds_are_inclusive(spark, tmp_path):
    boundary_evidence = {
        "n_drifted": 1,
        "candidate_auc": 0.85,
        "incumbent_auc": 0.8,
        "candidate_p50_ms": 3,
        "incumbent_p50_ms": 2,
    }
    cases = [
        (5000, {}),
        (4999, {"candidate_auc": 0.849, "candidate_p50_ms": 3.001}),
        (
            5000,
            {"incumbent_auc": 0.85, "incumbent_p50_ms": 0, "candidate_p95_ms": 50.001},
        ),
        (5000, {"incumbent_auc": 0.851, "validation_errors": 1}),
        (0, {"fit_error": ""}),
        (0, {"n_drifted": 0}),
    ]
    runs = [
        {
            "run_id": str(n),
            "train_rows": n_rows,
            "evidence": boundary_evidence | overrides,
        }
        for n, (n_rows, overrides) in enumerate(cases)
    ]
    decisions = registry.promotion_gate(spark, write(tmp_path, training_runs=runs))
    assert values(decisions, "run_id", "decision", "failed_criteria") == [
        ("0", "promote", []),
        (
            "1",
            "reject",
            ["min_training_rows", "min_candidate_roc_auc", "max_latency_ratio"],
        ),
        ("2", "reject", ["max_p95_latency_ms", "min_absolute_improvement"]),
        ("3", "reject", ["require_clean_validation", "max_allowed_degradation"]),
        ("4", "reject", ["retraining_failed"]),
        ("5", "not_triggered", []),
    ]


def test_parses_only_finite_decimals_from_metric_tags(spark, tmp_path):
    tag_values = {
        "f1": " 8.1e-01\t",
        "a_pr_auc": "-.5",
        "accuracy": "91%",
        "roc_auc": "0,7",
        "b_f1": "1e999",
        "F1": "1",
    }
    tags = [{"key": key, "value": value} for key, value in tag_values.items()]
    data_dir = write(
        tmp_path,
        model_versions=[
            {"model_name": CORE_MODEL_NAME, "model_version": "1", "tags": tags}
        ],
    )
    metrics = registry.version_tag_metrics(spark, data_dir)
    assert values(metrics, "metric", "value") == [("a_pr_auc", -0.5), ("f1", 0.81)]


def test_single_class_segment_has_null_roc_auc(spark, tmp_path):
    scored_rows = [
        ("A", 0.5, 1),
        ("A", 0.6, 0),
        ("A", 0.2, 0),
        ("B", 0.1, 0),
        (None, 0.9, 1),
    ]
    predictions = [
        record(n, probability) | {"race": race}
        for n, (race, probability, _) in enumerate(scored_rows)
    ]
    outcomes = [outcome(n, label) for n, (_, _, label) in enumerate(scored_rows)]
    segments = evaluation.segment_metrics(
        spark, write(tmp_path, predictions=predictions, outcomes=outcomes)
    )
    actual = values(segments, "level", "n_rows", "precision", "recall", "roc_auc")
    assert actual == [("A", 3, 0.5, 1, 0.5), ("B", 1, 0, 0, None)]


def test_recent_predictions_per_version_use_arrival_order_not_event_time(
    spark, tmp_path
):
    predictions = [
        record(0, 0.5, "2"),
        *(record(n, 0.5, seconds=-n) for n in range(1, 2002)),
    ]
    recent_df = monitoring.recent_predictions(
        spark, write(tmp_path, predictions=predictions)
    )
    assert values(recent_df, "id", "row_no") == [
        (0, 1),
        *((n, n - 1) for n in range(2, 2002)),
    ]


def test_histogram_bucket_upper_bounds_are_inclusive(spark, tmp_path):
    predictions = [
        record(n, 0.5) | {"age": age} for n, age in enumerate([10, 10.5, 40, 41, None])
    ]
    requests = [
        make_request_log_row(1, 0, 1),
        make_request_log_row(1, 0, 1),
        make_request_log_row(2, 0, 1.001),
        make_request_log_row(3, 0, 2500),
        make_request_log_row(4, 0, 2500.001),
    ]
    data_dir = write(
        tmp_path,
        predictions=predictions,
        request_log=requests,
        feature_specs=TABLES["feature_specs"],
    )
    age_buckets = values(
        monitoring.feature_histograms(spark, data_dir),
        "bucket",
        "le",
        "cumulative_count",
        "total_sum",
    )
    assert age_buckets == [
        (1, 1, 0, 101.5),
        (2, 10, 1, 101.5),
        (3, 40, 3, 101.5),
        (4, None, 4, 101.5),
    ]
    latency_buckets = values(
        traffic.latency_histogram(spark, data_dir), "bucket", "cumulative_count"
    )
    assert latency_buckets == list(enumerate([1, *[2] * 9, 3, 4], 1))


def test_version_at_latency_ratio_threshold_is_not_flagged(spark, tmp_path):
    versions = [
        {
            "model_name": CORE_MODEL_NAME,
            "model_version": str(n),
            "created_at": at(days=n),
        }
        for n in range(1, 5)
    ]
    timings = [
        ("1", 1, 1),
        ("1", 3, 1),
        ("1", 99, 2),
        ("2", 3, 1),
        ("3", 6, 1),
        ("4", None, 1),
    ]
    predictions = [
        record(n, 0.5, version) | {"latency_ms": ms, "batch_size": size}
        for n, (version, ms, size) in enumerate(timings)
    ]
    ratios = monitoring.version_latency_ratio(
        spark, write(tmp_path, predictions=predictions, model_versions=versions)
    )
    actual = values(ratios, "model_version", "n_timings", "latency_ratio", "too_slow")
    assert actual == [
        ("1", 2, None, False),
        ("2", 1, 1.5, False),
        ("3", 1, 2, True),
        ("4", 0, None, False),
    ]


def test_streaming_window_end_is_exclusive_and_score_bucket_bound_is_inclusive(
    spark, tmp_path
):
    write(
        tmp_path,
        predictions=[record(1, 0.05) | {"latency_ms": 4}, record(2, 0.96, hours=1)],
    )
    data_dir = write(tmp_path, predictions=[record(3, 0.95, seconds=3599.999999)])
    hourly_df = summaries.stream_prediction_summary(spark, data_dir)
    actual = values(
        hourly_df,
        "window_start",
        "n_predictions",
        "n_positive",
        "mean_probability",
        "mean_latency_ms",
    )
    assert actual == [(at(), 2, 1, 0.5, 4), (at(hours=1), 1, 1, 0.96, None)]
    buckets = values(
        summaries.stream_score_histogram(spark, data_dir), "bucket", "cumulative_count"
    )
    assert buckets == list(enumerate([*[1] * 10, 2, 3], 1))


def test_reports_field_and_schema_violations_and_still_projects_invalid_records(
    spark, tmp_path
):
    invalid_record = VALID_FEATURES | {
        "age": "39",
        "education_num": 17,
        "capital_gain": "much",
        "race": 1,
        "Sex": "Male",
    }
    missing_age_record = {
        name: value for name, value in VALID_FEATURES.items() if name != "age"
    }
    calls = [
        make_predict_call(1, body(VALID_FEATURES | {"age": 39.0}, invalid_record)),
        make_predict_call(2, body()),
        make_predict_call(3, body(missing_age_record)),
    ]
    data_dir = write(
        tmp_path, predict_calls=calls * 2, feature_specs=TABLES["feature_specs"]
    )
    violations = serving.request_violations(spark, data_dir)
    assert sorted(
        values(
            violations, "call_id", "violation_no", "record_index", "field", "violation"
        )
    ) == [
        (1, 1, 1, "education_num", "above_maximum"),
        (1, 2, 1, "race", "unknown_level"),
        (1, 3, 1, "capital_gain", "not_integer"),
        (1, 4, 1, "Sex", "extra_field"),
        (2, 1, None, None, "bad_body"),
        (3, 1, 0, "age", "missing"),
    ]
    records = serving.request_records(spark, data_dir)
    projected = sorted(
        values(records, "call_id", "record_index", "age", "capital_gain", "race")
    )
    assert projected == [
        (1, 0, 39, 3, "A"),
        (1, 1, 39, None, None),
        (3, 0, None, 3, "A"),
    ]
    findings = serving.batch_structure_findings(spark, data_dir)
    assert sorted(
        values(findings, "call_id", "check_name", "column_name", "n_uncoercible")
    ) == [
        (1, "schema.unexpected_columns", "Sex", None),
        (1, "types.numeric", "age", 0),
        (1, "types.numeric", "capital_gain", 1),
        (2, "data.empty", "*", None),
        (3, "schema.missing_columns", "age", None),
    ]


def test_string_metric_gives_null_auc_gap_and_empty_delay_counts_as_undetected(
    spark, tmp_path
):
    runs = [
        {"evaluations": {"train": {"roc_auc": 1}, "validation": {"roc_auc": auc}}}
        for auc in (0.75, "0.75")
    ]
    contents = {
        "training": json.dumps({"runs": runs}),
        "drift_trials": "scenario,max_psi\nlarge,1\nlarge,1\nsmall,0\n",
        "drift_latency": "scenario,windows_to_detection\nlarge,1\nlarge,4\nlarge,\nuntried,2\n",
    }
    files = [
        {"path": kind, "study": "one", "kind": kind, "content": content}
        for kind, content in contents.items()
    ]
    data_dir = write(tmp_path, result_files=files)
    run_metrics = values(
        studies.run_metrics_wide(spark, data_dir),
        "run_index",
        "train_roc_auc",
        "auc_gap",
    )
    assert run_metrics == [(0, 1, 0.25), (1, 1, None)]
    delays = studies.detection_latency_summary(spark, data_dir)
    actual = values(
        delays, "scenario", "trials", "never_detected", "mean_windows", "max_windows"
    )
    assert actual == [("large", 2, 1, 2.5, 4), ("small", 1, None, None, None)]


def test_lists_versions_with_aliases_even_if_never_served(spark, tmp_path):
    versions = [
        {
            "model_name": CORE_MODEL_NAME,
            "model_version": version,
            "created_at": at(days=-1),
        }
        for version in "123"
    ]
    promotion = {
        "model_name": CORE_MODEL_NAME,
        "action": "promote",
        "ended_at": at(seconds=9),
    }
    actions = [
        promotion
        | {"action_id": n, "target_version": str(n), "started_at": at(seconds=n)}
        for n in (1, 2)
    ]
    predictions = [record(1, 0.5, hours=1), record(2, 0.5)]
    data_dir = write(
        tmp_path,
        model_versions=versions,
        registry_actions=actions,
        predictions=predictions,
    )
    registered_df = registry.registered_versions(spark, data_dir)
    actual = values(
        registered_df, "model_version", "alias", "n_predictions", "last_served"
    )
    assert actual == [
        ("1", "previous", 2, at(hours=1)),
        ("2", "production", 0, None),
        ("3", None, 0, None),
    ]
