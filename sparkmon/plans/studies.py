"""Jobs that build tables from study result files. Malformed files never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.documents import (
    as_boolean,
    as_list,
    as_number,
    as_object,
    as_text,
    as_integral,
    get_json_field,
)
from sparkmon.functions.sql import literal, alias_expressions, struct
from sparkmon.operators import claims, trials
from sparkmon.operators.evaluation import METRICS
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.splitting import SPLITS
from sparkmon.session import run_concurrently, materialize, resolve_output_folder
from sparkmon.sources import results
from sparkmon.sources.sinks import write_csv, write_json
from sparkmon.sources.tables import read_table

__all__ = [
    "collect_evaluation_results",
    "run_metrics_wide",
    "retraining_outcome_rows",
    "serving_benchmarks",
    "collect_results_summary",
    "trial_summary",
    "detection_latency_summary",
    "unqualified_claims",
]

# JSON result files expected in a complete study.
JSON_SOURCES = ("training", "drift", "rollback", "smoke", "retraining")

LOAD_TEST_COLUMNS = {
    "scenario": "string",
    "concurrency": "int",
    "batch_size": "int",
    "server_workers": "int",
    "server_thread_pin": "int",
    "requests_total": "bigint",
    "requests_failed": "bigint",
    "throughput_rps": "double",
    "p50_ms": "double",
    "p95_ms": "double",
    "cold_start_seconds": "double",
    "host_busy_before_run": "boolean",
}

TRIAL_COLUMNS = {
    "scenario": "string",
    "expect_drift": "boolean",
    "input_drift_detected": "boolean",
    "n_drifted_features": "double",
    "max_psi": "double",
    "prediction_drift_detected": "boolean",
    "roc_auc": "double",
    "scorable": "boolean",
}

_SCENARIO_KEY = ["study", "scenario"]


def _read_result_files(
    spark: SparkSession, data_dir: str, results_dir: str | None
) -> DataFrame:
    """Read files from ``results_dir`` (one subfolder per study) if set, otherwise from the result_files table."""
    return (
        results.read_folder(spark, results_dir)
        if results_dir
        else read_table(spark, data_dir, "result_files")
    )


def _export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the DataFrame as CSV and return it materialized to avoid reparsing the source files."""
    materialized_df = materialize(df)
    write_csv(materialized_df, folder, name)
    return materialized_df


def _explode_runs(summaries_df: DataFrame) -> DataFrame:
    selected_run_expr = as_text("members['selected_run']")
    runs_expr = as_list("members['runs']")
    projected_df = summaries_df.selectExpr(
        "path", f"{selected_run_expr} AS selected_run", "members"
    )
    return projected_df.selectExpr(
        "path", "selected_run", f"posexplode({runs_expr}) AS (run_index, run)"
    )


def collect_evaluation_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
) -> DataFrame:
    """Flatten nested training summaries into one row of metrics per run and split.

    Writes ``evaluation_results`` and the list of ``unreadable_files`` as CSV.
    """
    return evaluation_results(
        _read_result_files(spark, data_dir, results_dir),
        resolve_output_folder(spark, out_dir),
    )


def evaluation_results(files_df: DataFrame, folder: str) -> DataFrame:
    """Flatten and write the evaluation metrics in the given files. See :func:`collect_evaluation_results`."""
    summaries_df = results.parse_json_files(files_df, "training")
    runs_df = extend(
        _explode_runs(summaries_df),
        **{
            name: as_text(get_json_field("run", name))
            for name in ("run_name", "estimator", "dataset_version")
        },
        training_seconds=as_number(get_json_field("run", "training_seconds")),
    )
    evaluations_df = runs_df.selectExpr(
        "*",
        f"explode({as_object(get_json_field('run', 'evaluations'))}) AS (split, evaluation)",
    )
    metrics_df = evaluations_df.selectExpr(
        *(
            "path",
            "run_index",
            "split",
            "run_name",
            "estimator",
            "dataset_version",
            "training_seconds",
        ),
        f"{as_integral(get_json_field('evaluation', 'n_rows'))} AS n_rows",
        *alias_expressions(
            {
                name: as_number(get_json_field("evaluation", name))
                for name in ("positive_rate", "threshold", *METRICS)
            }
        ),
        "coalesce(run_name = selected_run, FALSE) AS selected",
    )
    materialized_df, _ = run_concurrently(
        files_df.sparkSession,
        lambda: _export_csv(metrics_df, folder, "evaluation_results"),
        lambda: write_csv(
            results.find_malformed_files(summaries_df), folder, "unreadable_files"
        ),
    )
    return materialized_df


def run_metrics_wide(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Pivot train, validation and test metrics into one row per run to help detect overfitting."""
    runs_df = _explode_runs(
        results.parse_json_files(
            _read_result_files(spark, data_dir, results_dir), "training"
        )
    )
    runs_df = extend(
        runs_df,
        **{split: get_json_field("run", f"evaluations.{split}") for split in SPLITS},
    )
    metric_exprs = {
        f"{split}_{metric}": as_number(get_json_field(split, metric))
        for split in SPLITS
        for metric in METRICS
    }
    wide_df = runs_df.selectExpr(
        "path",
        "run_index",
        f"{as_text(get_json_field('run', 'run_name'))} AS run_name",
        *alias_expressions(metric_exprs),
    )
    return extend(wide_df, auc_gap="train_roc_auc - validation_roc_auc")


def retraining_outcome_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
) -> DataFrame:
    """Flatten the nested records of retraining cycles into one audit table, ``retraining_outcomes``."""
    files_df = results.parse_json_files(
        _read_result_files(spark, data_dir, results_dir), "retraining"
    )
    details_expr = as_object("members['details']")
    cycles_df = files_df.selectExpr(
        "path", f"explode({details_expr}) AS (case_name, cycle)"
    )
    candidate_auc, incumbent_auc = (
        as_number(get_json_field("cycle", f"decision.{role}_holdout_metrics.roc_auc"))
        for role in ("candidate", "incumbent")
    )
    failed_criteria_expr = f"try_cast({get_json_field('cycle', 'decision.failed_criteria')} AS array<string>)"
    columns = {
        "triggered": as_boolean(get_json_field("cycle", "triggered")),
        "n_drifted": as_integral(get_json_field("cycle", "drift.n_drifted"), "int"),
        "n_schema_failures": f"coalesce(array_size({as_list(get_json_field('cycle', 'drift.schema_failures'))}), 0)",
        "decision": as_text(get_json_field("cycle", "decision.decision")),
        "failed_criteria": f"concat_ws(';', {failed_criteria_expr})",
        "promoted_version": as_text(get_json_field("cycle", "promoted_version")),
        "candidate_roc_auc": candidate_auc,
        "incumbent_roc_auc": incumbent_auc,
        "roc_auc_delta": f"{candidate_auc} - {incumbent_auc}",
        "candidate_p95_ms": as_number(
            get_json_field("cycle", "decision.candidate_latency.p95_ms")
        ),
        "error": as_text(get_json_field("cycle", "error")),
    }
    outcomes_df = cycles_df.selectExpr(
        "path", "case_name", *alias_expressions(columns)
    ).filter("triggered IS NOT NULL")
    return _export_csv(
        outcomes_df, resolve_output_folder(spark, out_dir), "retraining_outcomes"
    )


def serving_benchmarks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
) -> DataFrame:
    """Combine load-test CSV files with different schemas into one typed table, ``serving_benchmarks``."""
    benchmarks_df = results.parse_csv_files(
        _read_result_files(spark, data_dir, results_dir), "load_test", LOAD_TEST_COLUMNS
    )
    return _export_csv(
        benchmarks_df, resolve_output_folder(spark, out_dir), "serving_benchmarks"
    )


def collect_results_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
) -> DataFrame:
    """Aggregate result files into one summary per study, including a list of missing sources.

    Metrics from missing or malformed sources are null, never placeholders. Writes ``study_summaries``.
    """
    return study_summaries(
        _read_result_files(spark, data_dir, results_dir),
        resolve_output_folder(spark, out_dir),
    )


def study_summaries(files_df: DataFrame, folder: str) -> DataFrame:
    """Build and write per-study summaries from the given files. See :func:`collect_results_summary`."""
    selected_run_expr = as_text("members['selected_run']")
    probe_failed_expr = as_integral(
        get_json_field("members['overall_traffic']", "failed")
    )
    valid_json_df = results.parse_json_files(files_df, *JSON_SOURCES).filter(
        "members IS NOT NULL"
    )
    combined_df = union_by_name(
        files_df.select("study"),
        valid_json_df.selectExpr(
            "study",
            "kind",
            f"IF(kind = 'training', {selected_run_expr}, NULL) AS selected_run",
            f"IF(kind = 'rollback', {probe_failed_expr}, NULL) AS probe_failed",
        ),
        results.parse_csv_files(files_df, "load_test", LOAD_TEST_COLUMNS),
    )
    is_comparable = "server_thread_pin = 1 AND concurrency = 1 AND batch_size = 1 AND throughput_rps IS NOT NULL"
    sort_key = struct(
        {
            "slowness": "-throughput_rps",
            "unnamed": "scenario IS NULL",
            "scenario": "scenario",
        }
    )
    summaries_df = summarize(
        combined_df,
        ["study"],
        missing_sources=f"array_except({literal(JSON_SOURCES)}, collect_set(kind))",
        selected_run="max(selected_run)",
        probe_failed="max(probe_failed)",
        serving_rows="count(path)",
        total_errors="sum(requests_failed)",
        cold_start_seconds="min(cold_start_seconds)",
        any_busy_host="bool_or(host_busy_before_run)",
        best_scenario=f"min(IF({is_comparable}, {sort_key}, NULL)).scenario",
        best_rps=f"max(IF({is_comparable}, throughput_rps, NULL))",
    )
    materialized_df = materialize(summaries_df)
    write_json(materialized_df, folder, "study_summaries")
    return materialized_df


def _parse_trial_rows(files_df: DataFrame) -> DataFrame:
    return results.parse_csv_files(files_df, "drift_trials", TRIAL_COLUMNS).filter(
        "scenario IS NOT NULL"
    )


def trial_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    results_dir: str | None = None,
) -> DataFrame:
    """Summarize recorded drift trials per study and scenario, and write ``trial_summary`` as CSV."""
    summary_df = trials.compute_detection_rates(
        _parse_trial_rows(_read_result_files(spark, data_dir, results_dir)), ["study"]
    )
    write_csv(summary_df, resolve_output_folder(spark, out_dir), "trial_summary")
    return summary_df


def detection_latency_summary(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Summarize detection latency, in windows, and missed detections for each scenario with recorded trials."""
    files_df = _read_result_files(spark, data_dir, results_dir)
    delays_df = results.parse_csv_files(
        files_df,
        "drift_latency",
        {"scenario": "string", "windows_to_detection": "double"},
    )
    trial_counts_df = summarize(
        _parse_trial_rows(files_df), _SCENARIO_KEY, trials="count(1)"
    )
    return trial_counts_df.join(
        trials.summarize_delays(delays_df, _SCENARIO_KEY), _SCENARIO_KEY, "left"
    )


def unqualified_claims(
    spark: SparkSession, data_dir: str, *, results_dir: str | None = None
) -> DataFrame:
    """Scan release notes for promotional claims with no nearby negation or qualifier."""
    return claims.unqualified_claims(
        _read_result_files(spark, data_dir, results_dir).filter("kind = 'notes'"),
        ["path"],
    )
