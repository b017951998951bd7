"""Request log analysis jobs: counters, latency, load tests, traffic gaps and availability during alias switches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from sparkmon.functions.sql import literal, alias_expressions, severity
from sparkmon.income import TRAFFIC_END
from sparkmon.operators.grouping import (
    extend,
    union_by_name,
    summarize,
    with_proportions,
)
from sparkmon.operators.histograms import LATENCY_EDGES, histogram
from sparkmon.operators.intervals import (
    filter_candidate_points,
    join_overlapping,
    range_sums,
)
from sparkmon.operators.quantiles import approximate_quantiles, compute_percentiles
from sparkmon.session import run_concurrently, materialize, resolve_output_folder
from sparkmon.sources.sinks import write_csv, write_json
from sparkmon.sources.tables import read_table

__all__ = [
    "request_counters",
    "latency_histogram",
    "latency_percentiles",
    "approx_latency_percentiles",
    "latency_alerts",
    "load_test_report",
    "slow_request_trace",
    "traffic_gaps",
    "silent_models",
    "switch_continuity_report",
]

IS_ERROR = "status_code BETWEEN 400 AND 599"

_IS_SCORING_CALL = "endpoint = '/predict'"
_IS_SUCCESS = "status_code = 200"
_LATENCY_MICROS = micros_between("started_at", "ended_at")
_PERCENTILES = (50, 90, 95, 99)
_LATENCY_METRICS = [
    *(f"p{percent} / 1000 AS p{percent}_ms" for percent in _PERCENTILES),
    "maximum / 1000 AS max_ms",
    "mean / 1000 AS mean_ms",
]


@dataclass(frozen=True)
class LatencyBudgets:
    """Latency thresholds for single-record calls, in milliseconds."""

    p95_warn: float = 15.0
    p95_alert: float = 50.0
    p99_warn: float = 30.0
    p99_alert: float = 100.0


def _read_deduplicated_calls(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    """Read and deduplicate matching calls, adding latency as ``micros``. Columns are pruned before the shuffle."""
    filtered_df = read_table(spark, data_dir, "request_log").filter(condition)
    return filtered_df.selectExpr(
        "log_id", *columns, f"{_LATENCY_MICROS} AS micros"
    ).distinct()


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors by label for traffic and error dashboards."""
    labels = ["model_name", "endpoint", "method", "status_code"]
    calls_df = _read_deduplicated_calls(
        spark, data_dir, "TRUE", *labels, "coalesce(error_type, '') AS error_type"
    )
    counts_df = summarize(calls_df, [*labels, "error_type"], n_requests="count(1)")
    return extend(
        with_proportions(counts_df, ["model_name", "endpoint"], "n_requests"),
        is_error=IS_ERROR,
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative latency histogram, in seconds, of each model and endpoint."""
    keys = ["model_name", "endpoint"]
    histograms_df = summarize(
        _read_deduplicated_calls(spark, data_dir, "TRUE", *keys),
        keys,
        buckets=histogram("micros / 1e6", LATENCY_EDGES),
    )
    return histograms_df.selectExpr(*keys, "inline(buckets)").withColumnRenamed(
        "total_sum", "total_seconds"
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles of successful scoring calls per model and batch size."""
    keys = ["model_name", "batch_size"]
    calls_df = _read_deduplicated_calls(
        spark,
        data_dir,
        f"{_IS_SCORING_CALL} AND {_IS_SUCCESS}",
        "model_name",
        "coalesce(batch_size, 0) AS batch_size",
    )
    return compute_percentiles(calls_df, keys, "micros", _PERCENTILES).selectExpr(
        *keys, "n_values AS n_calls", *_LATENCY_METRICS
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per endpoint without a sort, with a rank error under 0.001."""
    keys = ["endpoint", "day"]
    quantiles_expr = approximate_quantiles(
        "micros", [percent / 100 for percent in _PERCENTILES]
    )
    daily_df = summarize(
        _read_deduplicated_calls(
            spark, data_dir, "TRUE", "endpoint", f"{utc_date('started_at')} AS day"
        ),
        keys,
        n_calls="count(1)",
        **{
            f"p{percent}": f"{quantiles_expr}[{i}]"
            for i, percent in enumerate(_PERCENTILES)
        },
        maximum="max(micros)",
        mean="avg(micros)",
    )
    return daily_df.selectExpr(*keys, "n_calls", *_LATENCY_METRICS)


def latency_alerts(
    spark: SparkSession, data_dir: str, *, budgets: LatencyBudgets = LatencyBudgets()
) -> DataFrame:
    """Check each model's hourly single-record latency against the warning and alert thresholds."""
    keys = ["model_name", "hour_start"]
    hour_expr = f"{period_start('started_at', HOUR)} AS hour_start"
    calls_df = _read_deduplicated_calls(
        spark,
        data_dir,
        f"{_IS_SCORING_CALL} AND batch_size = 1",
        "model_name",
        hour_expr,
    )
    hourly_df = compute_percentiles(calls_df, keys, "micros", [95, 99])
    hourly_df = hourly_df.selectExpr(
        *keys, "n_values AS n_calls", "p95 / 1000 AS p95_ms", "p99 / 1000 AS p99_ms"
    )
    alert_condition = f"p95_ms > {literal(budgets.p95_alert)} OR p99_ms > {literal(budgets.p99_alert)}"
    warn_condition = (
        f"p95_ms > {literal(budgets.p95_warn)} OR p99_ms > {literal(budgets.p99_warn)}"
    )
    return extend(hourly_df, severity=severity(alert_condition, warn_condition))


def load_test_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute throughput, error and latency metrics for load tests, excluding warm-up calls.

    Writes ``load_test_report`` as CSV, and ``load_test_runs`` with one JSON object per run.
    """
    keys = ["load_run", "load_scenario"]
    load_test_filter = (
        "load_run IS NOT NULL AND load_scenario IS NOT NULL AND warmup IS NOT TRUE"
    )
    stats_df = compute_percentiles(
        _read_deduplicated_calls(
            spark,
            data_dir,
            load_test_filter,
            *keys,
            "status_code",
            "batch_size",
            "started_at",
            "ended_at",
        ),
        keys,
        "micros",
        _PERCENTILES,
        ok=("sum", f"int({_IS_SUCCESS})"),
        scored=("sum", f"IF({_IS_SUCCESS}, coalesce(batch_size, 0), 0)"),
        first_start=("min", "started_at"),
        last_end=("max", "ended_at"),
    )
    duration_seconds = f"({micros_between('first_start', 'last_end')} / 1e6)"
    metric_exprs = {
        "requests_total": "n_values",
        "requests_ok": "ok",
        "requests_failed": "n_values - ok",
        "records_scored": "scored",
        "error_rate": "(n_values - ok) / n_values",
        "duration_seconds": duration_seconds,
        "throughput_rps": f"IF({duration_seconds} > 0, n_values / {duration_seconds}, NULL)",
        "records_per_second": f"IF({duration_seconds} > 0, scored / {duration_seconds}, NULL)",
    }
    folder = resolve_output_folder(spark, out_dir)
    report_df = materialize(
        stats_df.selectExpr(*keys, *alias_expressions(metric_exprs), *_LATENCY_METRICS)
    )
    runs_df = summarize(
        report_df,
        ["load_run"],
        scenarios="sort_array(collect_list(struct(* EXCEPT (load_run))))",
    )
    run_concurrently(
        spark,
        lambda: write_csv(report_df, folder, "load_test_report"),
        lambda: write_json(runs_df, folder, "load_test_runs"),
    )
    return report_df


def slow_request_trace(
    spark: SparkSession, data_dir: str, *, slower_than_ms: float = 50.0
) -> DataFrame:
    """Correlate each slow scoring call with its predictions and service events.

    Callers reuse request IDs, so a row matches a call only if it was logged between the call's start and end.
    """
    keys = ["request_id", "model_name"]
    is_slow = (
        f"{_IS_SCORING_CALL} AND {_LATENCY_MICROS} / 1000 > {literal(slower_than_ms)}"
    )
    slow_calls_df = _read_deduplicated_calls(
        spark, data_dir, is_slow, *keys, "status_code", "unix_micros(started_at) AS low"
    )
    slow_calls_df = materialize(extend(slow_calls_df, high="low + micros"))

    def aggregate_by_timestamp(table: str, **aggregations: str) -> DataFrame:
        return summarize(
            extend(read_table(spark, data_dir, table), at="unix_micros(ts)"),
            [*keys, "at"],
            **aggregations,
        )

    points_df = union_by_name(
        aggregate_by_timestamp(
            "predictions",
            n_predictions="count(1)",
            scores="CAST(sum(probability) AS decimal(38, 24))",
        ),
        aggregate_by_timestamp("service_events", n_events="count(1)"),
    )
    traces_df = range_sums(
        slow_calls_df,
        filter_candidate_points(points_df, slow_calls_df, keys),
        keys,
        "log_id",
        ["n_predictions", "n_events", "scores"],
    )
    return traces_df.selectExpr(
        *(
            "log_id",
            *keys,
            "status_code",
            "micros / 1000 AS latency_ms",
            "n_predictions",
            "n_events",
        ),
        "try_divide(double(scores), n_predictions) AS mean_probability",
    )


def traffic_gaps(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Find long gaps in each model's scoring traffic, which can indicate silent upstream failures.

    Calls are bucketed into periods of ``min_seconds``. A gap cannot fit within one period, so only each period's
    first and last call are sorted. The sort therefore scales with the time range rather than traffic volume.
    """
    calls_df = read_table(spark, data_dir, "request_log").filter(_IS_SCORING_CALL)
    periods_df = summarize(
        extend(calls_df, period=period_index("started_at", min_seconds)),
        ["model_name", "period"],
        gap_end="min(started_at)",
        last_call="max(started_at)",
    )
    lagged_df = extend(
        periods_df,
        gap_start="lag(last_call) OVER (PARTITION BY model_name ORDER BY period)",
    )
    gap_micros = micros_between("gap_start", "gap_end")
    gaps_df = lagged_df.filter(f"{gap_micros} >= {min_seconds * MICROS_PER_SECOND}")
    return gaps_df.selectExpr(
        "model_name", "gap_start", "gap_end", f"{gap_micros} / 1e6 AS gap_seconds"
    )


def silent_models(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TRAFFIC_END,
    min_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Flag models with no scoring calls, or whose last one was at least ``min_seconds`` before ``as_of``."""
    calls_df = read_table(spark, data_dir, "request_log").filter(
        f"{_IS_SCORING_CALL} AND started_at <= {timestamp_literal(as_of)}"
    )
    registered_models_df = read_table(spark, data_dir, "model_versions").select(
        "model_name"
    )
    last_calls_df = summarize(
        union_by_name(calls_df, registered_models_df),
        ["model_name"],
        last_call_at="max(started_at)",
    )
    idle_micros = micros_between("last_call_at", timestamp_literal(as_of))
    return extend(
        last_calls_df,
        silent_seconds=f"{idle_micros} / 1e6",
        silent=f"({idle_micros} < {min_seconds * MICROS_PER_SECOND}) IS NOT TRUE",
    )


def _summarize_call_outcomes(calls_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate call outcomes per group. Rows with a null status preserve their group but are not counted."""
    versioned_df = extend(
        calls_df,
        version=f"IF({_IS_SUCCESS} AND model_version != '', model_version, NULL)",
    )
    version_counts_df = summarize(
        versioned_df, [*keys, "status_code", "version"], n="count(status_code)"
    )
    status_counts_df = summarize(
        version_counts_df,
        [*keys, "status_code"],
        n="sum(n)",
        versions="collect_list(version)",
    )
    failed_count_expr = f"sum(IF({_IS_SUCCESS}, 0, n))"
    return summarize(
        status_counts_df,
        keys,
        requests="sum(n)",
        succeeded=f"sum(IF({_IS_SUCCESS}, n, 0))",
        failed=failed_count_expr,
        failure_rate=f"try_divide({failed_count_expr}, sum(n))",
        status_counts="sort_array(collect_list(struct(status_code, n)) FILTER (WHERE n > 0))",
        versions_observed="sort_array(flatten(collect_list(versions)))",
    )


def switch_continuity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report scoring failures and the model versions that served traffic during each promotion or rollback.

    Writes per-switch metrics to ``switch_traffic``, and the same metrics per model to ``overall_traffic``.
    """
    folder = resolve_output_folder(spark, out_dir)
    keys = ["action_id", "model_name", "action", "opens", "closes"]
    actions_df = read_table(spark, data_dir, "registry_actions")
    switches_df = actions_df.withColumnsRenamed(
        {"started_at": "opens", "ended_at": "closes"}
    ).select(*keys)
    # Apply the join's inferred null filters explicitly so both uses of calls_df share one shuffle.
    join_columns = ["model_name", "started_at", "ended_at"]
    scoring_filter = " AND ".join(
        [_IS_SCORING_CALL, *(f"{name} IS NOT NULL" for name in join_columns)]
    )
    calls_df = _read_deduplicated_calls(
        spark, data_dir, scoring_filter, *join_columns, "status_code", "model_version"
    )

    # Rows unioned directly from calls_df have a null action_id, so they aggregate into each model's overall metrics.
    metrics_df = materialize(
        _summarize_call_outcomes(
            union_by_name(
                switches_df,
                join_overlapping(calls_df, switches_df, ["model_name"]),
                calls_df,
            ),
            keys,
        )
    )
    per_switch_df = metrics_df.filter("action_id IS NOT NULL")
    overall_df = metrics_df.filter("action_id IS NULL").drop(
        "action_id", "action", "opens", "closes"
    )
    run_concurrently(
        spark,
        lambda: write_json(per_switch_df, folder, "switch_traffic"),
        lambda: write_json(overall_df, folder, "overall_traffic"),
    )
    return per_switch_df.drop("action", "opens", "closes")
