"""Windowed summaries and alerts over the logs. Late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    period_index,
    period_start,
)
from sparkmon.functions.sql import literal, severity
from sparkmon.income import BASELINE_END
from sparkmon.operators.drift import DriftThresholds, mean_shift
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.histograms import SCORE_EDGES, histogram
from sparkmon.operators.ordered import Ordering, max_before, add_window_aggregates
from sparkmon.operators.scoring import VERSION_KEY
from sparkmon.plans.traffic import IS_ERROR
from sparkmon.session import resolve_output_folder
from sparkmon.sources.increments import AppendTable, IdRangePartitioning, KeyedTable
from sparkmon.sources.stores import unseen
from sparkmon.streaming.job import WINDOW_PARTITION, TriggerConfig

__all__ = [
    "stream_prediction_summary",
    "stream_event_counts",
    "stream_score_histogram",
    "stream_score_shift_alerts",
    "stream_error_rate",
    "stream_late_rows",
]


def stream_prediction_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_seconds: int = HOUR,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``prediction_summary``: score and latency statistics per model version and window (hourly by default)."""
    keys = ["window_start", *VERSION_KEY]
    aggregates = summarize(
        extend(
            pace.read(spark, data_dir, "predictions"),
            window_start=period_start("ts", window_seconds),
        ),
        keys,
        n_predictions="count(1)",
        n_positive="count_if(prediction = 1)",
        mean_probability="avg(probability)",
        min_probability="min(probability)",
        max_probability="max(probability)",
        mean_latency_ms="avg(latency_ms)",
    )
    return pace.keep_current(
        aggregates, resolve_output_folder(spark, out_dir), "prediction_summary", keys
    )


def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_seconds: int = 5 * MINUTE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``event_counts``: service failure counts per kind and window (five minutes by default)."""
    keys = ["window_start", "kind"]
    aggregates = summarize(
        extend(
            pace.read(spark, data_dir, "service_events"),
            window_start=period_start("ts", window_seconds),
        ),
        keys,
        n_events="count(1)",
        n_server_errors="count_if(status_code BETWEEN 500 AND 599)",
        last_ts="max(ts)",
    )
    return pace.keep_current(
        aggregates, resolve_output_folder(spark, out_dir), "event_counts", keys
    )


def stream_score_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``score_histograms`` per model version, the earliest drift signal available without labels."""
    predictions = pace.read(spark, data_dir, "predictions")
    histograms = summarize(
        predictions, VERSION_KEY, buckets=histogram("probability", SCORE_EDGES)
    )
    stored_histograms = pace.keep_current(
        histograms,
        resolve_output_folder(spark, out_dir),
        "score_histograms",
        VERSION_KEY,
    )
    return stored_histograms.selectExpr(*VERSION_KEY, "inline(buckets)")


def stream_score_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline_end: datetime = BASELINE_END,
    window_seconds: int = 6 * HOUR,
    thresholds: DriftThresholds = DriftThresholds(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``score_shift_alerts``: the shift in each model's mean score relative to its baseline period.

    The baseline is an extra group in the same aggregation, with a null ``window_start``. When a late row
    changes the baseline, all windows for that model are recomputed.
    """
    folder = resolve_output_folder(spark, out_dir)
    keys = ["model_name", "window_start"]
    alerts_schema = """model_name string, window_start timestamp, n_predictions bigint, baseline_mean double,
        current_mean double, mean_shift double, severity string"""
    alerts_table = KeyedTable(
        spark, f"{folder}/score_shift_alerts", alerts_schema, keys, WINDOW_PARTITION
    )

    def update_alerts(means_table: KeyedTable, batch_id: int) -> None:
        updates = means_table.increment(batch_id)
        all_means = means_table.read()
        is_baseline = "window_start IS NULL"
        means_with_new_baseline = all_means.join(
            updates.filter(is_baseline), "model_name", "left_semi"
        )
        affected_windows = (
            updates.unionByName(means_with_new_baseline)
            .filter(f"NOT {is_baseline}")
            .distinct()
        )
        baselines = all_means.filter(is_baseline).selectExpr(
            "model_name", "current_mean AS baseline_mean"
        )
        joined = affected_windows.join(baselines, "model_name", "left")
        shifts = extend(joined, mean_shift=mean_shift("baseline_mean", "current_mean"))
        alerts_table.upsert(
            extend(shifts, severity=thresholds.shift_severity()), batch_id
        )

    window_expr = f"IF(ts < {timestamp_literal(baseline_end)}, NULL, {period_start('ts', window_seconds)})"
    predictions = extend(
        pace.read(spark, data_dir, "predictions"), window_start=window_expr
    )
    means = summarize(
        predictions, keys, n_predictions="count(1)", current_mean="avg(probability)"
    )
    pace.keep_current(means, folder, "mean_scores", keys, then=update_alerts)
    return alerts_table.read()


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_minutes: int = 5,
    warn_above: float = 0.01,
    alert_above: float = 0.05,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``error_rates``: the service error rate over sliding windows with a one-minute slide.

    Processed request ids are stored in a table, so duplicates are dropped regardless of delay and without
    streaming state. Requests are pre-aggregated per minute before being exploded into their windows.
    """
    folder = resolve_output_folder(spark, out_dir)
    request_schema = "log_id bigint, minute bigint, is_error boolean"
    processed_table = AppendTable(
        spark, f"{folder}/counted_calls", request_schema, IdRangePartitioning("log_id")
    )
    rates_schema = "window_start timestamp, n_requests bigint, n_errors bigint, error_rate double, severity string"
    rates_table = KeyedTable(
        spark, f"{folder}/error_rates", rates_schema, ["window_start"], WINDOW_PARTITION
    )

    def update_error_rates(batch_df: DataFrame, batch_id: int) -> None:
        processed_table.append(
            unseen(batch_df.distinct(), processed_table, "log_id"), batch_id
        )
        minute_counts = summarize(
            processed_table.increment(batch_id),
            ["minute"],
            n_requests="count(1)",
            n_errors="count_if(is_error)",
        )
        exploded_counts = minute_counts.selectExpr(
            "*", f"explode(sequence(minute - {window_minutes - 1}, minute)) AS start"
        )
        deltas = summarize(
            extend(
                exploded_counts, window_start=f"timestamp_seconds(start * {MINUTE})"
            ),
            ["window_start"],
            n_requests="sum(n_requests)",
            n_errors="sum(n_errors)",
        )
        totals = extend(
            rates_table.added_to(deltas, batch_id), error_rate="n_errors / n_requests"
        )
        severity_expr = severity(
            f"error_rate > {literal(alert_above)}",
            f"error_rate > {literal(warn_above)}",
        )
        rates_table.upsert(extend(totals, severity=severity_expr), batch_id)

    requests = pace.read(spark, data_dir, "request_log")
    requests = requests.selectExpr(
        "log_id",
        f"{period_index('started_at', MINUTE)} AS minute",
        f"{IS_ERROR} AS is_error",
    )
    pace.run(requests, folder, "error_rates", update_error_rates)
    return rates_table.read()


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff_seconds: int = 10 * MINUTE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``lateness``: the number of records per model that a watermark would have dropped.

    A row's lateness is how far its event time lags the maximum event time of the model's previously
    received rows. Within a batch, ids define the arrival order.
    """
    folder = resolve_output_folder(spark, out_dir)
    lateness_schema = "model_name string, n_rows bigint, n_late bigint, max_lateness bigint, at bigint"
    lateness_table = KeyedTable(
        spark, f"{folder}/lateness", lateness_schema, ["model_name"]
    )

    def update_lateness(batch_df: DataFrame, batch_id: int) -> None:
        # A model's stored row has a null id, so it sorts first and carries the maximum event time forward.
        rows = union_by_name(batch_df, lateness_table.read(before=batch_id))
        rows = add_window_aggregates(
            rows,
            ["model_name"],
            Ordering.of(batch_df, ["model_name"], "id"),
            latest=max_before("at"),
        )
        totals = summarize(
            extend(rows, lateness="greatest(latest - at, 0)"),
            ["model_name"],
            n_rows="sum(coalesce(n_rows, 1))",
            n_late=f"sum(coalesce(n_late, int(lateness > {cutoff_seconds * MICROS_PER_SECOND})))",
            max_lateness="max(coalesce(max_lateness, lateness))",
            at="max(at)",
            arrived="count(id)",
        )
        lateness_table.upsert(totals.filter("arrived > 0"), batch_id)

    predictions = pace.read(spark, data_dir, "predictions").selectExpr(
        "id", "model_name", "unix_micros(ts) AS at"
    )
    pace.run(predictions, folder, "lateness", update_lateness)
    return lateness_table.read().selectExpr(
        "model_name",
        "n_rows",
        "n_late",
        "n_late / n_rows AS late_rate",
        "max_lateness / 1e6 AS max_lateness_seconds",
    )
