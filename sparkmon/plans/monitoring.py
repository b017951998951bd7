"""Jobs that load the monitoring store and compute summaries, counters and histograms of prediction traffic."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import CATEGORICAL, Feature
from sparkmon.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_literal,
    utc_date,
)
from sparkmon.functions.sql import array, literal, present, severity, struct
from sparkmon.income import INCOME_CONTRACT, TRAFFIC_END, WINDOW_ROWS
from sparkmon.operators.cells import value_counts
from sparkmon.operators.gate import AcceptanceCriteria, latency_ratio
from sparkmon.operators.grouping import (
    extend,
    union_by_name,
    summarize,
    with_proportions,
)
from sparkmon.operators.histograms import histogram
from sparkmon.operators.intervals import range_sums
from sparkmon.operators.ordered import get_latest_rows
from sparkmon.operators.quantiles import approximate_quantiles, compute_percentiles
from sparkmon.operators.scoring import VERSION_KEY
from sparkmon.plans.datasets import flag_monitoring_sample
from sparkmon.session import run_concurrently, resolve_output_folder
from sparkmon.sources.stores import MonitoringStore, read_log
from sparkmon.sources.tables import read_contract, read_table

__all__ = [
    "monitoring_summary",
    "append_monitoring_store",
    "recent_predictions",
    "prediction_counters",
    "level_counters",
    "feature_histograms",
    "approx_score_deciles",
    "approx_label_cardinality",
    "reload_failure_alerts",
    "version_latency_ratio",
]

PERIODS = {"hour": HOUR, "day": DAY, "all": None}

# Categorical features with low enough cardinality to export one counter per level.
COUNTED_FEATURES = ("sex", "race", "workclass", "relationship")

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


def monitoring_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TRAFFIC_END,
    periods: dict[str, float | None] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Summarize scores, latency, versions and failures for each registered model and period.

    ``periods`` maps a name to a lookback in seconds from ``as_of``, or to None for all time. Each log is
    scanned once for all periods. If ``store_dir`` is set, the logs are read from that monitoring store.
    """
    periods = periods or PERIODS
    starts = {
        name: None if lookback is None else as_of - timedelta(seconds=lookback)
        for name, lookback in periods.items()
    }
    period_filters = {
        f"_in{i}": f"ts >= {timestamp_literal(start)}" if start else "TRUE"
        for i, start in enumerate(starts.values())
    }
    matching_periods = present(
        f"IF({flag}, {literal(name)}, NULL)"
        for flag, name in zip(period_filters, periods, strict=True)
    )

    def aggregate_by_period(
        table: str, group_col: str, **aggregations: tuple[str, str]
    ) -> DataFrame:
        flagged = extend(
            read_log(spark, data_dir, table, store_dir).filter(
                " OR ".join(period_filters.values())
            ),
            **period_filters,
        )
        aggregations = {"n": ("sum", "1")} | aggregations
        partials = summarize(
            flagged,
            ["model_name", group_col, *period_filters],
            **{name: f"{func}({expr})" for name, (func, expr) in aggregations.items()},
        )
        partials = partials.selectExpr("*", f"explode({matching_periods}) AS period")
        return summarize(
            partials,
            ["model_name", "period", group_col],
            **{name: f"{func}({name})" for name, (func, _) in aggregations.items()},
        )

    prediction_stats = aggregate_by_period(
        "predictions",
        "model_version",
        scores=("sum", "probability"),
        lowest=("min", "probability"),
        highest=("max", "probability"),
        latency=("sum", "latency_ms"),
        timed=("sum", "int(latency_ms IS NOT NULL)"),
    )
    models = read_table(spark, data_dir, "model_versions")
    models = models.selectExpr(
        "model_name",
        "TRUE AS registered",
        f"explode({literal(list(periods))}) AS period",
    )
    n_predictions_expr = "sum(n) FILTER (WHERE model_version IS NOT NULL)"
    summary = summarize(
        union_by_name(
            models, prediction_stats, aggregate_by_period("service_events", "kind")
        ),
        ["model_name", "period"],
        n_predictions=f"coalesce({n_predictions_expr}, 0)",
        mean_probability=f"sum(scores) / {n_predictions_expr}",
        min_probability="min(lowest)",
        max_probability="max(highest)",
        mean_latency_ms="try_divide(sum(latency), sum(timed))",
        by_model_version="sort_array(collect_list(struct(model_version, n)) FILTER (WHERE model_version IS NOT NULL))",
        events="sort_array(collect_list(struct(kind, n)) FILTER (WHERE kind IS NOT NULL))",
        registered="bool_or(registered)",
    )
    return summary.filter("registered").drop("registered")


def load_store(
    spark: SparkSession,
    store_dir: str,
    prediction_batches: Iterable[DataFrame],
    event_batches: Iterable[DataFrame],
) -> DataFrame:
    """Append batches to both logs concurrently, preserving order within each, and return the store's inventory."""
    store = MonitoringStore(spark, store_dir)

    def append_batches(
        append: Callable[[DataFrame], None], batches: Iterable[DataFrame]
    ) -> None:
        for batch in batches:
            append(batch)

    run_concurrently(
        spark,
        partial(append_batches, store.log_predictions, prediction_batches),
        partial(append_batches, store.log_events, event_batches),
    )
    return store.inventory()


def append_monitoring_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load predictions and events into the append-only monitoring store, skipping those already stored."""
    predictions = read_table(spark, data_dir, "predictions")
    events = read_table(spark, data_dir, "service_events")
    return load_store(
        spark, resolve_output_folder(spark, out_dir), [predictions], [events]
    )


def recent_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    window_rows: int = WINDOW_ROWS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the latest ``window_rows`` predictions per model version, numbered from oldest to newest."""
    recent = get_latest_rows(
        read_log(spark, data_dir, "predictions", store_dir),
        VERSION_KEY,
        "id",
        window_rows,
    )
    return recent.select(
        "id",
        *VERSION_KEY,
        "row_no",
        "ts",
        "probability",
        "prediction",
        *INCOME_CONTRACT.names,
    )


def prediction_counters(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Count records and predicted classes per model version and day, with running totals."""
    daily_counts = summarize(
        extend(read_log(spark, data_dir, "predictions", store_dir), day=utc_date("ts")),
        [*VERSION_KEY, "day"],
        n_predictions="count(1)",
        n_positive="count_if(prediction = 1)",
        n_negative="count_if(prediction = 0)",
    )
    cumulative_window = "OVER (PARTITION BY model_name, model_version ORDER BY day)"
    return extend(
        daily_counts,
        positive_rate="n_positive / n_predictions",
        total_predictions=f"sum(n_predictions) {cumulative_window}",
        total_positive=f"sum(n_positive) {cumulative_window}",
    )


def _read_monitored_predictions(
    spark: SparkSession, data_dir: str, sample_rate: float
) -> DataFrame:
    """Read all predictions, or a deterministic sample to limit the cost of feature monitoring."""
    predictions = read_table(spark, data_dir, "predictions")
    return (
        predictions
        if sample_rate == 1
        else flag_monitoring_sample(predictions, sample_rate).filter("kept")
    )


def level_counters(
    spark: SparkSession, data_dir: str, *, sample_rate: float = 1.0
) -> DataFrame:
    """Count the levels of the low-cardinality categorical features in each model's traffic."""
    counts = value_counts(
        _read_monitored_predictions(spark, data_dir, sample_rate),
        INCOME_CONTRACT.select(*COUNTED_FEATURES),
        ["model_name"],
    )
    return with_proportions(
        counts.filter("level IS NOT NULL").drop("value"), ["model_name", "feature"], "n"
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, *, sample_rate: float = 1.0
) -> DataFrame:
    """Build cumulative histograms of the numeric features per model, using the contract's bucket edges."""
    numeric_features = read_contract(spark, data_dir).numeric
    buckets = array(
        histogram(feature.value(), feature.bucket_edges, feature=literal(feature.name))
        for feature in numeric_features
    )
    histograms = summarize(
        _read_monitored_predictions(spark, data_dir, sample_rate),
        ["model_name"],
        buckets=f"flatten({buckets})",
    )
    return histograms.selectExpr("model_name", "inline(buckets)").filter(
        "total_count > 0"
    )


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile boundaries of each model's scores in one pass, with a rank error under 0.001."""
    edges = approximate_quantiles(
        "probability", [decile / 10 for decile in range(1, 10)]
    )
    quantiles = summarize(
        read_table(spark, data_dir, "predictions"),
        ["model_name"],
        n_rows="count(1)",
        edges=edges,
    )
    deciles = quantiles.selectExpr(
        "model_name", "n_rows", "posexplode(edges) AS (i, edge)"
    )
    return deciles.selectExpr("model_name", "i + 1 AS decile", "n_rows", "edge")


def approx_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many metric series each candidate label would create if exported."""

    def build_cardinality_expr(label: Feature) -> str:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed = f"IF({label.value()} IS NULL, NULL, xxhash64({label.value()}))"
        n_series = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"
        return struct(
            {
                "label": literal(label.name),
                "n_values": f"count({label.value()})",
                "n_series": n_series,
            }
        )

    labels = [
        *INCOME_CONTRACT.categorical,
        Feature("model_version", CATEGORICAL),
        Feature("request_id", CATEGORICAL),
    ]
    cardinalities = summarize(
        read_table(spark, data_dir, "predictions"),
        ["model_name"],
        labels=array(map(build_cardinality_expr, labels)),
    )
    return cardinalities.selectExpr("model_name", "inline(labels)")


def reload_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    within_seconds: int = 10 * MINUTE,
    alert_from: int = 3,
) -> DataFrame:
    """Warn on every failed model reload, and alert on ``alert_from`` or more failures in a trailing window."""
    failures = read_table(spark, data_dir, "service_events").filter(
        "kind = 'model_reload_failed'"
    )
    failures = failures.selectExpr("id", "model_name", "ts", "unix_micros(ts) AS at")
    windows = failures.selectExpr(
        "id",
        "model_name",
        "ts",
        f"at - {within_seconds * MICROS_PER_SECOND - 1} AS low",
        "at AS high",
    )
    counts_by_timestamp = summarize(failures, ["model_name", "at"], n_recent="count(1)")
    rolling_counts = range_sums(
        windows, counts_by_timestamp, ["model_name"], "id", ["n_recent"]
    )
    return extend(
        rolling_counts, severity=severity(f"n_recent >= {int(alert_from)}", "TRUE")
    )


def version_latency_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Compare each version's single-record latency in live traffic with the previous version's."""
    single_record_requests = read_table(spark, data_dir, "predictions").filter(
        "batch_size = 1"
    )
    latency_percentiles = compute_percentiles(
        single_record_requests, VERSION_KEY, "latency_ms", [50, 95]
    )
    version_window = "OVER (PARTITION BY model_name ORDER BY created_at, model_version)"
    versions = read_table(spark, data_dir, "model_versions").join(
        latency_percentiles, VERSION_KEY, "left"
    )
    version_pairs = versions.selectExpr(
        *VERSION_KEY,
        f"lag(model_version) {version_window} AS incumbent_version",
        "coalesce(n_values, 0) AS n_timings",
        "p50 AS p50_ms",
        "p95 AS p95_ms",
        f"lag(p50) {version_window} AS incumbent_p50_ms",
        f"lag(p95) {version_window} AS incumbent_p95_ms",
    )
    ratios = extend(version_pairs, latency_ratio=latency_ratio("", "incumbent_")).drop(
        "incumbent_p50_ms", "incumbent_p95_ms"
    )
    return extend(
        ratios,
        too_slow=f"coalesce(latency_ratio > {literal(criteria.max_latency_ratio)}, FALSE)",
    )
