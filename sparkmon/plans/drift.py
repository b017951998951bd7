"""Detect drift in serving traffic: feature drift against development data, score drift against a baseline period.

If ``store_dir`` is set, jobs read traffic from that monitoring store. ``baseline_dir`` points to a baseline
saved by :func:`drift_baseline_bins`, which avoids scanning the development data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract, Feature
from sparkmon.functions.clock import timestamp_literal, utc_date
from sparkmon.functions.sql import literal
from sparkmon.income import (
    BASELINE_END,
    DEVELOPMENT_FILTER,
    INCOME_CONTRACT,
    WINDOW_ROWS,
)
from sparkmon.operators import drift
from sparkmon.operators.baseline import QUANTILE_BINS, Baseline
from sparkmon.operators.cells import absent
from sparkmon.operators.comparison import Comparison
from sparkmon.operators.drift import DriftThresholds
from sparkmon.operators.grouping import extend, full_outer_join, summarize
from sparkmon.operators.level_codes import LevelCodes
from sparkmon.operators.ordered import get_latest_rows, add_row_index
from sparkmon.operators.scoring import VERSION_KEY
from sparkmon.session import materialize, resolve_output_folder
from sparkmon.sources.fitted import load_baseline, save_baseline
from sparkmon.sources.stores import MonitoringStore, read_log
from sparkmon.sources.tables import read_with_inferred_schema, read_table

__all__ = [
    "daily_drift_report",
    "daily_drift_verdict",
    "drift_baseline_bins",
    "numeric_psi",
    "categorical_psi",
    "ks_wasserstein",
    "ks_test",
    "chi_square_test",
    "schema_failures",
    "score_drift",
    "recent_window_drift",
    "psi_matrix",
    "windows_to_first_alert",
]

_DEFAULT_THRESHOLDS = DriftThresholds()


def load_reference(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature],
    baseline_dir: str | None = None,
) -> DataFrame | Baseline:
    """Load the saved baseline if ``baseline_dir`` is set, otherwise the development data."""
    if baseline_dir:
        return load_baseline(spark, baseline_dir, features)
    return read_table(spark, data_dir, "respondents").filter(DEVELOPMENT_FILTER)


def read_raw_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    """Read predictions with their actual stored schema."""
    if store_dir:
        return read_log(spark, data_dir, "predictions", store_dir)
    return read_with_inferred_schema(spark, data_dir, "predictions")


def build_drift_records(
    report: DataFrame,
    comparison: Comparison,
    thresholds: DriftThresholds,
    missing_features: Sequence[str] = (),
) -> DataFrame:
    """Build one monitoring store record per window, with the verdict, thresholds and full ``report`` as JSON."""
    report_expr = drift.report_json(comparison.baseline.features, missing_features)
    return extend(
        drift.window_verdicts(report, comparison, thresholds, report=report_expr),
        reference_rows=literal(comparison.baseline.n_rows),
        thresholds=literal(json.dumps(asdict(thresholds))),
    )


def _add_day_column(traffic: DataFrame) -> DataFrame:
    return extend(traffic, day=utc_date("ts"))


def _compare_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    baseline_dir: str | None,
    features: Sequence[Feature],
    n_bins: int | None = QUANTILE_BINS,
) -> Comparison:
    reference = load_reference(spark, data_dir, features, baseline_dir)
    traffic = _add_day_column(read_log(spark, data_dir, "predictions", store_dir))
    return drift.compare(reference, traffic, features, ["day"], n_bins=n_bins)


def daily_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    contract: Contract = INCOME_CONTRACT,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Report per-feature drift between each day's traffic and the development data.

    Stores one record per day in ``drift_reports`` with the verdict, the thresholds and a JSON report that lists
    statistics and schema failures separately. If late-arriving data changes a day, its record is superseded.
    """
    if baseline_dir:
        reference = load_baseline(spark, baseline_dir, contract.features)
    else:
        reference = read_with_inferred_schema(spark, data_dir, "respondents").filter(
            DEVELOPMENT_FILTER
        )
    traffic = _add_day_column(read_raw_predictions(spark, data_dir, store_dir))
    comparison = drift.compare(
        reference, traffic, contract.features, ["day"], n_bins=thresholds.n_bins
    )
    report = materialize(drift.feature_report(comparison, thresholds))
    drift_records = build_drift_records(
        report, comparison, thresholds, absent(traffic, contract.features)
    )
    MonitoringStore(spark, resolve_output_folder(spark, out_dir)).log_drift_reports(
        drift_records
    )
    return report.filter("current_n > 0").select("day", *drift.REPORT_COLUMNS)


def daily_drift_verdict(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return one drift verdict per day, used to trigger retraining."""
    comparison = _compare_daily_traffic(
        spark,
        data_dir,
        store_dir,
        baseline_dir,
        INCOME_CONTRACT.features,
        thresholds.n_bins,
    )
    report = drift.feature_report(comparison, thresholds, verdict_only=True)
    verdicts = drift.window_verdicts(report, comparison, thresholds)
    return verdicts.selectExpr(
        "day",
        f"bigint({comparison.baseline.n_rows}) AS reference_rows",
        "* EXCEPT (day)",
    )


def drift_baseline_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_bins: int = QUANTILE_BINS,
) -> DataFrame:
    """Compute the baseline bins and proportions for numeric drift from the development data.

    Saves the full ``baseline``, including categorical features, for later drift checks.
    """
    baseline = Baseline.fit(
        load_reference(spark, data_dir, INCOME_CONTRACT.features),
        INCOME_CONTRACT.features,
        n_bins=n_bins,
    )
    save_baseline(baseline, f"{resolve_output_folder(spark, out_dir)}/baseline")
    return baseline.bins()


def numeric_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the daily population stability index (PSI) for each numeric feature."""
    comparison = _compare_daily_traffic(
        spark,
        data_dir,
        store_dir,
        baseline_dir,
        INCOME_CONTRACT.numeric,
        thresholds.n_bins,
    )
    psi_df = drift.stability(comparison, thresholds)
    return psi_df.filter("psi IS NOT NULL").select(
        "day", "feature", "binning", "psi", "severity"
    )


def categorical_psi(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the daily population stability index (PSI) for each categorical feature."""
    psi_df = drift.stability(
        _compare_daily_traffic(
            spark, data_dir, store_dir, baseline_dir, INCOME_CONTRACT.categorical
        ),
        thresholds,
    )
    return psi_df.filter("psi IS NOT NULL").select(
        "day", "feature", "n_levels", "psi", "severity"
    )


def ks_wasserstein(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the daily Kolmogorov-Smirnov statistic and Wasserstein distance for each numeric feature."""
    distances = _compare_daily_traffic(
        spark, data_dir, store_dir, baseline_dir, INCOME_CONTRACT.numeric, n_bins=None
    ).distances()
    return distances.select(
        "day",
        "feature",
        "reference_n",
        "current_n",
        "ks_statistic",
        "wasserstein",
        "reference_mean",
        "current_mean",
    )


def ks_test(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a daily Kolmogorov-Smirnov test of each numeric feature against its training distribution."""
    results = drift.ks_tests(
        _compare_daily_traffic(
            spark,
            data_dir,
            store_dir,
            baseline_dir,
            INCOME_CONTRACT.numeric,
            n_bins=None,
        ),
        thresholds,
    )
    return results.select(
        "day", "feature", "ks_statistic", "effective_n", "p_value", "significant"
    )


def chi_square_test(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a daily chi-square test of each categorical feature against the training data, pooling rare levels."""
    results = drift.chi_square_tests(
        _compare_daily_traffic(
            spark, data_dir, store_dir, baseline_dir, INCOME_CONTRACT.categorical
        )
    )
    return results.select(
        "day", "feature", "n_cells", "n_pooled", "statistic", "p_value"
    )


def schema_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    contract: Contract = INCOME_CONTRACT,
    store_dir: str | None = None,
) -> DataFrame:
    """Report features that are missing or contain nulls in each day's traffic, separately from statistical drift."""
    return drift.schema_failures(
        _add_day_column(read_raw_predictions(spark, data_dir, store_dir)),
        contract.features,
        ["day"],
    )


def score_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_end: datetime = BASELINE_END,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    store_dir: str | None = None,
) -> DataFrame:
    """Detect shape or location shifts in each model's daily score distribution relative to its baseline period."""
    traffic = _add_day_column(read_log(spark, data_dir, "predictions", store_dir))
    in_baseline = f"ts < {timestamp_literal(baseline_end)}"
    return drift.score_drift(
        traffic.filter(in_baseline),
        traffic.filter(f"NOT ({in_baseline})"),
        ["day"],
        ["model_name"],
        thresholds,
    )


def recent_window_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    window_rows: int = WINDOW_ROWS,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Measure feature drift between each model's latest ``window_rows`` predictions and the development data."""
    latest_df = get_latest_rows(
        read_log(spark, data_dir, "predictions", store_dir),
        ["model_name"],
        "id",
        window_rows,
    )
    reference = load_reference(spark, data_dir, INCOME_CONTRACT.features, baseline_dir)
    comparison = drift.compare(
        reference,
        latest_df,
        INCOME_CONTRACT.features,
        ["model_name"],
        n_bins=thresholds.n_bins,
    )
    return drift.stability(comparison, thresholds).selectExpr(
        "model_name",
        "feature",
        "n_rows AS window_rows",
        "n_null / n_rows AS null_rate",
        "psi",
        "severity",
    )


def psi_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Pivot PSI for a heat map, with one row per served model version and one column per feature."""
    traffic = read_log(spark, data_dir, "predictions", store_dir)
    reference = load_reference(spark, data_dir, INCOME_CONTRACT.features, baseline_dir)
    psi_df = drift.stability(
        drift.compare(reference, traffic, INCOME_CONTRACT.features, VERSION_KEY)
    )
    pivot_exprs = {
        name: f"max(IF(feature = {literal(name)}, psi, NULL))"
        for name in INCOME_CONTRACT.names
    }
    return summarize(psi_df, VERSION_KEY, n_rows="max(n_rows)", **pivot_exprs)


def windows_to_first_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    window_rows: int = WINDOW_ROWS,
    thresholds: DriftThresholds = _DEFAULT_THRESHOLDS,
    baseline_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Replay each model's traffic in count-based tumbling windows and find the first window with a drift alert."""
    traffic = read_log(spark, data_dir, "predictions", store_dir)
    keys = ["model_name", "window_no"]
    reference = load_reference(spark, data_dir, INCOME_CONTRACT.features, baseline_dir)
    baseline = (
        reference
        if baseline_dir
        else Baseline.fit(reference, INCOME_CONTRACT.features, n_bins=thresholds.n_bins)
    )
    # Encode categorical levels first: indexing shuffles every row, and level strings dominate the row size.
    level_codes = LevelCodes.of(baseline)
    indexed_df = level_codes.decode(
        add_row_index(level_codes.encode(traffic), ["model_name"], "id")
    )
    windowed_df = extend(indexed_df, window_no=f"place DIV {int(window_rows)} + 1")
    comparison = drift.compare(
        baseline,
        windowed_df,
        INCOME_CONTRACT.features,
        keys,
        max_window_rows=window_rows,
        last_id=("max", "id"),
    )
    report = drift.feature_report(comparison, thresholds, verdict_only=True)
    verdicts = full_outer_join(
        keys,
        drift.window_verdicts(report, comparison, thresholds),
        summarize(comparison.counts, keys, last_id="max(last_id)"),
    )
    verdicts = materialize(
        verdicts.selectExpr(
            *keys,
            "current_rows AS window_rows",
            "last_id",
            "max_psi",
            "drift_detected AS alert",
        )
    )
    first_alerts = summarize(
        verdicts.filter("alert"), ["model_name"], first_alert="min(window_no)"
    )
    return verdicts.join(first_alerts, "model_name", "left")
