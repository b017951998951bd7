"""Drift detection and reporting for features and model scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmon.contract import NUMERIC, Feature
from sparkmon.functions.pvalues import chi_square_tail, kolmogorov_tail
from sparkmon.functions.sql import (
    array,
    quote_identifiers,
    literal,
    is_in,
    severity,
    struct,
)
from sparkmon.operators.baseline import QUANTILE_BINS, Baseline
from sparkmon.operators.cells import (
    absent,
    add_missing_features,
    per_feature_expr,
    value_counts,
)
from sparkmon.operators.comparison import Comparison
from sparkmon.operators.evaluation import DECISION_THRESHOLD
from sparkmon.operators.grouping import extend, full_outer_join, summarize
from sparkmon.session import run_concurrently, materialize_with_count

_KS_P_VALUE = kolmogorov_tail("ks_statistic", "effective_n")
_CHI_SQUARE_P_VALUE = chi_square_tail("chi_square", "(n_cells - 1)")

REPORT_COLUMNS = (
    *(
        "feature",
        "kind",
        "reference_n",
        "current_n",
        "psi",
        "statistic",
        "p_value",
        "wasserstein",
    ),
    *("reference_mean", "current_mean", "severity", "drifted"),
)


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds and settings for drift detection."""

    psi_warn: float = 0.1
    psi_alert: float = 0.25
    ks_alpha: float = 0.01
    chi2_alpha: float = 0.01
    mean_shift_warn: float = 0.1
    mean_shift_alert: float = 0.25
    n_bins: int = QUANTILE_BINS
    min_drifted_features: int = 1

    def psi_severity(self) -> str:
        """Return SQL for the severity of ``psi``. A null PSI means one side is empty and is treated as an alert."""
        return severity(
            f"psi IS NULL OR psi >= {literal(self.psi_alert)}",
            f"psi >= {literal(self.psi_warn)}",
        )

    def shift_severity(self) -> str:
        """Return SQL for the severity of ``mean_shift``. A null shift means no baseline and is treated as an alert."""
        alert = literal(self.mean_shift_alert)
        warn = literal(self.mean_shift_warn)
        return severity(
            f"mean_shift IS NULL OR mean_shift >= {alert}", f"mean_shift >= {warn}"
        )


def compare(
    reference: DataFrame | Baseline,
    current: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str] = (),
    segment_by: Sequence[str] = (),
    n_bins: int | None = QUANTILE_BINS,
    max_window_rows: int | None = None,
    **extra_aggregates: tuple[str, str],
) -> Comparison:
    """Count values in one scan per side and build a comparison of each ``by`` window with the reference.

    ``segment_by`` names columns on both sides whose groups are compared separately. A feature missing from
    ``current`` is treated as all null. ``max_window_rows`` is an upper bound on the window size, if known.
    """

    def get_or_fit_baseline() -> Baseline:
        return (
            reference
            if isinstance(reference, Baseline)
            else Baseline.fit(reference, features, segment_by, n_bins)
        )

    def count_current_values() -> tuple[DataFrame, int]:
        return materialize_with_count(
            value_counts(current, features, [*segment_by, *by], **extra_aggregates)
        )

    baseline, (counts, n_counts) = run_concurrently(
        current.sparkSession, get_or_fit_baseline, count_current_values
    )
    return Comparison(baseline, counts, n_counts, by, max_window_rows)


def stability(
    comparison: Comparison, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Return the population stability index (``psi``) and its ``severity`` per window and feature."""
    return extend(comparison.binned(), severity=thresholds.psi_severity())


def ks_tests(
    comparison: Comparison, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each numeric feature with values on both sides."""
    results = extend(comparison.distances(wasserstein=False), p_value=_KS_P_VALUE)
    return extend(results, significant=f"p_value < {literal(thresholds.ks_alpha)}")


def chi_square_tests(comparison: Comparison) -> DataFrame:
    """Run a chi-square homogeneity test on each categorical feature with values on both sides."""
    results = comparison.binned().filter("binning IS NULL AND chi_square IS NOT NULL")
    return extend(results, statistic="chi_square", p_value=_CHI_SQUARE_P_VALUE)


def feature_report(
    comparison: Comparison,
    thresholds: DriftThresholds = DriftThresholds(),
    verdict_only: bool = False,
) -> DataFrame:
    """Return all statistics, the ``severity`` and the ``drifted`` flag per window and feature.

    Drift requires both a high PSI and a significant test: on large windows the test alone flags harmless
    shifts, and on small ones the PSI alone flags noise. A feature with no reference values counts as
    drifted; one with no current values is handled as a schema failure instead. ``verdict_only`` skips
    the Wasserstein distance and any p-values that cannot affect ``drifted``.
    """
    is_numeric = is_in(
        "feature", [f.name for f in comparison.baseline.features if f.is_numeric]
    )
    is_high_psi = f"psi >= {literal(thresholds.psi_alert)}"
    report = extend(
        comparison.everything(wasserstein=not verdict_only),
        kind=per_feature_expr(
            comparison.baseline.features, lambda feature: literal(feature.kind)
        ),
        test=f"IF({is_numeric}, 'ks', 'chi2')",
        statistic=f"IF({is_numeric}, ks_statistic, chi_square)",
        current_mean="IF(reference_n > 0, current_mean, NULL)",
        n_pooled=f"IF({is_numeric}, NULL, n_pooled)",
        severity=thresholds.psi_severity(),
        p_value=f"IF({is_high_psi if verdict_only else 'TRUE'}, IF({is_numeric}, {_KS_P_VALUE}, {_CHI_SQUARE_P_VALUE}), NULL)",
    )
    alpha = f"IF({is_numeric}, {literal(thresholds.ks_alpha)}, {literal(thresholds.chi2_alpha)})"
    report = extend(
        report,
        drifted=f"current_n > 0 AND (reference_n = 0 OR ({is_high_psi} AND p_value < {alpha}))",
    )
    return report.drop("ks_statistic", "chi_square", "n_levels", "n_cells")


def window_verdicts(
    report: DataFrame,
    comparison: Comparison,
    thresholds: DriftThresholds = DriftThresholds(),
    /,
    **extra_aggregates: str,
) -> DataFrame:
    """Aggregate a feature report to one row per window. Any null feature value counts as a schema failure and as drift."""
    feature_names = literal([feature.name for feature in comparison.baseline.features])
    summary = summarize(
        report,
        comparison.by,
        current_rows="coalesce(max(n_rows), 0)",
        n_features="count_if(current_n > 0)",
        n_drifted="count_if(drifted)",
        # An empty window has no report rows, so every feature counts as a schema failure.
        n_schema_failures=f"size({feature_names}) - count_if(n_null = 0)",
        drifted_features=f"array_intersect({feature_names}, collect_list(feature) FILTER (WHERE drifted))",
        max_psi="coalesce(max(psi), 0)",
        mean_psi="coalesce(avg(psi), 0)",
        **extra_aggregates,
    )
    return extend(
        summary,
        drift_detected=f"n_drifted >= {thresholds.min_drifted_features} OR n_schema_failures > 0",
    )


def _schema_failure_expr(
    feature: str, n_rows: str, n_null: str, missing_columns: Sequence[str]
) -> str:
    """Return a SQL struct describing the schema failure of a feature that has nulls or is in ``missing_columns``."""
    is_missing = is_in(feature, missing_columns)
    return struct(
        {
            "feature": feature,
            "failure": f"IF({is_missing}, 'missing_column', 'null_values')",
            "n_rows": n_rows,
            "n_null": f"IF({is_missing}, NULL, {n_null})",
            "null_rate": f"IF({is_missing}, NULL, coalesce(try_divide({n_null}, {n_rows}), 1))",
            "testable": f"{n_null} < {n_rows}",
        }
    )


def report_json(
    features: Sequence[Feature], missing_columns: Sequence[str] = ()
) -> str:
    """Return an aggregate for :func:`window_verdicts` that serializes a window's statistics and schema failures to JSON."""
    failures = f"collect_list({_schema_failure_expr('feature', 'n_rows', 'n_null', missing_columns)}) FILTER (WHERE n_null > 0)"
    empty_window_failures = f"transform({literal([f.name for f in features])}, name -> {_schema_failure_expr('name', '0L', '0L', missing_columns)})"
    fields = {
        "features": f"collect_list(struct({', '.join(REPORT_COLUMNS)}, test, n_pooled)) FILTER (WHERE current_n > 0)",
        "schema_failures": f"IF(count(1) = 0, {empty_window_failures}, {failures})",
    }
    return f"to_json({struct({name: f'sort_array({array_expr})' for name, array_expr in fields.items()})})"


def schema_failures(
    current: DataFrame, features: Sequence[Feature], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per window and feature whose column is missing or contains nulls."""
    failures = array(
        _schema_failure_expr(
            literal(f.name),
            "count(1)",
            f"(count(1) - count({f.value()}))",
            absent(current, features),
        )
        for f in features
    )
    windows = summarize(add_missing_features(current, features), by, failures=failures)
    return windows.selectExpr(*quote_identifiers(by), "inline(failures)").filter(
        "n_null > 0 OR NOT testable"
    )


def mean_shift(reference_mean: str, current_mean: str) -> str:
    """Return SQL for the absolute change in mean relative to the reference mean; null if that is null or zero."""
    return f"try_divide(abs({current_mean} - {reference_mean}), {reference_mean})"


def score_drift(
    reference: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    segment_by: Sequence[str] = (),
    thresholds: DriftThresholds = DriftThresholds(),
    score: str = "probability",
) -> DataFrame:
    """Detect drift in model scores. No labels are required.

    ``shape_drift`` applies the feature drift rule to the scores. ``level_drift`` checks the mean, which catches
    class balance changes that barely affect the distribution's shape. Both are true if there is no reference data.
    """
    comparison = compare(
        reference, current, [Feature(score, NUMERIC)], by, segment_by, thresholds.n_bins
    )
    positive_rate = f"sum(IF(value >= {literal(DECISION_THRESHOLD)}, n, 0)) / sum(IF(value IS NULL, NULL, n))"
    keys = [*comparison.by, "feature"]
    baseline = comparison.baseline
    report = full_outer_join(
        keys,
        comparison.everything(wasserstein=False),
        summarize(comparison.counts, keys, current_positive_rate=positive_rate),
    ).join(
        summarize(
            baseline.counts, baseline.keys, reference_positive_rate=positive_rate
        ),
        baseline.keys,
        "left",
    )
    report = extend(
        report,
        p_value=_KS_P_VALUE,
        current_mean="IF(reference_n > 0, current_mean, NULL)",
        current_positive_rate="IF(reference_n > 0, current_positive_rate, NULL)",
        mean_shift=mean_shift("reference_mean", "current_mean"),
    )
    shape_drift = f"psi IS NULL OR (psi >= {literal(thresholds.psi_alert)} AND p_value < {literal(thresholds.ks_alpha)})"
    level_drift = (
        f"mean_shift IS NULL OR mean_shift >= {literal(thresholds.mean_shift_alert)}"
    )
    return report.selectExpr(
        *quote_identifiers(comparison.by),
        *(
            "psi",
            "ks_statistic",
            "p_value",
            "reference_mean",
            "current_mean",
            "mean_shift",
        ),
        *("reference_positive_rate", "current_positive_rate"),
        f"{shape_drift} AS shape_drift",
        f"{level_drift} AS level_drift",
        f"{shape_drift} OR {level_drift} AS drifted",
    )
