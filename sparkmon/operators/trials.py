"""Aggregations over repeated drift trials. The input has one row per ``scenario`` and ``trial``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmon.functions.sql import quote_identifiers
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.session import materialize_with_count

CONTROL_SCENARIO = "no_drift"


def compute_detection_rates(
    trials: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute each scenario's drift detection rate and its change in ROC AUC relative to the control scenario.

    A detection is a false positive when no drift is expected. Null metrics are ignored.
    """
    expect_drift = "coalesce(bool_or(expect_drift), FALSE)"
    detection_rate = "avg(int(input_drift_detected))"
    scenarios_df = summarize(
        trials,
        [*by, "scenario"],
        trials="count(1)",
        expect_drift=expect_drift,
        detection_rate=detection_rate,
        false_positive_rate=f"IF({expect_drift}, NULL, {detection_rate})",
        prediction_detection_rate="avg(int(prediction_drift_detected))",
        mean_drifted_features="avg(n_drifted_features)",
        mean_max_psi="avg(max_psi)",
        mean_roc_auc="avg(IF(scorable, roc_auc, NULL))",
        auc_delta="double(NULL)",
        all_scorable="bool_and(scorable IS TRUE)",
        **extra_aggs,
    )
    scenarios_df, n_scenarios = materialize_with_count(scenarios_df)
    control_df = scenarios_df.filter(f"scenario = '{CONTROL_SCENARIO}'").selectExpr(
        *quote_identifiers(by), "mean_roc_auc AS control_auc"
    )
    joined_df = join_lookup(scenarios_df, control_df, by, n_scenarios)
    return extend(joined_df, auc_delta="mean_roc_auc - control_auc").drop("control_auc")


def compute_detection_delays(
    trials: DataFrame, by: Sequence[str], max_windows: int
) -> DataFrame:
    """Group trials into runs of ``max_windows`` and return each run's first window that detects drift, if any."""
    runs_df = extend(
        trials,
        window_no=f"trial % {int(max_windows)} + 1",
        trial=f"trial DIV {int(max_windows)}",
    )
    return summarize(
        runs_df,
        [*by, "trial"],
        windows_to_detection="double(min(IF(input_drift_detected, window_no, NULL)))",
        max_windows="count(1)",
    )


def summarize_delays(delays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and maximum detection delay in windows, and count the runs with no detection."""
    return summarize(
        delays,
        by,
        latency_trials="count(1)",
        never_detected="count_if(windows_to_detection IS NULL)",
        mean_windows="avg(windows_to_detection)",
        max_windows="max(windows_to_detection)",
    )
