"""Jobs that apply seeded perturbations to the holdout data and evaluate the drift detector on them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Contract
from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import literal
from sparkmon.income import (
    DEVELOPMENT_FILTER,
    HOLDOUT_FILTER,
    INCOME_CONTRACT,
    SEED,
    WINDOW_ROWS,
)
from sparkmon.operators import drift, trials
from sparkmon.operators.drift import DriftThresholds
from sparkmon.operators.evaluation import window_quality
from sparkmon.operators.grouping import (
    extend,
    full_outer_join,
    union_by_name,
    summarize,
)
from sparkmon.operators.ordered import add_row_index
from sparkmon.operators.sampling import sample_windows
from sparkmon.operators.scenarios import SCENARIOS, Scenario, scenario
from sparkmon.plans.datasets import read_valid_respondents
from sparkmon.plans.serving import ModelChoice
from sparkmon.session import run_concurrently, materialize, resolve_output_folder
from sparkmon.sources.sinks import records, write_csv, write_table
from sparkmon.sources.tables import read_contract, read_table

__all__ = [
    "trial_windows",
    "perturb_small_drift",
    "perturb_large_drift",
    "perturb_missing_feature",
    "perturb_concept_shift",
    "perturb_covariate_shift",
    "perturb_prior_shift",
    "scenario_psi_matrix",
    "drift_detector_experiment",
]

N_TRIALS = 30
FIRST_TRIAL_SEED = 10_000
WINDOWS_PER_REPLAY = 10

_TRIAL_KEY = ["scenario", "trial"]
_TRIAL_DRAWS = RandomStream("record_id", "seed")


def build_scenario_catalog(spark: SparkSession) -> DataFrame:
    """Return one row per scenario with its kind, description and whether drift is expected."""
    rows = [
        {
            "scenario": s.name,
            "kind": s.kind,
            "expect_drift": s.expect_drift,
            "description": s.description,
        }
        for s in SCENARIOS
    ]
    return records(
        spark,
        rows,
        "scenario string, kind string, expect_drift boolean, description string",
    )


def _sample_trial_windows(df: DataFrame, n_trials: int, window_rows: int) -> DataFrame:
    seeds = range(FIRST_TRIAL_SEED, FIRST_TRIAL_SEED + n_trials)
    return extend(
        sample_windows(df, "record_id", seeds, window_rows),
        trial=f"seed - {FIRST_TRIAL_SEED}",
    )


def _changed(
    rows: DataFrame, draws: RandomStream, by: Sequence[str], change: Scenario
) -> DataFrame:
    return extend(
        change.window(change.annotate(rows, draws, by)), scenario=literal(change.name)
    )


def _apply_all_scenarios(
    rows: DataFrame, draws: RandomStream, by: Sequence[str] = ()
) -> DataFrame:
    """Apply each scenario and union the results. Columns dropped by a scenario are null in its rows."""
    return union_by_name(
        *run_concurrently(
            rows.sparkSession,
            *(partial(_changed, rows, draws, by, s) for s in SCENARIOS),
        )
    )


def trial_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scenario_name: str = "no_drift",
    n_trials: int = N_TRIALS,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Sample seeded windows of holdout rows. Unperturbed windows are the control for false alarms.

    Writes ``trial_windows`` with the named scenario applied, and the ``scenarios`` catalog.
    """
    change = scenario(scenario_name)
    folder = resolve_output_folder(spark, out_dir)
    windows = _sample_trial_windows(
        read_table(spark, data_dir, "respondents").filter(HOLDOUT_FILTER),
        n_trials,
        window_rows,
    )
    run_concurrently(
        spark,
        lambda: write_table(
            _changed(windows, _TRIAL_DRAWS, ["trial"], change), folder, "trial_windows"
        ),
        lambda: write_csv(build_scenario_catalog(spark), folder, "scenarios"),
    )
    indexed = add_row_index(
        windows, ["trial"], "record_id", n_rows=n_trials * window_rows
    )
    return indexed.selectExpr("trial", "int(place + 1) AS slot", "seed", "record_id")


def _perturb(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    scenario_name: str,
    seed: int,
) -> DataFrame:
    """Apply a scenario to all holdout rows, write the result under its name and return the annotated rows."""
    change = scenario(scenario_name)
    annotated = change.annotate(
        read_table(spark, data_dir, "respondents").filter(HOLDOUT_FILTER),
        RandomStream("record_id", seed),
    )
    write_table(
        change.window(annotated), resolve_output_folder(spark, out_dir), scenario_name
    )
    return annotated


def perturb_small_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Create a slightly shifted copy of the holdout data that should not trigger the drift detector."""
    perturbed = _perturb(spark, data_dir, out_dir, "small_drift", seed)
    return perturbed.select(
        "record_id", "age", "original_hours", "hours_per_week", "chosen"
    )


def perturb_large_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Create a strongly shifted and reweighted copy of the holdout data that must trigger the drift detector."""
    perturbed = _perturb(spark, data_dir, out_dir, "large_drift", seed)
    return perturbed.select(
        "record_id", "age", "hours_per_week", "capital_gain", "weight", "copies"
    )


def perturb_missing_feature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Simulate an upstream failure in the holdout data by dropping one column and partly nulling another."""
    return _perturb(spark, data_dir, out_dir, "missing_feature", seed).drop(
        "extract_id", "role"
    )


def perturb_concept_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Regenerate the holdout labels from a different rule, a concept drift that input monitoring cannot detect."""
    return _perturb(spark, data_dir, out_dir, "performance_drift", seed).select(
        "record_id", "probability", "income"
    )


def perturb_covariate_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Create a copy of the holdout data with higher education levels and a much higher self-employment rate."""
    perturbed = _perturb(spark, data_dir, out_dir, "covariate_shift", seed)
    return perturbed.select("record_id", "education_num", "weight", "copies")


def perturb_prior_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Rebalance the holdout data to a 50% positive rate by resampling within each class."""
    perturbed = _perturb(spark, data_dir, out_dir, "prior_shift", seed)
    return perturbed.select("record_id", "income", "expected_copies", "copies")


def scenario_psi_matrix(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return each feature's PSI over the full holdout set, pivoted to one column per scenario."""
    respondents = read_table(spark, data_dir, "respondents")
    perturbed = _apply_all_scenarios(
        materialize(respondents.filter(HOLDOUT_FILTER)), RandomStream("record_id", seed)
    )
    stability = drift.stability(
        drift.compare(
            respondents.filter(DEVELOPMENT_FILTER),
            perturbed,
            INCOME_CONTRACT.features,
            ["scenario"],
        )
    )
    pivot_exprs = {
        s.name: f"max(IF(scenario = {literal(s.name)}, psi, NULL))" for s in SCENARIOS
    }
    return summarize(stability, ["feature"], **pivot_exprs)


def _evaluate_windows(
    reference: DataFrame,
    windows: DataFrame,
    contract: Contract,
    thresholds: DriftThresholds,
    folder: str,
) -> DataFrame:
    """Return one row per scored window with its input drift, prediction drift and model metrics."""

    def detect_input_drift() -> DataFrame:
        comparison = drift.compare(
            reference, windows, contract.features, _TRIAL_KEY, n_bins=thresholds.n_bins
        )
        feature_drift = drift.feature_report(comparison, thresholds, verdict_only=True)
        report = write_table(feature_drift, folder, "drift_per_feature")
        window_drift = drift.window_verdicts(report, comparison, thresholds)
        return window_drift.selectExpr(
            *_TRIAL_KEY,
            "drift_detected AS input_drift_detected",
            "n_drifted AS n_drifted_features",
            *("n_schema_failures", "max_psi", "mean_psi"),
        )

    def detect_prediction_drift() -> DataFrame:
        score_drift = drift.score_drift(
            reference,
            windows.filter("probability IS NOT NULL"),
            _TRIAL_KEY,
            thresholds=thresholds,
        )
        return materialize(
            score_drift.selectExpr(
                *_TRIAL_KEY, "drifted AS prediction_drift_detected", "mean_shift"
            )
        )

    def compute_model_metrics() -> DataFrame:
        metrics = window_quality(windows, _TRIAL_KEY, contract.target.label())
        return materialize(
            metrics.select(*_TRIAL_KEY, "scorable", "roc_auc", "pr_auc", "accuracy")
        )

    return full_outer_join(
        _TRIAL_KEY,
        *run_concurrently(
            windows.sparkSession,
            detect_input_drift,
            detect_prediction_drift,
            compute_model_metrics,
        ),
    )


def drift_detector_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trials: int = N_TRIALS,
    window_rows: int = WINDOW_ROWS,
    model: ModelChoice = ModelChoice(),
    thresholds: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Measure detection rate, false alarms, detection delay and model degradation for each scenario.

    Applies every scenario to seeded windows of valid holdout rows and compares them with all valid
    development rows. Delay is measured by replaying the windows in sequences of ten. Writes
    ``drift_trials``, ``drift_latency``, ``drift_per_feature`` and ``drift_summary``, and returns the summary.
    """
    folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)
    scorer, _ = model.load(spark, data_dir)
    valid_respondents = read_valid_respondents(spark, data_dir, contract)
    sampled = _sample_trial_windows(
        valid_respondents.filter(HOLDOUT_FILTER), n_trials, window_rows
    )
    perturbed = _apply_all_scenarios(sampled, _TRIAL_DRAWS, ["trial"])
    windows = materialize(
        scorer.score(perturbed.select(*_TRIAL_KEY, *contract.columns))
    )

    catalog = build_scenario_catalog(spark).drop("description")
    trial_results = _evaluate_windows(
        scorer.score(valid_respondents.filter(DEVELOPMENT_FILTER)),
        windows,
        contract,
        thresholds,
        folder,
    )
    trial_results = materialize(trial_results.join(catalog, "scenario"))
    delays = trials.compute_detection_delays(
        trial_results, ["scenario"], WINDOWS_PER_REPLAY
    )
    rates = trials.compute_detection_rates(
        trial_results, kind="max(kind)", mean_schema_failures="avg(n_schema_failures)"
    )
    summary = materialize(
        rates.join(trials.summarize_delays(delays, ["scenario"]), "scenario")
    )
    tables = {
        "drift_trials": trial_results,
        "drift_latency": delays,
        "drift_summary": summary,
    }
    run_concurrently(
        spark,
        *(partial(write_csv, table, folder, name) for name, table in tables.items()),
    )
    return summary
