import math
from collections import Counter

import pytest

from sparkmon.operators.scenarios import SCENARIOS
from sparkmon.plans import experiments
from tests.made_up import TABLES, collect_sorted_rows, write

HOLDOUT = [row for row in TABLES["respondents"] if row["role"] == "test"]
N_HOLDOUT = len(HOLDOUT)


def _run_scenario(spark, job, data_dir, output_dir, scenario_name):
    """Run a scenario job and return its (result, original) row pairs and the window it wrote."""
    result_rows = collect_sorted_rows(job(spark, data_dir, output_dir), "record_id")
    return list(zip(result_rows, HOLDOUT, strict=True)), collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/{scenario_name}"), "record_id"
    )


def _transform_and_clip(value, transform, low, high):
    return None if value is None else min(max(transform(value), low), high)


def _assert_resampled(pairs, window, changed_columns):
    assert window == [
        old | {name: new[name] for name in changed_columns}
        for new, old in pairs
        for _ in range(new["copies"])
    ]


def test_small_drift(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_small_drift, odd_dir, tmp_path, "small_drift"
    )
    assert sum(new["chosen"] for new, _ in pairs) == N_HOLDOUT * 12 // 100
    for (new, old), written_row in zip(pairs, window, strict=True):
        expected_hours = (
            _transform_and_clip(old["hours_per_week"], lambda x: x + 3, 1, 99)
            if new["chosen"]
            else old["hours_per_week"]
        )
        assert (new["original_hours"], new["hours_per_week"]) == (
            old["hours_per_week"],
            expected_hours,
        )
        assert written_row == old | {
            "age": _transform_and_clip(old["age"], lambda x: x + 2, 17, 90),
            "hours_per_week": expected_hours,
        }


def test_large_drift(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_large_drift, odd_dir, tmp_path, "large_drift"
    )
    _assert_resampled(pairs, window, ["age", "hours_per_week", "capital_gain"])
    for new, old in pairs:
        assert new["capital_gain"] == _transform_and_clip(
            old["capital_gain"], lambda x: 3 * x, 0, 99_999
        )
        assert new["weight"] == (4 if old["occupation"] == "Exec-managerial" else 1)


def test_covariate_shift_resamples_by_weight(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_covariate_shift, odd_dir, tmp_path, "covariate_shift"
    )
    _assert_resampled(pairs, window, ["education_num"])
    counts_by_weight = Counter(new["weight"] for new, _ in pairs)
    for weight in (1, 6):
        expected = (
            N_HOLDOUT
            * weight
            * counts_by_weight[weight]
            / (counts_by_weight[1] + 6 * counts_by_weight[6])
        )
        n_sampled = sum(new["copies"] for new, _ in pairs if new["weight"] == weight)
        assert abs(n_sampled - expected) < 5 * math.sqrt(expected)


def test_missing_feature(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_missing_feature, odd_dir, tmp_path, "missing_feature"
    )
    assert sum(new["chosen"] for new, _ in pairs) == N_HOLDOUT * 3 // 10
    assert "occupation" not in window[0]
    assert [row["hours_per_week"] for row in window] == [
        None if new["chosen"] else old["hours_per_week"] for new, old in pairs
    ]


def test_concept_shift_changes_only_labels(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_concept_shift, odd_dir, tmp_path, "performance_drift"
    )
    assert window == [old | {"income": new["income"]} for new, old in pairs]
    assert {new["income"] for new, _ in pairs if new["probability"] is None} == {
        "<=50K"
    }
    residual_sum = sum(
        (new["income"] == ">50K") - (new["probability"] or 0) for new, _ in pairs
    )
    assert abs(residual_sum) < 2.5 * math.sqrt(N_HOLDOUT)


def test_prior_shift_balances_classes(spark, odd_dir, tmp_path):
    pairs, window = _run_scenario(
        spark, experiments.perturb_prior_shift, odd_dir, tmp_path, "prior_shift"
    )
    _assert_resampled(pairs, window, [])
    class_counts = Counter(row["income"] for row in window)
    assert class_counts.keys() == {"<=50K", ">50K"}
    assert all(
        abs(n - N_HOLDOUT / 2) < 5 * math.sqrt(N_HOLDOUT / 2)
        for n in class_counts.values()
    )
    assert sum(
        new["expected_copies"] for new, _ in pairs if new["income"] == ">50K"
    ) == pytest.approx(N_HOLDOUT // 2)


def test_prior_shift_is_noop_for_single_class_input(spark, tmp_path):
    data_dir = write(
        tmp_path, respondents=[row for row in HOLDOUT if row["income"] != ">50K"]
    )
    assert {
        row[2:] for row in experiments.perturb_prior_shift(spark, data_dir).collect()
    } == {(1, 1)}


def test_trial_windows_contain_unmodified_rows(spark, odd_dir, tmp_path):
    windows_df = experiments.trial_windows(
        spark, odd_dir, tmp_path, n_trials=3, window_rows=40
    )
    slots = [
        (row["seed"], row["slot"])
        for row in collect_sorted_rows(windows_df, "trial", "record_id")
    ]
    assert slots == [
        (10_000 + trial, slot + 1) for trial in range(3) for slot in range(40)
    ]
    originals_by_id = {row["record_id"]: row for row in HOLDOUT}
    written_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/trial_windows"))
    assert len(written_rows) == 120 and all(
        originals_by_id[row["record_id"]].items() <= row.items() for row in written_rows
    )
    assert spark.read.csv(f"{tmp_path}/scenarios", header=True).count() == 7


def test_unknown_scenario_raises(spark, odd_dir):
    with pytest.raises(KeyError, match="no_drift"):
        experiments.trial_windows(spark, odd_dir, scenario_name="meteor")


def test_psi_matrix_identifies_drifted_features_per_scenario(spark, odd_dir):
    psi = {
        row.feature: row
        for row in experiments.scenario_psi_matrix(spark, odd_dir).collect()
    }
    assert (
        psi["age"].large_drift
        > 0.25
        > psi["age"].no_drift
        == pytest.approx(psi["age"].performance_drift)
    )
    assert psi["workclass"].covariate_shift > 0.25
    assert psi["occupation"].missing_feature is None


def test_drift_detector_flags_only_expected_scenarios(spark, medium_dir, tmp_path):
    summary_df = experiments.drift_detector_experiment(
        spark, medium_dir, tmp_path, n_trials=4
    )
    by_scenario = {row.scenario: row for row in summary_df.collect()}
    assert [by_scenario[scenario.name].detection_rate for scenario in SCENARIOS] == [
        0,
        0,
        1,
        1,
        0,
        1,
        0,
    ]
    assert (
        by_scenario["no_drift"].false_positive_rate
        == by_scenario["no_drift"].prediction_detection_rate
        == 0
    )
    assert by_scenario["prior_shift"].prediction_detection_rate == 1
    assert by_scenario["performance_drift"].auc_delta < -0.2
    assert not by_scenario["missing_feature"].all_scorable
    assert (
        by_scenario["large_drift"].mean_windows,
        by_scenario["no_drift"].never_detected,
    ) == (1, 1)
    assert spark.read.csv(f"{tmp_path}/drift_trials", header=True).count() == 28
