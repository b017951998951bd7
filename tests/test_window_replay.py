"""Tests for replaying prediction traffic in consecutive windows. All records are synthetic."""

import re

import pytest

from sparkmon import Feature
from sparkmon.operators import drift
from sparkmon.operators.baseline import Baseline
from sparkmon.plans.drift import drift_baseline_bins, windows_to_first_alert
from tests.made_up import VALID_FEATURES, make_df, collect_sorted_rows, write
from tests.oracle import assert_same_rows

REFERENCE = [
    VALID_FEATURES | {"record_id": i, "role": "development"} for i in range(200)
]


def _shuffled_columns(df, capsys) -> list[str]:
    df.explain("formatted")
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning",
        capsys.readouterr().out,
    )


def test_categorical_features_are_encoded_before_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    value_counts, shuffles = drift.value_counts, []

    def value_counts_spy(windows_df, *args, **kwargs):
        shuffles.extend(_shuffled_columns(windows_df, capsys))
        return value_counts(windows_df, *args, **kwargs)

    monkeypatch.setattr(drift, "value_counts", value_counts_spy)
    windows_to_first_alert(spark, odd_dir)
    assert [len(re.findall(r"_code\d+#", columns)) for columns in shuffles] == [7]


def test_max_window_rows_reduces_shuffles_without_changing_report(crowded, capsys):
    features = [Feature("x", "numeric"), Feature("c", "categorical")]
    schema = "w bigint, x double, c string"
    reference_df = make_df(
        crowded, schema, [(None, i % 37, str(i % 11)) for i in range(200)]
    )
    current_df = make_df(
        crowded,
        schema,
        [(i // 10 or None, i % 41 or None, str(i % 13)) for i in range(200)],
    )
    baseline = Baseline.fit(reference_df, features)
    unbounded, bounded = (
        drift.compare(baseline, current_df, features, ["w"], max_window_rows=limit)
        for limit in (None, 10)
    )
    for stat_fn in (drift.stability, drift.ks_tests):
        assert len(_shuffled_columns(stat_fn(bounded), capsys)) < len(
            _shuffled_columns(stat_fn(unbounded), capsys)
        )
    assert_same_rows(
        *(
            drift.feature_report(comparison, verdict_only=True).toArrow()
            for comparison in (bounded, unbounded)
        )
    )


@pytest.mark.parametrize("saved_baseline", [False, True])
def test_windowing_handles_duplicate_ids_null_keys_and_unknown_levels(
    either, tmp_path, saved_baseline
):
    overrides = [{}] * 8 + [{"race": "never seen"}] * 8 + [{"sex": None}, {}]
    ids = [None, *range(1, 8), *range(7, 17)]
    traffic = [
        VALID_FEATURES | {"model_name": "m", "id": i} | override
        for i, override in zip(ids, overrides, strict=True)
    ]
    traffic += [VALID_FEATURES | {"model_name": None, "id": 1}] * 9
    data_dir = write(tmp_path, respondents=REFERENCE, predictions=traffic)
    if saved_baseline:
        drift_baseline_bins(either, data_dir, data_dir)
    baseline_dir = f"{data_dir}/baseline" if saved_baseline else None
    replay_df = windows_to_first_alert(
        either, data_dir, window_rows=8, baseline_dir=baseline_dir
    )
    windows = collect_sorted_rows(
        replay_df.fillna("", "model_name"), "model_name", "window_no"
    )
    assert [(row["window_rows"], row["last_id"]) for row in windows] == [
        (8, 1),
        (1, 1),
        (8, 7),
        (8, 14),
        (2, 16),
    ]
    # Either record with id 7 can end the model's first window, so that window's alert is nondeterministic.
    assert [row["alert"] for row in windows[:2] + windows[3:]] == [
        False,
        False,
        True,
        True,
    ]
