import json
import math
from collections import Counter

import numpy as np
import pytest

from sparkmon import Feature
from sparkmon.income import BASELINE_END, INCOME_CONTRACT
from sparkmon.operators import drift
from sparkmon.operators.drift import DriftThresholds
from sparkmon.plans import drift as jobs
from sparkmon.sources.stores import MonitoringStore
from tests import distributions
from tests.made_up import TABLES, make_df, collect_sorted_rows, write
from tests.oracle import assert_same_rows

FEATURES = [Feature("x", "numeric"), Feature("c", "categorical")]
REFERENCE = [row for row in TABLES["respondents"] if row["role"] == "development"]


def _psi(reference_bins, current_bins):
    r = Counter(reference_bins)
    c = Counter(current_bins)
    proportions = [
        (max(r[k] / r.total(), 1e-6), max(c[k] / c.total(), 1e-6)) for k in r | c
    ]
    return sum((q - p) * math.log(q / p) for p, q in proportions)


def _numeric_drift_statistics(reference, current):
    a = np.sort(reference).astype(float)
    b = np.sort(current).astype(float)
    edges = np.percentile(a, range(0, 101, 10)).round(12)
    if len(set(edges)) == 11:
        bins = [
            np.searchsorted(edges[1:-1], sample.round(12), "right") for sample in (a, b)
        ]
    else:
        frequent_values = {
            value for value, n in Counter(a).items() if n / len(a) >= 0.005
        }
        bins = [
            [value if value in frequent_values else None for value in sample]
            for sample in (a, b)
        ]
    support = np.unique([*a, *b])
    cdf_diffs = abs(
        np.searchsorted(a, support, "right") / len(a)
        - np.searchsorted(b, support, "right") / len(b)
    )
    effective_n = max(1, round(len(a) * len(b) / (len(a) + len(b))))
    return {
        "psi": _psi(*bins),
        "statistic": cdf_diffs.max(),
        "p_value": distributions.kolmogorov_tail(cdf_diffs.max(), effective_n),
        "wasserstein": cdf_diffs[:-1] @ np.diff(support),
    }


def _categorical_drift_statistics(reference, current):
    r, c = Counter(reference), Counter(current)
    observed = np.array([[r[level], c[level]] for level in r | c])
    is_sparse = observed.sum(1) * observed.sum(0).min() < 5 * observed.sum()
    observed = np.array(
        [
            *observed[~is_sparse],
            *([observed[is_sparse].sum(0)] if is_sparse.any() else []),
        ]
    )
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    statistic = ((observed - expected) ** 2 / expected).sum()
    p_value = distributions.chi_square_tail(statistic, len(observed) - 1)
    return {
        "psi": _psi(reference, current),
        "statistic": statistic,
        "p_value": p_value,
        "wasserstein": None,
    }


def _compute_expected_statistics(reference, window, features=INCOME_CONTRACT.features):
    """Compute drift statistics from their definitions for each feature with non-null values in the window."""
    report = {}
    for feature in features:
        a, b = (
            [row[feature.name] for row in rows if row[feature.name] is not None]
            for rows in (reference, window)
        )
        if b:
            stats = (
                _numeric_drift_statistics
                if feature.is_numeric
                else _categorical_drift_statistics
            )(a, b)
            report[feature.name] = stats | {
                "drifted": stats["psi"] >= 0.25 and stats["p_value"] < 0.01
            }
    return report


def _assert_statistics(row, expected):
    assert row["p_value"] == pytest.approx(expected["p_value"], rel=0.003, abs=1e-12)
    for name in expected.keys() - {"p_value"}:
        assert row[name] == pytest.approx(expected[name], abs=1e-9), name


def _group_by(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def _find_features_with_nulls(window):
    return [
        name
        for name in INCOME_CONTRACT.names
        if any(row[name] is None for row in window)
    ]


PREDICTIONS_BY_DAY = _group_by(TABLES["predictions"], lambda row: row["ts"].date())


def _compare(spark, reference, current):
    return drift.compare(
        *(make_df(spark, "x double, c string", rows) for rows in (reference, current)),
        FEATURES,
    )


def test_statistics_match_definitions_across_window_sizes_and_distributions(either):
    rng = np.random.default_rng(3)

    def sample_rows(size, mean, stddev, n_levels, window_id=None):
        xs = rng.normal(mean, stddev, size).round(2)
        cs = rng.zipf(1.5, size) % n_levels
        return [
            {"w": window_id, "x": x, "c": str(c)} for x, c in zip(xs, cs, strict=True)
        ]

    reference = sample_rows(600, 0, 1, 60)
    cases = [
        (1, 0, 1, 9),
        (7, 0, 5, 9),
        (300, 0, 1, 60),
        (300, 0, 0.1, 2),
        (200, -9, 1, 900),
        (900, 1, 1, 30),
    ]
    windows = {
        i or None: sample_rows(*params, i or None) for i, params in enumerate(cases)
    }
    dfs = (
        make_df(either, "w int, x double, c string", rows)
        for rows in (reference, sum(windows.values(), []))
    )
    report = collect_sorted_rows(
        drift.feature_report(drift.compare(*dfs, FEATURES, ["w"]))
    )
    assert len(report) == 2 * len(cases)
    for row in report:
        _assert_statistics(
            row,
            _compute_expected_statistics(reference, windows[row["w"]], FEATURES)[
                row["feature"]
            ],
        )


def test_identical_distributions_show_no_drift(spark):
    rows = [(i / 7, "ab"[i % 2]) for i in range(200)]
    for row in drift.feature_report(_compare(spark, rows, rows * 3)).collect():
        assert (
            row.psi,
            row.statistic,
            row.p_value,
            row.wasserstein or 0,
            row.drifted,
        ) == (0, 0, 1, 0, False)


def test_all_features_alert_without_reference_values(spark):
    for row in drift.feature_report(
        _compare(spark, [(math.nan, None)], [(1.0, "a")])
    ).collect():
        assert (
            row.reference_n,
            row.psi,
            row.current_mean,
            row.severity,
            row.drifted,
        ) == (0, None, None, "alert", True)


def test_empty_window_is_reported_as_schema_failure(spark):
    comparison = _compare(spark, [(1.0, "a")], [])
    report_df = drift.feature_report(comparison)
    verdict = drift.window_verdicts(
        report_df, comparison, details=drift.report_json(FEATURES)
    ).first()
    assert (
        verdict.current_rows,
        verdict.n_schema_failures,
        verdict.drift_detected,
    ) == (0, 2, True)
    assert len(json.loads(verdict.details)["schema_failures"]) == 2


def test_compare_raises_when_reference_is_missing_feature(spark):
    df = make_df(spark, "x double", [(1.0,)])
    with pytest.raises(ValueError, match="'c'"):
        drift.compare(df, df, FEATURES)


def test_daily_report_from_saved_baseline_is_stored_once_per_day(
    spark, odd_dir, tmp_path
):
    jobs.drift_baseline_bins(spark, odd_dir, tmp_path)
    expected = {
        day: _compute_expected_statistics(REFERENCE, window)
        for day, window in PREDICTIONS_BY_DAY.items()
    }
    for baseline_dir in (None, tmp_path / "baseline"):
        report = collect_sorted_rows(
            jobs.daily_drift_report(spark, odd_dir, tmp_path, baseline_dir=baseline_dir)
        )
        assert len(report) == sum(map(len, expected.values()))
        for row in report:
            _assert_statistics(row, expected[row["day"]][row["feature"]])
    stored = collect_sorted_rows(
        MonitoringStore(spark, tmp_path).read("drift_reports"), "day"
    )
    assert [row["day"] for row in stored] == sorted(PREDICTIONS_BY_DAY)
    for row in stored:
        failures = json.loads(row["report"])["schema_failures"]
        assert {failure["feature"] for failure in failures} == set(
            _find_features_with_nulls(PREDICTIONS_BY_DAY[row["day"]])
        )
        assert json.loads(row["thresholds"])["psi_alert"] == 0.25


def test_missing_column_is_reported_without_failing_job(spark, tmp_path):
    data_dir = write(tmp_path, respondents=REFERENCE)
    make_df(spark, "predictions", TABLES["predictions"][:9]).drop("age").write.parquet(
        f"{data_dir}/predictions.parquet"
    )
    (failure,) = jobs.schema_failures(spark, data_dir).collect()
    assert failure[1:] == ("age", "missing_column", 9, None, None, False)
    assert jobs.daily_drift_report(spark, data_dir, tmp_path).count() == 11
    stored = MonitoringStore(spark, tmp_path).read("drift_reports").first()
    assert stored.drift_detected and "missing_column" in stored.report


def test_daily_kolmogorov_smirnov_tests(spark, odd_dir):
    results = collect_sorted_rows(jobs.ks_test(spark, odd_dir))
    assert len(results) == len(PREDICTIONS_BY_DAY) * len(INCOME_CONTRACT.numeric)
    for row in results:
        expected = _compute_expected_statistics(
            REFERENCE,
            PREDICTIONS_BY_DAY[row["day"]],
            INCOME_CONTRACT.select(row["feature"]),
        )[row["feature"]]
        _assert_statistics(
            row, {"ks_statistic": expected["statistic"], "p_value": expected["p_value"]}
        )
        assert row["significant"] == (expected["p_value"] < 0.01)


def test_daily_verdicts(spark, odd_dir):
    verdicts = collect_sorted_rows(jobs.daily_drift_verdict(spark, odd_dir), "day")
    assert [row["day"] for row in verdicts] == sorted(PREDICTIONS_BY_DAY)
    for row in verdicts:
        window = PREDICTIONS_BY_DAY[row["day"]]
        expected = _compute_expected_statistics(REFERENCE, window)
        assert row["drifted_features"] == [
            name for name, stats in expected.items() if stats["drifted"]
        ]
        assert row["drift_detected"] == bool(
            row["drifted_features"] or _find_features_with_nulls(window)
        )
        assert (row["reference_rows"], row["current_rows"]) == (
            len(REFERENCE),
            len(window),
        )
        assert (row["n_features"], row["n_schema_failures"]) == (
            len(expected),
            len(_find_features_with_nulls(window)),
        )
        assert row["mean_psi"] == pytest.approx(
            np.mean([stats["psi"] for stats in expected.values()])
        )


def test_only_stable_day_passes_against_clean_reference(spark, tmp_path):
    data_dir = write(
        tmp_path, respondents=REFERENCE[:400], predictions=TABLES["predictions"][:890]
    )
    verdicts = collect_sorted_rows(jobs.daily_drift_verdict(spark, data_dir), "day")
    assert [row["drift_detected"] for row in verdicts] == [False, True, True]


def test_thresholds_are_configurable(spark, odd_dir):
    lenient_df = jobs.numeric_psi(
        spark, odd_dir, thresholds=DriftThresholds(psi_warn=50, psi_alert=99, n_bins=4)
    )
    assert {row.severity for row in lenient_df.collect()} == {"none"}


def test_replay_reports_window_drift_and_first_alert(crowded, odd_dir):
    replay = collect_sorted_rows(
        jobs.windows_to_first_alert(crowded, odd_dir, window_rows=70),
        "model_name",
        "window_no",
    )
    for model, rows in _group_by(
        TABLES["predictions"], lambda row: row["model_name"]
    ).items():
        windows = [rows[start : start + 70] for start in range(0, len(rows), 70)]
        reports = [
            _compute_expected_statistics(REFERENCE, window).values()
            for window in windows
        ]
        drifted = [any(stats["drifted"] for stats in report) for report in reports]
        alerts = [
            has_drift or bool(_find_features_with_nulls(window))
            for has_drift, window in zip(drifted, windows, strict=True)
        ]
        model_rows = [row for row in replay if row["model_name"] == model]
        assert [(row["window_rows"], row["last_id"]) for row in model_rows] == [
            (len(w), w[-1]["id"]) for w in windows
        ]
        assert [row["max_psi"] for row in model_rows] == pytest.approx(
            [max(f["psi"] for f in r) for r in reports]
        )
        assert [row["alert"] for row in model_rows] == alerts
        assert {row["first_alert"] for row in model_rows} == {alerts.index(True) + 1}


def test_score_drift_uses_per_model_baseline(either, odd_dir):
    scores = _group_by(
        TABLES["predictions"],
        lambda r: (r["model_name"], r["ts"] >= BASELINE_END and r["ts"].date()),
    )
    report = collect_sorted_rows(jobs.score_drift(either, odd_dir))
    assert {(row["model_name"], row["day"]) for row in report} == {
        key for key in scores if key[1]
    }
    for row in report:
        if row["model_name"] == "late":
            assert list(row.values())[2:] == [None] * 8 + [True] * 3
            continue
        samples = (scores[row["model_name"], day] for day in (False, row["day"]))
        reference, current = (
            np.array([prediction["probability"] for prediction in sample])
            for sample in samples
        )
        expected = _numeric_drift_statistics(reference, current)
        shift = abs(current.mean() - reference.mean()) / reference.mean()
        del expected["wasserstein"]
        expected |= {
            "mean_shift": shift,
            "reference_positive_rate": np.mean(reference >= 0.5),
            "current_positive_rate": np.mean(current >= 0.5),
            "shape_drift": expected["psi"] >= 0.25 and expected["p_value"] < 0.01,
            "level_drift": shift >= 0.25,
        }
        _assert_statistics(row | {"statistic": row["ks_statistic"]}, expected)


def test_late_arriving_rows_update_stored_daily_report(spark, tmp_path):
    stable_rows = TABLES["predictions"][:300]
    verdicts = []
    data_dir = write(tmp_path, respondents=REFERENCE[:400])
    for batch in (
        stable_rows,
        [row | {"id": -1 - row["id"], "age": 90} for row in stable_rows],
    ):
        jobs.daily_drift_report(spark, write(data_dir, predictions=batch), tmp_path)
        (stored,) = MonitoringStore(spark, tmp_path).read("drift_reports").collect()
        verdicts.append((stored.current_rows, stored.drifted_features))
    assert verdicts == [(300, []), (600, ["age"])]


@pytest.mark.parametrize("job", [jobs.categorical_psi, jobs.ks_wasserstein])
def test_saved_baseline_supports_feature_subsets(spark, odd_dir, tmp_path, job):
    jobs.drift_baseline_bins(spark, odd_dir, tmp_path)
    assert_same_rows(
        job(spark, odd_dir, baseline_dir=f"{tmp_path}/baseline").toArrow(),
        job(spark, odd_dir).toArrow(),
    )
