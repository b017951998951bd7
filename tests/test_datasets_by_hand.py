"""Training data validation and encoding tests with hand-computed expected values. All rows are synthetic."""

import math

import pytest

from sparkmon.plans import datasets, drift, features, validation
from tests.made_up import VALID_FEATURES, TABLES, collect_sorted_rows, write
from tests.test_by_hand import record, values

NEGATIVE = {"income": "<=50K"}
POSITIVE = {"income": ">50K"}
HELD_OUT = {"role": "test", "extract_id": 2}


def write_respondents(data_dir, *overrides: dict, **tables: list[dict]) -> str:
    """Write one respondent per override, based on a valid development row, and return the data directory."""
    defaults = VALID_FEATURES | NEGATIVE | {"role": "development", "extract_id": 1}
    rows = [
        defaults | {"record_id": n} | override for n, override in enumerate(overrides)
    ]
    return write(
        data_dir, respondents=rows, feature_specs=TABLES["feature_specs"], **tables
    )


def test_duplicate_rate_of_25_percent_does_not_warn(spark, tmp_path):
    data_dir = write_respondents(
        tmp_path, {"race": None}, {"race": None}, {"race": ""}, {}, HELD_OUT, HELD_OUT
    )
    rates = values(
        validation.duplicate_rates(spark, data_dir),
        "extract_id",
        "duplicate_rate",
        "warn",
    )
    assert rates == [(1, 0.25, False), (2, 0.5, True)]


def test_leakage_auc_is_symmetric_and_scores_levels_by_positive_rate(spark, tmp_path):
    rows = [
        POSITIVE | {"age": 20},
        POSITIVE | {"age": 30},
        {"age": 40, "income": None},
        {"age": 50, "race": "B"},
    ]
    data_dir = write_respondents(tmp_path, *rows)
    leakage = values(validation.leakage_auc(spark, data_dir), "feature", "auc", "leaks")
    assert leakage == [("age", 1, True), ("race", 0.75, False)]
    rates_df = validation.level_positive_rates(spark, data_dir).filter(
        "feature = 'race'"
    )
    assert values(rates_df, "level", "n_rows", "positive_rate") == [
        ("A", 3, 2 / 3),
        ("B", 1, 0),
    ]


def test_holdout_overlap_counts_distinct_vectors_and_all_matching_rows(spark, tmp_path):
    holdout = [
        HELD_OUT,
        HELD_OUT,
        HELD_OUT | POSITIVE | {"age": None},
        HELD_OUT | {"age": 70},
    ]
    overlap_df = datasets.holdout_overlap(
        spark, write_respondents(tmp_path, {}, {"age": None}, {"age": 60}, *holdout)
    )
    actual = values(
        overlap_df,
        "shared_vectors",
        "shared_full_rows",
        "shared_vector_rate",
        "seen_row_rate",
    )
    assert actual == [(2, 1, 0.5, 0.75)]


def test_hours_bands_include_upper_bound_and_negative_gain_is_not_capital_flow(
    spark, tmp_path
):
    inputs = [(34, 9, 4), (35, -5, 0), (44, None, 3), (45, 0, None), (None, 0, 0)]
    rows = [
        {"hours_per_week": hours, "capital_gain": gain, "capital_loss": loss}
        for hours, gain, loss in inputs
    ]
    derived_df = features.derived_features(spark, write_respondents(tmp_path, *rows))
    assert values(
        derived_df,
        "record_id",
        "hours_band",
        "net_capital",
        "has_capital_flow",
        "log_capital_gain",
    ) == [
        (0, "part_time", 5, 1, pytest.approx(math.log(10))),
        (1, "full_time", -5, 0, 0),
        (2, "full_time", None, 1, None),
        (3, "overtime", None, 0, 0),
        (4, None, 0, 0, 0),
    ]


def test_scaling_fits_population_stddev_on_development_rows_only(spark, tmp_path):
    outlier = HELD_OUT | {"age": 80, "capital_gain": VALID_FEATURES["capital_gain"] + 7}
    scaled_df = features.standard_scaling(
        spark,
        write_respondents(tmp_path, {"age": 20}, {"age": 40}, {"age": None}, outlier),
    )
    assert values(scaled_df, "record_id", "age_z", "capital_gain_z") == [
        (0, -1, 0),
        (1, 1, 0),
        (2, None, 0),
        (3, 5, 7),
    ]


def test_one_hot_slot_requires_ten_rows_and_unseen_levels_have_no_slot(spark, tmp_path):
    races = ["a", "B", "c", None, *["a"] * 9, *["B"] * 8]
    data_dir = write_respondents(
        tmp_path, HELD_OUT | {"race": "A"}, *({"race": race} for race in races)
    )
    codes = collect_sorted_rows(features.ordinal_encoding(spark, data_dir), "record_id")
    assert [row["race_code"] for row in codes[:5]] == [-1, 1, 0, 2, -1]
    # Four single-level features precede race, and two follow it.
    other_slots = {0, 1, 2, 3, 6, 7}
    rows = collect_sorted_rows(features.one_hot_encoding(spark, data_dir), "record_id")
    assert [row["active_slots"] for row in rows[:5]] == [
        sorted(other_slots.union(race_slots)) for race_slots in ([], [4], [5], [5], [])
    ]
    assert {row["n_slots"] for row in rows} == {8}


def test_chi_square_pools_levels_with_expected_count_below_five(spark, tmp_path):
    predictions = [
        VALID_FEATURES | record(n, 0.5) | {"race": race}
        for n, race in enumerate("A" * 2 + "B" * 8 + "DD")
    ]
    data_dir = write_respondents(
        tmp_path,
        *({"race": race} for race in "A" * 8 + "B" * 2 + "CC"),
        predictions=predictions
    )
    result_df = drift.chi_square_test(spark, data_dir).filter(
        "feature IN ('race', 'sex')"
    )
    constant, shifted = values(result_df, "n_cells", "n_pooled", "statistic", "p_value")
    assert constant == (1, 0, 0, 1)
    assert shifted == pytest.approx((3, 2, 4 * 3**2 / 5, math.exp(-3.6)))


def test_extract_passes_with_warnings_and_errors_identify_invalid_rows(spark, tmp_path):
    rows = [{}, {}, {}, POSITIVE]
    data_dir = write_respondents(
        tmp_path, *rows, *(HELD_OUT | row for row in rows), HELD_OUT | {"age": 91}
    )
    verdicts_df = validation.validation_verdicts(spark, data_dir)
    actual = values(
        verdicts_df, "extract_id", "positive_rate", "ok", "n_errors", "n_warnings"
    )
    assert actual == [(1, 0.25, True, 0, 1), (2, 0.2, False, 1, 1)]
    assert values(
        validation.contract_breaking_rows(spark, data_dir),
        "record_id",
        "broken_features",
    ) == [(8, ["age"])]


def test_serving_bounds_are_inclusive_and_only_optional_features_may_be_missing(
    spark, tmp_path
):
    overrides = [
        *({"age": age} for age in (16.5, 17, 90, None)),
        {"sex": "__missing__", "workclass": "__missing__"},
    ]
    predictions = [
        VALID_FEATURES | record(n, 0.5) | override
        for n, override in enumerate(overrides)
    ]
    failed_df = validation.validate_serving_days(
        spark, write_respondents(tmp_path, predictions=predictions)
    ).filter("NOT ok")
    actual = values(
        failed_df, "feature", "n_null", "n_below", "n_above", "n_unknown_levels"
    )
    assert actual == [("age", 1, 1, 0, 0), ("sex", 0, 0, 0, 1)]


def test_psi_ignores_nulls_and_alerts_on_all_null_feature(spark, tmp_path):
    predictions = [
        VALID_FEATURES | record(n, 0.5) | {"race": race, "age": None}
        for n, race in enumerate([*"ABBB", None])
    ]
    data_dir = write_respondents(
        tmp_path, *({"race": race} for race in "AAAB"), predictions=predictions
    )
    psi = pytest.approx(2 * (0.75 - 0.25) * math.log(0.75 / 0.25), abs=1e-4)
    flagged_df = drift.recent_window_drift(spark, data_dir).filter("severity != 'none'")
    assert values(flagged_df, "feature", "null_rate", "psi") == [
        ("age", 1, None),
        ("race", 0.2, psi),
    ]
    assert values(
        drift.psi_matrix(spark, data_dir), "n_rows", "age", "race", "sex"
    ) == [(5, None, psi, 0)]
