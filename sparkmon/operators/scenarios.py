"""Synthetic drift scenarios for testing a drift detector on labelled data.

Each transformation adds auxiliary columns recording how a row was modified (``chosen``, ``weight``, ``copies``, ...).
:meth:`Scenario.window` converts the annotated rows into the final drifted dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import literal, is_in
from sparkmon.income import INCOME
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.operators.sampling import (
    flag_exact_sample,
    repeated,
    fraction_quota,
    weighted_bootstrap,
    add_bootstrap_counts,
)
from sparkmon.operators.scoring import logistic

# Shifted values are clipped to the ranges found in the real data.
_FEATURE_RANGES = {
    "age": (17, 90),
    "education_num": (1, 16),
    "capital_gain": (0, 99_999),
    "hours_per_week": (1, 99),
}

# Log-odds of the label under concept drift: hours have a much larger effect and education almost none.
_CONCEPT_DRIFT_INTERCEPT = -4.0
_CONCEPT_DRIFT_COEFFICIENTS = {
    "age": 0.02,
    "education_num": 0.01,
    "hours_per_week": 0.075,
    "capital_gain": 0.00004,
}

_AUXILIARY_COLUMNS = (
    "chosen",
    "original_hours",
    "weight",
    "expected_copies",
    "copies",
    "probability",
)


def _shift_and_clip(column: str, adjustment: str) -> str:
    low, high = _FEATURE_RANGES[column]
    return f"IF({column} IS NULL, NULL, bigint(least(greatest(rint(double({column}) {adjustment}), {low}), {high})))"


def _apply_no_drift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    return frame


def _apply_small_drift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    return extend(
        flag_exact_sample(frame, "chosen", fraction_quota(0.12), draws, by),
        age=_shift_and_clip("age", "+ 2"),
        hours_per_week=f"IF(chosen, {_shift_and_clip('hours_per_week', '+ 3')}, hours_per_week)",
        original_hours="hours_per_week",
    )


def _apply_large_drift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    weight = f"IF({is_in('occupation', ['Exec-managerial', 'Prof-specialty'])}, 4, 1)"
    return extend(
        weighted_bootstrap(frame, weight, draws, by),
        age=_shift_and_clip("age", "+ 12"),
        hours_per_week=_shift_and_clip("hours_per_week", "+ 12"),
        capital_gain=_shift_and_clip("capital_gain", "* 3"),
    )


def _apply_schema_drift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    flagged_df = flag_exact_sample(
        frame.drop("occupation"), "chosen", fraction_quota(0.3), draws, by
    )
    return extend(flagged_df, hours_per_week="IF(chosen, NULL, hours_per_week)")


def _apply_concept_drift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    log_odds = " + ".join(
        [
            literal(_CONCEPT_DRIFT_INTERCEPT),
            *(
                f"{literal(coef)} * {name}"
                for name, coef in _CONCEPT_DRIFT_COEFFICIENTS.items()
            ),
        ]
    )
    label = INCOME.class_name(f"IF({draws.uniform()} < probability, 1, 0)")
    return extend(extend(frame, probability=logistic(log_odds)), **{INCOME.name: label})


def _apply_population_shift(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    weight = f"IF({is_in('workclass', ['Self-emp-inc', 'Self-emp-not-inc'])}, 6, 1)"
    return extend(
        weighted_bootstrap(frame, weight, draws, by),
        education_num=_shift_and_clip("education_num", "+ 2"),
    )


def _balance_classes(
    frame: DataFrame, draws: RandomStream, by: Sequence[str]
) -> DataFrame:
    label = INCOME.label()
    rates_df = summarize(
        frame,
        by,
        _positive=f"try_divide(count(1) DIV 2, count_if({label} = 1))",
        _negative=f"try_divide(count(1) - count(1) DIV 2, count_if({label} = 0))",
    )
    class_rate = f"CASE {label} WHEN 1 THEN _positive WHEN 0 THEN _negative ELSE 0 END"
    weighted_df = extend(
        join_lookup(frame, rates_df, by),
        expected_copies=f"IF(_positive + _negative IS NULL, 1, {class_rate})",
    )
    bootstrap_df = add_bootstrap_counts(weighted_df, draws)
    return extend(
        bootstrap_df, copies="IF(_positive + _negative IS NULL, 1, copies)"
    ).drop("_positive", "_negative")


@dataclass(frozen=True)
class Scenario:
    """A named transformation, its drift type, and whether it should trigger an alert."""

    name: str
    kind: str
    expect_drift: bool
    description: str
    change: Callable[[DataFrame, RandomStream, Sequence[str]], DataFrame]

    def annotate(
        self, frame: DataFrame, draws: RandomStream, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return one transformed, annotated row per input row. Each ``by`` group is a separate window."""
        return self.change(frame, draws.fork(self.name), by)

    @staticmethod
    def window(annotated_df: DataFrame) -> DataFrame:
        """Replicate rows by their bootstrap counts, if present, and drop the auxiliary columns."""
        return (
            repeated(annotated_df) if "copies" in annotated_df.columns else annotated_df
        ).drop(*_AUXILIARY_COLUMNS)


SCENARIOS = (
    Scenario("no_drift", "none", False, "Nothing changes.", _apply_no_drift),
    Scenario(
        "small_drift",
        "covariate",
        False,
        "Two years older; 12% work three hours more.",
        _apply_small_drift,
    ),
    Scenario(
        "large_drift",
        "covariate",
        True,
        "Much older, longer hours, more professionals.",
        _apply_large_drift,
    ),
    Scenario(
        "missing_feature",
        "schema",
        True,
        "No occupation column; 30% of hours null.",
        _apply_schema_drift,
    ),
    Scenario(
        "performance_drift",
        "concept",
        True,
        "Same features, labels from another rule.",
        _apply_concept_drift,
    ),
    Scenario(
        "covariate_shift",
        "covariate",
        True,
        "More schooling, far more self-employed.",
        _apply_population_shift,
    ),
    Scenario(
        "prior_shift",
        "prior",
        True,
        "Each class resampled to half of the rows.",
        _balance_classes,
    ),
)


def scenario(name: str) -> Scenario:
    """Look up a scenario by name."""
    for candidate in SCENARIOS:
        if candidate.name == name:
            return candidate
    raise KeyError(
        f"there is no scenario {name!r}; choose from {[s.name for s in SCENARIOS]}"
    )
