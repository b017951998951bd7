import numpy as np
import pytest

from sparkmon.functions.pvalues import chi_square_tail, kolmogorov_tail
from tests import distributions
from tests.made_up import make_df


def _compute_tail_probabilities(spark, tail_fn, cases):
    return (
        make_df(spark, "x double, n bigint", cases)
        .selectExpr("x", "n", tail_fn("x", "n"))
        .collect()
    )


def test_kolmogorov_tail_matches_finite_sample_distribution(spark):
    cases = [
        (min(1.0, z / n**0.5), n)
        for n in (1, 2, 3, 10, 40, 41, 200, 201, 3_000)
        for z in np.arange(0, 4, 0.15)
    ]
    for d, n, p_value in _compute_tail_probabilities(spark, kolmogorov_tail, cases):
        assert p_value == pytest.approx(
            distributions.kolmogorov_tail(d, n), rel=0.003, abs=1e-15
        )


def test_kolmogorov_tail_converges_to_asymptotic_value(spark):
    ((_, _, p_value),) = _compute_tail_probabilities(
        spark, kolmogorov_tail, [(1.3581e-6, 10**12)]
    )
    assert p_value == pytest.approx(0.05, rel=1e-4)


def test_chi_square_tail_is_accurate_for_extreme_statistics(spark):
    cases = [
        (k * factor, k)
        for k in (1, 2, 7, 40, 1_001)
        for factor in (0, 1e-6, 0.5, 1.0, 1.1, 3.1, 20.0, 1_300.0)
    ]
    for x, k, p_value in _compute_tail_probabilities(spark, chi_square_tail, cases):
        expected = distributions.chi_square_tail(x, k)
        assert p_value == (
            pytest.approx(expected, rel=1e-10, abs=0) if expected >= 1e-300 else 0
        )


@pytest.mark.parametrize("tail", [kolmogorov_tail, chi_square_tail])
def test_null_statistic_returns_null_p_value(spark, tail):
    assert _compute_tail_probabilities(spark, tail, [(None, None)])[0][2] is None
