"""P-values for the drift tests, as Spark SQL expressions evaluated once per report row.

Arguments are re-evaluated inside loops, so they should be plain column references.
"""

from __future__ import annotations

from sparkmon.functions.sql import let

_MATRIX_METHOD_MAX_N = 40
_EXACT_SUM_MAX_N = 200
_MIN_P_VALUE = "1e-300"


def _one_sided_tail(d: str, n: str) -> str:
    """Compute P(D+ >= d) with the Birnbaum and Tingey (1951) sum, or an expansion of its logarithm for large n."""
    complement = f"(1 - {d} - _j / {n})"
    term = f"IF({complement} > 0, exp(_run.log_choose + (_j - 1) * ln({d} + _j / {n}) + ({n} - _j) * ln({complement})), 0)"
    exact = f"""aggregate(
        sequence(0, int({n}) - 1),
        named_struct('log_choose', 0D, 'sum', 0D),
        (_run, _j) -> named_struct('log_choose', _run.log_choose + ln(({n} - _j) / (_j + 1)), 'sum', _run.sum + {term}),
        _run -> {d} * _run.sum)"""
    rate = f"2 * pow({d}, 2) + 4 * pow({d}, 4) / 9 + 32 * pow({d}, 6) / 135 + 7072 * pow({d}, 8) / 42525"
    asymptotic = f"exp(-{n} * ({rate}) - 2 * {d} / 3 + 4 * pow({d}, 2) / 9 - 88 * pow({d}, 3) / 405)"
    return f"IF({n} <= {_EXACT_SUM_MAX_N}, {exact}, {asymptotic})"


def _two_sided_cdf(d: str, n: str) -> str:
    """Compute P(D < d) by applying Durbin's matrix n times, following Marsaglia, Tsang and Wang (2003)."""
    center_index = f"(int(ceil({n} * {d})) - 1)"
    h = f"(ceil({n} * {d}) - {n} * {d})"
    offset = "(_i - _j + 1)"
    is_first_col = "_j = 0"
    is_last_row = "_i = 2 * _middle"
    corner = f"IF({is_first_col} AND {is_last_row}, pow(greatest(2 * _slack - 1, 0), {offset}), 0)"
    entry = f"(1 - (int({is_first_col}) + int({is_last_row})) * pow(_slack, {offset}) + {corner}) / factorial({offset})"
    cdf = f"""aggregate(
        sequence(1, int({n})),
        transform(sequence(0, 2 * _middle), _i -> IF(_i = _middle, 1D, 0D)),
        (_mass, _draw) -> transform(sequence(0, 2 * _middle), _i -> _draw / {n} * aggregate(
            sequence(0, least(_i + 1, 2 * _middle)), 0D, (_sum, _j) -> _sum + _mass[_j] * {entry})))[_middle]"""
    return let("_middle", center_index, let("_slack", h, cdf))


def kolmogorov_tail(d: str, n: str) -> str:
    """Compute P(D >= d) for the two-sided Kolmogorov statistic with sample size ``n``, accurate to 0.3%.

    Uses the finite-sample distribution. Small samples are exact. Larger ones start from the one-sided
    tail and use inclusion-exclusion to correct for paths that cross both boundaries.
    """
    series = "2 * aggregate(sequence(1, 25), 0D, (_sum, _k) -> _sum - pow(-1, _k) * pow(_side, _k * _k))"
    two_sided_tail = f"""CASE
        WHEN {n} <= {_MATRIX_METHOD_MAX_N} AND _side > 0.05 THEN 1 - {_two_sided_cdf(d, n)}
        WHEN _side > 0.95 THEN 1D
        ELSE {series} END"""
    return f"""CASE
        WHEN {n} * {d} <= 0.5 THEN 1D
        WHEN {d} >= 1 THEN 0D
        WHEN {d} < 1 THEN least(1D, {let('_side', _one_sided_tail(d, n), two_sided_tail)}) END"""


def _log_gamma(a: str) -> str:
    """Compute log-gamma with Stirling's series, shifting the argument by 20 for full precision."""
    z = f"({a} + 20)"
    correction = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)) - 1 / (1680 * pow({z}, 7))"
    shift_correction = (
        f"aggregate(sequence(0, 19), 0D, (_sum, _k) -> _sum + ln({a} + _k))"
    )
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {correction} - {shift_correction})"


def chi_square_tail(statistic: str, degrees: str) -> str:
    """Compute the chi-square upper tail. Zero degrees of freedom yields 1, and results below 1e-300 become 0.

    Evaluates the regularized incomplete gamma function with a power series near the bulk of the distribution
    and a continued fraction in the tail (Abramowitz and Stegun, 6.5.29 and 6.5.31).
    """
    a, x = f"({degrees} / 2)", f"({statistic} / 2)"
    term_indices = f"sequence(int(100 + 10 * sqrt({a})), 1, -1)"
    prefactor = f"exp({a} * ln({x}) - {x} - {_log_gamma(a)})"
    series = (
        f"aggregate({term_indices}, 1D, (_rest, _k) -> 1 + _rest * {x} / ({a} + _k))"
    )
    fraction = f"aggregate({term_indices}, 0D, (_rest, _k) -> _k * (_k - {a}) / ({x} + 2 * _k + 1 - {a} - _rest))"
    series_tail = f"1 - _front * {series} / {a}"
    fraction_tail = f"_front / ({x} + 1 - {a} - {fraction})"
    tail = let(
        "_front", prefactor, f"IF({x} < {a} + 1, {series_tail}, {fraction_tail})"
    )
    return f"""CASE
        WHEN {degrees} < 1 OR {statistic} <= 0 THEN 1D
        WHEN {statistic} > 0 THEN {let('_tail', tail, f'IF(_tail < {_MIN_P_VALUE}, 0, _tail)')} END"""
