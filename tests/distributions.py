"""Slow, exact reference implementations of tail probabilities, used to verify the Spark expressions."""

import math

import numpy as np


def _log_factorials(n: int) -> np.ndarray:
    return np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, n + 1)))))


def kolmogorov_tail(d: float, n: int) -> float:
    """Compute the two-sided Kolmogorov-Smirnov tail probability using Durbin's matrix method.

    In the far tail, where that method suffers from numerical cancellation, use twice the exact one-sided sum.
    """
    if n * d <= 0.5:
        return 1.0
    if d >= 1:
        return 0.0
    if n * d * d > 4 or d >= 0.5:
        j = np.arange(n + 1)
        j = j[1 - d - j / n > 0]
        log_factorials = _log_factorials(n)
        log_binomials = log_factorials[n] - log_factorials[j] - log_factorials[n - j]
        return (
            2
            * d
            * float(
                np.exp(
                    log_binomials
                    + (j - 1) * np.log(d + j / n)
                    + (n - j) * np.log(1 - d - j / n)
                ).sum()
            )
        )
    k = math.ceil(n * d)
    size, h = 2 * k - 1, k - n * d
    steps = np.subtract.outer(np.arange(size), np.arange(size)) + 1
    matrix = (steps >= 0).astype(float)
    boundary_terms = h ** np.arange(1, size + 1)
    matrix[:, 0] -= boundary_terms
    matrix[-1, :] -= boundary_terms[::-1]
    matrix[-1, 0] += max(2 * h - 1, 0) ** size
    matrix *= np.exp(-1 - _log_factorials(size))[steps.clip(0)]
    central_entry = np.linalg.matrix_power(matrix, n)[k - 1, k - 1]
    return 1 - float(central_entry) * math.exp(math.lgamma(n + 1) - n * math.log(n) + n)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Compute the chi-square tail probability as a finite Poisson sum, plus an erfc term for odd ``dof``."""
    if dof < 1 or statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    offset = dof % 2 / 2
    orders = (j + offset for j in range(dof // 2))
    tail = math.fsum(
        math.exp(a * math.log(half_statistic) - half_statistic - math.lgamma(a + 1))
        for a in orders
    )
    return tail + (math.erfc(math.sqrt(half_statistic)) if offset else 0)
