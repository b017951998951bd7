"""Deterministic random sampling based on a seed and a row key.

Unlike ``rand()``, the values do not depend on row order or partitioning, so a task that is retried
after executor loss produces the same results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import accumulate

from sparkmon.functions.sql import literal

# Maximum Poisson mean per part. Sampling starts from P(X = 0), which risks underflow for larger means.
_MAX_PART_SIZE = 500
_UNROLLED_COUNTS = 7


@dataclass(frozen=True)
class RandomStream:
    """A deterministic random stream. ``key`` is a SQL row identifier, and ``seed`` is a number or a column."""

    key: str
    seed: int | str
    purpose: str = ""

    def fork(self, purpose: str) -> RandomStream:
        """Derive an independent stream with the same key and seed."""
        return replace(self, purpose=f"{self.purpose}/{purpose}")

    def bits(self) -> str:
        """Sample a uniform 64-bit integer. Distinct 64-bit keys never collide."""
        return f"xxhash64({literal(self.purpose)}, bigint({self.seed}), {self.key})"

    def uniform(self) -> str:
        """Sample a uniform double in [0, 1)."""
        return f"(shiftrightunsigned({self.bits()}, 11) / {2**53}D)"

    def poisson(self, mean: str) -> str:
        """Sample a Poisson count as a sum of independent parts, each drawn by inverse transform sampling."""
        n_parts = f"ceil({mean} / {_MAX_PART_SIZE})"
        u, p_zero = self.uniform(), f"exp(-{mean})"
        part_u = (
            f"IF(part = 1, {u}, {replace(self, key=f'{self.key}, part').uniform()})"
        )
        part_mean = f"({mean} / {n_parts})"
        inverse_cdf = f"""aggregate(
            sequence(1, int({part_mean} + 8 * sqrt({part_mean})) + 10),
            named_struct('mass', exp(-{part_mean}), 'left', {part_u} - exp(-{part_mean}), 'count', 0),
            (step, k) -> IF(step.left < 0, step, named_struct(
                'mass', step.mass * {part_mean} / k,
                'left', step.left - step.mass * {part_mean} / k,
                'count', k)),
            step -> step.count)"""
        # aggregate() is interpreted, so the common small counts take a fast path of plain arithmetic.
        terms = (
            " * ".join([literal(1 / math.factorial(k)), *[mean] * k])
            for k in range(_UNROLLED_COUNTS)
        )
        partial_sums = accumulate(terms, lambda acc, term: f"{acc} + {term}")
        fast_path_cases = [
            f"WHEN {u} < {p_zero} * ({total}) THEN {k}"
            for k, total in enumerate(partial_sums)
        ]
        return f"""CASE {' '.join(fast_path_cases)}
            ELSE aggregate(sequence(1, {n_parts}), 0, (total, part) -> total + {inverse_cdf}) END"""
