"""Exact drift statistics between one baseline and many windows.

The baseline is never replicated per window. Each statistic looks up only the values present in a
window and derives the contribution of the remaining reference values from the baseline's totals.
The cost is therefore linear in the size of the two inputs, regardless of the number of windows.

In the formulas, ``m`` and ``n`` are the total reference and window counts, and ``r`` and ``c`` are
the corresponding counts for one cell (a bin, a categorical level or a single value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmon.functions.sql import (
    quote_identifier,
    quote_identifiers,
    alias_expressions,
)
from sparkmon.operators.baseline import BIN_NUMBER, Baseline
from sparkmon.operators.cells import IS_NULL
from sparkmon.operators.grouping import extend, group_key, union_by_name, summarize
from sparkmon.operators.ordered import (
    Ordering,
    fits_in_one_bucket,
    group_sum,
    max_before,
    add_window_aggregates,
    sum_before,
)
from sparkmon.session import materialize

# Proportions are clipped to this minimum, without renormalising, so that an empty cell has a finite PSI term.
_MIN_PROPORTION = "1e-6"

# Minimum combined count (r + c) for a level to have an expected count of at least five on both sides.
_MIN_CELL_COUNT = "((5 * (m + n) - 1) DIV least(m, n) + 1)"

# A window's empirical CDF is constant between its values, so the distance peaks at or just before one of them.
_CDF_DISTANCE = (
    "greatest(abs(r_below / m - c_below / n), abs(r_reached / m - (c_below + c) / n))"
)

_SUMMARY_COLUMNS = ("reference_n", "current_n", "reference_mean", "current_mean")


def _psi_term(reference_proportion: str, current_proportion: str) -> str:
    r, c = (
        f"greatest({proportion}, {_MIN_PROPORTION})"
        for proportion in (reference_proportion, current_proportion)
    )
    return f"(({c} - {r}) * ln({c} / {r}))"


def _chi_square_term(r: str, c: str) -> str:
    """Return SQL for one cell's (observed - expected)^2 / expected, summed over both sides."""
    return (
        f"(pow(double({r}) * n - double({c}) * m, 2) / (double(m) * n * ({r} + {c})))"
    )


def _sum_over_reference_cells(term: str, initial_value: str = "0L") -> str:
    return f"aggregate(cell_sizes, {initial_value}, (sum, size) -> sum + size.cells * {term})"


class Comparison:
    """Compares value ``counts``, grouped into windows by the ``by`` columns, with a baseline.

    Every result has one row per window and feature, with the sample sizes and means of both sides.
    ``counts`` may be read several times, so it should be materialized; ``n_counts`` is an upper bound on its row count.
    If ``max_window_rows`` is small enough, each window is sorted whole, which avoids the shuffles needed for bucketing.
    """

    def __init__(
        self,
        baseline: Baseline,
        counts: DataFrame,
        n_counts: int,
        by: Sequence[str],
        max_window_rows: int | None = None,
    ):
        self.baseline = baseline
        self.counts = counts
        self.by = [*baseline.per, *(name for name in by if name not in baseline.per)]
        self._n_rows = n_counts + baseline.n_counts
        self._small_windows = max_window_rows is not None and fits_in_one_bucket(
            counts.sparkSession, max_window_rows
        )
        self._pair = [*baseline.keys, "window"]
        self._current = counts.selectExpr(
            f"{group_key(self.by)} AS window",
            *quote_identifiers(baseline.keys),
            "value",
            "level",
            "n AS c",
        )

    def binned(self) -> DataFrame:
        """Return null counts, ``psi``, and ``chi_square`` with its ``n_levels``, ``n_pooled`` and ``n_cells``.

        The statistics are null when either side has no values.
        """
        return self._unpacked(self._binned())

    def distances(self, wasserstein: bool = True) -> DataFrame:
        """Return ``ks_statistic``, ``effective_n`` and ``wasserstein`` for numeric features with values on both sides."""
        return self._unpacked(self._distances(wasserstein))

    def everything(self, wasserstein: bool = True) -> DataFrame:
        """Return the result of :meth:`binned` left-joined with :meth:`distances`."""
        binned = self._binned()
        distances = self._distances(wasserstein).drop(*_SUMMARY_COLUMNS)
        if self._small_windows:
            # Both sides are sorted by window, so a single task would otherwise run both sorts and the join.
            distances = materialize(distances)
        return self._unpacked(binned.join(distances, self._pair, "left"))

    def _unpacked(self, df: DataFrame) -> DataFrame:
        stat_columns = [name for name in df.columns if name not in self._pair]
        return df.selectExpr(
            *(f"window.{quote_identifier(name)}" for name in self.by),
            "feature",
            *stat_columns,
        )

    def _occupied_cells(self) -> DataFrame:
        """Count each window's non-empty bins and levels, and its nulls. ``r`` is null unless both sides have values."""
        keys = self.baseline.keys
        reference_levels = self.baseline.counts.filter("level IS NOT NULL").selectExpr(
            *quote_identifiers(keys), "level", "n AS level_count"
        )
        levels = self._current.filter("level IS NOT NULL").join(
            reference_levels, [*keys, "level"], "left"
        )
        joined = union_by_name(levels, self._current.filter("level IS NULL")).join(
            self.baseline.profile, keys, "left"
        )
        cells = summarize(
            extend(joined, bin=BIN_NUMBER),
            [*self._pair, "bin", "level"],
            rows="sum(c)",
            c=f"sum(IF({IS_NULL}, 0, c))",
            value_sum="sum(value * c)",
            m="max(reference_n)",
            r=f"max(IF({IS_NULL} OR reference_n IS NULL, NULL, coalesce(bin_counts[bin], level_count, 0)))",
        )
        if self._small_windows:
            level_order = Ordering(("level",))
        else:
            level_order = Ordering.of(
                self.counts.filter("level IS NOT NULL"),
                keys,
                "level",
                n_rows=self._n_rows,
            )
        return add_window_aggregates(cells, self._pair, level_order, n=group_sum("c"))

    def _binned(self) -> DataFrame:
        """Aggregate each window's non-empty cells, then add the contribution of reference-only cells.

        For the chi-square test, levels below the minimum count are pooled into one cell. A level is ``large``
        if its reference count alone meets the minimum, and ``lifted`` if only its combined count does.
        """
        is_large = f"r >= {_MIN_CELL_COUNT}"
        is_unpooled = f"r + c >= {_MIN_CELL_COUNT}"
        sum_terms = {
            "occupied_psi": _psi_term("r / m", "c / n"),
            "occupied_psi_if_empty": _psi_term("r / m", "0"),
            "occupied_r": "r",
            "new_levels": "int(r = 0)",
            "occupied_large_r": f"IF({is_large}, r, 0)",
            "lifted": f"int({is_unpooled} AND NOT {is_large})",
            "lifted_r": f"IF({is_unpooled} AND NOT {is_large}, r, 0)",
            "kept_chi_square": f"IF({is_unpooled}, {_chi_square_term('r', 'c')}, 0)",
            "pool_c": f"IF({is_unpooled}, 0, c)",
        }
        window_totals = summarize(
            self._occupied_cells(),
            self._pair,
            n_rows="sum(rows)",
            current_n="sum(c)",
            current_mean="try_divide(sum(value_sum), sum(c))",
            **{
                name: f"sum(IF(r IS NULL, NULL, {term}))"
                for name, term in sum_terms.items()
            },
        )
        with_sample_sizes = extend(
            window_totals.join(self.baseline.profile, self.baseline.keys, "left"),
            m="reference_n",
            n="nullif(current_n, 0)",
        )
        totals = extend(
            with_sample_sizes,
            psi_if_all_empty=_sum_over_reference_cells(
                _psi_term("size.n / m", "0"), "0D"
            ),
            n_levels=f"new_levels + {_sum_over_reference_cells('int(size.n > 0)')}",
            unpooled=f"lifted + {_sum_over_reference_cells(f'int(size.n >= {_MIN_CELL_COUNT})')}",
            large_r=_sum_over_reference_cells(
                f"IF(size.n >= {_MIN_CELL_COUNT}, size.n, 0)"
            ),
        )
        pooled_term = f"IF(n_levels > unpooled, {_chi_square_term('(m - large_r - lifted_r)', 'pool_c')}, 0)"
        statistics = {
            "n_null": "n_rows - current_n",
            "reference_n": "coalesce(m, 0)",
            "psi": "occupied_psi + IF(occupied_r = m, 0, greatest(psi_if_all_empty - occupied_psi_if_empty, 0))",
            "n_pooled": "n_levels - unpooled",
            "n_cells": "unpooled + int(n_levels > unpooled)",
            "chi_square": f"kept_chi_square + (large_r - occupied_large_r) * (n / m) + {pooled_term}",
        }
        passthrough_columns = (
            "n_rows",
            "current_n",
            "reference_mean",
            "current_mean",
            "binning",
            "n_levels",
        )
        return totals.selectExpr(
            *quote_identifiers(self._pair),
            *passthrough_columns,
            *alias_expressions(statistics),
        )

    def _steps(self, keep_reference: bool) -> DataFrame:
        """Return each numeric value in a window with both sides' counts at and below that value.

        Both sides are unioned and sorted by value, with reference rows first on ties, so that every
        window row gets the reference's running totals. Reference rows have a null ``window``.
        """
        keys = self.baseline.keys
        reference = self.baseline.counts.selectExpr(
            *quote_identifiers(keys), "value", "n AS c"
        )
        combined = union_by_name(self._current.drop("level"), reference).filter(
            "value IS NOT NULL"
        )
        ordering = Ordering.of(
            combined,
            keys,
            "value",
            "IF(window IS NULL, NULL, xxhash64(window))",
            n_rows=self._n_rows,
        )
        r = "IF(window IS NULL, c, 0)"
        cumulative = add_window_aggregates(
            combined,
            keys,
            ordering,
            r_reached=sum_before(r),
            sum_reached=sum_before(f"value * {r}"),
            passed=max_before("IF(window IS NULL, struct(value, c), NULL)"),
            m=group_sum(r),
            reference_sum=group_sum(f"value * {r}"),
        )
        cumulative = extend(
            cumulative, r_below="r_reached - IF(passed.value = value, passed.c, 0)"
        )
        filtered = (
            cumulative if keep_reference else cumulative.filter("window IS NOT NULL")
        )
        if self._small_windows and not keep_reference:
            ordering = Ordering(ordering.keys)
        return add_window_aggregates(
            filtered, self._pair, ordering, c_below=sum_before("c"), n=group_sum("c")
        ).filter("m > 0")

    def _areas(self, cdf_steps: DataFrame) -> DataFrame:
        """Compute each step's contribution to the area between the two CDFs, split across two rows.

        The area is integrated over cumulative probability (``share``). A window value x spans ``start`` to
        ``end``; the reference quantile function is below x up to ``crossing`` and above it afterwards.
        With L the integral of that function, the value contributes
        x * (2 crossing - start - end) + L(start) + L(end) - 2 L(crossing).
        L is piecewise linear with a knot (``corner``) per reference value, and is looked up in a second sorted pass.
        """
        intervals = extend(
            cdf_steps,
            start="c_below / n",
            end="(c_below + c) / n",
            reach="r_reached / m",
        )
        crossing = "least(greatest(reach, start), end)"
        partial_area = f"value * (2 * {crossing} - start - end) - IF(start < reach AND reach < end, 2 * sum_reached / m, 0)"
        knot = (
            "named_struct('value', value, 'share', start, 'integral', sum_reached / m)"
        )
        endpoints = intervals.selectExpr(
            *(*quote_identifiers(self._pair), "m", "n", "reference_sum", "value"),
            f"IF(window IS NULL, {knot}, NULL) AS corner",
            f"""stack(2,
                start, IF(reach <= start, -1, 1), {partial_area}, gap, c,
                IF(window IS NULL, NULL, end), IF(reach >= end, -1, 1), 0D, 0D, 0L) AS (share, sign, known, gap, c)""",
        ).filter("share IS NOT NULL")
        ordering = Ordering.of_shares(
            endpoints.sparkSession, "share", "window IS NOT NULL", n_rows=self._n_rows
        )
        endpoints = materialize(endpoints) if ordering.large else endpoints
        with_knots = add_window_aggregates(
            endpoints, self.baseline.keys, ordering, last=max_before("corner")
        ).filter("window IS NOT NULL")
        return extend(
            with_knots,
            area="known + sign * (last.integral + last.value * (share - last.share))",
        )

    def _distances(self, wasserstein: bool) -> DataFrame:
        cdf_steps = extend(self._steps(keep_reference=wasserstein), gap=_CDF_DISTANCE)
        return summarize(
            self._areas(cdf_steps) if wasserstein else cdf_steps,
            self._pair,
            reference_n="max(m)",
            current_n="max(n)",
            reference_mean="max(reference_sum / m)",
            current_mean="sum(value * c) / max(n)",
            ks_statistic="max(gap)",
            effective_n="greatest(bigint(rint(double(max(m)) * max(n) / (max(m) + max(n)))), 1)",
            **(
                {"wasserstein": "IF(max(gap) = 0, 0, abs(sum(area)))"}
                if wasserstein
                else {}
            ),
        )
