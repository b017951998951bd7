"""Exact, linearly interpolated quantiles, computed without collecting a large group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparkmon.functions.sql import quote_identifiers, literal, alias_expressions
from sparkmon.operators.grouping import summarize
from sparkmon.operators.ordered import (
    Ordering,
    WindowAggregate,
    group_sum,
    add_window_aggregates,
    sum_before,
)
from sparkmon.session import materialize_with_count

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def approximate_quantiles(value: str, probabilities: Sequence[float]) -> str:
    """Build an aggregate that returns approximate quantiles using a mergeable sketch of bounded size."""
    return f"percentile_approx({value}, {literal(list(probabilities))}, {_SKETCH_ACCURACY})"


def add_cumulative_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    ordering: Ordering,
    **extra_aggregates: WindowAggregate,
) -> DataFrame:
    """Add the exclusive cumulative count ``below`` and the group ``total`` to counts ``n`` per distinct ``value``."""
    return add_window_aggregates(
        counts_df,
        by,
        ordering,
        below=sum_before("n"),
        total=group_sum("n"),
        **extra_aggregates,
    )


@dataclass(frozen=True)
class Quantile:
    """The quantile ``step / steps`` of ``total`` sorted values.

    The index uses integer arithmetic, so a quantile that falls on a data point returns that exact value.
    """

    step: int | str
    steps: int

    def place(self) -> str:
        """Build an expression for the 0-based index of the value at or just before the quantile."""
        return f"((total - 1) * {self.step} DIV {self.steps})"

    def between(self, lower: str, upper: str) -> str:
        """Build an expression that interpolates between the values at :meth:`place` and the next index."""
        remainder = f"((total - 1) * {self.step} % {self.steps})"
        interpolated = (
            f"{lower} + double({upper} - {lower}) * {remainder} / {self.steps}"
        )
        return (
            f"IF({remainder} = 0 OR {lower} = {upper}, double({lower}), {interpolated})"
        )


def compute_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percentiles: Sequence[int],
    **extra_aggregates: tuple[str, str],
) -> DataFrame:
    """Compute ``n_values``, ``maximum``, ``mean`` and one column per percentile (e.g. ``p50``) for each group.

    Null values are skipped. ``extra_aggregates`` are computed in the same pass, each given as
    ``(function, expression)`` where the function is 'sum', 'min' or 'max'.
    """
    values_df = df.selectExpr(
        *quote_identifiers(by),
        f"{value} AS value",
        *(
            f"{expression} AS {name}"
            for name, (_, expression) in extra_aggregates.items()
        ),
    )
    extra_exprs = {
        name: f"{function}({name})" for name, (function, _) in extra_aggregates.items()
    }
    counts_df, n_rows = materialize_with_count(
        summarize(
            values_df.filter("value IS NOT NULL"),
            [*by, "value"],
            n="count(1)",
            **extra_exprs,
        )
    )
    quantiles = {
        f"p{percentile}": Quantile(percentile, 100) for percentile in percentiles
    }
    bounds_df = summarize(
        add_cumulative_counts(
            counts_df, by, Ordering.of(counts_df, by, "value", n_rows=n_rows)
        ),
        by,
        total="coalesce(sum(n), 0)",
        **{
            f"{name}_lower": f"max(IF(below <= {q.place()}, value, NULL))"
            for name, q in quantiles.items()
        },
        **{
            f"{name}_upper": f"max(IF(below <= {q.place()} + 1, value, NULL))"
            for name, q in quantiles.items()
        },
        maximum="double(max(value))",
        mean="sum(double(value) * n) / sum(n)",
        **extra_exprs,
    )
    percentile_exprs = {
        name: q.between(f"{name}_lower", f"{name}_upper")
        for name, q in quantiles.items()
    }
    return bounds_df.selectExpr(
        *quote_identifiers(by),
        "total AS n_values",
        *alias_expressions(percentile_exprs),
        "maximum",
        "mean",
        *extra_exprs,
    )
