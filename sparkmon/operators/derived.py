"""Derived features: row-wise expressions used as model inputs alongside the contract's features."""

from __future__ import annotations

from dataclasses import dataclass

from sparkmon.contract import CATEGORICAL, NUMERIC, Feature
from sparkmon.functions.sql import quote_identifier, literal


@dataclass(frozen=True)
class DerivedFeature:
    """A derived feature and the SQL expression that computes it."""

    feature: Feature
    expression: str

    def column(self) -> str:
        return f"{self.expression} AS {quote_identifier(self.feature.name)}"


def _numeric_value(column: str) -> str:
    return Feature(column, NUMERIC).value()


def difference(name: str, left: str, right: str) -> DerivedFeature:
    """Build a feature that subtracts column ``right`` from column ``left``; null if either is null."""
    return DerivedFeature(
        Feature(name, NUMERIC), f"{_numeric_value(left)} - {_numeric_value(right)}"
    )


def any_positive(name: str, *columns: str) -> DerivedFeature:
    """Build an indicator that is 1 if any of the columns is positive and 0 otherwise; never null."""
    condition = " OR ".join(f"{_numeric_value(column)} > 0" for column in columns)
    return DerivedFeature(Feature(name, NUMERIC), f"IF({condition}, 1, 0)")


def clipped_log1p(name: str, column: str) -> DerivedFeature:
    """Build a feature that computes ln(1 + x), with negative inputs clipped to zero."""
    value = _numeric_value(column)
    return DerivedFeature(
        Feature(name, NUMERIC), f"log1p(IF({value} < 0, 0D, {value}))"
    )


def band(
    name: str, column: str, up_to: dict[str, float], beyond: str
) -> DerivedFeature:
    """Bin a numeric column, labelling each value with the first band whose inclusive upper bound it does not exceed."""
    value = _numeric_value(column)
    when_clauses = " ".join(
        f"WHEN {value} <= {literal(upper_bound)} THEN {literal(level)}"
        for level, upper_bound in up_to.items()
    )
    expression = (
        f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {literal(beyond)} END"
    )
    return DerivedFeature(
        Feature(name, CATEGORICAL, allowed=(*up_to, beyond)), expression
    )
