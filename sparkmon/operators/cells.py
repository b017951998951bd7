"""Unpivot a feature table to long format so that a single aggregation covers every feature."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sparkmon.contract import Feature
from sparkmon.functions.sql import quote_identifiers, literal, alias_expressions, struct
from sparkmon.operators.grouping import extend, summarize

IS_NULL = "(value IS NULL AND level IS NULL)"


def absent(frame: DataFrame, features: Sequence[Feature]) -> list[str]:
    """Return the names of the features missing from the DataFrame's columns (case-sensitive)."""
    columns = set(frame.columns)
    return [feature.name for feature in features if feature.name not in columns]


def add_missing_features(frame: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add a null column for each feature missing from the DataFrame."""
    missing_features = absent(frame, features)
    null_exprs = {
        f.name: f"CAST(NULL AS {f.sql_type})"
        for f in features
        if f.name in missing_features
    }
    return (
        extend(frame.drop(*missing_features), **null_exprs)
        if missing_features
        else frame
    )


def is_complete(features: Sequence[Feature]) -> str:
    """Return a SQL predicate that is true when every feature value is non-null."""
    return (
        "("
        + " AND ".join(f"{feature.value()} IS NOT NULL" for feature in features)
        + ")"
    )


def cells(
    frame: DataFrame, features: Sequence[Feature], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with numbers in ``value`` and categories in ``level``."""
    cell_exprs = {
        f.name: (
            struct({"value": f.value(), "level": "string(NULL)"})
            if f.is_numeric
            else struct({"value": "double(NULL)", "level": f.value()})
        )
        for f in features
    }
    wide_df = add_missing_features(frame, features).selectExpr(
        *quote_identifiers(id_cols), *alias_expressions(cell_exprs)
    )
    return wide_df.unpivot(
        quote_identifiers(id_cols), None, "feature", "cell"
    ).selectExpr(*quote_identifiers(id_cols), "feature", "cell.*")


def value_counts(
    frame: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str] = (),
    **carried: tuple[str, str],
) -> DataFrame:
    """Count the occurrences (``n``) of each feature value per group, including nulls.

    ``carried`` specifies extra aggregates over the same rows, each given as ``(function, expression)``.
    """
    prepared_df = (
        extend(frame, **{name: expression for name, (_, expression) in carried.items()})
        if carried
        else frame
    )
    return summarize(
        cells(prepared_df, features, [*by, *carried]),
        [*by, "feature", "value", "level"],
        n="count(1)",
        **{name: f"{function}({name})" for name, (function, _) in carried.items()},
    )


def per_feature_expr(
    features: Sequence[Feature],
    build_expr: Callable[[Feature], str],
    otherwise: str = "NULL",
) -> str:
    """Build a CASE expression that applies a feature-specific expression to each long-format row."""
    branches = " ".join(
        f"WHEN {literal(f.name)} THEN {build_expr(f)}" for f in features
    )
    return f"CASE feature {branches} ELSE {otherwise} END" if branches else otherwise
