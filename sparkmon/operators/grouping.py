"""Grouping and lookup helpers. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmon.functions.sql import (
    quote_identifier,
    quote_identifiers,
    literal,
    alias_expressions,
    struct,
)
from sparkmon.session import materialize_with_count

BROADCAST_ROWS_SETTING = "spark.sparkmon.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows to broadcast, assuming narrow rows."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; otherwise leave ``df`` to a shuffle join."""
    return F.broadcast(df) if n_rows <= broadcast_limit(df.sparkSession) else df


def group_key(columns: Sequence[str]) -> str:
    """Build a non-null composite join or partition key from zero or more columns."""
    return struct(
        {name: quote_identifier(name) for name in columns} or {"everything": "TRUE"}
    )


def summarize(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Return one row per group, with a column for each named SQL aggregate."""
    return df.groupBy(*quote_identifiers(by)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    aliased_exprs = dict(zip(columns, alias_expressions(columns), strict=True))
    if aliased_exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased_exprs.values())
    return df.selectExpr(
        *(
            {name: quote_identifier(name) for name in df.columns} | aliased_exprs
        ).values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def full_outer_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Perform a full outer join in a single shuffle. Each DataFrame must have one row per key."""
    union_df = union_by_name(*dfs)
    value_columns = [name for name in union_df.columns if name not in keys]
    return summarize(
        union_df,
        keys,
        **{
            name: f"any_value({quote_identifier(name)}, TRUE)" for name in value_columns
        },
    )


def _join_on_key(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    join_key = f"{group_key(keys)} AS _key"
    return (
        df.selectExpr("*", join_key)
        .join(lookup_df.selectExpr("*", join_key).drop(*keys), "_key", "left")
        .drop("_key")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per key.

    A small lookup table is broadcast to avoid shuffling ``df``. The table is counted first unless ``n_rows``
    gives an upper bound. Without keys it must be a single row, whose values are added as literals.
    """
    if keys:
        lookup_with_count = (
            materialize_with_count(lookup_df) if n_rows is None else (lookup_df, n_rows)
        )
        return _join_on_key(df, broadcast_if_small(*lookup_with_count), keys)
    row = lookup_df.first() or dict.fromkeys(lookup_df.columns)
    return extend(
        df,
        **{
            name: f"CAST({literal(row[name])} AS {dtype})"
            for name, dtype in lookup_df.dtypes
        },
    )


def with_proportions(
    counts_df: DataFrame, by: Sequence[str], count_column: str
) -> DataFrame:
    """Add ``share``: each aggregated row's ``count_column`` as a fraction of its group's total."""
    totals_df = summarize(
        counts_df, by, _total=f"sum({quote_identifier(count_column)})"
    )
    return extend(
        _join_on_key(counts_df, totals_df, by),
        share=f"{quote_identifier(count_column)} / _total",
    ).drop("_total")
