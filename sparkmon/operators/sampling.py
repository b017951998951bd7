"""Seeded sampling that is deterministic regardless of row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from sparkmon.functions.draws import RandomStream
from sparkmon.functions.sql import quote_identifier, quote_identifiers, literal
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.operators.ordered import (
    Ordering,
    group_sum,
    add_row_index,
    add_window_aggregates,
    sum_before,
)
from sparkmon.session import materialize_with_count

_BUCKET_BITS = 10


def fraction_quota(fraction: float, nearest: bool = False) -> str:
    """Return a SQL quota for :func:`flag_exact_sample`: ``fraction * n_rows``, rounded down or to the nearest integer."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    rounding_offset = ratio.denominator if nearest else 0
    return f"((2 * n_rows * {ratio.numerator} + {rounding_offset}) DIV {2 * ratio.denominator})"


def flag_bernoulli_sample(
    df: DataFrame, flag_col: str, rate: float, draws: RandomStream
) -> DataFrame:
    """Flag each row independently with probability ``rate``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the rate must be from 0 to 1, not {rate}")
    return extend(df, **{flag_col: f"{draws.uniform()} < {literal(float(rate))}"})


def flag_exact_sample(
    df: DataFrame,
    flag_col: str,
    quota: str,
    draws: RandomStream,
    by: Sequence[str] = (),
    among: str = "TRUE",
) -> DataFrame:
    """Flag a uniform sample of exactly ``quota`` rows per group. ``quota`` may reference ``n_rows``.

    Of the rows matching ``among``, those with the smallest random draws are selected. A histogram of the
    draws locates the bucket where the quota is reached, and only that bucket (about 1 in 1,024 rows) is
    sorted to find the cutoff. The input rows themselves are never shuffled.
    """
    draws_df = df.filter(among).selectExpr(
        *quote_identifiers(by), f"{draws.bits()} AS draw"
    )
    draws_df = extend(draws_df, bucket=f"shiftright(draw, {64 - _BUCKET_BITS})")
    histogram_df = summarize(draws_df, [*by, "bucket"], n="count(1)")
    boundary_df = add_window_aggregates(
        histogram_df,
        by,
        Ordering(("bucket",)),
        below=sum_before("n"),
        n_rows=group_sum("n"),
    )
    boundary_df = extend(boundary_df, lacking=f"least({quota}, n_rows) - below").filter(
        "lacking BETWEEN 1 AND n"
    )
    boundary_df = boundary_df.selectExpr(
        *quote_identifiers(by), "bucket AS last_bucket", "lacking"
    )
    boundary_df, n_groups = (
        materialize_with_count(boundary_df) if by else (boundary_df, 1)
    )
    candidates_df, n_candidates = materialize_with_count(
        join_lookup(draws_df, boundary_df, by, n_groups).filter("bucket = last_bucket")
    )
    ranked_df = add_row_index(
        candidates_df, [*by, "bucket"], "draw", n_rows=n_candidates
    )
    cutoffs_df = ranked_df.filter("place + 1 = lacking").selectExpr(
        *quote_identifiers(by), "draw AS _cutoff"
    )
    is_sampled = f"coalesce(({among}) AND {draws.bits()} <= _cutoff, FALSE)"
    return extend(
        join_lookup(df, cutoffs_df, by, n_groups), **{flag_col: is_sampled}
    ).drop("_cutoff")


def sample_windows(
    df: DataFrame, key: str, seeds: Sequence[int], size: int
) -> DataFrame:
    """Sample ``size`` rows per ``seed``, uniformly and without replacement, or all rows if there are fewer.

    Rows are prefiltered by a threshold on their random draw, so only likely candidates are shuffled. The
    result is counted, and in the very unlikely case that a window is too small, sampling is retried with
    a higher threshold.
    """
    n_rows = df.count()
    draws = RandomStream(quote_identifier(key), "seed", "window")
    exploded_df = df.selectExpr("*", f"explode({literal(sorted(set(seeds)))}) AS seed")
    expected_candidates = size + 8 * math.sqrt(size) + 32
    while True:
        candidates_df = exploded_df.filter(
            f"{draws.uniform()} * {n_rows}D < {literal(expected_candidates)}"
        )
        ranked_df = add_row_index(
            candidates_df,
            ["seed"],
            draws.bits(),
            n_rows=len(seeds) * min(int(expected_candidates), n_rows),
        )
        windows_df, n_sampled = materialize_with_count(
            ranked_df.filter(f"place < {int(size)}").drop("place")
        )
        if (
            n_sampled == len(set(seeds)) * min(size, n_rows)
            or expected_candidates >= n_rows
        ):
            return windows_df
        expected_candidates *= 4


def add_bootstrap_counts(df: DataFrame, draws: RandomStream) -> DataFrame:
    """Add ``copies``, each row's Poisson bootstrap count, drawn with mean ``expected_copies``."""
    return extend(df, copies=draws.poisson("expected_copies"))


def weighted_bootstrap(
    df: DataFrame, weight: str, draws: RandomStream, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``weight`` and ``copies`` for a weighted resample that preserves each group's size in expectation."""
    weighted_df = extend(df, weight=weight)
    scale_df = summarize(weighted_df, by, _scale="count(1) / sum(weight)")
    return add_bootstrap_counts(
        extend(
            join_lookup(weighted_df, scale_df, by), expected_copies="weight * _scale"
        ).drop("_scale"),
        draws,
    )


def repeated(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times."""
    return df.selectExpr("*", "explode(array_repeat(0, copies)) AS _copy").drop("_copy")
