"""Range aggregations, as-of joins and interval joins that avoid a Cartesian product per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmon.functions.clock import MICROS_PER_SECOND, micros_between
from sparkmon.functions.sql import quote_identifier, quote_identifiers, literal
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.ordered import (
    Ordering,
    max_before,
    add_window_aggregates,
    sum_before,
)
from sparkmon.session import materialize_with_count

_MAX_BUCKETS = 256

# Bucket widths in microseconds, from 4 seconds to about 500 years.
_BUCKET_WIDTHS = tuple(
    4 * MICROS_PER_SECOND * _MAX_BUCKETS**level for level in range(5)
)


def range_sums(
    ranges_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    range_id: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each range, sum ``sum_columns`` over the points with the same key and ``at`` in ``[low, high]``.

    Each sum is the running total at the range's end minus that at its start, so the cost is linear in
    the number of ranges and points regardless of overlap. Use integer or decimal columns to keep the
    difference exact, and pre-aggregate the points to one row per key and ``at``.
    """
    range_columns = [name for name in ranges_df.columns if name not in ("low", "high")]
    boundary_events_df = ranges_df.selectExpr(
        *quote_identifiers(range_columns), "stack(2, low, -1, high, 1) AS (at, _side)"
    )
    point_events_df = points_df.selectExpr(
        *quote_identifiers([*keys, "at", *sum_columns]), "0 AS _side"
    )
    timeline_df, n_rows = materialize_with_count(
        union_by_name(boundary_events_df, point_events_df)
    )
    ordering = Ordering.of(
        timeline_df, keys, "at", "_side", quote_identifier(range_id), n_rows=n_rows
    )
    running_totals_df = add_window_aggregates(
        timeline_df,
        keys,
        ordering,
        **{f"_{name}": sum_before(quote_identifier(name)) for name in sum_columns},
    )
    difference_exprs = {
        name: f"max({quote_identifier('_' + name)}) FILTER (WHERE _side = 1) - max({quote_identifier('_' + name)}) FILTER (WHERE _side = -1)"
        for name in sum_columns
    }
    return summarize(
        running_totals_df.filter("_side != 0"), range_columns, **difference_exprs
    )


def as_of(df: DataFrame, states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As-of join each row to the latest state with the same key and ``since <= ts``.

    Both sides are unioned and sorted by time, and the latest state is forward-filled.
    """
    state_columns = [name for name in states_df.columns if name not in (*keys, "since")]
    changes_df = states_df.selectExpr(
        *quote_identifiers(keys),
        "since AS ts",
        f"struct(since, {', '.join(quote_identifiers(state_columns))}) AS _new",
    )
    timeline_df, n_rows = materialize_with_count(union_by_name(df, changes_df))
    ordering = Ordering.of(timeline_df, keys, "ts", "_new IS NULL", n_rows=n_rows)
    filled_df = add_window_aggregates(
        timeline_df, keys, ordering, _state=max_before("_new")
    )
    return filled_df.filter("_new IS NULL").selectExpr(
        *quote_identifiers(df.columns), "_state.*"
    )


def _bucket_width(duration_micros: str) -> str:
    """Build an expression for the smallest width that fits the duration in ``_MAX_BUCKETS`` buckets."""
    when_clauses = " ".join(
        f"WHEN abs({duration_micros}) <= {width * _MAX_BUCKETS} THEN {width}L"
        for width in _BUCKET_WIDTHS[:-1]
    )
    return f"CASE {when_clauses} ELSE {_BUCKET_WIDTHS[-1]}L END"


def filter_candidate_points(
    points_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct points that share a key and time bucket with a range; only these can fall in one.

    The bucket is part of the join key, so a hot key is spread across many tasks.
    Bucket width is chosen per range, so an outlier spanning years does not widen other ranges' buckets.
    Wide buckets are salted to avoid skew.
    """
    join_keys = [*keys, "_width", "_bucket", "_salt"]
    n_salts = f"IF(_width = {_BUCKET_WIDTHS[0]}, 1, {_MAX_BUCKETS})"
    ranges_df = extend(ranges_df, _width=_bucket_width("high - low"))
    (widths_in_use,) = ranges_df.selectExpr("collect_set(_width)").first()
    range_buckets_df = extend(
        ranges_df, _bucket="explode(sequence(low DIV _width, high DIV _width))"
    ).select(*quote_identifiers(join_keys[:-1]))
    range_buckets_df = extend(
        range_buckets_df.distinct(), _salt=f"explode(sequence(0L, {n_salts} - 1))"
    )
    point_buckets_df = extend(
        points_df, _width=f"explode(CAST({literal(widths_in_use)} AS array<bigint>))"
    )
    point_buckets_df = extend(
        point_buckets_df,
        _bucket="at DIV _width",
        _salt=f"pmod(xxhash64(at), {n_salts})",
    )
    return (
        point_buckets_df.join(range_buckets_df, join_keys, "left_semi")
        .select(*quote_identifiers(points_df.columns))
        .distinct()
    )


def join_overlapping(
    df: DataFrame, windows_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows (``started_at``, ``ended_at``) to the windows (``opens``, ``closes``) they overlap, bounds inclusive.

    Both sides are joined on the time buckets they cover, and pairs are deduplicated by keeping only the
    first shared bucket. Each pair joins at the bucket width of its longer interval, so an outlier spanning
    years neither causes a row explosion nor coarsens the join for other rows.
    """

    def bucket_expr(ts: str) -> str:
        return f"unix_micros({ts}) DIV greatest(_row_width, _window_width)"

    def explode_buckets(
        intervals_df: DataFrame,
        start: str,
        end: str,
        other_width_column: str,
        widths: Sequence[int],
    ) -> DataFrame:
        exploded_df = intervals_df.selectExpr(
            "*",
            f"explode(CAST({literal(widths)} AS array<bigint>)) AS {other_width_column}",
        )
        return exploded_df.selectExpr(
            "*",
            f"explode(sequence({bucket_expr(start)}, {bucket_expr(end)})) AS _bucket",
        )

    df = extend(df, _row_width=_bucket_width(micros_between("started_at", "ended_at")))
    windows_df = extend(
        windows_df, _window_width=_bucket_width(micros_between("opens", "closes"))
    )
    (widths_in_use,) = windows_df.selectExpr("collect_set(_window_width)").first()
    bucket_keys = ["_row_width", "_window_width", "_bucket"]
    pairs_df = explode_buckets(
        df, "started_at", "ended_at", "_window_width", widths_in_use
    ).join(
        explode_buckets(windows_df, "opens", "closes", "_row_width", _BUCKET_WIDTHS),
        [*keys, *bucket_keys],
    )
    first_shared_bucket = bucket_expr(
        "greatest(least(started_at, ended_at), least(opens, closes))"
    )
    return pairs_df.filter(
        f"ended_at >= opens AND started_at <= closes AND _bucket = {first_shared_bucket}"
    ).drop(*bucket_keys)
