"""Running totals, ranks and top-N rows for groups that are too large for one task.

A window function sorts each group in a single task. This module samples the data to detect large
groups and range-partitions them by sort key into buckets (slices) of bounded size. Each bucket is
aggregated, and the few bucket totals are accumulated into offsets, which are then combined with the
window results within each bucket. All other groups use a plain window. Sampling only affects how
the work is distributed; the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.sql import (
    quote_identifier,
    quote_identifiers,
    literal,
    is_in,
    struct,
)
from sparkmon.operators.grouping import broadcast_if_small, extend, group_key, summarize
from sparkmon.session import materialize_with_count

SLICE_ROWS_SETTING = "spark.sparkmon.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
MAX_SLICES = 16_384

_SAMPLES_PER_SLICE = 20
_BUCKETS_PER_TASK = 2
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _get_rows_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def fits_in_one_bucket(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a group of ``n_rows`` is small enough to sort in a single task."""
    return n_rows <= _get_rows_per_bucket(spark)


def get_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of tasks needed to bound the rows per task, or None if one task is enough."""
    n_tasks = math.ceil(n_rows / (_BUCKETS_PER_TASK * _get_rows_per_bucket(spark)))
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None


def _get_bucket_count(
    spark: SparkSession, n_rows: int, rows_per_bucket: int | None = None
) -> int:
    rows_per_bucket = rows_per_bucket or _get_rows_per_bucket(spark)
    if n_rows <= rows_per_bucket:
        return 1
    # Buckets are hash-partitioned across tasks, so several per core are needed to balance the load.
    return min(
        max(
            math.ceil(n_rows / rows_per_bucket),
            4 * spark.sparkContext.defaultParallelism,
        ),
        MAX_SLICES,
    )


@dataclass(frozen=True)
class Ordering:
    """Ascending sort keys and, for groups matching the ``large`` predicate, the ``steps`` that assign buckets.

    Each step is an expression that updates the bucket index ``_slice``, initially 0, from the row's ``_position``.
    """

    keys: tuple[str, ...]
    large: str | None = None
    position: str = "NULL"
    steps: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        *keys: str,
        n_rows: int | None = None,
        slice_rows: int | None = None,
    ) -> Ordering:
        """Use a bounded sample to detect groups larger than one bucket and choose balanced range boundaries.

        The ordering is also valid for any grouping finer than ``by``. ``n_rows`` may be an upper bound.
        ``slice_rows`` overrides the session's bucket size, which is useful for unusually wide rows.
        """
        n_rows = df.count() if n_rows is None else n_rows
        n_buckets = _get_bucket_count(df.sparkSession, n_rows, slice_rows)
        if n_buckets == 1:
            return cls(keys)
        group_hash = f"xxhash64({', '.join(['0', *quote_identifiers(by)])})"
        sort_key = (
            keys[0]
            if len(keys) == 1
            else struct({f"k{i}": key for i, key in enumerate(keys)})
        )
        sample_df = df.selectExpr(f"{group_hash} AS group", f"{sort_key} AS key")
        sample_df = sample_df.sample(
            min(1.0, _SAMPLES_PER_SLICE * n_buckets / n_rows), seed=0
        )
        large_groups_df = summarize(
            sample_df, ["group"], keys="collect_list(key)"
        ).filter(f"size(keys) > {_SAMPLES_PER_SLICE}")
        boundaries_agg = f"filter(sort_array(flatten(collect_list(keys))), (cut, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0)"
        summary_df = large_groups_df.selectExpr(
            "collect_list(group)",
            f"to_json({boundaries_agg})",
            f"size({boundaries_agg})",
        )
        large_group_hashes, boundaries_json, n_boundaries = summary_df.first()
        if not large_group_hashes:
            return cls(keys)
        # Unroll the binary search into one projection per step so that it stays in whole-stage codegen.
        boundaries = f"from_json({literal(boundaries_json)}, 'array<{dict(sample_df.dtypes)['key']}>')"
        strides = [2**bit for bit in reversed(range(n_boundaries.bit_length()))]
        steps = (
            f"_slice + IF(get({boundaries}, _slice + {stride - 1}) <= _position, {stride}, 0)"
            for stride in strides
        )
        return cls(keys, is_in(group_hash, large_group_hashes), sort_key, tuple(steps))

    @classmethod
    def of_shares(
        cls, spark: SparkSession, fraction: str, *tiebreakers: str, n_rows: int
    ) -> Ordering:
        """Split a sort key ranging from 0 to 1 into equal-width buckets, without scanning the data."""
        n_buckets = _get_bucket_count(spark, n_rows)
        return cls(
            (fraction, *tiebreakers),
            "TRUE" if n_buckets > 1 else None,
            fraction,
            (f"int(_position * {n_buckets})",),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the bucket index ``_slice``, which is null for groups that are not large."""
        df = extend(df, _slice=f"IF({self.large}, 0, NULL)", _position=self.position)
        for step in self.steps:
            df = extend(df, _slice=step)
        return df


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate over either the preceding rows of a group or the entire group."""

    function: str
    value: str
    rows: str

    def over(
        self, by: Sequence[str], keys: Sequence[str], value: str | None = None
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(quote_identifiers(by))}" if by else ""
        )
        window_expr = f"{self.function}({value or self.value}) OVER ({partition_clause} ORDER BY {', '.join(keys)} {self.rows})"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def continued(self, offset: str, keys: Sequence[str]) -> str:
        """Combine a bucket's local aggregate with its ``offset``, which is null if the group is not split."""
        local_aggregate = self.over(["_part"], keys)
        if self.rows == _ALL_ROWS_FRAME:
            return f"coalesce({offset}, {local_aggregate})"
        return (
            f"coalesce({offset}, 0) + {local_aggregate}"
            if self.function == "sum"
            else f"greatest({offset}, {local_aggregate})"
        )


def sum_before(value: str) -> WindowAggregate:
    """Build a sum over the group's preceding rows, which is 0 for the first row."""
    return WindowAggregate("sum", value, _PRECEDING_ROWS_FRAME)


def max_before(value: str) -> WindowAggregate:
    """Build a maximum over the group's preceding rows, which is null for the first row."""
    return WindowAggregate("max", value, _PRECEDING_ROWS_FRAME)


def group_sum(value: str) -> WindowAggregate:
    """Build a sum over the entire group."""
    return WindowAggregate("sum", value, _ALL_ROWS_FRAME)


def _parts(
    df: DataFrame,
    by: Sequence[str],
    ordering: Ordering,
    columns: dict[str, WindowAggregate],
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their window partition key ``_part``, and the aggregate offsets for each bucket."""
    bucketed_df = ordering.sliced(df)
    partition_key = f"{group_key([*by, '_slice'])} AS _part"
    bucket_aggregates = {
        name: f"{agg.function}({agg.value})" for name, agg in columns.items()
    }
    bucket_totals_df = summarize(
        ordering.sliced(df.filter(ordering.large)), [*by, "_slice"], **bucket_aggregates
    )
    offset_exprs = [
        f"{agg.over(by, ['_slice'], quote_identifier(name))} AS {quote_identifier(name)}"
        for name, agg in columns.items()
    ]
    return bucketed_df.selectExpr(
        *quote_identifiers(df.columns), partition_key
    ), bucket_totals_df.selectExpr(partition_key, *offset_exprs)


def add_window_aggregates(
    df: DataFrame,
    by: Sequence[str],
    ordering: Ordering,
    n_tasks: int | None = None,
    /,
    **columns: WindowAggregate,
) -> DataFrame:
    """Add window aggregates per group. The order of rows with equal sort keys is nondeterministic.

    If there are large groups, ``df`` is read twice, so it should be a scan or a materialized table.
    ``n_tasks`` overrides the session's number of shuffle partitions for the sort.
    """
    if ordering.large is None:
        partitioned_df = (
            df.repartition(n_tasks, *quote_identifiers(by)) if n_tasks and by else df
        )
        return extend(
            partitioned_df,
            **{name: agg.over(by, ordering.keys) for name, agg in columns.items()},
        )
    partitioned_df, offsets_df = _parts(df, by, ordering, columns)
    if n_tasks:
        # ``_part`` already contains the grouping columns, so drop them to avoid shuffling two copies.
        shuffled_df = partitioned_df.drop(*by).repartition(n_tasks, "_part")
        partitioned_df = extend(
            shuffled_df, **{name: f"_part.{quote_identifier(name)}" for name in by}
        ).select(*quote_identifiers(partitioned_df.columns))
    window_exprs = {
        name: agg.continued(quote_identifier(name), ordering.keys)
        for name, agg in columns.items()
    }
    return extend(
        partitioned_df.join(offsets_df, "_part", "left"), **window_exprs
    ).drop("_part")


def add_row_index(
    df: DataFrame, by: Sequence[str], *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Add ``place``, the 0-based row index within each group in ascending key order."""
    return add_window_aggregates(
        df, by, Ordering.of(df, by, *keys, n_rows=n_rows), place=sum_before("1")
    )


def get_first_rows(
    df: DataFrame, by: Sequence[str], key: str, limit: int, n_rows: int | None = None
) -> DataFrame:
    """Return the first ``limit`` rows per group by ascending ``key``, with ``place`` (0-based) and ``group_rows``.

    Buckets that start beyond the limit are pruned before their rows are shuffled.
    """
    ordering = Ordering.of(df, [], key, n_rows=n_rows)
    columns = {"place": sum_before("1"), "group_rows": group_sum("1")}
    within_limit = f"place < {int(limit)}"
    if ordering.large is None:
        return add_window_aggregates(df, by, ordering, **columns).filter(within_limit)
    partitioned_df, offsets_df = _parts(df, by, ordering, columns)
    candidates_df = partitioned_df.join(
        broadcast_if_small(*materialize_with_count(offsets_df.filter(within_limit))),
        "_part",
    )
    window_exprs = {
        name: agg.continued(name, ordering.keys) for name, agg in columns.items()
    }
    return extend(candidates_df, **window_exprs).filter(within_limit).drop("_part")


def get_latest_rows(
    df: DataFrame, by: Sequence[str], key: str, limit: int
) -> DataFrame:
    """Return the ``limit`` rows with the highest integer ``key`` per group; ``row_no`` is 1 for the oldest of them."""
    latest_df = get_first_rows(df, by, f"~{quote_identifier(key)}", limit)
    return latest_df.selectExpr(
        *quote_identifiers(df.columns),
        f"int(least(group_rows, {int(limit)}) - place) AS row_no",
    )
