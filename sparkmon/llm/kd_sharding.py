"""Byte-balanced sharding with a k-d tree. Each shard is a leaf covering one bounding box of the metadata space.

All nodes of a level are split together, each along its widest dimension at the byte-weighted median.
The medians are exact but require no sorting or shuffling of rows: histograms iteratively narrow each search
range to a single point. The driver collects only the histograms, with a bounded number of bins per node.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from sparkmon.functions.sql import array, literal
from sparkmon.llm.rows import (
    column,
    join_source_rows_skewed,
    materialize_keyed_rows,
    skew_aware_lookup,
    row_digest,
    unpack_rows,
    utf8,
)
from sparkmon.operators.grouping import extend, summarize
from sparkmon.operators.ordered import Ordering, add_window_aggregates, sum_before
from sparkmon.session import materialize

# A point's position along a dimension is its coordinate followed by tie-breaker bits.
_COORDINATE_BITS = 22
_TIE_BITS = 40
_MEMBER_BITS = 20
_POSITION_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIE_BITS)
_BINS_PER_PASS, _LEAST_BINS = 16_384, 32


def _node_lookup_expr(values_by_node: dict[int, int], default: int) -> str:
    """Build a SQL expression that looks up the value for each row's ``node``."""
    values_json = json.dumps(
        [
            values_by_node.get(node, default)
            for node in range(max(values_by_node, default=0) + 1)
        ]
    )
    return (
        f"coalesce(get(from_json('{values_json}', 'array<bigint>'), node), {default}L)"
    )


@dataclass
class _KDTree:
    """A k-d tree rooted at node 1, where node n has children 2n and 2n + 1. Unsplit nodes send all points left."""

    depth: int = 0
    axes: dict[int, int] = field(default_factory=dict)
    cuts: dict[int, int] = field(default_factory=dict)

    def position(self) -> str:
        return f"(shiftleft(coordinates[int({_node_lookup_expr(self.axes, 0)})], {_TIE_BITS}) + tie)"

    def descend(self, points: DataFrame) -> DataFrame:
        child_expr = f"2 * node + int({self.position()} >= {_node_lookup_expr(self.cuts, _POSITION_UPPER_BOUND)})"
        return extend(
            points,
            node=f"aggregate(array_repeat(0, {self.depth}), 1, (node, step) -> {child_expr})",
        )


def _find_weighted_splits(
    points: DataFrame, targets: dict[int, int], ranges: dict[int, tuple[int, int]]
) -> dict[int, int]:
    """Find the split position for each node that brings the bytes on its left closest to the node's target."""
    splits = {}
    while ranges:
        n_bins = max(_BINS_PER_PASS // len(ranges), _LEAST_BINS)
        start = _node_lookup_expr(
            {node: low for node, (low, _) in ranges.items()}, _POSITION_UPPER_BOUND
        )
        width = _node_lookup_expr(
            {node: (high - low) // n_bins + 1 for node, (low, high) in ranges.items()},
            1,
        )
        binned = extend(
            points,
            bin=f"IF(position < {start}, -1, least((position - {start}) DIV {width}, {n_bins}))",
        )
        histogram = summarize(
            binned,
            ["node", "bin"],
            low="min(position)",
            high="max(position)",
            size="sum(size)",
        )
        active_ranges, ranges = ranges, {}
        for node, bins in groupby(
            sorted(histogram.collect()), key=lambda row: row.node
        ):
            if node not in active_ranges:
                continue
            remaining_bytes = targets[node]
            while remaining_bytes >= (median_bin := next(bins)).size:
                remaining_bytes -= median_bin.size
            if median_bin.low < median_bin.high:
                ranges[node] = median_bin.low, median_bin.high
            else:
                splits[node] = median_bin.low + (2 * remaining_bytes > median_bin.size)
    return splits


def _assign_leaf_shards(
    points: DataFrame, n_dimensions: int, n_shards: int, total_bytes: int
) -> DataFrame:
    """Grow the tree until each leaf maps to one shard, and add the ``shard`` column to the points."""
    tree, node_shards = _KDTree(), {1: range(n_shards)}
    bounds_exprs = {
        agg: array(f"{agg}(coordinates[{axis}])" for axis in range(n_dimensions))
        for agg in ("min", "max")
    }
    while any(len(shards) > 1 for shards in node_shards.values()):
        midpoints = {
            node: (shards.start + shards.stop + 1) // 2
            for node, shards in node_shards.items()
        }
        node_points = tree.descend(points)
        targets = {}
        ranges = {}
        cumulative_bytes = 0
        for node, size, lows, highs in sorted(
            summarize(node_points, ["node"], size="sum(size)", **bounds_exprs).collect()
        ):
            if len(node_shards[node]) > 1:
                axis = tree.axes[node] = max(
                    range(n_dimensions), key=lambda axis: highs[axis] - lows[axis]
                )
                ranges[node] = (
                    lows[axis] << _TIE_BITS,
                    (highs[axis] + 1 << _TIE_BITS) - 1,
                )
                # Target a fraction of the global total rather than the node's, so errors do not accumulate.
                targets[node] = min(
                    max(
                        total_bytes * midpoints[node] // n_shards - cumulative_bytes, 0
                    ),
                    size - 1,
                )
            cumulative_bytes += size
        tree.cuts |= _find_weighted_splits(
            extend(node_points, position=tree.position()), targets, ranges
        )
        tree.depth += 1
        left_shards = {
            2 * node: range(shards.start, midpoints[node])
            for node, shards in node_shards.items()
        }
        node_shards = left_shards | {
            2 * node + 1: range(midpoints[node], shards.stop)
            for node, shards in node_shards.items()
        }
    return extend(
        tree.descend(points),
        shard=f"int({_node_lookup_expr({n: shards.start for n, shards in node_shards.items()}, 0)})",
    )


def _as_number(df: DataFrame, dimension: str | Column) -> Column:
    value = column(dimension)
    if not isinstance(
        df.select(value).schema[0].dataType, (NumericType, TimestampType)
    ):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))


def _scale_coordinate(value: str, low: float | None, high: float | None) -> str:
    fraction = f"try_divide({value} / 2 - {literal(low)} / 2, {literal(high)} / 2 - {literal(low)} / 2)"
    return (
        f"coalesce(bigint({fraction} * {2**_COORDINATE_BITS - 1}), 0)"
        if low is not None
        else "0L"
    )


def assign_shards(
    metadata: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    size: str = "size",
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    group: str | None = None,
    slack: float = 0.02,
) -> DataFrame:
    """Add each row's ``shard`` and its zero-based ``slot`` within it, in deterministic pseudorandom order.

    The shard count is derived from ``target_bytes`` unless ``n_shards`` is given. Each dimension is scaled
    by its range over the whole table. Numbers and timestamps keep their order; other types are ordered by
    hash. Rows with the same ``group`` are co-located, but a group larger than ``slack`` times the shard size
    may be split. A shard therefore deviates from the mean size by at most that amount or the largest row's
    size. With very few or very large rows, some shards stay empty.

    Null and non-finite coordinates sort first, a null group is treated as a regular group, and sizes that
    are null or below 1 count as 1. Ties are broken by hash, even among duplicate rows. Existing ``shard``
    and ``slot`` columns are overwritten and all others preserved. Empty input returns an empty result.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    axes = range(len(dimensions))
    points, n_rows = materialize_keyed_rows(
        metadata,
        size=F.greatest(column(size).cast("long"), F.lit(1)),
        point=F.array(*(_as_number(metadata, dimension) for dimension in dimensions)),
        group=F.xxhash64(column(group) if group else row_digest(metadata)),
    )
    bounds_exprs = (
        array(f"{agg}(point[{axis}])" for axis in axes) for agg in ("min", "max")
    )
    total_bytes, max_row_bytes, lows, highs = points.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)", *bounds_exprs
    ).first()
    n_shards = n_shards or max(math.ceil(total_bytes / target_bytes), 1)

    groups = summarize(
        points,
        ["group"],
        shared_point="min(point)",
        group_size="sum(size)",
        n_members="count(*)",
    )
    points = skew_aware_lookup(
        points, groups.filter("n_members > 1"), ["group"], "n_members"
    )
    is_splittable = (
        f"group_size > {max(int(slack * total_bytes / n_shards), max_row_bytes)}"
    )
    tie_breaker = f"pmod(`group`, {2**_TIE_BITS}) ^ IF({is_splittable}, pmod(key, {2**_MEMBER_BITS}), 0)"
    coordinates = array(
        _scale_coordinate(
            f"coalesce(shared_point, point)[{axis}]", lows[axis], highs[axis]
        )
        for axis in axes
    )
    points = materialize(
        points.selectExpr(
            "row",
            "key",
            "size",
            f"{tie_breaker} AS tie",
            f"{coordinates} AS coordinates",
        )
    )

    hash_order = Ordering.of_shares(
        metadata.sparkSession,
        f"shiftrightunsigned(key, 11) / {2**53}",
        "key",
        n_rows=n_rows,
    )
    sharded = _assign_leaf_shards(points, len(axes), n_shards, total_bytes).select(
        "row", "key", "shard"
    )
    return unpack_rows(
        add_window_aggregates(sharded, ["shard"], hash_order, slot=sum_before("1")),
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str | Column],
    target_bytes: int = 1 << 30,
    text: str = "text",
) -> None:
    """Write one Parquet file per shard, sorted by slot, to ``shard=<n>`` partitions in a new directory.

    A document's size is its text length in bytes plus one. Identical texts are grouped together.
    """
    axes = {
        f"axis_{axis}": column(dimension) for axis, dimension in enumerate(dimensions)
    }
    metadata_columns = {
        "digest": row_digest(docs),
        "size": F.length(utf8(text)) + 1,
        "group": F.xxhash64(utf8(text)),
        **axes,
    }
    metadata = docs.select(*metadata_columns.values()).toDF(*metadata_columns)
    plan = assign_shards(metadata, list(axes), target_bytes=target_bytes, group="group")
    rows = unpack_rows(
        join_source_rows_skewed(docs, materialize(plan)), "shard", "slot"
    )
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )
