"""Helpers for running NumPy and plain Python inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_SLICE_BYTES = 2 << 20


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Yield consecutive slices of at most 2 MiB. A row that exceeds the limit gets its own slice."""
    if len(rows) > 1 and rows.nbytes > _SLICE_BYTES:
        yield from iter_slices(rows.slice(0, len(rows) // 2))
        yield from iter_slices(rows.slice(len(rows) // 2))
    elif len(rows):
        yield rows


def values(rows: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield the rows as Python objects, converting one slice at a time to bound memory use."""
    for chunk in iter_slices(rows):
        yield from chunk.to_pylist()


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter for tasks that calls it lazily and caches the result per worker."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["build"])()
        return cache["result"]

    return get_or_create


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: StructType | str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Call ``func(rows, groups)`` on batches of complete groups, where each group is a slice of the rows.

    Unlike ``applyInArrow``, this has no fixed overhead per group. The keys must be non-null integers,
    and the caller is responsible for bounding the group sizes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            key_changes = np.any(
                [np.diff(rows[key].to_numpy()) for key in keys], axis=0
            )
            group_starts = [0, *(np.flatnonzero(key_changes) + 1).tolist()]
            pending = [rows.slice(group_starts[-1])]
            if group_starts[-1]:
                yield func(
                    rows.slice(0, group_starts[-1]),
                    [slice(*bounds) for bounds in pairwise(group_starts)],
                )
        for rows in pending:
            yield func(rows, [slice(0, len(rows))])

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
