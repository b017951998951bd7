"""Parquet tables written as numbered increments, each committed exactly once.

An increment is written to ``<table>/increment=N`` and becomes visible when its commit marker is
created in ``<table>/_commits``. If the writer fails in between, readers see no partial data, and the
same increment is rewritten after a restart. A table supports only one writer at a time.

A table may also be partitioned, for example by id range or week. ``<table>/_parts/P`` then indexes the
increments with rows in partition P, so that a batch lists and reads only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmon.functions.clock import DAY, period_index
from sparkmon.functions.sql import quote_identifier, quote_identifiers
from sparkmon.operators.grouping import group_key, summarize
from sparkmon.session import Folder
from sparkmon.sources.sinks import records

_TELLING_ROWS, _CAUTIOUS_BITS = 10_000, 36


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(
        f"{quote_identifier(name)} {sql_type}" for name, sql_type in df.dtypes
    )


@dataclass(frozen=True)
class IdRangePartitioning:
    """Range partitioning on an id column. Ids may be sparse, so the range width is estimated from the first batch."""

    column: str
    rows: int = 4_000_000

    def bits(self, first_batch_df: DataFrame) -> int:
        """Estimate how many low id bits a range spans. Small samples use a conservative default as a lower bound."""
        percentiles_expr = f"approx_percentile({quote_identifier(self.column)}, array(0.05, 0.95), 100)"
        n_rows, (low, high) = first_batch_df.selectExpr(
            "count(1)", f"coalesce({percentiles_expr}, array(0, 0))"
        ).first()
        bits = (max((high - low) // max(n_rows, 1), 1) * self.rows).bit_length()
        return min(bits if n_rows >= _TELLING_ROWS else max(bits, _CAUTIOUS_BITS), 63)


def week_partition(ts: str) -> str:
    """Return a SQL expression that maps a timestamp to its seven-day partition."""
    return period_index(ts, 7 * DAY)


class AppendTable:
    """An append-only table with immutable commits. ``part`` is an id range partitioning or SQL for the partition id."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: str | IdRangePartitioning | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.part = part
        self.partition_by = ["part", *partition_by] if part else list(partition_by)
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)
        self._folder = Folder(spark, path)
        self._n_committed = 0

    def next_number(self) -> int:
        """Return the first uncommitted increment id. Commit markers are contiguous, so no listing is needed."""
        n_committed, stride = self._n_committed, 1
        while stride:
            if self._folder.has(f"_commits/{n_committed + stride - 1:012d}"):
                n_committed = n_committed + stride
                stride = 2 * stride
            else:
                stride //= 2
        self._n_committed = n_committed
        return n_committed

    def _part_number(self, df: DataFrame) -> str:
        partition_expr = self.part
        if isinstance(self.part, IdRangePartitioning):
            if not self._folder.names("_id_bits", "[0-9]*"):
                self._folder.touch(f"_id_bits/{self.part.bits(df)}")
            (bits,) = self._folder.names("_id_bits", "[0-9]*")
            partition_expr = f"shiftright({quote_identifier(self.part.column)}, {bits})"
        return f"coalesce(bigint({partition_expr}), 0)"

    def _write(self, df: DataFrame, subdir: str, *extra_exprs: str) -> None:
        casts = (
            f"CAST({quote_identifier(column)} AS {sql_type}) AS {quote_identifier(column)}"
            for column, sql_type in self._types.items()
        )
        typed_df = df.selectExpr(*casts, *extra_exprs)
        if self.part:
            typed_df = typed_df.selectExpr(
                "*", f"{self._part_number(df)} AS part"
            ).hint("rebalance", *self.partition_by)
        writer = typed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/{subdir}")

    def _written_parts(self, increment_id: int) -> list[int]:
        return [
            int(name.removeprefix("part="))
            for name in self._folder.names(f"increment={increment_id}", "part=*")
        ]

    def _commit(self, increment_id: int) -> None:
        for part in self._written_parts(increment_id):
            self._folder.touch(f"_parts/{part}/{increment_id}")
        for commit_id in range(self.next_number(), increment_id + 1):
            self._folder.touch(f"increment={commit_id}/_SUCCESS")
            self._folder.touch(f"_commits/{commit_id:012d}")

    def append(self, df: DataFrame, increment_id: int | None = None) -> None:
        """Append rows as the given increment (default: the next). No-op if that increment is already committed."""
        increment_id = self.next_number() if increment_id is None else increment_id
        if increment_id >= self.next_number():
            self._write(df, f"increment={increment_id}")
            self._commit(increment_id)

    def _end(self, before: int | None) -> int:
        return self.next_number() if before is None else min(before, self.next_number())

    def _parts_of(self, df: DataFrame) -> list[int]:
        partition_expr = self._part_number(df)
        return (
            df.selectExpr(f"collect_set({partition_expr})").first()[0]
            if self.next_number()
            else []
        )

    def _increments_of(self, part: int, end: int) -> Iterable[int]:
        """Return a partition's increments below ``end``, newest first, skipping stale index entries of failed writes."""
        indexed_ids = sorted(
            map(int, self._folder.names(f"_parts/{part}", "[0-9]*")), reverse=True
        )
        return (
            n
            for n in indexed_ids
            if n < end and self._folder.has(f"increment={n}/part={part}")
        )

    def _scan(self, subdirs: Iterable[str], schema: str, **options: str) -> DataFrame:
        paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        if not paths:
            return records(self.spark, [], schema).filter("FALSE")
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _rows(self, subdirs: Iterable[str]) -> DataFrame:
        return self._scan(subdirs, self.schema, basePath=self.path).select(
            *quote_identifiers(self.columns)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the committed rows, optionally only from increments below ``before``."""
        return self._rows(
            f"increment={increment_id}" for increment_id in range(self._end(before))
        )

    def around(self, df: DataFrame) -> DataFrame:
        """Read the committed rows, pruned to the partitions that the rows of ``df`` map to."""
        end = self.next_number()
        return self._rows(
            f"increment={n}/part={p}"
            for p in self._parts_of(df)
            for n in self._increments_of(p, end)
        )

    def increment(self, increment_id: int) -> DataFrame:
        """Read the rows of one committed increment."""
        return self._rows(
            [f"increment={increment_id}"] if increment_id < self.next_number() else []
        )


class KeyedTable(AppendTable):
    """A merge-on-read upsert table with one current row per key. ``part`` must be derived from the key columns.

    An upsert writes only the changed rows. Readers take the latest version of each key and treat it as a
    tombstone if it fails the ``present`` predicate. A partition is compacted into a snapshot after
    ``snapshot_every`` changes, which bounds the history that a read scans. Data older than the previous
    snapshot is deleted, but only if this writer wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: str | IdRangePartitioning = "0",
        present: str = "TRUE",
        snapshot_every: int = 16,
    ):
        super().__init__(spark, path, schema, part)
        self.keys = list(keys)
        self.present = present
        self.snapshot_every = snapshot_every
        self._made: dict[int, set[int]] = {}

    def _live(self, part: int, end: int) -> dict[int, str]:
        """Return the directories of a partition's latest snapshot and all later changes, keyed by increment id."""
        subdirs = {}
        for increment_id in self._increments_of(part, end):
            if self._folder.has(
                snapshot_dir := f"increment={increment_id}/_snapshot/part={part}"
            ):
                return subdirs | {increment_id: snapshot_dir}
            subdirs[increment_id] = f"increment={increment_id}/part={part}"
        return subdirs

    def _versions(
        self, parts: Iterable[int], end: int, *extra_subdirs: str
    ) -> DataFrame:
        subdirs = [
            subdir for part in parts for subdir in self._live(part, end).values()
        ]
        return self._scan([*subdirs, *extra_subdirs], f"{self.schema}, _version bigint")

    def _current(self, versions_df: DataFrame) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(self.keys))} ORDER BY _version DESC) AS _rank"
        return (
            versions_df.selectExpr("*", rank_expr)
            .filter(f"_rank = 1 AND {self.present}")
            .select(*quote_identifiers(self.columns))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current row for each key, optionally as of just before the recent increment ``before``."""
        return self._current(
            self._versions(
                map(int, self._folder.names("_parts", "*")), self._end(before)
            )
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        key_expr = f"{group_key(self.keys)} AS _key"
        versions_df = self._versions(
            self._parts_of(keys_df), self._end(before)
        ).selectExpr("*", key_expr)
        return self._current(
            versions_df.join(
                keys_df.selectExpr(key_expr).distinct(), "_key", "left_semi"
            )
        )

    def upsert(self, df: DataFrame, increment_id: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. No-op if the increment is already committed."""
        increment_id = self.next_number() if increment_id is None else increment_id
        if increment_id < self.next_number():
            return
        subdir = f"increment={increment_id}"
        version_expr = f"bigint({increment_id}) AS _version"
        self._write(df, subdir, version_expr)
        live_dirs = {
            part: self._live(part, increment_id)
            for part in self._written_parts(increment_id)
        }
        to_compact = [
            part for part in live_dirs if len(live_dirs[part]) >= self.snapshot_every
        ]
        if to_compact:
            versions_df = self._versions(
                to_compact,
                increment_id,
                *(f"{subdir}/part={part}" for part in to_compact),
            )
            self._write(self._current(versions_df), f"{subdir}/_snapshot", version_expr)
        self._commit(increment_id)
        for part in live_dirs:
            self._made.setdefault(part, set()).add(increment_id)
        for part in to_compact:
            self._expire(part, before=min(live_dirs[part]))

    def _expire(self, part: int, before: int) -> None:
        for increment_id in [
            increment_id for increment_id in self._made[part] if increment_id < before
        ]:
            self._made[part].remove(increment_id)
            self._folder.remove(f"_parts/{part}/{increment_id}")
            self._folder.remove(f"increment={increment_id}/part={part}")
            self._folder.remove(f"increment={increment_id}/_snapshot/part={part}")

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows. ``df`` is evaluated several times."""
        incoming_df = df.select(*quote_identifiers(self.columns))
        self.upsert(
            incoming_df.subtract(self.lookup(incoming_df))
            if self.next_number()
            else incoming_df
        )

    def added_to(self, deltas_df: DataFrame, increment_id: int) -> DataFrame:
        """Return, for each key in ``deltas_df``, its counts plus those stored before ``increment_id``."""
        count_cols = [name for name in deltas_df.columns if name not in self.keys]
        combined_df = deltas_df.unionByName(
            self.lookup(deltas_df, before=increment_id).selectExpr(
                *quote_identifiers(deltas_df.columns)
            )
        )
        return summarize(
            combined_df,
            self.keys,
            **{name: f"sum({quote_identifier(name)})" for name in count_cols},
        )
