"""Row identity and skew-resistant lookups. IDs are never assumed to be unique or non-null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.sql import quote_identifier
from sparkmon.operators.grouping import broadcast_limit, extend, summarize
from sparkmon.operators.ordered import add_row_index
from sparkmon.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A key outside the N most frequent accounts for at most 1/N of the rows.
_MAX_HOT_KEYS = 10_000


def column(name: str | Column) -> Column:
    """Return the column with this exact name, treating dots literally. Expressions are returned unchanged."""
    return F.col(quote_identifier(name)) if isinstance(name, str) else name


def utf8(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text), F.lit("")).cast("binary")


def pack_rows(df: DataFrame, /, **columns: str | Column) -> DataFrame:
    """Add working columns, nesting the input columns in a ``row`` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column(value).alias(name) for name, value in columns.items()),
    )


def join_and_pack(df: DataFrame, table: DataFrame, /, **keys: Column) -> DataFrame:
    """Left-join ``table`` on computed keys before packing ``row``, so unused columns are pruned before the shuffle.

    The join key is a single struct. This forces a separate shuffle for a table that was just aggregated by the
    same keys. Without it, adaptive query execution could not split partitions skewed by heavily duplicated rows.
    """
    original_names = {f"_{index}": name for index, name in enumerate(df.columns)}
    value_columns = [name for name in table.columns if name not in keys]
    keyed_df = df.select(
        "*", F.struct(*(key.alias(name) for name, key in keys.items()))
    ).toDF(*original_names, "_key")
    joined_df = keyed_df.join(
        table.select(F.struct(*keys).alias("_key"), *value_columns), "_key", "left"
    )
    row = F.struct(
        *(F.col(alias).alias(name) for alias, name in original_names.items())
    )
    return joined_df.select(row.alias("row"), *value_columns)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any input columns of the same name."""
    input_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(input_columns | {name: F.col(name) for name in result_columns}).values()
    )


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values, wide enough to make collisions negligible across trillions of rows."""
    return F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0")
                for seed in range(2)
            )
        )
    )


def row_digest(df: DataFrame) -> Column:
    """Return a digest of all columns, regardless of their types."""
    string_columns = [column(name).cast("string") for name in df.columns]
    return digest(*(col.isNull() for col in string_columns), *string_columns)


def materialize_keyed_rows(
    df: DataFrame, /, **columns: str | Column
) -> tuple[DataFrame, int]:
    """Apply :func:`pack_rows`, materialize and count the rows, and add a pseudorandom 64-bit ``key`` to each.

    Duplicate rows are numbered from 0 in ``copy``, so they get distinct keys and are distributed evenly.
    The keys depend only on row contents, not on row order or partitioning.
    """
    packed_df = pack_rows(
        df,
        **columns,
        key=F.xxhash64(row_digest(df)),
        arrival=F.monotonically_increasing_id(),
    )
    materialized_df, n_rows = materialize_with_count(packed_df)
    indexed_df = add_row_index(
        materialized_df, ["key"], "arrival", n_rows=n_rows
    ).withColumnRenamed("place", "copy")
    return (
        indexed_df.withColumn("key", F.xxhash64("key", "copy")).drop("arrival"),
        n_rows,
    )


def join_source_rows(df: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Join each row of ``selection_df`` to its packed source ``row`` in ``df`` on ``digest``.

    This lets callers select on narrow rows and shuffle the wide rows only once, in this join.
    """
    return (
        pack_rows(df, digest=row_digest(df))
        .dropDuplicates(["digest"])
        .join(selection_df, "digest")
    )


def join_source_rows_skewed(
    df: DataFrame, selection_df: DataFrame, task_rows: int = 10_000
) -> DataFrame:
    """Like :func:`join_source_rows`, for a selection that is cheap to rescan and may repeat a row any number of times.

    A row selected more than ``task_rows`` times is replicated across tasks, each emitting about ``task_rows`` rows.
    """
    splits_df = summarize(
        selection_df, ["digest"], _n_parts=f"ceil(count(*) / {task_rows})"
    ).filter("_n_parts > 1")
    hot_keys_df, metrics = materialize_with_metrics(
        splits_df, n_crowds="count(*)", n_parts="sum(_n_parts)"
    )
    if not metrics["n_crowds"]:
        return join_source_rows(df, selection_df)
    indexed_df = materialize(
        selection_df.withColumn("_arrival", F.monotonically_increasing_id())
    )
    with_splits_df = skew_aware_lookup(
        indexed_df, hot_keys_df, ["digest"], "_n_parts", metrics["n_crowds"]
    )
    salted_df = extend(with_splits_df, _part="pmod(xxhash64(_arrival), _n_parts)").drop(
        "_arrival", "_n_parts"
    )
    replicated_df = join_source_rows(df, hot_keys_df).selectExpr(
        "digest", "row", "explode(sequence(0L, _n_parts - 1)) AS _part"
    )
    hot_selection_df = salted_df.filter("_part IS NOT NULL").repartition(
        metrics["n_parts"], "digest", "_part"
    )
    hot_rows_df = replicated_df.join(hot_selection_df, ["digest", "_part"])
    return (
        join_source_rows(df, salted_df.filter("_part IS NULL"))
        .unionByName(hot_rows_df)
        .drop("_part")
    )


def skew_aware_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    frequency_column: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Left-join a narrow lookup ``table`` with one row per key, handling key skew in ``df``.

    A small table is broadcast. For a larger one, only the rows with the highest ``frequency_column`` are
    broadcast, and the remaining keys use a shuffle join. The table is materialized first; pass ``n_rows``
    if it has been materialized already.
    """
    if n_rows is None:
        table, n_rows = materialize_with_count(table)
    keys, limit = list(keys), min(broadcast_limit(df.sparkSession), _MAX_HOT_KEYS)
    if n_rows <= limit:
        return df.join(F.broadcast(table), keys, "left")
    values = F.struct(*(name for name in table.columns if name not in keys))
    hot_df = (
        table.orderBy(F.desc(frequency_column), *keys)
        .limit(limit)
        .select(*keys, values.alias("_hot"))
    )
    is_resolved = F.col("_hot").isNotNull() | F.col(keys[0]).isNull()
    # Include the source partition ID in the salt so that exact duplicates are spread out too.
    salt = F.when(
        is_resolved, F.xxhash64(row_digest(df), F.spark_partition_id()).bitwiseOR(1)
    ).otherwise(0)
    salted_df = df.join(F.broadcast(hot_df), keys, "left").withColumn(
        "_key", F.struct(*keys, salt.alias("_salt"))
    )
    cold_df = table.select(
        F.struct(*keys, F.lit(0).cast("long").alias("_salt")).alias("_key"),
        values.alias("_cold"),
    )
    joined_df = salted_df.join(cold_df, "_key", "left").withColumn(
        "_found", F.coalesce("_hot", "_cold")
    )
    return joined_df.select(*df.columns, "_found.*")
