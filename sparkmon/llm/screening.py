"""Bloom filter joins that select rows by key from a large table without shuffling the whole table.

The keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, 2007): each key maps to
one block and sets one bit in each of its lanes. The filter is a table with one row per block, so its
broadcast size is bounded by the number of blocks, regardless of the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmon.llm.rows import column, pack_rows, unpack_rows
from sparkmon.operators.grouping import broadcast_limit, summarize
from sparkmon.session import materialize_with_count

_BLOOM_LANES = {
    f"lane_{lane}": f"shiftleft(1L, int(shiftright(bits, {6 * lane}) & 63))"
    for lane in range(8)
}


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, n_blocks: int
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, plus false positives (1% at 50 keys per block)."""
    # Cast to a common type, because equal keys of different types (such as int and bigint) hash differently.
    key_type = (
        df.select(column(key)).union(keys_df.select(column(key))).schema[0].dataType
    )
    key_hash = F.xxhash64(column(key).cast(key_type))
    probe = {"block": F.pmod(key_hash, F.lit(n_blocks)), "bits": F.xxhash64(key_hash)}
    blocks_df = summarize(
        pack_rows(keys_df, **probe),
        ["block"],
        **{lane: f"bit_or({bit})" for lane, bit in _BLOOM_LANES.items()},
    )
    all_bits_set = " AND ".join(
        f"({lane} & {bit}) != 0" for lane, bit in _BLOOM_LANES.items()
    )
    return unpack_rows(
        pack_rows(df, **probe)
        .join(F.broadcast(blocks_df), "block")
        .filter(all_bits_set)
    )


def bloom_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner-join wide rows to a narrow table that matches only a subset of them.

    A small table is broadcast. For a larger one, its Bloom filter is broadcast to prefilter ``df`` before the shuffle.
    """
    (table, n_rows), limit = materialize_with_count(table), broadcast_limit(
        df.sparkSession
    )
    if n_rows <= limit:
        return df.join(F.broadcast(table), key)
    return apply_bloom_filter(df, table, key, max(limit, 1)).join(table, key)
