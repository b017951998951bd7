import math
from collections import defaultdict
from random import Random

import pytest

from sparkmon.llm.kd_sharding import assign_shards, write_shards
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, x double, source string, size long, text_hash long"


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_splits_grid_into_quadrants_along_widest_dimension(spark):
    grid = spark.range(64).selectExpr(
        "id % 8 AS x", "1000 * (id DIV 8) AS y", "10 AS size"
    )
    shards = group_by_shard(assign_shards(grid, ["x", "y"], target_bytes=160))
    quadrants = {
        shard: {(row.x >= 4, row.y >= 4000) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {
        0: {(False, False)},
        1: {(False, True)},
        2: {(True, False)},
        3: {(True, True)},
    }


def test_median_is_weighted_by_bytes(spark):
    df = spark.createDataFrame(
        list(enumerate([50, 40, 10, 20, 20, 20, 20, 20])), "x int, size int"
    )
    assert sorted(
        row.x for row in group_by_shard(assign_shards(df, ["x"], n_shards=2))[0]
    ) == [0, 1, 2]


def test_shards_are_balanced_with_skew_large_groups_and_edge_cases(either):
    rng = Random(0)
    rows = [
        (n, rng.random(), rng.choice("aaaabc"), rng.randint(1, 40), n)
        for n in range(900)
    ]
    rows += [
        (1000 + n, rng.random(), rng.choice("abc"), 10, n // 3 + 1000)
        for n in range(90)
    ]
    rows += [(None, 0.5, "a", 20, None)] * 500
    rows += [
        (2000, x, None, size, -size)
        for x, size in ((None, 1), (math.nan, 2), (-math.inf, 3))
    ]
    df = add_conflicting_columns(
        either.createDataFrame([*rows, (2001, 0.1, "b", None, -9)], SCHEMA)
    )
    sharded_df = assign_shards(
        df, ["source", "x"], n_shards=7, group="text_hash", slack=0
    )
    shards = group_by_shard(sharded_df)
    mean_size = (sum(row[3] for row in rows) + 1) / 7
    assert sorted(shards) == list(range(7))
    assert [
        sum(row.size or 1 for row in shard_rows) for shard_rows in shards.values()
    ] == pytest.approx([mean_size] * 7, abs=41)
    hash_shard_pairs = {
        (row.text_hash, shard)
        for shard, shard_rows in shards.items()
        for row in shard_rows
        if row.text_hash is not None
    }
    assert len(hash_shard_pairs) == len(dict(hash_shard_pairs))
    assert bag(sharded_df, "doc_id", "size", "key") == bag(df, "doc_id", "size", "key")


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    df = spark.createDataFrame([(n, None, None, 5, 0) for n in range(n_rows)], SCHEMA)
    shards = group_by_shard(assign_shards(df, ["x", "source"], n_shards=16))
    assert len(shards) == n_rows and set(shards) <= set(range(16))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[(7, "again")] * 3,
        (8, generate_text(0, 50_000)),
    ]
    docs = documents(
        spark, rows + [(100 + n, generate_text(n, 2000)) for n in range(60)]
    )
    write_shards(
        add_conflicting_columns(docs),
        str(tmp_path / "shards"),
        ["lang", "n_chars"],
        target_bytes=300_000,
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 3
    assert bag(spark.read.parquet(str(tmp_path / "shards")), *docs.columns) == bag(docs)
