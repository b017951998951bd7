from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sparkmon.llm.components import connected_components, find_local_roots
from sparkmon.llm.rows import (
    column,
    join_source_rows_skewed,
    join_source_rows,
    materialize_keyed_rows,
    skew_aware_lookup,
    join_and_pack,
    row_digest,
    unpack_rows,
)
from sparkmon.llm.tasks import map_groups, iter_slices
from sparkmon.operators.grouping import BROADCAST_ROWS_SETTING
from tests.llm.made_up import bag, find_connected_components, add_conflicting_columns


@pytest.fixture
def one_third_alike(spark):
    """Return 30,000 rows, 10,000 of them identical, in a session that splits even small inputs across many tasks."""
    session = spark.newSession()
    settings = {
        BROADCAST_ROWS_SETTING: "12",
        "spark.sql.shuffle.partitions": "31",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session.range(30_000, numPartitions=20).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k"
    )


def max_partition_rows(df) -> int:
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


def test_lookup_distributes_duplicate_rows_across_partitions(one_third_alike):
    counts_df = one_third_alike.groupBy("k").count()
    assert (
        max_partition_rows(
            skew_aware_lookup(one_third_alike, counts_df, ["k"], "count")
        )
        < 5000
    )


def test_join_to_aggregate_distributes_duplicate_rows_across_partitions(
    one_third_alike,
):
    counts_df = one_third_alike.groupBy("k").count()
    df = one_third_alike.selectExpr(
        "k", "IF(k = 0, transform(sequence(k, 99), n -> xxhash64(n)), NULL) AS payload"
    )
    assert max_partition_rows(join_and_pack(df, counts_df, k=column("k"))) < 5000


def test_lookup_matches_left_join_with_hot_cold_missing_and_null_keys(either):
    df = either.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 7 WHEN id < 280 THEN id % 60 END AS k"
    )
    lookup_df = either.range(50).selectExpr(
        "id AS k", "IF(id = 7, 100, 3) AS demand", "nullif(id % 5, 2) AS value"
    )
    columns = "id", "k", "demand", "value"
    assert bag(skew_aware_lookup(df, lookup_df, ["k"], "demand"), *columns) == bag(
        df.join(lookup_df, "k", "left"), *columns
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(either):
    df = add_conflicting_columns(
        either.range(90).selectExpr("nullif(least(id, 40), 40) AS doc_id")
    )
    original, repartitioned = (
        bag(materialize_keyed_rows(input_df)[0], "row.doc_id", "copy", "key")
        for input_df in (df, df.repartition(5))
    )
    assert original == repartitioned
    assert len({key for _, _, key in original}) == 90


def test_digest_join_distinguishes_rows_by_null_position(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), (None, "x")], "a string, b string"
    )
    plan = df.select(row_digest(df).alias("digest"))
    assert bag(unpack_rows(join_source_rows(df, plan))) == bag(df)


def test_skewed_join_distributes_heavily_duplicated_row_across_partitions(either):
    df = add_conflicting_columns(
        either.range(6000).selectExpr("IF(id < 2000, NULL, id % 3000) AS doc_id")
    )
    plan = df.select(row_digest(df).alias("digest"), "doc_id")
    joined_df = join_source_rows_skewed(df, plan, task_rows=50)
    actual = joined_df.selectExpr(
        "doc_id", "row.doc_id", "spark_partition_id()"
    ).collect()
    assert Counter(
        (plan_doc_id,)
        for plan_doc_id, source_doc_id, _ in actual
        if plan_doc_id == source_doc_id
    ) == bag(df, "doc_id")
    assert len(actual) == 6000
    assert (
        max(
            Counter(
                partition_id
                for plan_doc_id, _, partition_id in actual
                if plan_doc_id is None
            ).values()
        )
        < 400
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def count_group_rows(batch, groups):
        return pa.record_batch({"n": [len(batch[group]) for group in groups]})

    sizes_df = map_groups(
        session.range(400).selectExpr("floor(sqrt(id)) AS k"),
        ["k"],
        count_group_rows,
        "n long",
    )
    assert bag(sizes_df) == Counter((n,) for n in range(1, 40, 2))


def test_iter_slices_limits_slice_size_and_preserves_values():
    texts = pa.array(["x" * 3_000_000, *["y" * 500_000] * 9])
    parts = list(iter_slices(texts))
    assert pa.concat_arrays(parts) == texts
    assert all(len(part) == 1 or part.nbytes <= 2 << 20 for part in parts)


def test_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((199, n) for n in range(100, 199)),
        *((n, n + 1) for n in range(200, 260)),
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(400, edges))
        if len(component) > 1
    }
    assert dict(zip(*find_local_roots(np.array(edges).T))) == expected

    # Use tiny Arrow batches so that nearly all merging happens in the distributed passes.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges_df = session.createDataFrame(
        [*edges, *edges[:5], (500, 500)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == expected
