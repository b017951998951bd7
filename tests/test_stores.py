import os

import pytest

from sparkmon.income import INCOME
from sparkmon.plans import evaluation_sql
from sparkmon.plans.evaluation import merge_outcomes
from sparkmon.session import materialize, scratch_scope
from sparkmon.sources.increments import AppendTable, IdRangePartitioning, KeyedTable
from sparkmon.sources.stores import LabelledPredictions, MonitoringStore
from sparkmon.sources.tables import SCHEMAS, read_table
from tests.made_up import TABLES, at, make_df, collect_sorted_rows
from tests.oracle import assert_same_rows, run_sql

SCHEMA = "k string, v bigint"


def test_append_is_idempotent_and_uncommitted_increments_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.append(make_df(spark, SCHEMA, [("a", 1)]), 0)
    table.append(make_df(spark, SCHEMA, [("again", 2)]), 0)
    make_df(spark, SCHEMA, [("written by a run that died", 3)]).write.parquet(
        f"{tmp_path}/increment=1"
    )
    assert table.read().collect() == [("a", 1)]
    table.append(make_df(spark, SCHEMA, [("b", 4)]))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 4)]


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], snapshot_every=2)
    for v, k in enumerate(["a", None, "b", "a", None, "c"]):
        table.upsert(make_df(spark, SCHEMA, [(k, v)]))
    assert dict(table.read().collect()) == {"a": 3, "b": 2, "c": 5, None: 4}
    assert dict(table.read(before=4).collect()) == {"a": 3, "b": 2, None: 1}
    assert dict(
        table.added_to(make_df(spark, SCHEMA, [(None, 10), ("new", 1)]), 6).collect()
    ) == {None: 14, "new": 1}


def test_store_deduplicates_overlapping_increments(either, odd_dir, tmp_path):
    predictions_df = read_table(either, odd_dir, "predictions")
    for predicate in (
        "id < 700",
        "id < 700",
        "id > 1500",
        "id BETWEEN 690 AND 1600",
        "FALSE",
    ):
        MonitoringStore(either, tmp_path).log_predictions(
            predictions_df.filter(predicate)
        )
    store = MonitoringStore(either, tmp_path)
    expected = [
        row | {"day": row["ts"].date()}
        for row in collect_sorted_rows(predictions_df, "id")
    ]
    assert collect_sorted_rows(store.read("predictions"), "id") == expected
    assert (store.count("predictions"), store.count("events")) == (900, 0)
    with pytest.raises(ValueError, match="no table 'users'"):
        store.count("users")


def test_labels_are_independent_of_increment_order(spark, odd_dir, tmp_path):
    predictions_df, outcomes_df = (
        read_table(spark, odd_dir, name) for name in ("predictions", "outcomes")
    )
    newer_df = outcomes_df.filter("outcome_id >= 400")
    older_df = outcomes_df.filter("outcome_id < 400")
    merged_df = merge_outcomes(
        predictions_df, [newer_df, older_df, older_df], str(tmp_path)
    )
    assert_same_rows(
        merged_df.toArrow(), run_sql(odd_dir, evaluation_sql.MERGE_LATE_LABELS)
    )

    prediction_ids = {row["id"] for row in TABLES["predictions"]}
    expected = {
        row["outcome_id"]: "no_prediction"
        for row in TABLES["outcomes"]
        if row["prediction_id"] not in prediction_ids
    }
    invalid_label_rows = [
        row for row in TABLES["outcomes"] if row["income"] not in ("<=50K", ">50K")
    ]
    expected |= {row["outcome_id"]: "unusable_label" for row in invalid_label_rows}
    quarantined_df = (
        LabelledPredictions(spark, str(tmp_path), INCOME)
        .quarantine.read()
        .select("outcome_id", "reason")
    )
    assert sorted(quarantined_df.collect()) == sorted(expected.items())


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
    exists = [
        os.path.exists(df.inputFiles()[0].removeprefix("file:"))
        for df in (outer_df, scoped_df)
    ]
    assert exists == [True, False]


def test_batch_reads_and_rewrites_only_affected_partitions_and_removes_stale_files(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "k bigint, v bigint",
            ["k"],
            "k DIV 100",
            snapshot_every=8,
        )

    def list_increments(partition):
        return sorted(
            int(path.parent.name.split("=")[1])
            for path in tmp_path.glob(f"increment=*/part={partition}")
        )

    open_table().upsert(
        spark.sql("VALUES (1, -1), (100, -1), (250, -1) AS first(k, v)")
    )
    table = open_table()
    for increment in range(1, 70):
        table.upsert(spark.sql(f"SELECT {200 + increment % 3} AS k, {increment} AS v"))
    assert dict(open_table().read().collect()) == {
        1: -1,
        100: -1,
        250: -1,
        200: 69,
        201: 67,
        202: 68,
    }
    assert list_increments(0) == list_increments(1) == [0] and not list(
        tmp_path.glob("*/_snapshot/part=[01]")
    )
    # The first increment belongs to another writer, so this writer must not delete it.
    assert list_increments(2) == [0, *range(56, 70)]
    recent_key_df, old_key_df = (
        table.lookup(spark.sql(f"SELECT {k}L AS k")) for k in (201, 1)
    )
    assert (recent_key_df.collect(), len(recent_key_df.inputFiles())) == (
        [(201, 67)],
        6,
    )
    assert (old_key_df.collect(), len(old_key_df.inputFiles())) == ([(1, -1)], 1)


def test_partitions_from_failed_write_are_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "v")
    table.append(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    table.append(make_df(spark, SCHEMA, [("written by a run that died", 1)]))
    (tmp_path / "_commits" / f"{1:012d}").unlink()
    table = AppendTable(spark, str(tmp_path), SCHEMA, "v")
    table.append(make_df(spark, SCHEMA, [("c", 2)]))
    assert table.around(make_df(spark, SCHEMA, [("any", 1)])).collect() == [("a", 1)]
    assert table.read().count() == 3


def test_early_outcome_becomes_label_and_repeated_merge_writes_no_rows(spark, tmp_path):
    predictions_df = make_df(spark, "predictions", TABLES["predictions"][:2])
    outcomes_df = make_df(
        spark,
        "outcomes",
        [(1, 0, ">50K", at()), (2, 2, "<=50K", at()), (3, 2, "?", at())],
    )
    store = LabelledPredictions(spark, str(tmp_path), INCOME)

    def read_quarantine():
        return dict(store.quarantine.read().select("outcome_id", "reason").collect())

    store.merge(outcomes_df, predictions_df.filter("id = 0"))
    assert read_quarantine() == {2: "no_prediction", 3: "unusable_label"}
    store.merge(outcomes_df.filter("FALSE"), predictions_df)
    assert read_quarantine() == {3: "unusable_label"}
    assert dict(store.labels.read().select("prediction_id", "label").collect()) == {
        0: 1,
        2: 0,
    }
    store.merge(outcomes_df, predictions_df)
    assert (
        store.labels.increment(2).isEmpty() and store.quarantine.increment(2).isEmpty()
    )


def test_merge_scans_outcomes_once_each_for_labels_and_quarantine(spark, tmp_path):
    predictions_df = make_df(spark, "predictions", TABLES["predictions"][:2])
    rows = [(1, 0, ">50K", at()), (2, -1, "<=50K", at()), (3, 2, "?", at())]
    n_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        n_read.add(1)
        return row

    outcomes_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1).map(count_read), SCHEMAS["outcomes"]
    )
    store = LabelledPredictions(spark, str(tmp_path), INCOME)
    for n_merges in (1, 2):
        store.merge(outcomes_df, predictions_df)
        assert n_read.value == 2 * len(rows) * n_merges


def test_null_keys_and_duplicate_rows_are_labelled_or_quarantined_once(
    either, tmp_path
):
    predictions_df = make_df(either, "predictions", TABLES["predictions"][:2] * 2)
    # These invalid outcomes are synthetic test data.
    outcome_rows = [
        (1, 0, ">50K"),
        (2, 0, None),
        (3, None, ">50K"),
        (None, 0, ""),
        (4, 2, ">50K"),
        (5, 2, "<=50K"),
    ]
    outcomes_df = make_df(
        either, "outcomes", [(*row, at()) for row in outcome_rows] * 2
    )
    store = LabelledPredictions(either, str(tmp_path), INCOME)

    def read_quarantine():
        return (
            store.quarantine.read()
            .select("outcome_id", "reason")
            .orderBy("outcome_id")
            .collect()
        )

    permanently_quarantined = [
        (None, "unusable_label"),
        (2, "unusable_label"),
        (3, "no_prediction"),
    ]
    store.merge(outcomes_df.filter("FALSE"), predictions_df)
    store.merge(outcomes_df, predictions_df.filter("id = 0"))
    assert read_quarantine() == [
        *permanently_quarantined,
        (4, "no_prediction"),
        (5, "no_prediction"),
    ]
    store.merge(outcomes_df, predictions_df)
    assert read_quarantine() == permanently_quarantined
    assert sorted(
        store.labels.read().select("prediction_id", "outcome_id").collect()
    ) == [(0, 1), (2, 5)]


@pytest.mark.parametrize("gap", [1, 10**9])
def test_id_range_partition_size_is_similar_for_dense_and_sparse_ids(
    spark, tmp_path, gap
):
    table = AppendTable(
        spark, str(tmp_path), "id bigint", IdRangePartitioning("id", rows=4_000)
    )
    table.append(spark.range(0, 20_000 * gap, gap))
    assert 3_000 < table.around(spark.range(1)).count() < 8_000
