from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Row

from sparkmon import Contract, Feature, Target
from sparkmon.income import INCOME_CONTRACT
from sparkmon.operators import boosting
from sparkmon.operators.binning import CODES, bin_inputs
from sparkmon.operators.estimators import (
    DEFAULT_PACKED_ROWS,
    PACKED_ROWS_SETTING,
    BoostedTrees,
    FittedModel,
    fit,
)
from sparkmon.operators.evaluation import evaluate
from sparkmon.operators.gate import AcceptanceCriteria
from sparkmon.plans import lifecycle, training
from sparkmon.plans.retraining import retrain_on_drift
from sparkmon.session import get_shared_folder
from sparkmon.sources.registry import load_bundle

FEATURE_KINDS = {
    "size": "numeric",
    "age": "numeric",
    "shade": "categorical",
    "shop": "categorical",
}
SALES_CONTRACT = Contract(
    [Feature(*kind) for kind in FEATURE_KINDS.items()], Target("sold", "false", "true")
)
SMALL_GBT = BoostedTrees(max_iter=3, max_depth=3)


@pytest.fixture(scope="module")
def packing(spark):
    """Return a session that trains boosted trees on packed rows regardless of table size."""
    session = spark.newSession()
    session.conf.set(PACKED_ROWS_SETTING, "0")
    return session


@pytest.fixture
def only_packed(monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the trees were fitted row by row")
    )


def make_sales_df(spark, n_rows, n_partitions=3):
    categorical_exprs = (
        "string(pmod(hash(id, 2), 7)) AS shade",
        "string(pmod(hash(id, 3), 3)) AS shop",
    )
    df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
        "id", "hash(id) / 2e9 AS size", "id % 11 AS age", *categorical_exprs
    )
    score_expr = "size * IF(shop = '1', -1, 1) + age / 10 + IF(shade IN ('2', '5'), 0.5, -0.5) + hash(id, 4) / 3e8"
    return df.selectExpr("*", f"string({score_expr} > 0) AS sold")


def scores(model, df):
    return model.score(df).orderBy("id").toArrow()["probability"].to_numpy()


def test_packed_fit_matches_spark_ml(spark, packing, tmp_path):
    estimator = BoostedTrees(max_iter=4)
    test_df = make_sales_df(spark, 30_000).replace("6", "new")
    reference_model, model = (
        fit(estimator, make_sales_df(session, 25_001), SALES_CONTRACT, ["id"])
        for session in (spark, packing)
    )
    assert (
        np.abs(scores(model, test_df) - scores(reference_model, test_df)).max() < 1e-9
    )
    importances = [
        fitted.pipeline.stages[-1].featureImportances.toArray()
        for fitted in (model, reference_model)
    ]
    assert importances[0] == pytest.approx(importances[1])
    model.save(f"{tmp_path}/model")
    assert (
        scores(FittedModel.load(f"{tmp_path}/model", SALES_CONTRACT.features), test_df)
        == scores(model, test_df)
    ).all()


def test_large_table_is_packed_and_trees_are_independent_of_parallelism(
    spark, only_packed, monkeypatch
):
    tree_dumps = set()
    for cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        model = fit(
            SMALL_GBT,
            make_sales_df(spark, DEFAULT_PACKED_ROWS, cores),
            SALES_CONTRACT,
            ["id"],
        )
        tree_dumps.add(model.pipeline.stages[-1].toDebugString.partition("\n")[2])
    assert len(tree_dumps) == 1


def test_long_fit_cleans_up_checkpoints_and_cached_rdds(packing):
    def get_checkpoints_and_cached_rdds():
        checkpoints = Path(get_shared_folder(packing).removeprefix("file:")).glob(
            "**/rdd-*"
        )
        return {*checkpoints, *packing.sparkContext._jsc.getPersistentRDDs()}

    before = get_checkpoints_and_cached_rdds()
    model = fit(
        BoostedTrees(max_iter=22, max_depth=1),
        make_sales_df(packing, 500),
        SALES_CONTRACT,
        ["id"],
    )
    assert (
        model.pipeline.stages[-1].getNumTrees == 22
        and get_checkpoints_and_cached_rdds() <= before
    )


@pytest.mark.parametrize(("n_sold", "accuracy"), [(20, 1), (19, 0.81)])
def test_min_leaf_size_is_enforced_with_null_and_duplicate_keys(
    packing, n_sold, accuracy
):
    contract = Contract([Feature("shop", "categorical")], SALES_CONTRACT.target)
    sold_expr = f"string(id < {n_sold})"
    df = packing.range(100).selectExpr(
        "nullif(id % 2, 0) AS key", f"{sold_expr} AS shop", f"{sold_expr} AS sold"
    )
    scored_df = fit(SMALL_GBT, df, contract, ["key"]).score(df)
    assert (
        evaluate(scored_df, label=contract.target.label()).first().accuracy == accuracy
    )


def test_bins_are_equal_frequency_and_share_a_packed_column(either):
    df = either.range(100).selectExpr("id AS many", "id % 3 AS few", "7 AS one")
    high_cardinality, low_cardinality, constant = bin_inputs(
        df, ["many", "few", "one"], 4
    )
    assert (high_cardinality.edges, low_cardinality.edges, constant.edges) == (
        [24.5, 49.5, 74.5],
        [0.5, 1.5],
        [],
    )
    assert high_cardinality.column == low_cardinality.column == constant.column


@pytest.mark.parametrize("odd", ["NULL", "double('nan')"])
def test_rejects_null_or_nan_numeric_feature(packing, odd):
    df = packing.range(1000).selectExpr(
        "id", f"IF(id = 5, {odd}, id) AS size", "string(id < 50) AS sold"
    )
    with pytest.raises(Exception, match="finite numbers"):
        fit(
            SMALL_GBT,
            df,
            Contract([Feature("size", "numeric")], SALES_CONTRACT.target),
            ["id"],
        )


def test_packed_fits_are_reproducible(packing, odd_dir, only_packed):
    report = training.training_reproducibility(packing, odd_dir, trees=SMALL_GBT)
    matches = dict(report.select("variant", "matches_first").collect())
    assert matches == {
        "first": True,
        "repeat": True,
        "reloaded": True,
        "other_settings": False,
    }


def test_packed_model_meets_holdout_thresholds_and_is_saved(
    packing, medium_dir, only_packed, tmp_path
):
    scored_df = training.fit_boosted_trees(
        packing, medium_dir, tmp_path, trees=BoostedTrees(max_iter=10)
    )
    metrics = evaluate(scored_df).first()
    assert metrics.roc_auc > 0.85 and metrics.accuracy > 0.80
    (bundle,) = (tmp_path / "bundles").iterdir()
    assert (
        load_bundle(str(bundle), INCOME_CONTRACT.features)
        .pipeline.stages[-1]
        .getNumTrees
        == 10
    )


def test_packed_candidate_is_promoted(packing, odd_dir, only_packed):
    criteria = AcceptanceCriteria(min_training_rows=100, min_candidate_roc_auc=0.7)
    result = retrain_on_drift(
        packing, odd_dir, trees=SMALL_GBT, criteria=criteria
    ).first()
    assert (result.decision, result.production_version) == ("promote", "11")
    assert result.candidate_auc > result.incumbent_auc


def test_packed_model_serving_matches_offline_scores(packing, odd_dir, only_packed):
    rows = lifecycle.train_and_serve(packing, odd_dir, trees=SMALL_GBT).collect()
    assert {row.call_id for row in rows} == {1, 2, 3, 4, 5, 6}
    assert all(row.probability == row.offline_probability for row in rows)


def test_selects_packed_model_or_baseline_by_validation_auc(
    packing, odd_dir, only_packed
):
    report = training.train_and_register(packing, odd_dir, trees=SMALL_GBT)
    worse, better = report.filter("split = 'validation'").orderBy("roc_auc").collect()
    assert report.count() == 6 and better.selected and not worse.selected


def test_report_includes_packed_model(packing, odd_dir, only_packed):
    boosted, linear = (
        lifecycle.train_and_report(packing, odd_dir, trees=SMALL_GBT)
        .orderBy("estimator")
        .collect()
    )
    assert (boosted.estimator, boosted.n_evaluations) == (BoostedTrees.name, 3)
    assert (
        boosted.fingerprint != linear.fingerprint
        and boosted.in_production != linear.in_production
    )


@pytest.mark.parametrize("tested", [0, 1])
def test_sparse_columns_are_truncated_and_histograms_count_all_rows(spark, tested):
    rng = np.random.default_rng(0)
    table = rng.integers(0, 200, (5, 4000)).astype(np.uint8)
    table[[0, 2]] = np.where(rng.random((2, 4000)) < 0.05, table[[0, 2]], 7)
    table[3], table[4] = 9, table[4] % 2
    (block,) = boosting._iter_blocks([Row(n=4000, codes=table.tobytes())])
    assert [len(column) < 500 for column in block[0]] == [True, False, True, True]

    split = 1, tested, bytes(1 + (code > 50) for code in range(CODES))
    expected = np.zeros((2, 4, CODES, 2), np.int64)
    for *codes, label in table.T.tolist():
        expected[int(codes[tested] > 50), range(4), codes] += 1, 4 * label - 2
    assert (
        boosting._compute_histograms(
            spark.sparkContext.parallelize([block], 2), [split], [2, 3], 1.0
        )
        == expected
    ).all()


def test_rows_are_packed_before_repartitioning(packing, monkeypatch):
    sales_df = make_sales_df(packing, 900)
    row_counts = []
    original_repartition = type(sales_df).repartition

    def spy_repartition(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(sales_df), "repartition", spy_repartition)
    fit(SMALL_GBT, sales_df, SALES_CONTRACT, ["id"])
    assert row_counts == [3]


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 6, 7])
def test_per_column_leaf_lookup_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    table = rng.integers(0, CODES, (3, 2000), np.uint8)
    table[2, 99:] = 7
    goes_right = rng.integers(0, 2, (2**depth, CODES), np.uint8)
    splits = [
        (node, node % 3, (node + goes_right[node]).tobytes())
        for node in range(1, 2**depth)
    ]
    tree = {leaf: boosting._Node(1, leaf) for leaf in range(2**depth, 2 ** (depth + 1))}
    node_ids = np.ones(2000, int)
    for _ in range(depth):
        node_ids = 2 * node_ids + goes_right[node_ids, table[node_ids % 3, range(2000)]]

    block = (
        [table[0].tobytes(), table[1].tobytes(), table[2, :100].tobytes()],
        None,
        np.ones(2000),
    )
    *_, margins = boosting._update_margins(
        boosting._leaf_values(tree, splits, 0.5), block
    )
    assert (margins == 1 + node_ids / 2).all()
