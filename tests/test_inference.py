import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array

from sparkmon.operators import inference
from sparkmon.operators.estimators import (
    BoostedTrees,
    FittedModel,
    LogisticBaseline,
    fit,
)
from sparkmon.plans import lifecycle, training
from sparkmon.plans.retraining import retrain_on_drift
from tests.test_boosting import SMALL_GBT, SALES_CONTRACT, make_sales_df, scores


@pytest.fixture
def no_row_by_row(monkeypatch):
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("scored row by row")
    )


def prediction_diff_from_spark_ml(model, df):
    """Return the maximum absolute difference between the model's scores and Spark ML's.

    Covers the input rows plus variants with unseen levels, values on a split threshold and extreme values.
    """
    edge_df = df.selectExpr(
        "-id - 1",
        "IF(id % 5 = 0, size * 1e300, size)",
        "age + 0.5",
        "shade",
        "shop",
        "sold",
    )
    df = df.union(edge_df.replace("2", "new"))
    expected_df = (
        model.pipeline.transform(df)
        .orderBy("id")
        .select(vector_to_array("_probabilities")[1])
    )
    return np.abs(scores(model, df) - expected_df.toArrow()[0].to_numpy()).max()


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 7])
def test_gbt_scores_match_spark_ml_at_any_depth(spark, depth):
    df = make_sales_df(spark, 12_000, 1)
    assert (
        prediction_diff_from_spark_ml(
            fit(BoostedTrees(max_iter=6, max_depth=depth), df, SALES_CONTRACT, ["id"]),
            df,
        )
        < 1e-14
    )


def test_gbt_score_is_null_when_feature_is_null(spark, no_row_by_row):
    df = make_sales_df(spark, 500)
    scored = (
        fit(SMALL_GBT, df, SALES_CONTRACT, ["id"])
        .score(df.replace("2", None, "shop"))
        .collect()
    )
    assert len(scored) == 500 and all(
        (row.probability is None) == (row.shop is None) for row in scored
    )


def test_candidate_evaluation_uses_vectorized_scoring(spark, odd_dir, no_row_by_row):
    result = retrain_on_drift(spark, odd_dir, trees=SMALL_GBT, register=False).first()
    assert result.candidate_auc > result.incumbent_auc


def test_serving_from_saved_bundle_uses_vectorized_scoring(
    spark, odd_dir, no_row_by_row, tmp_path
):
    fitted, _ = lifecycle.train_on_census(
        spark, odd_dir, str(tmp_path), trees=SMALL_GBT, linear=None
    )
    predictions = lifecycle.train_and_serve(
        spark, odd_dir, tmp_path, registry_dir=f"{tmp_path}/registry"
    ).collect()
    assert {(row.call_id, row.estimator) for row in predictions} == {
        (call_id, BoostedTrees.name) for call_id in range(1, 7)
    }
    log_df = spark.read.parquet(f"{tmp_path}/predictions").withColumnRenamed(
        "probability", "served"
    )
    assert fitted.model.score(log_df).filter("probability = served").count() == len(
        predictions
    )


def test_all_splits_are_evaluated_with_vectorized_scoring(
    spark, odd_dir, no_row_by_row
):
    report = training.train_and_register(
        spark, odd_dir, trees=SMALL_GBT, baseline=False
    ).collect()
    assert {row.split for row in report if row.roc_auc > 0.5} == {
        "train",
        "validation",
        "test",
    }


def test_training_report_uses_vectorized_scoring(spark, odd_dir, no_row_by_row):
    boosted, linear = (
        lifecycle.train_and_report(spark, odd_dir, trees=SMALL_GBT)
        .orderBy("estimator")
        .collect()
    )
    assert (
        boosted.n_evaluations == 3
        and boosted.test_roc_auc > 0.5
        and boosted.fingerprint != linear.fingerprint
    )


@pytest.mark.parametrize("estimator", [SMALL_GBT, LogisticBaseline(max_iter=5)])
def test_saved_model_encodes_frequent_rare_and_unseen_levels_in_arrow_batches(
    spark, estimator, tmp_path, capsys
):
    shade_expr = "IF(id < 6, concat('rare ', id % 3), shade) AS shade"
    df = make_sales_df(spark, 600).selectExpr(
        "id", "size", "age", shade_expr, "shop", "sold"
    )
    fit(estimator, df, SALES_CONTRACT, ["id"]).save(f"{tmp_path}/model")
    model = FittedModel.load(f"{tmp_path}/model", SALES_CONTRACT.features)
    assert prediction_diff_from_spark_ml(model, df) < 1e-14

    model.score(df).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "UDF(" not in plan


def test_linear_model_exceeding_max_weights_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(inference, "MAX_WEIGHTS", 3)
    df = make_sales_df(spark, 600)
    assert (
        prediction_diff_from_spark_ml(
            fit(LogisticBaseline(max_iter=5), df, SALES_CONTRACT, ["id"]), df
        )
        == 0
    )
