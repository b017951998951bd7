"""Check that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from sparkmon.operators.evaluation import binned_roc_auc
from sparkmon.plans.evaluation import approx_roc_auc
from sparkmon.plans.evaluation_sql import EXACT_ROC_AUC
from sparkmon.plans.monitoring import approx_label_cardinality, approx_score_deciles
from sparkmon.plans.traffic import approx_latency_percentiles
from sparkmon.plans.traffic_sql import CALLS
from tests.made_up import make_df
from tests.oracle import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_rank(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_roc_auc(spark, data_dir):
    assert_same_rows(
        approx_roc_auc(spark, data_dir).toArrow(),
        run_sql(data_dir, EXACT_ROC_AUC),
        tolerance=0.001,
    )


def test_scores_concentrated_in_one_bin_are_ranked_exactly(spark):
    clustered = [("crowd", 0.5 + i * 1e-9, int(i >= 50)) for i in range(100)]
    near_zero = [("tiny", 10.0**-i, int(i < 60)) for i in range(30, 90)]
    edge_cases = [("tie", 0.3, 0), ("tie", 0.3, 1), ("one", 0.1, 1)]
    df = make_df(
        spark,
        "g string, probability double, label int",
        clustered + near_zero + edge_cases,
    )
    actual = {row.g: row.roc_auc for row in binned_roc_auc(df, ["g"]).collect()}
    assert actual == {"crowd": 1, "tiny": 1, "tie": 0.5, "one": None}


def test_score_deciles(spark, data_dir):
    scores = (
        run_sql(data_dir, "FROM predictions")
        .to_pandas()
        .groupby("model_name")
        .probability
    )
    deciles = approx_score_deciles(spark, data_dir).collect()
    assert len(deciles) == 9 * scores.ngroups
    for row in deciles:
        _assert_rank(scores.get_group(row.model_name), row.edge, row.decile / 10)


def test_latency_percentiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT endpoint, started_at::DATE AS day, list(ms) AS ms FROM {CALLS} GROUP BY ALL",
    )
    estimates = {
        (row.endpoint, row.day): row
        for row in approx_latency_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == exact.num_rows
    for group in exact.to_pylist():
        row, latencies = estimates[group["endpoint"], group["day"]], np.array(
            group["ms"]
        )
        assert row.n_calls == len(latencies)
        assert (row.max_ms, row.mean_ms) == pytest.approx(
            (latencies.max(), latencies.mean())
        )
        for percentile in (50, 90, 95, 99):
            _assert_rank(latencies, row[f"p{percentile}_ms"], percentile / 100)


def test_label_cardinality(spark, data_dir):
    predictions_by_model = (
        run_sql(data_dir, "FROM predictions").to_pandas().groupby("model_name")
    )
    estimates = approx_label_cardinality(spark, data_dir).collect()
    assert len(estimates) == 9 * predictions_by_model.ngroups
    for row in estimates:
        values = predictions_by_model.get_group(row.model_name)[row.label]
        assert row.n_values == values.count()
        assert row.n_series == pytest.approx(values.nunique(), rel=0.03)
