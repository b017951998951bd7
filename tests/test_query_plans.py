"""Check the scans and shuffles in the jobs' physical plans."""

import re

import pytest

from sparkmon.operators.splitting import assign_splits
from sparkmon.plans import features, monitoring, serving, studies, traffic


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_job(job) -> str:
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def _shuffled_columns(plan: str) -> list[str]:
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        features.derived_features,
        features.ordinal_encoding,
        studies.unqualified_claims,
        studies.run_metrics_wide,
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert _shuffled_columns(plan_of(job)) == []


def test_stratified_split_does_not_shuffle_input_rows(crowded, capsys):
    df = crowded.range(100_000).selectExpr("id", "id % 5 = 0 AS label")
    assign_splits(df, ["id"], "FALSE", 1, stratify=["label"]).explain("formatted")
    assert not [
        columns
        for columns in _shuffled_columns(capsys.readouterr().out)
        if "id#" in columns
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(traffic.traffic_gaps)
    assert "EqualTo(endpoint,/predict)" in plan
    assert (
        "ReadSchema: struct<model_name:string,endpoint:string,started_at:timestamp>"
        in plan
    )


def test_feature_histograms_use_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(monitoring.feature_histograms)
    assert (plan.count("ReadSchema"), len(_shuffled_columns(plan))) == (1, 1)


def test_request_bodies_are_parsed_once_and_not_shuffled_by_key(plan_of):
    plan = plan_of(serving.request_violations)
    (shuffled,) = _shuffled_columns(plan)
    assert "body" not in shuffled
    assert plan.count("from_json(") == plan.count("parseJson(") == 1
