import json

import pytest

from sparkmon.operators import requests
from sparkmon.operators.scoring import ModelNotFoundError
from sparkmon.plans import serving
from sparkmon.plans.registry import run_listing
from sparkmon.sources.tables import read_contract
from tests.made_up import (
    VALID_FEATURES,
    TABLES,
    body,
    make_predict_call,
    make_df,
    collect_sorted_rows,
    write,
)

# Synthetic request bodies, most of them deliberately invalid, mapped to their expected violations.
VALID_BODY = body(VALID_FEATURES)
BODY_CASES = {
    VALID_BODY: [],
    f" \r\n{VALID_BODY}\t": [],
    VALID_BODY.replace('"age"', '"\\u0061ge"').replace("Private", "\\u0050rivate"): [],
    VALID_BODY.replace('"age": 20', '"age": 2e1'): [],
    VALID_BODY.replace('"age": 20', '"age": 5, "age": 20'): [],
    VALID_BODY.replace('"age": 20', '"age": 20, "age": 5'): ["below_minimum"],
    VALID_BODY.replace('"sex": "Female"', '"race": "A"'): ["missing"],
    VALID_BODY.replace('"age": 20', f'"age": {"9" * 60}'): ["above_maximum"],
    VALID_BODY.replace('"capital_loss": 3', '"capital_loss": 1e999'): ["not_integer"],
    VALID_BODY.replace('"age": 20', '"age": 020'): ["bad_body"],
    VALID_BODY.replace('"age": 20', '"age": NaN'): ["bad_body"],
    VALID_BODY.replace("Private", "Pri\tvate"): ["bad_body"],
    VALID_BODY.replace('"', "'"): ["bad_body"],
    VALID_BODY.replace("}]", "},]"): ["bad_body"],
    VALID_BODY + " trailing": ["bad_body"],
    VALID_BODY + ", 1]": ["bad_body"],
    VALID_BODY + VALID_BODY: ["bad_body"],
    json.dumps(VALID_BODY): ["bad_body"],
    json.dumps({"records": VALID_FEATURES}): ["bad_body"],
    json.dumps({"Records": [VALID_FEATURES]}): ["bad_body"],
    "": ["bad_body"],
    body([VALID_FEATURES]): ["not_object"],
    **{
        body(VALID_FEATURES | {"age": age}): ["not_integer"]
        for age in (True, None, 20.5)
    },
    **{
        body(VALID_FEATURES | {"age": age}): ["not_integer"]
        for age in ("", "20.0", "-20", " 20", "20\n", "٢٠")
    },
    **{
        body(VALID_FEATURES | {"race": race}): ["unknown_level"]
        for race in (1, None, "a", "A ", "__missing__")
    },
    **{
        body(VALID_FEATURES | override): []
        for override in (
            {"age": 17},
            {"age": "090"},
            {"race": "1"},
            {"workclass": "__missing__"},
        )
    },
}


def test_json_is_parsed_strictly(spark, odd_dir):
    calls_df = make_df(
        spark,
        "predict_calls",
        [make_predict_call(i, payload) for i, payload in enumerate(BODY_CASES)],
    )
    violations = collect_sorted_rows(
        requests.violations(calls_df, read_contract(spark, odd_dir)), "violation_no"
    )
    assert {
        payload: [row["violation"] for row in violations if row["call_id"] == i]
        for i, payload in enumerate(BODY_CASES)
    } == BODY_CASES


def test_score_requests_is_idempotent_and_quarantines_rejected_calls(
    spark, odd_dir, tmp_path
):
    first_run_rows = collect_sorted_rows(
        serving.score_requests(spark, odd_dir, tmp_path), "call_id", "record_index"
    )
    assert (
        collect_sorted_rows(
            serving.score_requests(spark, odd_dir, tmp_path), "call_id", "record_index"
        )
        == first_run_rows
    )
    assert {row["call_id"] for row in first_run_rows} == {1, 2, 3, 6}

    quarantine = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "call_id"
    )
    events = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/events"), "call_id")
    assert (
        [row["call_id"] for row in quarantine]
        == [row["call_id"] for row in events]
        == [4, 5, *range(7, 17)]
    )
    assert [row["status_code"] for row in quarantine] == [503, 503, 413] + [422] * 9
    assert (quarantine[4]["n_violations"], len(quarantine[4]["violations"])) == (25, 20)
    assert quarantine[0]["body"] == body(VALID_FEATURES)
    logged_prediction = (
        spark.read.parquet(f"{tmp_path}/predictions")
        .filter("call_id = 1")
        .first()
        .asDict()
    )
    assert VALID_FEATURES.items() <= logged_prediction.items()


def test_batch_scoring_separates_rejected_rows(spark, odd_dir, tmp_path):
    n_accepted = (
        serving.batch_score(spark, odd_dir, tmp_path).filter("accepted").count()
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/refused")
    assert (
        spark.read.parquet(f"{tmp_path}/scored").count()
        == n_accepted
        == len(TABLES["respondents"]) - rejected_df.count()
    )
    assert rejected_df.filter("age = 150").first().broken_features == [
        "age",
        "workclass",
    ]


def test_unknown_model_version_raises_before_writing_output(spark, odd_dir, tmp_path):
    with pytest.raises(ModelNotFoundError, match="'99'"):
        serving.batch_score(
            spark, odd_dir, tmp_path, model=serving.ModelChoice(version="99")
        )
    assert not list(tmp_path.iterdir())


def test_run_params_preserve_number_formatting(spark, tmp_path):
    params = '{"a": 1e-05, "b": 1.50, "c": "-7 \\" 8", "d": [1], "b2": 1, "b2": -0.0}'
    run = TABLES["training_runs"][0] | {"params": params}
    params_df = run_listing(spark, write(tmp_path, training_runs=[run])).filter(
        "param LIKE 'model.%'"
    )
    assert [row["value"] for row in collect_sorted_rows(params_df, "param")] == [
        "1e-05",
        "1.50",
        "-0.0",
        '-7 " 8',
        "[1]",
    ]
