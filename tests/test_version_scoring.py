"""Tests for evaluating multiple linear model versions on one holdout set. All records and models are synthetic."""

import re

import pytest

from sparkmon.income import INCOME_CONTRACT
from sparkmon.operators import evaluation
from sparkmon.operators.ordered import SLICE_ROWS_SETTING
from sparkmon.operators.scoring import evaluate_versions
from tests.made_up import VALID_FEATURES, make_df


def _version(name, version, **weights) -> dict:
    terms = [
        {"feature": feature, "level": None, "weight": weight}
        for feature, weight in weights.items()
    ]
    return {
        "model_name": name,
        "model_version": version,
        "intercept": 0.0,
        "terms": terms,
    }


def _make_respondent(record_id, gain: int, is_positive: bool) -> dict:
    return VALID_FEATURES | {
        "record_id": record_id,
        "capital_gain": gain,
        "income": ">50K" if is_positive else "<=50K",
    }


@pytest.mark.parametrize(("n_rows", "n_versions"), [(1_500, 4), (60, 100)])
def test_partition_size_is_bounded_and_shuffle_excludes_model_name(
    spark, monkeypatch, capsys, n_rows, n_versions
):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "150")
    score_counts = evaluation.score_counts
    partition_sizes = []

    def score_counts_spy(df, *args):
        partition_sizes.extend(
            n
            for _, n in df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        return score_counts(df, *args)

    monkeypatch.setattr(evaluation, "score_counts", score_counts_spy)
    holdout_df = make_df(
        session,
        "respondents",
        [_make_respondent(i, i, i % 3 == 0) for i in range(n_rows)],
    ).coalesce(1)
    versions_df = make_df(
        session,
        "model_versions",
        [_version("m", str(i), capital_gain=1e-3) for i in range(n_versions)],
    )
    evaluate_versions(holdout_df, versions_df, INCOME_CONTRACT).explain("formatted")
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) <= 300

    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*, (\d+)\)"
    )
    (score_shuffle,) = [
        match
        for match in re.findall(exchange_pattern, capsys.readouterr().out)
        if "score#" in match[0]
    ]
    assert "model_name" not in score_shuffle[0] and int(score_shuffle[1]) >= 20


def test_roc_auc_is_exact_with_ties_duplicates_and_null_keys(either):
    records = [_make_respondent(i, i % 23, i * i % 7 < 2) for i in range(50)] + [
        _make_respondent(None, 5, True)
    ] * 25
    slopes = {
        ("a", "1"): 0.1,
        ("a", None): -0.1,
        (None, "1"): 0.1,
        ("constant", ""): 0.0,
    }
    versions_df = make_df(
        either,
        "model_versions",
        [_version(*key, capital_gain=slope) for key, slope in slopes.items()],
    )
    holdout_df = make_df(either, "respondents", records)
    positives, negatives = (
        [r["capital_gain"] for r in records if r["income"] == label]
        for label in (">50K", "<=50K")
    )

    def compute_roc_auc(slope):
        pair_scores = [
            (slope * p > slope * n) + (slope * p == slope * n) / 2
            for p in positives
            for n in negatives
        ]
        return sum(pair_scores) / len(pair_scores)

    actual = {
        row[:2]: (row.n_rows, row.roc_auc)
        for row in evaluate_versions(holdout_df, versions_df, INCOME_CONTRACT).collect()
    }
    assert actual == {
        key: (75, compute_roc_auc(slope)) for key, slope in slopes.items()
    }
    assert evaluate_versions(
        holdout_df.filter("FALSE"), versions_df, INCOME_CONTRACT
    ).isEmpty()
    assert evaluate_versions(
        holdout_df, versions_df.filter("FALSE"), INCOME_CONTRACT
    ).isEmpty()


def test_duplicate_versions_are_aggregated_into_one_row(either):
    holdout_df = make_df(
        either, "respondents", [_make_respondent(i, i, i > 9) for i in range(15)]
    )
    duplicated = _version("a", "1", capital_gain=0.1)
    unique = _version("a", "2", capital_gain=-0.1)
    metrics_df = evaluate_versions(
        holdout_df,
        make_df(either, "model_versions", [duplicated, unique, duplicated]),
        INCOME_CONTRACT,
    )
    assert sorted(
        metrics_df.select("model_version", "n_rows", "roc_auc").collect()
    ) == [("1", 30, 1.0), ("2", 15, 0.0)]
