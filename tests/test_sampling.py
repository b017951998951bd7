import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sparkmon.functions.draws import RandomStream
from sparkmon.income import INCOME_CONTRACT
from sparkmon.operators import sampling
from sparkmon.operators.grouping import summarize
from sparkmon.operators.splitting import assign_splits, content_digest
from sparkmon.plans import datasets, monitoring
from tests.made_up import TABLES, make_df, collect_sorted_rows


def _sample_ids(df, quota, seed, **options):
    flagged_df = sampling.flag_exact_sample(
        df, "chosen", quota, RandomStream("id", seed), **options
    )
    return {row.id for row in flagged_df.filter("chosen").collect()}


def test_exact_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(200_000)
    sampled_ids = _sample_ids(df, "10000", 42)
    assert len(sampled_ids) == 10_000
    assert all(
        abs(n - 1_000) < 5 * math.sqrt(1_000)
        for n in Counter(i // 20_000 for i in sampled_ids).values()
    )
    assert _sample_ids(df.repartition(3), "10000", 42) == sampled_ids
    assert _sample_ids(df, "10000", 43) != sampled_ids


@pytest.mark.parametrize(
    ("quota", "expected"), [("0", 0), ("99", 10), (sampling.fraction_quota(0.3), 3)]
)
def test_quota_edge_cases(spark, quota, expected):
    assert len(_sample_ids(spark.range(10), quota, 1)) == expected


def test_quota_is_applied_per_group(either):
    df = either.range(630).selectExpr("id", "nullif(int(sqrt(id)), 3) AS g")
    sample_sizes = Counter(
        math.isqrt(i)
        for i in _sample_ids(
            df, sampling.fraction_quota(0.2, nearest=True), 5, by=["g"]
        )
    )
    assert sample_sizes == +Counter(
        {g: round(n / 5) for g, n in Counter(map(math.isqrt, range(630))).items()}
    )


@pytest.mark.parametrize("mean", [0.0, 0.4, 3.0, 40.0, 5_000.0])
def test_poisson_draws_have_expected_mean_and_variance(spark, mean):
    df = spark.range(20_000).selectExpr("id", f"{mean}D AS expected_copies")
    copies = np.array(
        sampling.add_bootstrap_counts(df, RandomStream("id", 9)).toArrow()["copies"]
    )
    assert copies.mean() == pytest.approx(mean, abs=5 * math.sqrt(mean / 20_000))
    assert copies.var() == pytest.approx(mean, rel=0.08)


def test_sampled_windows_have_requested_size_and_are_independent(spark):
    windows = {}
    for row in sampling.sample_windows(
        spark.range(5_000), "id", range(6), 500
    ).collect():
        windows.setdefault(row.seed, set()).add(row.id)
    assert [len(window) for window in windows.values()] == [500] * 6
    assert all(abs(len(a & b) - 50) < 35 for a, b in combinations(windows.values(), 2))


@pytest.mark.parametrize(
    ("rate", "low", "high"), [(0, 0, 0), (0.5, 375, 525), (1, 900, 900)]
)
def test_logged_features_are_sampled_at_requested_rate(spark, odd_dir, rate, low, high):
    assert (
        low
        <= datasets.sample_logged_features(spark, odd_dir, rate=rate)
        .filter("kept")
        .count()
        <= high
    )


def test_level_counters_count_only_sampled_records(spark, odd_dir):
    total_df = (
        monitoring.level_counters(spark, odd_dir, sample_rate=0.3)
        .filter("feature = 'sex'")
        .selectExpr("sum(n)")
    )
    assert (
        total_df.first()[0]
        == datasets.sample_logged_features(spark, odd_dir, rate=0.3)
        .filter("kept")
        .count()
    )


def test_reference_sample_is_written(spark, odd_dir, tmp_path):
    flagged_df = datasets.reference_sample(spark, odd_dir, tmp_path, n_rows=50)
    sampled_ids = {row.record_id for row in flagged_df.filter("chosen").collect()}
    expected = [
        tuple(map(row.get, INCOME_CONTRACT.names))
        for row in TABLES["respondents"]
        if row["record_id"] in sampled_ids
    ]
    assert len(sampled_ids) == 50
    assert Counter(
        map(tuple, spark.read.parquet(f"{tmp_path}/reference").collect())
    ) == Counter(expected)


@pytest.mark.parametrize("fraction", [0, 1, -0.1, 1.5])
def test_fraction_outside_open_unit_interval_raises(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        assign_splits(spark.range(3), ["id"], "FALSE", 1, fraction)


def test_saved_split_is_stratified_and_matches_manifest(spark, odd_dir, tmp_path):
    other_split = collect_sorted_rows(
        datasets.split_and_save(spark, odd_dir, tmp_path, seed=1), "record_id"
    )
    other_split_id = spark.read.json(f"{tmp_path}/split_manifest").first().split_id
    split = collect_sorted_rows(
        datasets.split_and_save(spark, odd_dir, tmp_path), "record_id"
    )
    (manifest,) = spark.read.json(f"{tmp_path}/split_manifest").collect()
    assert (
        len(split) == len(other_split)
        and split != other_split
        and manifest.split_id != other_split_id
    )

    sizes = Counter((row["split"], row["income"]) for row in split)
    for income in ("<=50K", ">50K"):
        assert sizes["validation", income] == round(
            (sizes["validation", income] + sizes["train", income]) / 5
        )
    assert manifest.sizes.asDict() == Counter(row["split"] for row in split)
    assert (manifest.record_overlap, manifest.records_covered) == (
        0,
        len(split) - manifest.sizes.test,
    )

    features_by_id = {
        row["record_id"]: tuple(row[name] for name in INCOME_CONTRACT.names)
        for row in TABLES["respondents"]
    }
    vectors = {
        name: [features_by_id[r["record_id"]] for r in split if r["split"] == name]
        for name in manifest.sizes.asDict()
    }
    manifest_overlaps = {
        overlap.other: overlap.shared_vectors for overlap in manifest.shared_with_train
    }
    for row in datasets.split_overlap(spark, odd_dir).collect():
        assert (
            row.shared_vectors
            == manifest_overlaps[row["split"]]
            == len(set(vectors["train"]) & set(vectors[row["split"]]))
            > 0
        )
        assert row.seen_row_rate == pytest.approx(
            np.mean([v in vectors["train"] for v in vectors[row["split"]]])
        )


def test_digest_depends_on_content_but_not_row_order(spark):
    groups = [
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
        [("b", "a"), ("d", "c")],
        [("a", "b"), ("c", "d")] + [("c", "d")] * 2,
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("c", "d"), ("a", "b")],
    ]
    keyed_rows = [
        (g, *row) for g, group_rows in enumerate(groups) for row in group_rows
    ]
    df = make_df(spark, "g int, x string, y string", keyed_rows)
    digests = [
        row["digest"]
        for row in collect_sorted_rows(
            summarize(df, ["g"], digest=content_digest(["x", "y"])), "g"
        )
    ]
    assert len(set(digests)) == 7 and digests[0] == digests[-1]


def test_reordered_duplicate_extract_is_detected(spark, odd_dir):
    digests = collect_sorted_rows(
        datasets.extract_digests(spark, odd_dir), "extract_id"
    )
    assert [row["first_equal_extract"] for row in digests] == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        2,
        9,
    ]
    assert {len(row["digest"]) for row in digests} == {16}
