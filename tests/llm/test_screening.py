import pytest

from sparkmon.llm.screening import apply_bloom_filter, bloom_join
from tests.llm.made_up import bag, add_conflicting_columns


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 40).selectExpr("int(id) AS id")
    match_counts = bag(
        apply_bloom_filter(
            spark.range(200_000), keys_df, "id", n_blocks=100
        ).selectExpr("id % 40 = 0")
    )
    assert match_counts[True,] == 5000
    assert match_counts[False,] < 0.015 * 195_000


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    assert (
        apply_bloom_filter(
            spark.range(5000), spark.range(5000), "id", n_blocks=1
        ).count()
        == 5000
    )


@pytest.mark.parametrize("n_keys", [0, 5, 60])
def test_bloom_join_matches_inner_join_with_null_duplicate_and_unmatched_keys(
    either, n_keys
):
    df = either.range(300).selectExpr(
        "nullif(least(id, 200), 4) AS doc_id", "id AS block", "id AS bits"
    )
    lookup_df = either.range(n_keys).selectExpr(
        "int(nullif(id * 4, 8)) AS doc_id", "id % 2 AS label"
    )
    joined_df = bloom_join(add_conflicting_columns(df), lookup_df, "doc_id")
    expected_df = add_conflicting_columns(df).join(lookup_df, "doc_id")
    assert joined_df.dtypes == expected_df.dtypes
    assert bag(joined_df.drop("tags")) == bag(expected_df.drop("tags"))
