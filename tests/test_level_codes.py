"""Tests for dictionary encoding of categorical levels. The edge-case strings are synthetic."""

from sparkmon import Feature
from sparkmon.operators.baseline import Baseline
from sparkmon.operators.level_codes import MAX_CODED_LEVELS, LevelCodes
from tests.made_up import make_df

SCHEMA = "a string, b string"
FEATURES = [Feature("a", "categorical"), Feature("b", "categorical")]
COMMON_LEVELS = [
    "",
    " ",
    "1",
    "it's",
    "back\\slash",
    "${name}",
    "line\nbreak",
    "\U0001f30d",
]


def test_encoding_is_limited_to_most_frequent_levels_and_round_trips(spark):
    reference = [(level, "x") for level in COMMON_LEVELS] * 2 + [
        (f"rare {i}", None) for i in range(1_000)
    ]
    codes = LevelCodes.of(
        Baseline.fit(make_df(spark, SCHEMA, reference), FEATURES, n_bins=None)
    )
    assert sum(map(len, codes.levels.values())) == MAX_CODED_LEVELS

    rows = [*reference, (None, None), ("x", "1"), ("never seen", "X")]
    encoded_df = codes.encode(make_df(spark, SCHEMA, rows))
    assert encoded_df.select("a", "b").take(len(COMMON_LEVELS)) == [(None, None)] * len(
        COMMON_LEVELS
    )
    assert codes.decode(encoded_df).collect() == rows


def test_encoding_is_noop_with_empty_reference(spark):
    df = make_df(spark, SCHEMA, [("x", None)])
    codes = LevelCodes.of(Baseline.fit(df.filter("FALSE"), FEATURES, n_bins=None))
    assert (
        codes.encode(df).collect()
        == codes.decode(codes.encode(df)).collect()
        == [("x", None)]
    )
