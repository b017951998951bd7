import random
from collections import Counter

import numpy as np
import pytest

from sparkmon.operators.ordered import (
    Ordering,
    group_sum,
    get_latest_rows,
    max_before,
    add_row_index,
    add_window_aggregates,
    sum_before,
)
from sparkmon.operators.quantiles import compute_percentiles
from tests.made_up import make_df, collect_sorted_rows

_random = random.Random(1)
ROWS = [
    (_random.choice(["hot", None, f"g{i % 90}"]), i - 1_000, _random.randint(-9, 99))
    for i in range(3_000)
]
SCHEMA = "g string, key bigint, x bigint"


def _generate_groups():
    groups = {}
    for g, key, x in ROWS:
        groups.setdefault(g, []).append((key, x))
    return groups


def test_only_large_groups_are_split_into_balanced_slices(crowded):
    df = make_df(crowded, SCHEMA, ROWS)
    slice_sizes = Counter(
        (row.g, row._slice)
        for row in Ordering.of(df, ["g"], "key").sliced(df).collect()
    )
    assert {g for g, slice_id in slice_sizes if slice_id is not None} >= {"hot", None}
    assert any(slice_id is None for _, slice_id in slice_sizes)
    assert max(slice_sizes.values()) <= 20


def test_window_aggregates_match_python_reference(either):
    df = make_df(either, SCHEMA, ROWS)
    ordering = Ordering.of(df, ["g"], "key")
    result_df = add_window_aggregates(
        df,
        ["g"],
        ordering,
        before=sum_before("x"),
        peak=max_before("x"),
        total=group_sum("x"),
    )
    expected = {}
    for group_rows in _generate_groups().values():
        xs = [x for _, x in group_rows]
        expected |= {
            key: (sum(xs[:i]), max(xs[:i], default=None), sum(xs))
            for i, (key, _) in enumerate(group_rows)
        }
    assert {
        row.key: (row.before, row.peak, row.total) for row in result_df.collect()
    } == expected


def test_string_keys_are_indexed_in_code_point_order(either):
    words = [
        f"{prefix}{i}"
        for prefix in ("", "B", "a", "'", "\\", "ｚ", "\U0001f30d")
        for i in range(20)
    ]
    indexed_df = add_row_index(
        make_df(either, "word string", [(word,) for word in words]), [], "word"
    )
    assert [row["word"] for row in collect_sorted_rows(indexed_df, "place")] == sorted(
        words
    )


def test_latest_rows_are_numbered_oldest_first(either):
    latest_df = get_latest_rows(make_df(either, SCHEMA, ROWS), ["g"], "key", 12)
    expected = {
        key: i
        for group_rows in _generate_groups().values()
        for i, (key, _) in enumerate(group_rows[-12:], 1)
    }
    assert {row.key: row.row_no for row in latest_df.collect()} == expected


def test_percentiles_match_numpy(either):
    result_df = compute_percentiles(
        make_df(either, SCHEMA, [*ROWS, ("g1", 0, None)]), ["g"], "x", [0, 50, 99, 100]
    )
    actual = {row.g: row for row in result_df.collect()}
    for g, group_rows in _generate_groups().items():
        xs = [x for _, x in group_rows]
        assert actual[g][1:] == pytest.approx(
            (len(xs), *np.percentile(xs, [0, 50, 99, 100]), max(xs), np.mean(xs))
        )
