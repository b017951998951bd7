from collections import Counter
from random import Random

import pytest

from sparkmon.llm.mixing import cyclic_weights, mix, plan_mix, word_count
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, budget, max_copies):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_copies * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_copies * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = (
        documents(spark, enumerate(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .select(word_count("text"))
    )
    assert [row[0] for row in counts_df.collect()] == [0, 0, 0, 1, 2, 4, 2]


def test_plan_meets_source_targets_with_multilevel_tree(either):
    rng = Random(0)
    all_sources = ["B", "a", "hot", *(f"s{n:02}" for n in range(12)), "zero", "é", None]
    nonempty_sources = [source for source in all_sources if source != "zero"]
    rows = [
        (n, rng.choice([*nonempty_sources, *["hot"] * 9]), rng.randint(0, 60))
        for n in range(700)
    ]
    rows += [(None, "a", 7)] * 100 + [(800, "zero", 0), (801, "zero", None)]
    sizes = {
        source: sum(size or 0 for _, row_source, size in rows if row_source == source)
        for source in all_sources
    }
    targets = compute_expected_targets(
        sizes, dict(zip(all_sources, [3, 1, 2] * 6)), 1.5 * sum(sizes.values()), 2
    )
    df = add_conflicting_columns(either.createDataFrame(rows, SCHEMA))
    weights = cyclic_weights(df, (3, 1, 2))
    columns = ("doc_id", "source", "size", "source_size", "target", "copies")
    plan = bag(plan_mix(df, weights, 1.5, 2, fan_in=8), *columns)
    assert plan == bag(plan_mix(df.repartition(5), weights, 1.5, 2, fan_in=8), *columns)
    assert Counter(row[:3] for row in plan.elements()) == Counter(rows)
    sampled_sizes = Counter()
    for _, source, size, source_size, target, copies in plan.elements():
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= copies <= 2 and (not size or abs(copies - target / source_size) < 1)
        sampled_sizes[source] += (size or 0) * copies
    assert dict(sampled_sizes) == pytest.approx(targets, abs=30)


def test_sampling_probability_is_independent_of_document_size(spark):
    size_expr = "array(1, 1, 5, 20)[int(id % 4)] AS size"
    df = spark.range(24_000).selectExpr("id", "string(id DIV 24) AS source", size_expr)
    plan = plan_mix(df, cyclic_weights(df, [1]), 0.3)
    assert [
        row[1] for row in plan.groupBy("size").avg("copies").collect()
    ] == pytest.approx([0.3] * 3, abs=0.02)


def test_mix_upsamples_rows_unchanged_and_excludes_unweighted_sources(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (8, generate_text(0, 50_000)),
        *[(10, "twice")] * 2,
        (12, "left out"),
    ]
    docs = add_conflicting_columns(
        documents(
            spark, rows, lambda doc_id: {8: None, 12: "unknown"}.get(doc_id, "web")
        )
    )
    weights = [
        ("web", 1.0),
        ("web", 2.0),
        (None, 1.0),
        ("unknown", None),
        ("absent", 9.0),
    ]
    mixed_df = mix(
        docs,
        spark.createDataFrame(weights, WEIGHTS_SCHEMA),
        total_share=5,
        max_copies=3,
    )
    assert mixed_df.columns == docs.columns
    assert bag(mixed_df, "doc_id", "text") == Counter(rows[:-1] * 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(documents(spark, []), cyclic_weights(documents(spark, []), [1])).collect()
        == []
    )
