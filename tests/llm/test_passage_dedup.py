from itertools import combinations
from random import Random

import numpy as np
import pytest

from sparkmon.llm.minhash import Banding, jaccard
from sparkmon.llm.passage_dedup import (
    PassageSettings,
    find_repeated_passages,
    remove_spans,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    find_connected_components,
    generate_text,
    add_conflicting_columns,
)


def brute_force_duplicate_passages(rows):
    """Return the location of each long paragraph in a multi-document component, with the component's first occurrence."""
    locations, shingles = [], []
    for doc_id, text in rows:
        start = 0
        for words in map(str.split, text.lower().split("\n")):
            if len(words) >= 50:
                locations.append((doc_id, start, start + len(words)))
                shingles.append(
                    {
                        tuple(words[offset : offset + 5])
                        for offset in range(len(words) - 4)
                    }
                )
            start += len(words)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if len(a & b) / len(a | b) >= 0.8
    ]
    return {
        (*location, *min(locations[member] for member in component)[:2])
        for location, component in zip(
            locations, find_connected_components(len(locations), similar_pairs)
        )
        if len({locations[member][0] for member in component}) > 1
    }


def test_lsh_banding_is_tuned_to_target_recall():
    banding = Banding(0.8, 0.999, 64)
    rng = np.random.default_rng(0)
    assert (banding.rows, banding.bands) == (4, 14)
    shingle_sets = rng.integers(-(2**63), 2**63, (3000, 100))
    assert (
        np.mean(
            [
                (banding.keys(shingles[:90]) == banding.keys(shingles[10:])).any()
                for shingles in shingle_sets
            ]
        )
        >= 0.997
    )
    assert (
        np.mean(
            [
                (banding.keys(shingles[:60]) == banding.keys(shingles[40:])).any()
                for shingles in shingle_sets
            ]
        )
        < 0.05
    )


def test_jaccard_is_exact_across_multiple_shingle_blocks():
    shingle_sets = [np.arange(0, 6000), np.arange(1000, 7000), np.arange(9000, 9005)]
    assert jaccard(shingle_sets, np.array([0]), np.array([1, 2])).tolist() == [
        [5000 / 7000, 0]
    ]


@pytest.mark.parametrize("session, tile_rows", [("spark", 1024), ("crowded", 4)])
def test_paragraph_components_match_brute_force(request, session, tile_rows):
    rng = Random(0)
    cluster_text = generate_text("crowd", 120)
    chain_text = generate_text("chain", 100)
    variants = [
        replace_words(cluster_text, *rng.sample(range(120), n % 5), word=f"w{n}")
        for n in range(50)
    ]
    variants += [
        replace_words(variants[3], 0),
        cluster_text.upper().replace(" ", " \t"),
    ]
    variants += [
        replace_words(chain_text, *range(10, 10 + 10 * n, 10)) for n in range(7)
    ]
    variants += [
        generate_text("twice", 60) + "\n" + generate_text("twice", 60),
        generate_text("short", 49),
        generate_text("short", 49),
    ]
    ids = rng.sample(range(100), len(variants))
    rows = [
        (n, f"{generate_text(n, n)}\n{variant}\n{generate_text(-n - 1, 5)}")
        for n, variant in zip(ids, variants)
    ]
    docs = documents(request.getfixturevalue(session), rows)
    actual = find_repeated_passages(
        docs, PassageSettings(tile_rows=tile_rows)
    ).collect()
    assert {
        (row.doc_id, *paragraph) for row in actual for paragraph in row.paragraphs
    } == brute_force_duplicate_passages(rows)
    for row in actual:
        for start, end, first_id, _ in row.paragraphs:
            assert any(
                span.start <= start and end <= span.end for span in row.removed
            ) == (first_id != row.doc_id)


def test_links_paragraph_similar_to_cluster_member_but_not_representative(spark):
    # The 64-word prefix has Jaccard similarity 0.8 to the 79-word prefix, but only 0.79 to all 80 (the most frequent variant).
    rows = list(
        enumerate(
            generate_text(seed, n_words)
            for seed in range(8)
            for n_words in (80, 80, 79, 64)
        )
    )
    actual = find_repeated_passages(
        documents(spark, rows), PassageSettings(tile_rows=2)
    ).collect()
    assert {
        (row.doc_id, *paragraph) for row in actual for paragraph in row.paragraphs
    } == brute_force_duplicate_passages(rows)


def test_removes_duplicate_spans_from_later_documents_and_preserves_edge_cases(spark):
    passage = generate_text("passage", 50)
    paragraph = generate_text("paragraph", 70)
    multiline_passage = passage[:100] + passage[100:].replace(" ", "\n", 2)
    prefix_lengths = {1: 30, 2: 75, 3: 120_000, None: 9}
    rows = [
        (
            n,
            f"{generate_text(n or 0, prefix_lengths[n])} {multiline_passage if n == 2 else passage} {generate_text(f'after {n}', 80)}",
        )
        for n in prefix_lengths
    ]
    rows += [
        rows[0],
        (5, paragraph),
        (6, f"above\n{paragraph}\nbelow"),
        (6, paragraph + " "),
    ]
    clean_rows = [
        (10 + n, text) for n, text in enumerate([*EDGE_CASE_TEXTS * 2, "la " * 500])
    ]
    clean_rows += [
        (40 + n, f"{generate_text(40 + n, 60)} {generate_text('brief', 39)}")
        for n in range(3)
    ]
    actual = find_repeated_passages(
        add_conflicting_columns(documents(spark, rows + clean_rows))
    )
    actual = actual.withColumn("kept", remove_spans()).collect()
    assert len(actual) == len(rows + clean_rows) and all(
        row.key == "extra" for row in actual
    )
    for row in actual:
        if row.doc_id in prefix_lengths:
            assert (len(row.repeated), len(row.removed)) == (1, row.doc_id != 1)
            for start, end in row.repeated + row.removed:
                assert (
                    prefix_lengths[row.doc_id]
                    <= start
                    <= end - 40
                    <= prefix_lengths[row.doc_id] + 10
                )
            assert len(row.kept.split()) == len(row.text.split()) - sum(
                end - start for start, end in row.removed
            )
        elif row.doc_id >= 10:
            assert (row.repeated, row.removed, row.kept) == ([], [], row.text)
    assert sorted(row.kept for row in actual if row.doc_id in (5, 6)) == sorted(
        ["", "above\nbelow", paragraph]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
