import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash

from sparkmon.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    find_near_duplicate_texts,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    replace_words,
    find_connected_components,
    generate_text,
    min_non_null,
    add_conflicting_columns,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[offset : offset + 3])
        for offset in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return find_connected_components(
        len(fingerprints),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


@pytest.fixture(scope="module")
def corpus():
    """Return test rows with their SimHash fingerprints and connected components."""
    base_text = generate_text(0, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_words(base_text, 20 * n) for n in range(30)),
        *[base_text.upper()] * 20,
        generate_text(1, 70_000),
    ]
    rows = list(zip(Random(0).sample(range(100), len(texts)), texts))
    rows += [
        rows[3],
        rows[10],
        (rows[4][0], generate_text(2, 50)),
        (None, base_text),
        (None, generate_text(3, 9)),
        (None, generate_text(3, 9)),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    return rows, fingerprints, find_hamming_components(fingerprints, 2)


def test_fingerprints_and_components_match_brute_force(either, corpus):
    rows, fingerprints, components = corpus
    actual = find_near_duplicate_texts(
        add_conflicting_columns(documents(either, rows))
    ).collect()
    expected = [
        (row[0], simhash, min_non_null(rows[n][0] for n in component))
        for row, simhash, component in zip(rows, fingerprints, components)
    ]
    assert Counter(
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in actual
    ) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark, corpus):
    rows, _, components = corpus
    docs = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [
        min_non_null(rows[n][0] for n in component)
        for component in set(map(frozenset, components))
    ]
    assert bag(deduped_df, "doc_id") == Counter(zip(expected_ids))


@pytest.mark.parametrize("distance", range(5))
def test_hamming_link_components_match_brute_force(spark, distance):
    rng = Random(distance)
    bit_masks = [1 << bit for bit in range(0, 63, 5)] + [-(2**63)]
    fingerprints = sorted(
        {sum(rng.sample(bit_masks, rng.randint(0, 7))) for _ in range(40)}
    )
    edges = find_hamming_links(
        spark.createDataFrame([(simhash,) for simhash in fingerprints], "node long"),
        distance,
    ).collect()
    assert find_connected_components(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    ) == find_hamming_components(fingerprints, distance)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_texts(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
