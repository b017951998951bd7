import numpy as np
import pytest

from sparkmon.llm.phrase_fingerprints import (
    as_hex,
    likeness,
    phrase_signatures,
    extract_phrases,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def dictionary(text):
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def exact_jaccard(a, b):
    a, b = dictionary(a), dictionary(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def compare_fingerprints(spark, pairs):
    pairs_df = add_conflicting_columns(
        spark.createDataFrame(pairs, "a string, b string")
    )
    signatures_df = pairs_df.select(*phrase_signatures("a", "b")).toDF("a", "b")
    return signatures_df.select(
        likeness(signatures_df.a, signatures_df.b),
        as_hex(signatures_df.a),
        as_hex(signatures_df.b),
    ).collect()


def test_extract_phrases_matches_lz78_parse():
    assert extract_phrases(b"aababcab") == {
        np.polyval([1, *phrase], 257) for phrase in (b"a", b"ab", b"abc")
    }


def test_similarity_is_exact_for_short_and_edge_case_texts(spark):
    pairs = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS] * 2
    for (a, b), (similarity, hex_a, hex_b) in zip(
        pairs, compare_fingerprints(spark, pairs), strict=True
    ):
        assert similarity == pytest.approx(exact_jaccard(a, b))
        assert (hex_a == hex_b) == ((a or "") == (b or ""))
        assert len(hex_a) == 8 * len(dictionary(a))


def test_similarity_approximates_jaccard_for_long_texts_without_truncation(spark):
    prefix = generate_text(0, 150_000)
    pairs = [
        (prefix + generate_text(1, 50_000), prefix + generate_text(2, 50_000)),
        (generate_text(3, 900), generate_text(4, 900).upper()),
    ]
    pairs += [
        (generate_text(n, 400), generate_text(n, 40 * n)) for n in range(1, 11)
    ] + [("a" * 500_000, "a" * 125_000)]
    assert [row[0] for row in compare_fingerprints(spark, pairs)] == pytest.approx(
        [exact_jaccard(*pair) for pair in pairs], abs=0.13
    )


def test_empty_input_returns_no_rows(spark):
    assert compare_fingerprints(spark, []) == []
