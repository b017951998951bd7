import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmon.llm.packing import (
    build_sequences,
    assign_chunks_to_sequences,
    tokenize_into_chunks,
)
from sparkmon.llm.swap_search import best_fit, improve_packing
from sparkmon.llm.tokens import Encoder, serialize_token_ids
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    add_conflicting_columns,
)


def vocabulary(filename="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("sparkmon.llm.tokens._MEMO_BYTES", 50_000)
    encoder = Encoder(vocabulary(name))
    tokenizer = Tokenizer.from_str(vocabulary(name))
    rng = Random(0)
    fragments = [
        *"aAΣİ1.,^'s \t\n\x0b\x1c\x85\xa0\u0301\u3000😀",
        "<|endoftext|>",
        "'ll",
        " Word",
        ". ",
        "J\u030c",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)).encode() for n in range(500)]
    expected = [
        serialize_token_ids(
            tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )
        for text in texts
    ]
    assert list(map(encoder.encode, texts[:300])) == expected[:300]
    assert encoder.encode_all(pa.array(texts).slice(100)) == expected[100:]


@pytest.mark.parametrize(
    "lengths, capacity, fewest",
    [
        ([4, 4, 3, 3, 3, 3], 10, 2),
        ([5, 4, 3, 3, 3, 2], 10, 2),
        ([7, 6, 4, 4, 4, 3], 14, 2),
    ],
)
def test_swap_search_uses_fewer_bins_than_best_fit(lengths, capacity, fewest):
    initial_bins = best_fit(lengths, capacity)
    assert (
        len(initial_bins)
        > len(improve_packing(initial_bins, lengths, capacity))
        == fewest
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), max_size=60))
def test_swap_search_preserves_items_and_never_adds_bins(lengths):
    initial_bins = best_fit(lengths, 50)
    bins = improve_packing(initial_bins, lengths, 50)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert len(bins) <= len(initial_bins) and all(
        sum(lengths[item] for item in items) <= 50 for items in bins
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(either):
    rng = Random(0)
    rows = (
        [(n, rng.randint(1, 60)) for n in range(900)]
        + [(None, 25)] * 400
        + [(1, 100), (2, None), (3, 0)]
    )
    chunks_df = add_conflicting_columns(
        either.createDataFrame(rows, "doc_id long, length int")
    )
    columns = "sequence_id", "offset", "length", "doc_id", "key"
    assignments = bag(
        assign_chunks_to_sequences(chunks_df, 100, pool_rows=400), *columns
    )
    assert assignments == bag(
        assign_chunks_to_sequences(chunks_df.repartition(3), 100, pool_rows=400),
        *columns,
    )
    assert Counter(
        (doc_id, length) for _, _, length, doc_id, _ in assignments.elements()
    ) == Counter(rows)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (*row[:2], row[2] or 0) for row in assignments.elements()
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 100
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 100 + 4
    )


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(0, 20_000)),
        (21, "a " * 63),
        (22, "a " * 64),
        *[(None, "twice")] * 2,
    ]
    rows += [(30 + n, generate_text(n, n)) for n in range(40)]
    tokenizer = Tokenizer.from_str(vocabulary())
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    for sequence in build_sequences(
        tokenize_into_chunks(add_conflicting_columns(documents(spark, rows)), 64, 1), 64
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sum(chunk.length for chunk in sequence.pieces) <= 64
        actual.update(
            (doc_id, start, *ids[offset : offset + length])
            for offset, length, doc_id, start in sequence.pieces
        )
    assert actual == expected


def test_oversized_chunk_raises_and_empty_input_returns_no_rows(spark):
    with pytest.raises(ValueError, match="does not fit"):
        assign_chunks_to_sequences(spark.range(3).selectExpr("id * 6 AS length"), 10)
    assert (
        build_sequences(tokenize_into_chunks(documents(spark, []), 64, 1), 64).collect()
        == []
    )
