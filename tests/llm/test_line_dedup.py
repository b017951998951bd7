from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmon.llm.cuckoo import CuckooFilter
from sparkmon.llm.line_dedup import LineIndex, LineSettings, restore_lines
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    generate_text,
    add_conflicting_columns,
)

FOOTER = "All rights reserved by the makers of this page."
SHARED_LINES = [generate_text(n, 15) for n in range(70)]


def make_corpus():
    rows = [
        (
            n,
            "\n".join(
                [generate_text(-n - 1, 12), *SHARED_LINES[3 * n : 3 * n + 20], FOOTER]
            ),
        )
        for n in range(20)
    ]
    edge_case_lines = ["é" * 39, "é" * 40, "É" * 40, "x" * 39 + "  "]
    rows += [
        (
            30 + n,
            "\n".join(
                [
                    *edge_case_lines[: 4 - n // 4 * 2],
                    f"\t {FOOTER.upper()}\r",
                    "",
                    FOOTER,
                ]
            ),
        )
        for n in range(5)
    ]
    rows += [
        (40, "\n".join([FOOTER] * 30_000)),
        (41, FOOTER),
        (41, FOOTER),
        (41, "same id"),
        (None, FOOTER),
    ]
    return (
        rows
        + [(50 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(99, f"{FOOTER}\n{FOOTER}\n")]
    )


def brute_force_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    result = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[line.encode().strip().lower().decode()].add(
                -1 if doc_id is None else doc_id
            )
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(line.encode().strip().lower().decode(), doc_id)
            == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def outcome(deduped_df):
    return bag(deduped_df, "doc_id", "text", "n_lines", F.size("dropped_lines"))


def test_cuckoo_filter_removes_only_deleted_keys():
    members, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 14_000)
    )
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(members)))
    assert (
        cuckoo_filter.contains(members).all()
        and cuckoo_filter.contains(non_members).mean() < 0.001
    )
    cuckoo_filter.delete(members[:7000])
    assert (
        cuckoo_filter.contains(members[7000:]).all()
        and cuckoo_filter.contains(members[:7000]).mean() < 0.001
    )
    assert (
        cuckoo_filter.insert(non_members[:7000])
        and cuckoo_filter.contains(non_members[:7000]).all()
    )
    assert not cuckoo_filter.insert(non_members[7000:])


@pytest.mark.parametrize(
    "session, settings",
    [
        ("spark", LineSettings()),
        ("crowded", LineSettings(shard_keys=2, broadcast_bytes=100)),
    ],
)
def test_line_dedup_matches_brute_force_and_is_reversible(request, session, settings):
    docs = add_conflicting_columns(
        documents(request.getfixturevalue(session), make_corpus())
    )
    deduped_df = LineIndex.of(docs, settings).deduplicate(docs)
    assert outcome(deduped_df) == brute_force_line_dedup(make_corpus())
    restored_df = restore_lines(deduped_df)
    assert restored_df.columns == docs.columns
    assert bag(restored_df, "doc_id", "text") == Counter(make_corpus())


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rows = make_corpus()
    initial_rows = rows[:6]
    inserted_rows = rows[6:]
    deleted_rows = [*rows[2:9], rows[-1]]
    initial_index = LineIndex.of(
        documents(spark, initial_rows), LineSettings(shard_keys=3)
    )
    index_after_insert = initial_index.insert(documents(spark, inserted_rows))
    assert index_after_insert.n_shards > initial_index.n_shards
    assert outcome(
        index_after_insert.deduplicate(documents(spark, rows))
    ) == brute_force_line_dedup(rows)

    index_after_insert.save(str(tmp_path / "index"))
    unindexed_row = (777, FOOTER)
    index_after_delete = LineIndex.load(spark, str(tmp_path / "index")).delete(
        documents(spark, [*deleted_rows, unindexed_row])
    )
    remaining_rows = [row for row in rows if row not in deleted_rows]
    assert outcome(
        index_after_delete.deduplicate(documents(spark, remaining_rows))
    ) == brute_force_line_dedup(remaining_rows)
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.buckets, "<u2"))
        for row in index_after_delete.filters.collect()
    )
    assert (
        n_fingerprints == index_after_delete.n_repeated < index_after_insert.n_repeated
    )

    index_after_reinsert = index_after_delete.insert(
        documents(spark, [*deleted_rows[:-1], unindexed_row])
    )
    final_rows = [*rows[:-1], unindexed_row]
    assert outcome(
        index_after_reinsert.deduplicate(documents(spark, final_rows))
    ) == brute_force_line_dedup(final_rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        LineIndex.of(empty_df)
        .insert(empty_df)
        .delete(empty_df)
        .deduplicate(empty_df)
        .collect()
        == []
    )
