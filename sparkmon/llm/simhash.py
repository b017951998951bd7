"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within a given distance if and only if some bit pattern is within half that distance
of both. Each distinct fingerprint therefore emits its variants within half the distance, and one shuffle
on the variants finds every link. The number of fingerprints per variant is bounded by the size of the
Hamming ball (65 at distance 2), regardless of how many duplicates the corpus contains.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmon.functions.sql import array
from sparkmon.llm.components import with_component_ids, with_roots
from sparkmon.llm.rows import (
    column,
    join_source_rows,
    skew_aware_lookup,
    row_digest,
    unpack_rows,
    utf8,
)
from sparkmon.llm.tasks import values
from sparkmon.operators.grouping import summarize
from sparkmon.session import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), signed=True
    )


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in values(texts)], pa.int64()
        )

    return fingerprint(utf8(text))


def find_hamming_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges form the same connected components as all pairs within ``max_distance`` would. Every fingerprint
    that emits a variant is within ``max_distance`` of those at most ``max_distance // 2`` bits from that
    variant, so it only needs an edge to the smallest of them.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    bit_flips = (
        bits
        for n in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(64), n)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    exploded_df = fingerprints_df.selectExpr(
        "node", f"explode({array(f'{mask}L' for mask in masks)}) AS mask"
    )
    variants_df = exploded_df.selectExpr("node ^ mask AS variant", "mask")
    anchor = f"min(IF(bit_count(mask) <= {max_distance // 2}, variant ^ mask, NULL)) OVER (PARTITION BY variant)"
    candidates_df = variants_df.selectExpr("variant ^ mask AS a", f"{anchor} AS b")
    return candidates_df.filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    ).distinct()


def find_near_duplicate_texts(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's ID, ``fingerprint`` and ``component_id`` (the smallest ID in its connected component).

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows count as duplicates. ``component_id`` is null only if every ID in the component is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    hashed_df = materialize(
        docs.select(column(id_column), simhash(text, shingle_words)).toDF("id", "node")
    )
    nodes_df = materialize(
        summarize(hashed_df, ["node"], first_id="min(id)", copies="count(*)")
    )
    joined_df = skew_aware_lookup(
        hashed_df,
        with_component_ids(nodes_df, find_hamming_links(nodes_df, max_distance)),
        ["node"],
        "copies",
    )
    return joined_df.select("id", "node", "component_id").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per component of :func:`find_near_duplicate_texts`.

    The row with the smallest ID is kept. Null IDs sort last, and ties are broken by row hash.
    """
    rank = F.struct(
        column(id_column).isNull(),
        column(id_column).alias("id"),
        row_digest(docs).alias("digest"),
    )
    hashed_df = docs.select(rank, simhash(text, shingle_words)).toDF("rank", "node")
    nodes_df = materialize(summarize(hashed_df, ["node"], rank="min(rank)"))
    canonical_df = summarize(
        with_roots(nodes_df, find_hamming_links(nodes_df, max_distance)),
        ["root"],
        digest="min(rank).digest",
    )
    return unpack_rows(join_source_rows(docs, canonical_df))
