"""Bin-packs tokenized documents into fixed-length sequences, aiming to minimize the sequence count.

Chunks are hash-partitioned into pools of bounded size. Each pool is a representative sample of the chunk
lengths and is packed independently by swap-based local search, so partitioning costs less than one
sequence per pool. Planning shuffles only the lengths, never the tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkmon.llm.rows import (
    column,
    join_source_rows_skewed,
    materialize_keyed_rows,
    row_digest,
    unpack_rows,
    utf8,
)
from sparkmon.llm.swap_search import best_fit, improve_packing
from sparkmon.llm.tasks import map_groups, iter_slices
from sparkmon.llm.tokens import ID_BYTES, serialize_token_ids, broadcast_encoder
from sparkmon.operators.grouping import extend, summarize
from sparkmon.session import materialize

_SEQUENCES_PER_POOL = 1 << 24


def tokenize_into_chunks(
    docs: DataFrame,
    max_tokens: int,
    eos_id: int,
    tokenizer_file: str | None = None,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into chunks of ``max_tokens`` plus a remainder.

    Each chunk has a ``doc_id``, an index ``piece``, a ``start`` offset in the document, a ``length`` and
    token ``ids`` (32-bit little-endian). A null or empty text yields only the EOS token. Rows with null or
    duplicate ids are chunked as usual, other columns are ignored, and empty input yields no chunks.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    eos = serialize_token_ids([eos_id])
    stride = max_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in iter_slices(batch)):
            encoded = (ids + eos for ids in get_encoder().encode_all(part["text"]))
            chunks = [
                (row, start // stride, ids[start : start + stride])
                for row, ids in enumerate(encoded)
                for start in range(0, len(ids), stride)
            ]
            rows, chunk_indices, ids = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"].take(rows),
                    "piece": chunk_indices,
                    "ids": ids,
                }
            )

    texts = docs.select(column(id_column), utf8(text)).toDF("doc_id", "text")
    chunks = texts.mapInArrow(
        tokenize_batches,
        texts.selectExpr(
            "doc_id", "bigint(NULL) AS piece", "binary(NULL) AS ids"
        ).schema,
    )
    start_expr = f"piece * {max_tokens} AS start"
    length_expr = f"length(ids) DIV {ID_BYTES} AS length"
    return chunks.selectExpr(
        "doc_id", "int(piece) AS piece", start_expr, length_expr, "ids"
    )


def _pack_pools(
    rows: pa.RecordBatch, pools: list[slice], capacity: int
) -> pa.RecordBatch:
    sequence_ids, offsets = np.empty((2, len(rows)), np.int64)
    for pool in pools:
        lengths = rows["length"][pool].to_pylist()
        first_id = rows["pool"][pool.start].as_py() * _SEQUENCES_PER_POOL
        for sequence_id, items in enumerate(
            improve_packing(best_fit(lengths, capacity), lengths, capacity), first_id
        ):
            offset = 0
            for item in items:
                sequence_ids[pool.start + item], offsets[pool.start + item] = (
                    sequence_id,
                    offset,
                )
                offset += lengths[item]
    return pa.record_batch(
        {
            "row": rows["row"],
            "copy": rows["copy"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, max_tokens: int, *, length: str = "length", pool_rows: int = 4096
) -> DataFrame:
    """Assign each row a ``sequence_id``, a contiguous ``offset`` in it, and a 0-based duplicate index ``copy``.

    Duplicate rows are assigned individually, and the result does not depend on row order or partitioning.
    A null length counts as 0; a length below 0 or above ``max_tokens`` raises ``ValueError``. Existing
    columns with the added names are overwritten and all others are preserved. Empty input gives empty output.
    """
    rows, n_rows = materialize_keyed_rows(chunks, length=length)
    rows = extend(
        rows,
        length="bigint(coalesce(length, 0))",
        pool=f"pmod(key, {math.ceil(n_rows / pool_rows) or 1})",
    )
    if (
        max_tokens < 1
        or rows.select("length")
        .filter(f"length NOT BETWEEN 0 AND {max_tokens}")
        .count()
    ):
        raise ValueError(f"a piece does not fit into a sequence of {max_tokens} tokens")
    schema = rows.selectExpr(
        "row", "copy", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    ).schema
    assigned = map_groups(
        rows,
        ["pool"],
        partial(_pack_pools, capacity=max_tokens),
        schema.toNullable(),
        order=["key"],
    )
    return unpack_rows(assigned, "sequence_id", "offset", "copy")


def build_sequences(chunks: DataFrame, max_tokens: int) -> DataFrame:
    """Pack the output of :func:`tokenize_into_chunks` into training sequences.

    Each row has a ``sequence_id``, unpadded token ``ids``, and its chunks in order in ``pieces``. The chunk
    offsets mark the boundaries that attention must not cross.
    """
    chunks = materialize(chunks)
    plan = assign_chunks_to_sequences(
        chunks.select(row_digest(chunks).alias("digest"), "length"), max_tokens
    )
    chunk_expr = "struct(offset, row.length, row.doc_id, row.start) AS piece"
    members_expr = f"sort_array(collect_list(struct({chunk_expr}, row.ids)))"
    sequences = summarize(
        join_source_rows_skewed(chunks, materialize(plan)),
        ["sequence_id"],
        members=members_expr,
    )
    ids_expr = (
        "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    )
    return sequences.selectExpr("sequence_id", ids_expr, "members.piece AS pieces")
