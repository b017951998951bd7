"""Format multimodal conversations (text, image, audio and document parts) for training.

Messages are shuffled once, by conversation. Conversations with too many turns for one row are
detected up front using only their IDs, then split into segments that separate tasks can format.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from sparkmon.llm.chat_template import ChatRenderer, TokenCosts, parse_turns, unescape
from sparkmon.llm.rows import column
from sparkmon.llm.tasks import values
from sparkmon.llm.tokens import ID_BYTES, broadcast_encoder
from sparkmon.operators.grouping import broadcast_if_small, extend, summarize
from sparkmon.operators.ordered import add_row_index
from sparkmon.session import materialize_with_count

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
_FORMATTED_SCHEMA = """text string, n_turns long, n_tokens long, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<
        type: string, uri: string, placeholder: string, start: long, first_token: long, n_tokens: long>>"""
_DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_tokens long, n_attachments long"""
_DIGEST_BATCH_SIZE = 4096


def _part(part_type: str, **cols: str | Column) -> Column:
    fields = (
        cols.get(name, F.lit(None))
        for name in ("text", "uri", "width", "height", "seconds", "pages")
    )
    return F.struct(F.lit(part_type), *map(column, fields)).cast(PART_SCHEMA)


def text_part(text: str | Column) -> Column:
    return _part("text", text=text)


def image_part(uri: str | Column, width: str | Column, height: str | Column) -> Column:
    return _part("image", uri=uri, width=width, height=height)


def audio_part(uri: str | Column, seconds: str | Column) -> Column:
    return _part("audio", uri=uri, seconds=seconds)


def document_part(uri: str | Column, pages: str | Column) -> Column:
    return _part("document", uri=uri, pages=pages)


def _build_segments(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per conversation segment, with up to ``max_turns`` sorted ``turns``."""

    def aggregate_turns(df: DataFrame, segment_expr: str, is_whole: bool) -> DataFrame:
        df = extend(df, segment=segment_expr)
        segments = summarize(
            df,
            ["conv_id", "segment"],
            turns="sort_array(collect_list(struct(rank, role, parts)))",
        )
        return segments.withColumn("is_whole", F.lit(is_whole))

    turn_counts = summarize(turns, ["conv_id"], n_turns="count(*)")
    long_ids, n_long = materialize_with_count(
        turn_counts.where(f"n_turns > {max_turns}").selectExpr("conv_id AS long_id")
    )
    if not n_long:
        return aggregate_turns(turns, "0L", True)
    long_ids = broadcast_if_small(long_ids, n_long)
    join_condition = F.expr("conv_id <=> long_id")
    long_df = turns.join(long_ids, join_condition, "left_semi").withColumn(
        "arrival", F.monotonically_increasing_id()
    )
    long_df, n_turns = materialize_with_count(long_df)
    split_df = aggregate_turns(
        add_row_index(long_df, ["conv_id"], "rank", "arrival", n_rows=n_turns),
        f"place DIV {max_turns}",
        False,
    )
    return aggregate_turns(
        turns.join(long_ids, join_condition, "left_anti"), "0L", True
    ).unionByName(split_df)


def format_chats(
    messages: DataFrame,
    tokenizer_file: str | None = None,
    costs: TokenCosts = TokenCosts(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str | Column = "parts",
    max_turns: int = 1024,
) -> DataFrame:
    """Format messages, whose ``parts`` are arrays of :data:`PART_SCHEMA`, into one row per conversation.

    Each row contains ``conv_id``, ``text``, ``n_turns``, ``n_tokens`` (with placeholders expanded), the
    ordered ``attachments``, and ``loss_spans``, which cover assistant text excluding markers and
    placeholders. Conversations longer than ``max_turns`` are split into multiple rows, indexed by
    ``segment``, with ``is_whole`` set to false. Text is never truncated.

    Null turns sort last. Messages that share a turn are all kept, ordered by role and a hash of their parts.
    A null role, text or parts array is treated as empty, and null parts are skipped. Untyped parts are treated
    as text, and unknown types as generic attachments. Null IDs are grouped into one conversation. Other
    columns are ignored, and empty input produces an empty result.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    encoder = broadcast_encoder(messages.sparkSession, tokenizer_file)
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def render_segment(turns: list[dict]) -> dict:
        renderer = ChatRenderer(
            lambda text: len(encoder().encode(text.encode())) // ID_BYTES, costs
        )
        for message in turns:
            renderer.add_turn(message["role"], message["parts"])
        return renderer.result()

    @F.arrow_udf(schema)
    def render_segments_udf(segments: pa.Array) -> pa.Array:
        return pa.array(list(map(render_segment, values(segments))), arrow_type)

    turns = messages.select(*map(column, (conversation, turn, role, parts))).toDF(
        "conv_id", "turn", "role", "parts"
    )
    turns = extend(
        turns, rank="struct(turn IS NULL AS is_last, turn, role, hash(parts) AS tie)"
    ).drop("turn")
    segments = _build_segments(turns, max_turns).withColumn(
        "formatted", render_segments_udf("turns")
    )
    return segments.select("conv_id", "segment", "is_whole", "formatted.*")


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_tokens"] += segment["n_tokens"]
        counts["n_attachments"] += len(segment["attachments"])
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Compute per-conversation digests of :func:`format_chats` output for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Unsplit conversations need no shuffle.
    Split conversations are hashed incrementally in segment order, without loading all segments into memory.
    """
    schema = StructType([chats.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in values(batch)),
            key=lambda row: row["conv_id"],
        )
        for rows in batched(
            ({"conv_id": key, **_compute_digest(rows)} for key, rows in conversations),
            _DIGEST_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    sorted_segments = (
        chats.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return (
        chats.where("is_whole")
        .mapInArrow(compute_digests, schema)
        .unionByName(sorted_segments.mapInArrow(compute_digests, schema))
    )
