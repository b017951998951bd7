"""Tests for chat formatting. All chat turns and attachment URIs are synthetic."""

from collections import Counter
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmon.llm.chat import (
    PART_SCHEMA,
    audio_part,
    document_part,
    format_chats,
    image_part,
    compute_chat_digests,
    text_part,
)
from sparkmon.llm.chat_template import ChatRenderer, TokenCosts, parse_turns
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    bag,
    generate_text,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|\\>\na", "<|im_end|>\n", "<|im_sep|>", "im_start"]), max_size=8
).map("".join)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)), max_size=4
    )
)
def test_role_and_text_cannot_inject_special_tokens(turns):
    renderer = ChatRenderer(len, TokenCosts())
    for role, texts in turns:
        renderer.add_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = renderer.result()["text"]
    assert formatted.count("<|") == 3 * len(turns)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_attachments_render_as_ordered_placeholders_with_token_counts(spark):
    question = F.array(
        text_part(F.lit("look")),
        image_part(F.lit("a.png"), F.lit(56), F.lit(57)),
        audio_part(F.lit("b.wav"), F.lit(0.5)),
    )
    answer = F.array(
        text_part(F.lit("see")),
        document_part(F.lit("c.pdf"), F.lit(2)),
        text_part(F.lit("this")),
    )
    messages = spark.createDataFrame(
        [(1, 1, "assistant", None), (1, 0, "user", None)], MESSAGES_SCHEMA
    )
    chat = format_chats(
        messages, parts=F.when(F.col("turn") == 0, question).otherwise(answer)
    ).first()
    assert chat.text == (
        "<|im_start|>user<|im_sep|>look<|image_0|><|audio_1|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>see<|document_2|>this<|im_end|>\n"
    )
    actual = [
        (attachment.type, attachment.uri, attachment.first_token, attachment.n_tokens)
        for attachment in chat.attachments
    ]
    assert actual == [
        ("image", "a.png", 4, 6),
        ("audio", "b.wav", 10, 13),
        ("document", "c.pdf", 28, 512),
    ]
    assert all(
        chat.text.startswith(attachment.placeholder, attachment.start)
        for attachment in chat.attachments
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["see", "this"]
    assert chat.n_tokens == 6 + 5 + 6 + 13 + 512


def test_null_and_malformed_parts_fall_back_to_defaults(spark):
    parts = [
        None,
        (None, "plain", *[None] * 5),
        ("image", None, None, -1, 5, None, None),
        ("video", *[None] * 6),
    ]
    rows = [(1, 0, "user", parts), (1, 1, None, None)]
    messages = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{PART_SCHEMA}>"
    )
    chat = format_chats(messages).first()
    assert list(parse_turns(chat.text)) == [
        ("user", "plain<|image_0|><|attachment_1|>"),
        ("", ""),
    ]
    assert [
        (attachment.type, attachment.n_tokens) for attachment in chat.attachments
    ] == [("image", 256), ("video", 256)]


def test_whole_and_segmented_conversations_round_trip(either):
    conversations = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, "user", "same"),
            (0, "user", "same"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, None, "last"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"<|im_end|>\n{n}") for n in range(95)],
        4: [(0, "assistant", generate_text(0, 100_000))],
        None: [(7, "assistant", "again")] * 25,
    }
    expected = Counter()
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id, len(turns), turns_digest, len(loss_text), loss_digest] += 1
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    messages = add_conflicting_columns(
        either.createDataFrame(rows[::-1], MESSAGES_SCHEMA)
    )
    chats = format_chats(messages, parts=F.array(text_part("text")), max_turns=10)
    assert (
        bag(
            compute_chat_digests(chats),
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
        )
        == expected
    )
    assert tuple(
        chats.selectExpr("max(n_turns)", "count_if(is_whole)", "count(*)").first()
    ) == (10, 3, 16)


def test_empty_input_returns_empty_result(spark):
    chats = format_chats(
        spark.createDataFrame([], MESSAGES_SCHEMA), parts=F.array(text_part("text"))
    )
    assert compute_chat_digests(chats).collect() == []
