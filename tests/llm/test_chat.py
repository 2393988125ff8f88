"""Test that chat sequences round-trip for any message content. All turns and files are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from tests.building import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.texts import (
    assert_same_multiset,
    edge_case_rows,
    with_conflicting_columns,
)
from tilltrace.llm import content
from tilltrace.llm.chat import (
    ChatFormat,
    escape,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tilltrace.llm.queries import TOKENIZER_FILE, chat_digests
from tilltrace.llm.tokens import prefix_token_counts

FRAGMENTS = [
    *"<<<>\\/\n:1é😀 ",
    "turn",
    "role",
    "image",
    "<turn>",
    "</turn>\n",
    "</role>\n",
]
FRAGMENTS += ["<turn><role>assistant", "<audio:1>", "<\\", "### Assistant:", "$1", "%s"]
ROLES = ["user", "assistant", "assistant", "Assistant", None, "a</role>\nb<"]
PART_SCHEMA = ", ".join(
    f"{name}: {dtype}" for name, dtype in content.PART_FIELDS.items()
)


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


def make_adversarial_messages() -> list[tuple]:
    """Generate messages with null and tied turn numbers, duplicate rows and edge-case texts.

    One hot conversation id holds a third of the rows.
    """
    rng = random.Random(15)
    ids = [None, *range(40), *[99] * 20]
    turns = [None, *range(12)]
    rows = [
        (*map(rng.choice, (ids, turns, ROLES)), random_adversarial_text(rng))
        for _ in range(600)
    ]
    return (
        rows
        + rows[:50]
        + [(100, turn, "assistant", text) for turn, text in edge_case_rows()]
    )


def make_messages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def group_conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def format_multipart_chats(
    spark, turns: list[tuple], chat_format: ChatFormat = ChatFormat()
):
    null_fields = dict.fromkeys(content.PART_FIELDS)
    rows = [
        (*turn, parts and [part and null_fields | part for part in parts])
        for *turn, parts in turns
    ]
    schema = f"conv_id int, turn int, role string, parts array<struct<{PART_SCHEMA}>>"
    return format_chats(spark.createDataFrame(rows, schema), chat_format, col("parts"))


def test_round_trip_digests_match_input_messages(spark):
    def compute_expected(turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return len(turns), digests[0], len(loss_text), digests[1]

    digests_df = chat_digests(make_messages_df(spark, make_adversarial_messages()))
    assert re.findall("Python|Arrow|Exchange", get_executed_plan(digests_df)) == [
        "Exchange"
    ]
    assert_same_multiset(
        digests_df.drop("formatted_chars").collect(),
        (
            (conv_id, *compute_expected(turns))
            for conv_id, turns in group_conversations(
                make_adversarial_messages()
            ).items()
        ),
    )


def test_long_conversation_is_split_at_max_turns(cluster_like):
    rows = make_adversarial_messages()
    chats_df = format_chats(
        make_messages_df(cluster_like, rows), ChatFormat(max_turns=7)
    )
    parsed_turns = defaultdict(list)
    for row in (
        chats_df.withColumn("turns", parse_turns(col("text")))
        .orderBy("sequence")
        .collect()
    ):
        assert len(parsed_turns[row.conv_id]) == 7 * row.sequence
        assert row.text.count("<turn>") == row.text.count("</turn>") == row.n_turns <= 7
        parsed_turns[row.conv_id] += [(turn.role, *turn.texts) for turn in row.turns]
        loss_texts = [
            row.text[span.start : span.end].replace("<\\", "<")
            for span in row.loss_spans
        ]
        assert loss_texts == [
            t.texts[0] for t in row.turns if t.role == "assistant" and t.texts[0]
        ]
    assert parsed_turns == group_conversations(rows)


def test_attachments_become_numbered_placeholders_with_expanded_token_counts(spark):
    question = [
        {"type": "text", "text": "Is a < b in <image:1>? "},
        {"type": "image", "uri": "files/wide.png", "width": 2688, "height": 560},
        {"type": "audio", "uri": "files/note.wav", "seconds": 2.01},
    ]
    answer = [
        {"type": "text", "text": "Voilà "},
        {"type": "document", "uri": "files/proof.pdf", "pages": 3},
        {"type": "text", "text": "<b>yes</b>"},
    ]
    row = format_multipart_chats(
        spark, [(1, 5, "assistant", answer), (1, 2, "user", question)]
    ).first()
    assert row.text == (
        "<turn><role>user</role>\nIs a < b in <\\image:1>? <image:1><audio:2></turn>\n"
        "<turn><role>assistant</role>\nVoilà <document:3><b>yes</b></turn>\n"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (1, "image", "files/wide.png", 2, row.text.index("<image"), 9, 48 * 10),
        (2, "audio", "files/note.wav", 2, row.text.index("<audio"), 489, 51),
        (3, "document", "files/proof.pdf", 5, row.text.index("<document"), 545, 2304),
    ]
    assert row.n_tokens == 545 + 2304 + 2
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "Voilà ",
        "<b>yes</b>",
    ]


def test_loss_mask_selects_only_assistant_tokens_given_token_counts(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rng = random.Random(17)
    rows = [
        (n % 9, n, rng.choice(ROLES), random_adversarial_text(rng) or None)
        for n in range(200)
    ]
    messages_df = make_messages_df(spark, rows).select(
        "conv_id", "turn", "role", "text"
    )
    escaped_df = messages_df.select(
        col("turn").alias("doc_id"), escape(col("text")).alias("text")
    )
    counts_df = prefix_token_counts(escaped_df, tokenizer_path).selectExpr(
        "doc_id AS turn", "n_tokens"
    )
    image_part = content.image_part(lit("files/a.png"), lit(56), lit(84))
    parts = array(image_part, content.text_part(col("text"), col("n_tokens")))

    chats = format_chats(messages_df.join(counts_df, "turn"), parts=parts).collect()
    assert len(chats) == 9
    for row in chats:
        tokens = []
        for text in re.findall("<image:[0-9]+>(.*?)</turn>", row.text, re.DOTALL):
            tokens += [
                "start",
                "role",
                "end",
                *["patch"] * 6,
                *tokenizer.encode(text).ids,
                "stop",
            ]
        assert row.n_tokens == len(tokens)
        for image in row.attachments:
            assert tokens[image.start_token :][: image.n_tokens] == ["patch"] * 6
        loss_token_ids = (
            tokens[span.start_token : span.end_token] for span in row.loss_spans
        )
        assert [
            tokenizer.decode(ids).replace("<\\", "<") for ids in loss_token_ids
        ] == [
            text
            for role, text in group_conversations(rows)[row.conv_id]
            if role == "assistant" and text
        ]


def test_null_or_negative_token_count_falls_back_to_word_count(spark):
    parts = [
        {"type": "text", "text": "two words", "n_tokens": count}
        for count in (5, None, -1)
    ]
    spans = (
        format_multipart_chats(spark, [(1, 0, "assistant", parts)]).first().loss_spans
    )
    assert [(span.start_token, span.end_token) for span in spans] == [
        (3, 8),
        (8, 10),
        (10, 12),
    ]


def test_adjacent_parts_cannot_form_a_control_string(spark):
    rng = random.Random(16)
    texts = [["<", "/turn>\n"], ["</tu", "rn>\n"], ["<ima", "ge", ":1>"], ["<", "\\"]]
    texts += [[random_adversarial_text(rng) for _ in range(4)] for _ in range(300)]
    turns = [
        (conv_id, 0, "assistant", [{"text": text} for text in part_texts])
        for conv_id, part_texts in enumerate(texts)
    ]
    parsed_df = format_multipart_chats(spark, turns).select(
        "conv_id",
        parse_turns(col("text")),
        extract_loss_texts(col("text"), col("loss_spans")),
    )
    for conv_id, (turn,), loss_texts in parsed_df.collect():
        assert turn.texts == ["".join(texts[conv_id])] and loss_texts == [
            *filter(None, texts[conv_id])
        ]


def test_edge_case_parts_keep_their_position(spark):
    parts = [
        None,
        {"type": "text"},
        {"type": "image", "width": 0, "height": 5},
        {"type": "image", "width": 2**31 - 1, "height": 1},
        *(
            {"type": "audio", "seconds": value}
            for value in (float("nan"), float("inf"), -1.0)
        ),
        {"type": "video", "uri": "files/clip.mp4"},
    ]
    row = format_multipart_chats(
        spark, [(1, 0, "user", parts), (1, 1, "a", None), (1, 2, "b", [])]
    ).first()
    assert [
        (attachment.kind, attachment.n_tokens) for attachment in row.attachments
    ] == [
        ("image", 256),
        ("image", 48),
        *[("audio", 256)] * 3,
        ("document", 256),
    ]
    assert (row.n_turns, row.loss_spans) == (3, [])


def test_part_visitor_and_loss_mask_are_configurable(spark):
    class FixedGridVisitor(content.PartVisitor):
        def visit_image(self, part):
            return content.make_segment(content.IMAGE, part["uri"], lit(576))

    text_col, size = col("text"), lit(2)
    parts = array(
        content.image_part(text_col, size, size),
        content.audio_part(text_col, size),
        content.document_part(text_col, size),
        content.text_part(text_col),
    )
    chat_format = ChatFormat(
        ["tool"], train_turn_end=True, visitor=FixedGridVisitor(tokens_per_page=5)
    )
    chats_df = format_chats(
        make_messages_df(spark, [(1, 0, "tool", "x")]), chat_format, parts
    )
    loss_texts = extract_loss_texts(col("text"), col("loss_spans"))
    assert collect_sorted_rows(chats_df, "attachments.n_tokens", loss_texts) == [
        ([576, 50, 10], ["x", "</turn>\n"])
    ]


def test_empty_input_returns_no_rows_and_zero_max_turns_is_rejected(spark):
    assert chat_digests(make_messages_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ChatFormat(max_turns=0)
