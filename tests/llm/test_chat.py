"""Tests for deduplicating and rendering chat logs. All conversations here are synthetic."""

import random

from ratehouse.llm.chat import ChatTemplate, format_conversations
from tests.helpers import assert_rows
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    before_role="", after_role=":", after_text=";", trained_role="a"
)


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    messages = [("u", "x"), ("a", "x"), ("u", "y")]
    chats = {
        conv_id: tuple(rng.choices(messages, k=rng.randint(1, 5)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id % 2 + index * (1 + conv_id % 3 * 3000), *message)
        for conv_id, chat in chats.items()
        for index, message in enumerate(chat)
    ]
    rng.shuffle(rows)

    def is_redundant(conv_id: int) -> bool:
        prefix_matches = (
            other_id
            for other_id, chat in chats.items()
            if chat[: len(chats[conv_id])] == chats[conv_id]
        )
        return any(
            len(chats[other_id]) > len(chats[conv_id]) or other_id < conv_id
            for other_id in prefix_matches
        )

    assert_rows(
        format_conversations(
            table(spark, rows + rows[:40], TURNS_SCHEMA), MINIMAL_TEMPLATE
        ).drop("trained_spans"),
        [
            (conv_id, 0, len(chat), "".join(f"{role}:{text};" for role, text in chat))
            for conv_id, chat in chats.items()
            if not is_redundant(conv_id)
        ],
    )


def test_trained_spans_cover_assistant_messages(spark):
    messages = [
        ("user", "¿qué? \U0001f600"),
        ("assistant", "sí"),
        ("user", ""),
        ("assistant", "x" * 99_999),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    (result,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert result.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    span_texts = [result.text[start:end] for start, end in result.trained_spans]
    assert span_texts == [f"{text}<|im_end|>\n" for _, text in messages[1::2]]


def test_handles_nulls_tied_turns_and_multipart_conversations(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, None, "first"),
        (1, 6, "u", None),
        (None, 0, "u", "alone"),
    ]
    rows += [
        (2, 0, "u", "tie"),
        (2, 0, "a", "tie"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
    ]
    rows += [
        (conv_id, turn, "u", str(turn))
        for conv_id, num_turns in ((5, 9000), (6, 8999))
        for turn in range(num_turns)
    ]
    result_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), MINIMAL_TEMPLATE, turns_per_part=4000
    )
    texts = {(row.conv_id, row.part): row.text for row in result_df.collect()}
    assert "".join(texts.pop((5, part)) for part in range(3)) == "".join(
        f"u:{turn};" for turn in range(9000)
    )
    assert texts.pop((2, 0)) in ("u:tie;a:tie;", "a:tie;u:tie;")
    assert texts == {
        (1, 0): "unknown:first;u:;a:last;",
        (None, 0): "u:alone;",
        (3, 0): "ab:c;",
        (4, 0): "a:bc;",
    }
