"""Tests that formatted chats parse back to their input turns. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from millgauge.llm.chat_format import ChatTemplate, format_chats
from millgauge.llm.queries import chat_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    table,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "#",
    "###",
    " ",
    "\\",
    "</turn>",
    "<",
    "\n",
    ":",
    ": ",
    "é🙂",
    "<|end|>",
    "|>",
    "user",
]


def test_formats_conversation_with_delimiters_escaping_and_loss_spans(spark):
    turns = [(1, 1, "assistant", "é </turn>"), (1, 0, "user", "\\### hi")]
    (chat,) = format_chats(table(spark, turns, TURN_SCHEMA)).collect()
    assert (
        chat.text
        == "### user: \\\\#\\## hi</turn>\n### assistant: é <\\/turn></turn>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["é <\\/turn>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|", "|>\n", "<|end|>", "#")]
)
def test_adversarial_texts_and_roles_round_trip(session_with, template):
    spark = session_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    texts = EDGE_CASE_TEXTS + [make_adversarial_text() for _ in range(600)]
    turns = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -2, 0, 1, 2, 5000]),
            role,
            text,
        )
        for text in texts
        for role in [
            rng.choice(
                ["user", "assistant", "assistant", None, make_adversarial_text()]
            )
        ]
    ]
    turns += turns[:50] + [
        (99, i, "assistant", make_adversarial_text()) for i in range(2500)
    ]
    chats = defaultdict(list)
    for conv_id, turn, role, text in turns:
        chats[conv_id].append((-9 if turn is None else turn, role or "", text or ""))

    actual = collect_by_id(
        chat_round_trip(
            with_conflicting_columns(table(spark, turns, TURN_SCHEMA), "part"), template
        )
    )
    assert actual.keys() == chats.keys()
    for conv_id, conv_turns in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(conv_turns))
        loss_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        assert actual[conv_id][1:5] == (
            len(conv_turns),
            digests[0],
            len(loss_text),
            digests[1],
        )


def test_splits_long_conversation_into_parts_losslessly(session_with):
    spark = session_with({"spark.millgauge.sliceRows": "8"})
    long_conversation = [(None, i % 3, "user", f"turn {min(i, 20)}") for i in range(45)]
    turns_df = table(
        spark, [*long_conversation, (1, 10**12, "user", "short")], TURN_SCHEMA
    )
    parts = (
        format_chats(turns_df, turns_per_part=10).orderBy("conv_id", "part").collect()
    )
    assert [len(ChatTemplate().parse(part.text)) for part in parts] == [
        10,
        10,
        10,
        10,
        5,
        1,
    ]
    full_chats = format_chats(turns_df).orderBy("conv_id").collect()
    assert "".join(part.text for part in parts) == "".join(
        chat.text for chat in full_chats
    )


def test_empty_input_returns_no_chats(spark):
    assert chat_round_trip(table(spark, [], TURN_SCHEMA)).collect() == []


def test_rejects_irreversible_template():
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(turn_end="\n\n")
