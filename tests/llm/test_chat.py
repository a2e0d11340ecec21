"""Round-trip tests for chat transcript formatting. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect_by_id, table
from tillcast.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tillcast.llm.queries import transcript_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXPLICIT_ROLE_TEMPLATE = ChatTemplate(
    "<|begin|>", {}, ("<|start|>", "<|say|>", "<|end|>\n"), "<|and|>"
)


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "😀 </s>"),
        (1, 0, "system", "Be brief."),
        (1, 4, "assistant", "a\\b"),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "[INST]"),
        (1, 5, "tool", None),
    ]
    (chat,) = format_chats(table(spark, turns, TURNS_SCHEMA)).collect()
    assert chat.text == (
        r"<s>[SYS]Be brief.[/SYS][INST]Hi[MORE][\INST][/INST][REPLY]😀 <\/s>[MORE]a\\b</s>"
        "[ROLE]tool[TEXT][/ROLE]"
    )
    assert chat.n_messages == 4
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        r"😀 <\/s>",
        r"a\\b",
    ]


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, EXPLICIT_ROLE_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    partial_tokens = [
        part
        for token in template.controls
        for part in (token[:2], token[2:], token[:1])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "\n",
        "\r",
        "😀",
        "\ufeff",
        "$1",
        " ",
        "ok",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "",
        None,
        "".join(template.other),
    ]

    def random_turn_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randint(0, 6)))] * 9]
        )

    turn_numbers = [*range(8), None]
    rows = [
        (
            rng.choice([*range(150), None]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            random_turn_text(),
        )
        for _ in range(1000)
    ]
    rows += rows[:50]
    rows += [(-1, n, roles[n % 3], f"turn {n} é") for n in range(20_000)]
    rows.append((-2, 0, "assistant", "long é " * 300_000))
    transcript = col("text")
    chats = format_chats(table(spark, rows, TURNS_SCHEMA), template).select(
        "conv_id",
        "n_messages",
        parse_turns(transcript, template).alias("turns"),
        extract_loss_text(transcript, col("loss_spans"), template).alias("trained"),
    )
    chats_by_id = collect_by_id(chats)
    assert chats_by_id.keys() == {row[0] for row in rows}
    for conv_id, chat in chats_by_id.items():
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        conv_turns = [
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_turns
        ]
        expected = [turn[2:] for turn in sorted(conv_turns)]
        assert chat.turns == expected
        assert chat.trained == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert chat.n_messages == len(list(groupby(role for role, _ in expected)))


def test_splits_long_conversation_into_parts(spark):
    turns = table(spark, [(1, n, "user", str(n)) for n in range(5)], TURNS_SCHEMA)
    parts = format_chats(turns, turns_per_part=2).select(
        "part", parse_turns(col("text"))["text"]
    )
    assert dict(parts.collect()) == {0: ["0", "1"], 1: ["2", "3"], 2: ["4"]}


def test_digests_match_original_turns(spark):
    turns = [
        (1, 0, "user", "</s>"),
        (1, 1, "assistant", "é[INST]"),
        (1, 2, "assistant", "!"),
    ]
    (actual,) = transcript_digests(table(spark, turns, TURNS_SCHEMA)).collect()
    serialized_turns = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_turns, "é[INST]!")
    ]
    assert actual == (1, 3, digests[0], 8, digests[1], 47, 2)
    assert transcript_digests(table(spark, [], TURNS_SCHEMA)).count() == 0


@pytest.mark.parametrize("more", ["[", "[A\\]", "[A[B]", "[INST]+"])
def test_rejects_template_with_unparseable_control_string(more):
    with pytest.raises(ValueError, match="control string"):
        replace(INSTRUCT_TEMPLATE, more=more)
