"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from kerbflow.llm.chat import audit_examples, format_conversations, render_with_spans
from kerbflow.llm.chat_templates import (
    Turn,
    escape,
    parse_instructions,
    render_instructions,
    unescape,
)
from kerbflow.llm.corpus import read_conversations
from tests.llm.support import assert_rows_equal, sha256
from tests.support import collect_rows

CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[TEXT]",
    "[/ROLE]",
]
CHAT = [
    Turn("user", "a"),
    Turn("assistant", "(hm) b"),
    Turn("user", ""),
    Turn("assistant", "(so) a"),
]


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string, section string, turns string"
    return spark.createDataFrame([(*row, "own", "own") for row in rows], schema)


def get_turn_texts(example):
    return [
        example["text"][turn["text_start"] : turn["text_end"]]
        for turn in example["turns"]
    ]


def strip_old_reasoning(turns):
    texts = [turn.text.rpartition(") ")[2] for turn in turns[:-1]] + [turns[-1].text]
    return (
        "".join(
            f"{i}<{turn.role}>{text};"
            for i, (turn, text) in enumerate(zip(turns, texts))
        )
        + "END"
    )


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digest = sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        )
        yield conv_id, len(turns), digest, len(assistant_text), sha256(assistant_text)


def test_random_turns_round_trip_through_rendering_and_spans():
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        " ",
        "\n",
        "a",
        "b",
        "😀",
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    for _ in range(1000):
        turns = [
            Turn(rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(rng.randint(1, 4))
        ]
        [example] = render_with_spans(turns, render_instructions, ["assistant"])
        assert parse_instructions(example["text"]) == turns
        assert list(map(unescape, get_turn_texts(example))) == [
            turn.text for turn in turns
        ]
        assert not any(
            token in escape(turn.text) for turn in turns for token in CONTROL_TOKENS
        )


def test_example_contains_rendered_text_and_turn_spans(spark):
    rows = [(1, 1, "assistant", "😀</s>"), (1, 0, "user", "hi")]
    turns = [
        {
            "role": "user",
            "loss": False,
            "start": 0,
            "text_start": 10,
            "text_end": 12,
            "end": 20,
        },
        {
            "role": "assistant",
            "loss": True,
            "start": 20,
            "text_start": 28,
            "text_end": 34,
            "end": 38,
        },
    ]
    text = "<s>[INST] hi [/INST][REPLY] 😀<\\/s></s>"
    assert_rows_equal(
        format_conversations(table(spark, rows)), [(1, 0, text, turns, False, True)]
    )


def test_template_with_turn_numbers_and_footer_is_not_flagged_as_rewriting():
    def template(turns):
        return (
            "".join(
                f"{i}. {role}: {text.upper()}\n" for i, (role, text) in enumerate(turns)
            )
            + "END"
        )

    [example] = render_with_spans(CHAT, template, ["assistant"])
    assert (example["rewritten"], get_turn_texts(example)) == (
        False,
        ["A", "(HM) B", "", "(SO) A"],
    )
    assert "".join(
        example["text"][turn["start"] : turn["end"]] for turn in example["turns"]
    ) == template(CHAT)


def test_reasoning_stripping_template_is_detected_and_turn_text_is_preserved(spark):
    def template(turns):
        texts = [turn.text.rpartition(") ")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(f"<{turn.role}>{text};" for turn, text in zip(turns, texts))

    examples = format_conversations(
        table(spark, [(1, i, *turn) for i, turn in enumerate(CHAT)]), template
    )
    first, second = examples.orderBy("example").toArrow().to_pylist()
    assert (first["rewritten"], get_turn_texts(first)) == (True, ["a", "(hm) b"])
    assert (second["rewritten"], get_turn_texts(second), second["text"]) == (
        False,
        ["", "(so) a"],
        template(CHAT),
    )


def test_long_or_sparsely_numbered_conversation_is_not_truncated(spark):
    chat = [
        Turn("system", "be brief"),
        *(Turn(["user", "assistant"][i % 2], f"turn {i}") for i in range(130)),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(chat)]
    rows += [(2, 100 * i, *turn) for i, turn in enumerate(chat[:3])]
    examples = format_conversations(table(spark, rows)).select("conv_id", "text")
    assert_rows_equal(
        examples, [(1, render_instructions(chat)), (2, render_instructions(chat[:3]))]
    )


def test_detects_rewriting_late_in_conversation(spark):
    rows = [(1, i, "assistant", "(hm) b" if i == 63 else "a") for i in range(70)]
    examples = format_conversations(table(spark, rows), strip_old_reasoning)
    assert_rows_equal(
        examples.selectExpr("size(turns)", "rewritten"), [(64, True), (6, False)]
    )


@pytest.mark.parametrize("turns_per_task", [1, 3])
def test_conversation_split_across_tasks_produces_same_examples(
    spark, as_if_large, turns_per_task
):
    chats = {None: CHAT * 3, 1: CHAT[:1], 2: [Turn("user", str(i)) for i in range(10)]}
    rows = [
        (conv_id, 50 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    examples = format_conversations(
        table(spark, rows), strip_old_reasoning, turns_per_task=turns_per_task
    )
    assert examples.orderBy("conv_id", "example").toArrow().to_pylist() == [
        example
        | {"conv_id": conv_id, "example": example_index, "whole": conv_id is not None}
        for conv_id, chat in chats.items()
        for example_index, example in enumerate(
            render_with_spans(chat, strip_old_reasoning, ["assistant"])
        )
    ]


def test_whole_flag_is_set_only_for_single_example_conversations(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, None],
        4: [-1, 0],
        5: [0, 0, 0],
        6: [7],
        None: [1],
    }
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    examples = format_conversations(table(spark, rows), turns_per_task=2)
    assert_rows_equal(
        examples.select("conv_id", "whole"),
        [(conv_id, True) for conv_id in turn_numbers],
    )
    assert_rows_equal(
        audit_examples(examples.repartition(5)).drop("formatted_chars"),
        list(brute_force(rows)),
    )

    chat_df = table(spark, [(1, i, *turn) for i, turn in enumerate(CHAT)])
    rewritten = format_conversations(chat_df, strip_old_reasoning)
    assert_rows_equal(rewritten.select("example", "whole"), [(0, False), (1, False)])


def test_audit_reassembles_multi_example_conversation_in_order(spark):
    single_turn_examples = format_conversations(
        table(spark, [(i, 0, *turn) for i, turn in enumerate(CHAT)])
    )
    examples = single_turn_examples.selectExpr(
        "1L AS conv_id",
        "conv_id AS example",
        "text",
        "turns",
        "rewritten",
        "false AS whole",
    )
    expected = brute_force([(1, i, *turn) for i, turn in enumerate(CHAT)])
    assert_rows_equal(
        audit_examples(examples.repartition(5)).drop("formatted_chars"), list(expected)
    )


def test_handles_edge_case_rows_and_skewed_conversations(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(-5, 3000)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 0, None, None),
        (2, 1, "user", "b"),
        (2, 1, "user", "a"),
    ]
    rows += [(3, 0, "assistant", "again")] * 150
    rows += [(None, 0, "user", "[/INST]"), (4, 9, "assistant", "long " * 500_000)]
    examples = format_conversations(table(spark, rows))
    assert examples.selectExpr("max(size(turns))", "count_if(conv_id = 1)").first() == (
        3005,
        1,
    )
    assert_rows_equal(
        audit_examples(examples).drop("formatted_chars"), list(brute_force(rows))
    )
    assert_rows_equal(audit_examples(format_conversations(table(spark, []))), [])


def test_sample_conversations_round_trip(spark, sample):
    audited = audit_examples(format_conversations(read_conversations(spark, sample)))
    source_rows = collect_rows(pq.read_table(f"{sample}/conversations.parquet"))
    assert_rows_equal(audited.drop("formatted_chars"), list(brute_force(source_rows)))
