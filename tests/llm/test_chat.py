"""Tests for formatting and parsing conversations. All turns are synthetic."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import col

from newsloom.llm import chat
from newsloom.llm.chat import (
    CHATML_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    format_conversations,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, conversations):
    rows = [
        (c, t, *turn)
        for c, turns in enumerate(conversations)
        for t, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def collect_formatted_rows(formatted_df, template=INSTRUCTION_TEMPLATE):
    text = col("text")
    extra_columns = {
        "turns": chat.parse_turns(text, template),
        "loss": chat.extract_loss_text(text, "loss_spans"),
    }
    return formatted_df.withColumns(extra_columns).orderBy("conv_id", "part").collect()


def test_loss_mask_covers_only_assistant_replies(spark):
    turns = [("system", "Be brief."), ("user", "Hi </s>"), ("assistant", "😀 Hello")]
    row = format_conversations(table(spark, [turns])).first()
    expected_lines = [
        "<s><<SYS>>",
        "Be brief.<</SYS>>",
        r"[INST] Hi <\/s>[/INST]",
        "[REPLY] 😀 Hello</s>",
    ]
    assert row.text.splitlines() == expected_lines
    assert [segment.text for segment in row.segments if segment.loss] == ["😀 Hello"]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 Hello"]


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, CHATML_TEMPLATE])
def test_control_strings_in_texts_and_roles_round_trip(spark, template):
    rng = Random(1)
    fragments = [
        *template.controls,
        *"\\\\<>[]/| \n\r😀%+$",
        "INST",
        "assistant\n",
        "<|im_",
        "s>",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def generate_turn():
        return (
            rng.choice(["system", "user", "assistant", "tool", generate_fuzz_text()]),
            generate_fuzz_text(),
        )

    conversations = [
        [generate_turn() for _ in range(rng.randint(1, 6))] for _ in range(600)
    ]
    rows = collect_formatted_rows(
        format_conversations(table(spark, conversations), template), template
    )
    reply_format = template.roles["assistant"]
    for turns, row in zip(conversations, rows, strict=True):
        assert row.turns == turns
        replies = [text for role, text in turns if role == "assistant"]
        assert row.loss == "".join(
            text + reply_format.closing * reply_format.closing_loss for text in replies
        )
        marker_count = sum(map(row.text.count, template.controls))
        assert marker_count == 2 * len(turns) + bool(template.prefix)


def test_state_machine_reports_first_out_of_order_turn(spark):
    cases = {
        "system user assistant": (None, True),
        "user assistant tool tool assistant user": (None, False),
        "assistant user assistant": (0, True),
        "user user user": (1, False),
        "user assistant system": (2, False),
        "(start) user": (0, False),
    }
    turns_df = table(spark, [[(role, "x") for role in case.split()] for case in cases])
    rows = collect_formatted_rows(format_conversations(turns_df))
    assert [(row.first_error, row.complete) for row in rows] == list(cases.values())


def test_long_conversation_is_split_without_losing_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 7)
    turns = [(("user", "assistant")[n % 2], str(n)) for n in range(1000)]
    turns[700] = ("assistant", "out of turn at the start of a block")
    rows = collect_formatted_rows(
        format_conversations(table(spark, [turns]), turns_per_row=300)
    )
    assert [row.n_turns for row in rows] == [300, 300, 300, 100]
    assert [row.first_error for row in rows] == [None, None, 700, None]
    assert [turn for row in rows for turn in row.turns] == turns
    assert "".join(row.text for row in rows).count("<s>") == 1


def test_rejects_templates_that_cannot_round_trip():
    for controls in (("<|im_start|>",), (*CHATML_TEMPLATE.controls, "###")):
        with pytest.raises(ValueError):
            replace(CHATML_TEMPLATE, controls=controls)


def test_formatting_handles_edge_cases_and_empty_input(spark):
    long_text = "</s> \\" * 100_000
    rows = [
        (None, None, None, None),
        (None, 1, "user", "a"),
        (1, None, "assistant", long_text),
    ]
    rows += [
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, -3, "system", None),
    ]
    edge_case_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    null_id_row, valid_id_row = collect_formatted_rows(
        format_conversations(edge_case_df)
    )
    assert null_id_row.turns == [("user", "a"), ("", "")] and null_id_row.loss == ""
    assert [turn.text for turn in valid_id_row.turns] == [
        "",
        "a",
        "a",
        "b",
        long_text,
    ] and valid_id_row.loss == long_text
    assert format_conversations(edge_case_df.limit(0)).collect() == []
