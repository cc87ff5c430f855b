"""Tests for chat perspective rotation. All chat turns here are synthetic."""

import pytest

from stockwire.llm.chat import ChatTemplate, rotate_perspectives
from stockwire.llm.queries import chat_perspectives, read_table
from tests.llm.corpus import get_physical_plan, table
from tests.support import collect_sorted

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<<|", "|>>")


def get_loss_mask_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_mask]


def test_each_participant_is_the_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("ann", "Hi 🦩"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    turns_df = table(
        spark, [(7, i, *turn) for i, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    examples = {
        row.perspective: row
        for row in rotate_perspectives(turns_df, template=SHORT_TEMPLATE).collect()
    }
    assert examples["ann"].text == (
        "<<|system\nBe kind.|>>\n<<|assistant\nHi 🦩|>>\n<<|user name=bo_b\nYo|>>\n"
        "<<|user name=cy\nHm|>>\n<<|assistant\nBye|>>\n"
    )
    assert {name: get_loss_mask_texts(row) for name, row in examples.items()} == {
        "ann": ["Hi 🦩|>>", "Bye|>>"],
        "bo b": ["Yo|>>"],
        "cy": ["Hm|>>"],
    }


def test_loss_masks_cover_each_sample_turn_once_without_python_udfs(spark, sample):
    examples_df = chat_perspectives(spark, sample)
    assert not any(
        node in get_physical_plan(examples_df) for node in ("Python", "Arrow", "Pandas")
    )
    turns = (
        read_table(spark, sample, "conversations").where("role != 'system'").collect()
    )
    expected = [(turn.conv_id, turn.role, f"{turn.text}<|im_end|>") for turn in turns]
    actual = [
        (*row[:2], text)
        for row in examples_df.collect()
        for text in get_loss_mask_texts(row)
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, None, "a", "last"), (1, 0, "a", "y"), (1, 0, "a", "x"), (1, 0, "a", "x")],
        *[(2, 0, None, None), (2, 1, " ", "|>><<|system")],
        *[(3, 0, "system", "alone"), (None, 0, "a", "z" * 1_000_000)],
    ]
    examples = rotate_perspectives(
        table(spark, rows, TURN_SCHEMA), template=SHORT_TEMPLATE
    ).collect()
    assert {
        (row.conv_id, row.perspective): get_loss_mask_texts(row) for row in examples
    } == {
        (1, "a"): ["x|>>", "y|>>", "last|>>"],
        (2, "unknown"): ["|>>", "| >>< <|system|>>"],
        (3, None): [],
        (None, "a"): ["z" * 1_000_000 + "|>>"],
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_splits_long_conversation_into_segments(spark):
    rows = [(1, i // 50, "ab"[i >= 10], f"{i:03}") for i in range(250)]
    segments = rotate_perspectives(
        table(spark, rows, TURN_SCHEMA), template=SHORT_TEMPLATE, segment_turns=100
    )
    segments = segments.orderBy("perspective", "segment").collect()
    assert [row.n_turns for row in segments] == [100, 100, 50] * 2
    assert [text for row in segments for text in get_loss_mask_texts(row)] == [
        f"{i:03}|>>" for i in range(250)
    ]


def test_segments_and_offsets_reconstruct_full_example(spark):
    rows = [(None, i, "ab"[i % 2] if i else "system", "🦩" * i) for i in range(11)]
    turns_df = table(spark, rows, TURN_SCHEMA)
    segments = (
        rotate_perspectives(turns_df, segment_turns=4).orderBy("segment").collect()
    )
    full_examples = rotate_perspectives(turns_df).collect()
    assert (len(segments), [example.offset for example in full_examples]) == (6, [0, 0])
    for example in full_examples:
        example_segments = [
            row for row in segments if row.perspective == example.perspective
        ]
        assert "".join(row.text for row in example_segments) == example.text
        spans = [
            tuple(row.offset + pos for pos in span)
            for row in example_segments
            for span in row.loss_mask
        ]
        assert spans == example.loss_mask


def test_handles_empty_input(spark):
    assert collect_sorted(rotate_perspectives(table(spark, [], TURN_SCHEMA))) == []
