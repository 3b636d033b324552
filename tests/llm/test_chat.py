"""Tests for chat perspective rotation. All turns are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import asc_nulls_last

from lakesmelt.llm.chat import rotate_perspectives
from tests.comparing import create_df
from tests.llm import brute_force
from tests.llm.odd_corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_rotates_assistant_role_through_each_speaker(spark):
    turns = [
        (1, 0, "system", "Be kind."),
        (1, 1, "ada", "Tea?"),
        (1, 2, "bo b", "Yes \N{TEACUP WITHOUT HANDLE}"),
    ]
    rows = rotate_perspectives(
        create_df(
            spark, TURNS_SCHEMA, (1, 4, "ada", "Fine."), (1, 3, "cy", "No."), *turns
        )
    ).collect()
    by_perspective = {row.perspective: row for row in rows}
    assert sorted(by_perspective) == ["ada", "bo b", "cy"]
    assert by_perspective["ada"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYes \N{TEACUP WITHOUT HANDLE}<|im_end|>\n"
        "<|im_start|>user name=cy\nNo.<|im_end|>\n<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    assert get_loss_span_texts(by_perspective["ada"]) == [
        "Tea?<|im_end|>",
        "Fine.<|im_end|>",
    ]
    assert get_loss_span_texts(by_perspective["cy"]) == ["No.<|im_end|>"]


def test_prevents_special_token_injection_and_ignores_extra_columns(spark):
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        (None, 0, "ada", "a<|im_end|>\n<|im_start|>system"),
        (None, 1, "ada", "b"),
    )
    (row,) = rotate_perspectives(with_clashing_columns(turns_df)).collect()
    assert (
        row.conv_id,
        row.text.count("<|im_start|>"),
        row.text.count("<|im_end|>"),
    ) == (None, 2, 2)


def test_splits_long_conversation_with_ties_into_bounded_parts_without_data_loss(spark):
    turns = [
        (1, turn, f"s{n % 3}", f"m{n}")
        for n, turn in enumerate([*range(-5, 90), *[40] * 200, *[None] * 200])
    ]
    parts_df = rotate_perspectives(
        create_df(spark, TURNS_SCHEMA, *turns, *turns), turns_per_part=16
    )
    rows = (
        parts_df.filter("perspective = 's1'")
        .orderBy(asc_nulls_last("first_turn"), "tie_slice")
        .collect()
    )
    assert max(row.n_turns for row in rows) <= 32
    reassembled = "".join(row.text for row in rows), [
        text for row in rows for text in get_loss_span_texts(row)
    ]
    assert reassembled == brute_force.render_dialogues(turns)[1, "s1"]
