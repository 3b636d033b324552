"""Tests for benchmark contamination detection. All benchmark items are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from lakesmelt import ConfigError
from lakesmelt.llm.decontamination import mark_contamination
from tests.comparing import assert_rows, create_df, get_physical_plan
from tests.llm import brute_force
from tests.llm.odd_corpus import create_documents_df, with_clashing_columns


def test_spans_index_original_text_and_do_not_cross_documents(spark):
    item = "q1", "What is the café's name?", "Le Été"
    benchmark_df = create_df(
        spark, "item_id string, question string, answer string", item
    )
    texts = [
        "\N{GRINNING FACE} Well... WHAT -- is\nthe café's (name)? le Été!",
        "so what is",
        "the what is thereafter",
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, *texts),
        benchmark_df,
        item_cols=["question", "answer"],
        window=3,
    )
    results = [row.contamination for row in marked_df.collect()]
    assert [texts[0][span.start : span.end] for span in results[0].spans] == [
        "WHAT -- is\nthe café's (name)? le Été"
    ]
    assert [result.item_ids for result in results] == [["q1"], [], []]
    assert "Exchange" not in get_physical_plan(marked_df)


@pytest.mark.parametrize("automaton_bytes", [10_000, 100])
def test_single_and_sharded_automata_match_brute_force(spark, automaton_bytes):
    rng = Random(2)
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(2, 7))))
        for item_id in range(25)
    ]
    texts = [
        None,
        "",
        *(" ".join(rng.choices("abcdxy", k=rng.randrange(40))) for _ in range(60)),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, *texts).selectExpr("*", "1 AS contamination")
    )
    benchmark_df = create_df(spark, "item_id long, text string", *items)
    marked_df = mark_contamination(
        docs_df.union(docs_df), benchmark_df, window=4, automaton_bytes=automaton_bytes
    )

    assert sorted(marked_df.columns) == sorted(docs_df.columns)
    rows = marked_df.select("text", "contamination.*").collect()
    assert_rows(
        [row[:4] for row in rows],
        [(text, *brute_force.contamination(text, items, 4)) for text in texts] * 2,
    )
    for row in rows:
        assert [(span.start, span.end) for span in row.spans] == [
            (2 * a, 2 * b - 1) for a, b, *_ in row.spans
        ]
        assert all(
            left.end_word < right.first_word
            for left, right in zip(row.spans, row.spans[1:], strict=False)
        )


def test_rejects_zero_window_size(spark):
    with pytest.raises(ConfigError, match="at least one word"):
        mark_contamination(
            create_documents_df(spark, "a"),
            create_df(spark, "item_id long, text string", (1, "a")),
            window=0,
        )
