"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from random import Random

from lakesmelt.llm.pii import BASE_RECOGNIZERS, find_pii, redact_pii
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.odd_corpus import create_documents_df, with_clashing_columns

CARD_NUMBER = "4111111111111111"


def test_base_recognizer_spans_match_reference_patterns(spark):
    random = Random(8)
    fragments = [
        *"a@.-+ (1",
        "@b.c",
        "255",
        "256.",
        "0.1.",
        CARD_NUMBER,
        "+49 30",
        "0000",
        "\N{GRINNING FACE}",
        " version ",
        "\n",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(30))) for _ in range(1500)
    ]
    result_rows = find_pii(
        create_documents_df(spark, *texts), recognizers=BASE_RECOGNIZERS
    ).collect()
    assert [[span[:3] for span in row.pii] for row in result_rows] == [
        *map(brute_force.base_spans, texts)
    ]
    assert {span.kind for row in result_rows for span in row.pii} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_validates_checksums_and_adjusts_scores_for_context_words(spark):
    cases = {
        f"paid {CARD_NUMBER}.": [("card", 0.7)],
        f"Visa: {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.5)],
        f"card{' ' * 50}{CARD_NUMBER}": [("card", 0.7)],
        "card 4111111111111112": [],
        f"{CARD_NUMBER} 1229": [("card_in_run", 0.5)],
        f"serial {CARD_NUMBER} 1229": [],
        "to GB82 WEST 1234 5698 7654 32, or GB82WEST12345698765432": [
            ("iban", 0.8),
            ("iban", 0.8),
        ],
        "GB83WEST12345698765432": [],
        "SSN 219-09-9999": [("ssn", 0.7)],
        "219-09-9999; ssn 666-09-9999".replace(";", " " * 50): [],
        "Call (202) 555-0143": [("local_phone", 0.6)],
        "sizes 202 555 0143": [],
        "phone +1 (202) 555-0143": [("phone", 1.0)],
    }
    result_rows = find_pii(create_documents_df(spark, *cases)).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.pii] for row in result_rows
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        None: None,
        "": "",
        "clean é 1.2": "clean é 1.2",
        "\N{GRINNING FACE}a@b.example é 10.0.0.1": "\N{GRINNING FACE}[EMAIL] é [IP]",
        f"x{CARD_NUMBER}y@10.0.0.1.example, {CARD_NUMBER}!": "[EMAIL], [CARD]!",
    }
    docs_df = with_clashing_columns(create_documents_df(spark, *cases))
    redacted_df = redact_pii(docs_df.union(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert_rows(redacted_df.select("doc_id", "text"), [*enumerate(cases.values())] * 2)


def test_redacts_long_runs_and_many_spans_in_linear_time(spark):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.example " * 8_000,
    ]
    redacted_df = redact_pii(create_documents_df(spark, *texts).repartition(5))
    assert_rows(redacted_df, enumerate([*texts[:3], "[EMAIL]", "é [EMAIL] " * 8_000]))


def test_plan_has_no_python_udf_or_shuffle(spark, sample_lake):
    plan = get_physical_plan(
        redact_pii(find_pii(spark.read.parquet(f"{sample_lake}/documents.parquet")))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
