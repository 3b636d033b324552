"""Tests for license scanning."""

from __future__ import annotations

import re
from random import Random

import pytest

from lakesmelt.llm import licenses
from lakesmelt.llm.license_notices import COMMON_NOTICES, LicenseTemplate
from lakesmelt.llm.licenses import BandingConfig, scan_licenses
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("banding", [BandingConfig(), BandingConfig(6, 2, 2, 0.99)])
def test_band_count_is_minimal_for_target_collision_probability(banding):
    miss_probability = 1 - banding.least_similarity**banding.rows_per_band
    assert (
        miss_probability**banding.bands
        <= 1 - banding.collision_probability
        < miss_probability ** (banding.bands - 1)
    )


def test_distinguishes_similar_notices_at_any_offset(spark):
    random = Random(1)
    notices = [*enumerate(COMMON_NOTICES)]
    texts = [
        f"{generate_text(random, n % 11)} {notice.text.upper()} {generate_text(random, n % 3)}"
        for n, notice in notices
    ]
    scanned_df = scan_licenses(create_documents_df(spark, *texts))
    assert_rows(
        scanned_df.select("doc_id", "licenses"),
        [(n, [(notice.license, 1.0)]) for n, notice in notices],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))


@pytest.mark.parametrize("max_index_rows", [licenses.MAX_INDEX_ROWS, 4_000])
def test_edited_notices_match_only_when_containment_meets_threshold(
    spark, monkeypatch, max_index_rows
):
    monkeypatch.setattr(licenses, "MAX_INDEX_ROWS", max_index_rows)
    random = Random(6)
    templates = [
        *(
            LicenseTemplate(f"own-{n}", generate_text(random, 20 + 15 * n))
            for n in range(8)
        ),
        LicenseTemplate("wordless", "--"),
    ]
    texts = [None, ""]
    for _ in range(120):
        words = random.choice(templates[:-1]).text.split()
        for _ in range(random.randrange(6)):
            offset = random.randrange(len(words))
            words[offset : offset + random.randrange(2)] = generate_text(
                random, random.randrange(3)
            ).split()
        texts.append(f"{generate_text(random, random.randrange(30))} {' '.join(words)}")
    docs_df = with_clashing_columns(
        create_documents_df(spark, *texts).selectExpr("*", "1 AS licenses")
    )
    scanned_df = scan_licenses(docs_df.union(docs_df), templates)

    containment_scores = [
        brute_force.compute_containment_scores(
            [template.text for template in templates[:-1]], text
        )
        for text in texts
    ]
    expected = [
        [(f"own-{n}", score) for n, score in enumerate(doc_scores) if score >= 0.8]
        for doc_scores in containment_scores
    ]
    assert 30 < sum(map(bool, expected)) < 110
    assert sorted(scanned_df.columns) == sorted(docs_df.columns)
    assert_rows(scanned_df.select("doc_id", "licenses"), [*enumerate(expected)] * 2)


def test_finds_no_licenses_without_templates(spark):
    assert_rows(
        scan_licenses(
            create_documents_df(spark, "All rights reserved.", None), []
        ).select("licenses"),
        [([],), ([],)],
    )
