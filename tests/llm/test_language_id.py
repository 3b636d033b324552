"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import math
import sys
from collections import Counter
from random import Random

import numpy as np
import pytest

from lakesmelt.llm.kneser_ney import NGrams, cross_entropies, estimate_model
from lakesmelt.llm.language_id import train_language_identifier
from tests.comparing import assert_rows, create_df, get_physical_plan
from tests.llm.odd_corpus import create_documents_df, with_clashing_columns

SYLLABLES = {
    "xa": "ka ta ma ri no su".split(),
    "xb": "ek or ist un al ém".split(),
    "xc": "да не ко ви".split(),
}
UNSEEN_SYLLABLES = "ak it som ur en la".split()


def generate_language_sample(random: Random, syllables: list[str], n_words: int) -> str:
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 3)))
        for _ in range(n_words)
    )


def reference_probability(counts: Counter[str], ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (max([*counts.values()].count(frequency), 1) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_hashed_model_matches_reference_kneser_ney():
    def extract_trigrams(text: str) -> list[str]:
        return [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]

    training_text = generate_language_sample(Random(1), SYLLABLES["xa"], 60)
    ngrams = NGrams.of([training_text.encode()], 3)
    model = estimate_model(ngrams.distinct, np.bincount(ngrams.occurrences))
    entropies = cross_entropies(
        [model], NGrams.of([b"-- Kata, 12 MARI!", b"42", "zé ka".encode()], 3)
    )
    expected = [
        np.mean(
            [
                -math.log2(
                    reference_probability(
                        Counter(extract_trigrams(training_text)), ngram
                    )
                )
                for ngram in extract_trigrams(text)
            ]
        )
        for text in ("kata mari", "zé ka")
    ]
    assert entropies[:, 0] == pytest.approx([expected[0], 0, expected[1]], rel=1e-5)


@pytest.mark.parametrize("per_language", [20, 100_000])
def test_pruning_preserves_estimates_of_retained_ngrams(spark, per_language):
    random = Random(5)
    texts = {
        lang: [generate_language_sample(random, syllables, 30) for _ in range(20)]
        for lang, syllables in SYLLABLES.items()
    }
    texts["xa"].append("a rare quiz")
    labelled_df = create_df(
        spark,
        "lang string, text string",
        *((lang, text) for lang in texts for text in texts[lang]),
    )
    models = train_language_identifier(
        labelled_df, max_ngrams=per_language * len(texts)
    ).models
    for lang, samples in texts.items():
        ngrams = NGrams.of([text.encode() for text in samples], 4)
        for pruned, unpruned in zip(
            models[lang],
            estimate_model(ngrams.distinct, np.bincount(ngrams.occurrences)),
            strict=True,
        ):
            assert len(pruned.discounted.hashes) == min(
                len(unpruned.discounted.hashes), per_language
            )
            assert pruned.discounted.values == pytest.approx(
                unpruned.discounted.get(pruned.discounted.hashes, 0)
            )
            if len(unpruned.discounted.hashes) <= per_language:
                assert pruned.left_over.values == pytest.approx(
                    unpruned.left_over.values
                )


def test_pruned_probability_mass_moves_to_backoff_weight(spark):
    labelled_df = create_df(spark, "lang string, text string", ("xa", "aaaaaabbc"))
    (level,) = train_language_identifier(labelled_df, order=1, max_ngrams=1).models[
        "xa"
    ]
    # Six of the ten characters are "a", and the discount is 0.5.
    assert [*level.discounted.values, *level.left_over.values] == pytest.approx(
        [0.55, 0.45]
    )


@pytest.fixture(scope="module")
def identifier(spark):
    random = Random(2)
    rows = [
        (lang, generate_language_sample(random, syllables, random.randint(3, 90)))
        for lang, syllables in SYLLABLES.items()
        for _ in range(300)
    ]
    edge_case_rows = [*rows[:1] * 500, ("xd", "123"), ("xe", None), (None, "a")]
    labelled_df = create_df(spark, "lang string, text string", *rows, *edge_case_rows)
    return train_language_identifier(
        with_clashing_columns(labelled_df), sample_bytes_per_language=40_000
    )


def test_identifies_and_accepts_unseen_texts_in_known_languages(spark, identifier):
    random = Random(3)
    rows = [
        (lang, generate_language_sample(random, syllables, n).upper())
        for lang, syllables in SYLLABLES.items()
        for n in (*range(3, 60), 200_000)
    ]
    identified_df = identifier.identify(
        with_clashing_columns(create_df(spark, "lang string, text string", *rows))
    )
    result_rows = identified_df.select("lang", "language").collect()
    assert sorted(identifier.models) == sorted(SYLLABLES)
    assert all(
        prediction.lang == lang and prediction.score > 0.99
        for lang, prediction in result_rows
    )
    assert sum(prediction.rejected for _, prediction in result_rows) <= 1
    assert "Exchange" not in get_physical_plan(identified_df)


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    texts = [
        generate_language_sample(Random(4), UNSEEN_SYLLABLES, 30),
        "日本語の文章です",
        None,
        "",
        "12 + 3 \N{COMBINING ACUTE ACCENT}",
    ]
    identified_df = identifier.identify(create_documents_df(spark, *texts))
    result_df = identified_df.selectExpr(
        "doc_id", "language.lang = 'und'", "language.rejected"
    )
    assert_rows(result_df, [(doc_id, doc_id >= 2, True) for doc_id in range(5)])


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs_df = create_documents_df(spark, "words", "1").selectExpr(
        "*", "string(NULL) AS lang"
    )
    result_df = (
        train_language_identifier(docs_df).identify(docs_df).select("language.*")
    )
    assert_rows(
        result_df.select("lang", "score", "rejected"),
        [("und", 0.0, False), ("und", 0.0, True)],
    )


def test_breaks_ties_by_language_name(spark):
    docs_df = create_df(
        spark, "lang string, text string", ("xb", "same"), ("xa", "same")
    )
    result_df = (
        train_language_identifier(docs_df)
        .identify(docs_df)
        .select("language.lang", "language.score")
    )
    assert_rows(result_df, [("xa", 0.5)] * 2)
