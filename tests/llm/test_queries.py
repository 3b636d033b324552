"""Check every query against a SQL or brute-force reference on typical, edge-case and empty tables."""

from __future__ import annotations

import struct
import zlib

import pyarrow.parquet as pq

from lakesmelt.llm import queries, queries_sql
from lakesmelt.llm.license_notices import COMMON_NOTICES
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256


def read_corpus_rows(corpus: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{corpus}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def read_document_texts(corpus: str) -> dict[int, str | None]:
    return dict(read_corpus_rows(corpus, "documents", "doc_id", "text"))


def test_chat_perspectives(spark, corpus):
    chunks_by_key = {}
    for row in queries.chat_perspectives(spark, corpus).orderBy("first_turn").collect():
        loss_texts = [
            row.text[slice(*map(int, span.split(":")))]
            for span in row.loss_spans.split(",")
            if span
        ]
        assert row.n_loss_chars == sum(map(len, loss_texts))
        chunks_by_key.setdefault((row.conv_id, row.perspective), []).append(
            (row.first_turn is None, row.text, loss_texts)
        )
    sorted_chunks = {
        key: sorted(chunks, key=lambda chunk: chunk[0])
        for key, chunks in chunks_by_key.items()
    }
    dialogues = {
        key: (
            "".join(text for _, text, _ in chunks),
            [loss_text for *_, loss_texts in chunks for loss_text in loss_texts],
        )
        for key, chunks in sorted_chunks.items()
    }
    assert dialogues == brute_force.render_dialogues(
        read_corpus_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    )


def test_benchmark_contamination(spark, corpus):
    assert_matches_sql(
        queries.benchmark_contamination(spark, corpus),
        queries_sql.BENCHMARK_CONTAMINATION,
        corpus,
    )


def test_nearest_embeddings(spark, corpus):
    assert_matches_sql(
        queries.nearest_embeddings(spark, corpus),
        queries_sql.NEAREST_EMBEDDINGS,
        corpus,
    )


def test_document_licenses(spark, corpus):
    expected = []
    for doc_id, text in read_document_texts(corpus).items():
        notice_scores = zip(
            COMMON_NOTICES,
            brute_force.compute_containment_scores(
                [notice.text for notice in COMMON_NOTICES], text
            ),
            strict=True,
        )
        exact_matches = sorted(
            {notice.license for notice, score in notice_scores if score == 1}
        )
        expected.append(
            (
                doc_id,
                len(exact_matches),
                ",".join(exact_matches),
                1.0 if exact_matches else None,
            )
        )
    assert_rows(queries.document_licenses(spark, corpus), expected)


def test_personal_data(spark, corpus):
    result_rows = queries.personal_data(spark, corpus).collect()
    texts = read_document_texts(corpus)
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    for row in result_rows:
        spans = brute_force.base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_page_texts(spark, corpus):
    pages = read_corpus_rows(corpus, "pages", "page_id", "url", "html")
    extracted_pages = [
        (*page, brute_force.extract_article_text(html)) for *page, html in pages
    ]
    assert_rows(
        queries.page_texts(spark, corpus),
        [(*page, len(page[-1])) for page in extracted_pages],
    )


def test_document_languages(spark, corpus):
    docs = {
        doc_id: fields
        for doc_id, *fields in read_corpus_rows(
            corpus, "documents", "doc_id", "text", "lang"
        )
    }
    result_rows = queries.document_languages(spark, corpus).collect()
    is_correct = []
    assert sorted(row.doc_id for row in result_rows) == sorted(docs)
    for row in result_rows:
        text, lang = docs[row.doc_id]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= row.score <= 1
        if row.held_out and lang and row.lang_pred != "und":
            is_correct.append(row.lang_pred == lang)
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_repeated_passages(spark, corpus):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus), queries_sql.REPEATED_PASSAGES, corpus
    )


def test_token_round_trip(spark, corpus, vocabulary):
    tokenizer = brute_force.build_tokenizer(vocabulary)
    expected = []
    for doc_id, text in read_document_texts(corpus).items():
        token_ids = tokenizer.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(text or ""),
            )
        )
    assert_rows(queries.token_round_trip(spark, corpus), expected)


def test_near_duplicate_groups(spark, corpus):
    codes = {
        doc_id: brute_force.compute_simhash(text)
        for doc_id, text in read_document_texts(corpus).items()
    }
    expected = [
        (doc_id, f"{codes[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.find_connected_components(
            codes, 4
        ).items()
    ]
    assert_rows(queries.near_duplicate_groups(spark, corpus), expected)
