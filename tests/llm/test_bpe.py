"""Tests for byte-level BPE tokenization."""

from __future__ import annotations

from random import Random

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakesmelt import ConfigError
from lakesmelt.llm import bpe
from lakesmelt.llm.vocabulary import GPT2_PATTERN, Vocabulary
from tests.comparing import assert_rows, create_df
from tests.llm import brute_force
from tests.llm.odd_corpus import generate_text, with_clashing_columns

PATTERN = regex.compile(GPT2_PATTERN)


@settings(max_examples=1000, deadline=None)
@given(
    st.text("'lres 1\n!é", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_merged_chunks_match_full_text_pretokenization(text, stride, overlap):
    chunk_texts = {
        start: text[start : start + stride + overlap]
        for start in range(0, len(text), stride)
    }
    chunks = [
        bpe.Chunk(start, chunk, [*map(len, PATTERN.findall(chunk))])
        for start, chunk in chunk_texts.items()
    ]
    assert bpe.merge_chunks(chunks, PATTERN) == PATTERN.findall(text)


def test_short_and_long_pieces_merge_by_lowest_rank_without_resplitting(vocabulary):
    rng = Random(1)
    encode_piece = vocabulary.piece_encoder()
    for alphabet in ("a", "ab", "etaoinshr", "é日語", "=-", "01", "a \n'1"):
        for length in (1, 2, 7, 30, 99, 100, 101, 3000):
            piece = "".join(rng.choices(alphabet, k=length))
            assert encode_piece(piece) == brute_force.apply_bpe_merges(
                piece, vocabulary.ranks
            )


def test_very_long_piece_round_trips(vocabulary):
    piece = "ab" * 1_500_000
    assert (
        brute_force.build_tokenizer(vocabulary).decode(
            vocabulary.piece_encoder()(piece)
        )
        == piece
    )


def test_chunked_encoding_matches_single_pass_and_round_trips(spark, vocabulary):
    rng = Random(2)
    unicode_text = "".join(
        f"a{chr(code)} 1{chr(code)}"
        for code in [*range(0x250), *range(0x2000, 0x2070), 0x3000]
    )
    mixed_text = generate_text(rng, 300, "aé'l \n\N{FOX FACE}")
    texts = [
        None,
        "",
        "<|endoftext|>",
        unicode_text,
        " " * 500 + "x",
        "a" * 700,
        mixed_text,
    ]
    rows = [*enumerate(texts), *enumerate(texts), (None, texts[-1]), (None, texts[-2])]
    docs_df = with_clashing_columns(create_df(spark, "doc_id long, text string", *rows))
    encoded_df = bpe.encode(
        docs_df,
        vocabulary,
        outputs=["token_ids", "decoded"],
        chunk_chars=64,
        overlap_chars=16,
    )
    encode = brute_force.build_tokenizer(vocabulary).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), *[(text or "").encode()] * 2)
        for doc_id, text in rows
    ]
    assert_rows(
        encoded_df.select("*", bpe.decode(col("token_ids"), vocabulary)), expected
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = create_df(
        spark,
        "n int, ids array<int>",
        *enumerate([[lead_byte_id], [], None, [1, None], [-1], [60_000]]),
    )
    assert_rows(
        ids_df.select("n", bpe.decode(col("ids"), vocabulary)),
        enumerate([b"\xc3", b"", *[None] * 4]),
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ConfigError, match="256 bytes"):
        Vocabulary({b"a": 0})
