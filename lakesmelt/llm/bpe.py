"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised into pieces in parallel. A chunk may
start in the middle of a piece, but once it shares a boundary with the previous chunk, their pieces
match. The chunks are merged at these boundaries, and each piece is then encoded independently.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    md5,
    posexplode,
    sort_array,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lakesmelt.errors import ConfigError
from lakesmelt.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    map_texts,
    counts_to_offsets,
    split_text_batches,
    to_utf8_bytes,
)
from lakesmelt.llm.expressions import column
from lakesmelt.llm.vocabulary import Vocabulary

_OUTPUT_SCHEMA = (
    StructType()
    .add("token_ids", ArrayType(IntegerType()))
    .add("packed_ids", "binary")
    .add("decoded", "binary")
)

_MAX_CACHED_PIECES = 500_000
# A chunk boundary can truncate the last piece and change the previous one, e.g. "'l" instead of "'ll".
_UNSTABLE_BOUNDARY_PIECES = 2


class Chunk(NamedTuple):
    """A substring of a text, with the lengths of its pieces when pre-tokenised in isolation."""

    start: int
    text: str
    lengths: Sequence[int]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    outputs: Sequence[str] = ("token_ids",),
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each document's id and the tokens of its full text, without special tokens.

    ``outputs`` selects from ``token_ids`` (an array), ``packed_ids`` (little-endian unsigned 32-bit integers,
    as stored in training shards) and ``decoded`` (the bytes that the ids decode to, for round-trip checks).

    The token ids match single-pass encoding regardless of chunk size. Texts that fit in one chunk are encoded
    without a shuffle; only the chunks of longer texts are shuffled. Null and empty texts produce no tokens. Each
    input row produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ConfigError(
            "chunks need at least one character, and can't overlap by less than none"
        )
    text = coalesce(column(text_col).cast("string"), lit(""))
    texts_df = docs.select(column(id_col).alias("id"), text.alias("text"))
    schema = StructType(
        [texts_df.schema["id"], *(_OUTPUT_SCHEMA[name] for name in outputs)]
    )

    def split_into_chunks(texts: list[bytes]) -> pa.Array:
        size = chunk_chars + overlap_chars
        chunks = [
            [doc[i : i + size] for i in range(0, len(doc), chunk_chars)]
            for doc in _decode_texts(texts)
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def get_piece_lengths(chunks: list[bytes]) -> pa.Array:
        return pa.array(
            [[*map(len, pieces)] for pieces in _pretokenize(chunks, vocabulary)],
            pa.list_(pa.int32()),
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary, outputs)
        for batch in split_text_batches(batches):
            yield encoder.rows(
                batch["id"], _pretokenize(to_utf8_bytes(batch["text"]), vocabulary)
            )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary, outputs)
        pattern = regex.compile(vocabulary.pattern)
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            chunks = [
                Chunk(
                    chunk["number"].as_py() * chunk_chars,
                    chunk["text"].as_py(),
                    chunk["lengths"].values.to_numpy(),
                )
                for chunk in row["chunks"][0]
            ]
            yield from repeat(
                encoder.rows(row["id"], [merge_chunks(chunks, pattern)]),
                row["copies"][0].as_py(),
            )

    is_short = length("text") <= chunk_chars + overlap_chars
    indexed_chunks = posexplode(
        map_texts(col("text"), split_into_chunks, "array<string>")
    ).alias("number", "text")
    chunked_df = (
        texts_df.filter(~is_short)
        .withColumn("digest", md5("text"))
        .select("id", "digest", indexed_chunks)
        .groupBy("id", "digest", "number", "text")
        .agg(count("*").alias("copies"))
        .withColumn("lengths", map_texts(col("text"), get_piece_lengths, "array<int>"))
        .groupBy("id", "digest", "copies")
        .agg(
            sort_array(collect_list(F.struct("number", "text", "lengths"))).alias(
                "chunks"
            )
        )
    )
    encoded_df = (
        texts_df.filter(is_short)
        .mapInArrow(encode_short_texts, schema)
        .union(chunked_df.mapInArrow(encode_chunks, schema))
    )
    return encoded_df.withColumnRenamed("id", id_col)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. The result is binary because tokens may split a character.

    Returns null if the array is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens_by_id = _tokens_by_id(vocabulary)
        for id_lists in arrays:
            for row_slice in slice_by_size(
                pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield _decode_token_ids(id_lists[row_slice], tokens_by_id)

    return arrow_udf(decode_batches, "binary")(token_ids)


def merge_chunks(chunks: Sequence[Chunk], pattern: regex.Pattern) -> list[str]:
    """Merge a text's ordered chunks and return the pieces of the full text.

    If two chunks share no boundary, e.g. within a piece longer than their overlap, the text is rescanned
    from the last confirmed boundary until it aligns with a boundary of a later chunk.
    """
    ends = [
        *(chunk.start for chunk in chunks[1:]),
        chunks[-1].start + len(chunks[-1].text),
    ]
    text = "".join(
        chunk.text[: end - chunk.start] for chunk, end in zip(chunks, ends, strict=True)
    )
    boundaries = [0]
    for chunk in chunks:
        piece_offsets = (chunk.start + counts_to_offsets(chunk.lengths)).tolist()
        if piece_offsets[-1] < len(text):
            del piece_offsets[-_UNSTABLE_BOUNDARY_PIECES:]
        while piece_offsets and boundaries[-1] < piece_offsets[-1]:
            index = bisect_left(piece_offsets, boundaries[-1])
            if piece_offsets[index] == boundaries[-1]:
                boundaries += piece_offsets[index + 1 :]
            else:
                boundaries.append(pattern.match(text, boundaries[-1]).end())
    return list(map(text.__getitem__, map(slice, boundaries, boundaries[1:])))


class _PieceCache(dict):
    """Per-task cache that maps pieces to their token ids, packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode_piece = vocabulary.piece_encoder()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        token_ids = self._encode_piece(piece)
        packed = self[piece] = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return packed


class _Encoder:
    """Encodes pieces, reusing one cache for the lifetime of a task."""

    def __init__(self, vocabulary: Vocabulary, outputs: Sequence[str]) -> None:
        self._cache = _PieceCache(vocabulary)
        self._tokens = _tokens_by_id(vocabulary)
        self._outputs = outputs

    def rows(
        self, doc_ids: pa.Array, pieces_per_text: Iterable[list[str]]
    ) -> pa.RecordBatch:
        """Encode pre-tokenised texts into a record batch with one row per text."""
        packed = [
            b"".join(map(self._cache.__getitem__, pieces)) for pieces in pieces_per_text
        ]
        flat_ids = np.frombuffer(b"".join(packed), "<i4")
        token_ids = pa.ListArray.from_arrays(
            (counts_to_offsets([*map(len, packed)]) // flat_ids.itemsize).astype(
                np.int32
            ),
            flat_ids,
        )
        columns = {
            "id": doc_ids,
            "token_ids": token_ids,
            "packed_ids": pa.array(packed, pa.binary()),
        }
        if "decoded" in self._outputs:
            columns["decoded"] = _decode_token_ids(token_ids, self._tokens)
        return pa.record_batch(columns).select(["id", *self._outputs])


def _decode_texts(texts: list[bytes]) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts)


def _pretokenize(texts: list[bytes], vocabulary: Vocabulary) -> Iterator[list[str]]:
    pattern = regex.compile(vocabulary.pattern)
    return (pattern.findall(text, concurrent=False) for text in _decode_texts(texts))


def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_token_ids(token_ids: pa.Array, tokens_by_id: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = tokens_by_id.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens_by_id)))
    )
    offsets = counts_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=token_ids.is_null()), b""
    )
