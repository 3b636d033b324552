"""Executor-side helpers for splitting Arrow batches by size and tokenising texts into flat word arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1024**2
WHITE_SPACE = b" \t\n\v\f\r"
_SPACE = ord(" ")


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is less than ``limit``."""
    _, starts = np.unique(counts_to_offsets(sizes)[:-1] // limit, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, passing about one megabyte of whole texts per call."""

    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for row_slice in slice_texts_by_bytes(texts):
                yield func(to_utf8_bytes(texts[row_slice]))

    # Marked nondeterministic only to stop Catalyst from evaluating the UDF again for a filter on its result.
    return arrow_udf(map_batches, result_type).asNondeterministic()(text.cast("string"))


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a library object with its code. Each Python worker reuses the object and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledByValue:
    """Unpickles to the wrapped object. A plain broadcast would reference a class that executors may not have."""

    pickled: bytes

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self.pickled,)


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that optionally lower-cases A-Z, then maps separators to spaces."""
    identity = bytes(range(256))
    return bytes(
        _SPACE if byte in separators else byte
        for byte in (identity.lower() if lower_case else identity)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch."""

    joined: bytes
    """All words concatenated, each followed by one space."""
    starts: np.ndarray
    """The byte offset of each word in ``joined``, followed by the length of ``joined``."""
    firsts: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    origins: np.ndarray
    """The byte offset of each word in its source text."""

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> TokenizedTexts:
        """Split ``texts`` on the bytes that ``translation_table`` maps to spaces."""
        translated = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        in_word = translated != _SPACE
        prev_in_word = np.roll(in_word, 1)
        joined = translated[in_word | prev_in_word]
        starts = np.concatenate([[0], np.flatnonzero(joined == _SPACE) + 1])
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        origins = np.flatnonzero(in_word & ~prev_in_word)
        first_words = np.searchsorted(origins, text_starts)
        return cls(
            joined.tobytes(),
            starts,
            first_words,
            origins - np.repeat(text_starts[:-1], np.diff(first_words)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each non-empty range of word indices, joined by single spaces."""
        return map(
            self.joined.__getitem__,
            map(slice, self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()),
        )

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.joined)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
