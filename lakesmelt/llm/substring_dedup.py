"""Substring deduplication: remove passages seen in an earlier document, using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences produce every residue. For any two
copies of a passage, some offset below v therefore falls on a cover position in both. It is enough to hash
short anchors at cover positions (a fifth of all positions for v = 31), because identical windows always share
an anchor. Only anchors found in multiple documents are then extended to the windows that contain them.

Occurrences are never compared pairwise. Each is compared with the first document that has the same hash, so
the cost is linear in the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    sha2,
    unhex,
    when,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from lakesmelt.errors import ConfigError
from lakesmelt.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    split_text_batches,
    to_utf8_bytes,
    build_translation_table,
)
from lakesmelt.llm.expressions import column

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_ALPHABET = build_translation_table(WHITE_SPACE, lower_case=False)
# Bytes of text per slice. A task sorts the hashes of one slice at a time to resolve duplicates before the shuffle.
_SLICE_BYTES = 4 * 1024**2

_OCCURRENCE_SCHEMA = (
    "doc long, positions array<int>, shared_nearby boolean, earlier_nearby boolean"
)
_RESULT_SCHEMA = "doc long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and not normalized. Windows of the original text are compared by 128-bit
    hash; repeats within a single document are kept. Returns the id, ``n_words``, ``n_removed``, ``removed``
    (ranges of word positions, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).

    Null and empty texts have no words. Duplicate ids are resolved by keeping the maximum text. Rows with a null
    id keep all their words and cause no removals in other documents. Other columns are ignored.
    """
    if window < 1:
        raise ConfigError("a window needs at least one word")
    matcher = _DifferenceCoverMatcher(
        window,
        max(
            period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
        ),
    )
    text = coalesce(column(text_col).cast("string"), lit(""))
    input_docs = docs.select(
        column(id_col).cast("long").alias("doc"), text.alias("text")
    )

    # Shuffle the texts only once; all later joins reuse this exchange.
    texts = (
        input_docs.filter("doc IS NOT NULL")
        .repartition("doc")
        .groupBy("doc")
        .agg(F.max("text").alias("text"))
    )
    # An exact duplicate of an earlier text never has the first occurrence of a window, so it needs no anchors.
    first_ids = (
        texts.groupBy(unhex(sha2("text", 256)))
        .agg(F.min("doc").alias("doc"))
        .select("doc")
    )

    anchors = texts.join(first_ids, "doc").mapInArrow(
        matcher.anchors, f"hash_0 long, {_OCCURRENCE_SCHEMA}"
    )
    hash_window = _build_hash_window("hash_0")
    is_shared = col("shared_nearby") | (
        F.min("doc").over(hash_window) < F.max("doc").over(hash_window)
    )
    shared = _collect_positions(anchors.withColumn("chosen", is_shared))

    windows = texts.join(shared, "doc").mapInArrow(
        matcher.extend, f"hash_0 long, hash_1 long, {_OCCURRENCE_SCHEMA}"
    )
    is_repeated = col("earlier_nearby") | (
        F.min("doc").over(_build_hash_window("hash_0", "hash_1")) < col("doc")
    )
    repeated = _collect_positions(windows.withColumn("chosen", is_repeated))

    annotated = texts.join(
        first_ids.withColumn("is_first", lit(True)), "doc", "left"
    ).join(repeated, "doc", "left")
    null_id_docs = input_docs.filter("doc IS NULL").withColumn("is_first", lit(True))
    all_docs = annotated.unionByName(null_id_docs, allowMissingColumns=True)
    return all_docs.mapInArrow(matcher.remove, _RESULT_SCHEMA).withColumnRenamed(
        "doc", id_col
    )


def _build_hash_window(*hash_cols: str) -> WindowSpec:
    """Partition by hash, salting locally resolved duplicates by document id to avoid skew from common passages."""
    return Window.partitionBy(*hash_cols, when(col("earlier_nearby"), col("doc")))


def _collect_positions(occurrences: DataFrame) -> DataFrame:
    positions = occurrences.filter("chosen").select(
        "doc", explode_outer("positions").alias("position")
    )
    return (
        positions.repartition("doc")
        .groupBy("doc")
        .agg(collect_list("position").alias("positions"))
    )


@dataclass(frozen=True)
class _DifferenceCoverMatcher:
    """The three ``mapInArrow`` passes over the texts: hash anchors, extend them to windows, remove duplicates."""

    window: int
    period: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the anchor at each cover position. Anchors fit inside a window at every offset below ``period``."""
        anchor_length = self.window - self.period + 1
        cover_mask = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        cache = _LocalHashCache()
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = TokenizedTexts.of(to_utf8_bytes(batch["text"]), _ALPHABET)
            counts = np.where(
                words.counts >= self.window, words.counts - anchor_length + 1, 0
            )
            positions = concat_ranges(np.zeros_like(counts), counts)
            starts = concat_ranges(words.firsts[:-1], counts)[
                cover_mask[positions % self.period]
            ]
            if len(starts):
                digests = map(
                    xxh3_64_digest, words.phrases(starts, starts + anchor_length)
                )
                yield _build_occurrence_batch(batch, words, starts, digests, cache)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash each window that contains one of the anchors at ``positions``."""
        cache = _LocalHashCache()
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = TokenizedTexts.of(to_utf8_bytes(batch["text"]), _ALPHABET)
            row_indices, anchors = _resolve_word_indices(batch, words)
            min_starts = np.maximum(
                anchors - self.period + 1, words.firsts[row_indices]
            )
            max_starts = np.minimum(
                anchors, words.firsts[row_indices + 1] - self.window
            )
            starts = np.flatnonzero(
                _build_coverage_mask(min_starts, max_starts + 1, words)
            )
            digests = map(xxh3_128_digest, words.phrases(starts, starts + self.window))
            yield _build_occurrence_batch(batch, words, starts, digests, cache)

    def remove(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove the windows at ``positions``, and all windows of exact duplicates of earlier documents."""
        for batch in split_text_batches(batches):
            words = TokenizedTexts.of(to_utf8_bytes(batch["text"]), _ALPHABET)
            _, starts = _resolve_word_indices(batch, words)
            is_duplicate = batch["is_first"].is_null().to_numpy(
                zero_copy_only=False
            ) & (words.counts >= self.window)
            drop_mask = _build_coverage_mask(
                starts, starts + self.window, words
            ) | np.repeat(is_duplicate, words.counts)

            drop_starts, drop_ends, drop_offsets = _find_marked_spans(drop_mask, words)
            doc_starts = np.repeat(words.firsts[:-1], np.diff(drop_offsets))
            removed = pa.StructArray.from_arrays(
                [drop_starts - doc_starts, drop_ends - doc_starts], ["start", "end"]
            )
            kept_starts, kept_ends, kept_offsets = _find_marked_spans(~drop_mask, words)
            kept = pa.ListArray.from_arrays(
                kept_offsets,
                pa.array(words.phrases(kept_starts, kept_ends), pa.binary()),
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_words": words.counts,
                    "n_removed": np.diff(counts_to_offsets(drop_mask)[words.firsts]),
                    "removed": pa.ListArray.from_arrays(drop_offsets, removed),
                    "kept_text": pc.binary_join(kept, b" ").view(pa.string()),
                }
            )


class _LocalHashCache:
    """Task-local cache of the smallest document id seen for each shared hash.

    A hash shared by multiple documents stays cached as long as it appears in consecutive slices. This bounds memory
    to one slice, while a common passage is emitted as unresolved once per task instead of once per slice.
    """

    def __init__(self) -> None:
        self._hashes = np.empty((0, 1), np.int64)
        self._firsts = np.empty(0, np.int64)

    def id_range(
        self, hashes: np.ndarray, min_ids: np.ndarray, max_ids: np.ndarray
    ) -> np.ndarray:
        """Return the min and max id for each of a slice's sorted ``hashes``, merging with and updating the cache."""
        if len(self._hashes):
            indices = np.searchsorted(self._hashes[:, 0], hashes[:, 0]).clip(
                max=len(self._hashes) - 1
            )
            cached_ids = np.where(
                (self._hashes[indices] == hashes).all(axis=1),
                self._firsts[indices],
                min_ids,
            )
            min_ids = np.minimum(min_ids, cached_ids)
            max_ids = np.maximum(max_ids, cached_ids)
        self._hashes, self._firsts = (
            hashes[min_ids < max_ids],
            min_ids[min_ids < max_ids],
        )
        return np.stack([min_ids, max_ids])


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    digests: Iterator[bytes],
    cache: _LocalHashCache,
) -> pa.RecordBatch:
    """Build one row per hash and document, flagging hashes this task saw in other documents and in earlier ones."""
    hashes = np.frombuffer(b"".join(digests), np.int64).reshape(len(starts), -1)
    order = np.argsort(hashes[:, 0], kind="stable")
    hashes, row_indices = hashes[order], words.owners(starts)[order]
    positions = (starts[order] - words.firsts[row_indices]).astype(np.int32)
    is_new_hash = np.concatenate([[True], np.diff(hashes, axis=0).any(axis=1)])
    group_starts = np.flatnonzero(is_new_hash | (np.diff(row_indices, prepend=-1) != 0))

    doc_ids = batch["doc"].to_numpy()[row_indices[group_starts]]
    is_hash_start = is_new_hash[group_starts]
    id_bounds = (
        ufunc.reduceat(doc_ids, np.flatnonzero(is_hash_start))
        for ufunc in (np.minimum, np.maximum)
    )
    min_ids, max_ids = cache.id_range(hashes[is_new_hash], *id_bounds)[
        :, np.cumsum(is_hash_start) - 1
    ]
    return pa.record_batch(
        {
            **{
                f"hash_{i}": hash_part
                for i, hash_part in enumerate(hashes[group_starts].T)
            },
            "doc": doc_ids,
            "positions": pa.ListArray.from_arrays(
                np.append(group_starts, len(positions)).astype(np.int32), positions
            ),
            "shared_nearby": min_ids < max_ids,
            "earlier_nearby": min_ids < doc_ids,
        }
    )


def _resolve_word_indices(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and batch-wide word index of each entry in ``positions``."""
    counts = pc.list_value_length(batch["positions"]).fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        words.firsts[row_indices] + batch["positions"].flatten().to_numpy(),
    )


def _build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, words: TokenizedTexts
) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one range."""
    size = words.firsts[-1] + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        > 0
    )


def _find_marked_spans(
    mask: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each span of marked words within a text, and each text's offset into the spans."""
    boundaries = np.union1d(np.flatnonzero(np.diff(mask)) + 1, words.firsts)
    starts = boundaries[:-1][mask[boundaries[:-1]]]
    ends = boundaries[1:][mask[boundaries[:-1]]]
    return starts, ends, np.searchsorted(starts, words.firsts).astype(np.int32)
