"""Benchmark decontamination with an Aho-Corasick automaton.

Each window of consecutive words (n-gram) in each benchmark item becomes a pattern in an automaton whose
alphabet is the benchmark's vocabulary. Each document is scanned once, without a shuffle, and the matches
are mapped back to offsets in its original text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from lakesmelt.errors import ConfigError
from lakesmelt.llm.automaton import Automaton
from lakesmelt.llm.batches import (
    TokenizedTexts,
    broadcast_with_code,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    to_utf8_bytes,
    build_translation_table,
)
from lakesmelt.llm.expressions import column, let, prefix_scan, unpack_row
from lakesmelt.operators.skew import lookup_join
from lakesmelt.session import checkpoint_dataframe

# Words are runs of ASCII letters, digits and non-ASCII characters.
_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_cols: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 8 * 1024**2,
    output_col: str = "contamination",
) -> DataFrame:
    """Add a struct column that identifies the passages of each text that match the benchmark.

    ``item_cols`` are the benchmark's text columns, such as question and answer. A text with at least one word
    but fewer than ``window`` is a single window. Only A-Z are lower-cased. The struct has ``n_words``,
    ``n_hit`` (words covered by a matched window), ``item_ids`` (as sorted strings) and ``spans``: each run
    of matched words, as end-exclusive word and code point offsets into the original text.

    Each automaton covers about ``automaton_bytes`` of benchmark text and uses roughly 40 times as much memory
    per Python worker. Larger benchmarks are sharded, with one scan per shard and the same result.

    Null and empty texts have no words. Items with a null id still match but are not listed; duplicate items
    count once. All rows and columns of ``docs`` are preserved, except that an existing ``output_col`` is replaced.
    """
    if window < 1 or automaton_bytes < 1:
        raise ConfigError(
            "a window needs at least one word, and an automaton at least one byte"
        )
    texts = explode(array(*(column(name).cast("string") for name in item_cols)))
    items_df = benchmark.select(
        column(item_id_col).cast("string").alias("id"), texts.alias("text")
    ).where("text <> ''")
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    def scan_shard(shard: int) -> Column:
        shard_items = (
            items_df.where(pmod(xxhash64("id", "text"), lit(n_shards)) == shard)
            .distinct()
            .toArrow()
        )
        scanner = broadcast_with_code(
            docs.sparkSession,
            _ContaminationScanner(
                shard_items["id"].to_pylist(),
                to_utf8_bytes(shard_items["text"]),
                window,
            ),
        )
        findings_type = from_arrow_type(_FINDINGS_TYPE).simpleString()
        return map_texts(
            column(text_col), lambda texts: scanner.value.scan(texts), findings_type
        )

    if n_shards == 1:
        return docs.withColumn(output_col, scan_shard(0))

    digest = sha2(coalesce(column(text_col).cast("string"), lit("")), 256).alias(
        "digest"
    )
    match_dfs = [
        checkpoint_dataframe(
            docs.select(digest, scan_shard(shard).alias("found"))
            .where("found.n_hit > 0")
            .distinct()
        )
        for shard in range(1, n_shards)
    ]
    other_findings_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(collect_list("found").alias("others"))
    )
    scanned_df = docs.select(
        struct("*").alias("row"), digest, scan_shard(0).alias("found")
    )
    joined_df = lookup_join(
        scanned_df, other_findings_df, ["digest"], "to_json(row)", "left"
    )
    findings = when(isnull("others"), col("found")).otherwise(
        _merge_findings(array_append("others", col("found")))
    )
    return unpack_row(joined_df, output_col, findings)


def _merge_findings(findings: Column) -> Column:
    """Merge a text's per-shard findings into the result that a single automaton would produce."""

    def build_merged_spans(spans: Column, max_ends: Column) -> Column:
        last_index = size(spans) - 1
        indices = sequence(lit(0), last_index)
        group_starts = F.filter(
            indices,
            lambda i: (i == 0)
            | (spans[i]["first_word"] > get(max_ends, i - 1)["end_word"]),
        )
        group_ends = array_append(
            transform(F.slice(group_starts, 2, size(spans)), lambda i: i - 1),
            last_index,
        )
        return zip_with(
            group_starts,
            group_ends,
            lambda first, last: (
                spans[first]
                .withField("end_word", max_ends[last]["end_word"])
                .withField("end", max_ends[last]["end"])
            ),
        )

    def merge_spans(spans: Column) -> Column:
        ends = transform(spans, lambda span: span.dropFields("first_word", "start"))
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: build_merged_spans(spans, max_ends),
        )

    def build_summary(spans: Column) -> Column:
        n_hit = aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end_word"] - span["first_word"],
        )
        item_ids = sort_array(array_distinct(flatten(findings["item_ids"])))
        return (
            findings[0]
            .withField("n_hit", n_hit)
            .withField("item_ids", item_ids)
            .withField("spans", spans)
        )

    return let(let(sort_array(flatten(findings["spans"])), merge_spans), build_summary)


class _ContaminationScanner:
    """Scanner that is broadcast as raw benchmark items and lazily builds its automaton once per Python worker."""

    def __init__(
        self, item_ids: list[str | None], item_texts: list[bytes], window: int
    ) -> None:
        self._item_ids = item_ids
        self._item_texts = item_texts
        self._window = window

    @cached_property
    def _windows(self) -> _WindowIndex:
        return _WindowIndex(
            TokenizedTexts.of(self._item_texts, _TRANSLATION_TABLE), self._window
        )

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return the contamination findings for each text."""
        words = TokenizedTexts.of(texts, _TRANSLATION_TABLE)
        matches = self._windows.ending_at(words)
        findings = [
            {"n_words": n, "n_hit": 0, "item_ids": [], "spans": []}
            for n in words.counts.tolist()
        ]
        for text_index in np.unique(words.owners(np.flatnonzero(matches))).tolist():
            word_slice = slice(*words.firsts[text_index : text_index + 2])
            match_mask = self._windows.covered(matches[word_slice])
            item_ids = {
                self._item_ids[i]
                for i in self._windows.items(matches[word_slice]).tolist()
            } - {None}
            spans = _find_matched_spans(
                texts[text_index], words, word_slice, match_mask
            )
            findings[text_index].update(
                n_hit=int(match_mask.sum()), item_ids=sorted(item_ids), spans=spans
            )
        return pa.array(findings, _FINDINGS_TYPE)


class _WindowIndex:
    """An automaton over all windows of the given items, with an inverted index from windows to items."""

    def __init__(self, items: TokenizedTexts, window: int) -> None:
        self._vocabulary = items.to_arrow().unique()
        window_lengths = np.minimum(items.counts, window)
        window_counts = np.where(
            window_lengths > 0, items.counts - window_lengths + 1, 0
        )
        starts = concat_ranges(items.firsts[:-1], window_counts)
        n_symbols = len(self._vocabulary) + 1
        self._automaton = Automaton(
            self._symbols(items),
            starts,
            np.repeat(window_lengths, window_counts),
            n_symbols,
        )
        order = np.argsort(self._automaton.finals)
        self._finals = self._automaton.finals[order]
        self._owners = items.owners(starts)[order]

    def ending_at(self, words: TokenizedTexts) -> np.ndarray:
        """Return the final state of the longest window ending at each word within its text, or 0 if there is none."""
        return self._automaton.scan(self._symbols(words), words.firsts)

    def covered(self, matches: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words in a text that are covered by a match."""
        positions = np.arange(len(matches))
        starts = positions + 1 - self._automaton.lengths(matches)
        return np.minimum.accumulate(starts[::-1])[::-1] <= positions

    def items(self, matches: np.ndarray) -> np.ndarray:
        """Return the indices of the items with a window that was matched or is a suffix of a matched window."""
        final_states = self._automaton.with_suffixes(matches)
        starts, ends = (
            np.searchsorted(self._finals, final_states, side)
            for side in ("left", "right")
        )
        return np.unique(self._owners[concat_ranges(starts, ends - starts)])

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word to its vocabulary index. All out-of-vocabulary words share one extra symbol."""
        return (
            pc.index_in(words.to_arrow(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )


def _find_matched_spans(
    text: bytes, words: TokenizedTexts, word_slice: slice, match_mask: np.ndarray
) -> list[tuple[int, ...]]:
    """Return word and code point offsets for each run in ``match_mask``. ``word_slice`` selects the text's words."""
    first_words, end_words = (
        np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    last_words = word_slice.start + end_words - 1
    end_bytes = (
        words.origins[last_words]
        + words.starts[last_words + 1]
        - words.starts[last_words]
        - 1
    )
    code_points = counts_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    columns = (
        first_words,
        end_words,
        code_points[words.origins[word_slice][first_words]],
        code_points[end_bytes],
    )
    return list(map(tuple, np.column_stack(columns).tolist()))
