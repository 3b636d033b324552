"""Near-duplicate detection with SimHash fingerprints.

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Texts are read once and never shuffled. Fingerprints are deduplicated before the
search, so each is searched once no matter how many documents share it.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lakesmelt.errors import ConfigError
from lakesmelt.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    build_translation_table,
)
from lakesmelt.llm.components import connected_components
from lakesmelt.llm.expressions import column
from lakesmelt.llm.hamming_join import link_similar_codes
from lakesmelt.llm.pigeonhole import CODE_BITS
from lakesmelt.operators.skew import lookup_join
from lakesmelt.session import checkpoint_dataframe

SEED = 42

_ALPHABET = build_translation_table(WHITE_SPACE, lower_case=True)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are
    split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Every pair within Hamming distance ``max_distance`` is linked, including texts with no words. Rows with a
    null or duplicate id are still matched on their text; a group with only null ids has a null ``component_id``.
    Other columns are ignored.
    """
    grouped = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    return grouped.select(
        col("identity.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` group, preserving all columns.

    If several rows in a group share that id, or all ids are null, a hash of the row content breaks the tie.
    """
    grouped = _assign_components(docs, id_col, text_col, shingle_words, max_distance)
    duplicate_keys = checkpoint_dataframe(
        grouped.groupBy("identity", "stays")
        .agg(count("*").alias("n"))
        .filter("NOT stays OR n > 1")
        .drop("n")
    )
    keyed_docs = docs.select(struct("*").alias("row"), _build_row_key(id_col, text_col))
    flagged = lookup_join(
        keyed_docs, duplicate_keys, ["identity"], "to_json(row)", "left"
    )
    deduplicated = flagged.filter("stays IS NULL").select("row")
    if not duplicate_keys.filter("stays").isEmpty():
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            flagged.filter("stays").groupBy("identity").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def _build_row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash that sorts by ascending id, nulls last."""
    fields = isnull(column(id_col)).alias("anonymous"), column(id_col).alias("id")
    return struct(*fields, xxhash64(column(text_col)).alias("text_hash")).alias(
        "identity"
    )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and component id, and whether its key is the smallest in the component."""
    if shingle_words < 1 or not 0 <= max_distance < CODE_BITS:
        raise ConfigError(
            f"a shingle needs a word, and the distance must be from 0 to {CODE_BITS - 1} bits"
        )
    fingerprint = simhash(column(text_col), shingle_words).alias("fingerprint")
    hashed = checkpoint_dataframe(
        docs.select(_build_row_key(id_col, text_col), fingerprint)
    )
    distinct = checkpoint_dataframe(
        hashed.groupBy("fingerprint").agg(
            F.min("identity").alias("first"), count("*").alias("n")
        )
    )

    components = connected_components(
        link_similar_codes(distinct.select("fingerprint"), max_distance)
    )
    roots = components.union(components.select("parent", "parent").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR n > 1"
    )
    members = checkpoint_dataframe(
        duplicates.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    canonical_keys = members.groupBy("root").agg(F.min("first").alias("leader"))
    key_lookup = lookup_join(
        members, canonical_keys, ["root"], "fingerprint", "inner"
    ).select("fingerprint", "leader")

    canonical = coalesce("leader", "identity")
    return lookup_join(hashed, key_lookup, ["fingerprint"], "identity", "left").select(
        "identity",
        "fingerprint",
        canonical["id"].alias("component_id"),
        (canonical == col("identity")).alias("stays"),
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, _ALPHABET)
    nonempty_rows = np.flatnonzero(words.counts)
    shingle_lengths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - shingle_lengths + 1
    starts = concat_ranges(words.firsts[nonempty_rows], shingle_counts)
    shingles = words.phrases(
        starts, starts + np.repeat(shingle_lengths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
    ).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    offsets = counts_to_offsets(shingle_counts)[:-1]
    for bit in range(CODE_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty_rows] |= (2 * votes > shingle_counts).astype(
            np.int64
        ) << bit
    return pa.array(fingerprints)
