"""License detection with MinHash LSH and exact shingle containment, using only built-in DataFrame functions.

A notice is a tiny part of a document, so whole-document similarity can't detect it. Instead, templates are
split into short pieces, and texts into sliding windows that overlap enough for any occurrence of a piece to
fit in one window. A template is a candidate for a document when a piece and a window collide in an LSH band.
Candidates are verified by checking that enough of their shingles, compared as strings, occur in the document.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakesmelt.errors import ConfigError
from lakesmelt.llm.expressions import column, let, unpack_row
from lakesmelt.llm.license_notices import COMMON_NOTICES, LicenseTemplate
from lakesmelt.operators.skew import lookup_join
from lakesmelt.session import checkpoint_dataframe, create_report_df

MAX_INDEX_ROWS = 4_000_000
"""Approximate limit on template band keys per broadcast, equivalent to about 200,000 words of templates."""


@dataclass(frozen=True)
class BandingConfig:
    """LSH banding parameters: window and piece sizes, in shingles, and the target collision probability."""

    window: int = 8
    piece: int = 4
    rows_per_band: int = 1
    collision_probability: float = 0.999

    def __post_init__(self) -> None:
        if not (
            1 <= self.piece < self.window
            and self.rows_per_band >= 1
            and 0 < self.collision_probability < 1
        ):
            raise ConfigError(f"no bands can meet {self}")

    @property
    def stride(self) -> int:
        """The step between windows that guarantees any ``piece`` consecutive shingles fit in one window."""
        return self.window - self.piece + 1

    @property
    def least_similarity(self) -> float:
        """The Jaccard similarity of a window and a piece that share exactly one shingle."""
        return 1 / (self.window + self.piece - 1)

    @property
    def bands(self) -> int:
        """The minimum band count b with 1 - (1 - s^r)^b >= ``collision_probability``, for s = ``least_similarity``."""
        band_miss_probability = 1 - self.least_similarity**self.rows_per_band
        return math.ceil(
            math.log(1 - self.collision_probability, band_miss_probability)
        )


DEFAULT_BANDING = BandingConfig()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_NOTICES,
    *,
    text_col: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.8,
    banding: BandingConfig = DEFAULT_BANDING,
    output_col: str = "licenses",
) -> DataFrame:
    """Add the licenses detected in each text as an array of (``license``, ``containment``) structs, sorted by name.

    Texts are tokenized into lowercase alphanumeric words. Containment is the fraction of a template's distinct
    shingles that occur anywhere in the text; a template shorter than ``shingle_words`` is a single shingle.
    Each match is found with probability at least ``banding.collision_probability``. Related licenses share most of
    their text, so a match is dropped if a higher-ranked match covers its shingles; ties are kept.
    If the templates have more than ``MAX_INDEX_ROWS`` band keys, the scan runs in several passes with the same result.

    Null and empty texts get an empty array, and templates without words never match. All input rows and
    columns are preserved, including duplicate rows. An existing ``output_col`` is overwritten.
    """
    template_rows = [
        (template_id, template.text or "")
        for template_id, template in enumerate(templates)
    ]
    templates_df = create_report_df(
        docs.sparkSession, template_rows, "owner long, text string"
    )
    templates_df = templates_df.select("owner", _tokenize(col("text")).alias("words"))
    template_words = [words for _, words in sorted(templates_df.collect())]
    lengths = sorted(
        {min(len(words), shingle_words) for words in template_words if words}
    ) or [shingle_words]

    pieces = _shingle_windows(templates_df, lengths, banding.piece, banding.piece)
    pieces = pieces.filter(col("length") == least("n_words", lit(shingle_words)))
    index = (
        _band_keys(pieces, banding.piece, banding).toDF("template", "key").distinct()
    )
    max_keys = (
        sum(math.ceil(len(words) / banding.piece) for words in template_words)
        * banding.bands
    )

    text = coalesce(column(text_col).cast("string"), lit(""))
    texts = docs.select(xxhash64(text).alias("owner"), _tokenize(text).alias("words"))
    window_keys = _band_keys(
        _shingle_windows(texts, lengths, banding.window, banding.stride),
        banding.window,
        banding,
    )
    candidate_pairs = _find_candidate_pairs(
        window_keys, index, math.ceil(max_keys / MAX_INDEX_ROWS)
    )
    candidates = candidate_pairs.groupBy("owner").agg(
        collect_list("template").alias("templates")
    )

    keyed_docs = docs.select(struct("*").alias("row"), xxhash64(text).alias("owner"))
    joined = lookup_join(keyed_docs, candidates, ["owner"], "to_json(row)", "left")
    template_lookup = _template_shingles(templates, template_words, shingle_words)
    retrieved = transform("templates", lambda template_id: template_lookup[template_id])
    matches = _verify_candidates(
        retrieved,
        _tokenize(col("row")[text_col].cast("string")),
        lengths,
        min_containment,
    )
    licenses = when(
        isnotnull("templates"), _best_per_license(matches, min_containment)
    ).otherwise(array())
    return unpack_row(joined, output_col, licenses)


def _find_candidate_pairs(
    window_keys: DataFrame, index: DataFrame, n_shards: int
) -> DataFrame:
    """Return distinct (``owner``, ``template``) pairs that share a band key, broadcasting one index shard at a time."""

    def join_on_band_key(index_shard: DataFrame) -> DataFrame:
        return (
            window_keys.join(broadcast(index_shard), "key")
            .select("owner", "template")
            .distinct()
        )

    if n_shards <= 1:
        return join_on_band_key(index)
    shard_id = pmod(xxhash64("template", "key"), lit(n_shards))
    shard_pairs = [
        checkpoint_dataframe(join_on_band_key(index.filter(shard_id == i)))
        for i in range(n_shards)
    ]
    return reduce(DataFrame.union, shard_pairs).distinct()


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON. Catalyst parses it once, at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def _shingle_windows(
    texts: DataFrame, lengths: list[int], size: int, stride: int
) -> DataFrame:
    """Return a window of ``size`` 31-bit shingle hashes every ``stride`` words, for each shingle length.

    Hashes are scalar columns so that all hashing runs in generated code. They are null past the end of the text.
    """
    start_expr = (
        f"explode(sequence(0, greatest(size(words) - 1, 0), {stride})) AS start"
    )
    word_exprs = [
        f"xxhash64(get(words, start + {i})) AS word_{i}"
        for i in range(size + max(lengths) - 1)
    ]

    def shingle_expr(i: int, length: int) -> str:
        word_cols = ", ".join(f"word_{i + offset}" for offset in range(length))
        return f"if({i + length} <= words_left, shiftrightunsigned(xxhash64({word_cols}), 33), NULL) AS shingle_{i}"

    structs = [
        f"struct({n} AS length, {', '.join(shingle_expr(i, n) for i in range(size))})"
        for n in lengths
    ]
    return (
        texts.selectExpr("owner", "words", start_expr)
        .selectExpr(
            "owner",
            "size(words) AS n_words",
            "size(words) - start AS words_left",
            *word_exprs,
        )
        .selectExpr("owner", "n_words", f"inline(array({', '.join(structs)}))")
        .filter("shingle_0 IS NOT NULL")
    )


def _band_keys(runs: DataFrame, size: int, banding: BandingConfig) -> DataFrame:
    """Compute one LSH ``key`` per window and band. Each MinHash is min((a * shingle + b) mod 2^32), for an odd a."""
    rows = range(banding.rows_per_band)
    rand_bits = random.Random(0).getrandbits
    band_coefficients = [
        f"struct({', '.join(f'{rand_bits(32) | 1}L AS a_{row}, {rand_bits(32)}L AS b_{row}' for row in rows)})"
        for _ in range(banding.bands)
    ]

    def min_hash_expr(row: int) -> str:
        permuted = ", ".join(
            f"(a_{row} * shingle_{i} + b_{row}) & {2**32 - 1}" for i in range(size)
        )
        return f"least({permuted}, NULL)"

    key_expr = f"xxhash64(a_0, {', '.join(map(min_hash_expr, rows))}) AS key"
    return runs.selectExpr(
        "*", f"inline(array({', '.join(band_coefficients)}))"
    ).selectExpr("owner", key_expr)


def _template_shingles(
    templates: Sequence[LicenseTemplate], template_words: list[list[str]], length: int
) -> Column:
    """Build a literal array of each template's license and distinct shingles."""
    entries = [
        {
            "license": template.license,
            "shingles": sorted(
                {
                    " ".join(words[i : i + length])
                    for i in range(max(len(words) - length, 0) + 1)
                }
            ),
        }
        for template, words in zip(templates, template_words, strict=True)
    ]
    return _nested_literal(
        entries, "array<struct<license: string, shingles: array<string>>>"
    )


def _verify_candidates(
    templates: Column, words: Column, lengths: list[int], min_containment: float
) -> Column:
    """Return the ``templates`` that reach ``min_containment`` in ``words``, each with its shared shingles."""

    def build_shingles(tokens: Column, length: int) -> Column:
        starts = sequence(lit(1), greatest(F.size(tokens) - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start, length), " ")
        )

    def build_match(template: Column, shared: Column) -> Column:
        containment = F.size(shared) / F.size(template["shingles"])
        return struct(
            template["license"].alias("license"),
            containment.alias("containment"),
            shared.alias("shared"),
        )

    def score_templates(doc_shingles: Column) -> Column:
        return transform(
            templates,
            lambda tmpl: build_match(
                tmpl, array_intersect(tmpl["shingles"], doc_shingles)
            ),
        )

    all_shingles = let(
        words,
        lambda tokens: concat(*(build_shingles(tokens, length) for length in lengths)),
    )
    scored = let(
        array_intersect(all_shingles, flatten(templates["shingles"])), score_templates
    )
    return F.filter(scored, lambda match: match["containment"] >= min_containment)


def _best_per_license(matches: Column, min_overlap: float) -> Column:
    """Drop each match for which a higher-ranked match has the same license or ``min_overlap`` of its shingles."""

    def rank_key(match: Column) -> Column:
        return struct(
            match["containment"].alias("containment"),
            F.size(match["shared"]).alias("shared"),
        )

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = F.size(
            array_intersect(match["shared"], other["shared"])
        ) >= min_overlap * F.size(match["shared"])
        return (rank_key(other) > rank_key(match)) & (
            (other["license"] == match["license"]) | overlaps
        )

    best = let(
        matches,
        lambda arr: F.filter(
            arr, lambda match: ~exists(arr, lambda other: supersedes(other, match))
        ),
    )
    return sort_array(
        array_distinct(transform(best, lambda match: match.dropFields("shared")))
    )
