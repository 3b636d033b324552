"""PII detection and redaction using only built-in DataFrame functions, without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum filters
them, and nearby context words raise or lower their confidence score.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from lakesmelt.llm.expressions import column, let, prefix_scan

CONTEXT_CHARS = 40
CUE_BONUS = 0.3
COUNTER_CUE_PENALTY = 0.2
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type."""

    kind: str
    pattern: str
    """A Java regex that must not match the empty string. Its leftmost non-overlapping matches are the candidates."""
    score: float
    """The base confidence score of a valid match, before adjusting for context words."""
    cues: str
    """Context words, separated by ``|``, that raise the score."""
    counter_cues: str
    """Context words that lower the score because they suggest a non-PII value in the same format."""
    confirm: Callable[[Column], Column] = isnotnull
    """Predicate that validates a match. Invalid matches are dropped, and their substrings are not retried."""


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check that ``number`` has 12 to 19 digits and ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    total = aggregate(
        transform(split(reverse(_extract_digits(number)), ""), weight_digit),
        lit(0),
        lambda a, b: a + b,
    )
    return length(_extract_digits(number)).between(12, 19) & (total % 10 == 0)


def passes_mod_97(iban: Column) -> Column:
    """Check that ``iban`` has 15 to 34 characters and a mod-97 remainder of 1, as required by ISO 13616."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _has_valid_octets(address: Column) -> Column:
    return forall(split(address, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_valid_phone_length(number: Column) -> Column:
    return length(_extract_digits(number)).between(9, 15)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(?:000|666|9)|-00-|0000$")


_CARD_CUES = (
    "card|credit|debit|visa|mastercard|amex|cvv|expires|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CUES = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
_NON_PII_CUES = "order|invoice|serial|tracking|isbn|sku|part|ticket"
_FULL_CARD_PATTERN = "(?:[0-9]{13,19}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long alphanumeric runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        "email|mail|contact|write|courriel|correo",
        "placeholder|dummy",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "ip|ipv4|address|host|server|client|login",
        "version|release|build|section|chapter",
        _has_valid_octets,
    ),
    Recognizer(
        "card", "[0-9](?:[ -]?[0-9])++", 0.7, _CARD_CUES, _NON_PII_CUES, passes_luhn
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CUES,
        _NON_PII_CUES,
        _has_valid_phone_length,
    ),
)
"""High-confidence recognizers whose matches reach ``MIN_SCORE`` regardless of context."""

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
        _NON_PII_CUES,
        passes_mod_97,
    ),
    # Card numbers adjacent to other digits, such as an expiry date, which the plain "card" recognizer misses.
    Recognizer(
        "card_in_run",
        f"(?<![0-9])(?:{_FULL_CARD_PATTERN}(?=[ -][0-9])|(?<=[0-9][ -]){_FULL_CARD_PATTERN}(?![0-9]))",
        0.5,
        _CARD_CUES,
        _NON_PII_CUES,
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        "ssn|social security|taxpayer",
        _NON_PII_CUES,
        _is_valid_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        0.3,
        _PHONE_CUES,
        _NON_PII_CUES,
    ),
)


def find_pii(
    docs: DataFrame,
    *,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    output_col: str = "pii",
) -> DataFrame:
    """Add the PII spans detected in each text as an array of (``kind``, ``start``, ``end``, ``score``) structs.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by recognizer order, and
    spans of different kinds may overlap. Null and empty texts get an empty array. All input rows and columns
    are preserved, including duplicate rows. An existing ``output_col`` is overwritten.
    """
    return docs.withColumn(
        output_col,
        _find_pii_spans(column(text_col).cast("string"), recognizers, min_score),
    )


def redact_pii(
    docs: DataFrame,
    *,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without PII
    and all other columns are left unchanged.
    """
    text = column(text_col).cast("string")

    def redact_text(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], greatest)
        redacted = let(
            split(text, ""),
            lambda chars: let(max_ends, lambda ends: _redact_spans(chars, spans, ends)),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        text_col, let(_find_pii_spans(text, recognizers, min_score), redact_text)
    )


def _redact_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
    """Redact ``spans``, given the running maximum of their ends. Slices an array to avoid rescanning a string."""

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars, start + 1, end - start), "")

    def build_segment(span: Column, i: Column) -> Column:
        prev_end = coalesce(get(max_ends, i - 1), lit(0))
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        return when(
            span["start"] >= prev_end,
            concat(slice_text(prev_end, span["start"]), placeholder),
        )

    return concat(
        array_join(transform(spans, build_segment), ""),
        slice_text(array_max(max_ends), size(chars)),
    )


def _find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    text = coalesce(text, lit(""))
    spans = sort_array(
        concat(*(_find_valid_spans(text, rec, i) for i, rec in enumerate(recognizers)))
    )
    confident_spans = F.filter(spans, lambda span: span["score"] >= min_score)
    fields = ("kind", "start", "end", "score")
    return transform(
        confident_spans,
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )


def _find_valid_spans(
    text: Column, recognizer: Recognizer, recognizer_idx: int
) -> Column:
    """Return one recognizer's valid spans. Offsets are cumulative lengths of the matches and the gaps between them."""

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context = concat_ws(
            " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
        )
        return struct(
            (end - length(match)).alias("start"),
            lit(recognizer_idx).alias("place"),
            end.alias("end"),
            lit(recognizer.kind).alias("kind"),
            _compute_confidence_score(context, recognizer).alias("score"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: transform(
                matches,
                lambda match, i: when(
                    recognizer.confirm(match),
                    build_span(match, ends[i], gaps[i], gaps[i + 1]),
                ),
            ),
        )

    def build_valid_spans(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(
            size(matches) > 0, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_valid_spans)


def _compute_confidence_score(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    adjustment = CUE_BONUS * contains_any(
        recognizer.cues
    ) - COUNTER_CUE_PENALTY * contains_any(recognizer.counter_cues)
    return F.round(least(recognizer.score + adjustment, lit(1.0)), 2)
