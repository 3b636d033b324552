"""Expressions for parsing file URLs and detecting formats from file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

# Auto-detectable formats, highest precedence first, and the fallback when none is detected.
DETECTABLE_FORMATS = ("delta", "parquet", "json", "csv")
FALLBACK_FORMAT = "csv"
# The transaction log folder that identifies a Delta table.
DELTA_LOG = "_delta_log"
# Suffixes that Spark decompresses automatically, and alternative extensions for JSON Lines.
COMPRESSION_SUFFIXES = ("gz", "bz2", "zst")
JSON_ALIASES = ("jsonl", "ndjson")
# Non-splittable compression formats: a single task must read the entire file.
UNSPLITTABLE_SUFFIXES = ("gz", "zst")
# Data lake URLs have the form abfss://CONTAINER@ACCOUNT.HOST/PREFIX.
LAKE_SCHEME = "abfss://"
LAKE_URL_PATTERN = rf"(?s)\A{LAKE_SCHEME}([^/@.]+)@([^/@.]+)\.[^/]*/(.*)"


def strip_trailing_slashes(path: Column) -> Column:
    """Strip trailing slashes to normalize a folder path for comparison."""
    return rtrim(path, lit("/"))


def decode_url(url: Column) -> Column:
    """Percent-decode ``url``. Plus signs are preserved because they don't encode spaces in a path."""
    return url_decode(replace(url, lit("+"), lit("%2B")))


def file_name(url: Column) -> Column:
    """Return the part of ``url`` after the last slash."""
    return substring_index(url, "/", -1)


def parent_folder(url: Column) -> Column:
    """Return the part of ``url`` before the last slash, or an empty string if there is no slash."""
    return substring(url, 1, length(url) - length(file_name(url)) - 1)


def segment_count(path: Column) -> Column:
    """Count the slash-separated segments in ``path``, including empty ones."""
    return octet_length(path) - octet_length(replace(path, lit("/"))) + 1


def path_relative_to(url: Column, base_path: Column) -> Column:
    """Return ``url`` relative to ``base_path``, without the leading slash."""
    return substr(url, length(base_path) + 2)


def is_hidden(relative_path: Column) -> Column:
    """Return whether any path segment starts with ``_`` or a dot. Ingestion skips these files."""
    rooted_path = concat(lit("/"), relative_path)
    return rooted_path.contains("/_") | rooted_path.contains("/.")


def last_hidden_segment(path: Column) -> Column:
    """Return the one-based index of the last segment starting with ``_`` or a dot, or 0 if there is none."""
    prefix = regexp_extract(path, r"(?s)\A(?:.*/)?[_.]", 0)
    return when(is_hidden(path), segment_count(prefix)).otherwise(0)


def extension(name: Column) -> Column:
    """Return the lowercased file extension after the last dot, or null if there is none."""
    return when(
        name.contains(".") & ~name.endswith("."), lower(substring_index(name, ".", -1))
    )


def is_unsplittable(url: Column) -> Column:
    """Return whether the file's compression codec prevents Spark from splitting it across tasks."""
    return substring_index(url, ".", -1).isin(*UNSPLITTABLE_SUFFIXES)


def detectable_format_or_null(format_name: Column) -> Column:
    """Return ``format_name`` if it is an auto-detectable format, otherwise null."""
    return when(format_name.isin(*DETECTABLE_FORMATS), format_name)


def detect_file_format(name: Column) -> Column:
    """Detect the format from the file extension, ignoring one compression suffix. Return null if unrecognized."""
    extensions = "|".join(DETECTABLE_FORMATS + JSON_ALIASES)
    suffixes = "|".join(COMPRESSION_SUFFIXES)
    matched_extension = regexp_extract(
        lower(name), rf"\.({extensions})(?:\.(?:{suffixes}))?\z", 1
    )
    return nullif(
        regexp_replace(matched_extension, "|".join(JSON_ALIASES), "json"), lit("")
    )


def name_glob(format_name: str) -> str:
    """Build a glob matching the file names that ``detect_file_format`` classifies as ``format_name``."""

    def make_case_insensitive(text: str) -> str:
        return "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char for char in text
        )

    extensions = (
        (format_name, *JSON_ALIASES) if format_name == "json" else (format_name,)
    )
    suffixes = ("", *(f".{suffix}" for suffix in COMPRESSION_SUFFIXES))
    return (
        "*.{"
        + ",".join(
            make_case_insensitive(ext + suffix)
            for ext in extensions
            for suffix in suffixes
        )
        + "}"
    )
