"""Brute-force DuckDB SQL versions of some queries, used as reference implementations in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_positions_sql(words_expr: str) -> str:
    """Build a query that returns one row per word of each document, with its 1-based position as ``place``."""
    return f"""
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1)::BIGINT AS place
    FROM (SELECT doc_id, {words_expr} AS words FROM documents)
    """


def _ngram_sql(length: int) -> str:
    """Build a window expression for the n-gram of up to ``length`` words that starts at the current word."""
    return f"list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"


BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_word_positions_sql(_LOWERCASE_WORDS_SQL)}), windows AS (
    SELECT item_id, unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda n: words[n + 1 : n + 10])) AS run
    FROM (SELECT item_id, {_LOWERCASE_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM (SELECT *, {_ngram_sql(10)} AS ahead FROM words) JOIN windows ON word = run[1] AND ahead[1 : len(run)] = run
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM occurrences GROUP BY 1
)
SELECT doc_id, len({_LOWERCASE_WORDS_SQL}) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN found USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: try_cast(floor(256 * x::DOUBLE) AS BIGINT)) AS steps
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum(list_transform(query.steps, lambda x, n: x * other.steps[n])), 0)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATED_PASSAGES = f"""
WITH words AS ({_word_positions_sql(_WHITESPACE_WORDS_SQL)}), windows AS (
    SELECT *, len(run) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated
    FROM (SELECT *, {_ngram_sql(50)} AS run FROM words)
), judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
"""
