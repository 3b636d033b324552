"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import hashlib
import html
import math
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import tiktoken
import xxhash

from lakesmelt.llm.vocabulary import Vocabulary

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. A non-empty input of fewer than ``n`` words yields one shorter n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def render_dialogues(turns: list[tuple]) -> dict[tuple, tuple[str, list[str]]]:
    """Return the rendered dialogue and its loss span texts for each conversation and participant."""
    conversations = defaultdict(set)
    for conv_id, turn, speaker, text in turns:
        speaker, text = "unknown" if speaker is None else speaker, text or ""
        conversations[conv_id].add(
            (
                turn is None,
                turn or 0,
                zlib.crc32((speaker + text).encode()),
                speaker,
                text,
            )
        )
    dialogues = {}
    for conv_id, messages in conversations.items():
        for perspective in {message[3] for message in messages} - {"system", "tool"}:
            roles = {perspective: "assistant", "system": "system", "tool": "tool"}
            ordered = [
                (speaker, f"{text}<|im_end|>") for *_, speaker, text in sorted(messages)
            ]
            dialogue = "".join(
                f"<|im_start|>{roles.get(name, f'user name={name}')}\n{text}\n"
                for name, text in ordered
            )
            dialogues[conv_id, perspective] = dialogue, [
                text for name, text in ordered if name == perspective
            ]
    return dialogues


def contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, int, list[str]]:
    """Return the total word count, the contaminated word count and the IDs of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").translate(_LOWER)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        for ngram in build_ngrams(tokenize(item_text), window):
            item_ids_by_ngram[ngram].add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - length + 1):
            if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def find_nearest_neighbors(
    vectors: dict[int, list[float] | None], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query in quantized.keys() & query_ids:
        scores = [
            (sum(map(int.__mul__, quantized[query], quantized[other])), -other)
            for other in quantized.keys() - {query}
        ]
        rows += [
            (query, rank, -neg_id, score)
            for rank, (score, neg_id) in enumerate(sorted(scores)[::-1][:k], 1)
        ]
    return rows


def compute_containment_scores(templates: list[str], text: str | None) -> list[float]:
    """Return the fraction of each template's five-word shingles that occur in the text."""
    words, *template_tokens = (
        re.findall(r"[^\W_]+", raw_text.lower())
        for raw_text in (text or "", *templates)
    )
    shingles = {
        ngram
        for n in {min(len(tokens), 5) for tokens in template_tokens}
        for ngram in build_ngrams(words, n)
    }
    return [
        len(set(build_ngrams(tokens, 5)) & shingles) / len(set(build_ngrams(tokens, 5)))
        for tokens in template_tokens
    ]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_article_text(page: str | None) -> str:
    """Extract a page's text, assuming one ``<article>`` contains all of the content and no boilerplate."""
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", article[1] if article else "")
    )
    return "\n".join(filter(None, blocks))


def deduplicate_passages(texts: dict[int, str | None], window: int) -> list[tuple]:
    """Remove passages seen in earlier documents and return (ID, word count, removed count, remaining text) rows."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words = split_on_whitespace(texts[doc_id])
        ngrams = build_ngrams(words, window) if len(words) >= window else []
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(word for i, word in enumerate(words) if i not in removed),
            )
        )
        seen.update(ngrams)
    return rows


def build_tokenizer(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def apply_bpe_merges(piece: str, ranks: Mapping[bytes, int]) -> list[int]:
    tokens = [bytes([byte]) for byte in piece.encode()]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


def compute_simhash(text: str | None) -> int:
    shingles = build_ngrams(split_on_whitespace((text or "").translate(_LOWER)), 4)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking hashes within the given Hamming distance."""
    labels = {}
    for root in sorted(hashes):
        stack = [root] if labels.setdefault(root, root) == root else []
        while stack:
            current = hashes[stack.pop()]
            neighbors = [
                node
                for node in hashes
                if node not in labels
                and ((hashes[node] ^ current) % 2**64).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return labels
