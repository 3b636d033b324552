"""Character n-gram extraction and interpolated Kneser-Ney language models backed by sorted hash arrays."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lakesmelt.llm.batches import counts_to_offsets, concat_ranges

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)


def _hashes(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of code points."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    Letters are lowercased. Each run of other characters, and the end of each text, becomes a single space.
    """

    distinct: np.ndarray
    """The distinct n-grams, one row of code points each."""
    occurrences: np.ndarray
    """Index into ``distinct`` of the n-gram ending at each character, concatenated across texts."""
    lengths: np.ndarray
    """The normalized character count of each text, or 0 if it has no letters."""

    @classmethod
    def of(cls, texts: list[bytes], order: int) -> NGrams:
        """Extract n-grams from one or more UTF-8 texts."""
        padded = [
            f"{' ' * (order - 1)}{text.decode(errors='replace')} " for text in texts
        ]
        sizes = np.array([len(text) for text in padded])
        starts = counts_to_offsets(sizes)[:-1]
        code_points, is_letter = _normalize_code_points(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )

        in_word = code_points != _SPACE
        is_ngram_end = (in_word | np.roll(in_word, 1)) & np.repeat(
            np.logical_or.reduceat(is_letter, starts), sizes
        )
        keep_mask = is_ngram_end.copy()
        keep_mask[concat_ranges(starts, np.full(len(starts), order - 1))] = True
        lengths = np.add.reduceat(is_ngram_end, starts, dtype=np.int64)
        if not lengths.any():
            return cls(np.empty((0, order), np.uint32), np.empty(0, np.intp), lengths)

        windows = sliding_window_view(code_points[keep_mask], order)
        window_indices = np.flatnonzero(is_ngram_end[keep_mask][order - 1 :])
        encoded = pa.array(_hashes(windows)[window_indices]).dictionary_encode()
        occurrences = encoded.indices.to_numpy().astype(np.intp)
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[occurrences] = window_indices
        return cls(windows[unique_indices], occurrences, lengths)


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and combining marks and replace the rest with spaces. Also return a letter mask."""
    is_present = np.zeros(int(code_points.max()) + 1, bool)
    is_present[code_points] = True
    normalized = np.full(len(is_present), _SPACE, np.uint32)
    is_letter = np.zeros(len(is_present), bool)
    for code_point in np.flatnonzero(is_present).tolist():
        character = chr(code_point)
        if unicodedata.category(character)[0] in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(character.lower()[0]),
                character.isalpha(),
            )
    return normalized.take(code_points), is_letter.take(code_points)


@dataclass(frozen=True)
class HashArray:
    """A map from hashes to numbers, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing ones."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class NGramLevel:
    """Discounted probabilities and backoff weights for one n-gram order.

    P(c | context) = discounted[context c] + left_over[context] * P(c | shorter context).
    """

    discounted: HashArray
    left_over: HashArray

    @classmethod
    def of(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
        discount: float,
    ) -> NGramLevel:
        """Build a level from the retained n-grams. ``context_totals`` holds their context counts before pruning.

        The probability mass of pruned n-grams is added to the backoff weight, so probabilities still sum to one.
        """
        contexts, unique_indices, context_ids = np.unique(
            _hashes(ngrams[:, :-1]), return_index=True, return_inverse=True
        )
        hashes = _hashes(ngrams)
        sort_order = np.argsort(hashes)
        discounted = ((counts - discount) / context_totals).astype(np.float32)
        backoff_mass = (
            context_totals[unique_indices]
            - np.bincount(context_ids, counts)
            + discount * np.bincount(context_ids)
        )
        backoff_weights = (backoff_mass / context_totals[unique_indices]).astype(
            np.float32
        )
        return cls(
            HashArray(hashes[sort_order], discounted[sort_order]),
            HashArray(contexts, backoff_weights),
        )


CharacterModel = Sequence[NGramLevel]
"""Model levels in increasing n-gram order, starting with unigrams."""


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate the discount as n1 / (n1 + 2 n2) (Chen and Goodman, 1998).

    ``n1`` and ``n2`` are the numbers of n-grams seen exactly once and exactly twice.
    """
    return max(n1, 1) / (max(n1, 1) + 2 * max(n2, 1))


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit an unpruned language model in memory from distinct n-grams and their counts.

    Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        _, context_ids = np.unique(_hashes(ngrams[:, :-1]), return_inverse=True)
        levels.append(
            NGramLevel.of(
                ngrams, counts, np.bincount(context_ids, counts)[context_ids], discount
            )
        )

        _, unique_indices, counts = np.unique(
            _hashes(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[unique_indices, 1:]
    return levels[::-1]


def cross_entropies(models: Sequence[CharacterModel], ngrams: NGrams) -> np.ndarray:
    """Return cross-entropies in bits per character, with shape (n_texts, n_models). Texts without letters score 0."""
    # All models look up the same hashes, so deduplicate and sort them once for faster lookups.
    suffixes = [
        ngrams.distinct[:, -length:]
        for length in range(1, ngrams.distinct.shape[1] + 1)
    ]
    lookups = [
        [
            np.unique(_hashes(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    nonempty_indices = np.flatnonzero(ngrams.lengths)
    starts = counts_to_offsets(ngrams.lengths)[nonempty_indices]

    entropies = np.zeros((len(ngrams.lengths), len(models)))
    for model_index, model in enumerate(models):
        probability = _UNIFORM_PROBABILITY
        for level, ((hashes, hash_ids), (contexts, context_ids)) in zip(
            model, lookups, strict=True
        ):
            backoff_weights = level.left_over.get(contexts, 1.0)[context_ids].astype(
                np.float64
            )
            probability = (
                level.discounted.get(hashes, 0.0)[hash_ids]
                + backoff_weights * probability
            )
        bits = -np.log2(probability)
        entropies[nonempty_indices, model_index] = (
            np.add.reduceat(bits.take(ngrams.occurrences), starts)
            / ngrams.lengths[nonempty_indices]
        )
    return entropies
