"""Tests comparing the pattern-matching automaton with a brute-force search."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesmelt.llm.automaton import Automaton
from lakesmelt.llm.batches import counts_to_offsets

_SYMBOL = st.integers(0, 2)


def _flatten_with_offsets(seqs: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [symbol for seq in seqs for symbol in seq], np.int32
    ), counts_to_offsets([len(seq) for seq in seqs])


@settings(deadline=None, max_examples=300)
@given(
    patterns=st.lists(st.lists(_SYMBOL, min_size=1, max_size=5), max_size=12),
    texts=st.lists(st.lists(_SYMBOL, max_size=30).map(lambda seq: seq * 4), max_size=4),
)
def test_finds_all_matches_across_lanes_but_not_across_texts(patterns, texts):
    symbols, offsets = _flatten_with_offsets(patterns)
    automaton = Automaton(symbols, offsets[:-1], np.diff(offsets), n_symbols=3)
    matches = automaton.scan(*_flatten_with_offsets(texts))

    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    for match, prefix in zip(matches[:, None], prefixes, strict=True):
        expected_ids = [
            i
            for i, pattern in enumerate(patterns)
            if prefix[-len(pattern) :] == pattern
        ]
        assert automaton.with_suffixes(match).tolist() == sorted(
            set(automaton.finals[expected_ids])
        )
        assert automaton.lengths(match) == max(
            (len(patterns[i]) for i in expected_ids), default=0
        )


def test_transitions_do_not_collide_with_large_alphabet():
    symbols = np.random.default_rng(0).permutation(200_000).astype(np.int32)
    starts = np.arange(0, len(symbols), 4)
    automaton = Automaton(
        symbols, starts, np.full(len(starts), 4), n_symbols=len(symbols)
    )
    assert np.array_equal(
        np.flatnonzero(automaton.scan(symbols, starts[:1])), starts + 3
    )
    assert not automaton.scan(symbols[::-1], starts[:1]).any()
