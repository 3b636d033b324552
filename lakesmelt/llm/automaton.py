"""An Aho-Corasick automaton stored in flat arrays, for vocabulary-sized alphabets.

Each transition is a binary search over the edges, so its cost is nearly independent of a state's out-degree.
"""

from __future__ import annotations

import math

import numpy as np

ROOT_STATE = 0

# Length of each lane in a vectorised scan, as a multiple of the longest pattern's length.
_LANE_DEPTHS = 12


class Automaton:
    """Matches the non-empty patterns ``symbols[start : start + length]``. Symbols must be less than ``n_symbols``.

    States are numbered in breadth-first order. ``finals`` holds the final state of each pattern.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        n_symbols: int,
    ) -> None:
        self._n_symbols = n_symbols
        self._depth = int(lengths.max(initial=1))
        self.finals = np.zeros(len(starts), np.int32)
        levels = []
        n_states = 1
        for depth in range(self._depth):
            active = np.flatnonzero(lengths > depth)
            edges, edge_indices = np.unique_inverse(
                self._edge(self.finals[active], symbols[starts[active] + depth])
            )
            self.finals[active] = n_states + edge_indices
            levels.append(edges)
            n_states += len(edges)

        # A state's id is the index of its incoming edge.
        self._edges = np.concatenate([[-1], *levels])
        self._level_starts = np.cumsum([1, *map(len, levels)])
        self._after_root = np.zeros(n_symbols, np.int32)
        self._after_root[levels[0]] = np.arange(*self._level_starts[:2])
        del levels
        self._link_suffixes()

    def scan(self, symbols: np.ndarray, reset_positions: np.ndarray) -> np.ndarray:
        """Return the final state of the longest pattern ending at each symbol, or ``ROOT_STATE`` if there is none.

        Matches never cross ``reset_positions``. A state depends on no more symbols than the longest pattern has,
        so the input is split into lanes that overlap enough to cover it, and all lanes advance in lockstep.
        """
        overlap = self._depth - 1
        width = _LANE_DEPTHS * self._depth
        n_lanes = math.ceil(len(symbols) / width)
        padded = np.pad(symbols, (overlap, n_lanes * width - len(symbols)))
        keep_state = np.ones(len(padded) + 1, bool)
        keep_state[overlap] = keep_state[overlap + reset_positions] = False

        states = np.zeros(n_lanes, np.int32)
        state_history = np.empty((overlap + width, n_lanes), np.int32)
        for step in range(overlap + width):
            lanes = slice(step, step + n_lanes * width, width)
            states = state_history[step] = self._step(
                states * keep_state[lanes], padded[lanes]
            )
        return self._longest_match[state_history[overlap:].T.ravel()[: len(symbols)]]

    def lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the depth of each state: the number of symbols on its path from the root."""
        return np.searchsorted(self._level_starts, states, side="right")

    def with_suffixes(self, final_states: np.ndarray) -> np.ndarray:
        """Return the distinct final states of the given matches and of all patterns that are their suffixes."""
        matches = [np.unique(final_states)]
        while matches[-1].any():
            matches.append(np.unique(self._longest_match[self._fallback[matches[-1]]]))
        return np.setdiff1d(np.concatenate(matches), [ROOT_STATE])

    def _edge(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_symbols + symbols

    def _link_suffixes(self) -> None:
        """Compute each state's failure link and longest matching pattern, level by level."""
        self._fallback, self._longest_match = np.zeros((2, len(self._edges)), np.int32)
        self._longest_match[self.finals] = self.finals
        for level in map(slice, self._level_starts[1:], self._level_starts[2:]):
            parents, symbols = np.divmod(self._edges[level], self._n_symbols)
            self._fallback[level] = self._step(self._fallback[parents], symbols)
            suffix_matches = self._longest_match[self._fallback[level]]
            self._longest_match[level] = np.maximum(
                self._longest_match[level], suffix_matches
            )

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until a matching edge is found."""
        next_states = self._after_root[symbols]
        pending = np.flatnonzero(states)
        states = states[pending]
        while len(pending):
            edge_keys = self._edge(states, symbols[pending])
            edge_indices = np.searchsorted(self._edges, edge_keys, side="right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            states = self._fallback[states]
            next_states[pending[has_edge]] = edge_indices[has_edge]
            is_unresolved = ~has_edge & (states != ROOT_STATE)
            pending = pending[is_unresolved]
            states = states[is_unresolved]
        return next_states
