"""Hamming distance search planning for 64-bit codes, using the generalised pigeonhole principle (Qin et al., 2018).

The bits are partitioned into m parts, and each part is assigned a threshold of at least -1 such that the
thresholds sum to d - m + 1. Any two codes within distance d are then within the threshold of at least one part.
This holds for any such allocation, so each code uses the one with the fewest estimated candidates: it skips
parts where its value is a hot key (threshold -1) and searches a larger radius in the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lakesmelt.llm.batches import slice_by_size

CODE_BITS = 64

# Each probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 50
# Maximum bits per histogram. Candidate estimates assume that a part's histograms are independent.
_HISTOGRAM_BITS = 12
_PROBE_BATCH_SIZE = 500_000


def bit_matrix(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant bit first."""
    return np.unpackbits(codes.astype("<i8").view(np.uint8), bitorder="little").reshape(
        -1, CODE_BITS
    )


def hamming_ball_size(width: int, radius: int) -> int:
    """Return the number of ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


def count_parts(n_codes: int, distance: int) -> int:
    """Return the lowest-cost part count that leaves a threshold budget to allocate. More codes need wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = CODE_BITS // n_parts
        n_probes = sum(
            hamming_ball_size(width, (distance + 1 + part) // n_parts - 1)
            for part in range(n_parts)
        )
        return n_probes * (PROBE_COST + n_codes / 2**width)

    return min(range(1, max(distance, 1) + 1), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, n_codes: int, n_parts: int) -> list[list[int]]:
    """Partition the bits into equal-width parts, greedily adding the bit most correlated with the current part.

    ``cooccurrence[i, j]`` is the number of codes with both bits set. Correlated bits have poor selectivity.
    Grouping them in one part lets the search skip them and keeps the other parts selective.
    """
    means = np.diag(cooccurrence) / n_codes
    scale = np.sqrt(np.outer(means * (1 - means), means * (1 - means)))
    covariance = cooccurrence / n_codes - np.outer(means, means)
    is_constant = np.diag(scale) == 0
    abs_corr = np.divide(
        abs(covariance),
        scale,
        out=np.outer(is_constant, is_constant).astype(float),
        where=scale > 0,
    )

    unassigned, parts = list(range(CODE_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, part or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        parts.append(part)
    return parts


def histogram_bits(part: Sequence[int]) -> list[tuple[int, ...]]:
    """Split a part's bits into groups, one per histogram."""
    return [
        tuple(group.tolist())
        for group in np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))
    ]


def project_bits(bits: np.ndarray, group: Sequence[int]) -> np.ndarray:
    """Pack the given columns of a bit matrix into one integer per row."""
    return bits[:, group] @ (1 << np.arange(len(group)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds with the minimum total cost, with one row per part and one column per code.

    ``costs[part, t + 1, code]`` is the cost of threshold t, for t from -1 to the distance d. The thresholds
    sum to d - m + 1, which is equivalent to allocating a budget of d + 1 units across the parts.
    """
    n_parts, n_options, n_codes = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_options)[:, None], (n_options, n_codes))
    ]
    for part_costs in costs[1:]:
        totals = [
            part_costs[: units + 1] + min_costs[units::-1] for units in range(n_options)
        ]
        min_costs = np.array([total.min(axis=0) for total in totals])
        choices.append(np.array([total.argmin(axis=0) for total in totals]))

    thresholds = np.empty((n_parts, n_codes), np.int64)
    remaining_units = np.full(n_codes, n_options - 1)
    for part in reversed(range(n_parts)):
        units = choices[part][remaining_units, np.arange(n_codes)]
        thresholds[part], remaining_units = units - 1, remaining_units - units
    return thresholds


@dataclass(frozen=True)
class SearchPlan:
    """A partitioning of the bits, with a histogram of code values for each group from ``histogram_bits``."""

    distance: int
    n_codes: int
    parts: Sequence[Sequence[int]]
    histograms: dict[tuple[int, ...], np.ndarray]

    def entries(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index entries as ``(keys, codes)`` arrays, one pair per part."""
        return ((codes & _bitmask(part), codes) for part in self.parts)

    def probes(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(keys, codes)`` arrays with the probe keys needed to find all codes within the search distance."""
        for part, thresholds in zip(self.parts, self.thresholds(codes), strict=True):
            for n_flips in range(thresholds.max(initial=-1) + 1):
                masks = np.array(
                    [_bitmask(bits) for bits in combinations(part, n_flips)], np.int64
                )
                queries = codes[thresholds >= n_flips]
                for batch in slice_by_size(
                    np.full(len(queries), len(masks)), _PROBE_BATCH_SIZE
                ):
                    yield (
                        queries[batch, None] & _bitmask(part) ^ masks
                    ).ravel(), np.repeat(queries[batch], len(masks))

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the search threshold for each part and code."""
        bits = bit_matrix(codes)
        radii = range(-1, self.distance + 1)
        n_probes = np.array(
            [
                [[hamming_ball_size(len(part), radius)] for radius in radii]
                for part in self.parts
            ],
            float,
        )
        return allocate_thresholds(
            np.array([self._candidates(part, bits) for part in self.parts])
            + PROBE_COST * n_probes
        )

    def _candidates(self, part: Sequence[int], bits: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates in this part for each threshold (starting at -1) and each code."""
        counts = np.zeros((self.distance + 1, len(bits)))
        counts[0] = self.n_codes
        for group in histogram_bits(part):
            fractions = self._shells(group)[:, project_bits(bits, group)]
            counts = np.array(
                [
                    (counts[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(len(fractions))
                ]
            )
        return np.vstack([np.zeros(len(bits)), np.cumsum(counts, axis=0)])

    def _shells(self, group: tuple[int, ...]) -> np.ndarray:
        """Return the fraction of codes at each exact Hamming distance from each value of the group's bits."""
        fractions = np.zeros((self.distance + 1, 1 << len(group)))
        fractions[0] = self.histograms[group] / self.n_codes
        for bit in range(len(group)):
            fractions[1:] += fractions[:-1, np.arange(fractions.shape[1]) ^ (1 << bit)]
        return fractions


def _bitmask(bits: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)
