"""Align the HTML trees of multiple pages using simple tree matching (Yang, 1991).

Pages are matched one at a time against a template tree, and each unmatched block adds a new template node.
Blocks with the same structural role on different pages end up mapped to the same node.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from lakesmelt.llm.html_tree import Block

# These limits bound memory use while keeping the matching exact: larger dynamic programming tables are
# split in half, and matches evicted from the cache are recomputed.
_TABLE_CELLS = 4_000_000
_KNOWN_MATCHINGS = 200_000


@dataclass(eq=False)
class TemplateNode:
    """A node in the shared page template, with statistics on the content mapped to it."""

    tag: str
    style: str
    shape: int
    """Structural hash, equal to that of a block matching this node and its entire subtree."""
    children: list[TemplateNode] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)
    """Number of pages on which each text appears at this node."""
    chars: float = 0
    link_chars: float = 0


class TreeMatch(NamedTuple):
    """The optimal alignment of a block with a template node."""

    weight: int
    """One point for each pair of nodes with the same tag, plus one if their styles also match."""
    children: dict[int, tuple[int, TreeMatch]]
    """Maps the index of each matched child block to the template child's index and their subtree match."""


MatchCache = dict[tuple[int, int], TreeMatch]
"""Matches keyed by template node shape and block shape, which fully determine the result."""


def align_pages(pages: list[Block]) -> dict[Block, TemplateNode]:
    """Map every block of every page to its template node."""
    template = TemplateNode("body", "", 0)
    node_by_block = {}
    cache = {}
    for page in pages:
        _merge_into_template(
            template, page, match(template, page, cache), node_by_block
        )
    update_template_stats(node_by_block, [[page] for page in pages])
    return node_by_block


def update_template_stats(
    node_by_block: dict[Block, TemplateNode], page_groups: list[list[Block]]
) -> None:
    """Recompute each template node's content statistics, counting each group of pages as a single page."""
    for node in set(node_by_block.values()):
        node.pages, node.texts, node.chars, node.link_chars = 0, Counter(), 0, 0
    for group in page_groups:
        blocks_by_node = defaultdict(list)
        for page in group:
            for block in page.walk():
                blocks_by_node[node_by_block[block]].append(block)
        for node, blocks in blocks_by_node.items():
            node.pages += 1
            if texts := [text for block in blocks for text in block.texts]:
                node.texts.update(set(texts))
                node.chars += sum(map(len, texts)) / len(blocks)
                node.link_chars += sum(block.link_chars for block in blocks) / len(
                    blocks
                )


def match(
    node: TemplateNode, block: Block, cache: MatchCache | None = None
) -> TreeMatch:
    """Find the maximum-weight matching of same-tag nodes that preserves parent links and sibling order."""
    if node.tag != block.tag:
        return TreeMatch(0, {})
    weight = 1 + (node.style == block.style)
    if not (node.children and block.children):
        return TreeMatch(weight, {})
    cache, cache_key = {} if cache is None else cache, (node.shape, block.shape)
    if cache_key not in cache:
        pairs = {
            column: (row, match(node.children[row], block.children[column], cache))
            for row, column in _match_siblings(node.children, block.children, cache)
        }
        if len(cache) >= _KNOWN_MATCHINGS:
            cache.clear()
        cache[cache_key] = TreeMatch(
            weight + sum(child_match.weight for _, child_match in pairs.values()), pairs
        )
    return cache[cache_key]


def _match_siblings(
    nodes: list[TemplateNode], blocks: list[Block], cache: MatchCache
) -> list[tuple[int, int]]:
    """Return the index pairs of the maximum-weight matching between two sibling lists."""
    # Pairing a common prefix or suffix of identically shaped siblings is always optimal.
    n_prefix = _count_matching_prefix(nodes, blocks)
    n_suffix = _count_matching_prefix(nodes[n_prefix:][::-1], blocks[n_prefix:][::-1])
    pairs = [(i, i) for i in range(n_prefix)] + [
        (len(nodes) - i, len(blocks) - i) for i in range(1, n_suffix + 1)
    ]
    nodes, blocks = (
        nodes[n_prefix : len(nodes) - n_suffix],
        blocks[n_prefix : len(blocks) - n_suffix],
    )
    if not (nodes and blocks):
        return pairs

    (distinct_nodes, rows), (distinct_blocks, columns) = _deduplicate_by_shape(
        nodes
    ), _deduplicate_by_shape(blocks)
    weights = np.empty((len(distinct_nodes), len(distinct_blocks)), np.int32)
    for row, node in enumerate(distinct_nodes):
        weights[row] = [match(node, block, cache).weight for block in distinct_blocks]
    return pairs + [
        (n_prefix + i, n_prefix + j)
        for i, j in _find_max_weight_alignment(weights, rows, columns)
    ]


def _count_matching_prefix(nodes: list[TemplateNode], blocks: list[Block]) -> int:
    mismatches = (
        i
        for i, (node, block) in enumerate(zip(nodes, blocks, strict=False))
        if node.shape != block.shape
    )
    return next(mismatches, min(len(nodes), len(blocks)))


def _deduplicate_by_shape[Node: (TemplateNode, Block)](
    nodes: list[Node],
) -> tuple[list[Node], np.ndarray]:
    """Return one node per distinct shape, and each input node's index into that list."""
    node_by_shape = {node.shape: node for node in nodes}
    index_by_shape = {shape: i for i, shape in enumerate(node_by_shape)}
    return list(node_by_shape.values()), np.array(
        [index_by_shape[node.shape] for node in nodes]
    )


def _find_max_weight_alignment(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> list[tuple[int, int]]:
    """Return the order-preserving index pairs into ``rows`` and ``columns`` that maximize the sum of ``weights``."""
    if len(rows) > 1 and len(rows) * len(columns) > _TABLE_CELLS:
        # Find where the optimal path crosses the middle row, then solve each half separately (Hirschberg, 1975).
        mid = len(rows) // 2
        (forward_scores,) = deque(
            _iter_alignment_scores(weights, rows[:mid], columns), maxlen=1
        )
        (backward_scores,) = deque(
            _iter_alignment_scores(weights, rows[mid:][::-1], columns[::-1]), maxlen=1
        )
        split = int(np.argmax(forward_scores + backward_scores[::-1]))
        upper_pairs = _find_max_weight_alignment(weights, rows[:mid], columns[:split])
        lower_pairs = _find_max_weight_alignment(weights, rows[mid:], columns[split:])
        return upper_pairs + [
            (mid + row, split + column) for row, column in lower_pairs
        ]

    scores = list(_iter_alignment_scores(weights, rows, columns))
    pairs, row, column = [], len(rows), len(columns)
    while row and column:
        if scores[row][column] == scores[row - 1][column]:
            row -= 1
        elif scores[row][column] == scores[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs.append((row, column))
    return pairs


def _iter_alignment_scores(
    weights: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Iterator[np.ndarray]:
    """For each prefix of ``rows``, yield its best score against every prefix of ``columns``, including empty ones."""
    scores = np.zeros(len(columns) + 1, np.int32)
    yield scores
    for row in rows:
        next_scores = scores.copy()
        np.maximum(
            scores[1:], scores[:-1] + weights[row].take(columns), out=next_scores[1:]
        )
        scores = np.maximum.accumulate(next_scores)
        yield scores


def _merge_into_template(
    node: TemplateNode,
    block: Block,
    matching: TreeMatch,
    node_by_block: dict[Block, TemplateNode],
) -> None:
    node_by_block[block] = node
    merged, n_consumed = [], 0
    for i, child in enumerate(block.children):
        if i in matching.children:
            node_index, child_match = matching.children[i]
            merged += node.children[n_consumed : node_index + 1]
            n_consumed = node_index + 1
        else:
            child_match = TreeMatch(0, {})
            merged.append(TemplateNode(child.tag, child.style, child.shape))
        _merge_into_template(merged[-1], child, child_match, node_by_block)
    node.children = merged + node.children[n_consumed:]
    node.shape = hash((node.tag, node.style, *(child.shape for child in node.children)))
