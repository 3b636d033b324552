"""Main-text extraction by wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size, and the trees in each cohort are aligned.
Text that is constant across pages belongs to the site template. Slots with variable text are content,
and the article is the region with the most variable prose. Menus, ads and comments can also vary;
they are detected by their position outside that region, their link density or their markup.
Pages with the same article are counted once, so duplicated content is not misclassified as template text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping
from itertools import combinations, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StringType

from lakesmelt.llm.batches import map_texts
from lakesmelt.llm.expressions import column
from lakesmelt.llm.html_tree import (
    PROSE_TAGS,
    TEXT_TAG,
    Block,
    serialize_tree,
    parse,
    deserialize_tree,
)
from lakesmelt.llm.tree_matching import TemplateNode, align_pages, update_template_stats
from lakesmelt.operators.skew import lookup_join

_HOST_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Text is classified as template if this fraction of distinct articles has it in the same slot. Text inside an
# article also needs a minimum page count, since two articles can share an opening line or a code snippet.
_TEMPLATE_THRESHOLD = 0.8
_MIN_PAGES_FOR_PROSE = 4

# Article scoring: the weight of template text, and the boost for blocks with a title or article markup.
_TEMPLATE_WEIGHT = 0.05
_TITLE_BOOST = 4

# Pages are near-duplicates if they share more than this fraction of their article text.
_NEAR_DUPLICATE_THRESHOLD = 2 / 3

# Number of words per shingle when comparing articles.
_SHINGLE_WORDS = 3

# Tags that can be part of an article but never its root.
_FRAGMENT_TAGS = PROSE_TAGS | {
    "dl",
    "figure",
    "ol",
    "table",
    "tbody",
    "thead",
    "tr",
    "ul",
}


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 64,
) -> DataFrame:
    """Return the ID, URL and extracted main ``text`` of each page.

    The text has one line per article block, with character references decoded and whitespace collapsed;
    ``<br>`` ends a block. Each page is aligned with about ``cohort_pages`` others from the same host (or all
    of them if there are fewer), so large hosts are distributed across many tasks.

    Null pages, empty pages and pages without an article produce an empty string. Malformed HTML is parsed on a
    best-effort basis. Pages without a URL are grouped as one host. Single-page hosts have no template. Duplicate
    rows and near-duplicates (the same article with different menus, ads or minor edits) are all extracted,
    but count once in the template statistics. Other columns are ignored.
    """
    host = lower(
        regexp_extract(
            coalesce(column(url_col).cast("string"), lit("")), _HOST_PATTERN, 1
        )
    )
    pages_df = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        column(html_col).alias("html"),
        host.alias("host"),
    )
    large_hosts_df = (
        pages_df.groupBy("host")
        .agg(ceil(F.count("*") / cohort_pages).alias("cohorts"))
        .filter("cohorts > 1")
    )
    trees_df = (
        lookup_join(pages_df, large_hosts_df, ["host"], "id, url", "left")
        .withColumn(
            "tree", map_texts(col("html"), _parse_and_serialize_pages, "binary")
        )
        .withColumn(
            "cohort", pmod(xxhash64("id", "url", "tree"), coalesce("cohorts", lit(1)))
        )
        .select("id", "url", "host", "cohort", "tree")
    )
    schema = trees_df.select("id", "url").schema.add("text", StringType())
    return (
        trees_df.groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, schema)
        .toDF(id_col, url_col, "text")
    )


def _parse_and_serialize_pages(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [serialize_tree(parse(html.decode("utf-8-sig", "replace"))) for html in pages],
        pa.binary(),
    )


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    serialized_trees = cohort["tree"].to_pylist()
    trees = {tree: deserialize_tree(tree) for tree in sorted(set(serialized_trees))}
    template = SiteTemplate(list(trees.values()))
    texts = {tree: template.main_text(page) for tree, page in trees.items()}
    return cohort.select(["id", "url"]).append_column(
        "text", pa.array([texts[tree] for tree in serialized_trees], pa.string())
    )


Path = tuple[Block, ...]
"""The path from the root to a block, inclusive."""


class SiteTemplate:
    """A template learned from one site's pages, used to identify shared text and locate articles."""

    def __init__(self, pages: list[Block]) -> None:
        self._slots = align_pages(pages)
        # Fit on exact-duplicate groups to roughly locate the articles, then use those to find more duplicates.
        # A page without text has no article, so it is never treated as a duplicate.
        exact_groups = _group_exact_duplicates(
            {page: tuple(_non_boilerplate_texts(page)) or page for page in pages}
        )
        self._learn(exact_groups)
        if (
            self._has_recurring_text()
            and (article_groups := self._by_article(pages)) != exact_groups
        ):
            self._learn(article_groups)

    def main_text(self, page: Block) -> str:
        """Extract the article text from one of the pages used to build this template."""
        leaves = self._leaves(page)
        if not leaves:
            return ""
        region = self._article(page)
        article_leaves = self._leaves(page, region)
        if not region[-1].holds("h1"):
            preceding_leaves = takewhile(
                lambda path: path[: len(region)] != region, leaves
            )
            article_leaves[:0] = [
                path
                for path in preceding_leaves
                if path[-1].tag == "h1" and self._varying(path)
            ][-1:]

        slot = self._slots[region[-1]]
        is_duplicate = (
            _has_title_or_article_markup(region)
            and self._template_chars[slot]
            > _NEAR_DUPLICATE_THRESHOLD * self._chars[slot]
        )
        return "\n".join(
            text
            for path in article_leaves
            for text in (path[-1].texts if is_duplicate else self._varying(path))
        )

    def _learn(self, groups: list[list[Block]]) -> None:
        """Compute template statistics, weighting each group of duplicates as one page."""
        update_template_stats(self._slots, groups)
        self._n_articles = len(groups)
        self._paths = {
            page: list(self._readable((page,))) for group in groups for page in group
        }
        self._prose: dict[TemplateNode, float] = defaultdict(float)
        self._chars: dict[TemplateNode, float] = defaultdict(float)
        self._template_chars: dict[TemplateNode, float] = defaultdict(float)
        for group in groups:
            for page in group:
                for leaf in self._leaves(page):
                    self._credit(leaf, 1 / len(group))

    def _has_recurring_text(self) -> bool:
        """Return whether any text repeats within a slot. If not, no grouping of pages can produce template text."""
        slots = {
            self._slots[path[-1]] for paths in self._paths.values() for path in paths
        }
        return any(count > 1 for slot in slots for count in slot.texts.values())

    def _by_article(self, pages: list[Block]) -> list[list[Block]]:
        """Group pages by article. Near-duplicate matching requires a title or article markup."""
        titled_texts, untitled_texts = {}, {}
        for page in pages:
            region = self._article(page) if self._leaves(page) else (page,)
            texts = tuple(
                text for leaf in self._leaves(page, region) for text in leaf[-1].texts
            )
            (
                titled_texts
                if texts and _has_title_or_article_markup(region)
                else untitled_texts
            )[page] = (texts or page)
        groups = _group_near_duplicates(titled_texts)
        if 1 < len(groups) < len(titled_texts) and (
            common_texts := set.intersection(*map(set, titled_texts.values()))
        ):
            # Drop text shared by all articles so that short ones are not falsely matched as duplicates.
            filtered_texts = {
                page: tuple(text for text in texts if text not in common_texts)
                for page, texts in titled_texts.items()
            }
            groups = _group_near_duplicates(filtered_texts)
        return groups + _group_exact_duplicates(untitled_texts)

    def _leaves(self, page: Block, region: Path = ()) -> list[Path]:
        """Return paths to the page's readable text blocks, optionally restricted to ``region``."""
        return [
            path
            for path in self._paths[page]
            if path[-1].texts and path[: len(region)] == region
        ]

    def _readable(self, path: Path) -> Iterator[Path]:
        """Yield ``path`` and its descendants, skipping boilerplate and slots with high link density."""
        block, slot = path[-1], self._slots[path[-1]]
        if not block.furniture and (
            2 * slot.link_chars <= slot.chars or block.tag == "h1"
        ):
            yield path
            for child in block.children:
                yield from self._readable((*path, child))

    def _varying(self, leaf: Path, *, in_article: bool = True) -> list[str]:
        """Return the leaf's non-template texts."""
        block, slot = leaf[-1], self._slots[leaf[-1]]
        element = leaf[-2] if block.tag == TEXT_TAG else block
        if element.style:
            min_pages = min(_MIN_PAGES_FOR_PROSE, self._n_articles) if in_article else 2
            threshold = max(2, min_pages, _TEMPLATE_THRESHOLD * slot.pages)
        else:
            threshold = max(
                _MIN_PAGES_FOR_PROSE if _has_article_markup(leaf) else 2,
                _TEMPLATE_THRESHOLD * self._n_articles,
            )
        return [text for text in block.texts if slot.texts[text] < threshold]

    def _credit(self, leaf: Path, weight: float) -> None:
        """Add a leaf's character counts to all ancestor slots, and its prose score to the nearest two.

        The parent receives the full score and the grandparent receives half.
        """
        total_chars = weight * sum(map(len, leaf[-1].texts))
        content_chars = weight * sum(map(len, self._varying(leaf, in_article=False)))
        ancestor_slots = [self._slots[block] for block in reversed(leaf[:-1])]
        for slot in ancestor_slots:
            self._chars[slot] += total_chars
            self._template_chars[slot] += total_chars - content_chars
        for slot, decay in zip(ancestor_slots, (1, 0.5), strict=False):
            self._prose[slot] += decay * (
                content_chars + _TEMPLATE_WEIGHT * (total_chars - content_chars)
            )

    def _article(self, page: Block) -> Path:
        """Find the highest-scoring block, then move up through its ancestors while it is only an article fragment."""

        def score_candidate(path: Path) -> float:
            # Balance sum and mean so that neither one long comment nor a short slot on every page ranks first.
            slot = self._slots[path[-1]]
            return (
                self._prose[slot]
                / math.sqrt(slot.pages)
                * (_TITLE_BOOST if _has_title_or_article_markup(path) else 1)
            )

        path = max(
            (path for path in self._paths[page] if path[-1].children),
            key=score_candidate,
        )
        while len(path) > 1 and _is_fragment(path):
            path = path[:-1]
        return path


def _non_boilerplate_texts(block: Block) -> Iterator[str]:
    if not block.furniture:
        yield from block.texts
        for child in block.children:
            yield from _non_boilerplate_texts(child)


def _group_exact_duplicates(keys: Mapping[Block, Hashable]) -> list[list[Block]]:
    groups = defaultdict(list)
    for page, key in keys.items():
        groups[key].append(page)
    return list(groups.values())


def _group_near_duplicates(texts: dict[Block, tuple[str, ...]]) -> list[list[Block]]:
    """Cluster near-duplicate pages, linking two pages when each shares most of its shingles with the other."""
    exact_groups = _group_exact_duplicates(texts)
    if len(exact_groups) < 2:
        return exact_groups
    shingles = [_hash_shingles(texts[page]) for page, *_ in exact_groups]
    all_hashes = np.sort(np.concatenate(shingles))
    shared_hashes = all_hashes[1:][all_hashes[1:] == all_hashes[:-1]]
    # Prune candidates: a page's overlap with all other pages combined is an upper bound on any pairwise overlap.
    candidates = [
        i
        for i, hashes in enumerate(shingles)
        if _count_shared_hashes(hashes, shared_hashes)
        > _NEAR_DUPLICATE_THRESHOLD * len(hashes)
    ]

    labels = np.arange(len(exact_groups))
    for left, right in combinations(candidates, 2):
        smaller, larger = sorted((shingles[left], shingles[right]), key=len)
        if labels[left] != labels[right] and _count_shared_hashes(
            smaller, larger
        ) > _NEAR_DUPLICATE_THRESHOLD * len(larger):
            labels[labels == labels[right]] = labels[left]
    return [
        [page for i in np.flatnonzero(labels == label) for page in exact_groups[i]]
        for label in np.unique(labels)
    ]


def _hash_shingles(texts: tuple[str, ...]) -> np.ndarray:
    """Return the distinct 64-bit hashes of all word shingles, in ascending order."""
    words = " ".join(texts).split()
    shingles = zip(*(words[start:] for start in range(_SHINGLE_WORDS)), strict=False)
    hashes = np.sort(np.fromiter(map(hash, shingles), np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _count_shared_hashes(hashes: np.ndarray, sorted_hashes: np.ndarray) -> int:
    if not len(sorted_hashes):
        return 0
    return np.count_nonzero(
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _has_article_markup(path: Path) -> bool:
    return any(block.tag in ("article", "main") for block in path)


def _has_title_or_article_markup(path: Path) -> bool:
    return _has_article_markup(path) or any(
        child.tag == "h1" for child in path[-1].children
    )


def _is_fragment(path: Path) -> bool:
    """Return whether the block has a fragment tag, is nested in an article, or is one of several similar sections."""
    *ancestors, block = path
    if block.tag == "article":
        return False
    if block.tag in _FRAGMENT_TAGS or any(
        ancestor.tag == "article" for ancestor in ancestors
    ):
        return True
    parent = ancestors[-1]
    signature = (block.tag, block.style)
    if (parent.tag, parent.style) == signature and any(
        sibling.texts for sibling in parent.children
    ):
        # When end tags are missing, each paragraph is nested inside the previous one.
        return True
    matching_siblings = [
        sibling
        for sibling in parent.children
        if (sibling.tag, sibling.style) == signature
    ]
    return len(matching_siblings) > 1 and (block.tag == "section" or bool(block.style))
