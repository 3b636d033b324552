"""Parse HTML into a tree of block elements, with the visible text at the leaves."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {
    TEXT_TAG,
    *"p li dt dd pre blockquote figcaption caption summary address".split(),
}

# HTML elements by rendering behavior: block elements, void elements and elements with no readable text.
_BLOCK_TAGS = PROSE_TAGS | set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup legend main menu nav ol "
    "search section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Maps a start tag to the open blocks it implicitly closes. Every block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_STATE_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
_ARTICLE_HEADER = re.compile(r"(article|entry|post|story)\W*_*header")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches an unterminated comment or tag, e.g. in a truncated page.
_UNFINISHED_MARKUP = re.compile(
    r"<!--(?:-?>|.*?--!>|.*)|<[A-Za-z/!?][^>]*>?", re.DOTALL
)
# Python rejects integer strings with thousands of digits. Eight suffice to identify a code point or rule one out.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Text in more deeply nested blocks is flattened into the ancestor at this depth, as in browsers.
_MAX_DEPTH = 100


@dataclass(eq=False)
class Block:
    """An element with child blocks, or a leaf of consecutive paragraphs with the same markup (one text each)."""

    tag: str
    style: str = ""
    """The element's class or id, with digits removed."""
    furniture: bool = False
    """Whether the markup identifies this block as boilerplate, such as a menu, ad or comment."""
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0
    children: list[Block] = field(default_factory=list)
    shape: int = 0
    """Structural hash, set on deserialization. Equal for blocks that differ only in their text."""

    def walk(self) -> Iterator[Block]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack.extend(reversed(block.children))

    def count_chars(self) -> int:
        """Return the total text length of this subtree."""
        return sum(len(text) for block in self.walk() for text in block.texts)

    def holds(self, tag: str) -> bool:
        """Return whether this block or any descendant has the given tag."""
        return any(block.tag == tag for block in self.walk())


def parse(html: str) -> Block:
    """Parse HTML into a block tree, inferring missing end tags and ignoring unmatched ones and unterminated markup."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    page = builder.finish()
    page_chars = page.count_chars()
    for block in page.walk():
        block.furniture = block.furniture and not _wraps_article(block, page_chars)
    return page


def _wraps_article(block: Block, page_chars: int) -> bool:
    """Return whether the block contains the main content and so should not be treated as boilerplate.

    Some sites wrap the whole page in a form, or name a wrapper after a sidebar it also contains.
    """
    has_headline_and_prose = block.holds("h1") and block.holds("p")
    return block.holds("main") or (
        has_headline_and_prose and 2 * block.count_chars() > page_chars
    )


def serialize_tree(page: Block) -> bytes:
    """Serialize a tree to compressed JSON to reduce shuffle size."""

    def to_list(block: Block) -> list:
        return [
            block.tag,
            block.style,
            block.furniture,
            block.texts,
            block.link_chars,
            [*map(to_list, block.children)],
        ]

    return zlib.compress(
        json.dumps(to_list(page), ensure_ascii=False).encode(), level=1
    )


def deserialize_tree(serialized: bytes) -> Block:
    """Rebuild a tree from the output of ``serialize_tree`` and compute its structural hashes."""

    def from_list(fields: list) -> Block:
        block = Block(*fields[:-1], children=[*map(from_list, fields[-1])])
        block.shape = hash(
            (block.tag, block.style, *(child.shape for child in block.children))
        )
        return block

    return from_list(json.loads(zlib.decompress(serialized)))


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that applies to its text."""

    tag: str
    block: Block
    depth: int
    unread: bool
    link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._stack = [_OpenElement("", Block("body"), 0, unread=False, link=False)]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def finish(self) -> Block:
        while not self.cdata_elem and (
            unfinished := _UNFINISHED_MARKUP.match(self.rawdata)
        ):
            remaining, self.rawdata = self.rawdata[unfinished.end() :], ""
            self.feed(remaining)
        self.close()
        while len(self._stack) > 1:
            self._pop()
        self._end_run()
        return self._stack[0].block

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat an unrecognized ``<![`` section as a comment, as browsers do. The base parser would raise."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unread:
            self._run.append(data)
            self._link_chars += len(data.strip()) if current.link else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._stack[-1].unread:
                self._end_run()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._imply_ends(tag)
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        skip_text = (
            parent.unread
            or _is_ignored(tag, attributes)
            or (is_boilerplate and not is_block)
        )
        block, depth = parent.block, parent.depth
        if is_block and not parent.unread:
            self._end_run()
            if depth < _MAX_DEPTH:
                style = (
                    re.sub(
                        r"\d+", "", attributes.get("class") or attributes.get("id", "")
                    )
                    if attrs
                    else ""
                )
                block = Block(
                    "main" if attributes.get("role") == "main" else tag,
                    style,
                    is_boilerplate,
                )
                depth = depth + 1
        self._stack.append(
            _OpenElement(
                tag,
                block,
                depth,
                skip_text,
                parent.link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def _imply_ends(self, tag: str) -> None:
        while (
            current := self._stack[-1]
        ).tag not in _IGNORED_TAGS and current.block.tag in (
            "p",
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self._pop()

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if not attributes and tag not in _BOILERPLATE_TAGS:
            return False
        names = re.sub(
            "(?<=[a-z])(?=[A-Z])",
            "-",
            f"{attributes.get('class', '')} {attributes.get('id', '')}",
        ).lower()
        semantic_names = [
            name for name in names.split() if not name.startswith(_STATE_PREFIXES)
        ]
        markers = _BOILERPLATE_KEYWORDS.intersection(
            re.findall("[a-z]+", " ".join(semantic_names))
        ) | _BOILERPLATE_TAGS & {tag}
        if self._open_tags["article"] or _ARTICLE_HEADER.search(names):
            markers -= {"header"}
        in_code = self._open_tags["pre"] or self._open_tags["code"]
        return not in_code and (
            bool(markers) or attributes.get("role") in _BOILERPLATE_ROLES
        )

    def _pop(self) -> str:
        current, parent = self._stack[-1], self._stack[-2]
        if current.tag in _BLOCK_TAGS and not parent.unread:
            self._end_run()
        self._stack.pop()
        self._open_tags[current.tag] -= 1
        block = current.block
        if block is not parent.block and block.children:
            if block.tag in PROSE_TAGS and [child.tag for child in block.children] == [
                TEXT_TAG
            ]:
                text_node = block.children.pop()
                block.texts, block.link_chars = text_node.texts, text_node.link_chars
            _append_child(parent.block, block)
        return current.tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            _append_child(
                self._stack[-1].block,
                Block(TEXT_TAG, texts=[text], link_chars=self._link_chars),
            )
        self._run, self._link_chars = [], 0


def _is_ignored(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _append_child(parent: Block, child: Block) -> None:
    """Append a child, merging adjacent leaves with the same markup so paragraph count doesn't affect tree shape."""
    if child.texts and parent.children:
        last = parent.children[-1]
        if last.texts and (last.tag, last.style, last.furniture) == (
            child.tag,
            child.style,
            child.furniture,
        ):
            last.texts += child.texts
            last.link_chars += child.link_chars
            return
    parent.children.append(child)
