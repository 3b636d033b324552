"""Tests for HTML main text extraction by wrapper induction. All pages are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from lakesmelt.llm import tree_matching
from lakesmelt.llm.html_extraction import SiteTemplate, extract_main_text
from lakesmelt.llm.html_tree import serialize_tree, parse, deserialize_tree
from lakesmelt.llm.tree_matching import align_pages, match
from lakesmelt.session import requiring
from tests.comparing import assert_rows, create_df, get_max_partition_fraction
from tests.llm.odd_corpus import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def tree(html: str):
    return deserialize_tree(serialize_tree(parse(html)))


def extract_page_texts(*pages: str) -> list[str]:
    trees = [*map(tree, pages)]
    return [*map(SiteTemplate(trees).main_text, trees)]


def make_unlabelled_page(rng: Random) -> tuple[str, str]:
    """Generate a page without semantic markup and return its HTML and expected main text."""
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, 30) for _ in range(rng.randint(1, 6))]
    links = "".join(
        f"<li><a href='/{n}'>{generate_text(rng, 2)}</a>"
        for n in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div class=k><div>{generate_text(rng, 1)}</div><p>{generate_text(rng, 25)}</div>"
        for _ in range(3)
    )
    banner = rng.choice(["", "<div class=q>We use biscuits.</div>"])
    html = (
        f"<body>{banner}<div class=a><ul>{links}</ul></div><div class=b><div class=c><h1>{title}</h1>"
        f"<div class=d><p>{'<p>'.join(paragraphs)}<p>Thanks for reading.<div class=e>Tell a friend</div>"
        f"<ul>{links}</ul></div></div><div class=f>{generate_text(rng, 12)}</div><div class=g>{comments}</div></div>"
        f"<div class=h>{'The same small print on every page. ' * 40}</div>"
    )
    return html, "\n".join([title, *paragraphs])


def make_article_page(rng: Random, lines: list[str], ending: str = "") -> str:
    """Build an article page with a headline and paragraphs, plus a randomly generated menu and advert."""
    article = (
        f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</p>{ending}</article>"
    )
    return f"<nav>{generate_text(rng, 4)}</nav><div class=ad>{generate_text(rng, 6)}</div>{article}"


def reference_match_weight(slot, block) -> int:
    """Compute the match weight with a direct implementation of the Simple Tree Matching algorithm."""
    if slot.tag != block.tag:
        return 0
    curr_row = [0] * (len(block.children) + 1)
    for slot_child in slot.children:
        prev_row, curr_row = curr_row, [0]
        for i, child in enumerate(block.children):
            curr_row.append(
                max(
                    curr_row[i],
                    prev_row[i + 1],
                    prev_row[i] + reference_match_weight(slot_child, child),
                )
            )
    return 1 + (slot.style == block.style) + curr_row[-1]


def test_tree_matching_aligns_blocks_across_optional_siblings():
    first = tree("<div><h1>a</h1><p>b</div><ul><li>c</ul>")
    second = tree("<div>new</div><div><h1>d</h1><p>e<p>f</div>")
    slots = align_pages([first, second])
    assert slots[first.children[0]] is slots[second.children[1]]
    assert slots[first.children[0].children[1]].texts == {"b": 1, "e": 1, "f": 1}
    assert [slot.pages for slot in slots[first].children] == [1, 2, 1]


@pytest.mark.parametrize(
    "bounds",
    [{}, {"_TABLE_CELLS": 4, "_KNOWN_MATCHINGS": 3}],
    ids=["roomy", "little memory"],
)
def test_tree_matching_finds_maximum_weight_for_long_sibling_lists(monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(tree_matching, name, value)
    rng = Random(4)
    fragments = [
        "<h2>x</h2>",
        "<p>x</p>",
        "<p class=a>x</p>",
        "<div>x</div>",
        "<div><h2>x</h2><p>x</div>",
        "<pre>x</pre>",
    ]
    for _ in range(30):
        *template_pages, page = (
            tree("".join(rng.choices(fragments, k=rng.choice([2, 5, 150]))))
            for _ in range(4)
        )
        layout = align_pages(template_pages)[template_pages[0]]
        assert match(layout, page).weight == reference_match_weight(layout, page)


@pytest.mark.parametrize("long_at", [0, 5, 9])
@pytest.mark.parametrize("with_postscript", [False, True])
def test_aligns_trailing_boilerplate_across_long_and_short_articles(
    long_at, with_postscript
):
    rng, pages, expected = Random(5), [], []
    for i in range(10):
        blocks = [
            (tag, generate_text(rng, 8))
            for tag in ["h1", *["h2", "p"] * (40 if i == long_at else 1)]
        ]
        postscript = [
            (["pre", "blockquote"][i == long_at], generate_text(rng, 8))
        ] * with_postscript
        body = "".join(
            f"<{tag}>{text}</{tag}>"
            for tag, text in [*blocks, ("div", "Thanks for reading"), *postscript]
        )
        pages.append(f"<article>{body}</article>")
        expected.append("\n".join(text for _, text in blocks + postscript))
    assert extract_page_texts(*pages) == expected


def test_learns_template_without_semantic_markup():
    rng = Random(3)
    pages, expected = zip(*(make_unlabelled_page(rng) for _ in range(12)), strict=True)
    assert extract_page_texts(*pages) == list(expected)
    assert extract_page_texts(pages[0]) != [expected[0]]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>offer {n}</div><article><h1>Title</h1><p>The same text.</article>"
        for n in range(9)
    ]
    assert set(extract_page_texts(*pages)) == {"Title\nThe same text."}


@pytest.mark.parametrize("copied", [True, False], ids=["two copies", "two articles"])
def test_preserves_styled_block_shared_by_only_two_of_many_pages(copied):
    rng = Random(6)
    articles = [[generate_text(rng, 5), generate_text(rng, 40)] for _ in range(20)]
    code_articles = [articles.pop()] * 2 if copied else [articles.pop(), articles.pop()]
    pages = [
        make_article_page(rng, lines, "<pre class=code>print(1)</pre>")
        for lines in code_articles
    ]
    pages += [make_article_page(rng, lines) for lines in articles]
    expected = [[*lines, "print(1)"] for lines in code_articles] + articles
    assert extract_page_texts(*pages) == ["\n".join(lines) for lines in expected]


@pytest.mark.parametrize(
    "ending", ["", "<div>Thanks for reading</div><div class=e>Tell a friend</div>"]
)
@pytest.mark.parametrize("difference", ["furniture", "unmarked advert", "edit"])
def test_preserves_heavily_duplicated_short_article_among_other_articles(
    difference, ending
):
    rng = Random(8)
    title = generate_text(rng, 5)
    first = generate_text(rng, 30)
    last = generate_text(rng, 25)
    articles = [
        [title, first, f"{last} {i}" if difference == "edit" else last]
        for i in range(56)
    ]
    articles += [
        [generate_text(rng, 5), generate_text(rng, 250), generate_text(rng, 250)]
        for _ in range(8)
    ]
    pages = [make_article_page(rng, lines, ending) for lines in articles]
    if difference == "unmarked advert":
        pages = [f"{page}<div class=x>{generate_text(rng, 4)}</div>" for page in pages]
    assert extract_page_texts(*pages) == ["\n".join(lines) for lines in articles]


def test_short_articles_sharing_long_boilerplate_are_not_treated_as_duplicates():
    rng = Random(10)
    articles = [
        [generate_text(rng, 3), generate_text(rng, n_words)]
        for n_words in [10] * 8 + [900] * 2
    ]
    ending = f"<div>{generate_text(rng, 100)}</div>"
    assert extract_page_texts(
        *(make_article_page(rng, lines, ending) for lines in articles)
    ) == [*map("\n".join, articles)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just text", "just text"),
        ("<p>a <b>b</b>c &lt;&eacute;&#x21;&nbsp;\n d<br>e</i></div>", "a bc <é! d\ne"),
        (
            "<title>t</title><script>'<p>x'</script><style>p{}</style><!-- c --><p>a<span hidden>b</span>",
            "a",
        ),
        (
            "<article><header><h1>T</h1></header><p>a<aside>b</aside><form>c</form><ul><li>d<li>e</ul>",
            "T\na\nd\ne",
        ),
        (
            "<article><p>a</p><div class=commentList><p>a very long reader comment</div></article>",
            "a",
        ),
        (
            "<header><h1>Site</h1></header><div class='x has-sidebar'><p>text<table><tr><td>1<td>2</table>",
            "text\n1\n2",
        ),
        (
            "<form><h1>T</h1><p>The whole page is a form.</form>",
            "T\nThe whole page is a form.",
        ),
        ("<nav>menu</nav><footer>ours</footer>", ""),
        pytest.param("<div>x" * 3000, "\n".join("x" * 3000), id="deeply nested"),
        ("<p>a<![unknown]>b</p><![ c", "ab"),
        ('<p>cut off <a href="https://a.exa', "cut off"),
        ('<p>a <i title="x>b</i><p>c < d <', "a b\nc < d <"),
        ("<p>a<!-->b<!-- never > closed", "ab"),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;",
            "\N{REPLACEMENT CHARACTER} A",
            id="overlong references",
        ),
        pytest.param("<p>a" + "<a " * 50_000, "a", id="many unfinished tags"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_page_texts(html) == [text]


def test_malformed_html_yields_trimmed_non_empty_lines():
    rng = Random(3)
    tags = "p div article h1 li ul td nav b br svg script".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        *'<![ <!-- --> ]> <? <! </ <a &# "'.split(),
    ]
    for _ in range(500):
        pages = [
            "".join(rng.choices([*fragments, *"<>&= x\0"], k=rng.randrange(25)))
            for _ in range(3)
        ]
        assert all(
            line and line == line.strip()
            for text in extract_page_texts(*pages)
            for line in text.splitlines()
        )


def test_preserves_all_blocks_in_very_long_pages():
    rng = Random(9)
    page_blocks = [
        [(rng.choice(["p", "h2", "pre"]), generate_text(rng, 3)) for _ in range(4000)]
        for _ in range(2)
    ]
    pages = [
        "<article>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        for blocks in page_blocks
    ]
    assert extract_page_texts(*pages) == [
        "\n".join(text for _, text in blocks) for blocks in page_blocks
    ]


def test_spreads_skewed_host_across_partitions_and_preserves_duplicates(spark):
    rng = Random(7)
    rows = [
        (i or None, f"https://big.example/{i}", *make_unlabelled_page(rng))
        for i in range(300)
    ]
    rows += rows[:3]
    pages_df = with_clashing_columns(
        create_df(spark, PAGES_SCHEMA, *(row[:3] for row in rows)).selectExpr(
            "*", "1 AS text"
        )
    )
    with requiring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        extracted_df = extract_main_text(pages_df, cohort_pages=20)
        assert get_max_partition_fraction(extracted_df) < 0.4
    assert_rows(extracted_df, [(*row[:2], row[3]) for row in rows])
