"""Tests for main-text extraction from HTML. All pages are synthetic."""

import random
import re
from html import unescape
from math import e, log

import pytest

from mapfolio.llm import html_text, plans
from mapfolio.llm.dom import ParsedPage
from mapfolio.llm.html_text import extract, extract_main_text
from tests.llm.support import documents, generate_text

FIRST = generate_text(1, 80)
SECOND = generate_text(2, 60)
ASIDE = generate_text(3, 400)
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}"
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))


def test_text_density_finds_article_without_semantic_markup():
    page = (
        f"<body><div><a href='/'>Home</a> Hello</div><div><div><ul>{LINKS}</ul></div>"
        f"<div><h1>Title</h1>{BODY}</div></div><div>© Site <a href='/a'>About</a></div>"
        f"<div><p>{generate_text(4, 20)}</p></div>"
    )
    assert extract(page) == TEXT


def test_includes_second_block_that_meets_density_threshold():
    page = f"<body><ul>{LINKS}</ul><h1>Title</h1><div>{BODY}</div><div>Buy</div><div>{BODY}</div>"
    assert extract(page) == TEXT + TEXT.removeprefix("Title")


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside>{}</aside>",
        "<form><p>{}</p></form>",
        "<section id='comments'><article><p>{}</p></article></section>",
        "<div class='cookieNotice'>{}</div>",
        "<div class='top ad-slot'>{}</div>",
        "<div role='complementary'>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var end = '</p>'; // {}</script>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_longer_than_article(furniture):
    boilerplate = furniture.format(ASIDE)
    page = f"<header>Site</header>{boilerplate}<article><header><h1>Title</h1></header>{boilerplate}{BODY}"
    assert extract(f"{page}<ul>{LINKS}</ul></article>{boilerplate}") == TEXT


@pytest.mark.parametrize(
    "wrapper", ["form", "div class='sidebar-layout'", "div class='has-ads'"]
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    assert (
        extract(f"<body><{wrapper}><nav>Menu</nav><div><h1>Title</h1>{BODY}</div>")
        == TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("just  text", "just text"),
        ("<p>a &amp;amp; b&#33; &lt;i&gt;\n\t c</p>", "a &amp; b! <i> c"),
        (
            "<article><p>un<b>cu</b>t <a href=x>link</a><p><b>open<br>end",
            "uncut link\nopen\nend",
        ),
        ("<div>one</span></div></div><![odd]>", "one"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert extract(html) == text


BOILERPLATE_HTML = "<div><a href=a>Share</a> <a href=b>Post</a></div><div>This site uses cookies.</div>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post comments-open'><h2>Title</h2>{BODY}</article>",
        f"<form><nav>Menu</nav><div><h2>Title</h2>{BODY}</div></form><aside>{ASIDE}</aside>",
        f"<h1>Title</h1><div class='entry-content share-enabled'>{BODY}</div>",
        f"<article><h1>Title<span class='advert'> Buy now</span></h1>{BODY}</article>",
        f"<article><h1>Title</h1>{BODY}{BOILERPLATE_HTML}</article>",
        f"<article><h1>Title</h1><div>{BODY}</div>{BOILERPLATE_HTML}</article>",
        f"<p>Welcome</p><div><h1>Title</h1></div><div>{BODY}</div><p>© Site</p>",
    ],
)
def test_extracts_article_with_misleading_or_missing_boilerplate_hints(page):
    assert extract(f"<body><ul>{LINKS}</ul>{page}</body>") == TEXT


@pytest.mark.parametrize("wrapper", ["body", "div", "article"])
def test_includes_short_blocks_adjacent_to_main_content(wrapper):
    trailing_html = "<h2>More</h2><ul><li>One<li>Two</ul><h2>Last</h2><p>End."
    page = f"<{wrapper}><h1>Head</h1><p>Lead.</p><h2>Title</h2><div>{BODY}</div>{trailing_html}"
    assert (
        extract(f"<nav>Menu</nav>{page}")
        == f"Head\nLead.\n{TEXT}\nMore\nOne\nTwo\nLast\nEnd."
    )


def test_content_root_and_threshold_match_recursive_reference():
    def make_tree(depth: int) -> tuple:
        if not depth or rng.random() < 0.3:
            return rng.choice("ppa"), rng.choice([5, 40, 300]), []
        # Duplicate children to exercise tie-breaking.
        return (
            "div",
            0,
            [make_tree(depth - 1) for _ in range(rng.randint(1, 2))]
            * rng.randint(1, 2),
        )

    def to_html(node: tuple) -> str:
        return f"<{node[0]} href=x>{'x' * node[1]}{''.join(map(to_html, node[2]))}</{node[0]}>"

    def list_paths(*path: tuple) -> list[tuple]:
        return [
            path,
            *(subpath for child in path[-1][2] for subpath in list_paths(*path, child)),
        ]

    def count_subtree(node: tuple) -> tuple:
        subtree = [path[-1] for path in list_paths(node)]
        links = [element for element in subtree if element[0] == "a"]
        chars = (sum(element[1] for element in nodes) for nodes in (subtree, links))
        return *chars, len(subtree) - 1, len(links) - (node[0] == "a")

    def compute_density(node: tuple) -> float:
        (chars, link_chars, tags, links), (page_chars, page_link_chars, *_) = (
            count_subtree(node),
            page_counts,
        )
        ratio = chars / (link_chars or 1) * (tags or 1) / (links or 1)
        weight = (
            chars / (chars - link_chars or 1) * (link_chars or 1)
            + page_link_chars / page_chars * chars
        )
        return chars / (tags or 1) * log(ratio, log(weight + e))

    rng = random.Random(0)
    for _ in range(200):
        body = "body", 0, [make_tree(3), make_tree(3)] * rng.randint(1, 2)
        page_counts, paths = count_subtree(body), list_paths(("html", 0, [body]))
        sums = [
            sum(map(compute_density, path[-1][2])) if path[-1][2] else -1
            for path in paths
        ]
        best_index = sums.index(max(sums))
        html_text._accumulate_counts(elements := ParsedPage(to_html(body)).elements)
        profile = html_text.DensityProfile(elements)
        assert elements.index(profile.heart) == best_index
        assert profile.threshold == pytest.approx(
            min(map(compute_density, paths[best_index][best_index > 0 :]))
        )


def test_overlong_character_references():
    assert extract(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\N{REPLACEMENT CHARACTER}"


def test_handles_null_deeply_nested_and_long_pages(spark):
    rows = [(0, None), (1, "<div>" * 20_000 + "deep"), (2, "<p>line" * 30_000), (2, "")]
    pages_df = documents(spark, rows)
    actual = sorted(
        row[0] for row in pages_df.select(extract_main_text(pages_df.text)).collect()
    )
    assert actual == ["", "", "deep", "\n".join(["line"] * 30_000)]
    assert pages_df.limit(0).select(extract_main_text(pages_df.text)).collect() == []


def test_plan_extracts_article_element_text(spark, data_dir, corpus):
    def get_article_text(html: str | None) -> str:
        inner_html = (
            re.search("<article>(.*)</article>", html, re.DOTALL)[1] if html else ""
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    rows = [
        (page["page_id"], page["url"], get_article_text(page["html"]))
        for page in corpus["pages"]
    ]
    expected = {(*row, len(row[2])) for row in rows}
    assert set(map(tuple, plans.html_extraction(spark, data_dir).collect())) == expected
