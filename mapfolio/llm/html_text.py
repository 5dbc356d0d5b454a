"""Main-text extraction by composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links; menus and similar boilerplate have the
opposite. Each element gets a density score that reflects this, and the container whose children
have the highest density sum is the main container. The lowest density on its path to the body is
the threshold for any other content block. Ties go to the first container in document order.

Elements marked up as boilerplate, such as footers or comments, count as link text and are removed,
unless that would drop most of the page. Density is unreliable for short blocks, so headings, leads
and lists next to a content block are included, and small containers at its edges are excluded.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from math import e, log

import pyarrow as pa
from pyspark.sql import Column

from mapfolio.llm.batches import decoded, sliced_udf
from mapfolio.llm.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    BoilerplateConfidence,
    ParsedPage,
)

# Link count and link text fraction thresholds for classifying a container as a menu.
MENU_LINKS, MENU_SHARE = 3, 0.7
# Layout containers below this fraction of the article's density sum are minor, such as notices.
LAYOUT_BOXES = {"center", "div", "td", "tr"}
MINOR_SHARE = 0.2
# A DOUBTFUL element is kept if it has more than this fraction of the page's non-link text.
MAIN_CONTENT_SHARE = 0.8
# Block-level tags that contain article text.
PROSE_TAGS = HEADING_TAGS | set("blockquote dl figure header ol p pre table ul".split())


def extract_main_text(html: Column) -> Column:
    """Extract the article text from a full page, one line per block, with whitespace collapsed.

    Character references are decoded and ``<br>`` starts a new line. Malformed markup is parsed on a
    best-effort basis. Null or boilerplate-only pages return an empty string. A page that is nearly
    all tags needs up to 100 times its size in memory.
    """

    def extract_articles(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract, decoded(pages)), pa.string())

    return sliced_udf(extract_articles, "string")(html.cast("binary"))


def extract(html: str) -> str:
    page = ParsedPage(html)
    elements = page.elements
    _accumulate_counts(elements)
    _classify_boilerplate(elements)
    content = _content(elements, DensityProfile(elements))
    blocks = groupby(
        (run for run in page.texts if run.element in content), lambda run: run.block
    )
    lines = (" ".join("".join(run.text for run in runs).split()) for _, runs in blocks)
    return "\n".join(filter(None, lines))


def composite_density(element: Element, page_link_ratio: float) -> float:
    """Compute characters per tag, weighted against link text and tags. Zero divisors become 1."""
    if not element.chars:
        return 0.0
    chars = element.chars
    link_chars = element.link_chars or 1
    tags = element.tags or 1
    link_tags = element.link_tags or 1
    non_link_chars = chars - element.link_chars or 1
    base = log(chars / non_link_chars * link_chars + page_link_ratio * chars + e)
    return chars / tags * log(chars / link_chars * tags / link_tags, base)


def _accumulate_counts(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.chars += element.own_chars
        element.link_chars += element.own_chars * element.linked
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + (element.tag == "a")


def _count_non_link_chars(element: Element) -> int:
    return element.chars - element.link_chars


def _is_link_heavy(element: Element) -> bool:
    return element.link_chars > MENU_SHARE * element.chars


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _classify_boilerplate(elements: list[Element]) -> None:
    """Flag menus and marked boilerplate, except article wrappers, and count them as link text."""
    root = elements[0]
    wrappers = _with_ancestors(
        node.parent for node in elements if node.tag in ("h1", "main")
    )

    def exceeds_text_ratio(element: Element, ratio: float) -> bool:
        return _count_non_link_chars(element) > ratio * _count_non_link_chars(root)

    def is_definite_boilerplate(element: Element) -> bool:
        if element.mark == BoilerplateConfidence.FIRM:
            return not (element in wrappers and exceeds_text_ratio(element, 0.5))
        is_link_list = element.tag in CONTAINER_TAGS and element.link_tags >= MENU_LINKS
        return (
            is_link_list
            and _is_link_heavy(element)
            and not exceeds_text_ratio(element, 0.5)
        )

    def is_likely_boilerplate(element: Element) -> bool:
        ratio = (
            0.5
            if element in wrappers or element.tag == "article"
            else MAIN_CONTENT_SHARE
        )
        return (
            element.mark == BoilerplateConfidence.DOUBTFUL
            and not exceeds_text_ratio(element, ratio)
        )

    _mark_boilerplate(elements, is_definite_boilerplate)
    if any(element.mark == BoilerplateConfidence.DOUBTFUL for element in elements):
        _mark_boilerplate(elements, is_likely_boilerplate)


def _mark_boilerplate(
    elements: list[Element], is_boilerplate: Callable[[Element], bool]
) -> None:
    for element in elements[1:]:
        element.furniture = (
            element.furniture or element.parent.furniture or is_boilerplate(element)
        )
    for element in reversed(elements):
        own_link_chars = element.own_chars * (element.linked or element.furniture)
        element.link_chars = own_link_chars + sum(
            child.link_chars for child in element.children
        )


class DensityProfile:
    """A page's main container (``heart``) and the density ``threshold`` on its path to the body."""

    def __init__(self, elements: list[Element]):
        link_ratio = elements[0].link_chars / (elements[0].chars or 1)
        self._density = {
            element: composite_density(element, link_ratio) for element in elements
        }
        # Maps each element to the highest density sum in its subtree and the container with it.
        self._best: dict[Element, tuple[float, Element]] = {}
        for element in reversed(elements):
            total = -1.0
            if element.tag in CONTAINER_TAGS and not element.furniture:
                text_node = Element(
                    "", element, chars=element.own_chars * (not element.linked)
                )
                total = composite_density(text_node, link_ratio)
                total += sum(
                    self._density[node]
                    for node in element.children
                    if not node.furniture
                )
            candidates = (self._best[child] for child in element.children)
            self._best[element] = max(
                [(total, element), *candidates], key=lambda pair: pair[0]
            )

        self._greatest, self.heart = self._best[elements[0]]
        path = [self.heart]
        while path[-1].parent and path[-1].tag != "body":
            path.append(path[-1].parent)
        self._body, self.threshold = path[-1], min(map(self._density.get, path))

    def passes(self, element: Element) -> bool:
        """Check that an element meets the threshold and is not boilerplate or a minor container."""
        is_minor = self._best[element][0] < MINOR_SHARE * self._greatest
        is_dense = self._density[element] >= self.threshold
        return (
            is_dense
            and not element.furniture
            and not (is_minor and element.tag in LAYOUT_BOXES)
        )

    def parts(self) -> set[Element]:
        """Return the top-scoring container of each passing subtree, starting from the body."""
        content_blocks, stack = {self.heart}, [self._body]
        while stack:
            content_blocks.add(self._best[element := stack.pop()][1])
            containers = (
                child for child in element.children if child.tag in CONTAINER_TAGS
            )
            stack += filter(self.passes, containers)
        return content_blocks


def _content(elements: list[Element], densities: DensityProfile) -> set[Element]:
    """Return all elements whose direct text belongs to the article."""
    content = densities.parts()
    titles = (node for node in elements if node.tag == "h1" and _is_prose(node))
    content.update(islice(titles, 1))
    content_tree = _with_ancestors(content)
    for parent in (element for element in elements if element.children):
        if parent in content:
            content.update(_filter_content_children(parent, densities))
        elif parent in content_tree:
            content.update(_find_prose_siblings(parent, content_tree))
    return content


def _is_prose(element: Element) -> bool:
    return (
        element.tag in PROSE_TAGS
        and not element.furniture
        and not _is_link_heavy(element)
    )


def _find_prose_siblings(parent: Element, content_tree: set[Element]) -> list[Element]:
    """Return prose siblings of content blocks, except standalone paragraphs at the page edges."""
    nodes = [
        child for child in parent.children if child in content_tree or _is_prose(child)
    ]
    if parent.tag in ("body", "html"):
        indices = [
            i for i, node in enumerate(nodes) if node.tag != "p" or node in content_tree
        ]
        nodes = nodes[
            indices[0] : (
                None if nodes[indices[-1]].tag in HEADING_TAGS else indices[-1] + 1
            )
        ]
    return list(filter(_is_prose, nodes))


def _filter_content_children(
    parent: Element, densities: DensityProfile
) -> Iterator[Element]:
    """Yield non-boilerplate children, skipping low-scoring link lists and leading/trailing divs."""
    prose_indices = [i for i, node in enumerate(parent.children) if _is_prose(node)]
    has_paragraphs = any(node.tag == "p" for node in parent.children)
    for i, child in enumerate(parent.children):
        at_edge = (
            has_paragraphs
            and prose_indices
            and not prose_indices[0] < i < prose_indices[-1]
        )
        is_plain_div = child.tag == "div" and all(
            node.tag not in PROSE_TAGS - {"p"} for node in child.children
        )
        is_link_list = (
            child.tag in ("div", "p") and child.link_tags > 1 and _is_link_heavy(child)
        )
        if not child.furniture and (
            not (is_link_list or (is_plain_div and at_edge)) or densities.passes(child)
        ):
            yield child
