"""A lenient HTML parser that collects the elements, counts and text needed for text extraction."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
CONTAINER_TAGS = set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "html main menu nav ol section table tbody td tfoot thead tr ul".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption hr legend li p pre summary th".split()
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | PARAGRAPH_TAGS

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Keywords that only describe an element's position or shape.
LAYOUT_WORDS = set(
    "area bar block body bottom box buttons container item left links list main page panel posts "
    "right section site slot top unit wrap wrapper".split()
)

# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)-\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class BoilerplateConfidence(IntEnum):
    """How strongly markup indicates boilerplate: "ad-slot" is FIRM, "comments-open" is DOUBTFUL."""

    NONE = 0
    DOUBTFUL = 1
    FIRM = 2


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A DOM element with character and tag counts for its subtree."""

    tag: str
    parent: "Element | None"
    mark: BoilerplateConfidence = BoilerplateConfidence.NONE
    unseen: bool = False
    linked: bool = False
    furniture: bool = False
    children: list["Element"] = field(default_factory=list)
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


class TextRun(NamedTuple):
    """A run of text. Runs with the same ``block`` number belong to the same paragraph or line."""

    element: Element
    block: int
    text: str


class ParsedPage(HTMLParser):
    """The visible ``elements`` and ``texts`` of a page, both in document order.

    Unmatched end tags are ignored, and unclosed elements end with their parent or the page.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("html", None)]
        self.texts = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_tags, self._block = Counter(), 0
        self.feed(
            _DECIMAL_REFERENCE.sub(r"&#\1", html).removeprefix("\N{BYTE ORDER MARK}")
        )
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._block += 1
        if tag in BLOCK_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        if tag in VOID_TAGS:
            parent.tags += 1
        elif tag not in ("html", "head"):
            hidden = (
                parent.unseen
                or tag in NON_CONTENT_TAGS
                or (tag != "body" and _is_hidden(attr_map))
            )
            in_link = parent.linked or (tag == "a" and "href" in attr_map)
            self._enter(
                Element(tag, parent, self._mark(tag, attr_map), hidden, in_link)
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            element.own_chars += len(data.strip())
            self.texts.append(TextRun(element, self._block, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; older Python versions usually raise."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, element: Element) -> None:
        if not element.unseen:
            element.parent.children.append(element)
            self.elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1
        if element.tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _mark(self, tag: str, attrs: dict[str, str]) -> BoilerplateConfidence:
        # Skip code blocks, since syntax highlighting uses classes such as "comment".
        if tag in ("body", "main") or self._open_tags["pre"] or self._open_tags["code"]:
            return BoilerplateConfidence.NONE
        in_article = self._open_tags["article"] or self._open_tags["main"]
        if tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES:
            return BoilerplateConfidence.FIRM
        if tag == "header" and not in_article:
            return BoilerplateConfidence.FIRM
        confidence = (
            BoilerplateConfidence.DOUBTFUL
            if tag == "form"
            else BoilerplateConfidence.NONE
        )
        names = attrs.get("class", "") + (" " + attrs.get("id", "")) * (
            tag not in HEADING_TAGS
        )
        for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            other_words = (
                words - BOILERPLATE_WORDS - (set() if in_article else {"header"})
            )
            if other_words != words and other_words <= LAYOUT_WORDS:
                return BoilerplateConfidence.FIRM
            if other_words != words and tag in BLOCK_TAGS:
                confidence = BoilerplateConfidence.DOUBTFUL
        return confidence


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    return (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(hidden_by_style)
    )
