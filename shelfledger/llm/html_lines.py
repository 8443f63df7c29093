"""Extract the text lines of an HTML page and classify each from its markup.

A line is the text of one block, with character references decoded and whitespace collapsed. Markup
may be malformed or truncated: in the common cases, elements are closed as a browser would close them.

If the markup declares no article, two heuristics still identify boilerplate: a line consists of
links, or it lies outside the region around the headline and the element with the most text.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from math import inf
from operator import attrgetter
from typing import NamedTuple


class LineRole(IntEnum):
    FURNITURE = 0  # boilerplate, such as a menu, advert or comment
    UNKNOWN = 1
    PROSE = 2  # a paragraph, heading, list item or cell of the declared article


class Line(NamedTuple):
    text: str
    role: LineRole


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in a page.
_PROSE_TAGS = _parse_name_set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption article"
)
_BOILERPLATE_TAGS = _parse_name_set("nav aside footer menu dialog")
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _parse_name_set(
        """html head body main section header hgroup div center address ul ol dl table thead tbody tfoot
    tr figure details summary form fieldset hr"""
    )
)
_NON_TEXT_TAGS = _parse_name_set("button select svg template object canvas audio video")
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IMPLICITLY_CLOSED_TAGS = _parse_name_set("li dt dd td th tr")
# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_WORDS = _parse_name_set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup disclaimer
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo
    newsletter subscribe signup login share sharing social comment comments reply replies"""
)
_HEADER_WORDS = _parse_name_set("header masthead")
_ARTICLE_WORDS = _parse_name_set("article articlebody post entry story")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a layout or a topic, such as "has-sidebar" or "tag-social".
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")

_MAX_LINK_DENSITY = 0.8
# Below this length, the longest run of text may be a notice rather than the article.
_MIN_BODY_CHARS = 200

_OUTSIDE, _MAIN, _ARTICLE, _ARTICLE_HEADER, _FORM, _FURNITURE, _HIDDEN = range(7)


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-empty lines of a page in order, without scripts, styles or markup."""
    page = _parse_page(html, frozenset())
    # A class such as "layout-sidebar" on an ancestor of the headline marks a wrapper, not boilerplate.
    if wrapper_attributes := page.around_buried_headline():
        page = _parse_page(html, wrapper_attributes)
    return page.lines()


def _parse_page(html: str, ignored_attributes: frozenset[str]) -> "_Page":
    page = _Page(ignored_attributes)
    parts = _MARKUP.split(html)
    page.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            page.close(tag.lower())
        elif tag:
            page.open(tag.lower(), attributes)
        if text:
            page.add_text(text)
    page.close("html")
    return page


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive)."""

    tag: str
    attributes: str
    zone: int
    parent: "_Element | None"  # the nearest enclosing block
    first_line: int = 0
    end_line: float = inf


class _TextFragment(NamedTuple):
    text: str
    block: _Element
    is_link: bool


class _Page:
    """Parser state that tracks the open elements of a page and collects its lines."""

    def __init__(self, ignored_attributes: frozenset[str]):
        self._ignored = ignored_attributes
        self._block = _Element("", "", _OUTSIDE, None)
        self._open = [self._block]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._pending_link_chars = 0
        self._texts: list[_TextFragment] = []
        self._articles = 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
            if self._block.tag == "p" or (
                self._block.tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(self._block.tag)
        elif tag == "br":
            self._pending.append(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        zone = _classify_zone(
            tag, "" if attributes in self._ignored else attributes, self._open[-1].zone
        )
        self._articles += tag == "article" and zone == _ARTICLE
        self._open.append(
            _Element(tag, attributes, zone, self._block, len(self._texts))
        )
        self._open_tags[tag] += 1
        if is_block:
            self._block = self._open[-1]

    def close(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_line()
        # Closing an inline element, as in <b><p></b>, leaves its nested blocks open.
        closes_blocks = is_block or tag in _NON_TEXT_TAGS or "-" in tag
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1] is not self._block
        ):
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._block:
                self._end_line()
                closed.end_line, self._block = len(self._texts), closed.parent
            if closed.tag == tag:
                break

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.zone == self._block.zone or element.zone < _FURNITURE:
            self._pending.append(_decode_entities(text))
            if element.tag == "a":
                self._pending_link_chars += len(self._pending[-1].strip())

    def around_buried_headline(self) -> frozenset[str]:
        """If all headlines are boilerplate, return the attributes of the last one's ancestor blocks."""
        headlines = [block for _, block, _ in self._texts if block.tag == "h1"]
        ancestor_attributes = set()
        if headlines and all(block.zone == _FURNITURE for block in headlines):
            block = headlines[-1]
            while block := block.parent:
                ancestor_attributes.add(block.attributes)
        return frozenset(filter(None, ancestor_attributes))

    def lines(self) -> list[Line]:
        zone_chars = Counter()
        for text, block, _ in self._texts:
            zone_chars[block.zone] += len(text)
        headline_zones = {
            block.zone for _, block, _ in self._texts if block.tag == "h1"
        }
        article_h1_zones = headline_zones & {_ARTICLE, _ARTICLE_HEADER}
        # Treat an article as a teaser if there are others, or if it has no headline and little text.
        has_article = self._articles == 1 and bool(
            article_h1_zones or zone_chars[_ARTICLE] > zone_chars[_OUTSIDE]
        )
        content_zones = (
            {_ARTICLE}
            if has_article
            else {_ARTICLE, _MAIN if zone_chars[_MAIN] else _OUTSIDE}
        )
        candidates = {
            index: line
            for index, line in enumerate(self._texts)
            if (line.block.zone in content_zones and (has_article or not line.is_link))
            or (
                line.block.tag == "h1"
                and line.block.zone in (article_h1_zones or {_MAIN, _OUTSIDE})
            )
        }
        content_indices = (
            candidates.keys() if has_article else _find_main_content_lines(candidates)
        )

        def classify_line(index: int, block: _Element) -> LineRole:
            if index not in content_indices:
                return LineRole.FURNITURE
            is_prose = block.zone != _OUTSIDE and block.tag in _PROSE_TAGS
            return LineRole.PROSE if is_prose else LineRole.UNKNOWN

        return [
            Line(line.text, classify_line(i, line.block))
            for i, line in enumerate(self._texts)
        ]

    def _end_line(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                link_chars = self._pending_link_chars
                is_link = link_chars > 0 and link_chars > _MAX_LINK_DENSITY * sum(
                    map(str.isalnum, text)
                )
                self._texts.append(_TextFragment(text, self._block, is_link))
            self._pending, self._pending_link_chars = [], 0


def _find_main_content_lines(lines: dict[int, _TextFragment]) -> set[int]:
    """Return the line indices of the smallest element that contains the body and its headline.

    All lines are kept if either cannot be identified. The body is the element with the most text in
    its direct child blocks. Siblings with the same tag and attributes count as further sections of it.
    """
    containers = {
        index: line.block.parent or line.block for index, line in lines.items()
    }
    container_chars = Counter()
    for index, container in containers.items():
        container_chars[container] += len(lines[index].text)
    body = max(container_chars, key=container_chars.get, default=None)
    headline_indices = [
        i for i, line in lines.items() if line.block.tag == "h1" and i < body.end_line
    ]
    if not headline_indices or container_chars[body] < _MIN_BODY_CHARS:
        return set(lines)
    region, sibling_key = body, attrgetter("tag", "attributes", "parent")
    while headline_indices[-1] < region.first_line:
        region = region.parent
    return {
        index
        for index, container in containers.items()
        if region.first_line <= index < region.end_line
        or sibling_key(container) == sibling_key(body)
    }


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeds Python's digit limit for integer conversion.
        return unescape(re.sub(r"&#\d{100,};?", "&#xfffd;", text))


@lru_cache(maxsize=4096)
def _classify_zone(tag: str, attributes: str, outer: int) -> int:
    """Return the zone of an element, given the zone ``outer`` of its enclosing element."""
    if outer == _HIDDEN or tag in ("html", "body"):
        return outer
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    style = values.get("style", "").replace(" ", "")
    if tag in _NON_TEXT_TAGS or "hidden" in values or "display:none" in style:
        return _HIDDEN
    if tag == "main" or values.get("role", "").strip("\"'") == "main":
        return _MAIN
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = set(re.findall("[a-z]+", _MODIFIER.sub("", labels)))
    if outer == _FURNITURE or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return _FURNITURE
    if tag == "header" or (words & _HEADER_WORDS and tag not in _PROSE_TAGS):
        return (
            _ARTICLE_HEADER
            if outer in (_MAIN, _ARTICLE, _ARTICLE_HEADER)
            else _FURNITURE
        )
    # Some sites wrap the whole page in a form, so an article within one still counts.
    if (
        tag == "article"
        or words & _ARTICLE_WORDS
        or "articlebody" in values.get("itemprop", "")
    ):
        return outer if outer == _ARTICLE_HEADER else _ARTICLE
    return _FORM if tag == "form" else outer
