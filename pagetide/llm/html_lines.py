"""Parse a page's HTML into lines of text, one per block, annotated with structural metadata."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

# Zones a line can belong to: unclassified, the main region, an article, a header inside the main region or an
# article, or boilerplate (FURNITURE).
PLAIN, MAIN, ARTICLE, INNER_HEADER, FURNITURE = range(5)

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select noscript template svg object".split()
)
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p li dt dd ul ol dl blockquote pre".split())
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "body main article section div header footer nav aside form menu dialog figure figcaption address details "
    "summary fieldset center table caption tr td th hr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("li dt dd tr td th".split())

# Keywords in a class, id or role that identify a zone, and names that only describe layout.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(nav|navbar|navigation|menu|breadcrumbs?|pagination|masthead|banner|footer|contentinfo|sidebar"
    r"|complementary|widget|related|share|social|newsletter|subscribe|cookies?|consent|notice|popup|modal|dialog"
    r"|ads?|adverts?|advertisement|sponsor(ed)?|promo|comments?|replies)(?![a-z])"
)
HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])header(?![a-z])")
ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![\w-])(article|post|entry|story)([-_]*(body|content|text))?(?![\w-])"
)
MAIN_NAME_PATTERN = re.compile(r"(?<![\w-])(main|content|main[-_]?content)(?![\w-])")
LAYOUT_NAME_PATTERN = re.compile(r"(?<![a-z])(has|with|no|tag|category)-\S+")
SEMANTIC_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
CLASS_ATTRIBUTE_PATTERN = re.compile(r"""\sclass\s*=\s*("[^"]*"|'[^']*'|\S+)""")
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# Matches comments, non-text elements, tags and declarations. Unclosed constructs extend to the end of the page.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)

# A numeric character reference with too many digits to be valid, which Python would fail to parse.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Outside an article, a line whose link density exceeds this threshold is treated as a menu.
MAX_LINK_SHARE = 0.7


class Line(NamedTuple):
    """A block's text and its zone.

    ``style`` is a hash of the tags and classes of its ancestor containers, and ``shared_depth`` is the number of
    containers it shares with the previous line.
    """

    text: str
    zone: int
    style: int
    shared_depth: int
    is_headline: bool


class _Element(NamedTuple):
    tag: str = ""
    zone: int = PLAIN
    style: int = 0
    depth: int = 0


def _infer_semantic_tag(tag: str, attributes: str) -> str:
    """Return the semantic tag implied by the element's attributes, falling back to ``tag``."""
    if not attributes or tag in BOILERPLATE_TAGS or tag in ("html", "body", "main"):
        return tag
    names = LAYOUT_NAME_PATTERN.sub(
        "", " ".join(SEMANTIC_ATTRIBUTE_PATTERN.findall(attributes))
    )
    if BOILERPLATE_NAME_PATTERN.search(names) or (
        ("hidden" in attributes or "none" in attributes)
        and HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    ):
        return "aside"
    if not names or tag in PARAGRAPH_TAGS or tag == "article":
        return tag
    tag_patterns = (
        (HEADER_NAME_PATTERN, "header"),
        (ARTICLE_NAME_PATTERN, "article"),
        (MAIN_NAME_PATTERN, "content"),
    )
    return next(
        (
            semantic_tag
            for pattern, semantic_tag in tag_patterns
            if pattern.search(names)
        ),
        tag,
    )


def _get_child_zone(parent_zone: int, semantic_tag: str) -> int:
    """Return the zone of an element opened inside ``parent_zone``."""
    # Some sites wrap the whole page in a form, or in an element that is named after its sidebar.
    if semantic_tag == "main" or (semantic_tag == "content" and parent_zone == PLAIN):
        return MAIN
    if parent_zone == FURNITURE or semantic_tag in BOILERPLATE_TAGS:
        return FURNITURE
    if semantic_tag == "header":
        return FURNITURE if parent_zone == PLAIN else INNER_HEADER
    return (
        ARTICLE
        if semantic_tag == "article"
        or (parent_zone == INNER_HEADER and semantic_tag in HEADING_TAGS)
        else parent_zone
    )


class _LineParser:
    """Track open elements, inferring missing end tags as a browser would, and collect the text of each block."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._home = _Element()
        self._shared_depth = self._link_chars = 0
        self._after_break = self._in_headline = False

    def text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not raw_text.isspace():
            self._after_break = False
            if not self._parts or self._home.zone == FURNITURE != element.zone:
                self.end_line()
                self._home, self._in_headline = element, bool(self._open_tags.get("h1"))
            elif element.zone == FURNITURE != self._home.zone:
                return
        elif not self._parts:
            return
        self._parts.append(html.unescape(raw_text))
        if self._open_tags.get("a"):
            self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_line()
            self.text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self.end("p")
            if tag in OPTIONAL_END_TAGS and self._open[-1].tag == tag:
                self.end(tag)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            _, zone, style, depth = self._open[-1]
            if tag in BLOCK_TAGS and tag not in PARAGRAPH_TAGS:
                style = zlib.crc32(
                    " ".join(
                        [tag, *CLASS_ATTRIBUTE_PATTERN.findall(attributes)]
                    ).encode(),
                    style,
                )
                depth = depth + 1
            self._open.append(
                _Element(
                    tag,
                    _get_child_zone(zone, _infer_semantic_tag(tag, attributes)),
                    style,
                    depth,
                )
            )
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        closed_tag = None if self._open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            _, zone, style, depth = self._home
            is_menu = (
                zone != ARTICLE
                and not self._in_headline
                and self._link_chars > MAX_LINK_SHARE * len(text)
            )
            zone = FURNITURE if is_menu or zone == INNER_HEADER else zone
            self.lines.append(
                Line(text, zone, style, self._shared_depth, self._in_headline)
            )
            self._shared_depth = depth
        self._parts, self._link_chars = [], 0


def parse_page_lines(page_html: str | None) -> list[Line]:
    """Parse HTML into one line per block, in page order.

    Character references are decoded and whitespace is collapsed. Two consecutive ``<br>`` tags end a block.
    """
    parser = _LineParser()
    position = 0
    page_html = OVERLONG_CHARREF_PATTERN.sub("\ufffd", page_html or "")
    for match in MARKUP_PATTERN.finditer(page_html):
        if position < match.start():
            parser.text(page_html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes.lower())
    parser.text(page_html[position:] + " ")
    parser.end_line()
    return parser.lines
