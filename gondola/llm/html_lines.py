"""Strip HTML markup from a page, producing one line per text block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

# Matches comments, elements whose content is not rendered as text, tags and declarations. Unclosed
# constructs match to the end of the page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|<[!?][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
# Class names that would be false positives for boilerplate, such as has-sidebar or post-header.
IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)-\S+|(?:article|content|entry|post|story)[-_]*header)"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in page layout.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr html li ol p pre section summary table th tr ul".split()
)
SIBLING_CLOSED_TAGS = set("dd dt li option td th tr".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)
# Tokens in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe topbar "
    "widget".split()
)


@dataclass(eq=False)
class Element:
    """An HTML element. `box` is its nearest container ancestor, `article` its outermost article."""

    tag: str
    label: str = ""
    box: Element | None = None
    article: Element | None = None
    first_line: int = 0
    furniture: bool = False
    muted: bool = False


@dataclass(eq=False)
class Line:
    """A text block extracted from a page.

    `unlinked` is the number of characters outside links, `holder` is the enclosing block element,
    and `in_content` is True inside an <article> or <main> element.
    """

    text: str
    unlinked: int
    holder: Element
    in_content: bool


class _LineParser:
    """Tracks the open elements of a page, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self.furniture: list[range] = []
        self._stack = [Element("")]
        self._blocks = self._stack[:]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, raw: str) -> None:
        if not self._stack[-1].muted:
            text = (
                unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._open["a"]:
                self._linked += len(text.strip())

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                in_content = bool(self._open["article"] or self._open["main"])
                self.lines.append(
                    Line(text, non_link_chars, self._blocks[-1], in_content)
                )
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_line()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._blocks[-1]
        if is_block and (
            parent.tag == "p" or (parent.tag == tag and tag in SIBLING_CLOSED_TAGS)
        ):
            self.end(parent.tag)
            parent = self._blocks[-1]
        label, tokens, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
            tokens
        )
        element = Element(
            tag,
            label,
            box=parent if parent.tag in CONTAINER_TAGS else parent.box,
            article=parent.article,
            first_line=len(self.lines),
            furniture=is_boilerplate and tag not in ("html", "body", "main"),
            muted=self._stack[-1].muted
            or is_hidden
            or (is_boilerplate and not is_block),
        )
        if tag == "article" and not parent.article:
            element.article = element
        self._stack.append(element)
        self._open[tag] += 1
        if is_block:
            self._blocks.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open[tag]:
            while self._close_innermost() != tag:
                pass

    def finish(self) -> None:
        self.end_line()
        while len(self._stack) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        if element is self._blocks[-1]:
            self.end_line()
            self._blocks.pop()
            if element.furniture:
                self.furniture.append(range(element.first_line, len(self.lines)))
        return element.tag


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's combined class/id/role label, its tokens and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    label = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    is_hidden = "hidden" in values or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    tokens = NAME_TOKEN_PATTERN.findall(IGNORED_NAME_PATTERN.sub("", label))
    return label, {token.lower() for token in tokens}, is_hidden


def extract_page_lines(html: str) -> list[Line]:
    """Extract text blocks in document order, excluding those marked up as boilerplate.

    Two exceptions are kept: an article's own headline, and a page-wide wrapper such as a form,
    which is identified by containing a headline and most of the text.
    """
    parser, position = _LineParser(), 0
    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.finish()

    lines = parser.lines
    is_headline = [line.holder.tag == "h1" for line in lines]
    cum_headlines = [0, *accumulate(is_headline)]
    cum_chars = [
        0,
        *accumulate(line.unlinked * (line.holder.tag != "h1") for line in lines),
    ]
    depth_deltas = [0] * (len(lines) + 1)
    for span in parser.furniture:
        has_most_text = (
            2 * (cum_chars[span.stop] - cum_chars[span.start]) > cum_chars[-1]
        )
        if not (has_most_text and cum_headlines[span.stop] > cum_headlines[span.start]):
            depth_deltas[span.start] += 1
            depth_deltas[span.stop] -= 1
    return [
        line
        for line, boilerplate_depth, headline in zip(
            lines, accumulate(depth_deltas), is_headline
        )
        if not boilerplate_depth or (headline and line.in_content)
    ]
