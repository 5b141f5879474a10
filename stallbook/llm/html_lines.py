"""Parse a web page into text lines using the standard library's streaming HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, split into those that format text and those that define the page layout.
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table tbody tfoot thead tr ul".split()
)
_LAYOUT_BLOCKS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main menu nav section "
    "td th".split()
)
_BLOCKS = TEXT_BLOCKS | _LAYOUT_BLOCKS
_LINE_BREAK_TAGS = _BLOCKS | {"br", "hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Tokens in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus foot footer gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo rail recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADER_NAMES = frozenset({"header", "masthead"})
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Role(IntEnum):
    """An element's role, inferred from its markup. The highest role among an element and its ancestors applies."""

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element spanning the lines from ``first`` (inclusive) to ``last`` (exclusive)."""

    tag: str
    names: str
    parent: "Block | None"
    role: Role
    first: int
    last: int = 0


class Line(NamedTuple):
    """The text between two block boundaries. ``tags`` is the number of tags since the previous line."""

    text: str
    block: Block
    tags: int
    links: int
    link_chars: int

    @property
    def own_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    is_unseen: bool
    is_link: bool


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return the page's visible lines and blocks in document order. Unclosed tags are closed as in a browser."""
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHAR_REF.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("body", "", None, Role.CONTENT, 0)]
        self._open = [_OpenElement("", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCKS:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._open[-1].block.tag == implied_end_tag
                    and not self._open[-1].is_unseen
                ):
                    self._close(implied_end_tag)
        elif tag == "a":
            self._close("a")

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = _classify_role(tag, attributes)
        block = parent.block
        is_ignored = parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag not in _BLOCKS:
            is_ignored |= role == Role.FURNITURE and not (
                self._open_tags["pre"] or self._open_tags["code"]
            )
        elif not is_ignored:
            block = Block(
                tag, attributes.get("class", ""), block, role, len(self.lines)
            )
            self.blocks.append(block)
        is_link = tag == "a" and "href" in attributes
        self._links += is_link
        self._open.append(
            _OpenElement(tag, block, is_ignored, parent.is_link or is_link)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _LINE_BREAK_TAGS:
            self._end_line()
        self._tags += 1
        block_tag = self._open[-1].block.tag
        self._close(block_tag if tag in HEADINGS and block_tag in HEADINGS else tag)

    def handle_data(self, data):
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...`` as a comment, as browsers do. Older versions of the parser raise an error instead."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_line()
        self.blocks[0].last = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if there is one, and everything inside it."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            element = self._open[-1]
            if element.block is not self._open[-2].block:
                self._end_line()
                element.block.last = len(self.lines)
            self._open_tags[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if not self._parts or self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    self._open[-1].block,
                    self._tags,
                    self._links,
                    self._link_chars,
                )
            )
            self._tags = 0
        self._parts, self._links, self._link_chars = [], 0, 0


def _classify_role(tag: str, attributes: dict[str, str]) -> Role:
    if tag in _BOILERPLATE_TAGS:
        return Role.FURNITURE
    attribute_text = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    if attribute_text and tag != "main" and tag not in HEADINGS:
        tokens = {
            token.lower()
            for token in _NAME_PART.findall(_STATE_NAME.sub("", attribute_text))
        }
        if tokens & _BOILERPLATE_NAMES:
            return Role.FURNITURE
        if tokens & _HEADER_NAMES:
            return Role.HEADER
    return Role.HEADER if tag == "header" else Role.CONTENT


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style
    )
