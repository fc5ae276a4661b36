"""Parse HTML into block-level elements and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh64

# Tag names, grouped by how the HTML standard parses and renders them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits, already beyond the Unicode range: int() raises on thousands of digits.
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """A block-level element that spans the text blocks in the index range ``[first, stop)``.

    ``digest`` hashes the tags and text of its subtree. Attributes are excluded because they often
    differ between instances of the same template.
    """

    __slots__ = ("tag", "attributes", "parent", "first", "stop", "digest")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None, first: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = self.stop = first
        self.digest = xxh64(tag.encode())


class Block(NamedTuple):
    """A block of visible text, with entities decoded and whitespace collapsed."""

    text: str
    element: Element
    is_link: bool


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements (root first) and text blocks, both in document order."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, raw_attributes in _tokens(html):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attributes)
    builder.end(builder.elements[0].tag)
    return builder.elements, builder.blocks


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is_end_tag, tag, raw_attributes)`` for each markup token.

    The tag is empty for comments, declarations and the trailing text.
    """
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(slash), tag, raw_attributes
        position = match.end()
        if (
            tag in RAW_TEXT_END_PATTERNS
            and not slash
            and not raw_attributes.endswith("/")
        ):
            end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    yield html[position:], False, "", ""


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _TreeBuilder:
    def __init__(self):
        self.current = Element("#page", {}, None, 0)
        self.elements, self.blocks = [self.current], []
        # Stack of open elements as (tag, is_block, is_hidden) tuples.
        self.open = [(self.current.tag, True, False)]
        self.open_tags = Counter([self.current.tag])
        self.pending = []
        self.has_link = False
        self.has_plain_text = False

    def add_text(self, text: str) -> None:
        if self.open[-1][2]:
            return
        if "&" in text:
            text = unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self.pending.append(text)
        if self.open_tags["a"]:
            self.has_link = True
        elif not self.has_plain_text:
            self.has_plain_text = any(map(str.isalnum, text))

    def start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag != "br" and self.current.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self.current.tag)
        if (
            tag in VOID_TAGS
            or not is_block
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            return
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_hidden = (
            self.open[-1][2]
            or tag in NON_TEXT_TAGS
            or bool(raw_attributes)
            and _is_hidden(attributes)
        )
        self.open.append((tag, is_block, is_hidden))
        self.open_tags[tag] += 1
        if is_block:
            self.current = Element(tag, attributes, self.current, len(self.blocks))
            self.elements.append(self.current)

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag == "p":
            self._end_block()
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, is_block, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1
            if is_block:
                self._end_block()
                element, self.current = self.current, self.current.parent
                element.stop = len(self.blocks)
                if self.current and element.first < element.stop:
                    self.current.digest.update(element.digest.digest())

    def _end_block(self) -> None:
        if not self.pending:
            return
        if text := " ".join("".join(self.pending).split()):
            self.blocks.append(
                Block(text, self.current, self.has_link and not self.has_plain_text)
            )
            self.current.digest.update(f"\n{text}".encode())
        self.pending, self.has_link, self.has_plain_text = [], False, False
