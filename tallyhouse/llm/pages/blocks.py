"""HTML parsing into blocks of visible text, each linked to its DOM element.

The parser accepts any string and runs in linear time. Unclosed tags are closed where a browser
would close them, to the extent that this affects blocks. Unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Inline elements do not split a text block. Void elements have no end tag.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is not rendered.
NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|=|[^>=]+)*)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Inline elements are not part of the tree."""

    tag: str
    names: str  # Space-separated class, id and role attribute values.
    parent: "Element | None"


class Block(NamedTuple):
    """A contiguous run of text between block-level tags."""

    text: str
    link_share: float
    element: Element


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the page's non-empty blocks and its elements (root first), both in document order.

    Character references are decoded. Whitespace and line breaks are collapsed to single spaces.
    """
    parser = _BlockParser()
    position = int(page.startswith("\ufeff"))
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _OpenElement(NamedTuple):
    tag: str
    element: Element  # This element if it is block-level, else its nearest block-level ancestor.
    depth: int  # Stack index of the entry that opened `element`.
    hidden: bool


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None)]
        self._stack = [_OpenElement("", self.elements[0], 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if not text or self._stack[-1].hidden:
            return
        if "&" in text:
            # Truncate very long numeric references: Python rejects them and they are invalid anyway.
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_share = min(self._link_chars / len(text), 1)
            self.blocks.append(Block(text, link_share, self._stack[-1].element))
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
        is_hidden = tag in NON_TEXT_TAGS or bool(
            is_hidden and tag not in ("html", "body")
        )
        if tag == "br":
            self.add_text(" ")
        if tag not in INLINE_TAGS and not self._open_tags["svg"]:
            self.end_block()
            while self._stack[-1].element.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._pop_to(self._stack[-1].depth)
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith(('"/', "'/", " /"))
            or raw_attrs == "/"
        ):
            return
        _, element, depth, is_parent_hidden = self._stack[-1]
        if tag not in INLINE_TAGS and not self._open_tags["svg"]:
            names = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            element = Element(tag, names, element)
            depth = len(self._stack)
            self.elements.append(element)
        self._stack.append(
            _OpenElement(tag, element, depth, is_parent_hidden or is_hidden)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        depth = len(self._stack) - 1
        while self._stack[depth].tag != tag:
            depth -= 1
        if depth <= self._stack[-1].depth:
            self.end_block()
        self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1
