"""Leaf blocks of an HTML page: their text, and the elements they stand in."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that stand inside a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: What a head may hold.  Anything else ends a head that was never closed.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of this kind ends an open one of the same row.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for tag in group}
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
_name_parts = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: list[str]
    link_chars: int


@dataclass
class _Element:
    tag: str
    names: list[str] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links = self.link_chars = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = [name for element in self.open if element.tag not in INLINE for name in (element.tag, *element.names)]
            self.blocks.append(Block(text, path, self.link_chars))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE and not self.hidden:
            self.end_block()
            if tag in ENDS_PARAGRAPH:
                self._close("p", within=ENDS_PARAGRAPH - {"p"})
            if tag in SIBLINGS:
                for sibling in SIBLINGS[tag]:
                    self._close(sibling, within={"ul", "ol", "dl", "table", "select"})
        if tag in EMPTY:
            return
        told = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append(_Element(tag, ["." + part for part in _name_parts.findall(told.lower())]))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not self.hidden:
            self.end_block()
        self._close(tag)

    def _end_head(self) -> None:
        if self.open and self.open[-1].tag == "head":
            self._close("head")

    def _close(self, tag: str, within: frozenset[str] | set[str] = frozenset()) -> None:
        """Close the innermost ``tag`` and all inside it, unless an element of ``within`` lies between."""
        for at in reversed(range(len(self.open))):
            if self.open[at].tag == tag:
                for element in self.open[at:]:
                    self.hidden -= element.tag in HIDDEN
                    self.links -= element.tag == "a"
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            self.link_chars += len(data) * (self.links > 0)


def page_blocks(html: str) -> list[Block]:
    """The page's blocks in order.  White space inside a block is one space; blank blocks are left out."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
