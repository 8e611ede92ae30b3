"""Text blocks of HTML pages, with the tags around them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements whose content is never text to read.  All that may stand in a head is here or has no content.
HIDDEN = frozenset("annotation annotation-xml button canvas datalist iframe noscript object script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second right around it.
ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}

_SPACE = re.compile(r"\s+")
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[tuple[str, ...], ...]  # for every element around it: its tag, then words of its class, id and role
    linked: int                        # characters inside links


@dataclass
class _Hidden:
    """An open element whose content is not read, and what had been read before it."""

    tag: str
    depth: int           # elements around it
    blocks: int
    parts: int
    linked: int
    divided: bool = False  # a block has begun or ended inside


class _Reader(HTMLParser):
    """Collects blocks.

    What a hidden element holds is dropped at its end tag.  If that never comes,
    only the text up to the first block inside was its own; the rest is kept.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.path, self.parts, self.hidden = [], [], [], []
        self.linked = self.links = 0

    def drop(self, hidden: _Hidden) -> None:
        """Forget all that was read since ``hidden`` began."""
        del self.blocks[hidden.blocks:], self.parts[hidden.parts:]
        self.linked = hidden.linked

    def end_block(self) -> None:
        own = len(self.hidden)
        while own and not self.hidden[own - 1].divided:
            own -= 1
        if own < len(self.hidden):
            self.drop(self.hidden[own])
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(text, tuple(self.path), min(self.linked, len(text))))
        self.parts, self.linked = [], 0
        for hidden in self.hidden[own:]:
            hidden.blocks, hidden.parts, hidden.linked, hidden.divided = len(self.blocks), 0, 0, True

    def leave(self, depth: int) -> None:
        """Close all but the outermost ``depth`` elements, and the hidden ones inside them."""
        del self.path[depth:]
        while self.hidden and self.hidden[-1].depth > depth:
            self.hidden.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self.end_block()
            self.hidden = []
        if tag in HIDDEN:
            self.hidden.append(_Hidden(tag, len(self.path), len(self.blocks), len(self.parts), self.linked))
        elif tag in BLOCKS:
            self.end_block()
            self.links = 0
            inside = self.hidden[-1].depth if self.hidden else 0
            if len(self.path) > inside and self.path[-1][0] in (ENDS.get(tag), "p"):
                self.path.pop()
            if tag not in VOID:
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
                self.path.append((tag, *_NAME.findall(names)))
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            for i in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[i].tag == tag:
                    self.drop(self.hidden[i])
                    del self.path[self.hidden[i].depth:], self.hidden[i:]
                    break
        elif tag in BLOCKS:
            self.end_block()
            for i in range(len(self.path) - 1, -1, -1):
                if self.path[i][0] == tag:
                    self.leave(i)
                    break
        elif tag == "a":
            self.links = 0

    def handle_data(self, data):
        self.parts.append(data)
        self.linked += self.links * len(data)

    def parse_html_declaration(self, i):
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)


def read_blocks(html: str) -> list[Block]:
    """The page's blocks in order: references decoded, white space single, hidden parts left out."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks
