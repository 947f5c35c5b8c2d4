"""Parse HTML into a tree of block elements whose leaves are runs of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# Tag names grouped by how browsers handle them.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset(["body", "head", "html"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_ONLY_TAGS = _HEADING_TAGS | {"p", "pre"}

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_NAMING_ATTRIBUTES = frozenset(["aria-label", "class", "id", "itemprop", "role"])
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long numeric character references, since Python rejects integer strings with thousands of digits.
# Eight digits already exceed the largest code point.
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element or text run. Nodes are indexed in document order; `end` is the exclusive end of the subtree."""

    tag: str
    parent: int
    end: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    controls: int = 0


class Page(NamedTuple):
    """A parsed page. The first node is the root and is its own parent."""

    nodes: list[Node]
    title: str


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: its own or enclosing block index, and the state its text inherits."""

    tag: str
    block: int
    inline_names: str
    linked: bool
    hidden: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.title = [Node("body", 0, 1)], ""
        self._open = [_OpenElement("", 0, "", False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._run_names, self._run_link_chars = None, 0
        # True if the current text run is a single custom element, in which case another one starts a new run.
        self._run_is_custom = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("button", "input", "select", "textarea"):
            self.nodes[self._open[-1].block].controls += 1
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._open[-1].hidden:
                self._end_run()
            return
        names, hidden = "", tag in _NON_CONTENT_TAGS
        # Ignore names inside code, which are for syntax highlighting, and heading ids, which repeat the heading text.
        in_code = self._depths["pre"] or self._depths["code"]
        for name, value in attrs:
            if (
                name in _NAMING_ATTRIBUTES
                and value
                and not in_code
                and not (name == "id" and tag in _HEADING_TAGS)
            ):
                names += " " + value
            hidden |= (
                name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE.search(value or ""))
            )
        is_block = tag in _BLOCK_TAGS or ("-" in tag and not self._within_text())
        if is_block and self._open[-1].tag not in _NON_CONTENT_TAGS:
            self._end_run()
            while (
                current := self.nodes[self._open[-1].block].tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._depths[current][-1])
        _, block, inline_names, linked, parent_hidden = self._open[-1]
        if is_block:
            self.nodes.append(Node(tag, block, 0, names))
            block = len(self.nodes) - 1
            names = ""
            inline_names = ""
        linked |= tag == "a" and any(name == "href" for name, _ in attrs)
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag, block, names or inline_names, linked, hidden or parent_hidden
            )
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element and its open descendants. An inline end tag never closes a block."""
        if depths := self._depths[tag]:
            block = self._open[depths[-1]].block
            is_block = block != self._open[depths[-1] - 1].block
            if is_block and "-" in tag and block == len(self.nodes) - 1:
                self._close_as_inline(depths[-1])
            elif is_block or tag in _NON_CONTENT_TAGS or block == self._open[-1].block:
                self._close(depths[-1])
        elif tag == "p":
            self._end_run()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.hidden:
            if element.tag == "title" and not self.title:
                self.title = " ".join(data.split())
            return
        self._run.append(data)
        if not data.isspace():
            # A text run inherits an inline element's names only if that element contains the entire run.
            self._run_names = (
                element.inline_names
                if self._run_names in (None, element.inline_names)
                else ""
            )
            self._run_link_chars += element.linked * len(data)
            self._run_is_custom = False

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat an unrecognized `<![` section as a comment, as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the incomplete markup.
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_run()
        self._close(1)
        self.nodes[0].end = len(self.nodes)

    def _within_text(self) -> bool:
        has_text = self._run_names is not None and not self._run_is_custom
        return has_text or self.nodes[self._open[-1].block].tag in _TEXT_ONLY_TAGS

    def _close_as_inline(self, depth: int) -> None:
        """Close a text-only custom element as inline, so that the text after it continues the same run."""
        element = self.nodes.pop()
        self.nodes[element.parent].controls += element.controls
        if self._run_names is not None:
            self._run_names, self._run_is_custom = (
                self._run_names or element.names,
                True,
            )
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            if (block := self._open[-1].block) != self._open[-2].block:
                if not self._open[-2].hidden:
                    self._end_run()
                self.nodes[block].end = len(self.nodes)
            self._depths[self._open.pop().tag].pop()

    def _end_run(self) -> None:
        if self._run_names is not None:
            text = " ".join("".join(self._run).split())
            link_chars = min(self._run_link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    self._open[-1].block,
                    len(self.nodes) + 1,
                    self._run_names,
                    text,
                    link_chars,
                )
            )
        self._run, self._run_names, self._run_link_chars = [], None, 0


def parse(html: str) -> Page:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    return Page(builder.nodes, builder.title)
