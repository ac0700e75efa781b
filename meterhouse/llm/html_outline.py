"""Lenient HTML parser that extracts a page's text and elements and hashes each subtree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh64_intdigest

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption tr td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset("""
    html body main article section div header footer nav aside form fieldset dialog details summary
    address figure hgroup center menu ul ol dl table thead tbody tfoot hr
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset("""
    title script style noscript template svg canvas iframe button select textarea datalist
    video audio object noembed noframes
    """.split())

# Maps an open element's tag to the start tags that close it when its end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element whose text is `pieces[start:end]` of its `Outline`."""

    tag: str
    names: str
    parent: "Element | None"
    start: int
    hidden: bool = False
    end: int = 0
    subtree: int = 0
    content: list[str] = field(default_factory=list)


class Outline(HTMLParser):
    """Parses a page into text `pieces`, with None between blocks, and `elements` in document order.

    Parsing is iterative, so deeply nested markup cannot overflow the stack.
    """

    def __init__(self, html: str):
        super().__init__()
        self.pieces: list[str | None] = []
        self.elements = [Element("html", "", None, 0)]
        self._open = self.elements[:]
        self._open_blocks = self.elements[:]
        self._open_tags = Counter()
        self.feed(html)
        self.close()
        self._close_through(self.elements[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1].tag, ()):
            self._close_through(self._open_blocks[-1])
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(" " if tag == "br" else None)
        if tag in VOID_TAGS or tag in ("html", "head"):
            return
        attributes = {name: value or "" for name, value in attrs}
        names = self._names(tag, attributes) if attributes else ""
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = Element(
            tag, names, self._open[-1], len(self.pieces), hidden or tag in IGNORED_TAGS
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        for element in reversed(self._open):
            if element.tag == tag:
                return self._close_through(element)
            if (
                element.tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in IGNORED_TAGS
            ):
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self.pieces.append(data)
            self._open[-1].content.append(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat as a bogus comment, as browsers do. The standard parser raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def _names(self, tag: str, attributes: dict[str, str]) -> str:
        """Return the role, id and class values that indicate an element's purpose in the page.

        Spans in code blocks are skipped because syntax highlighters name them by token type. Most
        heading ids are skipped too, as they tend to be slugs of the text, such as `related-work`.
        """
        if tag == "span" and (self._open_tags["pre"] or self._open_tags["code"]):
            return ""
        is_anchor = tag in HEADING_TAGS and attributes.get("id") != "comments"
        attr_names = ("role", "class") if is_anchor else ("role", "id", "class")
        return " ".join(attributes[name] for name in attr_names if name in attributes)

    def _close_through(self, target: Element) -> None:
        while True:
            element = self._open.pop()
            element.end = len(self.pieces)
            serialised = f"<{element.tag}>{''.join(element.content)}".encode()
            element.subtree = xxh64_intdigest(serialised) >> 1
            self._open_tags[element.tag] -= 1
            if element.parent and not element.hidden:
                element.parent.content.append(f"<{element.subtree}>")
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(None)
            if element is target:
                return
