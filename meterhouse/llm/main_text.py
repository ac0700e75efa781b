"""Extract a page's main text by removing boilerplate identified from its markup.

Frequency-based template detection finds content repeated across a site, but misses rotating ads
and user comments, and cannot work on single-page sites. These heuristics cover those cases.
"""

import re
from collections.abc import Container, Iterable
from itertools import accumulate, groupby

from meterhouse.llm.html_outline import BLOCK_TAGS, PROSE_TAGS, Element, Outline

BOILERPLATE_TAGS = frozenset("nav header footer aside form dialog menu".split())

# Keywords in a role, id or class attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    header masthead banner footer contentinfo copyright sidebar complementary widget related
    recommended share sharing social notice cookie cookies consent gdpr alert dialog modal popup
    newsletter subscribe signup login ad ads advert adverts advertisement advertising sponsor
    sponsored promo comment comments reply replies discussion
    topnav sidenav subnav mainmenu submenu sharebar adbox adslot adsense adsbygoogle
    commentlist disqus respond
    """.split())

# Minimum link count and link density (link text / all text) for a block to count as a menu.
MIN_MENU_LINKS = 3
MENU_LINK_SHARE = 0.7

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `tag-social` and `with-sidebar` do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:category|tag|has|with|no)[-_]\S+")
_ROOT_TAGS = ("html", "body", "main", "article")
_CONTAINER_TAGS = ("html", "body", "div", "section", "td")


class Page:
    """A parsed HTML page whose subtrees can be listed for template detection and then removed."""

    def __init__(self, html: str):
        outline = Outline(html)
        self._pieces = outline.pieces
        self._elements = outline.elements
        self._erase(element for element in self._elements if element.hidden)
        self._ends = self._running_lengths()

    def subtrees(self) -> list[Element]:
        """Return the template candidates: non-root block elements that contain text."""
        blocks = (
            e for e in self._elements if e.tag in BLOCK_TAGS and e.tag not in _ROOT_TAGS
        )
        return [block for block in blocks if self.share_of(block)]

    def share_of(self, element: Element) -> float:
        """Return the fraction of the page's text contained in the element."""
        return (self._ends[element.end] - self._ends[element.start]) / max(
            self._ends[-1], 1
        )

    def main_text(self, templates: Container[int] = ()) -> str:
        """Remove the template subtrees, then other boilerplate, and join the remaining blocks."""
        self._erase(
            element for element in self.subtrees() if element.subtree in templates
        )
        self._erase_furniture()
        self._erase_menus()
        self._erase_outside_article()
        runs = groupby(self._pieces, lambda piece: piece is not None)
        blocks = (" ".join("".join(run).split()) for is_text, run in runs if is_text)
        return "\n\n".join(filter(None, blocks))

    def article_blocks(self) -> set[Element]:
        """Return the blocks that contain article text. Call this after `main_text`.

        If no tag marks the article, fall back to the innermost container with most of the remaining
        text, plus any siblings that contain prose and have the same tag and name tokens.
        """
        offsets = self._running_lengths()
        sizes = {
            e: size
            for e in self._elements
            if (size := offsets[e.end] - offsets[e.start])
        }
        if not sizes or any(
            element.tag in ("article", "main", "h1") for element in sizes
        ):
            return set(sizes)
        *_, container = (
            e for e in sizes if e.tag in _CONTAINER_TAGS and 2 * sizes[e] > offsets[-1]
        )
        with_prose = set()
        for element in reversed(sizes):
            if element.tag in PROSE_TAGS or element in with_prose:
                with_prose.update((element, element.parent))
        article_elements = {container}
        signature = (container.parent, container.tag)
        for element in sizes:
            is_match = (
                element.parent,
                element.tag,
            ) == signature and element in with_prose
            is_match = is_match and _NAME_PART_PATTERN.findall(
                element.names
            ) == _NAME_PART_PATTERN.findall(container.names)
            if is_match or element.parent in article_elements:
                article_elements.add(element)
        while container := container.parent:
            article_elements.add(container)
        return article_elements

    def _erase_furniture(self) -> None:
        main_containers = self._holders_of("main")
        title_containers = self._holders_of("h1")
        article_containers = title_containers or self._holders_of("article")
        boilerplate = []
        article_headers = []
        article_end = 0
        for element in self._elements:
            if element.tag in ("main", "article"):
                article_end = max(article_end, element.end)
            markers = _boilerplate_markers(element)
            if not markers or element.tag == "body" or element in main_containers:
                continue
            if element not in article_containers:
                boilerplate.append(element)
            elif markers == {"header"} and element.start < article_end:
                article_headers.append(element)
            elif element.tag != "article" and self.share_of(element) <= 0.5:
                # A larger element is an article wrapper, e.g. `<div class="content-sidebar">`.
                boilerplate.append(element)
        self._erase(boilerplate)
        self._erase(
            article_headers, sparing=[e for e in self._elements if e.tag == "h1"]
        )

    def _erase_menus(self) -> None:
        """Remove menus bottom-up, so a nested menu does not inflate its parent's link density."""
        offsets, menus = self._running_lengths(), []
        link_stats = {element: [0, 0, 0] for element in self._elements}
        for element in reversed(self._elements[1:]):
            n_links, link_chars, removed_chars = link_stats[element]
            size = offsets[element.end] - offsets[element.start]
            if element.tag == "a":
                n_links = int(size > removed_chars)
                link_chars = size - removed_chars
            elif element.tag in BLOCK_TAGS and element.tag not in _ROOT_TAGS:
                if n_links >= MIN_MENU_LINKS and link_chars >= MENU_LINK_SHARE * (
                    size - removed_chars
                ):
                    menus.append(element)
                    n_links, link_chars, removed_chars = 0, 0, size
            parent_stats = link_stats[element.parent]
            parent_stats[:] = (
                parent_stats[0] + n_links,
                parent_stats[1] + link_chars,
                parent_stats[2] + removed_chars,
            )
        self._erase(reversed(menus))

    def _erase_outside_article(self) -> None:
        """Keep the tagged article, falling back to the block with the title and most of the text."""
        offsets = self._running_lengths()
        sizes = {e: offsets[e.end] - offsets[e.start] for e in self._elements}
        remaining = [element for element, size in sizes.items() if size]
        titles = [element for element in remaining if element.tag == "h1"]
        for tag in ("article", "main"):
            if candidates := [element for element in remaining if element.tag == tag]:
                largest = max(candidates, key=sizes.get)
                if any(largest.start <= title.start < largest.end for title in titles):
                    return self._erase(self._elements[:1], sparing=candidates)
                if 2 * sum(map(sizes.get, candidates)) >= offsets[-1]:
                    return self._erase(self._elements[:1], sparing=candidates + titles)
        if len(titles) == 1:
            block, title_size = titles[0].parent, sizes[titles[0]]
            while 2 * (sizes[block] - title_size) < offsets[-1] - title_size:
                block = block.parent
            # The article may continue in sibling blocks with the same tag and name tokens.
            signature = block.parent, block.tag, _NAME_PART_PATTERN.findall(block.names)
            sections = [
                e
                for e in remaining
                if (e.parent, e.tag, _NAME_PART_PATTERN.findall(e.names)) == signature
            ]
            prose_siblings = [
                e for e in remaining if e.parent is block.parent and e.tag in PROSE_TAGS
            ]
            self._erase(self._elements[:1], sparing=sections + prose_siblings)

    def _holders_of(self, tag: str) -> set[Element]:
        """Return the elements with this tag and all their ancestors."""
        containers = set()
        for element in reversed(self._elements[1:]):
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))
        return containers

    def _erase(
        self, elements_in_page_order: Iterable[Element], sparing: Iterable[Element] = ()
    ) -> None:
        original, erased_end = self._pieces[:], 0
        for element in elements_in_page_order:
            for position in range(max(element.start, erased_end), element.end):
                self._pieces[position] = self._pieces[position] and ""
            erased_end = max(erased_end, element.end)
        for element in sparing:
            self._pieces[element.start : element.end] = original[
                element.start : element.end
            ]

    def _running_lengths(self) -> list[int]:
        return [
            0,
            *accumulate(len(piece.strip()) if piece else 0 for piece in self._pieces),
        ]


def _boilerplate_markers(element: Element) -> set[str]:
    words = (
        _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", element.names))
        if element.names
        else ()
    )
    return {word.lower() for word in words} & BOILERPLATE_NAMES | {
        element.tag
    } & BOILERPLATE_TAGS
