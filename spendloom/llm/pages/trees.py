"""Parse a page into a tree of block elements and text nodes, dropping elements with boilerplate tags.

Trees can be arbitrarily deep, so all traversals here and in the wrapper are iterative.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from spendloom.llm.pages.names import (
    ADVERT_WORDS,
    NameFeatures,
    BoilerplateLevel,
    extract_name_features,
)

TEXT = "#text"

# HTML tags grouped by role.
PARAGRAPH_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = frozenset(
    "main article section div center h1 hgroup address figure figcaption details summary fieldset "
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
ARTICLE_TAGS = frozenset("h1 h2 h3 ul ol table figure".split())
_CONTENT_SIGNAL_TAGS = ARTICLE_TAGS | {"main", "article", "p"}
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_EMPTY_NAME_FEATURES = NameFeatures((), (), BoilerplateLevel.NONE)


@dataclass(eq=False)
class Block:
    """An element with its children, or a text node. ``label`` combines its tag and name words, without digits.

    ``holds`` is the set of content signal tags found on this block or its descendants.
    """

    tag: str
    label: str
    classes: str = ""
    numbered_names: tuple[str, ...] = ()
    suspicion: BoilerplateLevel = BoilerplateLevel.NONE
    suspect_by_id_only: bool = False
    children: list[Block] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    silent: bool = False
    holds: frozenset[str] = frozenset()

    @property
    def frames_story(self) -> bool:
        """Whether this block wraps the main content, even if it is a form or has a name like ``sidebar-left``."""
        return "header" not in self.label and (
            "main" in self.holds or {"h1", "p"} <= self.holds
        )

    def walk(self) -> Iterator[Block]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack += reversed(block.children)

    def texts(self) -> list[Block]:
        return [block for block in self.walk() if block.text]


@dataclass(frozen=True)
class Page:
    title: str
    root: Block


def parse_page(html: str) -> Page:
    """Parse HTML leniently: unclosed elements end with their parent, and unmatched end tags are ignored."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    prune(builder.root, _is_boilerplate_by_tag)
    return Page("".join(builder.title), builder.root)


def prune(root: Block, is_boilerplate: Callable[[Block], bool]) -> None:
    """Remove boilerplate and empty elements in place, keeping the headline of a removed article header."""
    elements = [(root, False)]
    for block, in_article in elements:
        retained = []
        for child in block.children:
            if not is_boilerplate(child):
                retained.append(child)
            elif in_article and "header" in child.label:
                retained += find_outermost([child], "h1")
        block.children = retained
        elements += [
            (child, in_article or child.tag in ("main", "article"))
            for child in retained
            if child.children
        ]
    for block, _ in reversed(elements):
        block.children = [
            child for child in block.children if child.text or child.children
        ]
        _record_content_tags(block)


def find_outermost(blocks: list[Block], tag: str) -> list[Block]:
    """Find elements with the given tag among ``blocks`` and their descendants, excluding nested matches."""
    matches, stack = [], blocks[::-1]
    while stack:
        if (block := stack.pop()).tag == tag:
            matches.append(block)
        elif tag in block.holds:
            stack += reversed(block.children)
    return matches


def _record_content_tags(block: Block) -> None:
    block.holds = (_CONTENT_SIGNAL_TAGS & {block.tag}).union(
        *(child.holds for child in block.children)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Block("body", "body")
        self.title: list[str] = []
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].silent:
                self._end_text()
            return
        if tag in ("html", "body"):
            return
        attributes = dict(attrs)
        names = [attributes.get(name) or "" for name in ("class", "id", "role")]
        features = extract_name_features(*names) if any(names) else _EMPTY_NAME_FEATURES
        is_hidden = bool(attrs) and _is_hidden(attributes)
        is_block = tag in _BLOCK_TAGS
        is_inline_ad = (
            not is_block
            and not ADVERT_WORDS.isdisjoint(features.words)
            and features.suspicion > BoilerplateLevel.WEAK
        )
        while is_block and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        if self._open[-1].silent or tag in _IGNORED_TAGS or is_hidden or is_inline_ad:
            self._push(Block(tag, tag, silent=True))
        elif is_block:
            self._start_block(tag, names[0], features)
        elif tag == "a":
            self._in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data.strip())
        elif self._open[-1].tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_text()

    def _start_block(self, tag: str, classes: str, features: NameFeatures) -> None:
        self._end_text()
        label = " ".join(["p" if tag in PARAGRAPH_TAGS else tag, *features.words[:2]])
        block = Block(
            tag,
            label,
            classes,
            features.numbered_names,
            features.suspicion,
            features.suspect_by_id_only,
        )
        self._open[-1].children.append(block)
        self._push(block)

    def _push(self, block: Block) -> None:
        self._open.append(block)
        self._open_tags[block.tag] += 1

    def _pop(self) -> Block:
        if not self._open[-1].silent:
            self._end_text()
            self._in_link = False
            _record_content_tags(self._open[-1])
        self._open_tags[self._open[-1].tag] -= 1
        return self._open.pop()

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    Block(TEXT, TEXT, text=text, link_chars=self._link_chars)
                )
            self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_boilerplate_by_tag(block: Block) -> bool:
    return block.tag in _BOILERPLATE_TAGS and not (
        block.tag == "form" and block.frames_story
    )
