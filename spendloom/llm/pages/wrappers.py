"""Wrapper induction: learn the template shared by a site's pages and locate their main content.

Pages are aligned with a growing template by simple tree matching (Yang, 1991; Zhai and Liu, 2005). Siblings of the
same shape, such as an article's paragraphs, share one *slot*. Text that nearly all pages have in the same slot
belongs to the template. The main content is the remaining text in the region where the pages differ most.

Reader comments and teasers vary too. When the markup does not identify them, they are detected as *posts*: containers
that repeat within a page and nearly always have a signature, i.e. a link or a short line such as a name or a date.

Elements with a boilerplate-like class or id are aligned as usual, then classified by their slot's content across the
site. A weak signal only removes slots with little prose; a strong one removes a slot unless it has the main content.
A rare id is always a weak signal: boilerplate recurs, whereas a single article may have a section on cookies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import takewhile

from spendloom.llm.pages.matching import Matcher
from spendloom.llm.pages.names import BoilerplateLevel
from spendloom.llm.pages.trees import (
    PARAGRAPH_TAGS,
    ARTICLE_TAGS,
    TEXT,
    Block,
    Page,
    find_outermost,
    prune,
)

CONSTANT_SHARE = 0.8
DUPLICATE_SHARE = 0.9
LINK_SHARE = 0.7
PROSE_SHARE = 0.5
RARE_SHARE = 0.25
REGION_SHARE = 0.6
POST_WEIGHT = 0.1
SIGNATURE_CHARS = 40

_LAYOUT_TAGS = ("div", "tr", "td")
_POST_TAGS = ("div", "section", "article", "li")
_SUBHEADING_TAGS = ("h2", "h3")


@dataclass(frozen=True, eq=False)
class Shape:
    """The subtree structure shared by blocks with the same label and child shapes."""

    label: str
    children: tuple[Shape, ...]


@dataclass(eq=False)
class TemplateSlot:
    """A template node. For each shape aligned with it, it caches the mapping from child shapes to slots."""

    label: str
    in_prose: bool = False
    children: list[TemplateSlot] = field(default_factory=list)
    alignments: dict[Shape, dict[Shape, TemplateSlot]] = field(default_factory=dict)

    def take(self, shape: Shape, matcher: Matcher) -> dict[Shape, TemplateSlot]:
        """Map each child of ``shape`` to its matching slot, inserting new slots for unmatched children."""
        if shape not in self.alignments:
            matches = matcher.partners(self, shape)
            merged = []
            cursor = 0
            self.alignments[shape] = {}
            for j, child in enumerate(shape.children):
                if j in matches:
                    merged += self.children[cursor : (cursor := matches[j] + 1)]
                else:
                    merged.append(
                        TemplateSlot(
                            child.label,
                            in_prose=self.label.partition(" ")[0] in ("p", "h1"),
                        )
                    )
                self.alignments[shape][child] = merged[-1]
            self.children = merged + self.children[cursor:]
        return self.alignments[shape]


@dataclass(eq=False)
class SlotUsage:
    """Statistics for one slot across the deduplicated pages. The last three totals include descendant slots."""

    in_prose: bool
    n_pages: int = 0
    pages_with: Counter[str] = field(default_factory=Counter)
    n_chars: int = 0
    link_chars: int = 0
    n_blocks: int = 0
    n_repeated: int = 0
    n_signed: int = 0
    in_post: bool = False
    all_chars: int = 0
    varying_chars: float = 0
    prose_chars: int = 0

    @property
    def holds_posts(self) -> bool:
        return self.n_signed >= max(2, CONSTANT_SHARE * self.n_repeated)

    def is_template(self, text: str) -> bool:
        """Return whether the text is constant in this slot, or the slot is a menu (non-prose and mostly links)."""
        return text in self._constants or (
            not self.in_prose and self.link_chars > LINK_SHARE * self.n_chars
        )

    @cached_property
    def _constants(self) -> set[str]:
        """The texts that occur in this slot on nearly all pages.

        Prose has stricter rules: two articles may share a paragraph, and versions of one article share most of theirs.
        """
        min_pages = max(3 if self.in_prose else 2, CONSTANT_SHARE * self.n_pages)
        texts = {text for text, count in self.pages_with.items() if count >= min_pages}
        shared_chars = sum(len(text) * self.pages_with[text] for text in texts)
        are_versions = (
            self.in_prose
            and 1 < len(texts) < len(self.pages_with)
            and 2 * shared_chars > self.n_chars
        )
        return set() if are_versions else texts


class Wrapper:
    """Content extractor induced from a site's pages and valid only for those pages. Prunes their trees in place."""

    def __init__(self, pages: Sequence[Page]) -> None:
        unique_pages = _deduplicate_pages(pages)
        self._constant_names = _constant_names(unique_pages)
        self._shapes = {}
        template, slot_by_block = TemplateSlot("body"), {}
        for page in pages:
            slot_by_block |= self._align(template, page.root)
        self._count(unique_pages, slot_by_block)
        if any(block.suspicion for block in slot_by_block):
            self._few_pages = RARE_SHARE * len(unique_pages)
            self._undisputed = sum(
                (self._undisputed_prose(page.root) for page in unique_pages), Counter()
            )
            for page in pages:
                prune(page.root, self._is_furniture)
            self._count(unique_pages, slot_by_block)

    def extract(self, page: Page) -> str:
        """Extract the main content of a page, one block per line."""
        main = self._heaviest(find_outermost([page.root], "main")) or [page.root]
        articles = self._heaviest(find_outermost(main, "article"))
        region = (
            self._headline_before(articles[0], main) + articles
            if articles
            else self._narrowed(main)
        )
        text_nodes = [node for block in region for node in self._content(block)]
        return "\n".join(
            node.text for node in self._without_closing_posts(text_nodes, page)
        )

    def _headline_before(self, article: Block, region: list[Block]) -> list[Block]:
        """For an article without a headline, return the preceding headline if no other content lies between them."""
        if "h1" in article.holds:
            return []
        preceding = list(
            takewhile(
                lambda block: block is not article,
                (b for root in region for b in root.walk()),
            )
        )
        last_content = next(filter(self._is_content, reversed(preceding)), None)
        headlines = [
            block
            for block in preceding
            if block.tag == "h1" and "article" not in block.holds
        ]
        return [block for block in headlines[-1:] if last_content in block.texts()]

    def _without_closing_posts(
        self, text_nodes: list[Block], page: Page
    ) -> list[Block]:
        """Drop trailing posts and their heading. If at most a headline precedes them, keep them as the content."""
        if not text_nodes or not self._slots[text_nodes[-1]].in_post:
            return text_nodes
        headings = {
            node
            for block in page.root.walk()
            if block.tag in _SUBHEADING_TAGS
            for node in block.texts()
        }
        ends = [
            end
            for end, node in enumerate(text_nodes, 1)
            if not self._slots[node].in_post and node not in headings
        ]
        return text_nodes[: ends[-1]] if len(ends) > 1 else text_nodes

    def _label(self, block: Block) -> str:
        """Return the alignment label, under which ``post-7`` matches ``post-8`` but ``col-4`` and ``col-8`` differ."""
        if not block.numbered_names:
            return block.label
        return " ".join(
            [
                block.label,
                *(
                    name
                    for name in block.numbered_names
                    if name in self._constant_names
                ),
            ]
        )

    def _align(self, template: TemplateSlot, root: Block) -> dict[Block, TemplateSlot]:
        """Map each block of a page to its slot, adding any missing slots to the template."""
        blocks = list(root.walk())
        shapes = {}
        slots = {root: template}
        matcher = Matcher()
        for block in reversed(blocks):
            shape_key = (
                self._label(block),
                tuple(dict.fromkeys(map(shapes.get, block.children))),
            )
            shapes[block] = self._shapes.get(shape_key) or self._shapes.setdefault(
                shape_key, Shape(*shape_key)
            )
        for block in blocks:
            if block.children:
                child_slots = slots[block].take(shapes[block], matcher)
                slots.update(
                    (child, child_slots[shapes[child]]) for child in block.children
                )
        return slots

    def _count(
        self, unique_pages: Sequence[Page], slot_by_block: dict[Block, TemplateSlot]
    ) -> None:
        usages = {
            slot: SlotUsage(slot.in_prose) for slot in set(slot_by_block.values())
        }
        self._slots = {block: usages[slot] for block, slot in slot_by_block.items()}
        blocks_per_page = [list(page.root.walk()) for page in unique_pages]
        for blocks in blocks_per_page:
            self._count_texts([block for block in blocks if block.text])
            self._count_posts(blocks)
        for blocks in blocks_per_page:
            self._count_varying(blocks)

    def _undisputed_prose(self, root: Block) -> Counter[bool]:
        """Count varying prose characters inside and outside articles, skipping subtrees rated above ``WEAK``."""
        lengths, queue = Counter(), [(root, False)]
        for block, in_article in queue:
            in_article |= block.tag == "article"
            lengths[in_article] += self._own_prose(block)
            queue += [
                (child, in_article)
                for child in block.children
                if child.suspicion <= BoilerplateLevel.WEAK
            ]
        return lengths

    def _is_furniture(self, block: Block) -> bool:
        if not block.suspicion or block.frames_story:
            return False
        slot = self._slots[block]
        if (
            block.suspicion is BoilerplateLevel.WEAK
            or block.suspect_by_id_only
            and slot.n_blocks <= self._few_pages
        ):
            return (
                block.tag not in (*PARAGRAPH_TAGS, "h1")
                and slot.prose_chars < PROSE_SHARE * slot.all_chars
            )
        has_main_content = (
            not self._undisputed[True] and slot.prose_chars > self._undisputed[False]
        )
        return block.suspicion is BoilerplateLevel.CERTAIN or not has_main_content

    def _count_texts(self, text_nodes: list[Block]) -> None:
        for node in text_nodes:
            self._slots[node].n_chars += len(node.text)
            self._slots[node].link_chars += node.link_chars
        for slot in {self._slots[node] for node in text_nodes}:
            slot.n_pages += 1
        for slot, text in {(self._slots[node], node.text) for node in text_nodes}:
            slot.pages_with[text] += 1

    def _count_posts(self, blocks: list[Block]) -> None:
        edge_leaves: dict[Block, tuple[Block, Block]] = {}
        for block in reversed(blocks):
            children = block.children
            edge_leaves[block] = (
                (edge_leaves[children[0]][0], edge_leaves[children[-1]][1])
                if children
                else (block, block)
            )
            if containers := [child for child in children if child.tag in _POST_TAGS]:
                slot_counts = Counter(self._slots[child] for child in containers)
                for child in containers:
                    if slot_counts[slot := self._slots[child]] > 1:
                        slot.n_repeated += 1
                        slot.n_signed += _has_signature(child, *edge_leaves[child])

    def _count_varying(self, blocks: list[Block]) -> None:
        for block in blocks:
            for child in block.children:
                self._slots[child].in_post = (
                    self._slots[block].in_post or self._slots[child].holds_posts
                )
        totals: dict[Block, tuple] = {}
        for block in reversed(blocks):
            slot, size = self._slots[block], len(block.text)
            varying = (
                size * (POST_WEIGHT if slot.in_post else 1)
                if size and not slot.is_template(block.text)
                else 0
            )
            own_counts = (size, varying, self._own_prose(block))
            totals[block] = size, varying, prose = tuple(
                map(sum, zip(own_counts, *map(totals.pop, block.children)))
            )
            slot.n_blocks += 1
            slot.all_chars += size
            slot.varying_chars += varying
            slot.prose_chars += prose

    def _own_prose(self, block: Block) -> int:
        """Return the length of a paragraph's varying non-link text, or 0 if it is part of a post."""
        if block.tag not in PARAGRAPH_TAGS or self._slots[block].in_post:
            return 0
        return sum(
            len(node.text) - node.link_chars
            for node in block.children
            if self._is_content(node)
        )

    def _is_content(self, node: Block) -> bool:
        return bool(node.text) and not self._slots[node].is_template(node.text)

    def _content(self, block: Block) -> list[Block]:
        return list(filter(self._is_content, block.walk()))

    def _heaviest(self, blocks: list[Block]) -> list[Block]:
        """Filter ``blocks`` to those in the slot with the most varying text across the site."""
        best_slot = max(
            (self._slots[block] for block in blocks),
            key=lambda slot: slot.varying_chars,
            default=None,
        )
        return [block for block in blocks if self._slots[block] is best_slot]

    def _narrowed(self, region: list[Block]) -> list[Block]:
        """Narrow the region to the main content containers, keeping any preceding headline and lead paragraphs."""
        lead_blocks, (with_content, with_headline, prose_lengths) = [], self._outline(
            region
        )
        while True:
            children = [
                child
                for block in region
                for child in block.children
                if child in with_content
            ]
            headlined = [child for child in children if child in with_headline]
            if not (
                content := self._headed_story(headlined, children, prose_lengths)
                or self._dominant_story(children)
            ):
                return lead_blocks + region
            preceding = set(children[: children.index(content[0])])
            lead_blocks += [
                block
                for child in headlined
                if child in preceding
                for block in _find_lead_blocks(child)
            ]
            region = content

    def _outline(
        self, region: list[Block]
    ) -> tuple[set[Block], set[Block], dict[Block, float]]:
        """Return the blocks with content, the blocks with a headline, and the prose length of each block.

        Prose length is the site-wide average length of a block's longest paragraph sequence. For a paragraph, the
        sequence it belongs to is used.
        """
        with_content = set()
        with_headline = set()
        prose_lengths = {}
        for block in reversed([node for root in region for node in root.walk()]):
            if self._is_content(block) or not with_content.isdisjoint(block.children):
                with_content.add(block)
                if block.tag == "h1" or not with_headline.isdisjoint(block.children):
                    with_headline.add(block)
            for child in block.children:
                if child.tag == "h1":
                    prose_lengths[child] = 0
                elif all(node.tag == TEXT for node in child.children):
                    prose_lengths[child] = self._slots[child].varying_chars / max(
                        self._slots[block].n_blocks, 1
                    )
                else:
                    prose_lengths[child] = max(map(prose_lengths.get, child.children))
        return with_content, with_headline, prose_lengths

    def _headed_story(
        self,
        headlined: list[Block],
        children: list[Block],
        prose_lengths: dict[Block, float],
    ) -> list[Block]:
        """Select the only container with a headline and its continuations, unless a sibling has comparable prose."""
        if len(headlined) != 1:
            return []
        content = self._with_sequels(headlined, children)
        max_sibling_length = max(
            map(prose_lengths.get, set(children).difference(content)), default=0
        )
        return content if prose_lengths[headlined[0]] > 2 * max_sibling_length else []

    def _dominant_story(self, children: list[Block]) -> list[Block]:
        """Select the containers with most of the varying text, unless they have paragraph siblings."""
        candidates = self._heaviest(children)
        if (
            not candidates
            or candidates[0].tag in (TEXT, "h1")
            or any(child.tag in PARAGRAPH_TAGS for child in children)
        ):
            return []
        content = self._with_sequels(candidates, children)
        return (
            content
            if self._varying_chars(content)
            >= REGION_SHARE * self._varying_chars(children)
            else []
        )

    def _with_sequels(self, blocks: list[Block], siblings: list[Block]) -> list[Block]:
        """Add siblings with the same tag and class. Classless layout elements must also start with a subheading."""
        reference, selected = blocks[0], set(blocks)

        def is_continuation(block: Block) -> bool:
            if (block.tag, block.classes) != (reference.tag, reference.classes):
                return False
            has_subheading = block.children[
                0
            ].tag in _SUBHEADING_TAGS and self._content(block.children[0])
            return bool(
                block.classes
                or block.tag not in _LAYOUT_TAGS
                or block.label == reference.label
                and has_subheading
            )

        return [
            block for block in siblings if block in selected or is_continuation(block)
        ]

    def _varying_chars(self, blocks: Iterable[Block]) -> float:
        return sum(
            slot.varying_chars for slot in {self._slots[block] for block in blocks}
        )


def _find_lead_blocks(block: Block) -> list[Block]:
    """Return the headlines and plain paragraphs in a block."""
    lead_blocks, stack = [], [block]
    while stack:
        if (block := stack.pop()).tag == "h1" or block.label == "p":
            lead_blocks.append(block)
        else:
            stack += reversed(block.children)
    return lead_blocks


def _has_signature(block: Block, first: Block, last: Block) -> bool:
    """Return whether a multi-part block starts or ends with a link or, if it has no article tags, a short line."""
    if first is last or all(child.tag == TEXT for child in block.children):
        return False
    if any(node.link_chars > LINK_SHARE * len(node.text) for node in (first, last)):
        return True
    return block.holds.isdisjoint(ARTICLE_TAGS) and any(
        len(node.text) <= SIGNATURE_CHARS for node in (first, last)
    )


def _constant_names(pages: Sequence[Page]) -> set[str]:
    """Return the classes and ids with digits that occur on most pages and therefore belong to the template."""
    page_counts = Counter(
        name
        for page in pages
        for name in {name for b in page.root.walk() for name in b.numbered_names}
    )
    return {
        name
        for name, count in page_counts.items()
        if count >= 2 and 2 * count > len(pages)
    }


def _deduplicate_pages(pages: Iterable[Page]) -> list[Page]:
    """Drop near-duplicate pages, which would make content look like template text.

    A duplicate shares nearly all its paragraph text with an earlier page, or has the same title and most of its text.
    """
    unique_pages: list[tuple[Page, set[str]]] = []
    for page in pages:
        tagged_texts = [
            (block.tag, node.text)
            for block in page.root.walk()
            for node in block.children
            if node.text
        ]
        texts = {text for _, text in tagged_texts}
        body = {text for tag, text in tagged_texts if tag == "p"} or {
            text for tag, text in tagged_texts if tag != "h1"
        }
        if not any(
            _compute_overlap_ratio(body, seen_texts) > DUPLICATE_SHARE
            or page.title == seen_page.title
            and _compute_overlap_ratio(texts, seen_texts) > 0.5
            for seen_page, seen_texts in unique_pages
        ):
            unique_pages.append((page, texts))
    return [page for page, _ in unique_pages]


def _compute_overlap_ratio(texts: set[str], seen_texts: set[str]) -> float:
    return (shared_chars := sum(map(len, texts & seen_texts))) and shared_chars / sum(
        map(len, texts)
    )
