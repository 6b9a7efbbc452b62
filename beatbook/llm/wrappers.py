"""Wrapper induction: merge a site's pages into one tree that separates template from content.

Each page is reduced to a *skeleton*, which replaces text with digests, and then to an *outline*,
which keeps only the digests that are frequent on the site. Outlines and previously aligned trees
are merged into a single tree. A block with the same text at the same node on most pages is
*template*. The other nodes are variable-text slots, and the one with most of that text is *content*.
"""

import json
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field, replace

import xxhash

from beatbook.llm.dom import MAIN, PROSE_TAGS, Node
from beatbook.llm.tree_matching import Match, match

CONSTANT_SHARE = 0.6

_TEMPLATE, _CONTENT = "template", "content"
# Articles can share sentences by chance, so their plain paragraphs use a stricter template threshold.
_PROSE_CONSTANT_SHARE = 0.9
_PROSE_CONSTANT_PAGES = 4
# Nodes on a smaller fraction of pages are pruned from the layout. Their text counts toward the parent.
_LAYOUT_SHARE = 0.05
_MAIN_BONUS = 10
_SHAPE_CHILDREN = 4


@dataclass(eq=False)
class Slot:
    """A node in an aligned tree. Candidate template blocks have a `digest` and `chars`.

    `weight` measures the variable text in the subtree, and `pages` counts the pages with this node.
    """

    tag: str
    names: str
    digest: int = 0
    chars: int = 0
    weight: int = 0
    pages: int = 1
    role: str = ""
    children: list["Slot"] = field(default_factory=list)
    node: Node | None = None

    def __post_init__(self) -> None:
        self.key = (self.tag, self.names, self.digest)
        self.worth = 4 if self.digest else 1

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def digests(self) -> list[int]:
        return sorted({slot.digest for slot in self.walk() if slot.digest})

    def is_paragraph(self) -> bool:
        return not self.digest and not any(
            child.tag or child.digest for child in self.children
        )

    def _as_lists(self) -> list:
        children = [child._as_lists() for child in self.children]
        return [*self.key, self.chars, self.weight, self.pages, self.role, children]

    def to_json(self) -> str:
        return json.dumps(self._as_lists(), separators=(",", ":"))

    @classmethod
    def _from_lists(cls, values: list) -> "Slot":
        return cls(*values[:-1], list(map(cls._from_lists, values[-1])))

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        return cls._from_lists(json.loads(text))


def skeleton_of(node: Node, bonus: int = 1) -> Slot:
    """Convert a page to slots, with a positive digest per text block and boilerplate left empty."""
    names = " ".join(node.names)
    if node.is_furniture:
        return Slot(node.tag, names, node=node)
    if node.text:
        digest = xxhash.xxh64_intdigest(node.text.encode()) >> 1 | 1
        weight = bonus * max(node.chars - node.link_chars, 0)
        return Slot(node.tag, names, digest, node.chars, weight, node=node)
    bonus = _MAIN_BONUS if node.tag in MAIN else bonus
    children = [skeleton_of(child, bonus) for child in node.children]
    return Slot(node.tag, names, children=children, node=node)


def build_outline(skeleton: Slot, constant_digests: Container[int]) -> Slot:
    """Drop digests not in `constant_digests` and merge adjacent variable paragraphs with equal keys."""
    if skeleton.digest in constant_digests:
        return replace(skeleton, weight=0)
    slot = Slot(
        skeleton.tag, skeleton.names, weight=skeleton.weight, node=skeleton.node
    )
    for child in skeleton.children:
        child_outline = build_outline(child, constant_digests)
        slot.weight += child_outline.weight
        previous = slot.children[-1] if slot.children else None
        is_repeat = (
            previous
            and previous.key == child_outline.key
            and child_outline.tag in PROSE_TAGS
        )
        if (
            is_repeat
            and previous.children
            and previous.is_paragraph()
            and child_outline.is_paragraph()
        ):
            previous.weight += child_outline.weight
        else:
            slot.children.append(child_outline)
    return slot


def _merge(target: Slot, source: Slot, alignment: Match) -> None:
    """Merge `source` into `target`, summing matched nodes' counts and inserting the rest in order."""
    target.pages += source.pages
    target.weight += source.weight
    children, target_start, source_start = [], 0, 0
    for target_index, source_index, child_match in alignment.children:
        _merge(
            target.children[target_index], source.children[source_index], child_match
        )
        children += (
            source.children[source_start:source_index]
            + target.children[target_start : target_index + 1]
        )
        target_start = target_index + 1
        source_start = source_index + 1
    target.children = (
        children + target.children[target_start:] + source.children[source_start:]
    )


def align_trees(trees: Iterable[Slot]) -> Slot:
    """Merge outlines or previously aligned trees into the first tree, in place.

    Rare nodes are collapsed into their parent, so the result is at most twenty times the size of an
    average page, regardless of the number of pages.
    """
    trees = iter(trees)
    merged = next(trees)
    for tree in trees:
        _merge(merged, tree, match(merged, tree))
    min_pages = _LAYOUT_SHARE * merged.pages
    for slot in merged.walk():
        slot.children = [child for child in slot.children if child.pages >= min_pages]
    return merged


def _find_content_slot(slot: Slot) -> Slot:
    """Descend while one container holds most of the variable text and no sibling continues it."""
    while slot.children and slot.tag != "article":
        best = max(slot.children, key=lambda child: child.weight)
        siblings = [
            child for child in slot.children if child.weight and child is not best
        ]
        is_repeatable = (
            best.names or best.tag not in ("div", "td") or best.is_paragraph()
        )
        has_matching_sibling = is_repeatable and any(
            sibling.key == best.key for sibling in siblings
        )
        has_main_tag = any(descendant.tag in MAIN for descendant in best.walk())
        has_prose_sibling = not has_main_tag and any(
            sibling.tag in PROSE_TAGS or not sibling.tag for sibling in siblings
        )
        is_container = best.tag and best.tag not in PROSE_TAGS
        if (
            2 * best.weight <= slot.weight
            or not is_container
            or has_matching_sibling
            or has_prose_sibling
        ):
            break
        slot = best
    return slot


def _mark_template(wrapper: Slot, content: Slot) -> None:
    prose_blocks = [
        block
        for slot in content.walk()
        if slot.tag in PROSE_TAGS and not slot.names
        for block in slot.children
        if block.digest
    ]
    bonus = _MAIN_BONUS if content.tag in MAIN else 1
    is_duplicate_content = (
        bonus * sum(block.chars * block.pages for block in prose_blocks)
        > content.weight
    )
    min_prose_pages = max(_PROSE_CONSTANT_PAGES, _PROSE_CONSTANT_SHARE * wrapper.pages)
    exempt_blocks = {
        block
        for block in prose_blocks
        if is_duplicate_content or block.pages < min_prose_pages
    }
    for slot in wrapper.walk():
        if (
            slot.digest
            and slot.pages >= CONSTANT_SHARE * wrapper.pages
            and slot not in exempt_blocks
        ):
            slot.role = _TEMPLATE


def build_wrapper(aligned: Slot) -> str:
    """Label template and content in the aligned tree of two or more pages, and serialize it to JSON.

    Subtrees with neither role are pruned to just enough structure to match them.
    """
    content = _find_content_slot(aligned)
    content.role = _CONTENT
    _mark_template(aligned, content)
    for slot in aligned.walk():
        slot.children = [child for child in slot.children if child.pages > 1]
        if not any(
            descendant.role for child in slot.children for descendant in child.walk()
        ):
            del slot.children[_SHAPE_CHILDREN:]
    return aligned.to_json()


def _pairs(wrapper: Slot, page: Slot, alignment: Match) -> Iterator[tuple[Slot, Slot]]:
    yield wrapper, page
    for wrapper_index, page_index, child_match in alignment.children:
        yield from _pairs(
            wrapper.children[wrapper_index], page.children[page_index], child_match
        )


class Wrapper:
    """Extracts page content using the JSON returned by `build_wrapper`."""

    def __init__(self, wrapper_json: str | None) -> None:
        self._root = Slot.from_json(wrapper_json) if wrapper_json else Slot("body", "")
        self._constants = set(self._root.digests())

    def main_text(self, page: Node) -> str:
        """Extract the main text, falling back to per-page detection if the content slot is missing."""
        outline = build_outline(skeleton_of(page), self._constants)
        pairs = _pairs(self._root, outline, match(self._root, outline))
        roles = {page_slot.node: wrapper_slot.role for wrapper_slot, page_slot in pairs}
        content_nodes = (
            node for node, role in roles.items() if role == _CONTENT and node.chars
        )
        content = next(content_nodes, None) or _find_content_slot(outline).node
        return " ".join(
            block.text for block in content.blocks() if roles.get(block) != _TEMPLATE
        )
