"""Parse HTML, including malformed markup, into a tree of block elements with text leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that contain prose, and tags that mark the main content of a page.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
MAIN = frozenset({"article", "main"})

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog form button select svg template object".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo copyright sidebar complementary widget related share social notice cookie cookies
    consent popup modal dialog newsletter subscribe comment comments reply replies""".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | MAIN
    | _BOILERPLATE_TAGS
    | frozenset("div section hgroup address center details summary fieldset hr".split())
    | frozenset("table caption thead tbody tfoot tr td th".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
}
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
_HUGE_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Node:
    """An element, or a text block if `tag` is empty. The counts include all descendants."""

    tag: str
    names: tuple[str, ...] = ()
    text: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    chars: int = 0
    links: int = 0
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    def blocks(self) -> Iterator["Node"]:
        """Yield text blocks in document order, skipping boilerplate."""
        if self.text:
            yield self
        for child in self.children:
            if not child.is_furniture:
                yield from child.blocks()


def _create_element(tag: str, raw_attrs: str) -> Node:
    if not raw_attrs:
        return Node(tag)
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)}
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))
    return Node(
        tag, tuple(map(str.lower, _NAME_WORD.findall(identifiers))), is_hidden=is_hidden
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body")
        self._open = [("body", self.root)]
        self._open_tags = Counter()
        self._pieces = []
        self._links = 0
        self._link_chars = 0
        self._in_link = False

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_HUGE_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        text = _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip()
        if text:
            counts = {
                "chars": len(text),
                "links": self._links,
                "link_chars": self._link_chars,
            }
            self._open[-1][1].children.append(Node("", text=text, **counts))
        self._pieces, self._links, self._link_chars = [], 0, 0

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._links, self._in_link = self._links + 1, True
        node = _create_element(tag, raw_attrs)
        is_hidden_or_ad = node.is_hidden or not _ADVERT_WORDS.isdisjoint(node.names)
        if tag not in _BLOCK_TAGS and (
            tag in _VOID_TAGS or not (is_hidden_or_ad or self._open_tags[tag])
        ):
            return
        self.end_block()
        while tag in _BLOCK_TAGS and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1][1]
        # As in browsers, flatten elements past the depth limit into the parent, keeping their text.
        if len(self._open) < _MAX_DEPTH:
            parent.children.append(node)
        self._open.append((tag, node if len(self._open) < _MAX_DEPTH else parent))
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in _BLOCK_TAGS or self._open_tags[tag]:
            self.end_block()
        while self._open_tags[tag] and self._close() != tag:
            pass


def _count(node: Node) -> None:
    for child in node.children:
        _count(child)
        node.chars += child.chars
        node.links += child.links
        node.link_chars += child.link_chars


def _mark_boilerplate(node: Node, page_chars: int, in_main: bool) -> bool:
    """Mark boilerplate descendants of `node` and return whether it contains the page headline."""
    has_headline = node.tag in ("h1", "main")
    for child in node.children:
        child_has_headline = _mark_boilerplate(
            child, page_chars, in_main or child.tag in MAIN
        )
        has_headline |= child_has_headline
        has_boilerplate_hint = (
            child.tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(child.names)
        )
        is_menu = child.links >= 3 and child.link_chars >= 0.7 * child.chars
        # Neither an article's own heading nor a wrapper around most of the page is boilerplate.
        is_wrapper = (
            child_has_headline or child.tag in MAIN
        ) and 2 * child.chars > page_chars
        is_content = is_wrapper or child_has_headline and in_main
        is_page_chrome = (
            child.tag in ("header", "nav", "aside", "footer") and not in_main
        )
        child.is_furniture = (
            child.is_hidden
            or is_page_chrome
            or (has_boilerplate_hint or is_menu)
            and not is_content
        )
    return has_headline


def parse(html: str) -> Node:
    """Parse an HTML page into a tree, with `is_furniture` set on boilerplate elements.

    Scripts, styles and comments are dropped, inline elements are flattened into their enclosing
    block, character references are decoded, and whitespace within a block is collapsed.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag == "br":
            builder.text(" ")
        elif is_end_tag:
            builder.end_tag(tag)
        else:
            builder.start_tag(tag, raw_attrs)
    builder.text(html[position:])
    builder.end_block()
    _count(builder.root)
    _mark_boilerplate(builder.root, builder.root.chars, in_main=False)
    return builder.root
