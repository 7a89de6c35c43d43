"""Parse an HTML page, even a malformed one, into a tree of block elements with text leaves.

A node's id is a hash of its path from the root, so the same position in a site's template has the
same id on every page. Sibling paragraphs, list items and similar elements share a single node.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

ROOT = 0

# Values of `scope`: how explicitly the markup identifies a node as main content.
UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)

# Values of `standing`: whether the markup identifies a node as boilerplate (`FURNITURE`), such as
# a menu. A node marked as content but nested in boilerplate is `WRAPPED`.
FREE, WRAPPED, FURNITURE = range(3)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe".split()
}
# Siblings with these tags are distinct layout regions, so each gets its own node.
_CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol"
    " section table td ul".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote caption dd dt figcaption figure hgroup legend li p pre summary"
        " th tr".split()
    )
)
_IGNORED_TAGS = {"html", "head", "body", "tbody", "thead", "tfoot"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

_INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising alert alertdialog aside banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus"
    " foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_NAMES = {"header", "head"}
_CONTENT_NAMES = set("article articlebody content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*")
# Strip numeric suffixes. Skip words with embedded digits, which are auto-generated noise.
_NAME_WORD = re.compile(r"(?<![a-z0-9])([a-z]+)\d*(?![a-z0-9])")


class Node(NamedTuple):
    """A tree node. `style` lists the labels of its children in document order."""

    parent: int | None
    scope: int
    style: list[str]


class Block(NamedTuple):
    """A text block in the leaf `node`, with features derived from the markup."""

    node: int
    text: str
    linked_chars: int
    scope: int
    standing: int
    is_title: bool


class Page(NamedTuple):
    """A parsed page. Parents precede children in `nodes`, and `blocks` are in document order."""

    nodes: dict[int, Node]
    blocks: list[Block]


class _Element(NamedTuple):
    """An open element. Inline elements inherit their parent's `node` and `block` (stack index)."""

    tag: str
    node: int
    block: int
    scope: int
    standing: int
    is_invisible: bool
    is_link: bool


def name_hash(text: str, parent: int = ROOT) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace"), seed=parent) >> 1


def parse_page(markup: str) -> Page:
    """Parse HTML in linear time. Unclosed elements are closed along with their parent."""
    builder, pos = _Builder(), 0
    while tag := _TAG.search(markup, pos):
        if tag.start() > pos:
            builder.add_text(markup[pos : tag.start()])
        pos, (slash, name, attributes) = tag.end(), tag.groups()
        if name is None or (name := name.lower()) in _IGNORED_TAGS:
            continue
        if name in ("br", "hr"):
            builder.end_block()
        elif slash:
            builder.close(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(markup, pos).end()
        elif name not in _VOID_TAGS and not (
            name in _INVISIBLE_TAGS and attributes.endswith("/")
        ):
            builder.open(name, attributes)
    builder.add_text(markup[pos:])
    builder.end_block()
    return builder.page


class _Builder:
    def __init__(self) -> None:
        self.page = Page({ROOT: Node(None, UNMARKED, [])}, [])
        self._stack = [_Element("", ROOT, 0, UNMARKED, FREE, False, False)]
        self._places: dict[str, list[int]] = {}
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._text: list[str] = []
        self._linked_chars = 0

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if not element.is_invisible:
            self._text.append(_unescape(raw) if "&" in raw else raw)
            if element.is_link:
                self._linked_chars += len(self._text[-1].strip())

    def end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            element = self._stack[self._stack[-1].block]
            leaf = self._add_node(element.node, "#text", element.scope)
            flags = element.standing, element.tag == "h1"
            self.page.blocks.append(
                Block(leaf, text, self._linked_chars, element.scope, *flags)
            )
        self._text, self._linked_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._stack[self._stack[-1].block].tag
            ) == "p" or open_tag in tags_to_close:
                self._close_from(self._stack[-1].block)

        _, node, block, scope, boilerplate_level, is_invisible, is_link = self._stack[
            -1
        ]
        names, is_hidden = _parse_attributes(attributes)
        if self._places.get("pre") or self._places.get("code") or tag in _HEADING_TAGS:
            names = set()
        is_boilerplate = tag in _BOILERPLATE_TAGS or not names.isdisjoint(
            _BOILERPLATE_NAMES
        )
        if scope == UNMARKED and (
            tag == "header" or not names.isdisjoint(_HEADER_NAMES)
        ):
            is_boilerplate = is_boilerplate or names.isdisjoint(
                _CONTENT_NAMES - {"main"}
            )
        is_invisible = is_invisible or is_hidden or tag in _INVISIBLE_TAGS

        if is_block:
            attribute_scope = (
                UNMARKED if names.isdisjoint(_CONTENT_NAMES) else NAMED_CONTENT
            )
            declared_scope = {"article": ARTICLE, "main": MAIN}.get(
                tag, attribute_scope
            )
            scope = max(scope, declared_scope)
            if declared_scope == MAIN:
                boilerplate_level = FREE
            elif is_boilerplate:
                boilerplate_level = FURNITURE
            elif declared_scope:
                boilerplate_level = min(boilerplate_level, WRAPPED)
            label = ".".join([tag, *sorted(names)])
            if tag in _CONTAINER_TAGS:
                self._siblings[node, label] += 1
                label += f"[{self._siblings[node, label]}]"
            node = self._add_node(node, label, scope)
            block = len(self._stack)
        else:
            is_invisible = is_invisible or is_boilerplate
            is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append(
            _Element(tag, node, block, scope, boilerplate_level, is_invisible, is_link)
        )

    def close(self, tag: str) -> None:
        stack_indices = self._places.get(tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
        if stack_indices and (
            tag in _BLOCK_TAGS
            or stack_indices[-1] > self._stack[-1].block
            or self._stack[stack_indices[-1]].is_invisible
        ):
            self._close_from(stack_indices[-1])

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _add_node(self, parent: int, label: str, scope: int) -> int:
        node = name_hash(label, parent)
        nodes = self.page.nodes
        if node not in nodes:
            nodes[node] = Node(parent, scope, [])
        nodes[parent].style.append(label)
        return node


def _unescape(text: str) -> str:
    """Decode HTML entities, replacing oversized numeric references with U+FFFD.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return html.unescape(
        re.sub(r"&#[0-9]{100,};?", "�", text) if "&#" in text else text
    )


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    names, is_hidden = set(), False
    for key, *value_groups in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(value_groups)
        if key in ("class", "id", "role", "itemprop"):
            value = re.sub("(?<=[a-z])(?=[A-Z][a-z]{2})", "-", value).lower()
            names.update(_NAME_WORD.findall(_MODIFIER_CLASS.sub("", value)))
        elif key == "hidden" or (
            key == "style" and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    return names, is_hidden
