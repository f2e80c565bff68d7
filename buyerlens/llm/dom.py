"""Parse possibly malformed HTML into the layout nodes and text blocks used to build a style tree.

Container elements become nodes. Paragraphs, headings, list items and cells without a class belong
to their container, and inline elements to their block, so an article forms a single node.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noscript|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(\d{9,})")

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tbody td"
    " tfoot th thead tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main"
    " menu nav ol section table ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright footer masthead menu nav navbar"
    " navigation newsletter notice pagination popup promo related replies share sidebar sponsor"
    " sponsored subscribe".split()
)

# Modifier classes such as "has-sidebar" describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]")


@dataclass(slots=True)
class Node:
    """A layout node. ``label`` is unique among its siblings, and ``style`` lists its children."""

    parent: int
    label: str
    furniture: bool
    style: list[str] = field(default_factory=list)
    link_chars: int = 0
    headline: bool = False


class _OpenElement(NamedTuple):
    """A parser stack entry, with the nearest block's depth and the state of the enclosed text."""

    tag: str
    block_depth: int
    node: int
    unseen: bool
    in_link: bool
    in_article: bool


class Page:
    """A parsed page, with ``nodes`` in parent-first order and ``blocks`` as (node, text) pairs.

    With ``trust_markup``, nodes whose markup identifies them as boilerplate (menus, adverts,
    comments and so on) have their ``furniture`` flag set.
    """

    def __init__(self, html: str, trust_markup: bool = True) -> None:
        self.nodes = [Node(-1, "body", False)]
        self.blocks: list[tuple[int, str]] = []
        self._trust_markup = trust_markup
        self._stack = [_OpenElement("", 0, 0, False, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._n_siblings: dict[tuple[int, str], int] = defaultdict(int)
        self._pending: list[str] = []

        parts = iter(_MARKUP.split(html.removeprefix("\ufeff")))
        self._add_text(next(parts))
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.unseen:
            return
        if "&" in text:
            # Truncate oversized numeric references to stay within Python's int parsing digit limit.
            text = unescape(
                _OVERSIZED_CHAR_REFERENCE.sub(
                    lambda m: f"&#0{m[1].lstrip('0')[:8]}", text
                )
            )
        self._pending.append(text)
        if element.in_link:
            self.nodes[element.node].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._stack[-1].node, text))
            self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        stack, is_block = self._stack, tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while stack[stack[-1].block_depth].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(stack[-1].block_depth)
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return

        _, block_depth, node, skip_text, in_link, in_article = stack[-1]
        names, hidden = (
            _parse_attributes(tag, attributes) if attributes else ((), False)
        )
        is_boilerplate = self._trust_markup and _is_boilerplate(tag, names, in_article)
        if is_block:
            block_depth = len(stack)
            label = ".".join((tag, *names))
            self.nodes[node].style.append(label)
            if names or tag in _CONTAINER_TAGS:
                in_boilerplate = self.nodes[node].furniture and tag != "main"
                node = self._add_node(node, label, is_boilerplate or in_boilerplate)
            self.nodes[node].headline |= tag == "h1"
        self._depths[tag].append(len(stack))
        skip_text = (
            skip_text
            or hidden
            or tag in _NON_TEXT_TAGS
            or (is_boilerplate and not is_block)
        )
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        in_article = in_article or tag in ("article", "main")
        stack.append(
            _OpenElement(tag, block_depth, node, skip_text, in_link, in_article)
        )

    def _add_node(self, parent: int, label: str, is_boilerplate: bool) -> int:
        self._n_siblings[parent, label] += 1
        self.nodes.append(
            Node(parent, f"{label}[{self._n_siblings[parent, label]}]", is_boilerplate)
        )
        return len(self.nodes) - 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag. Inline end tags never close a block."""
        if depths := self._depths.get(tag):
            if (
                tag in _BLOCK_TAGS
                or tag in _NON_TEXT_TAGS
                and depths[-1] < self._stack[-1].block_depth
            ):
                self._end_block()
                self._close(depths[-1])
            elif depths[-1] > self._stack[-1].block_depth:
                self._close(depths[-1])

    def _close(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _parse_attributes(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's classes, role and id with digits stripped, and whether it is hidden."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return (), False
    values = {
        name: "".join(groups)
        for name, *groups in _ATTRIBUTE.findall(attributes.lower())
    }
    # Ignore ids on non-container elements, where they are usually anchors derived from the text.
    label_attrs = (
        ("class", "role", "id") if tag in _CONTAINER_TAGS else ("class", "role")
    )
    names = re.sub(r"\d+", "", " ".join(values.get(name, "") for name in label_attrs))
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return tuple(sorted(set(names.split()))), hidden


def _is_boilerplate(tag: str, names: tuple[str, ...], in_article: bool) -> bool:
    if not names:
        return tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    role_names = [name for name in names if not _MODIFIER_CLASS.search(name)]
    words = (
        role_names
        if tag in ("article", "main")
        else re.findall("[a-z]+", " ".join(role_names))
    )
    is_page_header = not in_article and "header" in (tag, *words)
    return (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
