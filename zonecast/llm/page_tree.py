"""Parsing of an HTML page into a tree of block elements, with text nodes as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

TEXT_TAG = "#text"
# Block elements that contain prose, and those that contain other blocks.
PROSE_TAGS = "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th".split()
CONTAINER_TAGS = """
    article aside body center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    section table tbody tfoot thead tr ul
""".split()
# Elements whose content is not rendered as page text, void elements (no end tag), and form controls.
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = {"button", "input", "select", "textarea"}
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_BLOCK_TAGS = {*PROSE_TAGS, *CONTAINER_TAGS}

# Bit flags for content and boilerplate keywords in an element's class, id, role and itemprop.
CONTENT_HINT, CLUTTER_HINT = 1, 2
_CONTENT_PATTERN = re.compile(
    "article|blog|body|content|entry|headline|main|post|prose|story|text"
)
_BOILERPLATE_PATTERN = re.compile(
    "ads?|alert|aside|banner|bar|bottom|contentinfo|cta|dialog|foot|form|gdpr|header|legal|links|login|masthead|meta"
    "|modal|more|nav|navbar|navigation|pager|popup|rail|search|side|signup|social|tags|top|topbar|toolbar|(adsby|advert"
    "|breadcrumb|comment|complementary|consent|cookie|copyright|crumb|discuss|disqus|footer|menu|newsletter|notice"
    "|paginat|promo|recommend|related|repl|respon[sd]e|shar|sidebar|sponsor|subscri|teaser|thread|trending|widget).*"
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WHITESPACE_PATTERN = re.compile("[ \t-\r]{2,}|[\t-\r]")
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 256


@dataclass
class Node:
    """A block element or text node. Nodes are listed in document order, and `parent` is an index into that list."""

    tag: str
    parent: int
    depth: int
    hints: int = 0
    css_class: str = ""
    text: str = ""
    link_chars: int = 0
    n_controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse a page into a list of nodes, root first. Malformed HTML is repaired much as it would be in a browser."""
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, whereas HTMLParser raises on unrecognized ones.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_text()
    return _prune_empty_elements(builder.nodes)


def _prune_empty_elements(nodes: list[Node]) -> list[Node]:
    """Remove elements with no text, adding their form control counts to the parent.

    Spacer elements carry no signal about their parent, but hundreds of them would outweigh its text.
    """
    keep_mask = [True, *(bool(node.text) for node in nodes[1:])]
    for idx in range(len(nodes) - 1, 0, -1):
        if keep_mask[idx]:
            keep_mask[nodes[idx].parent] = True
        else:
            nodes[nodes[idx].parent].n_controls += nodes[idx].n_controls
    new_indices = list(accumulate(keep_mask, initial=0))
    retained_nodes = list(compress(nodes, keep_mask))
    for node in retained_nodes[1:]:
        node.parent = new_indices[node.parent]
    return retained_nodes


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements: its tag, its nearest block node, and the state its text inherits."""

    tag: str
    node: int
    is_link: bool = False
    is_unseen: bool = False
    inline_hints: int = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=-1, depth=0)]
        self._open = [_OpenElement("", 0)]
        self._open_places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROL_TAGS:
            self.nodes[self._open[-1].node].n_controls += 1
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._close_nearest(("p",), _IGNORED_TAGS)
            self._close_nearest(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        enclosing = self._open[-1]
        attributes = dict(attrs)
        hints = _get_hint_flags(attributes) if attrs else 0
        is_hidden = (
            enclosing.is_unseen
            or tag in _IGNORED_TAGS
            or bool(attrs and _is_hidden(attributes))
        )
        self._open_places[tag].append(len(self._open))
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_text()
            parent = (
                enclosing.node
                if self.nodes[enclosing.node].depth < _MAX_DEPTH
                else self.nodes[enclosing.node].parent
            )
            self._open.append(_OpenElement(tag, len(self.nodes), enclosing.is_link))
            self.nodes.append(
                Node(
                    tag,
                    parent,
                    self.nodes[parent].depth + 1,
                    hints,
                    attributes.get("class") or "",
                )
            )
        else:
            is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
            self._open.append(
                _OpenElement(
                    tag,
                    enclosing.node,
                    is_link,
                    is_hidden,
                    enclosing.inline_hints | hints,
                )
            )

    def handle_endtag(self, tag: str) -> None:
        if stack_indices := self._open_places.get(tag):
            # A misnested inline end tag does not close blocks that were opened inside that element.
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or self._open[stack_indices[-1]].node == self._open[-1].node
            ):
                self._close_from(stack_indices[-1])
        elif tag == "p":
            self.end_text()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1]))

    def end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node, unless it is blank."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        text = _WHITESPACE_PATTERN.sub(
            " ", "".join(fragment for fragment, _ in fragments)
        ).strip(" ")
        if text and not text.isspace():
            parent = fragments[0][1].node
            hints = min(
                element.inline_hints
                for fragment, element in fragments
                if not fragment.isspace()
            )
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.is_link
            )
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    parent,
                    self.nodes[parent].depth + 1,
                    hints,
                    text=text,
                    link_chars=link_chars,
                )
            )

    def _close_nearest(
        self, tags: tuple[str, ...], boundary_tags: set[str] | tuple[str, ...]
    ) -> None:
        if (stack_idx := self._innermost(tags)) and stack_idx > self._innermost(
            boundary_tags
        ):
            self._close_from(stack_idx)

    def _innermost(self, tags: set[str] | tuple[str, ...]) -> int:
        return max(
            [
                stack_indices[-1]
                for tag in tags
                if (stack_indices := self._open_places.get(tag))
            ],
            default=0,
        )

    def _close_from(self, stack_idx: int) -> None:
        if self._open[stack_idx - 1].node != self._open[-1].node:
            self.end_text()
        while len(self._open) > stack_idx:
            self._open_places[self._open.pop().tag].pop()


def _get_hint_flags(attributes: dict[str, str | None]) -> int:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(attribute_text)]
    is_content, is_boilerplate = (
        any(map(pattern.fullmatch, words))
        for pattern in (_CONTENT_PATTERN, _BOILERPLATE_PATTERN)
    )
    return CONTENT_HINT * is_content | CLUTTER_HINT * is_boilerplate


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
