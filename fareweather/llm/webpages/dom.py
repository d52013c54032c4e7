"""A lenient HTML parser that builds a tree of block elements and the text runs between them.

It supports only what text extraction needs: block boundaries, implied end tags, and elements with
no readable text. Parsing time is linear in the page size, even for malformed HTML.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import lru_cache
from html import unescape


class Role(IntFlag):
    """An element's semantic role, inferred from its tag and its class, id and role attributes."""

    CONTENT = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()


ROLE_TAGS = {
    "article": Role.CONTENT,
    "main": Role.CONTENT,
    "nav": Role.MENU,
    "menu": Role.MENU,
    "header": Role.HEADER,
    "footer": Role.FOOTER,
    "aside": Role.SIDEBAR,
    "dialog": Role.NOTICE,
    "form": Role.FORM,
}
# Tokens commonly used in class names, ids and ARIA roles for each part of a page.
ROLE_TOKENS = {
    Role.CONTENT: "article content main post entry story articlebody prose".split(),
    Role.MENU: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    Role.HEADER: "header masthead topbar logo".split(),
    Role.FOOTER: "footer foot copyright legal contentinfo colophon".split(),
    Role.SIDEBAR: "sidebar side aside widget related share social complementary trending".split(),
    Role.NOTICE: "notice cookie cookies consent gdpr alert popup modal dialog disclaimer".split(),
    Role.ADVERT: "ad ads advert adverts advertisement sponsor sponsored promo banner".split(),
    Role.FORM: "form search login signup subscribe newsletter".split(),
    Role.COMMENTS: "comment comments reply replies discussion responses".split(),
}
_ROLE_BY_TOKEN = {
    token: role.value for role, tokens in ROLE_TOKENS.items() for token in tokens
}

TEXT, ROOT = "#text", "#root"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is raw text rather than markup, and elements that render no body text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes".split()
}
_IGNORED_TAGS = frozenset(
    "button select datalist svg canvas template object audio video".split()
)
# A start tag closes an open element from the first tuple, unless a scope boundary from the second
# tuple is nearer the top of the stack.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Forest:
    """The DOM nodes of multiple pages, stored as parallel lists in document order.

    ``end`` is the exclusive end index of a node's subtree. Roots have parent -1. Only text nodes
    populate ``text`` (with entities decoded and whitespace collapsed) and ``link_chars``.
    """

    tag: list[str] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    roles: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse a page and append its tree. An empty page still gets a root node."""
        _DomParser(self).read(html)

    def add_node(
        self, tag: str, parent: int, roles: int, text: str = "", link_chars: int = 0
    ) -> int:
        """Append a leaf node and return its index."""
        self.tag.append(tag)
        self.parent.append(parent)
        self.end.append(len(self.tag))
        self.roles.append(roles)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.tag) - 1


class _DomParser:
    """A stack-based parser that tracks all open elements but emits no nodes for inline ones."""

    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        self._block = self._root = forest.add_node(ROOT, -1, 0)
        self._stack: list[tuple[str, bool, int]] = []
        self._open_at: dict[str, list[int]] = {"a": [], "p": []}
        self._unread = self._inline_roles = self._linked = 0
        self._run: list[str] = []
        self._run_roles: Counter[int] = Counter()

    def read(self, html: str) -> None:
        pos = 1 if html.startswith("\ufeff") else 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            (slash, tag, attributes), pos = match.groups(), match.end()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                self._close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                pos = (
                    end_match.end()
                    if (end_match := _RAW_TEXT_END_PATTERNS[tag].search(html, pos))
                    else len(html)
                )
        self._add_text(html[pos:])
        self._unwind(0)
        self._end_run()
        self._forest.end[self._root] = len(self._forest.tag)

    def _add_text(self, text: str) -> None:
        if self._unread:
            return
        self._run.append(text := _decode_entities(text))
        if self._open_at["a"]:
            self._linked += len(text.strip())
        if self._inline_roles:
            self._run_roles[self._inline_roles] += len(text.strip())

    def _end_run(self) -> None:
        """Flush the text since the last block boundary to a node with its dominant inline roles."""
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            roles = max(
                (r for r, n in self._run_roles.items() if n > 0.8 * len(text)),
                default=0,
            )
            self._forest.add_node(
                TEXT, self._block, roles, text, min(self._linked, len(text))
            )
        self._run.clear()
        self._run_roles.clear()
        self._linked = 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._close("p")
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._nearest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._unwind(close_depth)
        # Cache only short start tags, since attributes can contain entire inline images.
        roles, is_ignored = (
            _classify_element_cached if len(attributes) < 200 else _classify_element
        )(tag, attributes)
        self._open_at.setdefault(tag, []).append(len(self._stack))
        self._stack.append((tag, is_ignored, self._inline_roles))
        if tag in _BLOCK_TAGS:
            self._block = self._forest.add_node(
                tag, self._block, roles | self._inline_roles
            )
            self._inline_roles = 0
        else:
            self._inline_roles |= roles
        self._unread += is_ignored
        if is_ignored and attributes.endswith("/"):
            self._close(tag)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
        if self._stack and self._stack[-1][0] == tag:
            self._unwind(len(self._stack) - 1)
        elif (
            depth := self._nearest(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        ) >= 0:
            self._unwind(depth)

    def _nearest(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._open_at.get(tag))],
            default=-1,
        )

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, is_ignored, self._inline_roles = self._stack.pop()
            self._open_at[tag].pop()
            self._unread -= is_ignored
            if tag in _BLOCK_TAGS:
                self._end_run()
                self._forest.end[self._block] = len(self._forest.tag)
                self._block = self._forest.parent[self._block]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight digits, which
        # already exceeds the largest code point.
        return unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's role bitmask and whether its text should be ignored."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # A heading's id is usually a slug of its text, so it does not indicate a role.
    role_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    roles = ROLE_TAGS[tag].value if tag in ROLE_TAGS else 0
    for token in _NAME_TOKEN_PATTERN.findall(
        " ".join(values.get(name, "") for name in role_attrs)
    ):
        roles |= _ROLE_BY_TOKEN.get(token.lower(), 0)
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    return roles, is_hidden or tag in _IGNORED_TAGS


_classify_element_cached = lru_cache(maxsize=4096)(_classify_element)
