"""DOM node features: subtree densities, attribute tokens, depth and sibling statistics.

Nodes are in document order, so a subtree sum is a difference of prefix sums, and an ancestor sum
is a cumulative sum that adds each value where its subtree starts and subtracts it where it ends.
No recursion is needed.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from fareweather.llm import arrays
from fareweather.llm.webpages.dom import HEADING_TAGS, TEXT, Forest, Role

_TAG_GROUPS = {
    "headline": ("h1",),
    "heading": HEADING_TAGS - {"h1"},
    "paragraph": ("p",),
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"),
    "quote": ("blockquote", "pre", "figure", "figcaption"),
}
_GROUP_BY_TAG = {
    tag: index for index, tags in enumerate(_TAG_GROUPS.values()) for tag in tags
}
_GROUP_BY_TAG[TEXT] = len(_TAG_GROUPS)
_BOILERPLATE_MASK = (~Role.CONTENT).value


class Nodes:
    """The DOM nodes of a batch of pages as arrays, with tree aggregation methods."""

    def __init__(self, pages: Iterable[str]) -> None:
        forest = Forest()
        for html in pages:
            forest.add_page(html)
        self.text = forest.text
        self.parent, self.end, self.roles, self.link_chars = (
            np.array(column, int)
            for column in (forest.parent, forest.end, forest.roles, forest.link_chars)
        )
        self.group = np.array([_GROUP_BY_TAG.get(tag, -1) for tag in forest.tag], int)
        self.chars = np.array([*map(len, forest.text)], int)
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1
        # Treat layout tables (those containing a headline, paragraphs or lists) as containers.
        is_table = self.is_in_group("table")
        flow_content = sum(map(self.is_in_group, ("headline", "paragraph", "list")))
        self.group[
            is_table & (self.above(is_table & (self.below(flow_content) > 0)) > 0)
        ] = -1

    def __len__(self) -> int:
        return len(self.text)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = arrays.offsets_of(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's ancestors, including the node itself."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])

    def in_page(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's page."""
        return self.below(values)[self.roots][self.page]

    def is_in_group(self, name: str) -> np.ndarray:
        """Return a mask of the nodes whose tag is in the named group."""
        return self.group == list(_TAG_GROUPS).index(name)

    @cached_property
    def set_apart(self) -> np.ndarray:
        """A mask of the nodes inside an element with a boilerplate role.

        A wrapper around the headline or content that holds most of the page's text is exempt,
        unless it is a comments section. The headline in an article's own header is also exempt.
        """
        roles = self.roles
        is_headline = self.is_in_group("headline")
        is_content = roles == Role.CONTENT
        contains_main = (self.below(is_headline) > 0) | (self.below(is_content) > 0)
        is_wrapper = contains_main & (
            2 * self.below(self.chars) > self.in_page(self.chars)
        )
        is_wrapper &= roles & Role.COMMENTS == 0
        is_boilerplate = (roles & _BOILERPLATE_MASK > 0) & ~is_wrapper
        is_article_header = (
            is_boilerplate
            & (roles & _BOILERPLATE_MASK == Role.HEADER)
            & (self.above(is_content) > 0)
        )
        on_headline_path = self.above(is_headline) + self.below(is_headline) > 0
        return (
            self.above(is_boilerplate)
            > self.above(is_article_header) * on_headline_path
        )


def node_features(nodes: Nodes) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    extractors = (
        _density_features,
        _position_features,
        _tokens,
        _sibling_features,
        _prose_rank_features,
    )
    return np.array(
        [feature for extractor in extractors for feature in extractor(nodes)],
        np.float32,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _parent_indices(nodes: Nodes) -> np.ndarray:
    """Return each node's parent index, mapping roots to themselves."""
    return np.where(nodes.parent < 0, np.arange(len(nodes)), nodes.parent)


def _density_features(nodes: Nodes) -> list[np.ndarray]:
    chars = nodes.below(nodes.chars)
    blocks = nodes.below(nodes.chars > 0)
    punctuation = np.array(
        [text.count(".") + text.count(",") for text in nodes.text], int
    )
    densities = [
        _safe_ratio(chars, nodes.in_page(nodes.chars)),
        _safe_ratio(chars, blocks),
        _safe_ratio(nodes.below(nodes.link_chars), chars),
    ]
    parent = _parent_indices(nodes)
    ancestor_densities = [
        density[ancestor]
        for ancestor in (parent, parent[parent])
        for density in densities
    ]
    return [
        chars,
        blocks,
        _safe_ratio(nodes.below(punctuation), chars),
        *densities,
        *ancestor_densities,
    ]


def _position_features(nodes: Nodes) -> list[np.ndarray]:
    is_headline = nodes.is_in_group("headline")
    root = nodes.roots[nodes.page]
    chars_before, headlines_before = (
        prefix_sums[:-1] - prefix_sums[root]
        for prefix_sums in map(arrays.offsets_of, (nodes.chars, is_headline))
    )
    page_chars = nodes.in_page(nodes.chars)
    return [
        nodes.above(np.ones(len(nodes))),
        _safe_ratio(chars_before, page_chars),
        _safe_ratio(page_chars - chars_before - nodes.below(nodes.chars), page_chars),
        headlines_before,
        nodes.in_page(is_headline) - headlines_before,
        nodes.below(is_headline),
        nodes.chars > 0,
        *(nodes.above(nodes.is_in_group(name)) > 0 for name in _TAG_GROUPS),
    ]


def _tokens(nodes: Nodes) -> list[np.ndarray]:
    is_content = nodes.roles == Role.CONTENT
    in_boilerplate = nodes.set_apart
    in_content = nodes.above(is_content) > 0
    return [
        in_boilerplate,
        in_content,
        nodes.in_page(is_content) > 0,
        nodes.below((nodes.chars > 0) & ~in_boilerplate) > 0,
        nodes.below((nodes.chars > 0) & ~in_boilerplate & in_content) > 0,
        *(nodes.above(nodes.roles & role > 0) > 0 for role in Role),
    ]


def _sibling_features(nodes: Nodes) -> list[np.ndarray]:
    parent = _parent_indices(nodes)
    chars = nodes.below(nodes.chars)

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * (nodes.parent >= 0), len(nodes))[parent]

    count = sum_over_siblings(np.ones(len(nodes)))
    mean = _safe_ratio(sum_over_siblings(chars), count)
    stddev = np.sqrt(
        np.maximum(_safe_ratio(sum_over_siblings(chars**2.0), count) - mean**2, 0)
    )
    non_last = np.flatnonzero(nodes.end < nodes.end[parent])
    prev_chars, next_chars = np.full((2, len(nodes)), -1)
    prev_chars[nodes.end[non_last]], next_chars[non_last] = (
        chars[non_last],
        chars[nodes.end[non_last]],
    )
    paragraph_ratio = _safe_ratio(
        sum_over_siblings(nodes.is_in_group("paragraph")), count
    )
    return [
        count,
        mean,
        _safe_ratio(stddev, mean),
        prev_chars,
        next_chars,
        paragraph_ratio,
    ]


def _prose_rank_features(nodes: Nodes) -> list[np.ndarray]:
    """Compare each node's container with the container that has the most prose on its page.

    A node's container is its nearest ancestor (or itself) that is not a paragraph, list or similar.
    """
    container = np.where(nodes.group < 0, np.arange(len(nodes)), nodes.parent)
    while not np.array_equal(next_container := container[container], container):
        container = next_container
    prose_chars = (nodes.chars - nodes.link_chars) * ~nodes.set_apart
    container_chars = np.bincount(container, prose_chars, len(nodes))
    max_chars = np.maximum.reduceat(container_chars, nodes.roots)[nodes.page]
    is_largest = (container_chars == max_chars) & (max_chars > 0)
    has_headline = np.bincount(container, nodes.is_in_group("headline"), len(nodes)) > 0
    return [
        _safe_ratio(container_chars, max_chars)[container],
        np.bincount(container, prose_chars > 0, len(nodes))[container],
        has_headline[container],
        nodes.above(is_largest),
        nodes.below(is_largest),
        nodes.below(is_largest)[container],
        _safe_ratio(nodes.below(prose_chars), nodes.in_page(prose_chars)),
    ]
