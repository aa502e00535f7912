"""Conversion of page trees into a single array-backed forest with categorical features for every node.

No feature depends on the words in the text, so a model transfers across languages.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np

from zonecast.llm.page_tree import (
    CLUTTER_HINT,
    CONTAINER_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    Node,
)
from zonecast.llm.texts import sizes_to_offsets
from zonecast.llm.tree_field import (
    Forest,
    in_marked_subtree,
    group_nodes_by_depth,
    subtree_sums,
)

_TAG_CODES = {
    tag: code for code, tag in enumerate([TEXT_TAG, *PROSE_TAGS, *CONTAINER_TAGS])
}
# The category code of each node, and the feature's cardinality.
_CategoricalFeature = tuple[np.ndarray, int]


def extract_features(pages: Sequence[list[Node]]) -> Forest:
    """Build a `Forest` with node and edge features from parsed pages, preserving node order."""
    stats = _NodeStats(pages)
    node_type = stats.kind()
    hint = (stats.hints, 4)
    headline_position = stats.by_headline()
    text_fraction = _bucketize(
        stats.plain_chars / stats.plain_chars[stats.roots].clip(1),
        0.03,
        0.1,
        0.25,
        0.5,
        0.75,
        0.95,
    )
    n_child_headlines = stats.of_children(stats.is_headline)
    features = [
        (stats.tags, len(_TAG_CODES)),
        _cross_features(node_type, hint),
        _cross_features(hint, text_fraction, _binarize(stats.headlines)),
        _cross_features(
            node_type,
            _bucketize(stats.link_chars / stats.chars.clip(1), 0.01, 0.2, 0.5, 0.8),
        ),
        _cross_features(node_type, _bucketize(stats.chars, 1, 20, 60, 150, 400, 1200)),
        _cross_features(
            node_type, _bucketize(stats.chars / stats.blocks.clip(1), 15, 40, 100, 200)
        ),
        _cross_features(
            node_type, headline_position, _binarize(stats.in_headlines_section())
        ),
        _cross_features(
            node_type, _binarize(stats.in_marked_clutter()), stats.by_landmark()
        ),
        _cross_features(
            _bucketize(stats.share_of_best_paragraphs(), 0.001, 0.3, 1),
            headline_position,
        ),
        _cross_features(
            _bucketize(stats.of_children(stats.is_one_of("p")), 1, 2, 4),
            _binarize(n_child_headlines),
        ),
        _cross_features(
            node_type,
            _binarize(n_child_headlines[stats.parents]),
            _binarize(stats.controls),
            _binarize(stats.copyrights),
        ),
        _cross_features(
            node_type,
            _bucketize(stats.n_alike_siblings, 2, 3),
            _bucketize(stats.blocks, 2, 5),
        ),
    ]
    offsets = sizes_to_offsets(np.array([cardinality for _, cardinality in features]))
    codes = np.stack([codes for codes, _ in features]) + offsets[:-1, None]
    edge_types = _cross_features(node_type, _binarize(stats.headlines[stats.parents]))
    return Forest(stats.parents, stats.levels, codes, int(offsets[-1]), *edge_types)


class _NodeStats:
    """Per-node statistics. Counts are summed over each node's subtree; a landmark is an `article` or `main` element."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        nodes = [node for page in pages for node in page]
        self._page_sizes = np.array([len(page) for page in pages])
        self.roots = np.repeat(
            sizes_to_offsets(self._page_sizes)[:-1], self._page_sizes
        )
        self.tags, parents, depths, self.hints = np.array(
            [(_TAG_CODES[n.tag], n.parent, n.depth, n.hints) for n in nodes]
        ).T
        self.parents = self.roots + parents.clip(0)
        self.levels = group_nodes_by_depth(depths)
        local_counts = np.array(
            [(len(n.text), n.link_chars, n.n_controls, "©" in n.text) for n in nodes]
        )
        self.chars, self.link_chars, self.controls, self.copyrights = self._below(
            local_counts
        ).T
        self.plain_chars = (self.chars - self.link_chars).clip(0)
        self.is_headline = self._find_headlines()
        self.blocks, self.headlines = self._below(
            self.is_one_of(TEXT_TAG)
        ), self._below(self.is_headline)
        sibling_keys = [
            (parent, node.tag, node.css_class)
            for parent, node in zip(self.parents.tolist(), nodes)
        ]
        self.n_alike_siblings = np.array(
            list(map(Counter(sibling_keys).get, sibling_keys))
        )

    def is_one_of(self, *tags: str) -> np.ndarray:
        return np.isin(self.tags, [_TAG_CODES[tag] for tag in tags])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        is_child = self.parents != np.arange(len(self.parents))
        return np.bincount(self.parents, values * is_child, len(self.parents))

    def kind(self) -> _CategoricalFeature:
        """Encode the node type: text node, element with only text, or element with child elements."""
        is_element = ~self.is_one_of(TEXT_TAG)
        return is_element.astype(np.int64) + (self.of_children(is_element) > 0), 3

    def by_headline(self) -> _CategoricalFeature:
        """Encode each node's position relative to the headline: none on the page, before, containing, or after."""
        prefix_counts = sizes_to_offsets(self.is_headline)
        conditions = [
            self.headlines[self.roots] == 0,
            self.headlines > 0,
            prefix_counts[:-1] > prefix_counts[self.roots],
        ]
        return np.select(conditions, [0, 2, 3], 1), 4

    def by_landmark(self) -> _CategoricalFeature:
        """Encode each node's position relative to a landmark: none on the page, outside, ancestor, or inside."""
        is_landmark = self.is_one_of("article", "main") & ~self.in_marked_clutter()
        n_landmarks = self._below(is_landmark)
        return (
            np.select(
                [
                    n_landmarks[self.roots] == 0,
                    self._inside(is_landmark),
                    n_landmarks > 0,
                ],
                [0, 3, 2],
                1,
            ),
            4,
        )

    def in_headlines_section(self) -> np.ndarray:
        """Return a mask of the nodes within the innermost element that contains both a headline and other text."""
        has_headline_and_text = (self.headlines > 0) & (
            self.plain_chars > self._below(self.plain_chars * self.is_headline)
        )
        return self._inside(
            has_headline_and_text & (self.of_children(has_headline_and_text) == 0)
        )

    def in_marked_clutter(self) -> np.ndarray:
        """Return a mask of the nodes within an element that has a boilerplate tag or hint and contains no headline."""
        is_boilerplate = (self.hints >= CLUTTER_HINT) | self.is_one_of(
            "aside", "dialog", "footer", "form", "header", "nav"
        )
        return self._inside(
            is_boilerplate
            & (self.headlines == 0)
            & (self.chars < self.chars[self.roots])
        )

    def share_of_best_paragraphs(self) -> np.ndarray:
        """Return the non-link text length of each node's child paragraphs, normalized by the page maximum."""
        paragraph_chars = self.of_children(self.plain_chars * self.is_one_of("p"))
        return paragraph_chars / np.repeat(
            np.maximum.reduceat(paragraph_chars, self.levels[0]), self._page_sizes
        ).clip(1)

    def _find_headlines(self) -> np.ndarray:
        """Return a mask of headlines: every `h1` with non-link text, or the first `h2` if the page has no such `h1`."""
        is_h1 = self.is_one_of("h1") & (self.plain_chars > 0)
        is_h2 = self.is_one_of("h2")
        h2s_before = sizes_to_offsets(is_h2)
        return is_h1 | (
            is_h2
            & (h2s_before[:-1] == h2s_before[self.roots])
            & (self._below(is_h1)[self.roots] == 0)
        )

    def _below(self, values: np.ndarray) -> np.ndarray:
        return subtree_sums(self.parents, self.levels, values)

    def _inside(self, is_marked: np.ndarray) -> np.ndarray:
        return in_marked_subtree(self.parents, self.levels, is_marked)


def _bucketize(values: np.ndarray, *bin_edges: float) -> _CategoricalFeature:
    return np.digitize(values, bin_edges), len(bin_edges) + 1


def _binarize(values: np.ndarray) -> _CategoricalFeature:
    return (values > 0).astype(np.int64), 2


def _cross_features(*features: _CategoricalFeature) -> _CategoricalFeature:
    codes, cardinalities = zip(*features)
    return np.ravel_multi_index(codes, cardinalities), math.prod(cardinalities)
