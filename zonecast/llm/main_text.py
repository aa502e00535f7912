"""Main text extraction from web pages using a tree-structured conditional random field (CRF).

Each node in a page tree is classified as boilerplate (`CLUTTER`), an article wrapper, or content. Local features can
be ambiguous: a two-word paragraph looks like a menu item, and a user comment looks like article text. Parent-child
potentials resolve these cases by propagating evidence from the whole tree to every node. The main text consists of
the text nodes whose marginal probability of being content is at least 0.5.

The model is a few kilobytes and is serialized in the task closure. Extraction is map-only, with no shuffle.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.joins import bounded_sample
from zonecast.llm.page_features import extract_features
from zonecast.llm.page_layouts import generate_synthetic_pages
from zonecast.llm.page_tree import PROSE_TAGS, TEXT_TAG, Node, parse_page
from zonecast.llm.texts import apply_to_texts, iter_text_slices
from zonecast.llm.tree_field import Forest, TreeCRF, subtree_sums
from zonecast.scratch import materialize

CLUTTER, WRAPPER, CONTENT = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"
# Keep batches small: a parsed tree uses many times the memory of its raw HTML.
_HTML_BYTES_PER_BATCH = 500_000


def main_text(
    html: Column | str, model: TreeCRF, min_probability: float = 0.5
) -> Column:
    """Extract the content blocks from a page of any length, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. A null or empty page, or one with
    no content, returns an empty string. Rows are processed independently, so identical pages give identical output.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        chunks = iter_text_slices(pages, _HTML_BYTES_PER_BATCH)
        return pa.array(
            [
                text
                for chunk in chunks
                for text in extract_texts(chunk.to_pylist(), model, min_probability)
            ]
        )

    return apply_to_texts(html, lambda: extract_batch, "string")


def train_extractor(
    labelled_df: DataFrame | None = None,
    max_pages: int = 100,
    max_page_chars: int = 200_000,
    n_starter_pages: int = 400,
) -> TreeCRF:
    """Fit a model on labelled pages (`html`, `main_text`) plus synthetic pages in common layouts.

    At most `max_pages` pages of up to `max_page_chars` characters each are collected to the driver.
    Rows with a null in either column are skipped.
    """
    examples = generate_synthetic_pages(n_starter_pages)
    if labelled_df is not None:
        valid_df = labelled_df.select("html", "main_text").dropna()
        valid_df = valid_df.filter(
            F.greatest(F.length("html"), F.length("main_text")) <= max_page_chars
        )
        examples += bounded_sample(valid_df, "html", max_pages).collect()
    if not examples:
        raise ValueError("there are no pages to learn from")
    trees = [parse_page(html) for html, _ in examples]
    is_main = np.concatenate(
        [
            _label_main_text_leaves(tree, text)
            for tree, (_, text) in zip(trees, examples)
        ]
    )
    forest = extract_features(trees)
    return TreeCRF.fit(forest, _label_node_states(forest, is_main), len(STATES))


def auto_label_pages(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """Sample up to `max_pages` pages by `page_id` and return those with unambiguous markup, labelled with `main_text`.

    A page is unambiguous if it has exactly one `article` element, containing only the headline and plain prose.
    """
    sampled_ids_df = materialize(
        bounded_sample(pages.select("page_id"), "page_id", max_pages)
    )
    sample_df = (
        pages.join(F.broadcast(sampled_ids_df), "page_id", "left_semi")
        .select("html")
        .distinct()
    )

    def label_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_unambiguous_article(parse_page(html))
                for html in htmls.to_pylist()
            ],
            pa.string(),
        )

    return materialize(
        sample_df.withColumn(
            "main_text", apply_to_texts("html", lambda: label_batch, "string")
        ).dropna()
    )


def extract_texts(
    htmls: list[str], model: TreeCRF, min_probability: float = 0.5
) -> list[str]:
    """Extract the main text from each page in a small batch."""
    trees = [parse_page(html) for html in htmls]
    marginals = model.marginals(extract_features(trees))
    is_content = iter((marginals[:, CONTENT] >= min_probability).tolist())
    return [
        BLOCK_SEPARATOR.join(
            node.text
            for node, keep in zip(tree, islice(is_content, len(tree)))
            if keep and node.text
        )
        for tree in trees
    ]


def _extract_unambiguous_article(tree: list[Node]) -> str | None:
    article_indices = [idx for idx, node in enumerate(tree) if node.tag == "article"]
    if len(article_indices) != 1:
        return None
    descendants = list(
        takewhile(
            lambda node: node.depth > tree[article_indices[0]].depth,
            tree[article_indices[0] + 1 :],
        )
    )
    is_plain_prose = all(
        node.tag in (TEXT_TAG, *PROSE_TAGS) and not node.hints and not node.link_chars
        for node in descendants
    )
    if not (is_plain_prose and {"h1", "p"} <= {node.tag for node in descendants}):
        return None
    return BLOCK_SEPARATOR.join(node.text for node in descendants if node.text)


def _label_main_text_leaves(tree: list[Node], text: str) -> np.ndarray:
    """Return a mask of the nodes that match blocks of the main text. Duplicate blocks are resolved by their order."""
    leaves = [idx for idx, node in enumerate(tree) if node.text]
    matcher = SequenceMatcher(
        None,
        [tree[leaf].text for leaf in leaves],
        text.split(BLOCK_SEPARATOR),
        autojunk=False,
    )
    is_main = np.zeros(len(tree), bool)
    for start, _, size in matcher.get_matching_blocks():
        is_main[leaves[start : start + size]] = True
    return is_main


def _label_node_states(forest: Forest, is_main: np.ndarray) -> np.ndarray:
    """Label a node WRAPPER if one child contains all the main text, else CONTENT if it contains any, else CLUTTER."""
    n_main = subtree_sums(forest.parents, forest.levels, is_main)
    has_all_main = n_main > 0
    is_wrapper = np.zeros_like(has_all_main)
    for nodes in forest.levels[1:]:
        has_all_main[nodes] = has_all_main[forest.parents[nodes]] & (
            n_main[nodes] == n_main[forest.parents[nodes]]
        )
        is_wrapper[forest.parents[nodes[has_all_main[nodes] & ~is_main[nodes]]]] = True
    return np.select([is_wrapper, n_main > 0], [WRAPPER, CONTENT], CLUTTER)
