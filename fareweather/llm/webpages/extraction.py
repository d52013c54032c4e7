"""Main-text extraction: score DOM nodes with boosted trees, then decode a consistent selection.

The model predicts whether a node's subtree contains main text. Independent predictions could
select a paragraph inside a rejected sidebar, or a container with no selected children. Decoding
finds the most likely set of nodes without such inconsistencies.

Training uses a bounded sample. Extraction is a single pass over whole pages, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweather.llm import arrays
from fareweather.llm.batches import with_batch_columns
from fareweather.llm.columns import sanitize_text
from fareweather.llm.webpages.boosting import BoostedTrees, BoostingConfig, fit_trees
from fareweather.llm.webpages.dom import Role
from fareweather.llm.webpages.features import Nodes, node_features
from fareweather.llm.webpages.layouts import composed_pages
from fareweather.operators.joins import materialize_lookup

_BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class ExtractorTrainingConfig:
    """Settings for training on ``max_pages`` hash-sampled and ``composed_pages`` synthetic pages.

    Each page contributes at most ``nodes_per_page`` examples, which bounds training memory.
    """

    max_pages: int = 400
    composed_pages: int = 800
    nodes_per_page: int = 200
    boosting: BoostingConfig = BoostingConfig()


def train_extractor(
    pages: DataFrame,
    config: ExtractorTrainingConfig = ExtractorTrainingConfig(),
    *,
    key: str = "page_id",
    html: str = "html",
    main_text: str | None = None,
) -> BoostedTrees:
    """Train boosted trees on a sample of ``pages`` plus synthetic pages with varied layouts.

    If the ``main_text`` column is given and not null, its blocks are the page's ground truth.
    Unlabelled pages are used only if their markup identifies an article, which is then treated as
    the main text. Pages are sampled by the hash of ``key``, which may be null or duplicated. Null
    pages produce no examples, and an empty input trains on the synthetic pages alone.
    """
    ground_truth = F.lit(None).cast("string") if main_text is None else F.col(main_text)
    hashed_df = pages.select(
        F.xxhash64(key).alias("lot"),
        sanitize_text(html).alias("html"),
        ground_truth.alias("known"),
    ).withColumn("digest", F.xxhash64("html", "known"))
    sampled_keys_df = materialize_lookup(
        hashed_df.select("lot").orderBy("lot").limit(config.max_pages)
    )
    build_examples = partial(_build_training_examples, config.nodes_per_page)
    examples_df = with_batch_columns(
        hashed_df.join(sampled_keys_df, "lot", "left_semi")
        .orderBy("digest")
        .limit(config.max_pages),
        F.struct("html", "known"),
        build_examples,
        "features array<array<float>>, labels array<boolean>",
        keep=[F.col("digest")],
    )
    _, *real_examples = examples_df.toArrow().sort_by("digest").columns
    page_type = pa.struct({"html": pa.string(), "known": pa.string()})
    synthetic_examples = build_examples(
        pa.array(composed_pages(config.composed_pages), page_type)
    )
    features, labels = (
        np.concatenate(
            [pc.list_flatten(part, recursive=True).to_numpy(False) for part in parts]
        )
        for parts in zip(real_examples, synthetic_examples)
    )
    return fit_trees(
        features.reshape(len(labels), -1).T.copy(), labels, config.boosting
    )


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, in order, separated by blank lines.

    Entities are decoded, and whitespace within a block (including ``<br>``) collapses to one space.
    Every row, including duplicates, is preserved and processed independently. Null pages, empty
    pages and pages without an article yield an empty string. Unclosed or truncated markup is parsed
    on a best-effort basis.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(extract_main_text_batch(batch.to_pylist(), model), pa.string())
        ]

    return with_batch_columns(pages, sanitize_text(html), extract_batch, "text string")


def extract_main_text_batch(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a small batch."""
    nodes = Nodes(pages)
    selected = decode(
        nodes.parent, model.log_odds(node_features(nodes)), nodes.chars > 0
    )
    blocks = [[] for _ in pages]
    for node in np.flatnonzero(selected & (nodes.chars > 0)):
        blocks[nodes.page[node]].append(nodes.text[node])
    return [*map(_BLOCK_SEPARATOR.join, blocks)]


def decode(
    parents: np.ndarray, log_odds: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Return the node mask that maximises total log-odds subject to the tree constraints.

    A selected node's parent must be selected, and a selected element needs at least one selected
    child. Parents must precede their children, and roots have parent -1. Optional subtrees that
    score exactly zero are excluded.
    """
    parents = parents.tolist()
    scores = log_odds.tolist()
    is_text = is_text.tolist()
    num_nodes = len(parents)
    best_child = [-1] * num_nodes
    best_child_score = [-inf] * num_nodes
    for node in reversed(range(num_nodes)):
        if not is_text[node] and best_child_score[node] < 0:
            scores[node] += best_child_score[node]
        if (parent := parents[node]) >= 0:
            if scores[node] > 0:
                scores[parent] += scores[node]
            if scores[node] >= best_child_score[parent]:
                best_child[parent], best_child_score[parent] = node, scores[node]
    selected = []
    for node, parent in enumerate(parents):
        is_positive = scores[node] > 0
        selected.append(
            is_positive
            if parent < 0
            else selected[parent] and (is_positive or best_child[parent] == node)
        )
    return np.array(selected, bool)


def _build_training_examples(
    nodes_per_page: int, pages: pa.StructArray
) -> list[pa.Array]:
    """Return the features and labels of the nodes sampled from each page."""
    nodes = Nodes(pages.field("html").to_pylist())
    in_article = nodes.above(nodes.roles == Role.CONTENT) > 0
    is_main_text = (nodes.chars > 0) & in_article & ~nodes.set_apart
    has_label = nodes.in_page(is_main_text) > 0
    for root, ground_truth in zip(nodes.roots, pages.field("known").to_pylist()):
        if ground_truth is not None:
            page = slice(root, nodes.end[root])
            blocks = {
                " ".join(block.split())
                for block in ground_truth.split(_BLOCK_SEPARATOR)
            } - {""}
            is_main_text[page], has_label[page] = [
                text in blocks for text in nodes.text[page]
            ], True
    index_in_page = np.arange(len(nodes)) - nodes.roots[nodes.page]
    shuffled = np.lexsort((arrays.mix64(index_in_page.astype(np.uint64)), nodes.page))
    sampled = shuffled[(index_in_page < nodes_per_page) & has_label]
    features = node_features(nodes).T[sampled]
    feature_vectors = arrays.to_list_array(
        np.arange(len(sampled) + 1) * features.shape[1], features.ravel()
    )
    page_offsets = np.searchsorted(nodes.page[sampled], np.arange(len(pages) + 1))
    labels = nodes.below(is_main_text)[sampled] > 0
    return [
        arrays.to_list_array(page_offsets, feature_vectors),
        arrays.to_list_array(page_offsets, labels),
    ]
