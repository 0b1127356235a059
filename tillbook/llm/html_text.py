"""Extract the main text of web pages, using a decision tree to separate content from boilerplate.

A block's features are the word counts and link densities of the block and its neighbours
(Kohlschuetter et al., "Boilerplate Detection using Shallow Text Features", 2010), plus its region's
word count relative to the page's largest region. Tags and class names only weight these counts, so
a name alone cannot exclude a page's main text. The tree is trained on a small set of labelled
blocks.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillbook.llm.html_blocks import Block, ElementContext, text_blocks
from tillbook.llm.tables import to_utf8_bytes

CONTENT_MARK = "§"

_PAGE_START = "<!DOCTYPE html>"
_SENTINEL_BLOCK = Block("", 0, 0.0, ElementContext())
_HEADLINE_WEIGHT = 2


class BlockFeatures(NamedTuple):
    """The feature vector used to classify a block.

    `region_words` is the weighted count of non-link words in the block's region, divided by the
    page's maximum. `is_marked` is true inside an article or another element named as content.
    """

    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    region_words: float
    is_marked: bool
    is_heading: bool


class Split(NamedTuple):
    """An internal node of the decision tree. Leaves are plain booleans, True for content."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def build_labelled_blocks(
    pages: Iterable[str] | None = None,
) -> list[tuple[BlockFeatures, bool]]:
    """Build a training set from `pages`, labelling blocks that start with `CONTENT_MARK` as content.

    Defaults to the pages bundled with the library. Label pages from your own crawl to fit its layouts.
    """
    if pages is None:
        labelled_file = resources.files(__package__).joinpath("labelled_pages.html")
        pages = labelled_file.read_text(encoding="utf-8").split(_PAGE_START)
    return [
        (features, block.text.startswith(CONTENT_MARK))
        for blocks in map(text_blocks, pages)
        for block, features in zip(blocks, _extract_features(blocks))
    ]


def train_tree(
    samples: Sequence[tuple[BlockFeatures, bool]], max_depth: int = 7
) -> Split | bool:
    """Train a decision tree using minimum-entropy splits. Ties and empty input predict content."""
    labels = np.array([label for _, label in samples], bool)
    feature_matrix = np.array([features for features, _ in samples], float)
    return _grow_tree(
        feature_matrix.reshape(len(samples), len(BlockFeatures._fields)),
        labels,
        max_depth,
    )


def extract_main_text(tree: Split | bool, html_col: str = "html") -> Column:
    """Return a column of each page's content blocks, in order and joined by newlines.

    Null pages, empty pages and pages without content yield an empty string. Malformed HTML is
    parsed on a best-effort basis and never raises.
    """

    def extract_page(page: bytes) -> str:
        blocks = text_blocks(page.decode(errors="replace"))
        blocks_with_features = zip(blocks, _extract_features(blocks))
        return "\n".join(
            block.text
            for block, features in blocks_with_features
            if is_content(tree, features)
        )

    @arrow_udf("string")
    def extract_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page(page.as_py()) for page in pages), pa.string(), size=len(pages)
        )

    return extract_pages(to_utf8_bytes(html_col))


def is_content(tree: Split | bool, features: BlockFeatures) -> bool:
    """Return whether the tree classifies a block as content."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _compute_region_word_shares(blocks: list[Block]) -> list[float]:
    regions = [(block.setting.region, block.setting.promise) for block in blocks]
    headline_regions = {
        region for region, block in zip(regions, blocks) if block.setting.heading == 1
    }
    region_words = Counter()
    for region, (_, word_count, link_density, context) in zip(regions, blocks):
        weight = (
            context.promise
            * context.trust
            * (_HEADLINE_WEIGHT if region in headline_regions else 1)
        )
        region_words[region] += weight * word_count * (1 - link_density)
    max_words = max(region_words.values(), default=0) or 1
    return [region_words[region] / max_words for region in regions]


def _extract_features(blocks: list[Block]) -> list[BlockFeatures]:
    padded = [_SENTINEL_BLOCK, *blocks, _SENTINEL_BLOCK]
    return [
        BlockFeatures(
            block.link_density,
            block.words,
            prev_block.link_density,
            prev_block.words,
            next_block.link_density,
            next_block.words,
            share,
            block.setting.promise > 1,
            block.setting.heading > 0,
        )
        for share, prev_block, block, next_block in zip(
            _compute_region_word_shares(blocks), padded, blocks, padded[2:]
        )
    ]


def _grow_tree(
    feature_matrix: np.ndarray, labels: np.ndarray, remaining_depth: int
) -> Split | bool:
    def weighted_entropy(subset: np.ndarray) -> float:
        counts = np.unique(subset, return_counts=True)[1]
        return counts @ np.log(len(subset) / counts)

    majority_label = bool(2 * labels.sum() >= len(labels))
    if remaining_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [
        (
            weighted_entropy(labels[column <= threshold])
            + weighted_entropy(labels[column > threshold]),
            feature,
            threshold,
        )
        for feature, column in enumerate(feature_matrix.T)
        for threshold in np.convolve(np.unique(column), [0.5, 0.5])[1:-1]
    ]
    if not splits:
        return majority_label
    _, feature, threshold = min(splits)
    left_mask = feature_matrix[:, feature] <= threshold
    children = [
        _grow_tree(feature_matrix[mask], labels[mask], remaining_depth - 1)
        for mask in (left_mask, ~left_mask)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Split(feature, float(threshold), *children)
    )
