"""Main text extraction for web pages, using a conditional random field (CRF) over the DOM tree.

Each node is in one of three states: a wrapper around the article, content, or boilerplate. Every
parent-child edge has a potential over the two states, which depends on the child's features. Exact
sum-product message passing (an upward and a downward pass) gives each text block's probability of
being content. Context therefore matters: a one-word paragraph inside an article is kept, while a
long user comment inside a comment thread is dropped.

Each potential has two factors. The first is the conditional distribution of the child's state given
the parent's, and carries no information about the parent. The second is unnormalized, so it lets
the child influence its parent's state; it is weighted by the child's share of the page. As a
result, bias does not grow with the number of siblings, and the model generalizes to pages of any
length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendsift.llm.batches import (
    lengths_to_offsets,
    to_valid_utf8,
    with_computed_columns,
)
from spendsift.llm.frames import bounded_sample
from spendsift.llm.html_tree import (
    HINT_BITS,
    TAGS_BY_KIND,
    BOILERPLATE_HINTS_MASK,
    Forest,
    parse_pages,
)
from spendsift.llm.optimize import minimize
from spendsift.llm.page_layouts import generate_labelled_pages
from spendsift.sources.small import literal_table

MAX_TRAINING_PAGES = 2_000
LAYOUT_PAGES = 1_000
WRAPPER, CONTENT, BOILERPLATE = _STATES = range(3)
# Fraction of a page's leaves at which a node's weight reaches 0.5.
_HALF_WEIGHT_SHARE = 1 / 30
_LEAF_KINDS = ("text", "phrase")
_CONTAINER_KINDS = ("article", "main", "section", "box", "table", "cell", "form")
# Axes: feature, factor, parent state, child state. The extra parent state holds the weights shared
# by all parent states.
_WEIGHT_SHAPE = (-1, 2, len(_STATES) + 1, len(_STATES))


@dataclass(frozen=True)
class ContentModel:
    """Log-linear CRF weights, indexed by feature, factor, parent state and child state."""

    weights: np.ndarray

    def log_potentials(self, forest: Forest) -> np.ndarray:
        return _compute_log_potentials(
            _extract_features(forest), _compute_node_weights(forest), self.weights
        )[0]


def fit_layout_model(spark: SparkSession, pages: int = LAYOUT_PAGES) -> ContentModel:
    """Fit on synthetic common layouts, for when no labelled pages exist; see `page_layouts`."""
    labelled_df = literal_table(
        spark, generate_labelled_pages(pages), "html string, text string"
    )
    return fit_content_model(labelled_df, max_pages=pages)


def fit_content_model(
    labelled_df: DataFrame, *, max_pages: int = MAX_TRAINING_PAGES, penalty: float = 1.0
) -> ContentModel:
    """Fit the CRF on up to `max_pages` (`html`, `text`) rows by maximizing conditional likelihood.

    `text` is the page's main text, one block per line, or empty if the page has none. Rows with a
    null in either column are ignored. A model fitted on no rows keeps no blocks.
    """
    valid_df = labelled_df.dropna(subset=["html", "text"])
    valid_df = valid_df.select(
        to_valid_utf8("html").alias("html"), to_valid_utf8("text").alias("text")
    )
    sample = bounded_sample(valid_df, max_pages, "html", "text").toArrow()
    forest = parse_pages(sample["html"].to_pylist())
    features = _extract_features(forest)
    states = _derive_label_states(forest, sample["text"].to_pylist())
    parent_states = np.where(forest.parent < 0, WRAPPER, states[forest.parent])
    observed = (parent_states, states, np.arange(len(states)))
    node_weights = _compute_node_weights(forest)

    def to_edge_weights(params: np.ndarray) -> np.ndarray:
        weights = params.reshape(_WEIGHT_SHAPE)
        return weights[:, :, :-1] + weights[:, :, -1:]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials, conditionals = _compute_log_potentials(
            features, node_weights, to_edge_weights(params)
        )
        marginals, log_partition = sum_product(potentials, forest.parent, forest.depth)
        loss = (
            log_partition - potentials[observed].sum() + penalty / 2 * params @ params
        )
        marginals[observed] -= 1
        factor_gradients = [
            marginals - conditionals * marginals.sum(axis=1)[:, None],
            marginals * node_weights,
        ]
        gradient = np.tensordot(features, np.array(factor_gradients), axes=(0, 3))
        gradient = np.concatenate(
            [gradient, gradient.sum(axis=2, keepdims=True)], axis=2
        )
        return loss, gradient.ravel() + penalty * params

    num_params = features.shape[1] * np.prod(_WEIGHT_SHAPE[1:])
    return ContentModel(
        to_edge_weights(minimize(objective, num_params, tolerance=1e-4))
    )


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    *,
    threshold: float = 0.5,
    html_column: str = "html",
) -> DataFrame:
    """Add `blocks` (the `text` and `probability` of every block on the page) and the main `text`.

    The main text consists of the blocks whose content probability exceeds `threshold`, joined with
    `\\n` in document order. A block ends at a block element or a `<br>`; character references are
    decoded and whitespace is collapsed. Scripts, styles, comments and hidden elements are excluded.
    An inline element with a boilerplate hint, such as an advert, is listed and scored separately.

    Null or empty HTML yields no blocks and empty text. Markup length and depth are unlimited.
    Commonly omitted end tags are inferred and unmatched ones are ignored, but misnested elements
    are not repaired as in a browser. Rows are processed independently, so duplicates are preserved
    and empty input yields empty output. Existing columns with the same names as the output columns
    are overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> list[Sequence]:
        forest = parse_pages(html_batch.to_pylist())
        marginals, _ = sum_product(
            model.log_potentials(forest), forest.parent, forest.depth
        )
        is_leaf = forest.is_a(*_LEAF_KINDS)
        probabilities = marginals[:, CONTENT].sum(axis=0)
        columns = pa.array(forest.texts, pa.string()), probabilities
        blocks = pa.StructArray.from_arrays(columns, ["text", "probability"]).filter(
            is_leaf
        )
        block_counts = np.bincount(forest.page[is_leaf], minlength=len(html_batch))
        texts = [""] * len(html_batch)
        for page, content_blocks in _group_blocks_by_page(
            forest, is_leaf & (probabilities > threshold)
        ):
            texts[page] = "\n".join(
                _join_leaf_text(forest, leaves) for leaves in content_blocks
            )
        return [
            pa.ListArray.from_arrays(lengths_to_offsets(block_counts), blocks),
            texts,
        ]

    schema = "blocks array<struct<text: string, probability: double>>, text string"
    return with_computed_columns(
        pages, to_valid_utf8(html_column), extract_batch, schema
    )


def sum_product(
    log_potentials: np.ndarray, parent: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the edge marginals and the log partition function of a forest.

    Potentials and marginals are indexed by parent state, child state and child node. A root is
    treated as the child of a wrapper. Message passing is vectorized over nodes of the same depth.
    """
    depth_order = np.argsort(depth, kind="stable")
    roots, *levels = np.split(depth_order, np.cumsum(np.bincount(depth))[:-1])
    child_messages = np.zeros(log_potentials.shape[1:])

    def compute_upward_messages(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log-message to its parent, and P(node state | parent state)."""
        scores = log_potentials.take(nodes, axis=2) + child_messages.take(nodes, axis=1)
        max_scores = scores.max(axis=1)
        exp_scores = np.exp(scores - max_scores[:, None])
        totals = exp_scores.sum(axis=1)
        return max_scores + np.log(totals), exp_scores / totals[:, None]

    conditionals = []
    for nodes in reversed(levels):
        messages, conditional = compute_upward_messages(nodes)
        conditionals.append(conditional)
        for state in _STATES:
            np.add.at(child_messages[state], parent[nodes], messages[state])
    root_messages, conditional = compute_upward_messages(roots)

    marginals = np.zeros(log_potentials.shape)
    beliefs = np.zeros(child_messages.shape)
    marginals[WRAPPER][:, roots] = beliefs[:, roots] = conditional[WRAPPER]
    for nodes in levels:
        edge_marginals = (
            beliefs.take(parent[nodes], axis=1)[:, None] * conditionals.pop()
        )
        marginals[:, :, nodes], beliefs[:, nodes] = edge_marginals, edge_marginals.sum(
            axis=0
        )
    return marginals, root_messages[WRAPPER].sum()


def _compute_log_potentials(
    features: np.ndarray, node_weights: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge log-potentials and their first factor, P(child state | parent state)."""
    scores, unnormalized_scores = np.tensordot(weights, features, axes=(0, 1))
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    totals = exp_scores.sum(axis=1, keepdims=True)
    return (
        scores - np.log(totals) + node_weights * unnormalized_scores,
        exp_scores / totals,
    )


def _compute_node_weights(forest: Forest) -> np.ndarray:
    leaf_counts = forest.below(forest.is_a(*_LEAF_KINDS))
    share = leaf_counts / np.maximum(leaf_counts[forest.root], 1)
    return share / (share + _HALF_WEIGHT_SHARE)


def _group_blocks_by_page(
    forest: Forest, is_selected: np.ndarray
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield each page that has selected leaves, with those leaves grouped by block."""
    block_ids = np.cumsum(1 - forest.continues)
    for page, leaves in groupby(np.flatnonzero(is_selected).tolist(), forest.page.item):
        yield page, [
            list(block_leaves) for _, block_leaves in groupby(leaves, block_ids.item)
        ]


def _join_leaf_text(forest: Forest, leaves: Sequence[int]) -> str:
    if len(leaves) == 1:
        return forest.texts[leaves[0]].strip()
    return " ".join("".join(forest.texts[list(leaves)]).split())


def _extract_features(forest: Forest) -> np.ndarray:
    """Build binary node features from markup and subtree text statistics, not the words used."""
    chars = forest.below(forest.chars)
    link_chars = forest.below(forest.link_chars)
    non_link_chars = chars - link_chars
    is_phrase = forest.is_a("phrase")
    has_boilerplate_hint = forest.hints & BOILERPLATE_HINTS_MASK > 0
    is_likely_boilerplate = has_boilerplate_hint | forest.is_a(
        "header", "footer", "menu", "aside", "form"
    )
    is_likely_boilerplate &= ~forest.is_a("phrase", "heading")
    hints = forest.hints[:, None] >> np.arange(HINT_BITS) & 1 == 1
    in_article = forest.above(forest.is_a("article")) > forest.is_a("article")
    is_headline = forest.is_a("headline") & (non_link_chars > 0)
    headlines_before = lengths_to_offsets(is_headline)[:-1]

    def binarize(values: np.ndarray, *thresholds: float) -> np.ndarray:
        return values[:, None] >= thresholds

    def encode_page_share(values: np.ndarray) -> np.ndarray:
        return binarize(
            values / np.maximum(values[forest.root], 1), 0.1, 0.3, 0.5, 0.75, 1.0
        )

    def encode_landmark_location(is_landmark: np.ndarray) -> np.ndarray:
        contains = forest.below(is_landmark) > 0
        is_inside = forest.above(is_landmark) > 0
        return np.column_stack(
            [contains, contains[forest.root] & ~contains & ~is_inside]
        )

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(forest.parent + 1, values)[forest.parent + 1]

    # Comparing a box with its siblings distinguishes regular containers from embedded boilerplate.
    is_box = forest.is_a("box")
    box_share = (
        is_box * sum_over_siblings(is_box) / sum_over_siblings(np.ones(len(is_box)))
    )
    columns = [
        binarize(box_share, 0.4, 0.7),
        is_box & (sum_over_siblings(forest.is_a("paragraph")) > 0),
        is_box & (sum_over_siblings(forest.is_a("text")) > 0),
        is_box & (sum_over_siblings(is_headline) > 0),
        binarize(
            is_box * non_link_chars / np.maximum(sum_over_siblings(non_link_chars), 1),
            0.15,
            0.5,
        ),
        binarize(is_box * forest.below(forest.is_a(*_LEAF_KINDS)), 2, 4),
        forest.kind[:, None] == np.arange(len(TAGS_BY_KIND)),
        hints & ~forest.is_a("phrase", "heading")[:, None],
        hints & is_phrase[:, None],
        is_likely_boilerplate,
        in_article & (forest.above(is_likely_boilerplate) == 0),
        forest.is_a(*_CONTAINER_KINDS) & np.roll(forest.is_a("heading"), -1),
        binarize(chars, 0, 20, 80, 300),
        binarize(link_chars / np.maximum(chars, 1), 0.01, 0.3, 0.6, 0.95),
        encode_page_share(non_link_chars),
        encode_page_share(
            forest.below(_count_least_suspect_chars(forest, is_likely_boilerplate))
        ),
        binarize(
            forest.below(forest.is_a("paragraph")) * forest.is_a(*_CONTAINER_KINDS),
            1,
            2,
            4,
        ),
        encode_landmark_location(is_headline),
        encode_landmark_location(forest.is_a("article", "main")),
        headlines_before > headlines_before[forest.root],
        forest.controls > 0,
    ]
    return np.column_stack(columns).astype(float)


def _count_least_suspect_chars(
    forest: Forest, is_likely_boilerplate: np.ndarray
) -> np.ndarray:
    """Count non-link characters in each page's blocks with fewest likely-boilerplate ancestors."""
    non_link_chars = forest.chars - forest.link_chars
    boilerplate_depth = forest.above(is_likely_boilerplate)
    min_depth = np.full(len(non_link_chars), len(non_link_chars))
    np.minimum.at(
        min_depth,
        forest.page[non_link_chars > 0],
        boilerplate_depth[non_link_chars > 0],
    )
    return non_link_chars * (boilerplate_depth == min_depth[forest.page])


def _derive_label_states(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Mark as content the paths from the labelled blocks up to their lowest common container."""
    is_labelled = np.zeros(len(forest.page), bool)
    is_phrase = forest.is_a("phrase")
    for page, blocks in _group_blocks_by_page(forest, forest.is_a(*_LEAF_KINDS)):
        line_counts = Counter(
            " ".join(line.split()) for line in main_texts[page].split("\n")
        )
        matches = defaultdict(list)
        # Match labelled lines against the full block first, then the block without its phrases.
        for block in blocks:
            for leaves in (block, [leaf for leaf in block if not is_phrase[leaf]]):
                if leaves and (text := _join_leaf_text(forest, leaves)) in line_counts:
                    matches[text].append(leaves)
                    break
        # For duplicates (e.g. a headline repeated in a menu), prefer the one nearest the longest block.
        anchor = matches[max(matches, key=len)][-1][0] if matches else None
        for text, candidates in matches.items():
            for leaves in sorted(
                candidates, key=lambda leaves: abs(leaves[0] - anchor)
            )[: line_counts[text]]:
                is_labelled[leaves] = True

    label_counts = forest.below(is_labelled)
    states = np.where(label_counts > 0, CONTENT, BOILERPLATE)
    contains_all_labels = (states == CONTENT) & (
        label_counts == label_counts[forest.root]
    )
    is_common_container = contains_all_labels & forest.is_a(*_CONTAINER_KINDS)
    states[forest.below(is_common_container) > is_common_container] = WRAPPER
    return states
