"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A classifier scores each block with its log-odds of being content, which set the capacity of its terminal edge.
Smoothness edges connect adjacent blocks and siblings in the element tree. As a result, a short line or link between
paragraphs is kept, while an isolated sentence between menus is dropped.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import Enum
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwell.llm.html_blocks import HEADINGS, Block, Element, Page, Role
from siftwell.llm.min_cut import solve_min_cut
from siftwell.llm.tasks import (
    Columns,
    bounded_sample,
    map_batches,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import blocks, decode

# Block features and their prior weights, used by the untrained classifier.
_PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_length": 0.5,
    "link_share": -3.0,
    "ends_a_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "is_title": 3.0,
    "nearby_prose": 4.0,
}
_PRIOR_STRENGTH = 5.0
_MAX_FEATURE_LOG_ODDS = 4.0
_LINK_LOG_ODDS = -3.0
_ADJACENCY_COST = 1.5
_SIBLING_COST = 1.0
_CAPACITY_SCALE = 1000
_INHERITED_PROSE_WEIGHT = 0.8
# Tags used for text structure rather than page layout.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd details dl figure li ol section ul".split()
)
_SENTENCE_ENDS = '.!?…。！？"”»'
# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(\d+ )?((reader |user )?comments?|leave a (comment|reply)|related (articles|posts|stories)|most (read|popular)"
    r"|you m(ay|ight) also like|kommentare?|ähnliche artikel|commentaires?|à lire aussi|comentarios?"
    r"|artículos relacionados)( \(\d+\))?:?|\d+ (responses?|reply|replies)",
    re.IGNORECASE,
)


class Region(Enum):
    """A block's page region according to the markup. The value is added to the block's feature log-odds."""

    ARTICLE = 5.0
    NAMED_LIKE_ARTICLE = 2.5
    UNMARKED = 0.0
    BESIDE_NAMED = -2.5
    BESIDE_ARTICLE = -6.0
    FURNITURE = -12.0


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic regression model that predicts whether a block is content from its features, not semantic markup."""

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    def main_text(self, html: str) -> str:
        page = Page(html)
        regions = _assign_regions(page)
        unary_scores = []
        for block, region, features in zip(
            page.blocks, regions, _extract_block_features(page, regions)
        ):
            logit = max(
                -_MAX_FEATURE_LOG_ODDS,
                min(math.sumprod(self.weights, features), _MAX_FEATURE_LOG_ODDS),
            )
            unary_scores.append(
                int(
                    (logit + region.value + _LINK_LOG_ODDS * block.link_share)
                    * _CAPACITY_SCALE
                )
            )
        labels = solve_min_cut(unary_scores, _smoothness_edges(page.blocks, regions))
        return " ".join(
            [block.text for block, is_content in zip(page.blocks, labels) if is_content]
        )


def train_block_classifier(
    pages: DataFrame,
    html_column: str = "html",
    max_pages: int = 1000,
    max_blocks: int = 200_000,
) -> BlockClassifier:
    """Train a classifier on pages with article markup, so that it can find content on pages without it.

    Samples at most ``max_pages`` pages and ``max_blocks`` blocks. Keeps the prior weights if none has article markup.
    """

    def extract_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
        features, labels = [], []
        for page in (
            Page(decode(html)) for chunk in blocks(batch["html"]) for html in chunk
        ):
            regions = _assign_regions(page)
            if Region.ARTICLE in regions:
                stride = math.ceil(len(regions) * max_pages / max_blocks)
                features += list(_extract_block_features(page, regions))[::stride]
                labels += [region is Region.ARTICLE for region in regions[::stride]]
        yield features, labels

    sample_df = bounded_sample(
        pages.select(string_column(html_column).alias("html")), max_pages
    )
    examples = map_batches(
        sample_df, extract_examples, "traits array<double>, is_content boolean"
    ).toArrow()
    prior = np.array(BlockClassifier().weights)
    features = np.array(examples["traits"].combine_chunks().flatten()).reshape(
        -1, len(prior)
    )
    labels = examples["is_content"].to_numpy()

    # Each iteration minimises a quadratic bound on the loss (Jaakkola and Jordan, 2000), so it cannot overshoot.
    weights = prior
    for _ in range(50):
        margins = np.maximum(np.abs(features @ weights), 1e-6)
        hessian = (
            features.T * (np.tanh(margins / 2) / (2 * margins))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        weights = np.linalg.solve(
            hessian, features.T @ (labels - 0.5) + _PRIOR_STRENGTH * prior
        )
    return BlockClassifier(tuple(weights.round(6).tolist()))


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    html_column: str = "html",
) -> DataFrame:
    """Add ``text``: the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Parses the whole page, decodes character references, collapses whitespace and joins the blocks with spaces in
    document order. Null, empty and boilerplate-only pages produce an empty string. A block is dropped if keeping it
    gives the same cut cost. All rows are preserved, including duplicates, and an existing ``text`` column is replaced.
    Empty input returns no rows.
    """

    def extract(chunk: list[bytes]) -> Columns:
        return [[classifier.main_text(decode(html)) for html in chunk]]

    return with_text_columns(
        repartition_if_small(pages), html_column, extract, "text string"
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_article_wrappers(page: Page) -> set[Element]:
    """Return the elements enclosing the article. These are not boilerplate, even if forms or named like a sidebar."""
    title = next(
        (block.element for block in page.blocks if block.element.tag == "h1"), None
    )
    anchor = next(
        (element for element in _iter_ancestors(title) if element.role is Role.ARTICLE),
        None,
    )
    anchor = anchor or next(
        (element for element in page.elements if element.tag == "main"), None
    )
    return set(_iter_ancestors(anchor)) or {
        element for element in _iter_ancestors(title) if element.tag == "form"
    }


def _find_appendices(page: Page) -> Iterator[Element]:
    """Yield the elements that start with a heading such as "3 comments", regardless of their own markup."""
    for previous, block in pairwise(page.blocks):
        element = block.element
        if (
            element.tag in HEADINGS
            and element.tag != "h1"
            and _APPENDIX_HEADING.fullmatch(block.text)
        ):
            common_ancestor_depth = (
                previous.element.depth + element.depth - block.distance
            ) // 2
            if common_ancestor_depth < element.parent.depth:
                yield element.parent


def _find_false_articles(page: Page, regions: list[Region]) -> list[Element]:
    """Return the elements that have article markup but are only outer wrappers or teasers.

    The main article is the innermost article element containing the title, falling back to the innermost marked
    element that contains the title and most of the page's text.
    """
    candidate_blocks = [
        block
        for block, region in zip(page.blocks, regions)
        if region is not Region.FURNITURE
    ]
    titles = [block.element for block in candidate_blocks if block.element.tag == "h1"]
    if len(titles) != 1:
        return []
    prose_lengths: dict[Element | None, float] = dict.fromkeys(
        [None, *page.elements], 0.0
    )
    for block in candidate_blocks:
        if block.element.tag not in HEADINGS:
            prose_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements):
        prose_lengths[element.parent] += prose_lengths[element]

    marked = [
        element
        for element in _iter_ancestors(titles[0])
        if element.role in (Role.ARTICLE, Role.NAMED_LIKE_ARTICLE)
    ]
    articles = [
        element
        for element in marked
        if element.tag == "article" and prose_lengths[element]
    ]
    if not articles:
        return [
            element
            for element in marked
            if 2 * prose_lengths[element] > prose_lengths[None]
        ][1:]
    article_subtree = {articles[0]}
    for element in page.elements:
        if element.parent in article_subtree:
            article_subtree.add(element)
    return [
        element
        for element in page.elements
        if element.role is Role.ARTICLE and element not in article_subtree
    ]


def _assign_regions(page: Page) -> list[Region]:
    role_overrides: dict[Element, Role | None] = dict.fromkeys(
        _find_appendices(page), Role.FURNITURE
    )
    regions = _regions_from_markup(page, role_overrides)
    cleared_roles = dict.fromkeys(_find_false_articles(page, regions))
    return (
        _regions_from_markup(page, cleared_roles | role_overrides)
        if cleared_roles
        else regions
    )


def _regions_from_markup(
    page: Page, role_overrides: Mapping[Element, Role | None]
) -> list[Region]:
    wrappers = _find_article_wrappers(page)
    region_of: dict[Element | None, Region] = {None: Region.UNMARKED}
    in_header: set[Element] = set()
    for element in page.elements:
        region, role = region_of[element.parent], role_overrides.get(
            element, element.role
        )
        if element.parent in in_header:
            in_header.add(element)
        if role is None or region is Region.FURNITURE:
            pass
        elif role is Role.ARTICLE:
            region = Region.ARTICLE
        elif element in wrappers:
            pass
        elif role is Role.NAMED_LIKE_ARTICLE:
            region = Region.NAMED_LIKE_ARTICLE if region is Region.UNMARKED else region
        elif role is Role.HEADER and region is not Region.UNMARKED:
            in_header.add(element)
        else:
            region = Region.FURNITURE
        region_of[element] = region

    # Within an article's own header, only the headings count as content.
    regions = [
        (
            Region.FURNITURE
            if block.element in in_header and block.element.tag not in HEADINGS
            else region_of[block.element]
        )
        for block in page.blocks
    ]
    if Region.ARTICLE in regions:
        return [
            (
                region
                if region in (Region.ARTICLE, Region.FURNITURE)
                else Region.BESIDE_ARTICLE
            )
            for region in regions
        ]
    if Region.NAMED_LIKE_ARTICLE in regions:
        return [
            Region.BESIDE_NAMED if region is Region.UNMARKED else region
            for region in regions
        ]
    return regions


def _score_nearby_prose(page: Page, regions: list[Region]) -> list[float]:
    """Score each block by the length of non-link text in its layout container, normalised by the page maximum.

    A nested container, such as a listing between paragraphs, inherits most of its parent's score.
    """
    container_of: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        container_of[element] = (
            container_of[element.parent]
            if element.tag in _TEXT_STRUCTURE_TAGS
            else element
        )
    containers = [container_of[block.element.parent] for block in page.blocks]
    scores = dict.fromkeys(container_of.values(), 0.0)
    for block, region, container in zip(page.blocks, regions, containers):
        if region is not Region.FURNITURE:
            scores[container] += len(block.text) * (1 - block.link_share)
    for container in filter(None, scores):
        scores[container] = max(
            scores[container],
            _INHERITED_PROSE_WEIGHT * scores[container_of[container.parent]],
        )
    max_score = max(scores.values()) or 1
    return [scores[container] / max_score for container in containers]


def _extract_block_features(
    page: Page, regions: list[Region]
) -> Iterator[tuple[float, ...]]:
    for block, nearby_prose in zip(page.blocks, _score_nearby_prose(page, regions)):
        tag = block.element.tag
        yield (
            1.0,
            math.log1p(len(block.text) / 20),
            block.link_share,
            float(block.text[-1] in _SENTENCE_ENDS),
            float(tag in ("p", "pre", "blockquote")),
            float(tag in HEADINGS),
            float(tag == "h1"),
            nearby_prose * (1 - block.link_share),
        )


def _smoothness_edges(
    page_blocks: list[Block], regions: list[Region]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block, weighted by tree proximity, and to its previous sibling.

    Blocks marked as boilerplate get no edges, since an advert says nothing about the surrounding paragraphs.
    """
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(page_blocks):
        if regions[index] is Region.FURNITURE:
            continue
        if index and regions[index - 1] is not Region.FURNITURE:
            yield index - 1, index, int(
                _ADJACENCY_COST * _CAPACITY_SCALE * 2 / max(block.distance, 2)
            )
        sibling = last_child.get(block.element.parent, index)
        if sibling < index - 1:
            yield sibling, index, int(_SIBLING_COST * _CAPACITY_SCALE)
        last_child[block.element.parent] = index
