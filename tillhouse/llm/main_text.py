"""Extract a page's main text using a minimum cut between content and boilerplate.

A logistic classifier scores each text block with its log-odds of being content, which sets the
capacity of the block's edge from the source or to the sink. Pairwise edges penalize giving
different labels to blocks that are adjacent or close in the DOM tree. This smoothing keeps short
lines inside an article and drops long lines inside a menu.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from math import log2, sumprod
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, inline, split

from tillhouse.llm import batches
from tillhouse.llm.corpus import valid_utf8_text
from tillhouse.llm.html_blocks import Element, Page
from tillhouse.llm.min_cut import min_cut_source_side
from tillhouse.llm.page_layout import Layout
from tillhouse.session import checkpoint

NOTICE_PATTERN = re.compile(
    r"©|\ball rights reserved|\b(?:uses?|accept(?: all)?) cookies\b|\bprivacy policy\b"
    r"|\bterms of (?:use|service)\b|\bour newsletter\b|^(?:advertisement|sponsored)\b",
    re.IGNORECASE,
)
MAX_NOTICE_CHARACTERS = 300
# Capacity units per unit of log-odds. Capacities are integers so that the max flow is exact.
COST_SCALE = 10


class Weights(NamedTuple):
    """The classifier's feature weights, followed by the two pairwise cut penalties.

    The defaults are hand-tuned for use without labeled data. Use `fit_weights` to train them.
    """

    bias: int = -25
    per_doubling_of_length: int = 8
    all_links: int = -110
    ends_sentence: int = 5
    is_paragraph: int = 10
    is_title: int = 30
    is_notice: int = -70
    in_marked_body: int = 80
    in_guessed_body: int = 35
    outside_body: int = -55
    in_frame: int = -400
    adjacent: int = 5
    same_holder: int = 15


def _features(page: Page, layout: Layout) -> Iterator[tuple[float, ...]]:
    """Yield a feature vector for each block, in `Weights` field order."""
    annotated_blocks = zip(page.blocks, layout.in_body, layout.framed)
    for (text, link_density, element), in_body, is_boilerplate in annotated_blocks:
        yield (
            1,
            min(log2(1 + len(text) / 10), 5),
            link_density,
            text[-1] in ".!?。",
            element.tag == "p",
            element.tag == "h1",
            len(text) < MAX_NOTICE_CHARACTERS and bool(NOTICE_PATTERN.search(text)),
            in_body and layout.body_is_marked,
            in_body and not layout.body_is_marked,
            not in_body,
            is_boilerplate,
        )


def _pairwise_edges(layout: Layout, weights: Weights) -> Iterator[tuple[int, int, int]]:
    last_block_by_container: dict[Element, int] = {}
    for block_idx, container in enumerate(layout.holders):
        if block_idx:
            yield block_idx - 1, block_idx, weights.adjacent
        if not layout.framed[block_idx]:
            if container in last_block_by_container:
                yield last_block_by_container[container], block_idx, weights.same_holder
            last_block_by_container[container] = block_idx


def extract_page_text(html: str, weights: Weights = Weights()) -> str:
    """Return the blocks of a page that the minimum cut labels as content, one per line."""
    page = Page(html)
    layout = Layout(page)
    log_odds = [
        round(sumprod(vec, weights[: len(vec)])) for vec in _features(page, layout)
    ]
    content_indices = min_cut_source_side(log_odds, _pairwise_edges(layout, weights))
    return "\n".join(
        page.blocks[block_idx].text for block_idx in sorted(content_indices)
    )


def _extract_text_and_length(html: str, weights: Weights) -> tuple[str, int]:
    text = extract_page_text(html, weights)
    return text, len(text)


def extract_main_text(pages_df: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Extract the main text from each row's full `html`.

    Returns `page_id`, `url`, `text` and `n_chars`. Character references are decoded, and whitespace
    within a block is collapsed to a single space. Null, empty and boilerplate-only pages yield
    empty text. A block is dropped if both labels have the same cost. Rows are processed
    independently, so null and duplicate IDs and URLs pass through.
    """
    schema = "text string, n_chars long"
    html_df = pages_df.select("page_id", "url", valid_utf8_text("html").alias("html"))
    extract_batch = batches.vectorize_row_function(
        partial(_extract_text_and_length, weights=weights), schema
    )
    return batches.map_last_column(html_df, extract_batch, schema)


def _extract_block_features(html: str) -> tuple[list]:
    page = Page(html)
    rounded = (
        [round(float(value), 1) for value in vec]
        for vec in _features(page, Layout(page))
    )
    return ([(block.text, features) for block, features in zip(page.blocks, rounded)],)


def fit_weights(labeled_df: DataFrame, regularization: float = 1e-4) -> Weights:
    """Train the classifier on each page's `html` and its ground-truth `text`.

    A block is labeled as content if it equals a line of `text`. Blocks with the same rounded
    features and label are aggregated into one weighted example, so training uses every page but
    reads each only once. Returns the default weights if there are no blocks.
    """
    schema = "blocks array<struct<block: string, features: array<double>>>"
    pages_df = labeled_df.select(
        split(valid_utf8_text(), "\n").alias("lines"), valid_utf8_text("html")
    )
    train_df = checkpoint(
        batches.map_last_column(
            pages_df,
            batches.vectorize_row_function(_extract_block_features, schema),
            schema,
        )
        .select("lines", inline("blocks"))
        .groupBy(
            "features", array_contains("lines", col("block")).cast("int").alias("label")
        )
        .count()
        .withColumn("features", array_to_vector(col("features")))
    )
    if train_df.isEmpty():
        return Weights()
    params = {"family": "binomial", "fitIntercept": False, "standardization": False}
    model = LogisticRegression(
        weightCol="count", regParam=regularization, **params
    ).fit(train_df)
    return Weights(*(round(COST_SCALE * weight) for weight in model.coefficients))
