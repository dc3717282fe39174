"""Main text extraction for web pages, using a conditional random field (CRF) over leaf blocks.

Each block is labelled as main text or boilerplate. The CRF combines a block's ancestors and text
with its neighbours' labels, so it can keep a one-word paragraph while dropping a long comment.
"""

from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from aerolake.llm.arrays import apply_in_slices
from aerolake.llm.crf import LinearChainCRF, fit_crf
from aerolake.llm.frames import bounded_sample
from aerolake.llm.html_blocks import parse_page
from aerolake.llm.html_features import (
    MAIN_ROLES,
    extract_block_features,
    infer_element_roles,
)

_CHAIN = pa.list_(pa.struct({"features": pa.list_(pa.string()), "is_main": pa.bool_()}))
_CHAIN_SCHEMA = "array<struct<features: array<string>, is_main: boolean>>"


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Train an extractor on ``html`` and ``main_text``, which has one line per main block.

    Pages with a null ``main_text`` are ignored. With no pages, the model keeps every block.

    Args:
        max_pages: the maximum number of pages to sample for training.
    """
    training_pages = labelled_pages.select("html", "main_text").filter(
        "main_text IS NOT NULL"
    )
    chain_col = arrow_udf(_build_labelled_chains, _CHAIN_SCHEMA)("html", "main_text")
    chains = (
        bounded_sample(training_pages, max_pages).select(chain_col).toArrow().column(0)
    )
    return fit_crf(
        [(block["features"], block["is_main"]) for block in page.as_py()]
        for page in chains
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add a ``text`` column with the main blocks of the full ``html``, newline-joined in order.

    Null or empty HTML and pages with no main text produce an empty string. Rows are processed
    independently, including duplicates, with no shuffle.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", apply_in_slices(extract_batch, "string", col("html"))
    )


def main_text(html: str | None, model: LinearChainCRF) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    main_blocks = compress(page.blocks, model.decode(extract_block_features(page)))
    return "\n".join(block.text for block in main_blocks)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` column derived from article markup, or null for pages without it.

    This provides training labels for a corpus with no manual annotations.
    """

    def label_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_extract_marked_article, htmls.to_pylist())), pa.string()
        )

    return pages.withColumn(
        "main_text", apply_in_slices(label_batch, "string", col("html"))
    )


def _extract_marked_article(html: str | None) -> str | None:
    page = parse_page(html)
    roles = infer_element_roles(page)
    content_blocks = [
        block for block in page.blocks if roles[block.element] <= MAIN_ROLES
    ]
    article = "\n".join(
        block.text for block in content_blocks if "article" in roles[block.element]
    )
    # If most of the text is outside the marked section, it is a title or teaser, not the article.
    return (
        article
        if 2 * len(article) > sum(len(block.text) for block in content_blocks)
        else None
    )


def _build_labelled_chains(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_build_labelled_chain, htmls.to_pylist(), main_texts.to_pylist())),
        _CHAIN,
    )


def _build_labelled_chain(html: str | None, main: str) -> list[tuple[list[str], bool]]:
    """Label blocks by sequence alignment with ``main``, as a teaser may repeat an article line."""
    page = parse_page(html)
    texts = [block.text for block in page.blocks]
    labels = [False] * len(texts)
    matcher = SequenceMatcher(None, texts, main.split("\n"), autojunk=False)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return list(zip(extract_block_features(page), labels, strict=True))
