"""Main-text extraction from web pages.

Gradient-boosted trees score each element and text run on whether it contains main text. The scores of an ancestor and
a descendant may conflict, so each page is decoded jointly: the decoder selects the set of nodes with the highest total
score, subject to the constraint that every selected node's parent is also selected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.html.dom import parse
from tracelake.llm.html.features import DomForest, feature_matrix
from tracelake.llm.html.layouts import generate_labelled_pages
from tracelake.llm.html.model import MAX_TRAINING_PAGES, BoostedTrees, fit
from tracelake.llm.rows import map_texts, with_struct_fields_once


@cache
def stock_model(spark: SparkSession) -> BoostedTrees:
    """Return the default model for common page layouts, trained once per session."""
    return fit(generate_labelled_pages(spark, range(MAX_TRAINING_PAGES)))


def decode(parents: list[int], margins: np.ndarray) -> list[bool]:
    """Select the highest-scoring set of nodes that includes each node's parent. Parents must precede their children."""
    gains = margins.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def extract_page_texts(pages: list[bytes], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page."""
    forest = DomForest([parse(html.decode(errors="replace")) for html in pages])
    keep_mask = decode(forest.parent.tolist(), model.margins(feature_matrix(forest)))
    blocks = [[] for _ in pages]
    for node, page_idx, keep in zip(forest.nodes, forest.page.tolist(), keep_mask):
        if keep and node.text:
            blocks[page_idx].append(node.text)
    return list(map("\n".join, blocks))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a `text` column with the main text of `html`: one block per line in document order, whitespace collapsed.

    Blocks are delimited by block-level elements and line breaks. Markup may be malformed or arbitrarily nested. Null
    or empty pages, and pages without main text, yield ''. Rows are processed independently without a shuffle, so ids
    may be null or duplicated.
    """
    model = model or stock_model(pages.sparkSession)
    text_col = map_texts(
        "html", lambda batch: extract_page_texts(batch, model), pa.string()
    )
    return with_struct_fields_once(pages, F.struct(text_col.alias("text")))
