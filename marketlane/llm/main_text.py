"""Extract the main text of web pages.

A page is split into flat blocks of text. Each block is described by its number
of words and its link density, by those of its neighbours, and by what the
elements around it are called. A decision tree, grown on a small labelled table
of blocks, tells the article from menus, adverts, comments and the rest.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketlane.llm.common import map_texts, table
from marketlane.llm.html_blocks import blocks, features
from marketlane.llm.labelled_pages import PAGES

MAX_DEPTH = 6


@dataclass
class Node:
    """A question (``feature`` <= ``limit``) with two answers, or a verdict where both are missing."""

    content: bool
    feature: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.low is not None:
            node = node.low if row[node.feature] <= node.limit else node.high
        return node.content


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = MAX_DEPTH) -> Node:
    """Split the rows where that makes the labels purest, until they are pure or ``depth`` is used up."""
    node = Node(bool(labels.mean() >= 0.5))
    if not depth or labels.all() or not labels.any():
        return node
    best = _impurity(labels) - 1e-9
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] <= limit
            score = _impurity(labels[below]) + _impurity(labels[~below])
            if score < best:
                best, node.feature, node.limit = score, feature, float(limit)
                split = below
    if best < _impurity(labels) - 1e-9:
        node.low = grow(rows[split], labels[split], depth - 1)
        node.high = grow(rows[~split], labels[~split], depth - 1)
    return node


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of the labelled pages."""
    rows, labels = [], []
    for page in PAGES:
        ends = np.cumsum([len(fragment) for fragment, _ in page])
        found = blocks("".join(fragment for fragment, _ in page))
        rows += features(found)
        labels += [page[int(np.searchsorted(ends, block.start, side="right"))][1] for block in found]
    return np.array(rows), np.array(labels)


@functools.lru_cache(maxsize=1)
def block_tree() -> Node:
    return grow(*labelled_blocks())


def main_text(page: str | None) -> str:
    """The article's blocks in page order, separated by an empty line; empty if there are none."""
    found = blocks(page)
    tree = block_tree()
    return "\n\n".join(block.text for block, row in zip(found, features(found)) if tree.decide(row))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", html_column: str = "html", carried: Sequence[str] = ("url",)
) -> DataFrame:
    """(page_id, *carried, text, n_chars) of each page, one row per input row.

    A null or empty page has an empty text. Repeated rows are each extracted.
    """

    def work(htmls):
        texts = [main_text(html) for html in htmls]
        return texts, [len(text) for text in texts]

    found = map_texts(pages, lambda: work, "text string, n_chars long", id_column, html_column, carried)
    return found.withColumnRenamed("doc_id", "page_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page of a folder."""
    return extract_main_text(table(spark, folder, "pages"))
