"""Main text of web pages: boosted trees judge the elements of the page, a tree search decides.

An element counts as main if any main text lies in it, so below an element that is not main
nothing can be.  The choice with the highest total probability under that rule is taken,
which keeps an ancestor and its descendants from contradicting each other.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.llm import boosted_trees
from blotter.llm.frames import pick
from blotter.llm.page_samples import MARK, sample_pages
from blotter.llm.page_tree import Page, features

TRAINING_PAGES = 500
_PAGES_AT_ONCE = 200


def main_elements(page: Page) -> list[bool]:
    """Elements of a labelled page that hold marked text."""
    main = [False] * len(page.tags)
    for node, text in page.blocks:
        while node >= 0 and MARK in text and not main[node]:
            main[node] = True
            node = page.parents[node]
    return main


@cache
def trained(pages: int = TRAINING_PAGES) -> boosted_trees.Forest:
    """Trees fitted to the elements of the labelled sample pages."""
    parsed = [Page(html) for html in sample_pages(pages)]
    return boosted_trees.fit(np.concatenate([features(p) for p in parsed]),
                             np.concatenate([main_elements(p) for p in parsed]).astype(float))


def choose(page: Page, odds: np.ndarray) -> list[bool]:
    """The most probable choice of main elements in which none lies below one that is not."""
    inside = odds.tolist()  # gain of main over not main, best choices below included
    for i in range(len(inside) - 1, 0, -1):
        inside[page.parents[i]] += max(0.0, inside[i])
    chosen = [False] * len(inside)
    for i, gain in enumerate(inside):
        chosen[i] = gain > 0 and (i == 0 or chosen[page.parents[i]])
    return chosen


def texts_of(pages: list[str | None], forest: boosted_trees.Forest) -> list[str]:
    """Main text of each page: its main blocks in page order, an empty line between them."""
    parsed = [Page(html or "") for html in pages]
    rows = [features(p) for p in parsed]
    odds = boosted_trees.log_odds(forest, np.concatenate(rows)) if rows else np.zeros(0)
    texts, at = [], 0
    for page, own in zip(parsed, rows):
        chosen = choose(page, odds[at:at + len(own)])
        texts.append("\n\n".join(text for node, text in page.blocks if chosen[node]))
        at += len(own)
    return texts


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; text is empty if there is none.

    NULL counts as an empty page.
    """
    forest = trained()

    def run(batches):
        for batch in batches:
            html = batch.column("html")
            texts = []
            for at in range(0, len(html), _PAGES_AT_ONCE):
                texts += texts_of(html[at:at + _PAGES_AT_ONCE].to_pylist(), forest)
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                                             ["page_id", "url", "text", "n_chars"])

    rows = pick(pages, "page_id", "url", "html")
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
