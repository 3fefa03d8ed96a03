"""The main text of web pages, by boosted trees over page elements.

Every block element is described by its tag, attribute words, text density,
depth and siblings.  Gradient-boosted trees give the probability that it belongs
to the main text, and the most likely labelling that never keeps part of an
excluded element decides what is extracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.html_tree import Page, decode, main_text
from churnlens.llm.sample_pages import sample_page
from churnlens.session import cut_lineage

SAMPLE_PAGES = 1500
TREES = 20
DEPTH = 5


class BoostedTrees:
    """A fitted ensemble as arrays, applied to many rows at once inside a task."""

    def __init__(self, model):
        self.weights, self.trees = list(model.treeWeights), []
        for tree in model.trees:
            rows: list[list[float]] = []
            self._flatten(tree._call_java("rootNode"), rows)
            self.trees.append(np.array(rows, np.float64))

    def _flatten(self, node, rows: list[list[float]]) -> int:
        """Append (feature, threshold, left, right, value) for the node and all below it."""
        at = len(rows)
        rows.append([0, np.inf, at, at, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2] = self._flatten(node.leftChild(), rows)
            rows[at][3] = self._flatten(node.rightChild(), rows)
        return at

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin, every = np.zeros(len(x)), np.arange(len(x))
        for weight, tree in zip(self.weights, self.trees):
            feature, left, right = tree[:, 0].astype(int), tree[:, 2].astype(int), tree[:, 3].astype(int)
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = np.where(x[every, feature[at]] <= tree[at, 1], left[at], right[at])
            margin += weight * tree[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


def labelled_elements(spark: SparkSession, pages: int) -> DataFrame:
    """Features and labels of the elements of ``pages`` made-up pages."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for seed in batch["id"]:
                page = Page(sample_page(int(seed)))
                rows += [(x.tolist(), float(y)) for x, y in zip(page.features(), page.main) if y is not None]
            yield pd.DataFrame(rows, columns=["x", "label"])

    return spark.range(0, pages, 1, 8).mapInPandas(run, "x array<double>, label double")


def fit_page_model(spark: SparkSession, pages: int = SAMPLE_PAGES) -> BoostedTrees:
    """Fit the classifier on a bounded number of made-up pages of many layouts."""
    train = cut_lineage(labelled_elements(spark, pages)).select(array_to_vector("x").alias("features"), "label")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7, minInstancesPerNode=5)
    return BoostedTrees(trees.fit(train))


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return page_id, url, text and n_chars for every page.

    Needs page_id, url and html; other columns are ignored.  The text holds one
    line per block, in page order, with character references decoded and white
    space inside a block reduced to single spaces.  Null, empty and text-free
    pages give an empty text.
    """
    model = fit_page_model(pages.sparkSession) if model is None else model

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        out = []
        for begin in range(0, len(htmls), 64):
            trees = [Page(h or "") for h in htmls[begin : begin + 64]]
            likely = model.probability(np.concatenate([t.features() for t in trees]))
            for tree, p in zip(trees, np.split(likely, np.cumsum([len(t.tag) for t in trees])[:-1])):
                out.append(main_text(tree, decode(tree, p)))
        return pd.Series(out, dtype=object)

    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
