"""DOM node classifier: fixed-depth gradient-boosted trees, stored as arrays for vectorized scoring within a task.

Spark computes labels and features for a bounded sample of pages. The trees are then fitted on the driver from
histograms, with Newton steps on the logistic loss (Chen and Guestrin, 2016). At this size that is faster than MLlib,
which runs one Spark job per level of each tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracelake.llm.html.dom import parse
from tracelake.llm.html.features import DomForest, feature_matrix
from tracelake.llm.rows import as_bytes

# Limits on the training set size. Pages are sampled by content hash.
MAX_TRAINING_PAGES = 3000
MAX_TRAINING_NODES = 400_000

N_TREES = 60
TREE_DEPTH = 6
LEARNING_RATE = 0.4
_L2_REGULARIZATION = 2.0
_N_BINS = 48
# Each boosting round skips samples whose absolute residual is at or below this threshold.
_MIN_RESIDUAL = 2e-3


class Tree(NamedTuple):
    """A complete binary tree in 1-based heap order. Values above the threshold go to the right child."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) in `features`."""
        samples = np.arange(features.shape[1])
        values = features.ravel()
        row_start = self.feature * len(samples)
        node = np.ones_like(samples)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (values[row_start[node] + samples] > self.threshold[node])
        return self.leaves[node - len(self.leaves)]


class BoostedTrees(NamedTuple):
    """A fitted gradient-boosted tree ensemble."""

    trees: list[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds that each DOM node (column of `features`) contains main text."""
        return sum(tree.predict(features) for tree in self.trees)


def _fit_tree(bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray) -> Tree:
    """Fit one tree level by level, choosing the splits that minimize the second-order approximation of the loss."""
    weights = residuals, np.abs(residuals) * (1 - np.abs(residuals))
    samples, node = np.arange(len(residuals)), np.zeros(len(residuals), np.int64)
    feature = np.zeros(2**TREE_DEPTH, np.int64)
    threshold = np.zeros(2**TREE_DEPTH, bin_edges.dtype)
    for width in 2 ** np.arange(TREE_DEPTH):
        indices = (node * _N_BINS + row for row in bins)
        histograms = np.array(
            [
                [np.bincount(idx, values, width * _N_BINS) for values in weights]
                for idx in indices
            ]
        )
        left = histograms.reshape(len(bins), 2, width, _N_BINS).cumsum(axis=-1)
        gain = sum(
            side[:, 0] ** 2 / (side[:, 1] + _L2_REGULARIZATION)
            for side in (left, left[..., -1:] - left)
        )
        split_feature, split_bin = np.divmod(
            gain.swapaxes(0, 1).reshape(width, -1).argmax(axis=1), _N_BINS
        )
        feature[width : 2 * width], threshold[width : 2 * width] = (
            split_feature,
            bin_edges[split_feature, split_bin],
        )
        node = 2 * node + (bins[split_feature[node], samples] > split_bin[node])
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**TREE_DEPTH) for values in weights
    )
    return Tree(
        feature,
        threshold,
        LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION),
    )


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit gradient-boosted trees to a feature matrix of shape (n_features, n_nodes)."""
    bin_edges = np.quantile(
        features, np.linspace(0, 1, _N_BINS), axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(edges, row).astype(np.uint8)
            for edges, row in zip(bin_edges, features)
        ]
    )
    trees, margins = [], np.zeros(len(labels))
    for _ in range(N_TREES):
        residuals = labels - 1 / (1 + np.exp(-margins))
        active = np.abs(residuals) > _MIN_RESIDUAL
        trees.append(
            _fit_tree(bins.compress(active, axis=1), bin_edges, residuals[active])
        )
        margins += trees[-1].predict(features)
    return BoostedTrees(trees)


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's label and features. A node is positive if its subtree has a line of the page's `text`."""
    for batch in batches:
        forest = DomForest(
            [parse(html.decode(errors="replace")) for html in as_bytes(batch["html"])]
        )
        main_lines = [
            set(text.decode(errors="replace").split("\n")) - {""}
            for text in as_bytes(batch["text"])
        ]
        is_main = np.array(
            [
                node.text in main_lines[page]
                for node, page in zip(forest.nodes, forest.page)
            ]
        )
        keys = {"lot": batch["lot"].take(forest.page), "no": forest.no - forest.root}
        yield pa.record_batch(
            {
                **keys,
                "label": forest.below(is_main) > 0,
                "features": list(feature_matrix(forest).T),
            }
        )


def fit(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_nodes: int = MAX_TRAINING_NODES,
) -> BoostedTrees:
    """Fit a model on pages with `html` and main `text` (one block per line). Training is deterministic."""
    sample = (
        labelled_pages.selectExpr("html", "text", "xxhash64(html, text) AS lot")
        .orderBy("lot")
        .limit(max_pages)
    )
    repartitioned = sample.repartition(
        labelled_pages.sparkSession.sparkContext.defaultParallelism, "lot"
    )
    nodes = repartitioned.mapInArrow(
        _label_nodes, "lot bigint, no bigint, label boolean, features array<float>"
    )
    table = nodes.orderBy("lot", "no").limit(max_nodes).toArrow()
    if not len(table):
        raise ValueError("a model needs at least one labelled page")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return fit_boosted_trees(
        np.ascontiguousarray(features.T), table["label"].to_numpy()
    )
