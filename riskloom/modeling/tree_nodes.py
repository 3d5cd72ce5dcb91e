"""Batch inference for fitted MLlib tree ensembles.

MLlib evaluates all trees for one row at a time, so with a large forest nearly every step is a cache miss.
Evaluating one tree at a time over a batch of rows keeps that tree in the CPU cache.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    ProbabilisticClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from riskloom import storage
from riskloom.functions.frames import project
from riskloom.functions.sql import idents
from riskloom.shipping import ship_package

_NODE_FIELDS = {
    "tree": "treeID",
    "node": "nodeData.id",
    "left": "nodeData.leftChild",
    "right": "nodeData.rightChild",
    "feature": "greatest(nodeData.split.featureIndex, 0)",
    "threshold": "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D)",
    "prediction": "nodeData.prediction",
    "good": "nodeData.impurityStats[0]",
    "bad": "nodeData.impurityStats[1]",
}
# Number of tree levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_PER_BATCH = 4


@dataclass(frozen=True, eq=False)
class TreeNodes:
    """An ensemble's nodes as flat arrays. ``children`` holds (right, left) indices; a leaf points to itself.

    ``votes`` holds each node's class probabilities for a random forest, or its margin contribution for GBT.
    """

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    votes: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: ProbabilisticClassificationModel
    ) -> "TreeNodes":
        """Extract the nodes of an ensemble with continuous features. MLlib only exposes them in a saved model."""
        model_path = storage.new_folder(spark, "trees")
        try:
            model.save(model_path)
            return cls.read(spark, model, model_path)
        finally:
            storage.remove_owned_folder(spark, model_path)

    @classmethod
    def read(
        cls, spark: SparkSession, model: ProbabilisticClassificationModel, path: str
    ) -> "TreeNodes":
        """Load the nodes of an ensemble already saved at ``path``."""
        table = project(
            spark.read.parquet(storage.join(path, "data")), [], _NODE_FIELDS
        ).toArrow()
        table = table.sort_by([("tree", "ascending"), ("node", "ascending")])
        nodes = {name: table[name].to_numpy() for name in _NODE_FIELDS}
        indices = np.arange(len(table))
        children = [
            np.where(nodes[side] < 0, 0, nodes[side] - nodes["node"]) + indices
            for side in ("right", "left")
        ]
        if isinstance(model, GBTClassificationModel):
            votes = (np.take(model.treeWeights, nodes["tree"]) * nodes["prediction"])[
                :, None
            ]
        else:
            class_counts = np.column_stack([nodes["good"], nodes["bad"]])
            votes = class_counts / np.maximum(
                class_counts.sum(axis=1, keepdims=True), 1
            )
        roots = np.flatnonzero(nodes["node"] == 0)
        features = nodes["feature"].astype(np.intp)
        return cls(
            roots, np.column_stack(children), features, nodes["threshold"], votes
        )

    def first(self, num_trees: int) -> "TreeNodes":
        """Return the ensemble truncated to its first ``num_trees`` trees."""
        return replace(self, roots=self.roots[:num_trees])

    def down_to(self, max_depth: int) -> "TreeNodes":
        """Prune the forest to ``max_depth``. As in MLlib, sibling leaves that predict the same class are merged."""
        levels = [self.roots]
        children = self.children.copy()
        classes = self.votes.argmax(axis=1)
        for _ in range(max_depth):
            levels.append(
                children[levels[-1][children[levels[-1], 0] != levels[-1]]].ravel()
            )
        deepest = levels.pop()
        children[deepest] = deepest[:, None]
        for nodes in reversed(levels):
            right, left = children[nodes].T
            both_leaves = (children[right, 0] == right) & (children[left, 0] == left)
            merged = nodes[both_leaves & (classes[right] == classes[left])]
            children[merged] = merged[:, None]
        return replace(self, children=children)

    def add_probability(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``probability`` column for class 1. ``features`` must be in the model's feature order."""
        ship_package(df.sparkSession)
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(self)
        num_features = len(features)

        @arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            return pa.array(
                broadcast_nodes.value.probabilities(values.reshape(-1, num_features))
            )

        return df.withColumn(
            "probability",
            probability(expr(f"cast(array({idents(features)}) AS array<float>)")),
        )

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        totals = np.zeros((len(matrix), self.votes.shape[1]))
        for root in self.roots:
            totals += self.votes.take(self._leaves(root, matrix), axis=0)
        if totals.shape[1] == 1:
            # MLlib's margin is half the log odds.
            return 1 / (1 + np.exp(-2 * totals[:, 0]))
        return totals[:, 1] / totals.sum(axis=1)

    def _leaves(self, root: int, matrix: np.ndarray) -> np.ndarray:
        leaves = np.empty(len(matrix), np.intp)
        nodes = np.full(len(matrix), root)
        rows = np.arange(len(matrix))
        while len(rows):
            row_offsets = rows * matrix.shape[1]
            for _ in range(_LEVELS_PER_BATCH):
                goes_left = matrix.take(
                    row_offsets + self.features.take(nodes)
                ) <= self.thresholds.take(nodes)
                nodes = self.children.take(nodes + nodes + goes_left)
            leaves[rows] = nodes
            active = np.flatnonzero(self.children.take(nodes + nodes) != nodes)
            rows = rows.take(active)
            nodes = nodes.take(active)
        return leaves
