"""A random forest trained with Spark ML and scored with native SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import scratch_path, scratch_scope

_TREES_SCHEMA = "array<array<struct<feature: int, threshold: double, left: int, right: int, share: double>>>"


@dataclass(frozen=True)
class Forest:
    """Trees stored as node lists, root first. A leaf points to itself; ``share`` is its positive-class fraction."""

    trees: Sequence[Sequence[dict]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array, averaged over all trees."""

        def score_tree(tree: Column) -> Column:
            def select_child(node_id: Column, _: Column) -> Column:
                node = tree[node_id]
                return F.when(
                    features[node["feature"]] <= node["threshold"], node["left"]
                ).otherwise(node["right"])

            return tree[
                F.aggregate(
                    F.array_repeat(F.lit(0), self.depth), F.lit(0), select_child
                )
            ]["share"]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        return F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + score_tree(tree)
        ) / len(self.trees)


def fit_forest(examples: DataFrame, num_trees: int, max_depth: int) -> Forest:
    """Train on ``features`` (an array of doubles) and ``label`` (0 or 1). With no rows, the forest always predicts 1."""
    if examples.isEmpty():
        return Forest([[{"share": 1.0}]], 0)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    model = classifier.fit(
        examples.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
    )

    # Saving the model and reading it back is the only public way to access its tree nodes.
    with scratch_scope(examples.sparkSession):
        path = scratch_path(examples.sparkSession, "forest")
        model.save(path)
        saved_nodes = examples.sparkSession.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*"
        )
        is_leaf = F.col("leftChild") < 0
        negatives, positives = (
            F.zeroifnull(F.get("impurityStats", label)) for label in (0, 1)
        )
        node = F.struct(
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")).alias("left"),
            F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")).alias("right"),
            (positives / (negatives + positives)).alias("share"),
        )
        nodes = sorted(saved_nodes.select("treeID", "id", node.alias("node")).collect())
    return Forest(
        [
            [row.node.asDict() for row in nodes if row.treeID == tree_id]
            for tree_id in range(num_trees)
        ],
        max_depth,
    )
