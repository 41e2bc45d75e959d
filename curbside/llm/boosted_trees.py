"""Gradient-boosted trees trained with MLlib and evaluated as a column expression.

An expression can score array elements in place, whereas the model's ``transform`` would require
exploding to one row per element and a shuffle to regroup them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.expressions import bind
from curbside.sources.parquet_tables import read_table
from curbside.workspace import resolve_output_dir

TREES_SCHEMA = "array<array<struct<feature int, threshold double, low int, high int, value double>>>"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble serialized as JSON node lists, root first. Leaves point to themselves."""

    nodes: str
    depth: int

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1 for a feature array."""

        def predict_tree(tree: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                go_left = values[node["feature"]] <= node["threshold"]
                return tree[F.when(go_left, node["low"]).otherwise(node["high"])]

            return F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)), tree[0], descend
            )["value"]

        def compute_margin(values: Column) -> Column:
            trees = F.from_json(F.lit(self.nodes), TREES_SCHEMA)
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
            )

        return 1 / (1 + F.exp(-2 * bind(features, compute_margin)))


def fit_boosted_trees(
    train_df: DataFrame, num_trees: int, max_depth: int
) -> BoostedTrees:
    """Train a GBT classifier on the ``features`` (numeric array) and ``label`` (0 or 1) columns."""
    spark = train_df.sparkSession
    estimator = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=1,
    )
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    model_path = resolve_output_dir(spark)
    model.save(model_path)
    weights = model.treeWeights
    trees = [[] for _ in weights]
    node_rows = (
        read_table(spark, f"{model_path}/data").select("treeID", "nodeData.*").collect()
    )
    for node in sorted(node_rows, key=lambda node: node.id):
        is_leaf = node.leftChild < 0
        trees[node.treeID].append(
            {
                "feature": 0 if is_leaf else node.split.featureIndex,
                "threshold": 0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
                "low": node.id if is_leaf else node.leftChild,
                "high": node.id if is_leaf else node.rightChild,
                "value": node.prediction * weights[node.treeID],
            }
        )
    return BoostedTrees(json.dumps(trees), max_depth)
