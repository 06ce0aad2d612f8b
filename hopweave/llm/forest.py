"""A random forest trained with Spark ML and evaluated as a column expression, so that it can score array elements."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopweave.llm.columns import nested_literal, let
from hopweave.plans.scratch import scratch_folder

# Fraction of features sampled at each split. Lower values too often leave out a single highly predictive feature.
FEATURE_SUBSET_FRACTION = "0.5"

_NODES_SCHEMA = (
    "array<struct<feature int, threshold double, left int, right int, share double>>"
)


@dataclass(frozen=True)
class Forest:
    """A flat list of all trees' ``nodes``, and the indices of their ``roots``. A leaf's children point back to it."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def train(
        cls, examples: DataFrame, n_trees: int, depth: int, seed: int = 0
    ) -> Self:
        """Fit a forest to ``examples(features array<double>, label boolean)``, which must not be empty."""
        spark = examples.sparkSession
        train_df = examples.select(
            array_to_vector("features").alias("features"), F.col("label").cast("double")
        )
        estimator = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=depth,
            featureSubsetStrategy=FEATURE_SUBSET_FRACTION,
            seed=seed,
        )
        model = estimator.fit(train_df)
        # Save the model and read it back to access its nodes through the public API.
        model_dir = scratch_folder(spark, "forest")
        model.save(model_dir.path)
        rows = (
            spark.read.parquet(f"{model_dir.path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        model_dir.remove()

        rows.sort(key=lambda row: (row.treeID, row.id))
        node_indices = {(row.treeID, row.id): index for index, row in enumerate(rows)}
        nodes = [
            {
                "feature": max(row.split.featureIndex, 0),
                "threshold": next(iter(row.split.leftCategoriesOrThreshold), 0.0),
                "left": node_indices.get((row.treeID, row.leftChild), index),
                "right": node_indices.get((row.treeID, row.rightChild), index),
                "share": sum(row.impurityStats[1:]) / max(sum(row.impurityStats), 1),
            }
            for index, row in enumerate(rows)
        ]
        return cls(
            nodes, [node_indices[tree_id, 0] for tree_id in range(n_trees)], depth
        )

    def probabilities(self, feature_arrays: Column) -> Column:
        """Score each feature array as the fraction of positive examples in its leaf, averaged over all trees."""

        def predict(nodes: Column, features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = features[node["feature"]] <= node["threshold"]
                return nodes[F.when(goes_left, node["left"]).otherwise(node["right"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + F.aggregate(
                        F.array_repeat(F.lit(0), self.depth), nodes[root], descend
                    )["share"]
                )

            return F.aggregate(
                nested_literal(self.roots, "array<int>"), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        all_nodes = nested_literal(self.nodes, _NODES_SCHEMA)
        return let(
            all_nodes,
            lambda nodes: F.transform(
                feature_arrays, lambda features: predict(nodes, features)
            ),
        )
