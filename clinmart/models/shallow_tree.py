"""A decision tree with limited depth for interpretability."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.models.tree import DecisionTree, TreeParams, entropy
from clinmart.operators.frames import create_local_df

SHALLOW_DEPTH = 10


@dataclass(frozen=True)
class ShallowTree:
    """A fitted `tree` and its `node_counts`, which fit on the driver because of the depth limit."""

    tree: DecisionTree
    node_counts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, params: TreeParams) -> "ShallowTree":
        """Fit the tree. Empty input produces a single root node with zero rows."""
        if params.max_depth > SHALLOW_DEPTH:
            raise ValueError(f"a shallow tree has at most {SHALLOW_DEPTH} levels")
        spark = examples.sparkSession
        tree = DecisionTree.fit(examples, params)
        nodes_df = tree.nodes(spark)
        return cls(
            tree, create_local_df(spark, sorted(nodes_df.collect()), nodes_df.schema)
        )

    def nodes(self, feature_names: Sequence[str]) -> DataFrame:
        """Return each node's split condition, training row count per label, entropy in bits and majority label."""
        num_rows = F.col("rows")
        num_positives = F.col("positives")
        return self.node_counts.select(
            F.col("node").cast("int").alias("node_id"),
            (F.length(F.bin("node")) - 1).alias("depth"),
            F.get(F.lit(list(feature_names)), "feature").alias("feature"),
            "threshold",
            num_rows.alias("train_rows"),
            (num_rows - num_positives).alias("healthy"),
            num_positives.alias("diseased"),
            F.expr(entropy("rows", "positives")).alias("entropy"),
            (2 * num_positives > num_rows).cast("int").alias("majority"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each row's `leaf_id` and `prediction` (the leaf's majority label, or 0 on a tie)."""
        positive_node_ids = [
            row.node
            for row in self.node_counts.filter("2 * positives > rows").collect()
        ]
        leaf_id = F.col("node").cast("int")
        output_columns = {
            "leaf_id": leaf_id,
            "prediction": leaf_id.isin(positive_node_ids).cast("int"),
        }
        return self.tree.route(df).withColumns(output_columns).drop("node")
