"""A Gini decision tree grown until its leaves are pure, which makes it about as large as its training data.

The only limit is a depth of `MAX_DEPTH` from the root, regardless of the number of rows or tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinmart.models import EmptyTrainingSetError
from clinmart.models.branches import BRANCH_SCHEMA, grow_branch, leaf_shares
from clinmart.models.tree import MAX_DEPTH, DecisionTree, TreeParams
from clinmart.operators.batches import cogroup_in_shards, to_matrix
from clinmart.operators.frames import union_all
from clinmart.session import task_count
from clinmart.sources.scratch import materialize, ship_package

MIN_BRANCH_ROWS = 40_000
MAX_BRANCH_ROWS = 300_000

# With fewer partitions, even a small number of subtrees would often hash to the same partition.
MIN_PARTITIONS = 32


def _feature_matrices(rows: pa.Table) -> list[np.ndarray]:
    """Return one zero-copy feature matrix per Arrow batch in `rows`."""
    return [
        to_matrix(batch, len(rows["features"][0])) for batch in rows["features"].chunks
    ]


def _grow_subtree(rows: pa.Table) -> pa.Table:
    depth = rows["node"][0].as_py().bit_length() - 1
    subtree = grow_branch(
        _feature_matrices(rows), rows["label"].to_numpy(), MAX_DEPTH - depth
    )
    return subtree.append_column("node", pa.repeat(rows["node"][0], len(subtree)))


def _with_probability(rows: pa.Table, branch: pa.Table) -> pa.Table:
    probabilities = pa.chunked_array(list(leaf_shares(branch, _feature_matrices(rows))))
    return rows.drop_columns("node").append_column("probability", probabilities)


@dataclass(frozen=True)
class UnprunedTree:
    """A decision tree whose top levels (`crown`) are grown with aggregations until each leaf's rows fit in a task.

    The rows are then partitioned by leaf, and the subtree below each leaf is grown within one task. The
    subtrees (`branches`) are stored in a DataFrame, and rows are routed to them the same way for prediction.
    """

    crown: DecisionTree
    branches: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "UnprunedTree":
        spark = examples.sparkSession
        num_rows = examples.count()
        if not num_rows:
            raise EmptyTrainingSetError
        ship_package(spark)
        num_tasks = max(
            2, task_count(spark, num_rows, MIN_BRANCH_ROWS, MAX_BRANCH_ROWS // 2)
        )
        subtree_row_limit = 2 * num_rows // num_tasks
        top_tree = DecisionTree.fit(examples, TreeParams(min_split=subtree_row_limit))

        # Any leaf at or above the row limit is pure, has identical feature vectors, or is at the maximum depth.
        leaves_df = materialize(top_tree.nodes(spark).filter("feature IS NULL"))
        needs_subtree = (F.col("rows") < subtree_row_limit) & F.expr(
            "positives BETWEEN 1 AND rows - 1"
        )
        final_leaves_df = leaves_df.filter(~needs_subtree).selectExpr(
            "node", "positives / rows AS share"
        )
        subtrees_df = (
            top_tree.route(examples.select("label", "features"))
            .join(leaves_df.filter(needs_subtree), "node", "left_semi")
            .repartition(max(num_tasks, MIN_PARTITIONS), "node")
            .groupBy("node")
            .applyInArrow(_grow_subtree, f"{BRANCH_SCHEMA}, node bigint")
        )
        return cls(
            top_tree, materialize(union_all([subtrees_df, final_leaves_df]).fillna(0))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of label 1: the fraction of positive training rows in each row's leaf."""
        routed = materialize(self.crown.route(df))
        schema = StructType(list(df.schema.toNullable())).add("probability", "double")
        return cogroup_in_shards(
            routed, self.branches, "node", MAX_BRANCH_ROWS, _with_probability, schema
        )
