"""Partition donors into task-sized blocks, using as many levels as the donor count requires.

At each level, a task builds a tree for one oversized block from a bounded sample of its donors. The
sample only affects load balancing: every donor is assigned to a block, and results are the same for any sample.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.operators.batches import (
    cogroup_in_shards,
    group_indices,
    to_matrix,
    with_columns,
)
from clinmart.operators.frames import broadcast_if_small
from clinmart.operators.neighbours.cells import CellTree
from clinmart.operators.sampling import uniform
from clinmart.sources.scratch import materialize

SAMPLE_ROWS_PER_CELL = 200
MIN_SAMPLE_ROWS_PER_CELL = 24
MAX_SAMPLE_ROWS = 400_000
BROADCAST_TREE_BYTES = 64 << 20
_ROUTED_ROWS = 100_000

Step = Callable[[CellTree, pa.Table], pa.Table]


@dataclass(frozen=True)
class Level:
    """Holds the pickled `tree` of each `block` split at this level. Trees are broadcast if they are small."""

    trees: DataFrame
    shared: Broadcast | None

    @classmethod
    def store(cls, trees: DataFrame) -> "Level":
        trees = materialize(trees)
        if (trees.agg(F.sum(F.length("tree"))).first()[0] or 0) > BROADCAST_TREE_BYTES:
            return cls(trees, None)
        trees_by_block = {block: pickle.loads(tree) for block, tree in trees.collect()}
        return cls(trees, trees.sparkSession.sparkContext.broadcast(trees_by_block))

    def route(self, rows: DataFrame, route_fn: Step) -> DataFrame:
        """Apply `route_fn` to the rows of each `block` with a tree at this level; pass other rows through unchanged."""
        broadcast_trees = self.shared

        def route_with_broadcast(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for block, indices in group_indices(batch["block"].to_numpy()):
                    group = pa.table(batch.take(indices))
                    yield from (
                        route_fn(broadcast_trees.value[block], group)
                        if block in broadcast_trees.value
                        else group
                    ).to_batches()

        def route_with_shuffle(group: pa.Table, tree: pa.Table) -> pa.Table:
            return (
                route_fn(pickle.loads(tree["tree"][0].as_py()), group)
                if len(tree)
                else group
            )

        if broadcast_trees:
            return rows.mapInArrow(route_with_broadcast, rows.schema.toNullable())
        materialized_df = materialize(rows)
        return cogroup_in_shards(
            materialized_df,
            self.trees,
            "block",
            _ROUTED_ROWS,
            route_with_shuffle,
            materialized_df.schema,
        )


def _tree_row(block: int, tree: CellTree) -> pa.Table:
    return pa.table({"block": [block], "tree": [pickle.dumps(tree)]})


def _build_trees(
    donors: DataFrame, oversized_blocks: DataFrame, weights: np.ndarray, cell_rows: int
) -> Level:
    num_features = len(weights)

    def build_tree(sample: pa.Table) -> pa.Table:
        block, ignored_mask, row_count = (
            sample[name][0].as_py() for name in ("block", "ignored", "rows")
        )
        leaf_size = max(
            math.ceil(len(sample) * cell_rows / row_count), MIN_SAMPLE_ROWS_PER_CELL
        )
        split_weights = weights * ((ignored_mask >> np.arange(num_features)) % 2 == 0)
        first_block = int(np.random.default_rng(block).integers(1 << 61, 1 << 62))
        return _tree_row(
            block,
            CellTree(
                to_matrix(sample["vector"], num_features),
                split_weights,
                leaf_size,
                first_block,
            ),
        )

    sample_fraction = F.least(
        F.lit(SAMPLE_ROWS_PER_CELL / cell_rows), MAX_SAMPLE_ROWS / F.col("rows")
    )
    sample = donors.join(oversized_blocks, "block").filter(
        uniform(F.col("block"), "serial") < sample_fraction
    )
    points = sample.select(
        "block", "ignored", "rows", F.slice("vector", 1, num_features).alias("vector")
    )
    return Level.store(
        points.groupBy("block").applyInArrow(build_tree, "block long, tree binary")
    )


def _place(tree: CellTree, donors: pa.Table) -> pa.Table:
    rows, leaves = tree.leaves_holding(
        to_matrix(donors["vector"], len(donors["vector"][0]) if len(donors) else 0)
    )
    return with_columns(donors.take(rows), block=tree.first_block + leaves)


def _update_tree_stats(tree_row: pa.Table, sizes: pa.Table) -> pa.Table:
    tree = pickle.loads(tree_row["tree"][0].as_py())
    tree.measure(
        sizes["block"].to_numpy(), to_matrix(sizes["have"], len(sizes["have"][0]))
    )
    return _tree_row(tree_row["block"][0].as_py(), tree)


def cut_into_blocks(
    donors: DataFrame, weights: np.ndarray, columns: int, cell_rows: int
) -> tuple[DataFrame, list[Level]]:
    """Return the donors partitioned into blocks of about `cell_rows`, and the levels that route queries to them.

    `donors` must be materialized, with a `vector` of length `columns`, a unique `serial`, and an
    `ignored` bitmask of the features excluded from splitting. That mask is also the initial block ID.
    Each split uses the feature with the highest variance multiplied by its entry in `weights`.
    """
    value_counts = F.array(
        *[F.count_if(~F.isnan(F.col("vector")[column])) for column in range(columns)]
    )
    donors = donors.withColumn("block", F.col("ignored"))
    levels = []
    prev_max_size = math.inf
    sizes = materialize(donors.groupBy("block").agg(F.count("*").alias("rows")))
    while True:
        oversized_blocks = sizes.filter(F.col("rows") > 2 * cell_rows).select(
            "block", "rows"
        )
        num_oversized, max_size = oversized_blocks.agg(
            F.count("*"), F.max("rows")
        ).first()
        if not num_oversized or max_size >= prev_max_size:
            return donors, levels
        level = _build_trees(
            donors,
            broadcast_if_small(oversized_blocks, num_oversized),
            weights,
            cell_rows,
        )
        donors = materialize(
            level.route(donors.withColumn("parent", F.col("block")), _place)
        )
        prev_max_size = max_size
        sizes = materialize(
            donors.groupBy("parent", "block").agg(
                F.count("*").alias("rows"), value_counts.alias("have")
            )
        )
        cogrouped = level.trees.groupBy("block").cogroup(
            sizes.filter("parent <> block").groupBy("parent")
        )
        levels.append(
            Level.store(cogrouped.applyInArrow(_update_tree_stats, level.trees.schema))
        )
