"""A decision tree for a binary (0/1) `label`, grown one level per scan using aggregations and running totals.

A threshold is evaluated between every pair of adjacent feature values, so the tree is exact and does not
depend on partitioning. The root is node 1, and the children of node k are 2k and 2k + 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.frames import create_local_df, union_all
from clinmart.operators.ranking import running_totals
from clinmart.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)

# Node IDs in a deeper tree would overflow a 64-bit integer.
MAX_DEPTH = 62

# Number of levels collected to the driver and inlined as an expression. Deeper levels are applied with joins.
INLINE_LEVELS = 6
JOINS_PER_PLAN = 8

_SPLITS_SCHEMA = (
    "node bigint, rows bigint, positives bigint, feature int, threshold double, "
    "left_rows bigint, left_positives bigint, grows_on boolean"
)


def gini(rows: str, positives: str) -> str:
    """Build SQL for the Gini impurity, given SQL expressions for the row and positive counts."""
    return f"(2 * {positives} / {rows} * ({rows} - {positives}) / {rows})"


def entropy(rows: str, positives: str) -> str:
    """Build SQL for the entropy in bits (0 for no rows), given SQL expressions for the row and positive counts."""
    probabilities = (
        f"try_divide({count}, {rows})" for count in (positives, f"{rows} - {positives}")
    )
    return f"(0D {' '.join(f'- coalesce({p} * log2({p}), 0)' for p in probabilities)})"


IMPURITIES = {"gini": gini, "entropy": entropy}


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters: maximum depth, impurity measure, and minimum rows per split and per leaf."""

    max_depth: int = MAX_DEPTH
    impurity: str = "gini"
    min_split: int = 2
    min_leaf: int = 1

    def __post_init__(self):
        if self.impurity not in IMPURITIES:
            raise ValueError(f"impurity must be one of {', '.join(IMPURITIES)}")
        if not 1 <= self.max_depth <= MAX_DEPTH or self.min_leaf < 1:
            raise ValueError(
                f"a tree has 1 to {MAX_DEPTH} levels and at least one row per leaf"
            )

    def may_split(self, rows: str, positives: str) -> str:
        """Build a SQL predicate that checks whether a node has enough rows to split and contains both labels."""
        return (
            f"({rows} >= {self.min_split} AND {positives} > 0 AND {positives} < {rows})"
        )

    def best_cut(self, rows: str, positives: str) -> str:
        """Build the SQL aggregate for a node's best split, given the `rows` and `positives` left of each candidate."""
        impurity = IMPURITIES[self.impurity]
        right_rows = f"(rows_total - {rows})"
        right_positives = f"(positives_total - {positives})"
        cost = f"{rows} * {impurity(rows, positives)} + {right_rows} * {impurity(right_rows, right_positives)}"
        can_split = self.may_split("rows_total", "positives_total")
        is_valid = f"{can_split} AND least({rows}, {right_rows}) >= {self.min_leaf}"
        return f"min(IF({is_valid}, struct({cost}, feature, value, {rows} AS rows, {positives} AS positives), NULL))"


def label_counts(routed: DataFrame) -> DataFrame:
    """Count `rows` and `positives` per `node`, `feature` and `value`, pre-aggregating hot values before the shuffle."""
    exploded_df = routed.selectExpr(
        "node", "label", "posexplode(features) AS (feature, value)"
    )
    return exploded_df.groupBy("node", "feature", "value").agg(
        F.expr("count(*) AS rows"), F.expr("sum(label) AS positives")
    )


def best_splits(counts: DataFrame, size: int, rules: TreeParams) -> DataFrame:
    """Return each node's totals and best split. The split is null if `rules` allows none.

    `counts` is the output of `label_counts` and has at most `size` rows. Ties go to the first feature,
    then the lowest threshold. `grows_on` indicates whether either child is eligible for a further split.
    """
    totals_df = running_totals(
        counts,
        size,
        ["node", "feature"],
        "value",
        {"rows": "rows", "positives": "positives"},
    )
    # The best split is found twice, just above one value and just below the next; the threshold lies between them.
    best_df = totals_df.groupBy("node").agg(
        F.expr("max(rows_total) AS rows"),
        F.expr("max(positives_total) AS positives"),
        F.expr(
            rules.best_cut("(rows_before + rows)", "(positives_before + positives)")
        ).alias("low"),
        F.expr(rules.best_cut("rows_before", "positives_before")).alias("high"),
    )
    can_split_left = rules.may_split("low.rows", "low.positives")
    can_split_right = rules.may_split(
        "(rows - low.rows)", "(positives - low.positives)"
    )
    return best_df.selectExpr(
        *("node", "rows", "positives", "low.feature"),
        "IF(low.value / 2 + high.value / 2 < high.value, low.value / 2 + high.value / 2, low.value) AS threshold",
        "low.rows AS left_rows",
        "low.positives AS left_positives",
        f"{can_split_left} OR {can_split_right} AS grows_on",
    )


def _descend(routed: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Route each row whose node has a split to the matching child. Spark broadcasts `splits_df` if it is small."""
    child_id = F.expr("2 * node + int(features[feature] > threshold)")
    joined_df = routed.join(
        splits_df.select("node", "feature", "threshold"), "node", "left"
    )
    return joined_df.withColumn("node", F.coalesce(child_id, "node")).select(
        *routed.columns
    )


@dataclass(frozen=True)
class DecisionTree:
    """A fitted tree: `best_splits` rows by node ID for the `top` levels, and a materialized table per `lower` level."""

    top: dict[int, Row]
    lower: Sequence[DataFrame] = ()

    @classmethod
    def fit(cls, examples: DataFrame, rules: TreeParams) -> "DecisionTree":
        """Fit the tree. Empty input produces a single root node with zero rows."""
        routed = examples = examples.select("label", "features")
        top, lower = {}, []
        with RollingCheckpoint() as checkpoint:
            for depth in range(rules.max_depth):
                if lower:
                    routed = checkpoint.store(
                        _descend(routed, lower[-1].filter("grows_on")).filter(
                            f"node >= {2**depth}"
                        )
                    )
                else:
                    routed = cls(top).route(examples).filter(f"node >= {2**depth}")

                level_path = scratch_path(examples.sparkSession, "level")
                with scratch_scope(examples.sparkSession):
                    # Materialize the counts so their aggregation runs across all tasks, even if the result is small.
                    splits_df = best_splits(
                        *materialize_with_count(label_counts(routed)), rules
                    )
                    if depth < INLINE_LEVELS:
                        level_splits = splits_df.collect()
                        top |= {split.node: split for split in level_splits}
                        can_split_further = any(
                            split.grows_on for split in level_splits
                        )
                    else:
                        lower.append(materialize(splits_df, level_path))
                        can_split_further = not lower[-1].filter("grows_on").isEmpty()
                if not can_split_further:
                    break
        return cls(top, lower)

    def _leaf_below(self, node: int) -> str:
        split = self.top.get(node)
        if split is None or split.feature is None:
            return f"{node}L"
        condition = f"features[{split.feature}] > double('{split.threshold!r}')"
        return f"IF({condition}, {self._leaf_below(2 * node + 1)}, {self._leaf_below(2 * node)})"

    def route(self, df: DataFrame) -> DataFrame:
        """Route each row to a leaf based on its `features` and add the leaf's ID as `node`."""
        routed = df.withColumn("node", F.expr(self._leaf_below(1)))
        for num_joins, splits_df in enumerate(self.lower, 1):
            routed = _descend(routed, splits_df)
            if num_joins % JOINS_PER_PLAN == 0:
                routed = materialize(routed)
        return routed

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return training `rows` and `positives` per `node`, plus the `feature` and `threshold` of internal nodes."""
        splits_df = union_all(
            [
                create_local_df(
                    spark, self.top.values() or [(1, 0, 0)], _SPLITS_SCHEMA
                ),
                *self.lower,
            ]
        )
        node_and_children_sql = """stack(3,
            node, rows, positives, feature, threshold,
            2 * node, left_rows, left_positives, NULL, NULL,
            2 * node + 1, rows - left_rows, positives - left_positives, NULL, NULL
        ) AS (node, rows, positives, feature, threshold)"""
        return (
            splits_df.selectExpr(node_and_children_sql)
            .filter("rows IS NOT NULL")
            .groupBy("node", "rows", "positives")
            .agg(
                F.max("feature").alias("feature"), F.max("threshold").alias("threshold")
            )
        )
