"""Global row numbers and running totals, without moving a whole table or group into a single partition.

Both range-partition by the sort key, process the partitions in parallel, and offset each by the totals of
the preceding ones. The partitions are materialized first, because Spark samples the range boundaries
and would choose different ones on re-evaluation.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.frames import join_null_safe
from clinmart.session import task_count
from clinmart.sources.scratch import materialize

MIN_RANGE_ROWS = 150_000
MAX_RANGE_ROWS = 4_000_000

# `monotonically_increasing_id` is the partition ID times this stride, plus the row's position in the partition.
_PARTITION_STRIDE = 1 << 33


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column] = (),
    start: int = 1,
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers from `start`, and return the numbered DataFrame and its row count.

    Numbers ascend with `order_by`, nulls first. Without it, rows are numbered in their existing order,
    which avoids a shuffle.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_expr = f"cast(`{output_col}` div {_PARTITION_STRIDE} as int)"
    sizes = dict(materialized.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return materialized.withColumn(
        output_col, F.expr(f"{offset_expr} + `{output_col}` % {_PARTITION_STRIDE}")
    ), sum(sizes.values())


def _window_totals(
    weights: Mapping[str, str], group_cols: Sequence[str], order: str
) -> dict[str, Column]:
    partition_by = (
        f"PARTITION BY {', '.join(f'`{name}`' for name in group_cols)}"
        if group_cols
        else ""
    )
    frame_ends = {"before": "1 PRECEDING", "total": "UNBOUNDED FOLLOWING"}
    return {
        f"{name}_{suffix}": F.expr(
            f"coalesce(sum({weight}) OVER ({partition_by} ORDER BY `{order}` ROWS BETWEEN UNBOUNDED PRECEDING AND {end}), 0)"
        )
        for name, weight in weights.items()
        for suffix, end in frame_ends.items()
    }


def range_count(spark: SparkSession, rows: int) -> int:
    """Return the number of range partitions that `running_totals` uses for the given row count."""
    return task_count(spark, rows, MIN_RANGE_ROWS, MAX_RANGE_ROWS)


def running_totals(
    df: DataFrame,
    rows: int,
    group_cols: Sequence[str],
    order: str,
    weights: Mapping[str, str],
) -> DataFrame:
    """Add `<name>_before` (the sum over the group's preceding rows) and `<name>_total` for each weight.

    Weights are SQL expressions. `df` must be materialized and have at most `rows` rows. If it fits in a
    single partition, it is read by one task without a shuffle.
    """
    num_partitions = range_count(df.sparkSession, rows)
    if num_partitions == 1:
        return df.coalesce(1).withColumns(_window_totals(weights, group_cols, order))

    partitioned = materialize(
        df.repartitionByRange(num_partitions, *group_cols, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotal_keys = ["_range", *group_cols]
    subtotals = partitioned.groupBy(*subtotal_keys).agg(
        *[F.expr(f"sum({weight}) AS `{name}`") for name, weight in weights.items()]
    )
    offset_cols = _window_totals(
        {name: f"`{name}`" for name in weights}, group_cols, "_range"
    )
    offsets = materialize(subtotals.withColumns(offset_cols).drop(*weights))
    local_cols = _window_totals(weights, subtotal_keys, order)
    local_sums = partitioned.repartitionById(num_partitions, "_range").withColumns(
        {f"_{n}": local_cols[f"{n}_before"] for n in weights}
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + F.col(f"_{name}")
        for name in weights
    }
    return (
        join_null_safe(local_sums, offsets, subtotal_keys)
        .withColumns(prefix_sums)
        .select(*df.columns, *offset_cols)
    )
