"""Exact distribution statistics, computed from value frequencies.

A single scan aggregates any number of columns to a count per distinct value, which collapses skewed
values before the shuffle. Quantiles, modes, whiskers and densities are then derived from those counts.
Spark's built-in `percentile` and `mode` would hold all distinct values of a column in one task.
The tables broadcast in this module have one row per column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.operators.frames import (
    count_values,
    join_null_safe,
    nan_to_null,
    create_local_df,
    unpivot_values,
)
from clinmart.operators.moments import column_extents
from clinmart.operators.ranking import running_totals
from clinmart.sources.scratch import materialize_with_count

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5
HISTOGRAM_BINS = 30

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

# Fraction of rows that covers the sketch error and the two rows used to interpolate a quantile.
_SKETCH_MARGIN = 4 / SKETCH_ACCURACY

# A Gaussian kernel underflows to exactly 0 beyond this many bandwidths.
_KERNEL_CUTOFF = 39


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `by`, `column_name` and `value`, with null for missing values."""
    return nan_to_null(
        unpivot_values(df, {name: F.col(name).cast("double") for name in columns}, by)
    )


def add_missing_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each column absent from `stats_df`, with 0 in `count_columns` and null elsewhere."""
    names = create_local_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names.join(stats_df, "column_name", "left").fillna(0, list(count_columns))


def _quantile(p: float) -> Column:
    """Compute a quantile by linear interpolation at position p(n-1) of the sorted values."""
    position = f"({p}D * (rows_total - 1))"
    lower = f"min(value) FILTER (WHERE rows_before + row_count > floor({position}))"
    upper = f"min(value) FILTER (WHERE rows_before + row_count > ceil({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"
    )


@dataclass(frozen=True)
class Frequencies:
    """A materialized `table` of `size` rows with the `row_count` per group, column and value, including nulls."""

    table: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Frequencies":
        """Compute value counts for numeric columns, grouped by `by`, in a single scan."""
        value_exprs = {
            name: F.expr(f"nanvl(double(`{name}`), NULL)") for name in columns
        }
        return cls(*materialize_with_count(count_values(df, value_exprs, by)))

    def summary(self, by: Sequence[str] = ()) -> DataFrame:
        """Return counts, mean, sample standard deviation, min, max, quartiles and mode per group and column.

        Ties for the mode resolve to the smallest value. All statistics except the mode are also valid
        for a coarser grouping than the one used to compute the frequencies.
        """
        group_keys = [*by, "column_name"]
        non_null_rows = "nvl2(value, row_count, NULL)"
        mean = "try_divide(mass_total, rows_total)"
        ranked = running_totals(
            self.table,
            self.size,
            group_keys,
            "value",
            {"rows": non_null_rows, "mass": "row_count * value"},
        )
        return ranked.groupBy(*group_keys).agg(
            F.expr("sum(row_count) AS total_rows"),
            F.expr("max(rows_total) AS present"),
            F.expr(f"max({mean}) AS mean"),
            F.expr(
                f"sqrt(try_divide(sum(row_count * pow(value - {mean}, 2)), max(rows_total) - 1)) AS std"
            ),
            F.expr("min(value) AS min_value"),
            *[_quantile(p).alias(name) for name, p in QUARTILES.items()],
            F.expr("max(value) AS max_value"),
            F.expr(f"max_by(value, ({non_null_rows}, -value)) AS mode"),
            F.expr(f"coalesce(max({non_null_rows}), 0) AS mode_rows"),
        )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ungrouped `Frequencies.summary`, with one row per column even if `df` is empty."""
    return add_missing_column_stats(
        Frequencies.of(df, columns).summary(),
        columns,
        ["total_rows", "present", "mode_rows"],
    )


def describe_key(df: DataFrame, key: str) -> DataFrame:
    """Summarize a high-cardinality column in one row: mean, sample standard deviation, min, max and exact quartiles.

    Its frequency table would be as large as the input, so a quantile sketch first finds a narrow range
    guaranteed to contain each quartile. Values outside the ranges are clamped to a range boundary. This
    preserves the rank of every value inside them and keeps about 1% of the distinct values.
    """
    values = nan_to_null(df.select(F.col(key).cast("double")))
    value = F.col(key)
    probabilities = [
        p + sign * _SKETCH_MARGIN for p in QUARTILES.values() for sign in (-1, 1)
    ]
    stat_exprs = {
        "mean": F.avg(key),
        "std": F.stddev(key),
        "min_value": F.min(key),
        "max_value": F.max(key),
    }
    sketch = F.percentile_approx(key, probabilities, SKETCH_ACCURACY)
    non_null_count, bounds, *stats = values.agg(
        F.count(key), sketch, *stat_exprs.values()
    ).first()
    if non_null_count >= SKETCH_ACCURACY:
        clamped = [
            F.when(value <= high, F.greatest(value, F.lit(low)))
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        values = values.select(
            F.coalesce(*clamped, F.when(value.isNotNull(), bounds[-1])).alias(key)
        )
    quartiles = (
        Frequencies.of(values, [key]).summary().select("column_name", *QUARTILES)
    )
    return quartiles.withColumns(
        {name: F.lit(stat).cast("double") for name, stat in zip(stat_exprs, stats)}
    )


def describe_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact count, mean, min and max plus approximate quartiles, in one scan with fixed memory per group."""

    def build_stats_struct(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("present"),
            F.avg(value).alias("mean"),
            F.min(value).alias("min_value"),
            F.percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY).alias(
                "quartiles"
            ),
            F.max(value).alias("max_value"),
        )

    sketches = (
        nan_to_null(df)
        .groupBy(*by)
        .agg(F.array(*map(build_stats_struct, columns)).alias("columns"))
    )
    quartiles = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return sketches.select(*by, F.inline("columns")).selectExpr(
        "column_name", *by, "present", "mean", "min_value", *quartiles, "max_value"
    )


def with_fences(quartiles: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Add the IQR outlier fences, rounded so that floating-point error cannot make a boundary value an outlier."""
    q1, q3 = F.col("q1"), F.col("q3")
    scaled_iqr = (q3 - q1) * factor
    return quartiles.withColumns(
        {
            "lower_fence": F.round(q1 - scaled_iqr, 9),
            "upper_fence": F.round(q3 + scaled_iqr, 9),
        }
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return quartiles and whiskers (the min and max within the fences) per group and column with non-null values."""
    group_keys = ["column_name", *by]
    frequencies = Frequencies.of(df, columns, by)
    stats_df = with_fences(frequencies.summary(by)).filter("present > 0")
    inlier_value = F.when(
        F.col("value").between(F.col("lower_fence"), F.col("upper_fence")),
        F.col("value"),
    )
    return (
        join_null_safe(frequencies.table, stats_df, group_keys)
        .groupBy(*group_keys, "present", *QUARTILES)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
        )
        .select(*group_keys, "present", "whisker_low", *QUARTILES, "whisker_high")
    )


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = FENCE_FACTOR,
    approximate: bool = False,
) -> DataFrame:
    """Count the values strictly outside each column's IQR fences, without removing them.

    With `approximate`, the quartiles come from a sketch and a second scan computes exact counts
    for the resulting fences, so no values are shuffled.
    """
    if approximate:
        quartiles = describe_approx(df, columns)
        values = unpivot_numeric(df, columns).withColumn("row_count", F.lit(1))
    else:
        frequencies = Frequencies.of(df, columns)
        quartiles = frequencies.summary()
        values = frequencies.table
    fences = with_fences(quartiles.select("column_name", "present", "q1", "q3"), factor)
    # Sketches are non-deterministic, so collect the fences (one row per column) to keep them consistent with the counts.
    fences = create_local_df(df.sparkSession, fences.collect(), fences.schema)
    counts = (
        values.join(F.broadcast(fences), "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("sum(row_count) FILTER (WHERE value < lower_fence) AS below"),
            F.expr("sum(row_count) FILTER (WHERE value > upper_fence) AS above"),
        )
    )
    report = add_missing_column_stats(
        fences.join(counts, "column_name", "left"),
        columns,
        ["present", "below", "above"],
    )
    return report.withColumn("outlier_count", F.col("below") + F.col("above"))


def is_outlier(
    df: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR
) -> Column:
    """Flag rows with any value strictly outside its column's IQR fences, computed over all of `df`."""
    fences = with_fences(Frequencies.of(df, columns).summary(), factor).filter(
        "present > 0"
    )
    outlier_flags = [
        ~F.isnan(name) & ~F.col(name).between(lower, upper)
        for name, lower, upper in fences.select(
            "column_name", "lower_fence", "upper_fence"
        ).collect()
    ]
    return F.array_max(F.array(F.lit(False), *outlier_flags))


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins over each column's range. Empty bins are kept; the last is right-inclusive."""
    values = unpivot_numeric(df, columns).filter("value IS NOT NULL")
    extents = [
        (name, low, high)
        for name, (_, low, high) in column_extents(df, columns).items()
        if low is not None
    ]
    ranges = [
        (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
        for name, low, high in extents
    ]
    ranges = create_local_df(
        df.sparkSession, ranges, "column_name string, low double, high double"
    )
    value = F.col("value")
    low = F.col("low")
    width = F.col("high") - F.col("low")

    def get_bin_edge(index: Column) -> Column:
        return low + index * width / bins

    # Floating-point division can be off by one bin for a value on an edge, so correct it against the reported edges.
    raw_bin = F.floor((value - low) * bins / width)
    bin_index = (
        raw_bin
        - (value < get_bin_edge(raw_bin)).cast("int")
        + (value >= get_bin_edge(raw_bin + 1)).cast("int")
    )
    counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name", F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin")
        )
        .agg(F.count("*").alias("row_count"))
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        get_bin_edge(F.col("bin")).alias("bin_low"),
        get_bin_edge(F.col("bin") + 1).alias("bin_high"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def density_curve(
    df: DataFrame, columns: Sequence[str], points: int = 200, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, scaled to rows per histogram bin.

    Columns with fewer than two distinct values are omitted.
    """
    frequencies = Frequencies.of(df, columns).table.filter("value IS NOT NULL")
    extents = frequencies.groupBy("column_name").agg(
        F.expr("sum(value * row_count) / sum(row_count) AS mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    variance = "try_divide(sum(row_count * pow(value - mean, 2)), sum(row_count) - 1)"
    kernels = (
        frequencies.join(F.broadcast(extents.filter("low < high")), "column_name")
        .groupBy("column_name", "low", "high")
        .agg(F.expr(f"sqrt({variance}) * pow(sum(row_count), -0.2D) AS bandwidth"))
    )
    step = (F.col("high") - F.col("low")) / (points - 1)
    bandwidth = F.col("bandwidth")
    x = F.col("low") + F.col("point") * (F.col("high") - F.col("low")) / (points - 1)
    position = (F.col("value") - F.col("low")) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    support_points = F.sequence(
        F.greatest(F.floor(position - radius), F.lit(0)),
        F.least(F.ceil(position + radius), F.lit(points - 1)),
    )
    gaussian = F.exp(-0.5 * ((x - F.col("value")) / bandwidth) ** 2) / math.sqrt(
        2 * math.pi
    )
    heights = (
        frequencies.join(F.broadcast(kernels), "column_name")
        .withColumn("point", F.explode(support_points.cast("array<int>")))
        .groupBy("column_name", "point")
        .agg(
            F.sum(
                F.col("row_count")
                * gaussian
                / bandwidth
                * (F.col("high") - F.col("low"))
                / bins
            ).alias("height")
        )
    )
    grid = kernels.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    return grid.join(heights, ["column_name", "point"], "left").select(
        "column_name",
        "point",
        x.alias("x"),
        F.expr("IF(height >= 1e-9, height, 0D) AS height"),
    )
