"""Second moments and correlations for columns with missing values.

Rows are aggregated by *missingness pattern*, the set of columns they are missing. Complete-case sums
for any subset of columns are then a sum over patterns, so a single scan covers every column pair.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clinmart.operators.frames import nan_to_null, create_local_df

MAX_COLUMNS = 62


def null_bitmask(columns: Sequence[str]) -> Column:
    """Return a bitmask with bit i set when the i-th column is null."""
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"a gap pattern covers at most {MAX_COLUMNS} columns")
    return F.expr(
        " + ".join(
            f"IF(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(columns)
        )
    )


def column_extents(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute each column's `mean`, min (`low`) and max (`high`) in a single scan, ignoring missing values."""
    extents = [
        f"named_struct('mean', avg(`{name}`), 'low', min(`{name}`), 'high', max(`{name}`)) AS `{name}`"
        for name in columns
    ]
    return nan_to_null(df).selectExpr(*extents).first().asDict()


def _centred(name: str, centre: float) -> Column:
    # Subtract before casting to double so that large integer IDs do not lose precision.
    exact_diff = F.try_subtract(name, F.lit(centre)).cast("double")
    return (
        F.coalesce(exact_diff, F.col(name).cast("double") - centre)
        if isinstance(centre, int)
        else exact_diff
    )


def _pattern_moments(df: DataFrame, centres: dict[str, float]) -> DataFrame:
    """Aggregate the centred columns per missingness `pattern` into `rows`, `sums` and a matrix of summed `products`.

    Missing values count as 0. Centring near the mean avoids catastrophic cancellation in the variances.
    `lows` and `highs` hold each centred column's min and max.
    """
    aliases = [f"x{index}" for index in range(len(centres))]
    centred_df = nan_to_null(df).select(
        null_bitmask(list(centres)).alias("pattern"),
        *[
            _centred(name, centre).alias(alias)
            for alias, (name, centre) in zip(aliases, centres.items())
        ],
    )

    def build_array_sql(items: Iterable[str]) -> str:
        return f"array({', '.join(items)})"

    agg_exprs = {
        "rows": "count(*)",
        "sums": build_array_sql(f"sum({alias})" for alias in aliases),
        "products": build_array_sql(
            build_array_sql(f"sum({min(a, b)} * {max(a, b)})" for b in aliases)
            for a in aliases
        ),
        "lows": build_array_sql(f"min({alias})" for alias in aliases),
        "highs": build_array_sql(f"max({alias})" for alias in aliases),
    }
    return (
        centred_df.fillna(0.0)
        .groupBy("pattern")
        .agg(*[F.expr(sql).alias(name) for name, sql in agg_exprs.items()])
    )


def _centre_of(extent: Row) -> float:
    if extent.mean is None or not math.isfinite(extent.mean):
        return 0.0
    if isinstance(extent.low, int):
        return min(max(round(extent.mean), extent.low), extent.high)
    return float(extent.mean)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered column pair `x`, `y` over pairwise-complete rows.

    `pairs` is the number of such rows. `r` is null if either column is constant on them.
    """
    centres = {
        name: _centre_of(extent) for name, extent in column_extents(df, columns).items()
    }
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pairs_sql = ", ".join(f"struct({i}, {j})" for i, j in index_pairs)

    def build_comoment_sql(a: str, b: str) -> str:
        return (
            f"(sum(products[{a}][{b}]) - sum(sums[{a}]) * sum(sums[{b}]) / sum(rows))"
        )

    has_variance = "min(lows[i]) < max(highs[i]) AND min(lows[j]) < max(highs[j])"
    r = f"try_divide({build_comoment_sql('i', 'j')}, sqrt({build_comoment_sql('i', 'i')} * {build_comoment_sql('j', 'j')}))"
    correlations = (
        _pattern_moments(df, centres)
        .selectExpr("*", f"inline(array({pairs_sql})) AS (i, j)")
        .filter("getbit(pattern, i) = 0 AND getbit(pattern, j) = 0")
        .groupBy("i", "j")
        .agg(
            F.sum("rows").alias("pairs"), F.expr(f"IF({has_variance}, {r}, NULL) AS r")
        )
    )
    cells = [
        (x, y, min(i, j), max(i, j))
        for i, x in enumerate(columns)
        for j, y in enumerate(columns)
    ]
    return (
        create_local_df(df.sparkSession, cells, "x string, y string, i int, j int")
        .join(correlations, ["i", "j"], "left")
        .selectExpr(
            "x", "y", "coalesce(pairs, 0) AS pairs", "IF(abs(r) > 1, signum(r), r) AS r"
        )
    )
