"""Deterministic sampling with a bounded sample size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def uniform(seed: int | Column, *key: str | Column) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on the seed and the key."""
    return (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed).cast("long"), *key), 64 - _FRACTION_BITS
        )
        / 2.0**_FRACTION_BITS
    )


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Return the `limit` rows with the smallest seeded hash of `key`, or all rows if there are at most `limit`.

    Rows are pre-filtered by hash before sorting, so the task that selects them reads about twice
    the limit regardless of table size.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    # The salt keeps the sample independent of a split that was made with the same seed.
    random_value = uniform(seed, F.lit("sample"), key)
    return (
        df.filter(random_value < (2 * limit + 100) / row_count)
        .orderBy(random_value, key)
        .limit(limit)
    )
