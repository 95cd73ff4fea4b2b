"""Salted aggregations and joins that spread skewed keys across multiple tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 4096


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS)))


def with_group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add a `least` column with the minimum of `value_col` for each row's `key`."""
    salted = _with_salt(df, value_col)
    partial_mins = salted.groupBy(key, "salt").agg(F.min(value_col).alias("least"))
    group_mins = partial_mins.withColumn(
        "least", F.min("least").over(Window.partitionBy(key))
    )
    return salted.join(group_mins, [key, "salt"]).drop("salt")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner join on `key`, salting `skewed_df` by a hash of `salt_by`. `lookup_df` should have few rows per key."""
    salted = _with_salt(skewed_df, salt_by)
    return salted.join(
        salted.select(key, "salt").distinct().join(lookup_df, key), [key, "salt"]
    ).drop("salt")
