"""Handing rows to NumPy inside tasks, in batches of bounded size."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinmart.operators.frames import create_local_df


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix with one line per row."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of `to_matrix`."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """The table with these columns' values replaced."""
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label with the positions that hold it."""
    order = np.argsort(labels, kind="stable")
    names, starts = np.unique(labels[order], return_index=True)
    return zip(names, np.split(order, starts[1:]))


def rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join consecutive batches into tables of about `rows` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def cogroup_in_shards(
    rows: DataFrame,
    side: DataFrame,
    key: str,
    shard_rows: int,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Call `work(rows, side)` for each integer `key` of `rows`, a hot key in several calls.

    A key's rows are salted into shards of about `shard_rows`, and each shard gets all of the key's
    `side` rows. `rows` must be a stored table: a row's place in its file is the salt, which spreads
    even identical rows and is the same when a task is retried. Keys stand for whole tasks' worth of
    data; their counts are held locally.
    """
    counts = sorted(rows.groupBy(key).count().collect(), key=lambda row: -row["count"])
    shards = [math.ceil(count / shard_rows) for _, count in counts]
    ranges = zip((value for value, _ in counts), accumulate(shards, initial=0), shards)
    ranges = create_local_df(
        rows.sparkSession,
        ranges,
        f"{key} {dict(rows.dtypes)[key]}, _first int, _shards int",
    )

    def by_shard(df: DataFrame, shard: str) -> GroupedData:
        numbered = (
            df.join(ranges, key)
            .withColumn("_shard", F.expr(shard))
            .drop("_first", "_shards", "_salt")
        )
        return numbered.repartitionById(max(1, sum(shards)), "_shard").groupBy("_shard")

    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = by_shard(
        rows.withColumn("_salt", salt), "int(_first + pmod(_salt, _shards))"
    )
    copied = by_shard(side, "explode(sequence(_first, _first + _shards - 1))")
    return salted.cogroup(copied).applyInArrow(
        lambda left, right: work(left.drop_columns("_shard"), right), schema
    )
