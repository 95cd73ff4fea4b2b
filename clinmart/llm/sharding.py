"""Partition a table into contiguous shards, minimizing the size of the largest shard.

Rows form atomic groups, ordered by a 64-bit hash of the group key. Binary search finds the smallest
capacity at which a greedy pass needs no more than the requested number of shards.

Groups are not collected to the driver. The search uses only totals per hash range and initially
assumes that a range can be split anywhere. Ranges containing a cut point are then subdivided until
every cut falls on a group boundary, at which point the capacity is the exact minimum.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.text import null_to_empty, unpack_rows
from clinmart.operators.ranking import number_rows
from clinmart.sources.scratch import materialize

# Each range is split into at most 2 ** RANGE_BITS subranges.
RANGE_BITS = 10


class _Range(NamedTuple):
    low: int
    high: int
    size: int = 0
    rows: int = 0


def _lookup_by_bounds(
    value: Column, bounds: Sequence[int], results: Sequence[Column]
) -> Column:
    """Return the result for the first of the ascending `bounds` that is >= `value`, using a balanced CASE tree."""
    if len(results) == 1:
        return results[0]
    mid = len(results) // 2
    left = _lookup_by_bounds(value, bounds[:mid], results[:mid])
    right = _lookup_by_bounds(value, bounds[mid:], results[mid:])
    return F.when(value <= bounds[mid - 1], left).otherwise(right)


def _split_ranges(rows: DataFrame, ranges: Sequence[_Range]) -> list[_Range]:
    key = F.col("key")
    shifts = [
        max(0, (key_range.high - key_range.low).bit_length() - RANGE_BITS)
        for key_range in ranges
    ]
    buckets = [
        F.when(
            key.between(key_range.low, key_range.high),
            F.array(F.lit(key_range.low).cast("long"), F.shiftright(key, shift)),
        )
        for key_range, shift in zip(ranges, shifts)
    ]
    bucketed = rows.select(
        "key",
        "size",
        _lookup_by_bounds(key, [key_range.high for key_range in ranges], buckets).alias(
            "finer"
        ),
    )
    totals = (
        bucketed.dropna()
        .groupBy("finer")
        .agg(F.min(key), F.max(key), F.sum("size"), F.count("*"))
    )
    return [_Range(*row[1:]) for row in totals.collect()]


def _greedy_cuts(
    ranges: Sequence[_Range], edges: Sequence[int], capacity: int, shards: int
) -> list[int]:
    """Return each shard's end offset as a cumulative size. A group larger than `capacity` gets its own shard."""
    cuts, start = [], 0
    while len(cuts) < shards and start < edges[-1]:
        end = min(start + capacity, edges[-1])
        index = bisect_right(edges, end) - 1
        if edges[index] < end and ranges[index].low == ranges[index].high:
            end = edges[index] if edges[index] > start else edges[index + 1]
        cuts.append(start := end)
    return cuts


def _minimax_cuts(
    ranges: Sequence[_Range], edges: Sequence[int], shards: int
) -> list[int]:
    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(ranges, edges, capacity, shards)[-1] == edges[-1]

    return _greedy_cuts(
        ranges,
        edges,
        bisect_left(range(edges[-1] + 1), True, lo=1, key=is_feasible),
        shards,
    )


def _shard_ends(rows: DataFrame, shards: int) -> list[int]:
    """Return the cumulative row count at the end of each shard."""
    ranges, ranges_to_split = [], [_Range(-(1 << 63), (1 << 63) - 1)]
    while ranges_to_split:
        ranges = sorted(
            {*ranges} - {*ranges_to_split} | {*_split_ranges(rows, ranges_to_split)}
        )
        edges = list(accumulate((key_range.size for key_range in ranges), initial=0))
        range_index_by_cut = {
            cut: bisect_right(edges, cut) - 1
            for cut in _minimax_cuts(ranges, edges, shards)
        }
        ranges_to_split = sorted(
            {
                ranges[index]
                for cut, index in range_index_by_cut.items()
                if edges[index] < cut
            }
        )
    row_offsets = list(accumulate((key_range.rows for key_range in ranges), initial=0))
    return [row_offsets[index] for index in range_index_by_cut.values()]


def stored_size(text: str | Column = "text") -> Column:
    """Return the size of a text in UTF-8 bytes, including a trailing newline."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, shards: int, size: Column, group_key: Column, order: str = "doc_id"
) -> DataFrame:
    """Add a 0-based `shard` id and a consecutive 0-based `slot` within the shard to every row.

    Rows with the same `group_key`, including null, go to the same shard. A group that exceeds the
    capacity gets its own shard, and the other groups are balanced across the remaining shards. With few
    groups, trailing shards may be empty. Within a group, slots follow the `order` column, and duplicate
    rows get separate slots. Row numbering for a skewed group is spread across multiple tasks.

    Sizes that are null or below 1 count as 1. Empty input returns no rows. Input columns named
    `shard` or `slot` are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = F.xxhash64(group_key).alias("key")
    size = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    ends = _shard_ends(materialize(df.select(key, size)), shards) or [0]
    rows = df.select(F.struct("*").alias("row"), key, F.col(order).alias("tiebreak"))
    numbered, _ = number_rows(rows, "number", ["key", "tiebreak"])
    row_number = F.col("number")
    shard = _lookup_by_bounds(
        row_number, ends, [F.lit(index) for index in range(len(ends))]
    )
    slot = _lookup_by_bounds(
        row_number, ends, [row_number - 1 - start for start in [0, *ends[:-1]]]
    )
    return unpack_rows(numbered.select("row", shard.alias("shard"), slot.alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write documents to the new directory `path` as Parquet partitioned by `shard`, colocating identical texts."""
    sharded = assign_shards(docs, shards, stored_size(), null_to_empty("text"))
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
