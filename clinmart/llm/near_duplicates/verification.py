"""Shuffle each hub's candidates into groups of bounded size for exact verification."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.near_duplicates.components import connected_components
from clinmart.llm.near_duplicates.meetings import (
    LINKS_SCHEMA,
    PAIRS_SCHEMA,
    linked_pairs,
    spanning_links,
)
from clinmart.operators.frames import union_all
from clinmart.sources.scratch import materialize

# Target cost of the sets compared in one task: their shingle count plus a fixed overhead per set.
TILE_WEIGHT = 1_500_000
_SET_OVERHEAD = 100

# Keep packs (batches of candidate groups) numerous and much smaller than tiles, so two expensive groups rarely share one.
_PACKS_PER_TILE = 8
_MIN_PACKS = 256


def _set_cost() -> Column:
    return F.col("size") + _SET_OVERHEAD


def _tile_id(seed: int, tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col(tile_count_col))


def _assign_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Filter to members that may have a match in their hub, adding the hub's number of `tiles` and an initial `label`."""
    members = materialize(members)
    probe_sizes = (
        members.filter("probes")
        .groupBy("hub")
        .agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    in_range = members.join(materialize(probe_sizes), "hub").filter(
        f"size <= most AND 100 * size >= {int(percent)} * least"
    )
    members = materialize(in_range.select(*members.columns))
    num_tiles = F.when(
        F.max("indexed") & (F.count("*") > 1), F.ceil(F.sum(_set_cost()) / TILE_WEIGHT)
    )
    hubs = materialize(members.groupBy("hub").agg(num_tiles.alias("tiles")).dropna())
    return members.join(hubs, "hub").withColumn("label", F.col("doc_id"))


def _verify(
    meetings: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Compare the sets in each candidate group (`meeting`). Small groups are batched to avoid a Python call per group."""

    def compare_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compare(pa.Table.from_batches(batches))

    meetings = materialize(
        meetings.select("meeting", "doc_id", "size", "label", "probes", "indexed")
    )
    total_cost = meetings.agg(F.sum(_set_cost())).first()[0] or 0
    num_packs = max(math.ceil(_PACKS_PER_TILE * total_cost / TILE_WEIGHT), _MIN_PACKS)
    with_shingles = meetings.join(sets.select("doc_id", "shingles"), "doc_id")
    return with_shingles.groupBy(
        F.pmod("meeting", F.lit(num_packs)).alias("pack")
    ).applyInArrow(compare_pack, schema)


def _build_tile_grid(
    probe_side: DataFrame, index_side: DataFrame, seed: int
) -> Iterator[DataFrame]:
    """Yield both sides of a tiled cross join, with one candidate group per (probe tile, index tile) pair in a hub."""

    def count_tiles(side: DataFrame, column: str) -> DataFrame:
        return side.groupBy("hub").agg(
            F.ceil(F.sum(_set_cost()) * 2 / TILE_WEIGHT).alias(column)
        )

    grid_shape = materialize(
        count_tiles(probe_side, "lines").join(count_tiles(index_side, "columns"), "hub")
    )
    for side, hashed_axis, replicated_axis in (
        (probe_side, "lines", "columns"),
        (index_side, "columns", "lines"),
    ):
        coords = {
            hashed_axis: _tile_id(seed, hashed_axis),
            replicated_axis: F.explode(
                F.sequence(F.lit(0), F.col(replicated_axis) - 1)
            ),
        }
        tiled = side.join(grid_shape, "hub").select(
            *side.columns, *[coord.alias(axis) for axis, coord in coords.items()]
        )
        group_id = F.xxhash64("hub", F.lit(seed), "lines", "columns")
        yield tiled.withColumns(
            {
                "meeting": group_id,
                "probes": F.lit(hashed_axis == "lines"),
                "indexed": F.lit(hashed_axis != "lines"),
            }
        )


def _unresolved_candidate_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Build groups covering all candidate pairs except those already connected within their hub's largest component."""
    components = connected_components(edges).selectExpr("node AS doc_id", "other")
    labelled = members.join(components, "doc_id", "left").withColumn(
        "label", F.coalesce("other", "doc_id")
    )
    largest_components = (
        labelled.groupBy("hub", "label")
        .count()
        .groupBy("hub")
        .agg(F.max_by("label", "count").alias("largest"))
    )
    all_members = materialize(labelled.join(materialize(largest_components), "hub"))
    in_largest = all_members.filter("label = largest")
    outside_largest = all_members.filter("label <> largest")
    return union_all(
        [
            *_build_tile_grid(
                outside_largest.filter("probes"), all_members.filter("indexed"), 0
            ),
            *_build_tile_grid(
                in_largest.filter("probes"), outside_largest.filter("indexed"), 1
            ),
        ]
    )


def verified_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (`node`, `other`) with exactly the same connected components as all matching candidate pairs.

    A hub too large for one task is hash-partitioned into tiles twice, with different seeds. This
    connects a cluster of near-duplicates at linear cost. Only the sets outside that cluster are then
    compared against every tile.
    """
    candidates = _assign_tiles(members, percent)
    compare = partial(spanning_links, percent=percent)
    group_ids = F.array(
        *[F.xxhash64("hub", F.lit(seed), _tile_id(seed, "tiles")) for seed in (0, 1)]
    )
    group_id = F.explode(
        F.slice(group_ids, 1, F.when(F.col("tiles") > 1, 2).otherwise(1))
    )
    edges = materialize(
        _verify(candidates.withColumn("meeting", group_id), sets, compare, LINKS_SCHEMA)
    )
    if (large_hub_members := candidates.filter("tiles > 1")).isEmpty():
        return edges
    return edges.union(
        _verify(
            _unresolved_candidate_groups(large_hub_members, edges),
            sets,
            compare,
            LINKS_SCHEMA,
        )
    )


def verified_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return all distinct matching pairs among the hubs' candidates."""
    candidates = _assign_tiles(members, percent)
    groups = union_all(
        _build_tile_grid(candidates.filter("probes"), candidates.filter("indexed"), 0)
    )
    return (
        _verify(groups, sets, partial(linked_pairs, percent=percent), PAIRS_SCHEMA)
        .filter("doc_id <> other_id")
        .distinct()
    )
