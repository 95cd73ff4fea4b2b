"""Selects the features used to partition donors into blocks. The choice affects performance, not results.

A split replicates the donors missing its feature, and queries that are missing it or lie near the split visit both sides.
In a large table neighbours are so close that a complete low-variance feature is cheaper to split than a high-variance one with nulls.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.operators.batches import rebatch
from clinmart.operators.neighbours.nearest import nearest

_DONORS_PER_BATCH = 100_000


def allocate_slices(spreads: np.ndarray, blocks: int) -> np.ndarray:
    """Return slice counts per feature, halving the widest slices until there are at least `blocks` blocks."""
    slices = np.ones(len(spreads))
    while slices.prod() < blocks:
        slices[(spreads / slices).argmax()] *= 2
    return slices


def _limit_duplicates(points: np.ndarray, k: int) -> np.ndarray:
    """Keep at most k copies of each point, as every duplicate would otherwise become a search candidate."""
    sorted_points = points[np.lexsort(points.T)]
    bits = sorted_points.view(np.int64)
    keep_mask = np.ones(len(points), bool)
    keep_mask[k:] = (bits[k:] != bits[:-k]).any(axis=1)
    return sorted_points[keep_mask]


def _k_smallest_distances(
    batches: Iterable[np.ndarray], gaps: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k smallest distances across donor batches. The running k-th bounds the next batch's search."""
    top_k = np.full((len(gaps), k), np.inf)
    for batch in batches:
        points = _limit_duplicates(batch, k)
        donor_features = np.ascontiguousarray(points[:, : gaps.shape[1]])
        ids = np.arange(len(points))
        query_idx, _, distance = nearest(
            donor_features, ids, gaps, top_k[:, -1], k, ~np.isnan(points), targets
        )
        batch_top_k = np.full(top_k.shape, np.inf)
        batch_top_k[
            query_idx, np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        ] = distance
        top_k = np.sort(np.hstack([top_k, batch_top_k]))[:, :k]
    return top_k


def kth_distances(
    donors: DataFrame, gaps: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the k-th neighbour distance for a few queries in one scan. Features must come first in `donors`."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rebatch(batches, _DONORS_PER_BATCH)
        matrices = (
            np.column_stack([column.to_numpy() for column in table.columns])
            for table in tables
        )
        top_k = _k_smallest_distances(matrices, gaps, targets, k)
        yield pa.record_batch(
            {"gap": np.arange(len(gaps)).repeat(k), "distance": top_k.ravel()}
        )

    donor_values = donors.select(
        [F.col(name).cast("double") for name in donors.columns]
    )
    rank = F.row_number().over(Window.partitionBy("gap").orderBy("distance"))
    ranked = donor_values.mapInArrow(
        scan_partition, "gap long, distance double"
    ).withColumn("rank", rank)
    distances = dict(ranked.filter(F.col("rank") == k).drop("rank").collect())
    return np.array(
        [distances.get(query_idx, np.inf) for query_idx in range(len(gaps))]
    )


@np.errstate(invalid="ignore")
def cheapest_slices(
    gaps: np.ndarray,
    radius: np.ndarray,
    lacking: np.ndarray,
    demand: float,
    blocks: int,
) -> np.ndarray:
    """Greedily choose slice counts per feature to reach `blocks` blocks at low visit and replication cost.

    `gaps` is a sample of queries with the `radius` of each, `lacking` the donors' null rate per feature,
    and `demand` the number of queries per donor. Skewed slices count as fewer equal-sized ones.
    """
    num_features = gaps.shape[1]
    axis_radius = np.sqrt(
        radius * np.maximum((~np.isnan(gaps)).sum(axis=1), 1) / num_features
    )

    @cache
    def evaluate_axis(axis: int, depth: int) -> tuple[float, np.ndarray]:
        """Return a feature's effective slice count at this split depth, and the number of slices each query visits."""
        values = gaps[:, axis]
        ordered = np.sort(values[np.isfinite(values)])
        if len(distinct := np.unique(ordered)) < 2:
            return 1.0, np.ones(len(gaps))
        split_idx = np.searchsorted(
            distinct[:-2], ordered[np.arange(1, 2**depth) * len(ordered) >> depth]
        )
        splits = np.unique(distinct[split_idx] / 2 + distinct[split_idx + 1] / 2)
        fractions = np.bincount(np.searchsorted(splits, ordered)) / len(ordered)
        slices = 1 / np.prod(fractions**fractions)
        visits = (
            np.searchsorted(splits, values + axis_radius, "right")
            - np.searchsorted(splits, values - axis_radius)
            + 1
        )
        return slices, np.where(np.isnan(values), slices, np.minimum(visits, slices))

    def evaluate_partitioning(depths: np.ndarray) -> tuple[np.ndarray, float]:
        slices, visits = map(
            np.array, zip(*map(evaluate_axis, range(num_features), depths))
        )
        return (
            slices,
            demand * visits.prod(axis=0).mean() + (1 + lacking * (slices - 1)).prod(),
        )

    depths = np.zeros(num_features, int)
    slices, cost = evaluate_partitioning(depths)
    while slices.prod() < blocks:
        candidates = [
            evaluate_partitioning(depths + step)
            for step in np.eye(num_features, dtype=int)
        ]
        gains = np.log(
            [new_slices.prod() / slices.prod() for new_slices, _ in candidates]
        )
        if not len(splittable_axes := np.flatnonzero(gains > 0.01)):
            break
        axis = min(
            splittable_axes, key=lambda axis: (candidates[axis][1] - cost) / gains[axis]
        )
        depths[axis] += 1
        slices, cost = candidates[axis]
    return slices
