"""Executor-side steps of the neighbour search, operating on Arrow tables.

A *visit* routes one query (a missing value) to one `block` of donors. It holds the query's features as `vector`,
the `target` column to impute, and the `radius` beyond which no donor can be among its nearest neighbours.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clinmart.operators.batches import to_matrix, with_columns
from clinmart.operators.neighbours.cells import CellTree
from clinmart.operators.neighbours.nearest import nearest

# A 128-bit hash of a row's features and missingness pattern. Rows with the same hash have the same neighbours.
POINT_COLUMNS = ("_point_high", "_point_low")

MATCHES_TYPE = (
    "array<struct<distance double, donor bigint, serial bigint, value double>>"
)


@dataclass(frozen=True)
class Visits:
    """Routes queries and searches blocks. A donor's `vector` has `columns` entries; distances use the first `features`."""

    features: int
    columns: int
    k: int

    def go_home(self, tree: CellTree, visits: pa.Table) -> pa.Table:
        """Route each query to a single nearby block, its home block."""
        rows, leaves = tree.home_leaves(
            to_matrix(visits["vector"], self.features),
            visits["target"].to_numpy(),
            self.k,
        )
        return with_columns(visits.take(rows), block=tree.first_block + leaves)

    def fan_out(self, tree: CellTree, visits: pa.Table) -> pa.Table:
        """Route each query to every block within its `reach`. Both `reach` and `depth` are fractions of its radius."""
        queries = to_matrix(visits["vector"], self.features)
        targets, radius, reach = (
            visits[name].to_numpy() for name in ("target", "radius", "reach")
        )
        rows, leaves = tree.leaves_within(queries, targets, radius * reach)
        depth = tree.least_distances(queries[rows], leaves) / np.maximum(
            radius[rows], 1e-12
        )
        return with_columns(
            visits.take(rows), block=tree.first_block + leaves, depth=depth
        )

    def search(self, visits: pa.Table, donors: pa.Table) -> pa.Table:
        """Add each visit's matches in this block as `finds`, nearest first, and cap its radius at the k-th distance."""
        queries = to_matrix(visits["vector"], self.features)
        radius = visits["radius"].to_numpy()
        points = to_matrix(donors["vector"], self.columns)
        ids = donors["donor"].to_numpy()
        distances, values = np.full((2, len(visits), self.k), np.inf)
        donor_idx = np.zeros(distances.shape, np.intp)
        if len(points):
            donor_features = np.ascontiguousarray(points[:, : self.features])
            targets = visits["target"].to_numpy()
            query_idx, point_idx, distance = nearest(
                donor_features, ids, queries, radius, self.k, ~np.isnan(points), targets
            )
            slots = query_idx, np.arange(len(query_idx)) - np.searchsorted(
                query_idx, query_idx
            )
            distances[slots], donor_idx[slots], values[slots] = (
                distance,
                point_idx,
                points[point_idx, targets[query_idx]],
            )

        is_match = np.isfinite(distances)
        fields = (
            distances[is_match],
            ids[donor_idx[is_match]],
            donors["serial"].to_numpy()[donor_idx[is_match]],
            values[is_match],
        )
        matches = pa.StructArray.from_arrays(
            fields, ["distance", "donor", "serial", "value"]
        )
        offsets = np.append(0, is_match.sum(axis=1).cumsum()).astype(np.int32)
        updated_visits = with_columns(
            visits, radius=np.minimum(radius, distances[:, -1])
        )
        return updated_visits.append_column(
            "finds", pa.ListArray.from_arrays(offsets, matches)
        )
