"""Exact k-nearest-neighbour imputation without an all-pairs comparison. Each missing value is a query.

1. Rows with equal features are deduplicated to one receiver and at most k donors, which removes hot keys.
2. Trees partition the donors into task-sized blocks. A query missing a feature would overlap every block
   along that axis, so each common missingness pattern gets its own replica, partitioned on the other features.
   For large tables, a sample of queries picks the splits that minimise replication and block visits.
3. Each query searches its home block. The k-th distance found there is an upper bound on the true one.
4. The query is routed only to those other blocks whose region lies within that bound.
5. The top k candidates of each query are kept.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from clinmart.operators.batches import cogroup_in_shards, to_matrix
from clinmart.operators.frames import is_complete, nan_to_null
from clinmart.operators.moments import column_extents
from clinmart.operators.neighbours.blocks import Level, Step, cut_into_blocks
from clinmart.operators.neighbours.slices import (
    cheapest_slices,
    kth_distances,
    allocate_slices,
)
from clinmart.operators.neighbours.visits import MATCHES_TYPE, POINT_COLUMNS, Visits
from clinmart.operators.sampling import uniform
from clinmart.session import task_count, run_concurrently
from clinmart.sources.scratch import materialize_and_clean_up, materialize, ship_package

NEIGHBOURS = 5

MIN_CELL_ROWS = 2_000
MAX_CELL_ROWS = 300_000

# Cost of a query overlapping a block, including the neighbouring blocks it must then visit, in replicated donor rows.
CROSSING_COST = 4

# An approximate search calibrates its reach with an exact search on about this many queries per target.
TRIAL_QUERIES = 2000

# Minimum block size that justifies an extra scan to measure neighbour distances, and the queries sampled for that scan.
PROBED_CELL_ROWS = 50_000
PROBE_QUERIES = 1000


@dataclass(frozen=True)
class _DonorIndex:
    """A spatial index of `donors` partitioned into blocks, with the tree `levels` that route queries to them."""

    donors: DataFrame
    levels: Sequence[Level]
    visits: Visits
    cell_rows: int

    def _routed(self, gaps: DataFrame, step: Step) -> DataFrame:
        routed = gaps.withColumn("block", F.col("ignored"))
        for level in self.levels:
            routed = level.route(routed, step)
        return routed

    def _search(self, routed: DataFrame) -> DataFrame:
        queries = materialize(routed)
        donors = self.donors.select("block", "donor", "serial", "vector")
        schema = StructType(list(queries.schema)).add(
            "finds", DataType.fromDDL(MATCHES_TYPE)
        )
        return cogroup_in_shards(
            queries, donors, "block", self.cell_rows, self.visits.search, schema
        )

    def search_home(self, gaps: DataFrame) -> DataFrame:
        """Search each query's home block, returning its matches in `finds` and its updated radius."""
        unbounded = gaps.withColumns({"radius": F.lit(math.inf), "depth": F.lit(-1.0)})
        return materialize(self._search(self._routed(unbounded, self.visits.go_home)))

    def search_around(self, home: DataFrame, reach: Column) -> DataFrame:
        """Search the other blocks within `reach` of each query, where `reach` is a fraction of its radius."""
        pending = (
            home.drop("finds")
            .withColumns({"home": F.col("block"), "reach": reach})
            .filter("reach > 0")
        )
        return self._search(
            self._routed(pending, self.visits.fan_out)
            .filter("block <> home")
            .drop("home", "reach")
        )


def _deduplicate_matches(visits: DataFrame) -> DataFrame:
    """Return one row per query and matched donor, with the minimum `depth`. Each visit has at most k matches."""
    matches = (
        visits.filter("size(finds) > 0")
        .select(*POINT_COLUMNS, "target", "depth", "finds")
        .repartition(*POINT_COLUMNS)
    )
    exploded = matches.select(*POINT_COLUMNS, "target", "depth", F.inline("finds"))
    return exploded.groupBy(*exploded.drop("depth").columns).agg(
        F.min("depth").alias("depth")
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds, for each missing value in `targets`, the `k` nearest rows by `features` where that column is present.

    With `slack` above 1 the search is approximate: for a fraction `within` of each target's queries, the
    farthest donor's squared distance is at most `slack` times the true k-th. The search radius is then
    calibrated by an exact search on a sample. If `within` is 1, the bound is guaranteed for every query.
    It is always guaranteed for rows with duplicate features, where one miss would affect many rows.
    """

    features: Sequence[str]
    targets: Sequence[str]
    k: int = NEIGHBOURS
    slack: float = 1.0
    within: float = 1.0

    @property
    def _columns(self) -> list[str]:
        return [
            *self.features,
            *(name for name in self.targets if name not in self.features),
        ]

    def _point(self, ignored: str = "0L") -> dict[str, Column]:
        """Hash a row's feature values and target null flags, excluding the features in the bitmask `ignored`."""
        feature_exprs = [
            f"IF(getbit({ignored}, {axis}) = 0, `{name}`, NULL)"
            for axis, name in enumerate(self.features)
        ]
        hash_args = [
            f"coalesce(double({value}), double('NaN'))" for value in feature_exprs
        ]
        hash_args += [f"isnull(`{name}`)" for name in self.targets]
        return {
            name: F.expr(f"xxhash64({seed}L, {', '.join(hash_args)})")
            for seed, name in enumerate(POINT_COLUMNS)
        }

    @staticmethod
    def _vector(columns: Sequence[str]) -> Column:
        values = ", ".join(
            f"coalesce(double(`{name}`), double('NaN'))" for name in columns
        )
        return F.expr(f"array({values}) AS vector")

    def _gap_targets(self) -> Column:
        missing_targets = [
            F.when(F.isnull(name), self._columns.index(name)) for name in self.targets
        ]
        return F.explode(F.array_compact(F.array(*missing_targets))).alias("target")

    def _distinct_gaps(self, rows: DataFrame) -> DataFrame:
        """Return distinct queries with a missing-feature bitmask (`lacking`) and a duplicate flag (`repeated`)."""
        points = (
            rows.filter(~is_complete(rows.select(*self.targets)))
            .select(*self._columns)
            .withColumns(self._point())
        )
        null_mask = F.expr(
            " + ".join(
                f"nvl2(`{name}`, 0L, {1 << axis}L)"
                for axis, name in enumerate(self.features)
            )
        )
        query_cols = (
            null_mask.alias("lacking"),
            self._vector(self.features),
            self._gap_targets(),
        )
        distinct = points.groupBy(*points.columns).agg(
            (F.count("*") > 1).alias("repeated")
        )
        return materialize(distinct.select(*POINT_COLUMNS, "repeated", *query_cols))

    def _cuts(
        self, gaps: DataFrame, donors: DataFrame, summary: Row, cell_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the target slice count for each feature, and the variance weights that produce those splits."""
        stddevs = np.nan_to_num(np.array(summary.spreads, float))
        num_blocks = summary.rows // cell_rows
        if (
            num_blocks < 2
            or cell_rows < PROBED_CELL_ROWS
            or not (num_queries := gaps.count())
        ):
            return allocate_slices(stddevs, num_blocks), np.ones(len(stddevs))
        sample = (
            gaps.filter(
                uniform(2, *POINT_COLUMNS, "target") < PROBE_QUERIES / num_queries
            )
            .select("vector", "target")
            .toArrow()
        )
        probes = to_matrix(sample["vector"], len(self.features))
        radius = kth_distances(
            donors.select(*self._columns), probes, sample["target"].to_numpy(), self.k
        )
        null_rates = 1 - np.array(summary.present) / summary.rows
        slices = cheapest_slices(
            probes, radius, null_rates, num_queries / summary.rows, num_blocks
        )
        # Features that should not be split keep a small weight, for blocks in which no other feature varies.
        return (
            slices,
            (
                np.where(slices > 1, slices, 0.01)
                / np.where(stddevs > 0, stddevs, 1).clip(1e-50, 1e50)
            )
            ** 2,
        )

    def _masks(self, gaps: DataFrame, slices: np.ndarray, num_donors: int) -> list[int]:
        """Return 0 and the missing-feature bitmasks whose queries would cost more to replicate than all donors."""
        split_mask = sum(1 << axis for axis, count in enumerate(slices) if count > 1)

        def count_extra_blocks(mask: int) -> float:
            return (
                math.prod(
                    count for axis, count in enumerate(slices) if mask >> axis & 1
                )
                - 1
            )

        counts = gaps.groupBy(F.col("lacking").bitwiseAND(split_mask)).count().collect()
        costly_masks = [
            mask
            for mask, count in counts
            if CROSSING_COST * count * count_extra_blocks(mask) > num_donors
        ]
        return sorted(
            {0, *costly_masks}, key=lambda mask: (-count_extra_blocks(mask), mask)
        )

    def _eligible_donors(
        self, rows: DataFrame, key: str, masks: Sequence[int]
    ) -> DataFrame:
        """Keep the first k rows by key for each mask and point, as later rows can never win a tie-break.

        Spark also applies that limit before the shuffle.
        """
        replicas = rows.withColumn(
            "_ignored", F.explode(F.lit(list(masks)).cast("array<long>"))
        )
        rank = F.row_number().over(
            Window.partitionBy("_ignored", *POINT_COLUMNS).orderBy(key)
        )
        top_k = (
            replicas.withColumns(self._point("_ignored"))
            .withColumn("_place", rank)
            .filter(F.col("_place") <= self.k)
        )
        exprs = {
            "ignored": F.col("_ignored"),
            "donor": F.col(key).cast("long"),
            "serial": F.xxhash64(*POINT_COLUMNS, "_place"),
        }
        return materialize(
            top_k.select(
                *[exprs[name].alias(name) for name in exprs],
                self._vector(self._columns),
            )
        )

    def _needed_reach(self, index: _DonorIndex, home: DataFrame) -> Column:
        """Return each query's reach: the minimum that keeps enough of its target's sampled queries within `slack`."""
        safe_reach = F.lit(1 / self.slack)
        if self.slack == 1 or self.within >= 1:
            return safe_reach
        needs_guarantee = F.col("repeated") | (F.col("radius") == math.inf)
        query_counts = dict(
            home.filter(~needs_guarantee).groupBy("target").count().collect()
        )
        fractions = [
            TRIAL_QUERIES / query_counts.get(column, 1)
            for column in range(len(self._columns))
        ]
        sample = home.filter(
            ~needs_guarantee
            & (uniform(0, *POINT_COLUMNS) < F.get(F.lit(fractions), "target"))
        )

        # Find the minimum reach that yields k donors within the slack. Jitter breaks the many ties at 0.
        matches = _deduplicate_matches(
            sample.union(index.search_around(sample, F.lit(1.0)))
        )
        sorted_matches = F.sort_array(F.collect_list(F.struct("distance", "depth")))
        jitter = uniform(1, *POINT_COLUMNS) * 1e-6
        max_distance = F.get("found", self.k - 1)["distance"] * self.slack
        depths = F.sort_array(
            F.filter("found", lambda match: match["distance"] <= max_distance)["depth"]
        )
        per_query = matches.groupBy(*POINT_COLUMNS, "target").agg(
            sorted_matches.alias("found")
        )
        min_reaches = per_query.select(
            "target", (F.get(depths, self.k - 1) + jitter).alias("need")
        )
        quantiles = min_reaches.groupBy("target").agg(
            F.expr(f"percentile_disc({self.within}) WITHIN GROUP (ORDER BY need)")
        )
        reaches = [
            F.when(F.col("target") == target, reach + 1e-12 - jitter)
            for target, reach in quantiles.collect()
        ]
        return F.when(needs_guarantee, safe_reach).otherwise(
            F.least(safe_reach, F.coalesce(*reaches, safe_reach))
        )

    def _visited(self, receivers: DataFrame, donors: DataFrame, key: str) -> DataFrame:
        """Build and search the donor index, returning up to k matches in `finds` per query and visited block."""
        spark = receivers.sparkSession
        donors = nan_to_null(donors).dropna("all", subset=list(self.targets))
        ship_package(spark)
        stddevs, non_null_counts = (
            F.array(*map(agg_fn, self.features)) for agg_fn in (F.stddev, F.count)
        )
        stats = donors.agg(
            F.count("*").alias("rows"),
            stddevs.alias("spreads"),
            non_null_counts.alias("present"),
        )
        queries, summary = run_concurrently(
            spark, partial(self._distinct_gaps, receivers), stats.first
        )
        num_donors = summary.rows
        cell_rows = max(
            MIN_CELL_ROWS,
            math.ceil(
                num_donors / task_count(spark, num_donors, MIN_CELL_ROWS, MAX_CELL_ROWS)
            ),
        )
        slices, weights = self._cuts(queries, donors, summary, cell_rows)
        masks = self._masks(queries, slices, num_donors)
        visits = Visits(len(self.features), len(self._columns), self.k)
        blocks = cut_into_blocks(
            self._eligible_donors(donors, key, masks),
            weights,
            visits.columns,
            cell_rows,
        )
        index = _DonorIndex(*blocks, visits, cell_rows)

        matching_masks = [
            F.when(F.col("lacking").bitwiseAND(mask) == mask, mask) for mask in masks
        ]
        home = index.search_home(
            queries.withColumn(
                "ignored", F.coalesce(*matching_masks).cast("long")
            ).drop("lacking")
        )
        return (
            home.union(index.search_around(home, self._needed_reach(index, home)))
            if index.levels
            else home
        )

    def _ranked_finds(
        self, receivers: DataFrame, donors: DataFrame, key: str
    ) -> DataFrame:
        """Rank the matched donors per point and `target`, starting at 1, and set `value` to null beyond the top k."""
        rank = F.row_number().over(
            Window.partitionBy(*POINT_COLUMNS, "target").orderBy("distance", "donor")
        )
        ranked = _deduplicate_matches(self._visited(receivers, donors, key)).withColumn(
            "rank", rank
        )
        return ranked.withColumn(
            "value", F.when(F.col("rank") <= self.k, F.col("value"))
        )

    def _answers(
        self,
        receivers: DataFrame,
        donors: DataFrame,
        key: str,
        group_cols: Sequence[str],
        aggs: Sequence[Column],
    ) -> DataFrame:
        """Aggregate and materialize the ranked matches, removing the search's intermediate scratch tables."""
        spark = receivers.sparkSession
        return materialize_and_clean_up(
            spark,
            lambda: self._ranked_finds(receivers, donors, key)
            .groupBy(*group_cols)
            .agg(*aggs),
        )

    def donors_of(self, receivers: DataFrame, donors: DataFrame, key: str) -> DataFrame:
        """Return one row per distinct missing value: `key`, `column_name`, the donors' mean `value` and `donor_ids`."""
        receivers = nan_to_null(receivers)
        queries = receivers.withColumns(self._point()).select(
            key, *POINT_COLUMNS, self._gap_targets()
        )
        ids = [
            F.expr(f"max(donor) FILTER (WHERE rank = {rank})")
            for rank in range(1, self.k + 1)
        ]
        aggs = F.avg("value").alias("value"), F.sort_array(
            F.array_compact(F.array(*ids))
        ).alias("donor_ids")
        neighbours, distinct_queries = run_concurrently(
            receivers.sparkSession,
            partial(
                self._answers, receivers, donors, key, [*POINT_COLUMNS, "target"], aggs
            ),
            lambda: materialize(queries.distinct()),
        )
        return distinct_queries.join(
            neighbours, [*POINT_COLUMNS, "target"], "left"
        ).select(
            key,
            F.get(F.lit(self._columns), "target").alias("column_name"),
            "value",
            F.expr("coalesce(donor_ids, array()) AS donor_ids"),
        )

    def filler(
        self, receivers: DataFrame, donors: DataFrame, key: str
    ) -> Callable[[DataFrame], DataFrame]:
        """Run the search and return a transform that imputes the receivers, preserving any other columns.

        A missing value gets the mean of its nearest donors; ties go to the donor with the smaller integer `key`.
        With no usable donor it falls back to the mean of all donors, and stays null if there are none.
        """
        means = [
            F.expr(
                f"avg(value) FILTER (WHERE target = {self._columns.index(n)}) AS `_{n}`"
            )
            for n in self.targets
        ]
        fill_values, extents = run_concurrently(
            receivers.sparkSession,
            partial(
                self._answers, nan_to_null(receivers), donors, key, POINT_COLUMNS, means
            ),
            partial(column_extents, donors, self.targets),
        )
        imputed_cols = {
            name: F.coalesce(name, f"_{name}", F.lit(extents[name].mean))
            for name in self.targets
        }

        def fill_missing(rows: DataFrame) -> DataFrame:
            rows, has_targets = nan_to_null(rows), is_complete(
                rows.select(*self.targets)
            )
            joined = (
                rows.filter(~has_targets)
                .withColumns(self._point())
                .join(fill_values, list(POINT_COLUMNS), "left")
            )
            return rows.filter(has_targets).union(
                joined.withColumns(imputed_cols).select(*rows.columns)
            )

        return fill_missing

    def impute(self, receivers: DataFrame, donors: DataFrame, key: str) -> DataFrame:
        """Return the receivers with their missing values imputed. See `filler` for the rules."""
        return receivers.transform(self.filler(receivers, donors, key))
