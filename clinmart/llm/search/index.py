"""Distributed M-tree index with a broadcast root page and subtrees stored as shards of a table.

Each vector is assigned to the cell of its nearest root entry. Cells are hash-partitioned into shards
of bounded size, so skew produces more shards rather than larger ones. A query first searches one
shard of its nearest cell, then uses the k-th score to prune cells that cannot reach it. Queries are
deduplicated by vector to avoid an all-pairs comparison between copies of a frequent vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.arrays import lengths_to_offsets, to_list_array
from clinmart.llm.salting import salted_join, with_group_min
from clinmart.llm.search import mtree
from clinmart.operators.batches import cogroup_in_shards, to_matrix
from clinmart.operators.frames import create_local_df
from clinmart.operators.sampling import bounded_sample
from clinmart.session import task_count
from clinmart.sources.scratch import materialize, ship_package

MAX_ROOT_ENTRIES = 4096
QUERY_BLOCK = 1024
MIN_SHARD_ROWS = 8192
MAX_SHARD_VALUES = 4_000_000

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each component x of `embedding` to floor(scale * x), returning `vec_id` and `vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _pad_or_truncate(vectors: DataFrame, dim: int) -> DataFrame:
    """Zero-pad or truncate vectors to `dim`. Scores are unchanged, as truncated components would multiply zeros."""
    padded = F.concat(
        "vector", F.array_repeat(F.lit(0).cast("long"), dim - F.size("vector"))
    )
    return vectors.select("vec_id", F.slice(padded, 1, dim).alias("vector"))


def _map_vector_batches(
    df: DataFrame,
    dim: int,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `func` with each block of at most `QUERY_BLOCK` rows and the matrix of its vectors."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_BLOCK):
                block = batch[start : start + QUERY_BLOCK]
                vectors = to_matrix(block["vector"], dim)
                if mtree.squares(vectors).max() >= 2.0**62:
                    raise OverflowError(
                        "a vector is too long for its scores to fit in 64 bits"
                    )
                yield func(block, vectors)

    return df.mapInArrow(process_batches, schema)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _RootIndex:
    """Per-cell routing vectors, covering radii, maximum squared norms and shard offsets."""

    vectors: np.ndarray
    radii: np.ndarray
    squares: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """Sharded M-tree index holding the root page (None if the index is empty) and each shard's tree entries."""

    root: _RootIndex | None
    entries: DataFrame

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        dim = self.root.vectors.shape[1]

        def search_shard(block: pa.Table, entries: pa.Table) -> pa.Table:
            ids = block["vec_id"].to_numpy()
            min_scores = block["floor"].to_numpy()
            results = mtree.search(
                entries, to_matrix(block["vector"], dim), min_scores, k
            )
            mask = (results.scores > mtree.NO_SCORE) & (
                results.scores >= min_scores[:, None]
            )
            return pa.table(
                {
                    "query_id": ids[mask.nonzero()[0]],
                    "vec_id": results.ids[mask],
                    "score": results.scores[mask],
                }
            )

        return cogroup_in_shards(
            probes, self.entries, "shard", QUERY_BLOCK, search_shard, _HITS_SCHEMA
        )

    def _hits(self, queries: DataFrame, k: int) -> DataFrame:
        broadcast_root = queries.sparkSession.sparkContext.broadcast(self.root)
        dim = self.root.vectors.shape[1]

        def assign_initial_shard(
            block: pa.RecordBatch, vectors: np.ndarray
        ) -> pa.RecordBatch:
            root = broadcast_root.value
            cells = mtree.pairwise_distances(vectors, root.vectors).argmin(axis=1)
            shard_ids = (
                root.shards[cells]
                + block["vec_id"].to_numpy() % np.diff(root.shards)[cells]
            )
            return block.append_column("shard", pa.array(shard_ids))

        def find_candidate_cells(
            block: pa.RecordBatch, vectors: np.ndarray
        ) -> pa.RecordBatch:
            root = broadcast_root.value
            min_distances = mtree.pairwise_distances(vectors, root.vectors) - root.radii
            upper_bounds = mtree.score_upper_bound(
                mtree.squares(vectors), root.squares, min_distances
            )
            is_candidate = upper_bounds >= block["floor"].to_numpy()[:, None]
            cells = is_candidate.nonzero()[1]
            shard_ranges = pa.StructArray.from_arrays(
                [root.shards[cells], root.shards[cells + 1] - 1], ["first", "last"]
            )
            return block.append_column(
                "cells",
                to_list_array(
                    lengths_to_offsets(is_candidate.sum(axis=1)), shard_ranges
                ),
            )

        probe_schema = "vec_id long, vector array<long>, shard long"
        initial_probes = _map_vector_batches(
            _pad_or_truncate(queries, dim), dim, assign_initial_shard, probe_schema
        )
        initial_probes = materialize(
            initial_probes.withColumn("floor", F.lit(mtree.NO_SCORE))
        )
        initial_hits = materialize(self._visit(initial_probes, k))
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("kth")
        thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            kth_score
        )
        probes = (
            initial_probes.join(thresholds, "vec_id", "left")
            .withColumn("floor", F.coalesce("kth", "floor"))
            .drop("kth")
        )
        cells_schema = (
            f"{probe_schema}, floor long, cells array<struct<first long, last long>>"
        )
        cells = _map_vector_batches(
            probes, dim, find_candidate_cells, cells_schema
        ).select(*probes.columns, F.inline("cells"))
        other_shards = F.explode(
            F.array_remove(F.sequence("first", "last"), F.col("shard"))
        ).alias("shard")
        return initial_hits.union(
            self._visit(
                materialize(cells.select("vec_id", "vector", "floor", other_shards)), k
            )
        )

    def top_k(
        self, queries: DataFrame, k: int = 10, skip_own: bool = True
    ) -> DataFrame:
        """Return the exact top k by inner product per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

        `queries` must be in the format returned by `quantize`. Ties are broken by ascending `vec_id`.
        If `skip_own` is set, the vector with the query's id is excluded. A query with fewer than k
        candidates returns all of them. An empty index or empty `queries` returns no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if not self.root:
            return _top_k_hits(
                create_local_df(queries.sparkSession, [], _HITS_SCHEMA), k
            )
        query_groups = materialize(
            with_group_min(queries.select("vec_id", "vector"), "vector", "vec_id")
        )
        # Fetch one extra hit so that each duplicate query still has k after its self-match is removed.
        limit = k + skip_own
        group_hits = _top_k_hits(
            self._hits(query_groups.filter("vec_id = least"), limit), limit
        ).withColumnRenamed("query_id", "least")
        hits = salted_join(
            query_groups.selectExpr("vec_id AS query_id", "least"),
            group_hits,
            "least",
            "query_id",
        )
        return _top_k_hits(hits.filter("vec_id <> query_id") if skip_own else hits, k)


def build_index(
    vectors: DataFrame,
    shard_rows: int | None = None,
    page_size: int = 128,
    seed: int = 42,
) -> VectorIndex:
    """Build an index over the output of `quantize`. Shorter vectors are zero-padded.

    The root's routing vectors are a seeded sample of at most `MAX_ROOT_ENTRIES` rows; search results do not
    depend on the sample. By default, shards are as large as possible while using all cores and fitting in a task.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    spark = vectors.sparkSession
    ship_package(spark)
    num_rows, dim = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    if not num_rows:
        return VectorIndex(
            None, create_local_df(spark, [], f"{mtree.ENTRIES_SCHEMA}, shard long")
        )
    vectors = _pad_or_truncate(vectors, dim)
    shard_rows = shard_rows or math.ceil(
        num_rows
        / task_count(spark, num_rows, MIN_SHARD_ROWS, MAX_SHARD_VALUES // dim + 1)
    )
    sample = bounded_sample(
        vectors,
        "vec_id",
        min(math.ceil(2 * num_rows / shard_rows), MAX_ROOT_ENTRIES),
        seed,
    )
    pivots = spark.sparkContext.broadcast(
        to_matrix(sample.toArrow().sort_by("vec_id")["vector"], dim)
    )

    def assign_cells(block: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
        distances = mtree.pairwise_distances(matrix, pivots.value)
        new_columns = {
            "cell": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
            "square": mtree.squares(matrix),
        }
        return pa.record_batch(
            {"vec_id": block["vec_id"], "vector": block["vector"], **new_columns}
        )

    def build_tree(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        tree = mtree.bulk_load(
            shard["vec_id"].to_numpy(), to_matrix(shard["vector"], dim), page_size
        )
        return tree.append_column("shard", pa.repeat(key[0], len(tree)))

    routed_schema = (
        "vec_id long, vector array<long>, cell long, distance double, square double"
    )
    routed = materialize(_map_vector_batches(vectors, dim, assign_cells, routed_schema))
    cell_stats = routed.groupBy("cell").agg(
        F.max("distance"), F.max("square"), F.ceil(F.count("*") / shard_rows)
    )
    cells, radii, max_sq_norms, shard_counts = map(
        np.array, zip(*sorted(cell_stats.collect()))
    )
    root = _RootIndex(
        pivots.value[cells], radii, max_sq_norms, lengths_to_offsets(shard_counts)
    )
    shard_layout = create_local_df(
        spark,
        zip(cells, root.shards, shard_counts),
        "cell long, first long, parts long",
    )
    shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")
    sharded = routed.join(F.broadcast(shard_layout), "cell").select(
        "vec_id", "vector", shard.alias("shard")
    )
    return VectorIndex(
        root,
        materialize(
            sharded.groupBy("shard").applyInArrow(
                build_tree, f"{mtree.ENTRIES_SCHEMA}, shard long"
            )
        ),
    )
