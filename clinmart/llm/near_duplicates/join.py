"""Set similarity join: shingle statistics, exact deduplication, partition index, verification and connected components."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.llm.arrays import lengths_to_offsets, to_list_array, text_batches
from clinmart.llm.near_duplicates.census import compute_shingle_stats
from clinmart.llm.near_duplicates.components import connected_components
from clinmart.llm.near_duplicates.partition import hub_members
from clinmart.llm.near_duplicates.verification import verified_links, verified_pairs
from clinmart.llm.salting import with_group_min
from clinmart.llm.shingles import mix64, shingle_sets
from clinmart.operators.frames import broadcast_if_small
from clinmart.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    materialize_with_count,
    ship_package,
)

# Input text size per block of sets that are indexed together.
BLOCK_BYTES = 2 << 20


def _indexed_sets(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Compute the candidate documents' shingle sets. Sets with fewer unshared shingles get a lower `rank`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            text_batches(batches, BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            sets = shingle_sets(batch["text"], width)
            tiebreak = mix64(batch["doc_id"].to_numpy()) & ((1 << 48) - 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": to_list_array(
                        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
                    ),
                    "rank": np.clip(batch["own"].to_numpy(), 0, (1 << 14) - 1) << 48
                    | tiebreak,
                    "block": np.full(len(batch), block_id),
                }
            )

    unshared_counts = candidates.groupBy("doc_id").agg(
        F.min(F.col("size") - F.col("shared")).alias("own")
    )
    candidate_texts = texts.join(
        broadcast_if_small(*materialize_with_count(unshared_counts)), "doc_id"
    ).distinct()
    sets = candidate_texts.mapInArrow(
        compute_shingles, "doc_id long, shingles array<long>, rank long, block long"
    )
    return materialize(sets.filter("size(shingles) > 0"))


@dataclass(frozen=True)
class _Join:
    """Input texts and their materialized shingle stats (`census`), where `least` is the smallest id with the same set."""

    texts: DataFrame
    census: DataFrame
    percent: int
    width: int

    @classmethod
    def of(cls, docs: DataFrame, percent: int, width: int) -> "_Join":
        if not 0 < percent <= 100 or width < 1:
            raise ValueError(
                "the similarity must be from 1 to 100 percent, and a shingle at least one word"
            )
        ship_package(docs.sparkSession)
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.isnotnull("doc_id")
        )

        def group_exact_duplicates() -> DataFrame:
            classes = with_group_min(
                materialize(compute_shingle_stats(texts, width)),
                "fingerprint",
                "doc_id",
            )
            return classes.selectExpr(
                "doc_id", "size", "shared", "IF(size > 0, least, doc_id) AS least"
            )

        return cls(
            texts,
            materialize_and_clean_up(docs.sparkSession, group_exact_duplicates),
            percent,
            width,
        )

    def verified(
        self, verify: Callable[[DataFrame, DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Index one document per distinct set that could meet the threshold, then verify the candidates."""
        candidates = self.census.filter(
            f"doc_id = least AND size > 0 AND 100 * shared >= {int(self.percent)} * size"
        )
        sets = _indexed_sets(self.texts, candidates, self.width)
        return verify(hub_members(sets, self.percent), sets, self.percent)


def similar_pairs(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join and return each document's equivalence class and all matching pairs of classes.

    A class contains the documents with an identical shingle set and is identified by its smallest id.
    The first result has `doc_id` and `class_id`. The second has two class ids, `doc_id` and `other_id`,
    and the sizes of their `intersection` and `union`. Shingling, matching and edge cases are as in
    `link_near_duplicates`, which is far cheaper when duplicate clusters are large.
    """
    similarity_join = _Join.of(docs, percent, width)
    pairs = materialize_and_clean_up(
        docs.sparkSession, lambda: similarity_join.verified(verified_pairs)
    )
    return similarity_join.census.selectExpr("doc_id", "least AS class_id"), pairs


def link_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's shingle set is its distinct n-grams of `width` words, with ASCII letters lowercased;
    a shorter text is one shingle. Two documents match when their Jaccard similarity is greater than or
    equal to `percent` percent. Shingles are compared by 64-bit hashes, and no match is missed.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Rows with a null id are dropped. Rows with the same id are one document, which matches through any
    of its texts and reports its largest set. Other columns are ignored, and empty input returns no rows.
    """
    similarity_join = _Join.of(docs, percent, width)
    exact_edges = similarity_join.census.filter("doc_id <> least").selectExpr(
        "doc_id AS node", "least AS other"
    )
    components = materialize_and_clean_up(
        docs.sparkSession,
        lambda: connected_components(
            exact_edges.union(similarity_join.verified(verified_links))
        ),
    )
    sizes = similarity_join.census.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles")
    )
    labelled = sizes.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("other", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, unchanged.

    If several rows share that id, the one whose JSON sorts first is kept. Rows with a null id belong
    to no cluster and are all kept.
    """
    components = link_near_duplicates(docs, percent, width)
    near_duplicates = components.filter("doc_id <> component_id").select(
        "doc_id", F.lit(False).alias("leads")
    )
    repeated_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .dropna()
        .select("doc_id", F.lit(True).alias("leads"))
    )
    flagged_ids, num_flagged = materialize_with_count(
        near_duplicates.union(repeated_ids)
        .groupBy("doc_id")
        .agg(F.min("leads").alias("leads"))
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    deduplicated = rows.join(
        broadcast_if_small(flagged_ids, num_flagged), "doc_id", "left_anti"
    ).select("row")
    if not (repeated_canonical_ids := flagged_ids.filter("leads")).isEmpty():
        repeated_rows = rows.join(
            broadcast_if_small(repeated_canonical_ids, num_flagged),
            "doc_id",
            "left_semi",
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id")
            .agg(F.min_by("row", F.to_json("row")))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")
