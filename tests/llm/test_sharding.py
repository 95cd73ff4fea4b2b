import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinmart.llm import jobs, sharding
from clinmart.llm.sharding import assign_shards, write_shards
from clinmart.operators.frames import create_local_df
from tests.helpers import assert_same_rows, read_pandas, to_pandas
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_extra_columns


def optimal_shard_capacity(sizes, num_shards):
    """Return the minimum size of the largest shard over all contiguous partitionings, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = [
            np.maximum(min_capacities[: end + 1], total - prefix_sums[: end + 1]).min()
            for end, total in enumerate(prefix_sums)
        ]
    return min_capacities[-1]


def collect_shard_assignments(spark, rows, num_shards):
    df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, family bigint, bytes bigint",
    )
    sharded_df = assign_shards(
        df, num_shards, F.col("bytes"), F.col("family")
    ).withColumn("key", F.xxhash64("family"))
    assignments = to_pandas(sharded_df).sort_values(["key", "doc_id"])
    assert (
        len(assignments) == len(rows)
        and (assignments["slot"] == assignments.groupby("shard").cumcount()).all()
    )
    assert (
        assignments["shard"].is_monotonic_increasing
        and (assignments.groupby("key")["shard"].nunique() == 1).all()
    )
    assert assignments["shard"].between(0, num_shards - 1).all()
    return assignments


@pytest.mark.parametrize("shards, range_bits", [(1, 10), (7, 3), (16, 10), (40, 4)])
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, monkeypatch, shards, range_bits
):
    monkeypatch.setattr(sharding, "RANGE_BITS", range_bits)
    rng = random.Random(shards)
    assignments = collect_shard_assignments(
        spark,
        [(rng.randrange(400), int(rng.paretovariate(1.5) * 10)) for _ in range(900)],
        shards,
    )
    assert assignments.groupby("shard")["bytes"].sum().max() == optimal_shard_capacity(
        assignments.groupby("key")["bytes"].sum(), shards
    )


def test_hot_key_is_isolated_and_other_shards_are_balanced(spark):
    assignments = collect_shard_assignments(
        spark, [(None if n % 3 == 0 else n, 5) for n in range(3000)], 16
    )
    shard_sizes = sorted(assignments.groupby("shard").size(), reverse=True)
    assert shard_sizes[0] == 1000 and shard_sizes[1] <= -(-2000 // 14)


def test_handles_few_groups_null_sizes_and_empty_input(spark):
    assert collect_shard_assignments(spark, [(1, None), (2, 0), (3, -4)], 16)[
        "shard"
    ].tolist() == [0, 1, 2]
    assert collect_shard_assignments(spark, [], 16).empty


def test_edge_case_documents_round_trip_through_shard_files(spark, output):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "key",
        "size",
        "number",
    )
    write_shards(docs.withColumn("shard", F.lit("old")), output, shards=3)
    written_df = spark.read.parquet(output)
    assert_same_rows(written_df.drop("shard", "slot"), docs)
    assert written_df.select("shard", "slot").distinct().count() == 2 * len(
        EDGE_CASE_TEXTS
    )


def test_sample_corpus_shards_are_balanced(spark, medium):
    assignments = to_pandas(jobs.shard_assignments(spark, medium)).merge(
        read_pandas(medium, "documents"), validate="1:1"
    )
    text_bytes = assignments["text"].str.encode("utf-8")
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (assignments["size"] == text_bytes.map(len) + 1).all() and (
        assignments["text_crc32"] == text_bytes.map(zlib.crc32)
    ).all()
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.05 * shard_sizes.mean()
    assert (assignments.groupby("text")["shard"].nunique() == 1).all()
