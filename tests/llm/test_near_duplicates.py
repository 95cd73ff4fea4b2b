import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinmart.llm import jobs
from clinmart.llm.near_duplicates import (
    census,
    drop_near_duplicates,
    link_near_duplicates,
    partition,
    similar_pairs,
    verification,
)
from clinmart.llm.near_duplicates.components import connected_components
from clinmart.llm.near_duplicates.partition import allocate_probes, segment_count
from clinmart.operators import frames
from clinmart.operators.frames import create_local_df
from tests.helpers import assert_same_rows, read_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    random_words,
    with_extra_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(ids, texts, percent=75, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in zip(ids, texts)}

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    component_ids = reference_connected_components(
        ids,
        (pair for pair in itertools.combinations(ids, 2) if is_near_duplicate(*pair)),
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in ids
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 6)
    return " ".join(words)


def make_near_duplicate_groups(seed, num_groups=40, large_group_size=150):
    """Generate groups of edited copies near the similarity threshold, spanning size bands, some with boilerplate."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    boilerplate = random_words(rng, 40)
    large_group_words = random_words(rng, 68)
    for _ in range(num_groups):
        base_words = random_words(
            rng, rng.choice([2, 6, 8, 12, 20, 36, 70, 133])
        ) + boilerplate * (rng.random() < 0.3)
        prefixes = (
            base_words[: len(base_words) - rng.randrange(1 + len(base_words) // 3)]
            for _ in range(6)
        )
        texts += [
            apply_random_edits(rng, words, rng.randrange(3)) for words in prefixes
        ]
    texts += [
        apply_random_edits(rng, large_group_words, rng.randrange(6))
        for _ in range(large_group_size)
    ]
    return rng.sample(range(-(10**12), 10**12), len(texts)), texts


@pytest.mark.parametrize("percent, width", [(75, 5), (40, 1), (100, 2)])
def test_groups_match_brute_force(spark, percent, width):
    ids, texts = make_near_duplicate_groups(percent)
    actual = link_near_duplicates(
        make_documents(spark, texts, ids), percent, width
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(
        ids, texts, percent, width
    )


def test_groups_exceeding_task_and_broadcast_limits_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "TILE_WEIGHT", 1200)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    ids, texts = make_near_duplicate_groups(1)
    assert sorted(
        map(tuple, link_near_duplicates(make_documents(spark, texts, ids)).collect())
    ) == brute_force_duplicate_groups(ids, texts)


@pytest.mark.parametrize(
    "direct_buckets", [census.MAX_DIRECT_BUCKETS, 0], ids=["direct", "relayed"]
)
def test_shingle_stats_count_shingles_shared_with_other_documents(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(census, "MAX_DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(census, "MIN_BUCKETS", 14)
    ids, texts = make_near_duplicate_groups(3)
    shingle_sets = [shingles(text, 5) for text in texts]
    doc_freq = Counter(itertools.chain(*shingle_sets))
    expected = [
        (
            doc_id,
            len(shingle_set),
            sum(doc_freq[shingle] > 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in zip(ids, shingle_sets)
    ]
    stats_df = census.compute_shingle_stats(
        make_documents(spark, texts, ids).repartition(12), 5
    ).select("doc_id", "size", "shared")
    assert sorted(map(tuple, stats_df.collect())) == sorted(expected)
    empty_text_stats_df = census.compute_shingle_stats(
        make_documents(spark, [None, ""]), 5
    ).select("size", "shared")
    assert list(map(tuple, empty_text_stats_df.collect())) == [(0, 0)] * 2


def test_relaying_avoids_small_blocks_when_buckets_outnumber_batch_shingles():
    texts = [
        " ".join(random_words(random.Random(seed), 500, 10**6)) for seed in range(100)
    ]
    batch = pa.record_batch({"doc_id": range(100), "text": texts})
    (_, direct), (_, relayed) = (
        census._build_messages(batch, 5, 1000**2, fan_out)
        for fan_out in (1000**2, 1000)
    )
    assert len(direct) > 45_000 and len(relayed) == 1000


def test_pairs_between_equivalence_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_WEIGHT", 8000)
    ids, texts = make_near_duplicate_groups(2)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in zip(ids, texts)}
    expected_classes = {
        a: (
            min(b for b in ids if shingle_sets[b] == shingle_sets[a])
            if shingle_sets[a]
            else a
        )
        for a in ids
    }
    candidates = itertools.combinations(sorted(set(expected_classes.values())), 2)
    pair_stats = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in candidates
    ]
    classes_df, pairs_df = similar_pairs(make_documents(spark, texts, ids))
    assert dict(classes_df.collect()) == expected_classes
    assert sorted(map(tuple, pairs_df.collect())) == [
        pair for pair in pair_stats if 4 * pair[2] >= 3 * pair[3] > 0
    ]


def test_verification_cost_is_linear_for_skewed_group(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_WEIGHT", 20_000)
    base_text = " ".join(f"w{n}" for n in range(100))
    row_counts = []
    original_verify = verification._verify

    def spy_on_verify(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(verification, "_verify", spy_on_verify)
    groups_df = link_near_duplicates(
        make_documents(spark, [f"{base_text} page {n}" for n in range(3000)])
    )
    assert (
        groups_df.where("component_id = 0").count() == 3000
        and sum(row_counts) < 8 * 3000
    )


def test_similarity_threshold_is_inclusive_for_short_and_long_texts(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    texts = [
        make_text("a", 4),
        make_text("a", 3),
        make_text("b", 80_000),
        make_text("b", 60_000),
        make_text("c", 80_000),
        make_text("c", 59_999),
    ]
    actual = (
        link_near_duplicates(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 2, 4, 5]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (2, "c d"),
        (3, "c d"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    rows += [(None, "a b")] * 2 + [(2, "")]
    ids, texts = zip(*rows)
    docs = with_extra_columns(
        make_documents(spark, texts, ids), "component_id", "size", "count", "leads"
    )
    expected = (
        docs.where("doc_id = 1")
        .limit(1)
        .union(docs.where("doc_id IS NULL OR doc_id > 3"))
    )
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_brute_force(spark, small):
    docs = read_pandas(small, "documents")
    actual = jobs.near_duplicate_groups(spark, small).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(
        docs["doc_id"].tolist(), docs["text"]
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    universe=st.integers(2, 70),
    percent=st.sampled_from([20, 50, 75, 90]),
)
def test_every_similar_pair_shares_a_blocking_key(seed, universe, percent):
    rng = np.random.default_rng(seed)
    elements = rng.integers(-(2**63), 2**63, universe)
    shingle_sets = [
        elements[rng.permutation(universe)[: rng.integers(1, universe + 1)]].tolist()
        for _ in range(25)
    ]
    batch = pa.record_batch(
        {"doc_id": range(25), "shingles": shingle_sets, "rank": rng.permutation(25)}
    )
    posting_lists = pa.table(partition._count_signatures(batch, 0, percent))
    members = partition._choose_hubs(
        pa.table(batch), posting_lists, percent
    ).to_pandas()
    probe_keys, index_keys = (
        members[members[role]].groupby("doc_id")["hub"].agg(set)
        for role in ("probes", "indexed")
    )
    for (a, larger), (b, smaller) in itertools.permutations(
        enumerate(map(set, shingle_sets)), 2
    ):
        if len(larger) >= len(smaller) and 100 * len(larger & smaller) >= percent * len(
            larger | smaller
        ):
            assert probe_keys[a] & index_keys[b]


def test_probes_are_allocated_to_lowest_cost_segments():
    group_ids = np.array([0, 0, 0, 1, 1])
    first_costs = np.array([900, 0, 2, 5, 1])
    second_costs = np.array([0, 1, 50, 0, 9])
    assert allocate_probes(
        group_ids, first_costs, second_costs, np.array([3, 3])
    ).tolist() == [0, 2, 1, 2, 1]


@pytest.mark.parametrize("percent", [1, 33, 50, 75, 90, 99, 100])
def test_two_probes_per_segment_suffice_at_band_upper_bounds(percent):
    bands = np.arange(24)
    max_difference = (100 - percent) * ((2 << bands) - 1) // percent
    assert (2 * segment_count(bands, percent) > max_difference).all()


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[100], node) for node in nodes[100:]),
        (nodes[70], nodes[71]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint")
    )
    assert dict(components_df.collect()) == {
        a: b for a, b in reference_connected_components(nodes, edges).items() if a != b
    }
