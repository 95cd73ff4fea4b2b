import random
from collections import Counter

import pytest

from clinmart.llm import mixing
from clinmart.llm.mixing import MixConfig, mix_sources, plan_mix
from clinmart.operators import ranking
from clinmart.operators.frames import create_local_df
from tests.helpers import assert_same_rows, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_python_workers,
    with_extra_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["", "B", "a", "hot", "é", "￿", "😀", None]


def water_fill(sizes, weights, budget, max_repeats):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: max_repeats * sizes[source]
            for source in unallocated
            if shares[source] > max_repeats * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (n, "word " * rng.randrange(40), rng.choice(SOURCES) if n % 3 else "hot")
        for n in range(3000)
    ]
    rows += [(-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return create_local_df(spark, rows, SCHEMA)


def test_sampled_sizes_match_water_filling_targets(docs):
    plan_df = plan_mix(docs)
    rows = plan_df.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(split_words(row.text))
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = water_fill(source_sizes, dict(zip(SOURCES, (5, 2, 1) * 3)), 1.5, 2)
    assert sampled_sizes == pytest.approx(
        targets, rel=0.02
    ) and not uses_python_workers(plan_df)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies - row.target // row.source_size in (0, 1) and row.copies <= 2


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(docs, monkeypatch):
    expected = plan_mix(docs).toArrow()
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 4)
    monkeypatch.setattr(ranking, "MAX_RANGE_ROWS", 3)
    assert_same_rows(plan_mix(docs.repartition(5)), expected)


def test_upsampling_preserves_input_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, None, "x"),
        (3, "e f g", "y"),
        (4, "", None),
    ]
    docs = with_extra_columns(
        create_local_df(spark, rows, SCHEMA), "size", "copies", "rate", "attempt"
    )
    mixed_df = mix_sources(docs, MixConfig({"x": 1, None: 1}, budget=2, max_repeats=3))
    source_x_df = docs.where("source = 'x'")
    assert_same_rows(mixed_df, source_x_df.union(source_x_df).union(source_x_df))


def test_excess_budget_caps_every_source_at_max_repeats(spark):
    docs = create_local_df(spark, [(1, "a " * 200_000, "x"), (2, "b", "y")], SCHEMA)
    assert to_pandas(plan_mix(docs, MixConfig(budget=9)))["copies"].tolist() == [2, 2]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA)).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
