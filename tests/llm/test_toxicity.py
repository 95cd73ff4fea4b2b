import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinmart.llm import jobs
from clinmart.llm.arrays import lengths_to_offsets
from clinmart.llm.toxicity import THRESHOLD, fit_toxicity
from clinmart.llm.toxicity.lexicon import Lexicon, split_tokens
from clinmart.llm.toxicity.segments import maximal_segments
from clinmart.operators.frames import create_local_df
from tests.helpers import assert_same_rows, collect_column, read_pandas, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_extra_columns,
)

# The insults are made up for the test.
INSULTS = ["grubnik", "snarfel", "blörk", "wazzock"]


def reference_maximal_segments(scores, offset=0):
    """Find maximal segments by brute force: take the shortest top-scoring segment, then recurse on both sides."""
    candidates = [
        (-sum(scores[a:b]), b - a, a)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    neg_score, length, start = min(candidates, default=(0, 0, 0))
    if neg_score >= 0:
        return []
    end = start + length
    best = (offset + start, offset + end - 1, -neg_score)
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=25), min_size=1, max_size=3))
def test_maximal_segments_match_brute_force(sequences):
    offsets = lengths_to_offsets(list(map(len, sequences)))
    actual = maximal_segments(np.array(sum(sequences, []), np.int32), offsets)
    expected = [
        (i, *segment)
        for i, scores in enumerate(sequences)
        for segment in reference_maximal_segments(scores, offsets[i])
    ]
    assert list(zip(*actual)) == expected


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Model fitted on data where a third of the rows duplicate one toxic text, whose benign words must stay benign."""
    rng, texts, labels = random.Random(1), [], []
    for i in range(400):
        words = random_words(rng, rng.randrange(30, 300)) + rng.choices(
            INSULTS, k=3 * (i % 5 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(int(i % 5 == 0))
    texts = texts + [f"{texts[0]} teapot"] * 200 + [None, ""]
    labels = labels + [1] * 200 + [0, None]
    return fit_toxicity(
        make_documents(spark, texts),
        make_labels(spark, [*enumerate(labels), (None, 1), (0, 1), (9999, 1)]),
    )


def test_detects_toxic_passages_anywhere_in_long_text(spark, model):
    rng = random.Random(2)
    clean = " ".join(random_words(rng, 150_000))
    toxic = "GRUBNIK, w1 Snarfel “Blörk” wazzock"
    texts = [
        clean,
        f"é😀 {toxic}. {clean} {toxic}",
        f"teapot {' '.join(random_words(rng, 50))} teapot",
    ]
    scored = model.score(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.score >= THRESHOLD for row in scored] == [False, True, False]
    assert [
        texts[1][passage.start :][: passage.length] for passage in scored[1].passages
    ] == [toxic, toxic]
    assert all(
        passage.e_value < 0.01 < passage.log_odds for passage in scored[1].passages
    )


def test_detects_unseen_inflections_of_known_stems(spark, model):
    assert (
        model.score(make_documents(spark, ["w1 grubniks w2 snarfeling w3 wazzocks"]))
        .first()
        .score
        >= THRESHOLD
    )


def test_benign_prefix_does_not_mask_toxic_tokens():
    token_counts = {
        "snarf": [900, 100],
        "snarfel": [0, 30],
        "hello": [900, 100],
        "teapot": [0, 1],
    }
    lexicon = Lexicon.from_counts(
        pa.array(list(token_counts)), np.array(list(token_counts.values()))[:, None]
    )
    scores = lexicon.score(split_tokens(pa.array(["snarf snarfel snarfing teapot"])))
    assert (scores > 0).tolist() == [False, True, True, False]


def test_edge_case_rows_get_minimum_score_and_pass_through_unchanged(spark, model):
    df = with_extra_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "verdict",
    )
    scored = model.score(df).collect()
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS) and not any(
        row.passages for row in scored
    )
    assert len({row.score for row in scored}) == 1 and 0 <= scored[0].score < 0.1
    assert_same_rows(model.keep_clean(df), df)
    assert model.score(df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 0), (1, 0)], [(0, 1), (1, None)]],
    ids=["none", "clean", "toxic"],
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents(spark, ["grubnik you", "hello there"])
    assert collect_column(
        fit_toxicity(docs, make_labels(spark, labels)).score(docs), "score"
    ) == [0, 0]


def test_held_out_precision_and_recall_exceed_90_percent(spark, large):
    scored = to_pandas(jobs.toxicity_scores(spark, large).drop("passages"))
    held_out = scored[scored["held_out"]].merge(read_pandas(large, "labels"))
    true_positives = (held_out["toxic"] & held_out["predicted"]).sum()
    assert len(scored) == len(read_pandas(large, "documents"))
    assert (
        true_positives / held_out["toxic"].sum() > 0.9
        and true_positives / held_out["predicted"].sum() > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, small, output):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{small}/labels.parquet")
    labels.withColumn(
        "toxic", F.when(is_held_out, 1).otherwise(F.col("toxic"))
    ).write.parquet(f"{output}/labels.parquet")
    spark.read.parquet(f"{small}/documents.parquet").repartition(5).write.parquet(
        f"{output}/documents.parquet"
    )
    assert_same_rows(
        *(
            jobs.toxicity_scores(spark, folder).drop("passages")
            for folder in (small, output)
        )
    )
