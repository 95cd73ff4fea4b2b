import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinmart.llm.quality import (
    Condition,
    Rule,
    apply_rules,
    keep_good,
    learn_rules,
    with_statistics,
)
from clinmart.llm.quality.covering import cover
from clinmart.operators.frames import create_local_df
from clinmart.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_column, get_executed_plan, to_pandas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    uses_python_workers,
    with_extra_columns,
    split_words,
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def distinct_words(count):
    return " ".join(f"w{n}" for n in range(count))


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{distinct_words(60_000)} {distinct_words(9)}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    stats_df = with_statistics(make_documents(spark, texts)).orderBy("doc_id")
    actual = stats_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, actual)) == list(map(brute_force, texts))


def test_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    examples = np.rec.fromarrays(rng.random((3, 6000)), names="x,y,noise")
    true_labels = (examples.x > 0.6) & (examples.y <= 0.5) | (examples.x <= 0.1)
    rules = cover(examples, true_labels ^ (rng.random(6000) < 0.02), 0.9, 20, 4)
    rejected = np.any(
        [
            np.all([c.holds(examples[c.feature]) for c in rule.conditions], 0)
            for rule in rules
        ],
        0,
    )
    assert (rejected == true_labels).mean() > 0.99 and len(rules) <= 3


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    assert (
        cover(
            np.rec.fromarrays(rng.random((2, 3000)), names="x,y"),
            rng.random(3000) < 0.2,
            0.9,
            20,
            4,
        )
        == []
    )


def test_first_matching_rule_applies_and_boundary_value_counts_as_below_threshold(
    spark,
):
    rules = [
        Rule((Condition("n_words", True, 22), Condition("digit_share", False, 1))),
        Rule((Condition("n_words", True, 21),)),
    ]
    repetitive_texts = [
        f"{'a ' * 9}{distinct_words(21)}",
        f"{'a ' * 9}{distinct_words(20)}",
    ]
    result_df = apply_rules(
        make_documents(
            spark, [None, "", *map(distinct_words, range(19, 24)), *repetitive_texts]
        ),
        rules,
    )
    assert collect_column(result_df.orderBy("doc_id"), "rejected_by") == [
        *["too short"] * 3,
        *[None] * 2,
        "n_words > 21",
        *["n_words > 22 and digit_share <= 1"] * 2,
        "too repetitive",
    ]


def test_filter_preserves_valid_rows_and_splits_text_once(spark, output):
    docs = make_documents(spark, [distinct_words(30)] * 3 + [None], [1, 1, None, 2])
    with_extra_columns(docs, "kept", "n_words", "record").write.parquet(output)
    docs = spark.read.parquet(output)
    valid_df = keep_good(docs, [Rule((Condition("symbols_per_word", True, 0.1),))])
    assert_same_rows(valid_df, docs.dropna(subset="text"))
    assert (
        not uses_python_workers(valid_df)
        and get_executed_plan(valid_df).count("split(") == 1
        and "Exchange" not in get_executed_plan(valid_df)
    )
    assert collect_column(apply_rules(docs, []), "n_words").count(30) == 3


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 1), (1, None), (None, 1)]], ids=["none", "only bad"]
)
def test_learns_no_rules_without_both_label_classes(spark, labels):
    docs = make_documents(spark, [distinct_words(30), distinct_words(40)])
    assert (
        learn_rules(docs, create_local_df(spark, labels, "doc_id bigint, quality int"))
        == []
    )
    assert keep_good(docs.limit(0), []).isEmpty()


def test_word_repetition_rule_does_not_reject_very_long_texts(spark):
    rng = random.Random(3)
    # The low-quality texts with repeated words are synthetic test data.
    texts = [
        " ".join(
            word
            for word in random_words(rng, 60 // repeats, 9000)
            for _ in range(repeats)
        )
        for repeats in (1, 4) * 50
    ]
    labels = spark.range(100).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    rules = learn_rules(make_documents(spark, texts), labels)
    eval_docs = make_documents(
        spark, [" ".join(random_words(rng, 80_000, 9000)), texts[1]]
    )
    assert collect_column(keep_good(eval_docs, rules), "doc_id") == [0]


def test_rules_are_accurate_on_held_out_documents(spark, medium):
    docs = read_table(spark, medium, "documents")
    labels = read_table(spark, medium, "labels")
    result_df = apply_rules(docs, learn_rules(docs, labels.where("doc_id % 2 = 0")))
    held_out = to_pandas(
        result_df.where(~F.col("base_failed")).join(
            labels.where("doc_id % 2 = 1"), "doc_id"
        )
    )
    assert (
        held_out["kept"] == (held_out["quality"] == 1)
    ).mean() > 0.98 and not held_out["kept"].all()
