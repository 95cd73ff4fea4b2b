"""Learn a decision list from labelled documents and apply it as a single CASE expression."""

import logging
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.llm.examples import labelled_texts
from clinmart.llm.quality.covering import Rule, cover
from clinmart.llm.quality.statistics import FEATURES, with_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

log = logging.getLogger(__name__)


def _base_failure_reason() -> Column:
    """Return the reason a text fails the base rules, or null if it passes."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return F.when(F.col("n_words") < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def _matches_rule(rule: Rule) -> Column:
    return reduce(
        operator.and_,
        (
            condition.holds(F.expr(FEATURES[condition.feature]))
            for condition in rule.conditions
        ),
    )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    min_precision: float = 0.9,
    min_support: int = 3,
    max_conditions: int = 4,
    seed: int = 42,
) -> list[Rule]:
    """Learn rules that reject documents that pass the base rules but have `quality` 0 in `labels`.

    Rules are fitted on the statistics of at most `max_examples` labelled documents, sampled by a
    seeded hash of the id. Null labels are ignored, examples are deduplicated by id, and an id with
    conflicting labels counts as low quality. Returns no rules unless both classes are present.
    """
    sample = with_statistics(
        labelled_texts(docs, labels, F.col("quality") == 0, max_examples, seed)
    )
    example = F.struct(
        "positive", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    )
    deduplicated = (
        sample.filter(_base_failure_reason().isNull())
        .groupBy("doc_id")
        .agg(F.min(example).alias("example"))
    )
    rows = sorted(
        deduplicated.select(F.xxhash64(F.lit(seed), "doc_id"), "example.*").collect()
    )
    is_low_quality = np.array([row["positive"] for row in rows], dtype=bool)
    examples = np.array(
        [row[2:] for row in rows], dtype=[(name, float) for name in FEATURES]
    )
    rules = cover(examples, is_low_quality, min_precision, min_support, max_conditions)
    for rule in rules:
        log.info(
            "reject if %s (%d examples, precision %.3f)",
            rule,
            rule.support,
            rule.precision,
        )
    return rules


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, `base_failed`, `kept` and `rejected_by` (the first matching rule) to every row.

    The base rules run first and reject texts with under 20 words or over 30% of their words in repeated
    windows, so null and empty texts are rejected. Texts are never truncated, duplicate rows are evaluated
    independently, and a feature equal to a threshold counts as below it. Empty input returns no rows.
    Input columns with the same names as the added columns are overwritten.
    """
    reason = reduce(
        lambda acc, rule: acc.when(_matches_rule(rule), str(rule)),
        rules,
        _base_failure_reason(),
    )
    result_columns = {
        "base_failed": _base_failure_reason().isNotNull(),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return with_statistics(docs).withColumns(result_columns)


def keep_good(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all rules, with their original columns."""
    return (
        apply_rules(docs.select(F.struct("*").alias("document"), "text"), rules)
        .filter("kept")
        .select("document.*")
    )
