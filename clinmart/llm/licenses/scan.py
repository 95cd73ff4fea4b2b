"""License scanning with only built-in DataFrame functions: keyword prefilter, regex matching and overlap suppression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.llm.licenses.signatures import SIGNATURES, Priority, Signature
from clinmart.llm.text import let, lower_ascii, words

# A run of lowercase ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Confidence that a license applies to a text, given its highest-priority evidence.
CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.NAME: 0.7,
    Priority.NOTICE: 0.9,
    Priority.WORDING: 0.99,
}

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def _sql_string_literal(value: str | None) -> str:
    return (
        "string(NULL)"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _rule_table(signatures: Sequence[Signature]) -> Column:
    """Return the rules as an array literal. Each pattern is a lookahead after a space, so its matches can overlap."""
    rules = (
        f"named_struct('rule', {index}, 'label', {_sql_string_literal(rule.label)}, 'priority', {int(rule.priority)}, "
        f"'keyword', {_sql_string_literal(rule.keyword)}, 'pattern', {_sql_string_literal(f' (?=({rule.pattern}) )')})"
        for index, rule in enumerate(signatures)
    )
    return F.expr(f"array({', '.join(rules)})")


def _find_rule_matches(padded_text: Column, rule: Column) -> Column:
    """Find a rule's matches in `padded_text`, a string of space-separated words with a leading and trailing space."""
    marked_words = F.split(
        F.regexp_replace(padded_text, rule["pattern"], F.lit(" !")), " "
    )
    start_indices = F.filter(
        F.transform(marked_words, lambda word, i: F.when(word.startswith("!"), i - 1)),
        F.isnotnull,
    )

    def build_detection(phrase: Column, start_index: Column) -> Column:
        return F.struct(
            start_index.cast("long").alias("first_word"),
            (start_index + F.size(F.split(phrase, " ")) - 1)
            .cast("long")
            .alias("last_word"),
            *[rule[name].alias(name) for name in ("rule", "label", "priority")],
            phrase.alias("phrase"),
        )

    def to_detections(phrases: Column) -> Column:
        return F.when(
            F.size(phrases) > 0, F.zip_with(phrases, start_indices, build_detection)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(padded_text, rule["pattern"], 1), to_detections)


def _match_signatures(tokens: Column, signatures: Sequence[Signature]) -> Column:
    keywords = F.expr(
        f"array({', '.join(map(_sql_string_literal, sorted({rule.keyword for rule in signatures})))})"
    )

    def apply_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rule_table(signatures),
            lambda rule: F.array_contains(matched_keywords, rule["keyword"]),
        )
        padded_text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
        detections = let(
            padded_text,
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )
        return F.when(F.size(matched_keywords) > 0, detections)

    matches = let(F.array_intersect(tokens, keywords), apply_rules)
    return F.struct(
        F.size(tokens).cast("long").alias("n_words"), matches.alias("matches")
    )


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag detections that are contained in another, or overlap a higher-priority one that is not itself contained.

    Two window passes per document avoid a self-join of the detections.
    """
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = doc_window.orderBy(first, last.desc(), priority.desc(), "rule")
    backward_window = doc_window.orderBy(first.desc())
    is_contained = F.coalesce(F.max(last).over(forward_window) >= last, F.lit(False))
    conditions = [is_contained]
    for level in priorities:
        can_suppress = ~is_contained & (priority == level)
        overlaps_left = F.max(F.when(can_suppress, last)).over(forward_window) >= first
        overlaps_right = (
            F.min(F.when(can_suppress, first)).over(backward_window) <= last
        )
        conditions.append((priority < level) & (overlaps_left | overlaps_right))
    return F.greatest(*conditions)


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `detections`, `labels` and a `score` from 0 to 1.

    Matching ignores ASCII case and punctuation. A rule runs only on texts that contain its keyword.
    Each detection has zero-based `first_word` and `last_word` positions, a `rule` index, `label`,
    `priority`, `phrase` and a `suppressed` flag, set if it is contained in another detection or
    overlaps a higher-priority one. Ties between identical spans go to the higher priority, then the
    earlier rule. `labels` and `score` are computed from unsuppressed detections.

    Null and empty texts have no words, no labels and score 0. Long texts are not truncated. Rows
    are deduplicated on `doc_id` (null-safe) and `text`. Other columns are ignored, and empty input
    returns no rows. Only detections are shuffled, not texts.
    """
    if not signatures:
        raise ValueError("a scan needs at least one signature")
    scan_result = let(
        words(lower_ascii("text"), LICENSE_WORD_PATTERN),
        lambda tokens: _match_signatures(tokens, signatures),
    )
    scanned = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.inline(F.array(scan_result))
    )
    matches = scanned.select(*_DOCUMENT_COLUMNS, F.inline_outer("matches")).distinct()
    resolved = matches.withColumn(
        "suppressed",
        _is_suppressed(sorted({int(rule.priority) for rule in signatures})),
    )

    detection = F.when(
        F.isnotnull("rule"), F.struct(*resolved.columns[len(_DOCUMENT_COLUMNS) :])
    )
    is_accepted = ~F.col("suppressed") & F.isnotnull("label")
    confidence = F.coalesce(
        *[
            F.when(F.col("priority") == int(level), value)
            for level, value in CONFIDENCE.items()
        ]
    )
    summary = resolved.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(detection)).alias("detections"),
        F.sort_array(F.collect_set(F.when(is_accepted, F.col("label")))).alias(
            "labels"
        ),
        F.coalesce(F.max(F.when(is_accepted, confidence)), F.lit(0.0)).alias("score"),
    )
    return summary.drop("text_hash")
