"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

import random
import re

from clinmart.llm.licenses import SIGNATURES, Priority, Signature, scan_licenses
from tests.helpers import collect_column
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    uses_python_workers,
    with_extra_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kommt mit dem Zug, und sie mit dem Rad.": [],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "# SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2",
    ],
    'Licensed under the Apache License,\n * Version 2.0 (the "License");': ["apache-2"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Copyright (c) 2021 Example. All rights reserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "© 1999 Exemple. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "This file is not licensed under the MIT License.": [],
    "Our terms are compatible with the GNU General Public License; they are the MPL 2.0.": [
        "mpl-2"
    ],
    "This book is not in the public domain.": [],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "The apache helicopter had a general public showing.": [],
}


def brute_force_detections(text, signatures):
    """Try every rule at every word position without the prefilter, then suppress overlaps by pairwise comparison."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = []
    for rule_index, rule in enumerate(signatures):
        for start in range(len(words)):
            if match := re.match(f"({rule.pattern}) ", " ".join([*words[start:], ""])):
                matches.append(
                    (start, -(start + match[1].count(" ")), -rule.priority, rule_index)
                )
    outermost = [a for a in matches if not any(b < a and b[1] <= a[1] for b in matches)]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] <= -a[1] and a[0] <= -b[1] for b in outermost)
    ]
    return sorted((a[0], -a[1], a[3], a not in unsuppressed) for a in matches)


def assert_equals_brute_force(spark, texts, signatures):
    for row in scan_licenses(make_documents(spark, texts), signatures).collect():
        actual = [
            (d.first_word, d.last_word, d.rule, d.suppressed) for d in row.detections
        ]
        assert actual == brute_force_detections(texts[row.doc_id], signatures)


def test_notices_get_expected_labels(spark):
    scanned_df = scan_licenses(make_documents(spark, NOTICES))
    assert dict(
        zip(NOTICES, collect_column(scanned_df.orderBy("doc_id"), "labels"))
    ) == NOTICES and not uses_python_workers(scanned_df)
    assert all(
        (row.score > 0) == bool(row.labels) and row.score < 1
        for row in scanned_df.collect()
    )


def pattern_requires_word(pattern, word):
    """Return whether every match of the pattern must contain the word, evaluating the innermost groups first."""

    def collapse_group(match):
        return (
            f" {word} "
            if not match[2] and pattern_requires_word(match[1], word)
            else " "
        )

    if "(" in pattern:
        return pattern_requires_word(
            re.sub(r"\(\?:([^()]*)\)(\?|\*|\{0,\d+\})?", collapse_group, pattern), word
        )
    return all(word in re.split("[ }]", branch) for branch in pattern.split("|"))


def test_prefilter_has_no_false_negatives(spark):
    assert len(SIGNATURES) > 200
    assert [
        rule
        for rule in SIGNATURES
        if not pattern_requires_word(rule.pattern, rule.keyword)
    ] == []
    assert_equals_brute_force(spark, [*NOTICES, " ".join(NOTICES)], SIGNATURES)


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    signatures = [
        Signature("short", Priority.WORDING, "b", "a b"),
        Signature("long", Priority.HINT, "c", "(?:a )+b c"),
        Signature("twin", Priority.NAME, "a", "a b c"),
        Signature("later twin", Priority.NAME, "a", "a [bc] c"),
        Signature("self-overlapping", Priority.NOTICE, "c", "c a? ?c"),
        Signature(None, Priority.DENIAL, "b", r"b b \S+"),
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "B-", "c\n", "ab "], [5, 4, 4, 1], k=40))
        for _ in range(100)
    ]
    assert_equals_brute_force(spark, texts, signatures)


def test_edge_case_rows(spark):
    long_text = "word " * 100_000 + "cc by nc, " * 3000
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text, "CC0"],
        [*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
    )
    rows_by_id = {
        row.doc_id: row
        for row in scan_licenses(with_extra_columns(docs, "labels", "rule")).collect()
    }
    assert len(rows_by_id) == len(EDGE_CASE_TEXTS) + 2 and rows_by_id.pop(
        None
    ).labels == ["cc0"]
    assert [d.first_word for d in rows_by_id.pop(50).detections] == list(
        range(100_000, 109_000, 3)
    )
    assert all(
        (row.detections, row.labels, row.score) == ([], [], 0)
        for row in rows_by_id.values()
    )
    assert [rows_by_id[n].n_words for n in range(4)] == [0, 0, 0, 1] and scan_licenses(
        docs.limit(0)
    ).isEmpty()
