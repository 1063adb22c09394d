"""Tests for license rules, the keyword prefilter and resolution of overlapping detections."""

from __future__ import annotations

import re
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.licenses import Rule, scan_licenses, standard_rules
from forgelake.llm.queries import license_findings
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License,\nVersion 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "Dual: GPLv3 or the 3-clause BSD license": ["bsd-3-clause", "gpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Tous droits réservés.": ["proprietary"],
    "This is not licensed under the MIT License.": [],
    "Please submit licenses and a permit license": [],
}
PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def plain_findings(row: dict) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (row["text"] or "").encode().lower().decode(),
    )
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_detects_most_specific_license_with_or_without_prefilter(spark):
    rules_without_prefilter = [
        replace(rule, keywords=(" ",)) for rule in standard_rules()
    ]
    for rules in (None, rules_without_prefilter):
        assert (
            dict(
                collect_sorted_values(
                    scan_licenses(
                        make_corpus_df(spark, make_numbered_documents(NOTICES)), rules
                    ),
                    "text",
                    "licenses",
                )
            )
            == NOTICES
        )


def test_every_rule_match_contains_a_prefilter_keyword():
    def check_rule(rule: Rule) -> None:
        @settings(max_examples=12, deadline=None, database=None, derandomize=True)
        @given(
            st.from_regex(
                rule.pattern.replace("(?<=", "(").replace(r"\w", "x"), fullmatch=True
            )
        )
        def assert_contains_keyword(matched_text: str) -> None:
            assert any(
                keyword in f" {matched_text} " for keyword in rule.keywords
            ), rule

        assert_contains_keyword()

    for rule in standard_rules():
        check_rule(rule)


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "early": "c d",
        "late": "a b c",
        "twin": "c d",
        "apart": "e",
    }
    rules = [
        Rule(label, "test", 0.5, (pattern,), pattern)
        for label, pattern in patterns.items()
    ]
    detections_df = scan_licenses(
        make_corpus_df(spark, make_numbered_documents(["é, A b_c d e"])), rules
    ).selectExpr("inline(detections)")
    assert collect_sorted_values(
        detections_df, "label", "start", "end", "suppressed"
    ) == [
        ("apart", 5, 6, False),
        ("early", 3, 5, False),
        ("inner", 2, 3, True),
        ("late", 1, 4, True),
        ("twin", 3, 5, True),
    ]


def test_phrase_detection_matches_reference_implementation(spark, sample_dir, tmp_path):
    texts = [
        *NOTICES,
        "mit licenseé éapache license MIT_LICENSE",
        "general public license mit license " * 20_000,
    ]
    rows = (
        read_rows(sample_dir)
        + make_edge_case_rows()
        + make_numbered_documents(texts, first=10**6)
    )
    actual = collect_rows(license_findings(spark, write_corpus(tmp_path, rows)))
    expected = list(map(plain_findings, rows))
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in actual), expected
    )
    for row in actual:
        assert (
            set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
    assert scan_licenses(make_corpus_df(spark, [])).isEmpty()
