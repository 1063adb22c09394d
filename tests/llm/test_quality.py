"""Tests for text statistics (against a Python reference), quantile sketches and per-group outlier thresholds."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from forgelake.llm import quality
from forgelake.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_document,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)


def plain_counts(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def with_symbols(seed: int) -> str:
    return " ".join(
        word + "#" * (index % 2)
        for index, word in enumerate(generate_text(seed, 80).split())
    )


def test_text_stats_match_reference(spark):
    phrase = "a b c d e"
    texts = [
        "x\n\nx\r\nx\n \n ",
        "w " * 6,
        f"{phrase} {generate_text(1, 40)} {phrase}",
        f"{phrase} {generate_text(1, 39)} {phrase}",
        phrase,
    ]
    rows = make_edge_case_rows() + make_numbered_documents(
        [*texts, "<é> #*$%&|", "abcdefgh12345678 " * 5 + "12345678abcdefgh"]
    )
    expected = [plain_counts(row) for row in rows]
    evaluated_df = quality.evaluate_quality(make_corpus_df(spark, rows))
    assert_same_rows(evaluated_df.select(*expected[0]), expected)
    assert evaluated_df.filter("kept = base_failed").isEmpty()
    assert quality.evaluate_quality(make_corpus_df(spark, [])).isEmpty()


def test_outlier_thresholds_are_computed_per_group(spark):
    rows = [
        *make_numbered_documents([generate_text(n, 80) for n in range(100)]),
        *make_numbered_documents(map(with_symbols, range(31)), first=100, source=None),
        make_document(200, with_symbols(0)),
        make_document(201, with_symbols(0), source="too small to judge itself"),
        make_document(202, with_symbols(0), lang="rare"),
        make_document(203, generate_text(0, 80).upper()),
    ]
    rejected_df = quality.evaluate_quality(
        make_corpus_df(
            spark,
            rows + make_numbered_documents([generate_text(0, 80)] * 20, first=300),
        )
    ).filter("NOT kept")
    assert collect_sorted_values(rejected_df, "doc_id", "failed_signals") == [
        (200, ["symbols"]),
        (201, ["symbols"]),
        (202, ["symbols"]),
        (203, ["capitals"]),
    ]


def test_merged_sketches_match_full_sketch_and_approximate_quartiles(spark):
    rows = make_numbered_documents(
        " ".join(f"{n}" + "x" * (seed % 37) for n in range(20)) for seed in range(200)
    )
    stats_df = quality.compute_text_stats(make_corpus_df(spark, rows))
    partial_sketches = [
        quality.sketch_signals(stats_df.filter(f"doc_id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    merged_df = quality.merge_sketches(*partial_sketches)
    assert_same_rows(merged_df, quality.sketch_signals(stats_df))
    exact = np.quantile(
        collect_sorted_values(stats_df, "word_chars / n_words"),
        [0.25, 0.75],
        method="inverted_cdf",
    )
    (estimated,) = collect_sorted_values(
        quality.estimate_quartiles(merged_df).filter("signal = 'word_length'"),
        "q1",
        "q3",
    )
    assert estimated == pytest.approx(exact, rel=0.02)


def test_quality_filter_agrees_with_labels_on_sample_data(spark, sample_dir):
    actual = collect_rows(quality_verdicts(spark, sample_dir))
    expected = list(map(plain_counts, read_rows(sample_dir)))
    assert_same_rows(
        ({column: row[column] for column in expected[0]} for row in actual), expected
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in actual
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
