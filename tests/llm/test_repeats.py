"""Tests for suffix sorting and substring deduplication, checked against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelake.llm.prefix_free import PrefixFreeParse
from forgelake.llm.queries import repeated_passages
from forgelake.llm.repeats import remove_repeats, deduplicate_substrings
from tests.comparing import assert_same_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abab", b"a" * 20]), min_size=1
).map(b"".join)


def compute_expected_word_repeats(
    texts: list[bytes], min_words: int
) -> list[list[tuple[int, int]]]:
    windows = []
    for text in texts:
        words = list(re.finditer(rb"\S+", text))
        bounds = [
            (first.start(), last.end())
            for first, last in zip(words, words[min_words - 1 :])
        ]
        windows.append(
            {(start, end): b" ".join(text[start:end].split()) for start, end in bounds}
        )
    window_counts = Counter(
        window for doc_windows in windows for window in doc_windows.values()
    )
    return [
        [bounds for bounds, window in doc_windows.items() if window_counts[window] > 1]
        for doc_windows in windows
    ]


def compute_expected_removal(
    rows: list[dict], min_bytes: int, min_words: int | None = None
) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    windows = [
        [
            hash(text[offset : offset + min_bytes])
            for offset in range(len(text) - min_bytes + 1)
        ]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    word_repeats = (
        compute_expected_word_repeats(texts, min_words)
        if min_words
        else [[]] * len(texts)
    )
    for row, text, doc_windows, passages in zip(rows, texts, windows, word_repeats):
        removal_mask = bytearray(len(text))
        for start, end in passages:
            removal_mask[start:end] = b"\1" * (end - start)
        for offset in (
            offset
            for offset, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            removal_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(text),
                "removed": spans,
                "kept": retained_bytes,
            }
        )
    return results


def assert_removal_matches_reference(
    spark, rows: list[dict], min_bytes: int, **options
) -> None:
    expected = compute_expected_removal(rows, min_bytes, options.get("min_words"))
    assert_same_rows(
        remove_repeats(make_corpus_df(spark, rows), min_bytes, **options).select(
            *expected[0]
        ),
        expected,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    REPETITIVE_BYTES | st.binary(min_size=1),
    st.integers(1, 6),
    st.integers(2, 12),
    st.integers(1, 30),
)
def test_prefix_free_parse_produces_suffix_array(text, trigger_bytes, period, length):
    parse = PrefixFreeParse(np.frombuffer(text, np.uint8), trigger_bytes, period)
    suffix_array = parse.sort(np.arange(len(text)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )
    window_starts = suffix_array[suffix_array + length <= len(text)]
    expected = [
        text[left : left + length] == text[right : right + length]
        for left, right in zip(window_starts, window_starts[1:])
    ]
    assert (
        parse.agree(window_starts[:-1], window_starts[1:], length).tolist() == expected
    )


def test_removes_repeats_at_minimum_length_and_handles_edge_case_rows(spark):
    passage = generate_text(1, 99, "abc")[:400]
    short_passage = generate_text(2, 99, "abc")[:399]
    split_passage = generate_text(3, 99, "abc")[:400]
    texts = [
        *(f"<{passage}>", f"[{passage}]", f"<{short_passage}>", f"[{short_passage}]"),
        *(split_passage, split_passage[:200], split_passage[200:]),
        *(
            "x" * 400,
            "y" * 401,
            "é!" * 20_000,
            f"{generate_text(4, 90)} 1 {generate_text(4, 90)}",
        ),
    ]
    assert_removal_matches_reference(
        spark, make_edge_case_rows() + make_numbered_documents(texts), 400
    )
    assert remove_repeats(make_corpus_df(spark, []), 400).isEmpty()


@pytest.mark.parametrize("length, group_bytes", [(2, 1 << 18), (17, 1 << 18), (17, 40)])
def test_detects_all_dense_overlapping_repeats(spark, length, group_bytes):
    rng = random.Random(length)
    texts = ("".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(150))
    assert_removal_matches_reference(
        spark, make_numbered_documents(texts), length, group_bytes=group_bytes
    )


def test_repeat_split_across_tasks_extends_into_low_frequency_context(spark):
    passage = generate_text(0, 50)
    texts = [
        f"{generate_text(1 + index % 140, 30)} {passage} {generate_text(500 + index % 130, 30)}"
        for index in range(150)
    ]
    assert_removal_matches_reference(
        spark, make_numbered_documents(texts), 400, group_bytes=4000, fan_in=3
    )


def test_detects_repeats_across_scan_chunk_boundaries(spark):
    long_text = generate_text(0, 50_000, "abcdefgh")
    starts = [
        boundary + offset
        for boundary in (1 << 13, 1 << 17, 1 << 18)
        for offset in (-399, 402)
    ] + [len(long_text) - 400]
    excerpts = [long_text[start : start + 400] for start in starts]
    assert_removal_matches_reference(
        spark,
        make_numbered_documents([long_text, *excerpts, long_text[140_000:260_000]]),
        400,
    )


@pytest.mark.parametrize("group_bytes", [1 << 18, 100])
def test_detects_word_repeats_regardless_of_whitespace(spark, group_bytes):
    rng = random.Random(0)
    words = [
        word + separator for word in ("é", "éé") for separator in (" ", "\n", " \t")
    ]
    texts = ["".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    long_text = generate_text(0, 9000)
    texts += [
        long_text,
        " ".join(long_text.split()[8185:8200]),
        None,
        " ",
        "a " * 16,
        "b " * 15,
    ]
    assert_removal_matches_reference(
        spark,
        make_numbered_documents(texts),
        400,
        min_words=15,
        group_bytes=group_bytes,
    )


def test_byte_and_word_repeat_removal_matches_reference_on_sample_data(
    spark, sample_dir
):
    assert_removal_matches_reference(
        spark, read_rows(sample_dir) + make_edge_case_rows(), 400, min_words=51
    )


def test_deduplication_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(0, 99)
    documents_df = make_corpus_df(
        spark,
        make_numbered_documents(
            [f"one {passage}é", f"two-{passage}è", passage, "", None, "clean"]
        ),
    )
    deduplicated_df = deduplicate_substrings(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == [
        (0, "one "),
        (1, "two-"),
        (3, ""),
        (4, None),
        (5, "clean"),
    ]


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    word_repeats = compute_expected_word_repeats(
        [(row["text"] or "").encode() for row in read_rows(sample_dir)], 51
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
        }
        | {
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        | {
            "n_passage_bytes": len(
                {offset for start, end in passages for offset in range(start, end)}
            )
        }
        for row, passages in zip(
            compute_expected_removal(read_rows(sample_dir), 400), word_repeats
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_passage_over_fifty_words_below_byte_threshold_is_reported_but_not_removed(
    spark, tmp_path
):
    passage, short_passage = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("a", 53), ("b", 50))
    )
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {short_passage}",
        f"five {short_passage}",
        None,
    ]
    actual_df = repeated_passages(
        spark, write_corpus(tmp_path, make_numbered_documents(texts), [])
    )
    assert collect_sorted_values(
        actual_df, "doc_id", "n_removed", "n_passage_bytes"
    ) == [(0, 0, len(passage)), (1, 0, len(passage)), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
