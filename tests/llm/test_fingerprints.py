"""Tests that fingerprints are sensitive to edits, ordering and repetition."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from forgelake.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.builders import make_df
from tests.comparing import collect_sorted_values
from tests.llm.corpus import make_corpus_df, make_edge_case_rows, generate_text


def compute_similarities(
    spark, hasher: OrderMinHash, *pairs: tuple[str, str]
) -> list[float]:
    pairs_df = make_df(
        spark,
        "place int, first string, second string",
        *((i, *pair) for i, pair in enumerate(pairs)),
    )
    similarity_df = pairs_df.select(
        "place",
        fingerprint_similarity(hasher.of("first"), hasher.of("second")).alias(
            "likeness"
        ),
    )
    return [similarity for _, similarity in collect_sorted_values(similarity_df)]


def compute_match_probability(first: str, second: str, k: int) -> float:
    """Return the probability that two texts share their two lowest-hashed (k-mer, occurrence) pairs in the same order."""

    def get_kmer_positions(text: str) -> dict[tuple[str, int], int]:
        padded = "~" * (k - 1) + text + "~" * (k - 1)
        counts = Counter()
        positions = {}
        for i in range(len(padded) - k + 1):
            counts[padded[i : i + k]] += 1
            positions[padded[i : i + k], counts[padded[i : i + k]]] = i
        return positions

    left = get_kmer_positions(first)
    right = get_kmer_positions(second)
    num_concordant = sum(
        (left[a] < left[b]) == (right[a] < right[b])
        for a, b in combinations(left.keys() & right.keys(), 2)
    )
    return num_concordant / len(list(combinations(left | right, 2)))


def test_similarity_approximates_exact_match_probability(spark):
    text = generate_text(1, 20, "abc")
    other = generate_text(2, 20, "xyz")
    pairs = [
        (text, text),
        (text + other, other + text),
        (text, text * 2),
        ("a" * 50, "a" * 100),
        (text, other),
        ("", ""),
    ]
    expected = [compute_match_probability(*pair, k=4) for pair in pairs]
    assert compute_similarities(
        spark, OrderMinHash(kmer_bytes=4, tuples=4096), *pairs
    ) == pytest.approx(expected, abs=0.03)


def test_similarity_decreases_with_edits_anywhere_in_text(spark):
    text = generate_text(0, 30_000)
    rng = random.Random(0)
    edited_texts = [
        "".join("_" if rng.random() < rate else char for char in text)
        for rate in (0.005, 0.03, 0.2)
    ]
    *similarities, new_suffix_similarity = compute_similarities(
        spark,
        OrderMinHash(),
        *((text, other) for other in edited_texts),
        (text, text[:150_000] + generate_text(1, 5000)),
    )
    assert (
        1 > similarities[0] > similarities[1] > similarities[2]
        and 0.3 < new_suffix_similarity < 0.8
    )


@pytest.mark.parametrize("stretch_bytes", [2, 7, 1000])
def test_fingerprint_is_independent_of_chunk_size(spark, stretch_bytes):
    texts_df = make_df(
        spark,
        "text string",
        "",
        "a",
        "a" * 3000,
        generate_text(1, 400, "ab"),
        generate_text(2, 150) * 3,
    )
    unchunked = OrderMinHash().of("text")
    chunked = OrderMinHash(stretch_bytes=stretch_bytes).of("text")
    assert texts_df.filter(unchunked == chunked).count() == 5


def test_edge_case_fingerprints_match_iff_texts_match(spark):
    pairs = collect_sorted_values(
        fingerprint_documents(make_corpus_df(spark, make_edge_case_rows())),
        "nvl(text, '')",
        "fingerprint",
    )
    assert len(pairs) == len(make_edge_case_rows()) and {
        len(fingerprint) for _, fingerprint in pairs
    } == {512}
    assert (
        len(set(pairs))
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprint_documents(make_corpus_df(spark, [])).isEmpty()
