"""Tests for SetSketch properties and near-duplicate grouping, checked against an all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from forgelake.llm import setsketch
from forgelake.llm.arrays import lengths_to_offsets
from forgelake.llm.near_duplicates import (
    SimilarityConfig,
    group_near_duplicates,
    without_near_duplicates,
)
from forgelake.llm.queries import near_duplicate_groups
from tests.comparing import assert_same_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_document,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def build_sketches(*sets: np.ndarray, registers: int = 256) -> np.ndarray:
    return setsketch.sketch_sets(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        registers,
    )


def generate_random_elements(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 63, size=count, dtype=np.uint64)


def compute_expected_components(rows: list[dict], threshold_pct: int) -> list[dict]:
    shingles = {}
    for row in rows:
        words = (row["text"] or "").encode().lower().split()
        shingles[row["doc_id"]] = {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        if left_set and 100 * min(len(left_set), len(right_set)) >= threshold_pct * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= threshold_pct * (
                len(left_set) + len(right_set) - intersection_size
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(component),
            "kept": doc_id == min(component),
        }
        for doc_id, component in components.items()
    ]


def test_merged_sketches_equal_sketch_of_union():
    elements = generate_random_elements(3000)
    empty, singleton, remainder, union = build_sketches(
        elements[:0], elements[:1], elements[1:], elements
    )
    assert not empty.any() and singleton.all()
    assert np.array_equal(setsketch.union_sketches(singleton, remainder), union)


@pytest.mark.parametrize(
    "common, only_first, only_second",
    [(0, 50, 50), (5, 5, 0), (340, 30, 30), (900, 0, 0)],
)
def test_maximum_likelihood_estimate_approximates_jaccard_similarity(
    common, only_first, only_second
):
    elements = generate_random_elements(common + only_first + only_second)
    first_set = elements[: common + only_first]
    second_set = elements[only_first:]
    sketches = build_sketches(first_set, second_set, registers=2048)
    likelihood = setsketch.JointLikelihood(
        sketches[:1],
        sketches[1:],
        np.array([len(first_set)]),
        np.array([len(second_set)]),
    )
    assert likelihood.estimate()[0] == pytest.approx(common / len(elements), abs=0.04)
    assert likelihood.may_reach(0.85, 1e-6)[0] == (common / len(elements) >= 0.85)


def test_pairs_at_threshold_share_lsh_band_and_pass_likelihood_test():
    config = SimilarityConfig(0.85)
    unions = [generate_random_elements(40, seed) for seed in range(3000)]
    left_sketches, right_sketches = (
        build_sketches(*(union[subset] for union in unions), registers=6 * config.bands)
        for subset in (slice(0, 37), slice(3, 40))
    )
    assert (
        (left_sketches == right_sketches)
        .reshape(len(unions), -1, 6)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
    sizes = np.full(len(unions), 37)
    assert (
        setsketch.JointLikelihood(left_sketches, right_sketches, sizes, sizes)
        .may_reach(0.85, config.miss_rate)
        .all()
    )


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(1)
    original = generate_text(1, 70).split()

    def mutate(words: list[str]) -> list[str]:
        index = rng.randrange(len(words))
        return [*words[:index], str(rng.random()), *words[index + 1 :]]

    distant_variants = [mutate(mutate(mutate(original))) for _ in range(60)]
    texts = [
        original,
        *(mutate(original) for _ in range(80)),
        *distant_variants,
        *map(mutate, distant_variants),
        *map(mutate, distant_variants),
    ]
    chain_words = generate_text(2, 400).split()
    chain = [chain_words[start : start + 200] for start in range(0, 200, 12)]
    at_threshold = [generate_text(3, 24).split()[:count] for count in (24, 21)]
    below_threshold = [generate_text(4, 23).split()[:count] for count in (23, 20)]
    rows = make_numbered_documents(
        " ".join(words) for words in [*texts, *chain, *at_threshold, *below_threshold]
    )
    rows += make_numbered_documents(
        ["A b", "a\tB\n", "a b c", "É", "é", "w " * 9, "w " * 30, "", " ", None],
        first=1000,
    )
    actual_df = group_near_duplicates(
        make_corpus_df(spark, rows), SimilarityConfig(0.85), tile_size=7
    )
    assert_same_rows(actual_df.drop("key"), compute_expected_components(rows, 85))


def test_keeps_one_document_per_group_for_edge_case_rows(spark):
    longest_text = max((row["text"] or "" for row in make_edge_case_rows()), key=len)
    documents_df = make_corpus_df(
        spark,
        [
            *make_edge_case_rows(),
            make_document(5, longest_text + " more"),
            make_document(6, generate_text(1006, 90)),
        ],
    )
    deduplicated_df = without_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        -9,
        -9,
        -8,
        -7,
        -5,
        -4,
        -3,
        -2,
        -1,
        6,
        2**62,
    ]


def test_keeps_one_document_per_group_with_null_or_duplicate_ids(spark):
    ids = {1: None, 2: 7}
    rows = [
        make_document(
            ids[seed], f"{generate_text(seed, 200)} {suffix}", source=str(seed)
        )
        for seed in ids
        for suffix in "abcc"
    ]
    assert collect_sorted_values(
        without_near_duplicates(make_corpus_df(spark, rows)), "source", "doc_id"
    ) == [("1", None), ("2", 7)]


def test_empty_corpus_produces_no_groups(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).isEmpty()


def test_groups_match_all_pairs_reference_on_sample_data(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        compute_expected_components(read_rows(sample_dir), 85),
    )
