"""Tests for apportionment, capped targets and source mixing."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelake.llm.mixing import apportion, capped_targets, mix_sources
from forgelake.llm.queries import repeating_weights, source_mix
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_document,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)


def make_skewed_rows() -> list[dict]:
    sources = ["hot"] * 700 + ["small"] * 20 + ["Zed"] * 200 + [None] * 80
    return [
        make_document(doc_id, generate_text(doc_id, doc_id % 61), source=source)
        for doc_id, source in enumerate(sources)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=8).filter(any),
    st.integers(0, 300),
)
def test_apportion_assigns_seats_to_highest_quotients(votes, seats):
    quotients = sorted(
        (-vote / (2 * seats_won + 1), party)
        for party, vote in enumerate(votes)
        for seats_won in range(seats)
    )
    seat_counts = Counter(party for _, party in quotients[:seats])
    assert apportion(votes, seats).tolist() == [
        seat_counts[party] for party in range(len(votes))
    ]


def test_capped_targets_redistributes_excess_within_caps():
    assert capped_targets([5, 2, 1], [30, 120, 900], 300) == [30, 120, 150]
    assert capped_targets([1, 0, 1], [0, 50, 20], 100) == [0, 0, 20]


def test_sources_reach_their_targets_in_every_shard(spark):
    mixture = mix_sources(
        make_corpus_df(spark, make_skewed_rows()), repeating_weights, shard_blocks=500
    )
    sampled_pdf = mixture.taken().toPandas()
    spans = collect_rows(mixture.spans)
    source_totals = (
        sampled_pdf.fillna({"source": "~"})
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    assert list(source_totals.index) == ["Zed", "hot", "small", "~"]
    assert source_totals["target"].tolist() == capped_targets(
        [5, 2, 1, 5], (3 * source_totals["size"]).tolist(), 29_556
    )
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 7

    full_epochs = sampled_pdf["target"] // sampled_pdf["source_size"]
    assert (
        sampled_pdf["taken"] <= sampled_pdf["size"] * (full_epochs + 1).clip(upper=3)
    ).all()
    assert (sampled_pdf["taken"] % sampled_pdf["size"] > 0).sum() <= 2 * len(
        source_totals
    )
    position_counts = Counter(
        (span["key"]["doc_id"], span["start"] + n)
        for span in spans
        for n in range(span["n_tokens"])
    )
    assert (
        max(position_counts.values()) == 3
        and position_counts.total() == sampled_pdf["taken"].sum()
    )

    target_fractions = source_totals["target"] / source_totals["target"].sum()
    for _, source, blocks in collect_sorted_values(mixture.quotas.where("shard < 8")):
        assert abs(blocks - 500 * target_fractions[source or "~"]) < 2


def test_small_sources_reach_their_targets_under_extreme_skew(spark):
    sizes = (
        [("large", 100_000)] * 50 + [("small", 250)] * 2 + [("tiny", 100), ("word", 1)]
    )
    rows = [
        make_document(doc_id, "a", source=source) | {"n_chars": size}
        for doc_id, (source, size) in enumerate(sizes)
    ]
    documents_df = make_corpus_df(spark, rows)
    mixture = mix_sources(documents_df, repeating_weights, size=col("n_chars"))
    assert collect_sorted_values(
        mixture.taken().groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    ) == [
        ("large", 4_998_798, 4_998_798),
        ("small", 1500, 1500),
        ("tiny", 300, 300),
        ("word", 3, 3),
    ]
    assert Counter(collect_sorted_values(mixture.resample(documents_df), "source")) == {
        "large": 50,
        "small": 6,
        "tiny": 3,
        "word": 3,
    }
    assert sum(collect_sorted_values(mixture.quotas, "blocks")) == 4882 + 2 + 1 + 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_corpus_df(spark, make_skewed_rows())
    baseline_rows = collect_rows(
        mix_sources(documents_df, {"hot": 1}, share=0.1).taken()
    )
    assert {row["source"] for row in baseline_rows if row["taken"]} == {"hot"}
    assert_same_rows(
        mix_sources(documents_df.repartition(7), {"hot": 1}, share=0.1).taken(),
        baseline_rows,
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            mix_sources(documents_df, {"hot": 1}, share=0.1, seed=1).taken(),
            baseline_rows,
        )


def test_mixes_and_resamples_edge_case_rows(spark):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    mixture = mix_sources(documents_df, repeating_weights)
    expected = [
        {"doc_id": row["doc_id"], "size": len(split_words(row["text"]))}
        for row in make_edge_case_rows()
    ]
    assert_same_rows(mixture.taken().select("key.doc_id", "size"), expected)

    resampled_df = mixture.resample(documents_df)
    assert resampled_df.columns == documents_df.columns
    copy_counts = Counter(collect_sorted_values(resampled_df, "doc_id"))
    assert (copy_counts[-5], copy_counts[-7], copy_counts[-1], copy_counts[-2]) == (
        3,
        1,
        0,
        0,
    )
    assert mix_sources(make_corpus_df(spark, []), repeating_weights).taken().isEmpty()


def test_duplicate_rows_count_towards_source_size(spark):
    documents_df = make_corpus_df(
        spark,
        [make_document(1, "a", source="hot")] * 90
        + [make_document(None, "b", source=None)] * 30,
    )
    mixture = mix_sources(documents_df, {"hot": 1, None: 1})
    assert Counter(
        collect_sorted_values(
            mixture.taken(), "source", "source_size", "target", "taken"
        )
    ) == {("hot", 90, 60, 1): 60, ("hot", 90, 60, 0): 30, (None, 30, 60, 2): 30}
    assert Counter(collect_sorted_values(mixture.resample(documents_df), "text")) == {
        "a": 60,
        "b": 60,
    }
    assert_same_rows(
        mix_sources(documents_df.repartition(7), {"hot": 1, None: 1}).spans,
        collect_rows(mixture.spans),
    )


def test_source_mix_preserves_total_size_on_sample_data(spark, sample_dir):
    mixed_pdf = source_mix(spark, sample_dir).toPandas()
    sizes = {
        row["doc_id"]: len(split_words(row["text"])) for row in read_rows(sample_dir)
    }
    assert dict(zip(mixed_pdf["doc_id"], mixed_pdf["size"])) == sizes
    source_totals = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert source_totals["target"].sum() == pytest.approx(sum(sizes.values()))
    assert source_totals["taken"].tolist() == pytest.approx(
        source_totals["target"].tolist(), rel=0.005
    )
