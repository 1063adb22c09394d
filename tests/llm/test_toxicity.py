"""Tests for the toxicity clause grammar and model training. All abusive sentences here are synthetic test data."""

from __future__ import annotations

import zlib

import pytest

from forgelake.llm.queries import toxicity_scores
from forgelake.llm.toxicity import ToxicityModel, train_toxicity_model
from forgelake.llm.transducers import Transducer
from tests.builders import make_df
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)

EXPECTED_EVIDENCE_SCORES = {
    "You are an IDIOT": 1.0,
    "What an idiot": 0.6,
    "You are not an idiot": 0.15,
    "You aren’t stupid": 0.15,
    "You are not stupid but pathetic": 1.15,
    "Not today. You idiot": 1.0,
    "No, you idiot": 1.0,
    "You are not stupid, you are pathetic": 1.15,
    "You are not very stupid, dumb, or pathetic": 0.45,
    "Somebody said you are an idiot": 0.35,
    'The word "moron" is rude': 0.21,
    "I will hurt you": 1.0,
    "I'll hurt you": 1.0,
    "I will never hurt you": 0.15,
    "I will, one day, hurt you": 1.0,
    "Kill yourself": 1.0,
    "Seriously, kill yourself": 1.0,
    "You could hurt yourself": 0.2,
    "Don't hurt yourself": 0.03,
    "Kill": 0.12,
    "Kill the process": 0.12,
    "The skillful clownfish": 0.0,
    "Du bist ein Trottel": 1.0,
    "You fool! You clown! Moron": 1.65,
}


def test_composition_matches_applying_transducers_sequentially():
    swap = Transducer.from_rule(
        "ab", 0, lambda _, symbol: [(0, symbol, 1.0), (0, "ab"[symbol == "a"], 0.5)]
    )
    two_b_acceptor = Transducer.from_rule(
        "ab",
        0,
        lambda b_count, symbol: [(min(b_count + (symbol == "b"), 3), symbol, 1.0)],
        lambda b_count: float(b_count == 2),
    )
    expected = {"": 0, "a": 0, "bb": 1, "ab": 0.5, "aaa": 3 * 0.25, "bab": 1 + 2 * 0.25}
    assert {
        symbols: swap.compose(two_b_acceptor).total_weight(symbols)
        for symbols in expected
    } == expected


def test_evidence_score_accounts_for_clause_context(spark):
    scored_rows = collect_rows(
        ToxicityModel().score(
            make_corpus_df(spark, make_numbered_documents(EXPECTED_EVIDENCE_SCORES))
        )
    )
    assert {row["text"]: row["evidence"] for row in scored_rows} == pytest.approx(
        EXPECTED_EVIDENCE_SCORES
    )
    assert all((row["score"] >= 0.5) == (row["evidence"] >= 0.5) for row in scored_rows)


def test_detects_trailing_toxic_clause_and_does_not_accumulate_weak_evidence(spark):
    long_text = generate_text(0, 100_000, "xyz")
    scored_df = ToxicityModel().score(
        make_corpus_df(
            spark,
            make_numbered_documents(
                [f"{long_text}.You idiot", "Kill the process. " * 5000]
            ),
        )
    )
    assert collect_sorted_values(
        scored_df, "doc_id", "score >= 0.5", "clauses[0].start"
    ) == [(0, True, len(long_text) + 1), (1, False, 0)]


def test_learned_stems_generalize_to_unseen_words(spark):
    insults = (
        (
            f" zorblax{'aeiou'[n % 3]} zorblax{generate_text(n, 1)[:4]}"
            if n % 5 == 0
            else ""
        )
        for n in range(60)
    )
    texts = [generate_text(n, 40) + suffix for n, suffix in enumerate(insults)]
    train_labels = [(n, int(n % 5 == 0)) for n in range(40)]
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        *train_labels,
        train_labels[0],
        (None, 1),
        (41, None),
    )
    documents_df = make_corpus_df(
        spark, make_numbered_documents(texts) + make_edge_case_rows()
    )
    model = train_toxicity_model(documents_df, labels_df)
    assert list(model.stems) == ["zorblax"]
    assert collect_sorted_values(
        model.score(documents_df).filter("score >= 0.5 AND doc_id >= 0"), "doc_id"
    ) == list(range(0, 60, 5))


def test_falls_back_to_default_model_without_labels_and_scores_edge_case_rows(spark):
    model = train_toxicity_model(
        make_corpus_df(spark, []), make_df(spark, "doc_id long, toxic int")
    )
    assert model == ToxicityModel() and model.score(make_corpus_df(spark, [])).isEmpty()
    scored_df = model.score(make_corpus_df(spark, make_edge_case_rows()))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert (
        collect_sorted_values(scored_df.filter("nvl(text, '') = ''"), "score")
        == [0.0] * 3
    )


def test_holdout_predictions_stay_accurate_when_holdout_labels_are_flipped(
    spark, sample_dir, tmp_path
):
    larger_sample_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    labels = read_rows(larger_sample_dir, "labels")
    ground_truth = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    scored_df = toxicity_scores(
        spark, write_corpus(tmp_path, read_rows(larger_sample_dir), flipped_labels)
    )
    predictions = dict(
        collect_sorted_values(scored_df.filter("held_out"), "doc_id", "predicted")
    )
    # Some low-quality sample documents are labelled toxic although they no longer contain any abusive words.
    excluded_ids = {
        row["doc_id"] for row in labels if row["toxic"] and not row["quality"]
    }
    for label in (0, 1):
        doc_ids = [
            doc_id
            for doc_id in ground_truth.keys() - excluded_ids
            if ground_truth[doc_id] == label
        ]
        assert sum(predictions[doc_id] == label for doc_id in doc_ids) >= 0.97 * len(
            doc_ids
        )
