"""Tests for the recurrent network's gradients and its language identification accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from forgelake.llm.language import train_language_model
from forgelake.llm.queries import language_predictions
from forgelake.llm.recurrent import PADDING, ByteNetwork
from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_document,
    make_numbered_documents,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)

# Two synthetic languages that share an alphabet and differ only in character order.
FORWARD = "abc abcabc bc "
BACKWARD = "cba cbacba cb "


@pytest.fixture(scope="module")
def lessons():
    rows = make_numbered_documents([FORWARD * n for n in range(1, 30)], lang="up")
    return (
        rows
        + make_numbered_documents([BACKWARD * n for n in range(1, 9)], 100, lang="down")
        + [make_document(None, None, "none")]
    )


@pytest.fixture(scope="module")
def model(spark, lessons):
    return train_language_model(make_corpus_df(spark, lessons), steps=60)


@pytest.fixture
def network():
    weights = ByteNetwork.random(3, 2, np.random.default_rng(0)).weights
    return ByteNetwork(*(weight.astype(np.float64) for weight in weights))


def test_backpropagation_agrees_with_finite_differences(network):
    symbols = np.array([[1, 2], [2, 0], [1, PADDING], [0, PADDING]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(symbols)[:, labels, [0, 1]])[
            symbols != PADDING
        ].mean()

    for weights, gradient in zip(network.weights, network.gradients(symbols, labels)):
        for index in np.ndindex(*np.minimum(weights.shape, 3)):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_byte_prediction_is_bidirectional_and_ignores_padding(network):
    def predict_middle_byte(*symbols: int) -> float:
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert (
        predict_middle_byte(9, 2, 3)
        != predict_middle_byte(1, 2, 3)
        != predict_middle_byte(1, 2, 9)
    )
    assert predict_middle_byte(1, 2, 3, PADDING, PADDING) == predict_middle_byte(
        1, 2, 3
    )


def test_predicts_from_full_text_and_drops_mixed_or_non_alphabetic_documents(
    spark, model
):
    texts = [
        FORWARD,
        BACKWARD,
        FORWARD * 5000 + BACKWARD * 45_000,
        FORWARD * 50 + BACKWARD * 55,
        "12 + 3!",
        "",
        None,
    ]
    documents_df = make_corpus_df(spark, make_numbered_documents(texts, lang="up"))
    assert [
        lang
        for _, lang in collect_sorted_values(
            model.identify(documents_df), "doc_id", "lang_pred"
        )
    ] == ["up", "down", "down", "down", "und", "und", "und"]
    filtered_df = model.keep_identified(documents_df, min_score=0.7)
    assert filtered_df.columns == documents_df.columns and collect_sorted_values(
        filtered_df, "doc_id"
    ) == [0, 1, 2]


def test_spans_cover_text_and_mark_language_boundaries(spark, model):
    first, second = FORWARD * 20_000, BACKWARD * 40
    labelled_df = model.label_bytes(
        make_corpus_df(
            spark,
            make_numbered_documents(
                ["12 + 3!", first + second, "", BACKWARD + "é", None]
            ),
        )
    )
    spans = {
        row["doc_id"]: row["lang_spans"]
        for row in collect_rows(labelled_df.select("doc_id", "lang_spans"))
    }
    assert (
        spans[0] == spans[2] == spans[4] == []
        and spans[3][-1]["end"] == len(BACKWARD) + 2
    )
    assert [span["start"] for span in spans[1]] == [
        0,
        *(span["end"] for span in spans[1][:-1]),
    ]
    labels = [
        span["lang"] for span in spans[1] for _ in range(span["start"], span["end"])
    ]
    assert len(labels) == len(first + second)
    assert labels[: len(first)].count("up") > 0.98 * len(first)
    assert labels[len(first) :].count("down") > 0.85 * len(second)


def test_training_does_not_depend_on_partitioning(spark, lessons, model):
    retrained_model = train_language_model(
        make_corpus_df(spark, lessons[::-1]).repartition(5), steps=60
    )
    assert retrained_model.languages == ("down", "up")
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_training_and_inference_handle_edge_cases(spark):
    documents_df = make_corpus_df(spark, make_edge_case_rows())
    assert collect_sorted_values(
        train_language_model(documents_df).identify(documents_df), "lang_pred", "score"
    ) == [*[("en", 1.0)] * 9, *[("und", 0.0)] * 4]
    untrained_model = train_language_model(make_corpus_df(spark, []))
    assert set(
        collect_sorted_values(
            untrained_model.identify(documents_df), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert untrained_model.keep_identified(documents_df).count() == 9
    assert collect_sorted_values(
        untrained_model.label_bytes(documents_df), "size(lang_spans)"
    ) == [0] * len(make_edge_case_rows())
    assert untrained_model.identify(make_corpus_df(spark, [])).isEmpty()


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir)
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    predictions = collect_rows(
        language_predictions(spark, write_corpus(tmp_path, masked_rows))
    )
    assert {row["doc_id"] for row in predictions if row["held_out"]} == set(held_out)
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "hidden" for row in predictions
    )
    assert sum(
        row["lang_pred"] == held_out.get(row["doc_id"]) for row in predictions
    ) >= 0.98 * len(held_out)
