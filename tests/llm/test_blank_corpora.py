"""Tests for corpora with no words, where every batch and intermediate table is empty."""

from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline
from forgelake.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_corpus_df, make_document, write_corpus

BLANK_DOCUMENTS = [
    make_document(1, None),
    make_document(2, "", lang="de"),
    make_document(None, None, lang=None, source=None),
]

EXPECTED_RESULTS = {
    queries.source_mix: {"size": 0, "source_size": 0, "target": 0.0, "taken": 0},
    queries.repeated_passages: {
        "n_bytes": 0,
        "n_removed": 0,
        "n_spans": 0,
        "kept_sha256": sha256().hexdigest(),
    },
    queries.language_predictions: {"lang_pred": "und", "score": 0.0},
    queries.packed_sequences: {"piece": 0, "start": 0, "length": 1},
    queries.near_duplicate_groups: {"n_shingles": 0, "kept": True},
    queries.toxicity_scores: {"score": 0.0, "predicted": 0},
    queries.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    queries.token_counts: {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    queries.license_findings: {
        "n_words": 0,
        "n_base": 0,
        "first_word": None,
        "labels": "",
        "score": 0.0,
    },
}
EXPECTED_ROW_COUNTS = {
    "language_id": 0,
    "near_dedup": 3,
    "suffix_dedup": 3,
    "mixing": 0,
    "packing": 3,
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_blank_document(spark, tmp_path, query):
    data_dir = write_corpus(
        tmp_path,
        BLANK_DOCUMENTS,
        [{"doc_id": 1, "toxic": 1}, {"doc_id": 2, "toxic": 0}],
    )
    actual_df = query(spark, data_dir).select("doc_id", *EXPECTED_RESULTS[query])
    assert_same_rows(
        actual_df,
        [
            {"doc_id": row["doc_id"], **EXPECTED_RESULTS[query]}
            for row in BLANK_DOCUMENTS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_stage_handles_blank_documents_with_conflicting_columns(spark, tmp_path, name):
    documents_df = make_corpus_df(spark, BLANK_DOCUMENTS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, str(tmp_path))
    assert len(result_df.collect()) == EXPECTED_ROW_COUNTS[name]
    assert name == "packing" or result_df.dtypes == documents_df.dtypes
