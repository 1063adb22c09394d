"""Tests that token IDs and counts match those of the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgelake.llm.queries import token_counts
from forgelake.llm.tokens import BytePairEncoder, count_tokens, vocabulary_path
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'S",
        "l",
        "re",
        "t",
        "a",
        "aaa",
        "é",
        "中",
        "1",
        "²",
        "!",
        "==",
        "😀",
        "\x00",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(vocabulary_path()))


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(vocabulary_path())


def compute_expected_token_counts(tokenizer: Tokenizer, row: dict) -> dict:
    text = row["text"] or ""
    n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
    return {
        "doc_id": row["doc_id"],
        "n_bytes": len(text.encode()),
        "n_tokens": n_tokens,
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_any_batch(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_counts_tokens_for_edge_case_rows_and_very_long_words(spark, library):
    rows = make_edge_case_rows() + make_numbered_documents(
        ["a" * 50_001, "ab" * 20_000, " " * 9999 + "x"]
    )
    actual_df = count_tokens(make_corpus_df(spark, rows), vocabulary_path())
    assert_same_rows(
        actual_df.select("doc_id", "n_bytes", "n_tokens"),
        [compute_expected_token_counts(library, row) for row in rows],
    )
    assert count_tokens(make_corpus_df(spark, []), vocabulary_path()).isEmpty()


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "ACGT", "aeiouXZéß中文"]
)
def test_token_ids_match_reference_for_very_long_random_word(encoder, library, letters):
    word = "".join(generate_text(0, 40_000, letters).split())
    assert (
        encoder.encode(pa.array([word]))[0].tolist()
        == library.encode(word, add_special_tokens=False).ids
    )


def test_counts_sample_tokens_in_one_pass_without_shuffle(spark, library, sample_dir):
    actual_df = token_counts(spark, sample_dir)
    expected = [
        compute_expected_token_counts(library, row) for row in read_rows(sample_dir)
    ]
    assert (
        "Exchange" not in get_physical_plan(actual_df)
        and get_physical_plan(actual_df).count(") ArrowEvalPython") == 1
    )
    assert_same_rows(
        actual_df, [row | {"over_limit": row["n_tokens"] > 512} for row in expected]
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(vocabulary_path(name="word_bpe_49k.json"))
