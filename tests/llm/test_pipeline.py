"""End-to-end tests that the packed sequences reflect every pipeline stage, even after executor loss."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from forgelake.llm.tokens import vocabulary_path
from tests.comparing import collect_sorted_values
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def test_sequences_contain_exactly_the_clean_documents(
    spark, tmp_path, monkeypatch, losses
):
    def with_input_validation(stage):
        def validate_and_run(spark, documents_df, sf_dir):
            assert (
                documents_df.dtypes
                == spark.read.parquet(f"{sf_dir}/documents.parquet").dtypes
            )
            assert documents_df.filter("n_chars != length(text)").isEmpty()
            return stage(spark, documents_df, sf_dir)

        return validate_and_run

    stages = [
        (name, with_input_validation(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    clean_texts = [
        generate_text(seed, 300) + suffix for seed, suffix in enumerate(".!?;")
    ]
    passage = generate_text(9, 90)
    texts = [
        clean_texts[0],
        clean_texts[1],
        f"{clean_texts[1]} edited",
        clean_texts[1],
        clean_texts[2] + passage,
        clean_texts[3] + passage,
    ]
    rows = (
        make_numbered_documents([*texts, "1 2", passage], source="scarce")
        + make_edge_case_rows()
    )

    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).filter(
        "doc_id BETWEEN 0 AND 7"
    )
    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    token_ids_by_doc = {}
    for doc_id, _, chunk_bytes, copy_count in collect_sorted_values(
        packed_df.groupBy("doc_id", "piece", "ids").count()
    ):
        assert copy_count == 3
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk_bytes, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == dict(zip((0, 1, 4, 5), clean_texts))
    assert len(losses) > 2 * len(stages)


def test_removes_repeated_passage_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    passage = generate_text(1, 51, "abcdefgh")
    fifty_words = generate_text(2, 50, "abcdefgh")
    unspaced_text = "".join(generate_text(3, 99).split())
    assert len(fifty_words) < 350 and len(passage) < 350 and len(unspaced_text) > 400
    texts = [
        f"one {passage} two",
        f"three {passage} four",
        f"one {fifty_words} two",
        f"three {fifty_words} ten",
    ]
    documents_df = make_corpus_df(
        spark,
        make_numbered_documents(
            [*texts, f"<{unspaced_text}>", f"[{unspaced_text}]", passage]
        ),
    )
    deduplicated_df = corpus_pipeline.cut_repeats(spark, documents_df, str(tmp_path))
    assert collect_sorted_values(deduplicated_df, "doc_id", "text") == list(
        enumerate(["one  two", "three  four", *texts[2:], "<>", "[]"])
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
