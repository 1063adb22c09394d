"""Tests that sequence packing is lossless, leaves no gaps and uses a near-minimal number of sequences."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgelake.llm.packing import assemble_sequences, pack_items, pack_documents
from forgelake.llm.queries import packed_sequences
from forgelake.llm.tokens import vocabulary_path
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_corpus_df,
    make_numbered_documents,
    make_edge_case_rows,
    read_rows,
)


def compute_expected_chunks(rows: list[dict]) -> list[dict]:
    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    chunks = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            metadata = {
                "doc_id": row["doc_id"],
                "piece": chunk_index,
                "start": start,
                "length": end - start,
            }
            chunks.append(metadata | {"ids": np.array(ids[start:end], "<u4").tobytes()})
    return chunks


def pop_positions_and_get_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Pop each chunk's ``sequence_id`` and ``offset``, assert contiguity and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequence_id = chunk.pop("sequence_id")
        assert chunk.pop("offset") == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += chunk["length"]
    return sorted(sequence_lengths.values())


def test_chunks_preserve_document_token_ids(spark):
    rows = make_edge_case_rows() + make_numbered_documents(
        " a" * n_tokens for n_tokens in (1022, 1023, 1024, 2047, 2048)
    )
    chunks = collect_rows(
        pack_documents(make_corpus_df(spark, rows), vocabulary_path())
    )
    assert max(pop_positions_and_get_sequence_lengths(chunks)) == 1024
    assert_same_rows(chunks, compute_expected_chunks(rows))
    assert pack_documents(make_corpus_df(spark, []), vocabulary_path()).isEmpty()


def test_assembled_sequences_round_trip_to_chunks(spark):
    packed_df = pack_documents(
        make_corpus_df(spark, make_edge_case_rows()), vocabulary_path()
    )
    chunks = []
    for sequence in collect_rows(assemble_sequences(packed_df)):
        ids = np.frombuffer(sequence["ids"], "<u4")
        end = 0
        for metadata in sequence["pieces"]:
            assert metadata["offset"] == end
            end += metadata["length"]
            chunk_bytes = ids[metadata["offset"] : end].tobytes()
            chunks.append(
                {
                    "doc_id": metadata["doc_id"],
                    "piece": metadata["piece"],
                    "ids": chunk_bytes,
                }
            )
        assert end == len(ids) == sequence["length"] <= 1024
    assert_same_rows(
        chunks,
        [
            {column: chunk[column] for column in chunks[0]}
            for chunk in compute_expected_chunks(make_edge_case_rows())
        ],
    )
    assert assemble_sequences(packed_df.limit(0)).isEmpty()


def test_sequence_count_is_within_one_percent_of_lower_bound_on_sample_data(
    spark, sample_dir
):
    chunks = collect_rows(packed_sequences(spark, sample_dir))
    expected = compute_expected_chunks(read_rows(sample_dir))
    sequence_lengths = pop_positions_and_get_sequence_lengths(chunks)
    assert max(sequence_lengths) <= 1024 and len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths) / 1024
    )
    for chunk in expected:
        chunk["ids_crc32"] = zlib.crc32(chunk.pop("ids"))
    assert_same_rows(chunks, expected)


def test_long_documents_are_packed_across_multiple_partitions(spark):
    documents_df = spark.range(20).selectExpr(
        "id AS doc_id", "repeat(' information', 75000) AS text"
    )
    chunks = collect_rows(pack_documents(documents_df, vocabulary_path()).drop("ids"))
    chunks_per_partition = Counter(chunk["sequence_id"] >> 32 for chunk in chunks)
    assert max(chunks_per_partition.values()) < 0.6 * len(chunks)
    assert max(pop_positions_and_get_sequence_lengths(chunks)) == 1024
    expected_doc_chunks = [
        {column: chunk[column] for column in chunks[0]}
        for chunk in compute_expected_chunks(collect_rows(documents_df.limit(1)))
    ]
    assert_same_rows(
        chunks,
        [
            chunk | {"doc_id": doc_id}
            for doc_id in range(20)
            for chunk in expected_doc_chunks
        ],
    )


def test_pack_items_uses_best_fit_bin(spark):
    assert pop_positions_and_get_sequence_lengths(
        collect_rows(
            pack_items(make_df(spark, "length long", 12, 9, 9, 2), 20, partitions=1)
        )
    ) == [12, 20]


def test_underfilled_bins_merge_across_all_tree_levels(spark):
    items_df = spark.range(16, numPartitions=1).selectExpr(
        "id", "6L AS length", "'extra' AS bin", "-1 AS offset"
    )
    packed_rows = collect_rows(
        pack_items(items_df, capacity=100, partitions=8, fan_in=2)
    )
    assert pop_positions_and_get_sequence_lengths(packed_rows) == [96]
    assert_same_rows(packed_rows, items_df.drop("offset"))


def test_bins_not_carried_to_next_level_retain_their_items(spark):
    items_df = spark.range(500).selectExpr("if(id % 100 = 0, 45L, 60L) AS length")
    sequence_lengths = pop_positions_and_get_sequence_lengths(
        collect_rows(pack_items(items_df, capacity=100, partitions=4, carried=2))
    )
    assert sequence_lengths == [45] + [60] * 495 + [90] * 2


def test_rejects_item_exceeding_capacity(spark):
    with pytest.raises(Exception, match="cannot pack an item of length 11"):
        pack_items(make_df(spark, "length long", 11), capacity=10, partitions=1)
