"""Pack documents into training sequences using hierarchical residual best-fit bin packing.

Items are distributed evenly across partitions, and each partition is packed with best-fit decreasing. Nearly
full bins are finalized. Underfull bins move up a merge tree over the partitions, where each node repacks them as
items. Token ids are shuffled once; the merge rounds shuffle only bin ids and fill levels.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct
from pyspark.sql.types import LongType, StructType

from forgelake.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from forgelake.llm.frames import map_batches, map_groups, settle, split_text_batches
from forgelake.llm.tokens import TOKEN_BATCH_BYTES, BytePairEncoder
from forgelake.operators.grouping import summarize
from forgelake.storage.staging import staging

DOCUMENTS_PER_PARTITION = 1 << 14
TEXT_BYTES_PER_PARTITION = 1 << 24

# The high bits of a bin id hold the id of the partition that opened the bin.
_BINS_PER_PARTITION = 1 << 32


def pack_documents(
    documents: DataFrame,
    vocabulary: str | Path,
    capacity: int = 1024,
    eos_token_id: int = 2,
) -> DataFrame:
    """Tokenize and chunk documents with :func:`chunk_documents`, then assign them to sequences with :func:`pack_items`."""
    return pack_items(
        chunk_documents(documents, vocabulary, capacity, eos_token_id),
        capacity,
        estimate_partition_count(documents),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into training sequences, one row per ``sequence_id``.

    Each sequence has a ``length``, unpadded ``ids`` and its ordered chunks in ``pieces``. The chunks' ``offset`` and
    ``length`` define the attention boundaries. A sequence never has more chunks than tokens. Empty input produces
    no rows.
    """
    fields = ("offset", "length", "doc_id", "piece")
    sorted_chunks_expr = (
        f"sort_array(collect_list(struct(struct({', '.join(fields)}) AS place, ids)))"
    )
    return summarize(
        chunks, ["sequence_id"], length="sum(length)", parts=sorted_chunks_expr
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (head, ids) -> head || ids) AS ids",
        "parts.place AS pieces",
    )


def estimate_partition_count(documents: DataFrame) -> int:
    """Estimate a partition count for packing that limits both documents and text bytes per task.

    Each document has at most one partial chunk to fit. Its byte length is an upper bound on its token count and is
    available without tokenizing.
    """
    count, text_bytes = documents.selectExpr(
        "count(*)", "nvl(sum(octet_length(text)), 0)"
    ).first()
    return (
        max(count // DOCUMENTS_PER_PARTITION, text_bytes // TEXT_BYTES_PER_PARTITION)
        + 1
    )


def chunk_documents(
    documents: DataFrame,
    vocabulary: str | Path,
    capacity: int = 1024,
    eos_token_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, an index ``piece``, a ``start`` token offset within the document, a ``length`` and
    ``ids`` encoded as little-endian 32-bit integers. Only documents that exceed the capacity are split, and every
    chunk after the first is full. A null or empty text produces one chunk containing ``eos_token_id``. Duplicate
    rows and rows with a null id are each chunked separately.
    """
    encoder = BytePairEncoder(vocabulary)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in split_text_batches(batch["text"], TOKEN_BATCH_BYTES)
        ):
            ids, offsets = encoder.encode(sub_batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4")
            sizes = np.diff(offsets) + 1
            chunk_counts = -(-sizes // capacity)
            doc_indices = lengths_to_row_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            ends = (
                sizes[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield sub_batch["doc_id"].take(
                doc_indices
            ), chunk_indices, ends - lengths, lengths, as_binary(
                ids, lengths_to_offsets(lengths)
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(documents.select("doc_id", "text"), chunk_batches, schema)


def pack_items(
    items: DataFrame,
    capacity: int,
    partitions: int,
    fill_threshold: float = 0.99,
    fan_in: int = 8,
    carried: int = 256,
) -> DataFrame:
    """Assign each item (a row with a ``length``) a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    A bin is finalized once its fill ratio reaches ``fill_threshold``. Of the remaining bins, each tree node passes
    the ``carried`` emptiest to its parent and finalizes the rest, so no node processes more than ``fan_in * carried``
    bins. Every row is placed, including duplicates, and items of equal length are placed in arbitrary order.
    Empty input produces no rows. A length that is null or outside 1 to ``capacity`` fails the job.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must merge at least two others")
    repartitioned = items.select(struct("*").alias("item"), "length").repartition(
        partitions
    )
    schema = (
        StructType(list(repartitioned.schema))
        .add("bin", LongType())
        .add("offset", LongType())
    )
    packed = settle(
        repartitioned.sortWithinPartitions(desc("length")).mapInArrow(
            partial(_pack_leaf, capacity), schema
        )
    )

    with staging(items.sparkSession) as stage:
        bins = summarize(packed, ["bin"], fill="sum(length)")
        moves = bins.selectExpr("bin", "bin AS host", "fill AS shift").limit(0)
        partitions_per_node = 1
        while partitions_per_node < partitions:
            node = expr(f"bin div {_BINS_PER_PARTITION * partitions_per_node}")
            fill_rank = row_number().over(
                Window.partitionBy(node).orderBy("fill", "bin")
            )
            underfull = bins.filter(col("fill") < fill_threshold * capacity).withColumn(
                "emptiness", fill_rank
            )
            partitions_per_node *= fan_in
            residual_bins = underfull.filter(col("emptiness") <= carried).selectExpr(
                f"bin div {_BINS_PER_PARTITION * partitions_per_node} AS node",
                f"{capacity} - fill AS room",
                "bin",
                "fill",
            )
            merge_schema = "bin long, fill long, host long, shift long"
            merged = stage(
                map_groups(
                    residual_bins,
                    ["node", "room", "bin"],
                    partial(_pack_nodes, capacity),
                    merge_schema,
                )
            )
            moves = _compose_moves(moves, merged.filter("bin != host").drop("fill"))
            bins = summarize(merged, ["host AS bin"], fill="sum(fill)")
        # Only bins that are at most half full can move, and best fit leaves at most one such bin per partition.
        moves = settle(moves)

    item_columns = [
        name for name in items.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return packed.join(moves, "bin", "left").select(
        *(col("item")[name].alias(name) for name in item_columns),
        expr("coalesce(host, bin) AS sequence_id"),
        expr("offset + coalesce(shift, 0) AS offset"),
    )


def _compose_moves(previous_moves: DataFrame, new_moves: DataFrame) -> DataFrame:
    """Compose two rounds of bin moves, so that moving a bin also remaps the bins previously merged into it."""
    host_moves = new_moves.selectExpr(
        "bin AS host", "host AS next_host", "shift AS next_shift"
    )
    updated_moves = previous_moves.join(host_moves, "host", "left").selectExpr(
        "bin",
        "coalesce(next_host, host) AS host",
        "shift + coalesce(next_shift, 0) AS shift",
    )
    return updated_moves.unionByName(new_moves)


class _OpenBins:
    """Open bins, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._rooms: list[int] = []
        self._bins: dict[int, list[int]] = {}

    def place(self, length: int | None, new_bin: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits, or in ``new_bin`` if there is none. Return the bin id and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"cannot pack an item of length {length} into bins of {self._capacity}"
            )
        bin_id, free_space = new_bin, self._capacity
        if (index := bisect_left(self._rooms, length)) < len(self._rooms):
            free_space = self._rooms[index]
            bin_id = self._bins[free_space].pop()
            if not self._bins[free_space]:
                del self._rooms[index], self._bins[free_space]
        if remaining := free_space - length:
            if remaining not in self._bins:
                insort(self._rooms, remaining)
            self._bins.setdefault(remaining, []).append(bin_id)
        return bin_id, self._capacity - free_space


def _pack_leaf(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's items in one streaming pass, keeping only the open bins in memory."""
    bins = _OpenBins(capacity)
    next_bin_id = TaskContext.get().partitionId() * _BINS_PER_PARTITION
    for batch in filter(len, batches):
        indexed_lengths = enumerate(batch["length"].to_pylist(), next_bin_id)
        bin_ids, offsets = zip(
            *(bins.place(length, new_bin) for new_bin, length in indexed_lengths)
        )
        next_bin_id += len(batch)
        yield batch.append_column("bin", pa.array(bin_ids)).append_column(
            "offset", pa.array(offsets)
        )


def _pack_nodes(capacity: int, residue: pa.RecordBatch) -> Iterator[Sequence]:
    """Repack each tree node's bins as items. A merged bin keeps the id of its first input bin, which is the fullest."""
    bins_by_node = {
        node: _OpenBins(capacity) for node in residue["node"].unique().to_pylist()
    }
    hosts, shifts = zip(
        *(
            bins_by_node[row["node"]].place(row["fill"], row["bin"])
            for row in residue.to_pylist()
        )
    )
    yield residue["bin"], residue["fill"], hosts, shifts
