"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

The mix is a sequence of slots ("seats" in apportionment terms), each holding one block of tokens. A shard is a
fixed number of consecutive seats. Seats are allocated to sources by highest quotient, so every shard has integer
quotas and nearly the same source distribution. Each source's documents are shuffled with a seed, concatenated,
repeated cyclically and split into blocks. Its seats take consecutive blocks from a seeded offset, and the last
block is truncated at the source's target. As a result, no token repeats until all of its source's tokens have
been used, and sampling truncates at most two documents per source.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
)

from forgelake.llm.arrays import to_ragged_bytes
from forgelake.llm.frames import (
    document_key,
    map_batches,
    make_text_udf,
    settle,
    wrap_documents,
)
from forgelake.llm.words import word_bounds
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe
from forgelake.operators.numbering import add_exclusive_prefix_sum
from forgelake.storage.staging import staging

# Weights are resolved on the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
_DOCUMENTS_PER_SLICE = 256
_MAX_SLICES = 1 << 20
# Within one task, monotonically_increasing_id() values differ only in their low 33 bits.
_SERIALS_PER_TASK = 1 << 33
# Columns that uniquely identify a corpus row.
_ROW_KEY = ("key", "source", "copy")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mix of sources.

    ``documents``: each document's ``key``, ``source`` and ``size``, plus its source's ``source_size`` and ``target``.
    ``copy`` is a zero-based index among rows with the same key and source.
    ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    ``spans``: the token ranges in each shard, as ``n_tokens`` from offset ``start`` of a ``key``, ``source`` and ``copy``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return the documents with their sampled token count, including repeats, as ``taken``."""
        token_counts = summarize(self.spans, _ROW_KEY, taken="sum(n_tokens)")
        return join_null_safe(self.documents, token_counts, _ROW_KEY, "left").fillna(
            {"taken": 0}
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Repeat each document as many times as it is sampled, rounding partial documents to whole copies.

        For rows with the same id, text and source, one arbitrary row supplies the remaining columns.
        """
        join_keys = ["key", "origin"]
        sampled = self.taken().filter("taken > 0")
        repeat_counts = sampled.selectExpr(
            "key", "array(source) AS origin", "int(round(taken / size)) AS times"
        )
        deduplicated = (
            wrap_documents(documents)
            .withColumn("origin", array("row.source"))
            .dropDuplicates(join_keys)
        )
        return deduplicated.join(repeat_counts, join_keys).selectExpr(
            "inline(array_repeat(row, times))"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    size: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times the corpus size, sampling each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (default 0) or a function of the list of sources in code
    point order. ``size`` is a document's token count and defaults to its word count. The block size is the smaller
    of ``block_tokens`` and a thousandth of the mean target. Every source meets its target to the nearest token,
    even if the target is less than one block. The mix is deterministic for a given seed, regardless of partitioning.

    A null source is treated as a separate source and sorts last. A null or empty text has size 0 and is never
    sampled; a long text spans multiple blocks. Duplicate rows count as separate documents. Tied quotients go to the
    earlier source. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    size = (
        make_text_udf(_count_words, "words long")("text")["words"]
        if size is None
        else size
    )
    doc_sizes = documents.select(
        document_key().alias("key"), "source", coalesce(size, lit(0)).alias("size")
    )
    numbered_docs = _number_copies(doc_sizes)

    source_totals = summarize(
        numbered_docs, ["source"], size="sum(size)", documents="count(*)"
    )
    source_rows = (
        source_totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    names = [row["source"] for row in source_rows]
    sizes = [row["size"] for row in source_rows]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        source_weights,
        [max_epochs * tokens for tokens in sizes],
        Fraction(share) * sum(sizes),
    )
    rounded_targets = [round(target) for target in targets]
    plan = pa.table(
        dict(
            party=list(range(len(names))),
            source=names,
            source_size=sizes,
            target=targets,
            goal=rounded_targets,
        )
    )
    schema = "party long, source string, source_size long, target double, goal long"
    sources = broadcast(spark.createDataFrame(plan, schema))

    block_size = max(
        1, min(block_tokens, int(sum(targets)) // (1000 * max(len(names), 1)))
    )
    # Total seats equal total votes, so each source is allocated exactly the blocks it needs.
    block_counts = [-(-target // block_size) for target in rounded_targets]
    total_blocks = sum(block_counts)
    quotas = map_batches(
        spark.range(-(-total_blocks // shard_blocks)),
        partial(_shard_quotas, block_counts, total_blocks, shard_blocks),
        "shard long, party long, first_seat long, blocks long",
    ).join(sources, "party")

    with_targets = join_null_safe(numbered_docs, sources, ["source"])
    n_slices = min(
        sum(row["documents"] for row in source_rows) // _DOCUMENTS_PER_SLICE + 1,
        _MAX_SLICES,
    )
    with_sort_key = with_targets.filter("size > 0").selectExpr(
        "*", f"shiftrightunsigned(xxhash64(key, copy, {seed}), 2) AS draw"
    )
    with_positions = add_exclusive_prefix_sum(
        with_sort_key,
        ["party"],
        "draw",
        "size",
        "position",
        block=(1 << 62) // n_slices,
    )
    spans = _spans(
        with_positions, _select_blocks(quotas, block_size, seed), block_size, max_epochs
    )
    return Mixture(
        with_targets.drop("party", "goal"),
        quotas.select("shard", "source", "blocks"),
        spans,
    )


def capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction | int
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap among the remaining sources."""
    exact_weights = [Fraction(weight) for weight in weights]
    if len(exact_weights) != len(caps) or any(weight < 0 for weight in exact_weights):
        raise ValueError("every source needs a weight of 0 or more")
    targets = [0.0] * len(caps)
    remaining_weight = sum(exact_weights)
    for _, source in sorted(
        (caps[source] / weight, source)
        for source, weight in enumerate(exact_weights)
        if weight
    ):
        target = min(caps[source], total * exact_weights[source] / remaining_weight)
        targets[source], total, remaining_weight = (
            float(target),
            total - target,
            remaining_weight - exact_weights[source],
        )
    return targets


def apportion(votes: Sequence[float], seats: int) -> np.ndarray:
    """Allocate each seat to the party with the highest ``votes / (2 * seats won + 1)``, breaking ties by lowest index.

    Each party starts from a lower bound on its allocation, so the running time does not grow with ``seats``.
    """
    min_seats_per_vote = (seats - len(votes) / 2) / sum(votes)
    allocation = [max(0, int(vote * min_seats_per_vote) - 1) for vote in votes]
    quotients = [
        (-vote / (2 * allocation[party] + 1), party) for party, vote in enumerate(votes)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - sum(allocation)):
        party = quotients[0][1]
        allocation[party] += 1
        heapq.heapreplace(
            quotients, (-votes[party] / (2 * allocation[party] + 1), party)
        )
    return np.array(allocation)


def _number_copies(doc_sizes: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to duplicate rows. Counting per task avoids skew on heavily duplicated keys."""
    with staging(doc_sizes.sparkSession) as stage:
        with_row_ids = stage(
            doc_sizes.withColumn("serial", monotonically_increasing_id())
        )
        return settle(
            add_exclusive_prefix_sum(
                with_row_ids,
                ["key", "source"],
                "serial",
                "1",
                "copy",
                _SERIALS_PER_TASK,
            ).drop("serial")
        )


def _shard_quotas(
    votes: Sequence[float],
    seats: int,
    shard_blocks: int,
    shards: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    """Yield each shard's quotas as the difference between the apportionments at its end and start.

    This is valid because adding seats never reduces a party's allocation (house monotonicity).
    """
    for shard in (shard for batch in shards for shard in batch["id"].to_pylist()):
        prior_blocks = apportion(votes, shard * shard_blocks)
        blocks = apportion(votes, min((shard + 1) * shard_blocks, seats)) - prior_blocks
        source_ids = np.flatnonzero(blocks)
        yield [shard] * len(source_ids), source_ids, prior_blocks[source_ids], blocks[
            source_ids
        ]


def _select_blocks(quotas: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a block to each seat, truncating ``block_end`` where a source reaches its ``goal`` token count."""
    seats = quotas.selectExpr(
        "*",
        f"pmod(xxhash64(source, {seed}), (source_size - 1) div {block_size} + 1) AS first_block",
        "explode(sequence(first_seat, first_seat + blocks - 1)) AS seat",
    )
    return seats.selectExpr(
        "party",
        "shard",
        "first_block + seat AS block",
        f"first_block * {block_size} + least((seat + 1) * {block_size}, goal) AS block_end",
    )


def _spans(
    documents: DataFrame, selected_blocks: DataFrame, block_size: int, max_epochs: int
) -> DataFrame:
    """Return the token spans where documents overlap the selected blocks.

    Sampling starts partway through the first epoch, so it may extend into one extra epoch.
    """
    epochs_expr = f"sequence(0, least({max_epochs}, ceil(target / source_size) + 1))"
    copies = documents.selectExpr(
        "*",
        f"explode(transform({epochs_expr}, lap -> position + lap * source_size)) AS begin",
    )
    doc_blocks = copies.selectExpr(
        "*",
        f"explode(sequence(begin div {block_size}, (begin + size - 1) div {block_size})) AS block",
    )
    # Force a sort-merge join: Spark estimates the exploded seats from the shard count and would broadcast them at any size.
    overlaps = doc_blocks.join(
        selected_blocks.hint("merge"), ["party", "block"]
    ).selectExpr(
        "shard",
        *_ROW_KEY,
        f"greatest(block * {block_size} - begin, 0) AS start",
        f"least(begin + size, block_end) - greatest(begin, block * {block_size}) AS n_tokens",
    )
    return overlaps.filter("n_tokens > 0")


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_ragged_bytes(texts)
    return [np.diff(np.searchsorted(word_bounds(data, offsets)[0], offsets))]
