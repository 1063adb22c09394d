"""Cluster near-duplicate documents using LSH on SetSketch registers, a likelihood test and exact verification.

Documents with identical shingle sets collapse into one node. Nodes whose registers match in a band share a
bucket. Two passes cover every relevant pair without materializing all pairs in a bucket:

1. Compare every member with its bucket's hub. This connects most clusters, regardless of size, in linear time.
2. If a bucket still spans several components, compare the members outside the hub's component with the rest.

Both passes operate on tiles of bounded size, and each tile emits at most one edge per member. Texts are joined
in only for candidate pairs whose registers indicate that they may reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, monotonically_increasing_id
from xxhash import xxh3_128_digest

from forgelake.llm.arrays import (
    as_binary,
    as_lists,
    to_ragged_bytes,
    flag_run_starts,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    find_runs,
)
from forgelake.llm.frames import (
    document_key,
    map_groups,
    make_text_udf,
    settle,
    wrap_documents,
)
from forgelake.llm.setsketch import JointLikelihood, sketch_sets
from forgelake.llm.words import word_hashes
from forgelake.operators.components import connected_components
from forgelake.operators.grouping import summarize
from forgelake.storage.staging import Stage, staging

_PAIR_BATCH_SIZE = 1 << 12

# Roles within a tile: left members are paired with right members, and mutual members with each other.
_LEFT, _MUTUAL, _RIGHT = range(3)
_ANY_BAND = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. For a pair exactly at the threshold, banding has a false negative rate of ``miss_rate``, and the
    likelihood test has about the same. The rate is far lower for more similar pairs. Every match is verified on the
    full sets, with each shingle represented by a 64-bit hash.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_registers: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to achieve ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(self.threshold**self.band_registers))
        )


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 128,
) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the smallest document id in the connected component, and that document is kept.
    Only ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle. A null text
    or one without words has no shingles and matches nothing. Long texts are compared in full. The threshold is
    inclusive. Each duplicate input row produces an output row. Null ids sort last, and ties on the smallest id are
    broken by the smallest text hash. Empty input produces no rows.
    """
    sketch_udf = make_text_udf(
        partial(_sketch_texts, similarity),
        "n_shingles long, digest binary, registers binary",
    )
    texts = documents.select(document_key().alias("key"), "text")
    with staging(documents.sparkSession) as stage:
        sketches = stage(texts.select("key", inline(array(sketch_udf("text")))))
        distinct_sketches = summarize(
            sketches.filter("n_shingles > 0"),
            ["digest", "n_shingles", "registers"],
            key="min(key)",
            leader="min(struct(key.doc_id IS NULL AS has_no_id, key))",
        )
        # Materialize the rows before assigning ids, so that a retried task generates the same ids.
        nodes = stage(
            settle(distinct_sketches, stage).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        members = nodes.join(
            _find_components(nodes, texts, similarity, tile_size, stage), "node", "left"
        ).selectExpr("digest", "leader", "coalesce(component, node) AS component")
        with_canonical_key = members.join(
            summarize(members, ["component"], smallest="min(leader).key"), "component"
        )
        with_words = (
            sketches.filter("n_shingles > 0")
            .join(with_canonical_key, "digest")
            .select("key", "n_shingles", "smallest")
        )
        without_words = sketches.filter("n_shingles = 0").selectExpr(
            "key", "n_shingles", "key AS smallest"
        )
        columns = (
            "key",
            "key.doc_id",
            "n_shingles",
            "smallest.doc_id AS component_id",
            "key = smallest AS kept",
        )
        return settle(with_words.union(without_words).selectExpr(*columns))


def without_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row for the canonical document of each cluster, even if the input repeats that row."""
    canonical_keys = (
        group_near_duplicates(documents, similarity).filter("kept").select("key")
    )
    return (
        wrap_documents(documents)
        .join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
    stage: Stage,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    band_bytes = 2 * similarity.band_registers
    banded = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    bucket_sizes = summarize(banded, ["bucket"], size="count(*)").filter("size > 1")
    collisions = settle(banded.join(bucket_sizes, "bucket"), stage)

    # The node with the largest total bucket size is the most representative of its cluster, so use it as the hub.
    weighted = collisions.join(
        summarize(collisions, ["node"], weight="sum(size)"), "node"
    )
    hubs = summarize(weighted, ["bucket"], hub="max(struct(weight, node)).node")
    spokes = settle(collisions.join(hubs, "bucket").filter("node != hub"), stage)

    candidates = nodes.join(collisions, "node", "left_semi").select(
        "key", "node", "n_shingles", "registers"
    )
    candidates = settle(
        texts.join(candidates.hint("shuffle_hash"), "key").dropDuplicates(["key"]),
        stage,
    )

    hub_edges = _verified_links(
        _hub_tiles(spokes, tile_size), candidates, similarity, stage
    )
    components = connected_components(hub_edges)
    extra_edges = _verified_links(
        _remaining_tiles(spokes, components, tile_size, stage),
        candidates,
        similarity,
        stage,
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(
            components.filter("node != component").union(extra_edges)
        )
    )


def _hub_tiles(spokes: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that each pair a hub with one slice of the members of all its buckets."""
    pairs = spokes.select("hub", "node").distinct()
    slice_counts = summarize(pairs, ["hub"], slices=f"count(*) div {tile_size} + 1")
    members = pairs.join(slice_counts, "hub").selectExpr(
        "hub", "pmod(xxhash64(node), slices) AS slice", "node"
    )
    hubs = slice_counts.selectExpr(
        "hub", "explode(sequence(0, slices - 1)) AS slice", "hub AS node"
    )
    return members.union(hubs).selectExpr(
        "xxhash64(hub, slice) AS tile",
        f"if(node = hub, {_LEFT}, {_RIGHT}) AS role",
        "node",
        f"{_ANY_BAND} AS band",
        "node AS component",
    )


def _remaining_tiles(
    spokes: DataFrame, components: DataFrame, tile_size: int, stage: Stage
) -> DataFrame:
    """Build second-pass tiles for the bucket members outside their hub's component.

    Each slice of those members is paired with itself and every later slice. Slices of members inside the hub's
    component are ordered last.
    """
    labelled = (
        spokes.join(components, "node", "left")
        .join(components.toDF("hub", "hub_component"), "hub", "left")
        .selectExpr(
            "bucket",
            "band",
            "node",
            "component",
            "(component = hub_component) IS NOT TRUE AS outside",
        )
    )
    labelled = settle(labelled, stage)
    slice_counts = summarize(
        labelled,
        ["bucket"],
        members="count(*)",
        outsiders=f"ceil(count_if(outside) / {tile_size})",
        insiders=f"ceil(count_if(NOT outside) / {tile_size})",
    )
    sliced = labelled.join(
        slice_counts.filter("outsiders > 0 AND members > 1"), "bucket"
    ).selectExpr(
        "*",
        "if(outside, pmod(xxhash64(node), outsiders), outsiders + pmod(xxhash64(node), insiders)) AS slice",
    )
    slice_pairs = sliced.selectExpr(
        "*", "explode(sequence(0, outsiders + if(outside, insiders, 0) - 1)) AS other"
    )
    return slice_pairs.selectExpr(
        "xxhash64(bucket, least(slice, other), greatest(slice, other)) AS tile",
        f"CASE WHEN slice < other THEN {_LEFT} WHEN slice = other THEN {_MUTUAL} ELSE {_RIGHT} END AS role",
        "node",
        "band",
        "coalesce(component, node) AS component",
    )


def _verified_links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return verified edges with the same connectivity as the full set of similar pairs in the tiles."""
    with_registers = tiles.join(
        candidates.select("node", "n_shingles", "registers"), "node"
    )
    schema = "tile long, node long, partners array<long>"
    candidate_pairs = map_groups(
        with_registers,
        ["tile", "role", "node"],
        partial(_find_candidate_pairs, similarity),
        schema,
    )
    with_text = candidate_pairs.join(candidates.select("node", "text"), "node")
    return settle(
        map_groups(
            with_text,
            ["tile", "node"],
            partial(_verify_pairs, similarity),
            "node long, other long",
        ),
        stage,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = word_hashes(*to_ragged_bytes(pc.ascii_lower(texts)))
    shingles = rolling_hashes(words, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(doc_shingles[flag_run_starts(doc_shingles)])
        else:
            sets.append(rolling_hashes(words[start:end], max(end - start, 1)))
    return sets


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> Sequence:
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = [len(shingles) for shingles in sets]
    n_registers = similarity.bands * similarity.band_registers
    registers = sketch_sets(
        np.concatenate(sets), lengths_to_offsets(sizes), n_registers
    )
    return (
        sizes,
        [xxh3_128_digest(shingles) for shingles in sets],
        as_binary(registers.ravel(), np.arange(len(sets) + 1) * n_registers),
    )


def _find_candidate_pairs(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[Sequence]:
    """Yield the members that belong to a candidate pair. Each pair is listed once, under its earlier member."""
    columns = ("tile", "role", "node", "band", "component", "n_shingles")
    tiles, roles, nodes, bands, components, sizes = (
        members[name].to_numpy() for name in columns
    )
    registers = (
        to_ragged_bytes(members["registers"])[0]
        .view(np.uint16)
        .reshape(len(members), -1)
    )
    band_hashes = rolling_hashes(registers.ravel(), similarity.band_registers)[
        :: similarity.band_registers
    ]
    band_hashes = band_hashes.reshape(len(members), -1)

    candidate_pairs = [np.empty((2, 0), np.int64)]
    for pairs in _iter_tile_pairs(tiles, roles):
        left, right = pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        # A pair that collides in several buckets is evaluated only in its first matching band.
        first_shared_band = (band_hashes[left] == band_hashes[right]).argmax(axis=1)
        left, right = pairs = pairs[
            :, (bands[left] == _ANY_BAND) | (bands[left] == first_shared_band)
        ]
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        candidate_pairs.append(
            pairs[:, likelihood.may_reach(similarity.threshold, similarity.miss_rate)]
        )
    left, right = np.concatenate(candidate_pairs, axis=1)
    paired_rows = np.union1d(left, right)
    yield tiles[paired_rows], nodes[paired_rows], as_lists(
        nodes[right], np.append(left.searchsorted(paired_rows), len(left))
    )


def _iter_tile_pairs(tiles: np.ndarray, roles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare, in batches of a few thousand. Rows must be sorted by tile and role."""

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        starts, counts = find_runs(flag_run_starts(*columns))
        return np.repeat(starts + counts, counts)

    rows = np.arange(len(tiles))
    first_partners = np.where(roles == _MUTUAL, rows + 1, get_run_ends(tiles, roles))
    counts = get_run_ends(tiles) - first_partners
    for batch_rows in np.split(
        rows, np.flatnonzero(flag_run_starts(np.cumsum(counts) // _PAIR_BATCH_SIZE))[1:]
    ):
        yield np.stack(
            (
                np.repeat(batch_rows, counts[batch_rows]),
                concat_ranges(first_partners[batch_rows], counts[batch_rows]),
            )
        )


def _verify_pairs(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[Sequence]:
    """Verify pairs by exact Jaccard similarity, using union-find to skip nodes already connected within the batch."""
    nodes = members["node"].to_pylist()
    shingles_by_node = dict(
        zip(nodes, shingle_sets(members["text"], similarity.shingle_words))
    )
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    parents = dict(zip(nodes, nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for node, partners in zip(nodes, members["partners"].to_pylist()):
        for partner in partners:
            if find_root(node) != find_root(partner):
                left = shingles_by_node[node]
                right = shingles_by_node[partner]
                intersection_size = np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
                if denominator * intersection_size >= numerator * (
                    len(left) + len(right) - intersection_size
                ):
                    parents[find_root(partner)] = find_root(node)
    non_root_nodes = [node for node in parents if parents[node] != node]
    yield non_root_nodes, [find_root(node) for node in non_root_nodes]
