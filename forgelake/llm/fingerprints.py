"""Locality-sensitive document fingerprints for edit distance: Order MinHash (Marçais et al., 2019).

Each k-mer is tagged with its occurrence number, so repeated k-mers become distinct elements. Each hash function
selects the few elements with the smallest hashes, which are then hashed together in document order.
Unlike plain MinHash, the fingerprint is therefore sensitive to reordered or repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    unhex,
)

from forgelake.llm.arrays import (
    flag_run_starts,
    concat_ranges,
    rolling_hashes,
    find_runs,
    mix64,
)
from forgelake.llm.frames import make_text_udf

_HEX_DIGITS = 8
_HASH_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with ``tuples`` hash functions, each selecting ``tuple_size`` k-mers of ``kmer_bytes`` bytes.

    Text is processed in chunks of ``stretch_bytes`` to save memory. The chunk size does not affect the fingerprint.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0
    stretch_bytes: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.tuple_size < self.kmer_bytes:
            raise ValueError("tuple_size must be at least 1 and less than kmer_bytes")

    def of(self, text: Column | str) -> Column:
        """Return the fingerprint of a text column, encoded as eight hex digits per tuple."""
        return make_text_udf(self._fingerprints, "fingerprint string")(text)[
            "fingerprint"
        ]

    def _fingerprints(self, texts: pa.Array) -> list[list[str]]:
        multipliers = (
            mix64(np.arange(self.tuples) + self.seed * self.tuples).astype(np.uint32)
            | 1
        )
        selected = np.stack(
            [
                self._pick(text or b"", multipliers)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
        digests = np.zeros(selected.shape[:2], np.uint64)
        for position in range(self.tuple_size):
            digests = mix64(digests ^ selected[:, :, position])
        return [[row.tobytes().hex() for row in digests.astype(">u4")]]

    def _pick(self, text: bytes, multipliers: np.ndarray) -> np.ndarray:
        """Return the smallest occurrence-tagged k-mers under each hash function, in document order."""
        # 0xFF never occurs in UTF-8. Padding both ends ensures that even an empty text has enough k-mers.
        padding = b"\xff" * (self.kmer_bytes - 1)
        selected = np.empty(0, np.uint64)
        for kmer_hashes in self._numbered_kmers(
            np.frombuffer(padding + text + padding, np.uint8)
        ):
            candidates = np.concatenate((selected, kmer_hashes))
            indices = self._places_of_smallest(candidates, multipliers)
            selected = candidates[np.unique(indices)]
        return candidates[np.sort(indices, axis=1)]

    def _numbered_kmers(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield occurrence-tagged k-mer hashes for each chunk, counting occurrences across the entire text."""
        starts = range(0, len(text) - self.kmer_bytes + 1, self.stretch_bytes)
        counter = _KmerCounter()
        for start in starts:
            kmers = rolling_hashes(
                text[start : start + self.stretch_bytes + self.kmer_bytes - 1],
                self.kmer_bytes,
            )
            prior_chunk_counts = counter.add(kmers) if len(starts) > 1 else 0
            yield mix64(kmers + _count_prior_occurrences(kmers) + prior_chunk_counts)

    def _places_of_smallest(
        self, kmer_hashes: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        elements = kmer_hashes.astype(np.uint32) | 1
        indices = np.empty((self.tuples, self.tuple_size), np.int64)
        step = max(1, _HASH_BATCH_SIZE // len(elements))
        for start in range(0, self.tuples, step):
            hashes = multipliers[start : start + step, None] * elements
            for rank in range(self.tuple_size):
                indices[start : start + step, rank] = min_indices = hashes.argmin(
                    axis=1
                )
                hashes[np.arange(len(hashes)), min_indices] = 0xFFFFFFFF
        return indices


class _KmerCounter:
    """Running occurrence count for each k-mer."""

    def __init__(self):
        self._kmers = np.empty(0, np.uint64)
        self._counts = np.empty(0, np.uint32)

    def add(self, kmers: np.ndarray) -> np.ndarray:
        """Update the counts and return each k-mer's count from before this call."""
        distinct, inverse, batch_counts = np.unique(
            kmers, return_inverse=True, return_counts=True
        )
        indices = self._kmers.searchsorted(distinct)
        is_new = indices == self._kmers.searchsorted(distinct, "right")
        self._kmers = np.insert(self._kmers, indices[is_new], distinct[is_new])
        self._counts = np.insert(self._counts, indices[is_new], 0)
        indices = self._kmers.searchsorted(distinct)
        prior_counts = self._counts[indices]
        self._counts[indices] = prior_counts + batch_counts
        return prior_counts[inverse]


def fingerprint_documents(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``.

    Identical texts have identical fingerprints, and null is treated as empty. Long texts are not truncated. Rows are
    processed independently, so duplicates are preserved and no shuffle is needed.
    """
    return documents.withColumn("fingerprint", method.of("text"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching tuples in two fingerprints computed with the same settings."""
    left, right = unhex(left), unhex(right)
    width = _HEX_DIGITS // 2

    def compute_match_ratio(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]), lit(width))
        matches = F.filter(
            starts,
            lambda pos: substring(pair[0], pos, width)
            == substring(pair[1], pos, width),
        )
        return size(matches) / size(starts)

    # Bind the fingerprints to a lambda argument so each is decoded once rather than once per tuple.
    return transform(array(array(left, right)), compute_match_ratio)[0]


def _count_prior_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each k-mer.

    The position is packed into the low bits, so a single sort orders by both k-mer and position.
    """
    index_bits = len(kmers).bit_length()
    sorted_keys = np.sort(
        kmers >> index_bits << index_bits | np.arange(len(kmers), dtype=np.uint64)
    )
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[(sorted_keys & ((1 << index_bits) - 1)).view(np.int64)] = (
        concat_ranges(0, find_runs(flag_run_starts(sorted_keys >> index_bits))[1])
    )
    return prior_counts
