"""Word tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np

from forgelake.llm.arrays import (
    pack_byte_prefixes,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are part of a word."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in ``data``."""
    in_word = word_byte_mask(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, as a ragged array with one row per text."""
    starts, ends = word_bounds(data, offsets)
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_starts
    chunk_hashes = mix64(
        pack_byte_prefixes(data, chunk_starts, np.minimum(remaining_bytes, 8))
        ^ mix64(remaining_bytes)
    )
    return np.add.reduceat(
        chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
    ), np.searchsorted(starts, offsets)


def shingle_hashes(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every ``width``-word shingle. Shingles never span texts."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    return rolling_hashes(words, width)[starts], starts
