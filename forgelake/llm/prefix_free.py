"""Suffix sorting using prefix-free parsing (Boucher et al., 2019).

A trigger is a window whose rolling hash is below a threshold. A phrase spans from one trigger to the end of the
next, so identical passages produce identical phrases at any position, and repetitive text has a small dictionary.
No phrase suffix longer than a trigger is a proper prefix of another. Text suffixes can therefore be ordered by
their phrase suffixes, ranked by the dictionary's suffix array, with ties broken by the subsequent phrases, ranked
by the parse's suffix array. The full text is never suffix-sorted directly.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgelake.llm.arrays import (
    as_binary,
    to_ragged_bytes,
    flag_run_starts,
    pack_byte_prefixes,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    rolling_hashes,
    find_runs,
)

_COMPARED_BYTES = 1 << 21


class PrefixFreeParse:
    """The dictionary and parse of a byte array. On average, one in ``period`` windows of ``trigger_bytes`` is a trigger."""

    def __init__(self, text: np.ndarray, trigger_bytes: int = 6, period: int = 40):
        self._text, self._overlap = text, trigger_bytes
        triggers = np.flatnonzero(
            rolling_hashes(text, trigger_bytes) < (1 << 64) // period
        )
        self._starts = np.union1d(triggers, [0, len(text)])
        self._phrase_at = lengths_to_row_indices(np.diff(self._starts))

        lengths = (
            np.minimum(self._starts[1:] + trigger_bytes, len(text)) - self._starts[:-1]
        )
        phrases = as_binary(
            text[concat_ranges(self._starts[:-1], lengths)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        dictionary, offsets = to_ragged_bytes(phrases.dictionary)
        parse = offsets[phrases.indices.to_numpy()]
        self._into_dictionary = parse - self._starts[:-1]

        self._dictionary_ranks = _dictionary_suffix_ranks(dictionary, offsets)
        parse_ranks = suffix_ranks(
            self._dictionary_ranks[parse], np.arange(len(parse), 0, -1), depth=1
        )
        self._rank_of_rest = np.append(parse_ranks[1:] + 1, 0)

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort positions by the suffix starting at each. Sorting all positions gives the suffix array."""
        next_parse_ranks = self._rank_of_rest[self._phrase_at[positions]]
        return positions[
            np.argsort(self._phrase_suffix_rank(positions) << 32 | next_parse_ranks)
        ]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether the ``length`` bytes at each pair of positions match. Both ranges must lie within the text.

        Equal phrase suffixes need no byte comparison, and the bytes after them are compared once per run of pairs in
        the same two phrases. This is therefore fastest when ``left`` is sorted in ascending order.
        """
        phrase_ends = [
            self._starts[self._phrase_at[positions] + 1] for positions in (left, right)
        ]
        suffix_lengths = phrase_ends[0] - left
        matches = np.zeros(len(left), bool)

        same_rank = self._phrase_suffix_rank(left) == self._phrase_suffix_rank(right)
        pairs = np.flatnonzero(same_rank)
        run_starts, run_lengths = find_runs(
            flag_run_starts(phrase_ends[0][pairs], phrase_ends[1][pairs])
        )
        lcp_lengths = self._common_prefix(
            phrase_ends[0][pairs[run_starts]], phrase_ends[1][pairs[run_starts]], length
        )
        matches[pairs] = (
            suffix_lengths[pairs] + np.repeat(lcp_lengths, run_lengths) >= length
        )

        # Distinct phrase suffixes diverge before either ends, so they can match only if both are longer than `length`.
        pairs = np.flatnonzero(
            ~same_rank
            & (
                np.minimum(suffix_lengths, phrase_ends[1] - right) + self._overlap
                > length
            )
        )
        matches[pairs] = (
            self._common_prefix(left[pairs], right[pairs], length) >= length
        )
        return matches

    def _phrase_suffix_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._dictionary_ranks[
            positions + self._into_dictionary[self._phrase_at[positions]]
        ]

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        windows = sliding_window_view(
            np.concatenate((self._text, np.zeros(limit + 1, np.uint8))), limit + 1
        )
        lengths = np.empty(len(left), np.int64)
        batch_size = max(1, _COMPARED_BYTES // limit)
        for start in range(0, len(left), batch_size):
            mismatches = (
                windows[left[start : start + batch_size]]
                != windows[right[start : start + batch_size]]
            )
            mismatches[:, limit] = True
            lengths[start : start + batch_size] = mismatches.argmax(axis=1)
        return lengths


def suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Equal suffixes of different strings share a rank.

    ``keys`` must order the suffixes by their first ``depth`` symbols and distinguish suffixes that end there from
    longer ones. ``suffix_lengths`` holds each suffix's length. Each pass sorts only the suffixes that are still tied.
    """
    ranks = np.empty(len(keys), np.int64)
    tied = rank_slots = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        run_starts, run_lengths = find_runs(flag_run_starts(keys[order]))
        ranks[tied] = np.repeat(rank_slots[run_starts], run_lengths)
        unresolved = np.flatnonzero(
            np.repeat(
                (run_lengths > 1) & (suffix_lengths[tied[run_starts]] > depth),
                run_lengths,
            )
        )
        tied = tied[unresolved]
        rank_slots = rank_slots[unresolved]
        keys = ranks[tied] << 32 | ranks[tied + depth]
        depth *= 2
    return ranks


def _dictionary_suffix_ranks(dictionary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank the suffixes of all phrases. The initial sort key encodes the first seven bytes and whether more follow."""
    positions = np.arange(len(dictionary))
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - positions
    keys = pack_byte_prefixes(
        dictionary, positions, np.minimum(suffix_lengths, 7)
    ) | np.minimum(suffix_lengths, 8).astype(np.uint64)
    return suffix_ranks(keys, suffix_lengths, depth=7)
