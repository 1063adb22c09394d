"""Byte-level BPE tokenization and token counting, using vectorized, rank-synchronous merges.

A batch of texts is split into pre-tokens, which are deduplicated into a ragged array of symbols. Each iteration
merges the lowest-ranked pair of every pre-token at once and drops pre-tokens with nothing left to merge from the
active set. The remaining symbols are the tokens.

A row needs one iteration per merge rank it uses, so a very long word would need thousands of full passes. To avoid
this, rows are also split between bytes that no merge rule joins, which does not change the resulting tokens.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from forgelake.llm.arrays import (
    as_binary,
    to_ragged_bytes,
    flag_run_starts,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    find_runs,
)
from forgelake.llm.frames import make_text_udf, expand_struct

# Larger batches have a higher share of duplicate pre-tokens, which are encoded only once.
TOKEN_BATCH_BYTES = 1 << 22
_ROWS_PER_MERGE = 1 << 14

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def vocabulary_path(
    directory: str | None = None, name: str = "byte_bpe_50k.json"
) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(documents: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, with token counts matching the ``tokenizers`` library.

    No BOS or EOS token is added, and a special token's literal string counts as one token. Both counts are 0 for null
    or empty text, and long text is not truncated. Rows are processed independently, so duplicates are preserved and
    no shuffle is needed.
    """
    encoder = BytePairEncoder(vocab_path)
    return expand_struct(
        documents,
        make_text_udf(encoder.count, "n_bytes long, n_tokens long", TOKEN_BATCH_BYTES)(
            "text"
        ),
    )


class BytePairEncoder:
    """BPE encoder for a ``tokenizers`` JSON file. It is serialized with tasks, so executors don't need the file."""

    def __init__(self, vocab_path: str | Path):
        config = json.loads(Path(vocab_path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{vocab_path} is not a plain byte-level BPE vocabulary")
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[character] for character in _byte_alphabet()], np.int32
        )
        self._joinable = _mergeable_byte_pairs(merges)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._splitter = _PreTokenizer(list(self._special_ids))

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        data, offsets = to_ragged_bytes(texts)
        _, lengths, pretokens, pretoken_offsets = self._encode_distinct(data, offsets)
        return np.diff(offsets), row_sums(lengths[pretokens], pretoken_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array with one row per text."""
        ids, lengths, pretokens, pretoken_offsets = self._encode_distinct(
            *to_ragged_bytes(texts)
        )
        counts = lengths[pretokens]
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[pretokens], counts)],
            lengths_to_offsets(counts)[pretoken_offsets],
        )

    def _encode_distinct(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return token ids and counts per distinct pre-token, then the texts as a ragged array of pre-token indices."""
        bounds = self._splitter.bounds(data, offsets)
        pretokens = as_binary(data, bounds).dictionary_encode()
        pretoken_bytes, starts = to_ragged_bytes(pretokens.dictionary)
        symbols = self._byte_ids[pretoken_bytes]
        row_offsets = np.union1d(
            starts,
            np.flatnonzero(~self._joinable[pretoken_bytes[:-1], pretoken_bytes[1:]])
            + 1,
        )
        for batch_start in range(0, len(row_offsets) - 1, _ROWS_PER_MERGE):
            batch_offsets = row_offsets[batch_start : batch_start + _ROWS_PER_MERGE + 1]
            self._merge(
                symbols[batch_offsets[0] : batch_offsets[-1]], np.diff(batch_offsets)
            )
        for special_token, special_id in self._special_ids.items():
            if (index := pretokens.dictionary.index(special_token).as_py()) >= 0:
                symbols[starts[index] : starts[index + 1]] = -1
                symbols[starts[index]] = special_id
        is_token = symbols >= 0
        pretoken_indices = pretokens.indices.to_numpy()
        return (
            symbols[is_token],
            row_sums(is_token, starts),
            pretoken_indices,
            np.searchsorted(bounds, offsets),
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply BPE merges to each row in place. The merged token replaces the left symbol; the right is set to -1."""
        no_merge_rank = len(self._pairs)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = np.append(
            self._ranks(symbols[:-1], symbols[1:]), np.int32(no_merge_rank)
        )
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < no_merge_rank
            target_ranks = np.repeat(np.where(is_active, min_ranks, -1), lengths)
            pair_starts = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            symbols[positions[pair_starts]] = self._merged_ids[ranks[pair_starts]]
            symbols[positions[pair_starts + 1]] = -1

            keep_mask = target_ranks >= 0
            keep_mask[pair_starts + 1] = False
            ranks[pair_starts] = -1
            keep_indices = np.flatnonzero(keep_mask)
            positions = positions[keep_indices]
            ranks = ranks[keep_indices]
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                is_active
            ]

            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate((merged - 1, merged))
            ranks[stale] = self._ranks(
                symbols[positions[stale]],
                symbols[positions.take(stale + 1, mode="clip")],
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks < 0, len(self._pairs), ranks).astype(np.int32)


class _PreTokenizer:
    """Splits texts into special tokens, contractions, and same-class character runs with an optional leading space."""

    def __init__(self, special_tokens: list[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._ascii_classes = bytes(_class_of(chr(code)) for code in range(128)).ljust(
            256, bytes([_UNSEEN])
        )
        self._wide_classes: dict[bytes, int] = {}

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-token boundaries."""
        raw = data.tobytes()
        special_spans = np.array(
            [match.span() for match in self._special.finditer(raw)], np.int64
        ).reshape(-1, 2)
        special_spans = special_spans[_within_rows(special_spans, offsets)]
        hard_boundaries = np.union1d(offsets, special_spans)
        classes = self._classes(data, raw)
        is_boundary = np.append(flag_run_starts(classes), True)
        is_boundary[hard_boundaries] = False

        # Split off the last whitespace character before a word, and attach it to the word if it is a space.
        after_space = np.flatnonzero(is_boundary[1:] & (classes == _SPACE)) + 1
        last_space = after_space - 1
        is_boundary[after_space] = data[last_space] != 0x20
        while (is_continuation_byte := (data[last_space] & 0xC0) == 0x80).any():
            last_space = last_space - is_continuation_byte
        is_boundary[last_space] = True
        is_boundary[hard_boundaries] = True

        contractions = np.array(
            [match.span() for match in _CONTRACTION.finditer(raw)], np.int64
        ).reshape(-1, 2)
        contractions = contractions[
            is_boundary[contractions[:, 0]]
            & _within_rows(contractions, hard_boundaries)
        ]
        for starts, ends in (contractions.T, special_spans.T):
            is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
            is_boundary[ends] = True
        return np.flatnonzero(is_boundary)

    def _classes(self, data: np.ndarray, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(raw.translate(self._ascii_classes), np.uint8).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        starts, lengths = find_runs(
            (data[non_ascii] >= 0xC0)
            | flag_run_starts(non_ascii - np.arange(len(non_ascii)))
        )
        characters = as_binary(
            data[non_ascii], np.append(starts, len(non_ascii))
        ).dictionary_encode()
        distinct_chars = characters.dictionary.to_pylist()
        for character in set(distinct_chars) - self._wide_classes.keys():
            self._wide_classes[character] = _class_of(
                character.decode(errors="replace")
            )
        class_lookup = np.array(
            [self._wide_classes[character] for character in distinct_chars], np.uint8
        )
        classes[non_ascii] = np.repeat(
            class_lookup[characters.indices.to_numpy()], lengths
        )
        return classes


def _class_of(character: str) -> int:
    """Classify a character by probing ``tokenizers``, since its Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(split(sample + character)) == 1
        ),
        _SPACE,
    )


def _within_rows(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return spans[:, 1] <= offsets[np.searchsorted(offsets, spans[:, 0], "right")]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    _, lengths = find_runs(flag_run_starts(pair_starts - np.arange(len(pair_starts))))
    return (
        pair_starts
        if len(lengths) == len(pair_starts)
        else pair_starts[concat_ranges(0, lengths) & 1 == 0]
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: printable bytes map to themselves, the rest to code points from 256 up."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _mergeable_byte_pairs(merges: list[list[str]]) -> np.ndarray:
    """Build a 256x256 lookup table of the adjacent byte pairs that at least one merge rule joins."""
    char_to_byte = {character: byte for byte, character in enumerate(_byte_alphabet())}
    mergeable = np.zeros((256, 256), bool)
    for left, right in merges:
        mergeable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return mergeable


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
