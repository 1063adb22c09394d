"""Language identification with a bidirectional gated recurrent network over bytes.

The network is trained on excerpts of a bounded sample of labelled documents. Tasks then run it over whole
texts, window by window. It labels every byte, and a document's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from forgelake.llm.arrays import (
    as_lists,
    to_ragged_bytes,
    flag_run_starts,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from forgelake.llm.frames import make_text_udf, expand_struct
from forgelake.llm.recurrent import PADDING, ByteNetwork

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 512
_TRAINING_WINDOW_BYTES = 64
_TRAINING_WINDOWS = 96
_WINDOW_BYTES = 128
_WINDOW_BATCH_SIZE = 2048
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` and their ``network``. A model that learned none calls every text undetermined."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability as ``score``, and the ``lang_probabilities`` of all languages.

        Only the text is read, all of it however long. A null or empty text, or one without a letter, is ``und``
        with a score of 0. On a tie the first language in code point order wins. Rows are independent, so repeated
        rows stay, and nothing is shuffled.
        """
        fields = "lang_pred string, score double, lang_probabilities array<double>"
        return expand_struct(
            documents, make_text_udf(self._predict, fields, _BATCH_BYTES)("text")
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5
    ) -> DataFrame:
        """Drop documents without a letter, and those in which no language reaches ``min_score``.

        A model without languages cannot judge the second, and drops only the first.
        """
        if not self.languages:
            return documents.filter(col("text").rlike(_LETTER))
        judged = self.identify(documents.select("text", struct("*").alias("row")))
        return judged.filter((col("score") > 0) & (col("score") >= min_score)).select(
            "row.*"
        )

    def label_bytes(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_spans``, the labels before pooling, which show where a text changes its language.

        A span is a maximal run of bytes, from ``start`` to before ``end``, with the same likeliest ``lang``. The spans
        cover the whole text. A text that :meth:`identify` calls undetermined has none.
        """
        fields = "lang_spans array<struct<start: int, end: int, lang: string>>"
        return expand_struct(
            documents, make_text_udf(self._spans, fields, _BATCH_BYTES)("text")
        )

    def _run_network(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some windows at a time: their texts, and the probabilities by position, language and window."""
        data, offsets = to_ragged_bytes(texts)
        judged = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        counts = -(-np.diff(offsets) // _WINDOW_BYTES) * (judged & bool(self.languages))
        owners = lengths_to_row_indices(counts)
        starts = offsets[owners] + _WINDOW_BYTES * concat_ranges(0, counts)
        for first in range(0, len(owners), _WINDOW_BATCH_SIZE):
            some = slice(first, first + _WINDOW_BATCH_SIZE)
            symbols = _extract_windows(
                data, starts[some], offsets[owners[some] + 1], _WINDOW_BYTES
            )
            by_byte = self.network.probabilities(symbols)
            by_byte *= (symbols != PADDING)[:, None]
            yield owners[some], by_byte

    def _spans(self, texts: pa.Array) -> Sequence:
        labelled = [np.empty(0, np.int16)]
        lengths = np.zeros(len(texts), np.int64)
        for owners, by_byte in self._run_network(texts):
            in_text = by_byte.any(axis=1).T
            labelled.append(by_byte.argmax(axis=1).T[in_text].astype(np.int16))
            np.add.at(lengths, owners, in_text.sum(axis=1))
        labels = np.concatenate(labelled)
        offsets = lengths_to_offsets(lengths)
        borders = np.union1d(np.flatnonzero(flag_run_starts(labels)), offsets)
        span_offsets = np.searchsorted(borders, offsets)
        shifts = np.repeat(offsets[:-1], np.diff(span_offsets))
        names = pa.array(self.languages, pa.string()).take(labels[borders[:-1]])
        columns = [borders[:-1] - shifts, borders[1:] - shifts, names]
        return [
            as_lists(
                pa.StructArray.from_arrays(columns, ["start", "end", "lang"]),
                span_offsets,
            )
        ]

    def _predict(self, texts: pa.Array) -> Sequence:
        sums = np.zeros((len(texts), len(self.languages)))
        for owners, by_byte in self._run_network(texts):
            np.add.at(sums, owners, by_byte.sum(axis=0).T)
        pooled = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        with_none = np.column_stack((np.zeros(len(texts)), pooled))
        predicted = pa.array([UNDETERMINED, *self.languages]).take(
            with_none.argmax(axis=1)
        )
        return (
            predicted,
            with_none.max(axis=1),
            as_lists(pooled.ravel(), np.arange(len(texts) + 1) * pooled.shape[1]),
        )


def train_language_model(
    documents: DataFrame,
    sample_size: int = 4000,
    hidden: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Learn the values of ``lang`` from an excerpt of each of at most ``sample_size`` documents.

    Languages have equal shares of the sample and of the training steps. Rows with a null ``lang`` or without a
    letter teach nothing. The same rows and seed give the same model under any partitioning.
    """
    sample = _sample_excerpts(documents, sample_size, seed)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    generator = np.random.default_rng(seed)
    network = ByteNetwork.random(hidden, len(languages), generator)
    if len(languages) > 1:
        network.train(
            _training_batches(sample["excerpt"].combine_chunks(), labels, generator),
            steps,
            rate=0.05,
        )
    return LanguageModel(tuple(languages), network)


def _sample_excerpts(documents: DataFrame, sample_size: int, seed: int) -> pa.Table:
    labelled = (
        documents.select("doc_id", "text", "lang")
        .filter("lang IS NOT NULL")
        .filter(col("text").rlike(_LETTER))
    )
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    sizes = broadcast(
        documents.sparkSession.createDataFrame(counts, "lang string, count long")
    )
    # A uniform draw times the size of its language estimates the document's rank in a shuffle of that language.
    drawn = labelled.join(sizes, "lang").selectExpr(
        "lang",
        f"shiftrightunsigned(xxhash64(doc_id, text, {seed}), 11) / {1 << 53} * count AS rank",
        f"substring(text, 1 + pmod(hash(text), greatest(length(text) - {_EXCERPT_CHARACTERS}, 1)),"
        f" {_EXCERPT_CHARACTERS}) AS excerpt",
    )
    share = sample_size / max(len(counts), 1)
    return (
        drawn.filter(col("rank") < share)
        .orderBy("rank", "lang")
        .limit(sample_size)
        .toArrow()
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, generator: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = to_ragged_bytes(excerpts)
    chances = 1 / np.bincount(labels)[labels]
    while True:
        rows = generator.choice(
            len(labels), _TRAINING_WINDOWS, p=chances / chances.sum()
        )
        ends = offsets[rows + 1]
        starts = generator.integers(
            offsets[rows], np.maximum(ends - _TRAINING_WINDOW_BYTES, offsets[rows]) + 1
        )
        yield _extract_windows(data, starts, ends, _TRAINING_WINDOW_BYTES), labels[rows]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """The symbols of windows by position and window, padded where a text ends."""
    places = starts + np.arange(width)[:, None]
    return np.where(places < ends, data.take(places, mode="clip"), np.intp(PADDING))
