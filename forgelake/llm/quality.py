"""Quality filters with adaptive thresholds per language and source.

Document signals are aggregated into a quantile sketch per language and source. The sketch is a histogram with
logarithmic buckets (Masson et al., "DDSketch", 2019): it has bounded size, is independent of row order, and can
be merged by adding counts. Thresholds are Tukey fences around each group's quartiles, so they drop only outliers
and accept values that are typical for a group, such as a high symbol ratio in code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from forgelake.llm.arrays import (
    as_binary,
    to_ragged_bytes,
    lengths_to_row_indices,
    row_sums,
    mix64,
)
from forgelake.llm.frames import make_text_udf, settle, expand_struct
from forgelake.llm.words import word_byte_mask, shingle_hashes, word_hashes
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Base rule: reject texts that are too short or too repetitive, regardless of language and source.
_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5

# Ratio between consecutive bucket upper bounds. The first bucket holds all values up to _MIN_BUCKET_VALUE.
_BUCKET_GROWTH_FACTOR = 1.02
_MIN_BUCKET_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of two counts.

    ``min_spread`` is a floor on the interquartile range (IQR), since many signals are nearly constant.
    """

    name: str
    ratio: str
    min_spread: float
    low_is_bad: bool = False
    high_is_bad: bool = True


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.6, low_is_bad=True),
    Signal("symbols", "n_symbols / n_words", 0.05),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    Signal(
        "letters", "n_letters / word_chars", 0.1, low_is_bad=True, high_is_bad=False
    ),
    Signal("capitals", "n_capitals / word_chars", 0.1),
)


def evaluate_quality(
    documents: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return each document's id, group and counts, along with ``base_failed``, ``failed_signals`` and ``kept``.

    A null language or source forms a separate group. A null or empty text has counts of 0 and fails the base rule;
    long texts are measured in full. A value equal to a threshold passes. Duplicate rows are counted and evaluated
    separately. Empty input produces no rows.
    """
    text_stats = settle(
        compute_text_stats(documents.select("doc_id", "text", *GROUP_COLUMNS)).drop(
            "text"
        )
    )
    sketch = settle(sketch_signals(text_stats, signals))
    return apply_thresholds(
        text_stats,
        settle(fit_thresholds(sketch, signals, iqr_multiplier, min_documents)),
        signals,
    )


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and the ``base_failed`` flag for each text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once in
    the text. Every non-ASCII character counts as a letter.
    """
    counts = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )("text")
    return expand_struct(documents, counts).withColumn(
        "base_failed", expr(_BASE_FAILED)
    )


def sketch_signals(
    text_stats: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Count the ``documents`` that pass the base rule per group, ``signal`` and ``bucket``."""
    stack_args = ", ".join(
        f"'{signal.name}', double({signal.ratio})" for signal in signals
    )
    signal_values = text_stats.where("NOT base_failed").selectExpr(
        *GROUP_COLUMNS, f"stack({len(signals)}, {stack_args}) AS (signal, x)"
    )
    bucket_expr = f"ceil(log({_BUCKET_GROWTH_FACTOR}D, greatest(x / {_MIN_BUCKET_VALUE}D, 1))) AS bucket"
    return summarize(
        signal_values, [*GROUP_COLUMNS, "signal", bucket_expr], documents="count(*)"
    )


def merge_sketches(
    *sketches: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Merge sketches from several parts of a corpus, or roll up fine-grained groups into coarser ones."""
    return summarize(
        reduce(DataFrame.unionByName, sketches),
        [*by, "signal", "bucket"],
        documents="sum(documents)",
    )


def estimate_quartiles(
    sketch: DataFrame, by: Sequence[str] = GROUP_COLUMNS
) -> DataFrame:
    """Return ``documents``, ``q1`` and ``q3`` per group and signal. Quartiles are overestimated by at most 2 percent."""
    group_keys = [*by, "signal"]
    cumulative_counts = merge_sketches(sketch, by=by).selectExpr(
        "*",
        f"sum(documents) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY bucket) AS so_far",
        f"sum(documents) OVER (PARTITION BY {', '.join(group_keys)}) AS total",
    )

    def build_quantile_expr(quantile: float) -> str:
        return f"{_MIN_BUCKET_VALUE}D * pow({_BUCKET_GROWTH_FACTOR}D, min(if(so_far >= {quantile} * total, bucket, NULL)))"

    return summarize(
        cumulative_counts,
        group_keys,
        documents="sum(documents)",
        q1=build_quantile_expr(0.25),
        q3=build_quantile_expr(0.75),
    )


def fit_thresholds(
    sketch: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return one row per group with ``<name>_min`` and ``<name>_max`` thresholds for each signal.

    Thresholds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_documents`` falls back to the merged sketch for its language, and then to that of the whole corpus.
    """
    levels = {"own": GROUP_COLUMNS, "language": GROUP_COLUMNS[:1], "corpus": ()}
    group_signals = sketch.select(*GROUP_COLUMNS, "signal").distinct()
    for level, by in levels.items():
        quartiles = estimate_quartiles(sketch, by).where(
            col("documents") >= (min_documents if by else 0)
        )
        level_quartiles = quartiles.selectExpr(
            *by, "signal", f"struct(q1, q3) AS {level}"
        )
        group_signals = join_null_safe(
            group_signals, level_quartiles, [*by, "signal"], "left"
        )
    resolved_quartiles = group_signals.selectExpr(
        *GROUP_COLUMNS, "signal", f"inline(array(coalesce({', '.join(levels)})))"
    )

    threshold_exprs = {}
    for signal in signals:
        margin = f"{iqr_multiplier}D * greatest(q3 - q1, {signal.min_spread}D)"
        signal_filter = f"signal = '{signal.name}'"
        threshold_exprs[f"{signal.name}_min"] = (
            f"max(if({signal_filter} AND {signal.low_is_bad}, q1 - {margin}, NULL))"
        )
        threshold_exprs[f"{signal.name}_max"] = (
            f"max(if({signal_filter} AND {signal.high_is_bad}, q3 + {margin}, NULL))"
        )
    return summarize(resolved_quartiles, GROUP_COLUMNS, **threshold_exprs)


def apply_thresholds(
    text_stats: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Evaluate each document against its group's thresholds. If a group has none, only the base rule applies."""
    check_exprs = ", ".join(
        f"if({signal.ratio} NOT BETWEEN {signal.name}_min AND {signal.name}_max, '{signal.name}', NULL)"
        for signal in signals
    )
    columns = ["doc_id", *GROUP_COLUMNS, *COUNT_COLUMNS, "base_failed"]
    evaluated = join_null_safe(
        text_stats.select(*columns), thresholds, GROUP_COLUMNS, "left"
    ).selectExpr(
        *columns,
        f"if(base_failed, array(), array_compact(array({check_exprs}))) AS failed_signals",
    )
    return evaluated.selectExpr(
        "*", "NOT base_failed AND size(failed_signals) = 0 AS kept"
    )


def _compute_text_counts(texts: pa.Array) -> list:
    data, offsets = to_ragged_bytes(texts)
    words, word_offsets = word_hashes(data, offsets)
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in as_binary(data, offsets).to_pylist()
    ]
    is_uppercase = (data >= ord("A")) & (data <= ord("Z"))
    return [
        np.diff(word_offsets),
        row_sums(word_byte_mask(data) & ((data & 0xC0) != 0x80), offsets),
        row_sums(
            reduce(np.logical_or, (data == symbol for symbol in _SYMBOLS)), offsets
        ),
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        row_sums(_flag_repeated_windows(words, word_offsets), word_offsets),
        [len(lines) for lines in lines_per_doc],
        row_sums(
            is_uppercase | (data >= ord("a")) & (data <= ord("z")) | (data >= 0xC0),
            offsets,
        ),
        row_sums(is_uppercase, offsets),
    ]


def _flag_repeated_windows(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_hashes, window_starts = shingle_hashes(words, offsets, _WINDOW_WORDS)
    per_doc_hashes = window_hashes ^ mix64(
        lengths_to_row_indices(np.diff(offsets))[window_starts]
    )
    repeated_starts = window_starts[
        pd.Series(per_doc_hashes).duplicated(keep=False).to_numpy()
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_repeated
