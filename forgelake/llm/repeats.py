"""Exact substring deduplication of a corpus, using suffix arrays over prefix-free parses.

A window is a fixed number of consecutive bytes or words in one text. Identical windows are adjacent in suffix order,
but no single task can sort a whole corpus, so windows are first partitioned to keep identical ones together:

1. A window's anchor (minimizer) is the minimum hash of its short substrings. Consecutive windows with the same anchor
   form a segment. A segment whose anchor is unique in the corpus has no duplicates, so its text is never shuffled.
2. The remaining segments are shuffled by anchor. Text that shares anchors is highly repetitive, so its prefix-free
   parse is small. Each task sorts its windows into suffix order and flags those that match an adjacent window.
3. Segments with a skewed anchor are salted across many tasks. Each of these tasks also emits a digest per distinct
   window, and a merge tree of shuffles with bounded fan-in finds the digests emitted by more than one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from forgelake.functions.text import bind_variable
from forgelake.llm.arrays import (
    as_binary,
    as_lists,
    to_ragged_bytes,
    flag_run_starts,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    rolling_hashes,
    row_sums,
    find_runs,
    mix64,
)
from forgelake.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    map_batches,
    map_groups,
    make_text_udf,
    settle,
    split_text_batches,
    wrap_documents,
)
from forgelake.llm.prefix_free import PrefixFreeParse
from forgelake.llm.words import word_byte_mask, word_bounds, word_hashes
from forgelake.operators.grouping import summarize
from forgelake.storage.staging import staging

_ANCHOR_BATCH_UNITS = 1 << 17
_SEGMENT_WINDOWS = 1 << 13
_DIGESTS_PER_BUCKET = 1 << 13

# Confirmed duplicate spans have a null bucket. Bucketed spans are single windows from one part of a salted anchor.
_SPAN_TYPE = f"struct<key: {DOCUMENT_KEY_TYPE}, start: int, end: int, digest: binary, part: bigint>"
_FINDINGS_SCHEMA = f"bucket long, spans array<{_SPAN_TYPE}>"
_REMOVAL_SCHEMA = (
    "n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
)


class _ByteUnits:
    """A batch of texts as a ragged array of bytes, for windows whose width is measured in bytes."""

    anchor_units, code_bytes = 64, 1

    def __init__(self, texts: pa.Array):
        self._data, self.offsets = to_ragged_bytes(texts)

    def values(self) -> np.ndarray:
        """Return one numeric value per unit, consistent across tasks."""
        return self._data

    def codes(self) -> np.ndarray:
        """Encode each unit as ``code_bytes`` bytes that uniquely identify its value within this batch."""
        return self._data

    def bounds(
        self, rows: np.ndarray, unit_starts: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of units, relative to its own text."""
        starts = unit_starts - self.offsets[rows]
        return starts, starts + counts

    def digests(self, unit_starts: np.ndarray, width: int) -> list[bytes]:
        """Return one digest per window, consistent across tasks."""
        raw = self._data.tobytes()
        return [
            xxh3_128_digest(raw[start : start + width])
            for start in unit_starts.tolist()
        ]


class _WordUnits:
    """Like :class:`_ByteUnits`, but with words as units. Whitespace between words is ignored in comparisons."""

    anchor_units, code_bytes = 10, 4

    def __init__(self, texts: pa.Array):
        self._data, self._text_offsets = to_ragged_bytes(texts)
        self._starts, self._ends = word_bounds(self._data, self._text_offsets)
        self.offsets = np.searchsorted(self._starts, self._text_offsets)

    def values(self) -> np.ndarray:
        return word_hashes(self._data, self._text_offsets)[0]

    def codes(self) -> np.ndarray:
        return (
            as_binary(*self._spaced)
            .dictionary_encode()
            .indices.to_numpy()
            .astype("<u4")
            .view(np.uint8)
        )

    def bounds(
        self, rows: np.ndarray, unit_starts: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        base_offsets = self._text_offsets[rows]
        return (
            self._starts[unit_starts] - base_offsets,
            self._ends[unit_starts + counts - 1] - base_offsets,
        )

    def digests(self, unit_starts: np.ndarray, width: int) -> list[bytes]:
        data, offsets = self._spaced
        raw = data.tobytes()
        starts = offsets[unit_starts].tolist()
        ends = offsets[unit_starts + width].tolist()
        return [xxh3_128_digest(raw[start:end]) for start, end in zip(starts, ends)]

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words as a ragged byte array, each followed by a single space."""
        lengths = self._ends - self._starts
        return np.insert(
            self._data[word_byte_mask(self._data)], np.cumsum(lengths), 0x20
        ), lengths_to_offsets(lengths + 1)


_Unit = type[_ByteUnits] | type[_WordUnits]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    group_bytes: int = 1 << 18,
    fan_in: int = 1024,
    min_words: int | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    If ``min_words`` is set, duplicate sequences of that many words are also removed, regardless of byte length or
    whitespace, from the start of the first word to the end of the last. Duplicate sequences of ``passage_words``
    words are detected the same way but only measured: ``n_passage_bytes`` counts the bytes they cover.

    Adds the text's ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept`` bytes, which may contain partial
    characters. All occurrences are removed, including the first, so no tie-breaking is needed. Matches may overlap
    but never cross document boundaries. The text for each anchor is sorted in parts of about ``group_bytes`` bytes,
    and ``fan_in`` parts are compared at a time.

    Null text is treated as empty, and text too short to match is unchanged. Long texts are spread across tasks.
    Duplicate rows match each other, and null or duplicate ids do not affect the result. Empty input returns no rows.
    """
    widths = (
        {_ByteUnits: min_bytes}
        if min_words is None
        else {_WordUnits: min_words, _ByteUnits: min_bytes}
    )
    if min(*widths.values(), fan_in) < 2:
        raise ValueError("min_words, min_bytes and fan_in must be at least 2")
    search_specs = [(*spec, True) for spec in widths.items()]
    if passage_words is not None:
        if passage_words < 2:
            raise ValueError("passage_words must be at least 2")
        search_specs.insert(0, (_WordUnits, passage_words, False))

    def find_spans(unit: _Unit, width: int, should_remove: bool) -> DataFrame:
        return _find_repeats(documents, unit, width, group_bytes, fan_in).withColumn(
            "is_cut", lit(should_remove)
        )

    spans = summarize(
        reduce(DataFrame.union, (find_spans(*spec) for spec in search_specs)),
        ["key"],
        spans="collect_set(if(is_cut, struct(start, end), NULL))",
        covered=_bytes_covered("collect_set(if(is_cut, NULL, struct(start, end)))"),
    )
    joined = wrap_documents(documents).join(spans.hint("shuffle_hash"), "key", "left")
    metric_cols = (
        [] if passage_words is None else [expr("nvl(covered, 0) AS n_passage_bytes")]
    )
    deduped = joined.select(
        "row",
        inline(
            array(make_text_udf(_remove_spans, _REMOVAL_SCHEMA)("row.text", "spans"))
        ),
        *metric_cols,
    )
    added_cols = deduped.columns[1:]
    return deduped.select(
        *(col("row")[name].alias(name) for name in documents.drop(*added_cols).columns),
        *added_cols,
    )


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove duplicate substrings from ``text``, dropping partial characters and documents that become blank."""
    originals = documents.select("doc_id", "text", struct("*").alias("original"))
    deduped = remove_repeats(originals, min_bytes, min_words=min_words)
    text = when(
        size("removed") > 0, make_text_udf(_decode, "text string")("kept")["text"]
    ).otherwise(col("text"))
    rewritten = deduped.select(
        "removed", explode(array(col("original").withField("text", text))).alias("row")
    )
    return rewritten.filter(
        (size("removed") == 0) | col("row.text").rlike(r"\S")
    ).select("row.*")


def _find_repeats(
    documents: DataFrame, unit: _Unit, width: int, group_bytes: int, fan_in: int
) -> DataFrame:
    """Return ``[start, end)`` byte ranges per document ``key`` that together cover all duplicate windows."""
    texts = documents.select(document_key().alias("key"), col("text").cast("binary"))
    segment_schema = (
        f"key {DOCUMENT_KEY_TYPE}, start int, length int, anchor long, occurrences int"
    )

    with staging(documents.sparkSession) as stage:
        segments = stage(
            map_batches(texts, partial(_iter_segments, unit, width), segment_schema)
        )
        anchors = summarize(
            segments,
            ["anchor"],
            seen="sum(occurrences)",
            parts=f"sum(length) div {group_bytes} + 1",
        )
        candidates = segments.join(anchors.filter("seen > 1"), "anchor").selectExpr(
            "key",
            "start",
            "length",
            "anchor",
            "if(parts > 1, pmod(xxhash64(key, start), parts), -1) AS part",
        )
        # Exact duplicate rows would all get the same salt. Cap them at two copies, enough to detect a match.
        capped = settle(
            summarize(candidates, candidates.columns, copies="int(least(count(*), 2))"),
            stage,
        )
        # Lengths are in bytes, so word windows are overcounted, which only makes their buckets smaller.
        salted_stats = capped.filter("part >= 0").selectExpr(
            "nvl(max(part), 0)", f"nvl(sum(length - {width} + 1), 0)"
        )
        max_part, num_salted_windows = salted_stats.first()
        pass_up = partial(
            _bucket_for_merge, fan_in, num_salted_windows // _DIGESTS_PER_BUCKET + 1
        )
        find_windows = partial(_find_repeated_windows, unit, width, pass_up)
        levels = [
            settle(
                map_groups(
                    _attach_segment_text(capped, texts),
                    ["group"],
                    find_windows,
                    _FINDINGS_SCHEMA,
                ),
                stage,
            )
        ]
        while max_part:
            max_part //= fan_in
            match_digests = partial(_match_digests, pass_up if max_part else None)
            unresolved = levels[-1].filter("bucket IS NOT NULL")
            levels.append(
                settle(
                    map_groups(unresolved, ["bucket"], match_digests, _FINDINGS_SCHEMA),
                    stage,
                )
            )
        spans = (
            reduce(DataFrame.union, levels)
            .filter("bucket IS NULL")
            .selectExpr("inline(spans)")
        )
        return settle(spans.select("key", "start", "end"))


def _bytes_covered(spans: str) -> str:
    """Build a SQL expression that counts the bytes in the union of an array of ranges."""
    new_bytes = "greatest(span.end - greatest(span.start, seen.reach), 0)"
    merge_expr = f"(seen, span) -> struct(seen.total + {new_bytes} AS total, greatest(seen.reach, span.end) AS reach)"
    return f"aggregate(sort_array({spans}), struct(0L AS total, 0 AS reach), {merge_expr}).total"


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's text. Joining one segment list per document avoids copying the document per segment."""
    segment_lists = summarize(
        segments,
        ["key"],
        segments="collect_list(struct(start, length, anchor, part, copies))",
    )
    # Spark copies a binary column on every reference; binding it to a variable avoids those copies.
    slice_expr = bind_variable(
        "whole",
        "text",
        "transform(segments, s -> struct(s, substring(whole, s.start + 1, s.length) AS text))",
    )
    extracted = (
        texts.join(segment_lists.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
        .selectExpr("key", f"inline({slice_expr})")
    )
    return extracted.selectExpr(
        "xxhash64(s.anchor, s.part) AS group",
        "s.part",
        "key",
        "s.start",
        "explode(array_repeat(text, s.copies)) text",
    )


def _iter_segments(
    unit: _Unit, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Yield each segment with its anchor and the number of distinct leftmost anchor positions among its windows."""
    anchor_units = min(unit.anchor_units, width // 2)
    for sub_batch in (
        batch[batch_rows]
        for batch in batches
        for batch_rows in split_text_batches(batch["text"])
    ):
        keys = sub_batch["key"]
        units = unit(sub_batch["text"])
        values = units.values()
        for rows, starts in _iter_windows(units.offsets, width):
            unit_starts = units.offsets[rows] + starts
            hashes = rolling_hashes(
                values[unit_starts[0] : unit_starts[-1] + width], anchor_units
            )
            anchor_positions = _sliding_argmin(hashes, width - anchor_units + 1)[
                unit_starts - unit_starts[0]
            ]
            anchors = hashes[anchor_positions].view(np.int64)
            is_segment_start = flag_run_starts(
                anchors, rows, starts // _SEGMENT_WINDOWS
            )
            run_starts, window_counts = find_runs(is_segment_start)
            occurrences = row_sums(
                is_segment_start | flag_run_starts(anchor_positions),
                lengths_to_offsets(window_counts),
            )
            byte_starts, byte_ends = units.bounds(
                rows[run_starts], unit_starts[run_starts], window_counts + width - 1
            )
            yield keys.take(
                rows[run_starts]
            ), byte_starts, byte_ends - byte_starts, anchors[run_starts], occurrences


def _iter_windows(
    offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's row index and start offset in bounded batches, splitting long texts at segment boundaries."""
    windows_per_text = np.maximum(np.diff(offsets) - width + 1, 0)
    chunks_per_text = -(-windows_per_text // _SEGMENT_WINDOWS)
    rows = lengths_to_row_indices(chunks_per_text)
    starts = concat_ranges(0, chunks_per_text) * _SEGMENT_WINDOWS
    counts = np.minimum(windows_per_text[rows] - starts, _SEGMENT_WINDOWS)
    for batch_start, length in zip(
        *find_runs(flag_run_starts((offsets[rows] + starts) // _ANCHOR_BATCH_UNITS))
    ):
        batch_slice = slice(batch_start, batch_start + length)
        yield np.repeat(rows[batch_slice], counts[batch_slice]), concat_ranges(
            starts[batch_slice], counts[batch_slice]
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing only the high 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _find_repeated_windows(
    unit: _Unit, width: int, pass_up: Callable, segments: pa.RecordBatch
) -> Iterator[Sequence]:
    """Find duplicate windows in ``segments`` and forward the distinct windows of salted anchors to the merge tree."""
    units = unit(segments["text"])
    offsets, stride = units.offsets, unit.code_bytes
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
    parse = PrefixFreeParse(units.codes())
    sorted_windows = parse.sort(windows * stride) // stride
    predecessors = np.empty(offsets[-1], np.int64)
    predecessors[sorted_windows[1:]] = sorted_windows[:-1]
    candidates = windows[windows != sorted_windows[0]]
    duplicates = candidates[
        parse.agree(
            candidates * stride, predecessors[candidates] * stride, width * stride
        )
    ]

    def build_spans(
        unit_starts: np.ndarray, counts: np.ndarray | int, digests: list
    ) -> pa.Array:
        rows = np.searchsorted(offsets, unit_starts, "right") - 1
        base_offsets = segments["start"].to_numpy()[rows]
        locations = [
            segments["key"].take(rows),
            *(
                bounds + base_offsets
                for bounds in units.bounds(rows, unit_starts, counts)
            ),
        ]
        fields = [
            *locations,
            pa.array(digests, pa.binary()),
            segments["part"].take(rows),
        ]
        return pa.StructArray.from_arrays(
            fields, ["key", "start", "end", "digest", "part"]
        )

    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[duplicates] = is_repeated[predecessors[duplicates]] = True
    run_starts, run_lengths = find_runs(flag_run_starts(is_repeated))
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    yield [None], as_lists(
        build_spans(run_starts, run_lengths + width - 1, [None] * len(run_starts)),
        lengths_to_offsets([len(run_starts)]),
    )

    should_forward = np.repeat(segments["part"].to_numpy() >= 0, np.diff(offsets))
    should_forward[duplicates] = False
    distinct = windows[should_forward[windows]]
    yield pass_up(build_spans(distinct, width, units.digests(distinct, width)))


def _bucket_for_merge(fan_in: int, buckets: int, windows: pa.StructArray) -> Sequence:
    """Group windows into hash buckets so that identical windows from ``fan_in`` adjacent parts are co-located."""
    *other_fields, digests, parts = windows.flatten()
    parents = parts.to_numpy() // fan_in
    bucket_ids = (
        to_ragged_bytes(digests)[0].view(np.uint64)[::2] ^ mix64(parents)
    ) % buckets
    sort_order = np.argsort(bucket_ids)
    run_starts, run_lengths = find_runs(flag_run_starts(bucket_ids[sort_order]))
    merged = pa.StructArray.from_arrays(
        [*other_fields, digests, parents], fields=list(windows.type)
    )
    return bucket_ids[sort_order[run_starts]], as_lists(
        merged.take(sort_order), lengths_to_offsets(run_lengths)
    )


def _match_digests(
    pass_up: Callable | None, findings: pa.RecordBatch
) -> Iterator[Sequence]:
    """Find windows that occur in multiple parts. Below the merge tree's root, forward one window per digest."""
    windows = findings["spans"].flatten()
    digest_ids = windows.field("digest").dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        digest_ids, return_index=True, return_counts=True
    )
    duplicates = windows.filter(counts[digest_ids] > 1)
    yield [None], as_lists(duplicates, lengths_to_offsets([len(duplicates)]))
    if pass_up:
        yield pass_up(windows.take(first_indices))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Sequence:
    data, offsets = to_ragged_bytes(texts)
    base_offsets = np.repeat(
        offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = np.zeros(len(data), bool)
    for start, end in zip(
        *(
            (field.to_numpy() + base_offsets).tolist()
            for field in spans.flatten().flatten()
        )
    ):
        is_removed[start:end] = True

    bounds = np.union1d(np.flatnonzero(flag_run_starts(is_removed)), offsets)
    removed_runs = np.flatnonzero(is_removed[bounds[:-1]])
    per_text_offsets = np.searchsorted(bounds[removed_runs], offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(per_text_offsets))
    merged_spans = pa.StructArray.from_arrays(
        [bounds[removed_runs] - base_offsets, bounds[removed_runs + 1] - base_offsets],
        ["start", "end"],
    )
    kept = as_binary(
        data[~is_removed], lengths_to_offsets(row_sums(~is_removed, offsets))
    )
    return np.diff(offsets), as_lists(merged_spans, per_text_offsets), kept


def _decode(kept: pa.Array) -> list[list[str]]:
    return [[text.decode(errors="ignore") for text in kept.to_pylist()]]
