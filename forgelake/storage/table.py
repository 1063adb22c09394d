"""Keyed Parquet tables with atomic commits.

Spark cannot merge into plain Parquet, and overwriting a folder in place exposes partial partitions to readers.
So each write goes to a new folder, ``data/write_id=<id>/<day column>=<day>``, and a small numbered
manifest in ``_versions`` then lists the partition folders, or segments, that make up the table. A job that
stops before publishing its manifest leaves the table unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date, trunc
from pyspark.sql.types import StringType, StructField, StructType

from forgelake.days import collect_distinct_days
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import (
    filter_by_keys,
    join_null_safe,
    null_safe_key_condition,
)
from forgelake.operators.merge import MergeCondition, filter_upsert_rows
from forgelake.session import concurrently
from forgelake.sources.exports import empty_dataframe
from forgelake.storage.files import Folder
from forgelake.storage.lease import WriterActiveError, single_writer
from forgelake.storage.staging import cached

WRITE_ID = "write_id"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Spark estimates key size from compressed file size, and would broadcast far larger batches through the driver.
_MAX_BROADCAST_KEYS = 5_000
# Deleted rows are tracked in bitmasks, each covering 64 consecutive rows of a file.
_MAX_BROADCAST_MASKS = 500_000
# A rewrite compacts files below this size, which requires a shuffle. Larger files are copied without one.
_LARGE_FILE_BYTES = 1024 * 1024
# If the new rows need no shuffle, compacting a day is only worth one when it has more files than this.
_FILES_PER_DAY_THRESHOLD = 8

# Metadata that a job commits atomically with its data, such as its progress.
ProgressMarkers = Mapping[str, int | str]
Days = Iterable[date | str | None]


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version first. Nothing was committed, so the write can be retried."""


class SchemaMismatchError(ValueError):
    """A column is missing or has an unexpected type."""


@dataclass(frozen=True)
class TableLayout:
    """A table's key, partitioning and sort order.

    ``day`` is the date partition column. If ``day_of`` is set, it is derived from that timestamp column,
    and truncated to the month if ``monthly``. ``key_fixes_day`` declares that a key never moves to
    another partition, which enables partition pruning in upserts. Files may be ``sorted_by`` a
    column, so that filters on it skip most Parquet pages.
    """

    key: tuple[str, ...] = ()
    day: str | None = None
    day_of: str | None = None
    key_fixes_day: bool = False
    monthly: bool = False
    sorted_by: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    segments: tuple[str, ...] = ()
    marks: ProgressMarkers = field(default_factory=dict)
    published_at: float = 0.0

    def segments_of(self, days: Days) -> list[str]:
        """Return the segments for the given days."""
        partition_values = {None if day is None else str(day) for day in days}
        return [
            segment
            for segment in self.segments
            if segment_day(segment) in partition_values
        ]


class Table:
    """A versioned table at ``path``. The first write creates it; later writes can add columns but not drop them.

    ``may_publish`` is a pre-commit hook that can abort a write by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        may_publish: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.data = Folder(spark, f"{self.path}/data")
        self._may_publish = may_publish
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._last_seen = 0
        self._held: list[Callable[[], None]] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table using its stored layout."""
        versions = Folder(spark, f"{path}/_versions")
        version_files = versions.children()
        if not version_files:
            raise FileNotFoundError(f"there is no table at {path}")
        layout = versions.read_json(version_files[-1])["layout"]
        return cls(spark, path, TableLayout(**{**layout, "key": tuple(layout["key"])}))

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 is the table before its first write."""
        if number is None:
            number = self._newest_number()
        if number == 0:
            return TableVersion()
        manifest = self._versions.read_json(_format_version_filename(number))
        schema = StructType.fromJson(manifest["schema"])
        return TableVersion(
            number,
            schema,
            tuple(manifest["segments"]),
            manifest["marks"],
            manifest["published_at"],
        )

    def versions(self) -> DataFrame:
        """Return the version history, with ``number``, ``published_at`` and ``segments`` columns.

        If a version's manifest is empty or missing, only ``number`` is set. A malformed manifest fails the job.
        """
        manifest_schema = "published_at double, segments array<string>"
        latest_number = self._newest_number()
        if not latest_number:
            return empty_dataframe(self.spark, f"number bigint, {manifest_schema}")
        manifests = self.spark.read.json(
            f"{self._versions.path}/*.json", manifest_schema, mode="FAILFAST"
        )
        history = manifests.selectExpr(
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS number", "*"
        )
        return (
            self.spark.range(1, latest_number + 1)
            .toDF("number")
            .join(history, "number", "left")
        )

    def is_empty(self) -> bool:
        """Return whether the table has no data files, using only metadata."""
        return not self.version().segments

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        version = self._existing_version()
        return self.scan(version.schema, version.segments)

    def read_days(self, days: Days) -> DataFrame:
        """Read the given days from the current snapshot, without listing other partitions."""
        version = self._existing_version()
        return self.scan(version.schema, version.segments_of(days))

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys`` on all its columns.

        The lookup scans only those columns; the others are read only from segments that contain a match.
        """
        version = self._existing_version()
        segments = self._segments_holding(version, keys, keys.columns)
        return filter_by_keys(self.scan(version.schema, segments), keys, keys.columns)

    def check_schema(self, expected_schema: StructType) -> None:
        """Raise :class:`SchemaMismatchError` if an expected column is missing or has a different type."""
        stored_schema = self.version().schema
        missing_columns = _merge_schemas(stored_schema, expected_schema).names[
            len(stored_schema) :
        ]
        if missing_columns:
            raise SchemaMismatchError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}"
            )

    def append(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        by_day: bool = False,
    ) -> None:
        """Append rows without reading existing data. Set ``by_day`` to skip the shuffle if they are already clustered by day."""
        base = self.version()
        self._swap(base, (), self._conform(rows, base), marks, by_day)

    def replace_days(
        self,
        rows: DataFrame,
        days: Days | None = None,
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Overwrite the partitions in ``days`` and those present in ``rows``, or the whole table if ``days`` is None."""
        base = self.version()
        rows = self._conform(rows, base)
        new_segments = self.write_segments(self._clustered(rows))
        replaced_segments = (
            base.segments
            if days is None
            else base.segments_of([*days, *map(segment_day, new_segments)])
        )
        self.publish(base, rows.schema, new_segments, replaced_segments, marks)

    def replace_keys(
        self,
        rows: DataFrame,
        keys: DataFrame,
        marks: ProgressMarkers | None = None,
        by_day: bool = False,
    ) -> None:
        """Delete the stored rows that match a row of ``keys`` on all its columns, and :meth:`append` ``rows``.

        If ``keys`` includes the partition column, only its partitions are scanned.
        """
        base = self.version()
        incoming = self._conform(rows, base)
        candidate_segments = self._segments_to_search(base, keys, keys.columns)
        if not candidate_segments:
            self._swap(base, (), incoming, marks, by_day)
            return

        def build_additions(stored: DataFrame) -> DataFrame:
            return self._with_other_values(incoming, rows.columns, stored)

        matches = filter_by_keys(
            self._placed(incoming.schema, candidate_segments), keys, keys.columns
        )
        self._rewrite(
            base,
            incoming,
            matches.selectExpr("*", "true AS _gives_way"),
            build_additions,
            marks,
            by_day,
        )

    def upsert(
        self,
        rows: DataFrame,
        condition: MergeCondition | None = None,
        by_day: bool = False,
    ) -> None:
        """Upsert by key, subject to ``condition``. ``rows`` must be unique by key; set ``by_day`` if already clustered by day."""
        base, key = self.version(), self.layout.key
        incoming = self._conform(rows, base)
        if not base.segments:
            self._swap(base, (), incoming, by_day=by_day)
            return

        def build_additions(stored: DataFrame) -> DataFrame:
            upserts = (
                filter_upsert_rows(stored, incoming, key, condition)
                if condition
                else incoming
            )
            return self._with_other_values(upserts, rows.columns, stored)

        with cached(incoming):
            candidate_segments = self._segments_to_search(base, incoming, key)
            if not (candidate_segments and (row_count := incoming.count())):
                self._swap(base, (), incoming, by_day=by_day)
                return
            source = incoming.hint(
                "broadcast" if row_count <= _MAX_BROADCAST_KEYS else "merge"
            ).alias("r")
            joined = (
                self._placed(incoming.schema, candidate_segments)
                .alias("l")
                .join(source, expr(null_safe_key_condition(key)))
            )
            should_replace = condition("r", "l") if condition else "true"
            matches = joined.selectExpr("l.*", f"({should_replace}) AS _gives_way")
            self._rewrite(base, incoming, matches, build_additions, by_day=by_day)

    def combine(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the segments that contain a key from ``rows`` as ``merge_fn(stored_rows, rows)``.

        Other segments are unchanged, and a batch with only new keys is appended.
        """
        base = self.version()
        rows = self._conform(rows, base)
        if not base.segments:
            self._swap(base, (), rows)
            return
        with cached(rows):
            affected_segments = self._segments_holding(base, rows, self.layout.key)
            merged = (
                self._conform(
                    merge_fn(self.scan(rows.schema, affected_segments), rows), base
                )
                if affected_segments
                else rows
            )
            self._swap(base, affected_segments, merged)

    def scan(self, schema: StructType, segments: Collection[str]) -> DataFrame:
        """Read the given segments. Columns missing from a file are null."""
        if not segments:
            return empty_dataframe(self.spark, schema)
        read_schema = StructType(
            [column for column in schema if column.name != WRITE_ID]
        ).add(WRITE_ID, StringType())
        reader = self.spark.read.schema(read_schema).option("basePath", self.data.path)
        rows = reader.parquet(
            *(f"{self.data.path}/{segment}" for segment in sorted(segments))
        )
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def write_segments(
        self, rows: DataFrame, write_id_prefix: str = "", **options
    ) -> list[str]:
        """Write rows to new, unpublished segments without repartitioning."""
        folder = f"{WRITE_ID}={write_id_prefix}{uuid.uuid4().hex}"
        if self.layout.sorted_by:
            rows = rows.sortWithinPartitions(self.layout.day, self.layout.sorted_by)
        writer = rows.write.options(compression="zstd", **options)
        if not self.layout.day:
            writer.parquet(f"{self.data.path}/{folder}")
            return [folder]
        writer.partitionBy(self.layout.day).parquet(f"{self.data.path}/{folder}")
        return [f"{folder}/{partition}" for partition in self.data.children(folder)]

    def publish(
        self,
        base: TableVersion,
        schema: StructType | None = None,
        added: Iterable[str] = (),
        dropped: Iterable[str] = (),
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Publish the version that follows ``base``, unless another writer already has.

        Few file systems support atomic create-if-absent, so every writer commits while holding the table's lease.
        """
        manifest = {
            "schema": (schema or base.schema).jsonValue(),
            "segments": sorted(set(base.segments).difference(dropped).union(added)),
            "marks": {**base.marks, **(marks or {})},
            "layout": vars(self.layout),
        }

        def commit() -> None:
            try:
                with single_writer(self.spark, self.path, "versions"):
                    self._may_publish()
                    self._versions.publish_json(
                        _format_version_filename(base.number + 1),
                        {**manifest, "published_at": time.time()},
                    )
            except (FileExistsError, WriterActiveError) as error:
                raise ConcurrentWriteError(
                    f"{self.path} changed while this write was prepared"
                ) from error

        if self._held is None:
            commit()
        else:
            self._held.append(commit)

    @contextmanager
    def unpublished(self) -> Iterator[list[Callable[[], None]]]:
        """Defer the commit of a single write, yielding the list of pending commit callbacks."""
        self._held = []
        try:
            yield self._held
        finally:
            self._held = None

    def _newest_number(self) -> int:
        """Return the latest version number. The history is listed once; later calls only probe for newer versions."""
        number = self._last_seen or max(
            (int(name.partition(".")[0]) for name in self._versions.children()),
            default=0,
        )
        while self._versions.exists(_format_version_filename(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _swap(
        self,
        base: TableVersion,
        dropped: Iterable[str],
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        by_day: bool = False,
    ) -> None:
        self.publish(
            base,
            rows.schema,
            self.write_segments(rows if by_day else self._clustered(rows)),
            dropped,
            marks,
        )

    def _placed(self, schema: StructType, segments: Collection[str]) -> DataFrame:
        """:meth:`scan` the segments, adding ``_file`` (relative to the data folder), ``_file_bytes`` and the ``_row`` index."""
        return self.scan(schema, segments).selectExpr(
            "*",
            f"substring_index(_metadata.file_path, '/', {-3 if self.layout.day else -2}) AS _file",
            "_metadata.file_size AS _file_bytes",
            "_metadata.row_index AS _row",
        )

    def _rewrite(
        self,
        base: TableVersion,
        incoming: DataFrame,
        matches: DataFrame,
        additions: Callable[[DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
        by_day: bool = False,
    ) -> None:
        """Rewrite the segments in ``matches`` (from :meth:`_placed`) as their retained rows plus ``additions(stored_rows)``.

        Matches flagged ``_gives_way`` are deleted. Row positions are much smaller than keys, so they can be broadcast
        even for a large batch, which avoids shuffling the wide retained rows for the anti join.
        """
        delete_masks = summarize(
            matches,
            ["_file", "_file_bytes", "_row div 64 AS _block"],
            _mask="bit_or(if(_gives_way, shiftleft(1L, int(_row % 64)), 0))",
        )
        with cached(delete_masks):
            segment_expr = "regexp_extract(_file, '(.*)/') AS segment"
            segment_stats = summarize(
                delete_masks,
                [segment_expr],
                file_bytes="avg(_file_bytes)",
                masks="count(*)",
            ).collect()
            can_broadcast = (
                sum(row.masks for row in segment_stats) <= _MAX_BROADCAST_MASKS
            )
            affected = {row.segment for row in segment_stats}
            large = {
                row.segment
                for row in segment_stats
                if can_broadcast and row.file_bytes >= _LARGE_FILE_BYTES
            }

            def read_retained_rows(segments: Collection[str]) -> DataFrame:
                hinted_masks = delete_masks.hint(
                    "broadcast" if can_broadcast else "merge"
                )
                is_deleted = (
                    "_row div 64 = _block AND getbit(_mask, int(_row % 64)) = 1"
                )
                rows = self._placed(incoming.schema, segments)
                return join_null_safe(
                    rows, hinted_masks, ["_file"], "left_anti", is_deleted
                ).drop(*rows.columns[-3:])

            stored = self.scan(incoming.schema, affected)
            added = additions(stored.hint("merge")) if affected else incoming
            is_clustered = by_day and added is incoming
            to_copy = (
                large
                | _get_segments_in_unfragmented_days(affected, stored.inputFiles())
                if is_clustered and can_broadcast
                else large
            )
            clustered, unclustered = (
                [read_retained_rows(segments)] if segments else []
                for segments in (to_copy, affected - to_copy)
            )
            (clustered if is_clustered else unclustered).append(added)
            if unclustered:
                clustered.append(
                    self._clustered(reduce(DataFrame.unionByName, unclustered))
                )
            self._swap(
                base,
                affected,
                reduce(DataFrame.unionByName, clustered),
                marks,
                by_day=True,
            )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day to limit the file count. AQE coalesces small partitions and splits large ones across tasks."""
        return rows.hint("rebalance", self.layout.day) if self.layout.day else rows

    def _with_day(self, rows: DataFrame) -> DataFrame:
        if not self.layout.day_of:
            return rows
        day = to_date(self.layout.day_of)
        return rows.withColumn(
            self.layout.day, trunc(day, "month") if self.layout.monthly else day
        )

    def _conform(self, rows: DataFrame, base: TableVersion) -> DataFrame:
        """Align rows with the table's column order, filling missing columns with nulls."""
        rows = self._with_day(rows)
        schema = _merge_schemas(base.schema, rows.schema)
        if schema.names == rows.columns:
            return rows
        input_columns = set(rows.columns)
        return rows.selectExpr(
            *(
                (
                    f"`{column.name}`"
                    if column.name in input_columns
                    else f"cast(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
                )
                for column in schema
            )
        )

    def _with_other_values(
        self, rows: DataFrame, input_columns: Sequence[str], stored: DataFrame
    ) -> DataFrame:
        """Carry over the stored values of columns that the writer did not supply."""
        key = self.layout.key
        preserved_columns = [
            column
            for column in stored.columns
            if column not in (*input_columns, self.layout.day)
        ]
        if not (key and preserved_columns):
            return rows
        return join_null_safe(
            rows.drop(*preserved_columns),
            stored.select(*key, *preserved_columns),
            key,
            "left",
        )

    def _segments_to_search(
        self, base: TableVersion, keys: DataFrame, key: Sequence[str]
    ) -> Sequence[str]:
        """Return the segments to scan, pruned to the days in ``keys`` if the key determines the partition."""
        day_column = self.layout.day
        if (
            base.segments
            and day_column in keys.columns
            and (self.layout.key_fixes_day or day_column in key)
        ):
            return base.segments_of(collect_distinct_days(keys, day_column))
        return base.segments

    def _segments_holding(
        self, base: TableVersion, keys: DataFrame, key: Sequence[str]
    ) -> list[str]:
        """Return the segments that may contain any of ``keys``. Only partition values are collected to the driver."""
        day_column = self.layout.day
        segments = self._segments_to_search(base, keys, key)
        if not segments:
            return []
        stored = self.scan(
            StructType([*base.schema, StructField(WRITE_ID, StringType())]), segments
        )
        partitions = (
            filter_by_keys(stored, keys, key)
            .selectExpr(WRITE_ID, f"string({day_column or 'NULL'})")
            .distinct()
        )
        matched_partitions = {tuple(row) for row in partitions.collect()}
        return [
            segment
            for segment in segments
            if (get_segment_write_id(segment), segment_day(segment))
            in matched_partitions
        ]


def write_in_order(writes: Mapping[Table, Callable[[], None]]) -> None:
    """Run one write per table concurrently, then commit them in the given order.

    If a write fails, no table changes. List parent tables first so that readers never see
    orphaned rows, even after a crash.
    """
    with ExitStack() as stack:
        pending_commits = [stack.enter_context(table.unpublished()) for table in writes]
        concurrently(next(iter(writes)).spark, *writes.values())
    for commit in chain.from_iterable(pending_commits):
        commit()


def get_segment_write_id(segment: str) -> str:
    """Return the id of the write that created a segment."""
    return segment.partition("/")[0].partition("=")[2]


def segment_day(segment: str) -> str | None:
    """Return a segment's partition date, or None for the null partition and for unpartitioned tables."""
    day = segment.partition("/")[2].partition("=")[2]
    return None if day in ("", _NULL_PARTITION_VALUE) else day


def _get_segments_in_unfragmented_days(
    segments: Iterable[str], files: Iterable[str]
) -> set[str]:
    """Return the segments whose day has at most ``_FILES_PER_DAY_THRESHOLD`` of the given ``files``."""
    file_counts = Counter(file.split("/")[-2] for file in files)
    return {
        segment
        for segment in segments
        if file_counts[segment.rpartition("/")[2]] <= _FILES_PER_DAY_THRESHOLD
    }


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    stored_types = {column.name: column.dataType.simpleString() for column in stored}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if stored_types.get(column.name, incoming_type) != incoming_type:
            raise SchemaMismatchError(
                f"column {column.name} is stored as {stored_types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [
            *stored.fields,
            *(column for column in incoming if column.name not in stored_types),
        ]
    )
