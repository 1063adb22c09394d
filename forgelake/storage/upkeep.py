"""Table maintenance: small-file compaction and detection of expired files."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.functions.text import first_matching_label, quoted
from forgelake.operators.grouping import summarize
from forgelake.sources.exports import empty_dataframe
from forgelake.storage.table import WRITE_ID, Table, segment_day

MAX_SMALL_FILES = 4
TARGET_FILE_BYTES = 256 * 1024 * 1024
RETENTION = timedelta(days=7)
# Upper bound on the time between a job writing a file and publishing it.
MAX_WRITE_DURATION = timedelta(days=1)
_COMPACTED_PREFIX = "compacted-"


def list_data_files(table: Table, folders: Collection[str]) -> DataFrame:
    """Return the ``segment``, ``day``, ``bytes`` and ``written_at`` of each file in ``folders``, without opening it."""
    if not folders:
        return empty_dataframe(
            table.spark, "segment string, day date, bytes bigint, written_at timestamp"
        )
    paths = [f"{table.data.path}/{folder}" for folder in folders]
    return table.spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"regexp_extract(path, '.*/({WRITE_ID}=.*)/') AS segment",
        "try_cast(substring_index(segment, '=', -1) AS date) AS day",
        "length AS bytes",
        "modificationTime AS written_at",
    )


def find_fragmented_days(
    table: Table, max_small_files: int = MAX_SMALL_FILES
) -> list[str | None]:
    """Return the days with more than ``max_small_files`` segments, without listing data folders."""
    segments_per_day = Counter(map(segment_day, table.version().segments))
    return [day for day in segments_per_day if segments_per_day[day] > max_small_files]


def compact(
    table: Table,
    max_small_files: int = MAX_SMALL_FILES,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[str | None] | None = None,
) -> DataFrame:
    """Compact partitions with more than ``max_small_files`` files below the target size, optionally limited to ``days``.

    Segments with only large files are skipped, as are multi-file segments from an earlier compaction. All partitions
    are committed in one version, so an interrupted run changes nothing. Returns each ``day`` with its
    ``files_before`` and ``files_after``.
    """
    base = table.version()
    segment_stats = summarize(
        list_data_files(
            table, base.segments if days is None else base.segments_of(days)
        ),
        ["segment", "day"],
        files="count(*)",
        small_files=f"count_if(bytes < {target_bytes})",
        bytes="sum(bytes)",
    )
    day_window = "OVER (PARTITION BY day)"
    candidates = segment_stats.filter(
        f"small_files > 0 AND NOT (files > 1 AND startswith(segment, '{WRITE_ID}={_COMPACTED_PREFIX}'))"
    )
    candidate_stats = candidates.selectExpr(
        "segment",
        f"greatest(sum(bytes) {day_window} div {target_bytes}, 1) AS needed",
        f"sum(files) {day_window} AS present",
        f"sum(small_files) {day_window} AS small",
    )
    to_compact = dict(
        candidate_stats.filter(f"small > {max_small_files} AND needed < present")
        .select("segment", "needed")
        .collect()
    )
    if to_compact:
        files_per_day = {
            segment_day(segment): num_files for segment, num_files in to_compact.items()
        }
        rows = _repartition_for_compaction(
            table, table.scan(base.schema, to_compact), files_per_day
        )
        table.publish(
            base,
            added=table.write_segments(rows, _COMPACTED_PREFIX),
            dropped=to_compact,
        )
    files_after = list_data_files(
        table,
        table.version().segments if days is None else table.version().segments_of(days),
    )
    file_counts = segment_stats.selectExpr("day", "files", "0 AS files_now").union(
        files_after.selectExpr("day", "0", "1")
    )
    return summarize(
        file_counts, ["day"], files_before="sum(files)", files_after="sum(files_now)"
    )


def classify_segments_by_retention(
    table: Table,
    retention: timedelta = RETENTION,
    longest_write: timedelta = MAX_WRITE_DURATION,
) -> DataFrame:
    """Return each segment on disk with its ``files``, ``bytes`` and ``state``. Deletion is left to storage tooling.

    - ``current``: part of the current version.
    - ``retained``: replaced within the retention period, so a reader or a restore may still need it.
    - ``recent``: not in any retained version, but new enough to belong to an in-progress write.
    - ``expired``: safe to delete.
    """
    now = time.time()
    retained_segments = _get_retained_segments(
        table.versions(), now - retention.total_seconds()
    )
    on_disk = summarize(
        list_data_files(table, table.data.children()),
        ["segment", "day"],
        files="count(*)",
        bytes="sum(bytes)",
        written_at="unix_millis(max(written_at)) / 1000",
    )
    unreferenced_state = first_matching_label(
        {"recent": f"written_at > {now - longest_write.total_seconds()}"}, "expired"
    )
    return on_disk.join(retained_segments, "segment", "left").selectExpr(
        "segment",
        "day",
        "files",
        "bytes",
        f"coalesce(known_state, {unreferenced_state}) AS state",
    )


def _get_retained_segments(versions: DataFrame, cutoff: float) -> DataFrame:
    """Return the ``segment`` and ``known_state`` of each segment in the version current at ``cutoff`` or any later one."""
    oldest_retained = versions.selectExpr(
        f"max(if(published_at <= {cutoff}, number, 0))"
    ).scalar()
    latest_number = versions.selectExpr("max(number)").scalar()
    retained_versions = versions.filter(col("number") >= oldest_retained).withColumn(
        "is_current", col("number") == latest_number
    )
    # Fail on an empty or missing manifest: skipping it would report its segments as safe to delete.
    segments_expr = "coalesce(segments, raise_error('the file of version ' || number || ' is empty or missing'))"
    referenced_segments = retained_versions.selectExpr(
        f"explode({segments_expr}) AS segment", "is_current"
    )
    return summarize(
        referenced_segments,
        ["segment"],
        known_state="if(bool_or(is_current), 'current', 'retained')",
    )


def _repartition_for_compaction(
    table: Table, rows: DataFrame, files_per_day: Mapping[str | None, int]
) -> DataFrame:
    """Hash-partition each day's rows by key into one Spark partition per target file."""
    partition_ranges, num_partitions = [], 0
    for day, num_files in files_per_day.items():
        partition_ranges.append(
            f"{quoted(day or '')}, array({num_partitions}, {num_files})"
        )
        num_partitions += num_files
    range_expr = f"map({', '.join(partition_ranges)})[nvl(string({table.layout.day or 'NULL'}), '')]"
    hash_expr = f"xxhash64({', '.join(table.layout.key or ['*'])})"
    with_partition_id = rows.selectExpr(
        "*", f"int({range_expr}[0] + pmod({hash_expr}, {range_expr}[1])) AS _task"
    )
    return with_partition_id.repartitionById(num_partitions, "_task").drop("_task")
