"""Classify a batch of bronze webhook rows and resolve their merge outcomes against stored deliveries.

Stored deliveries are looked up in the delivery index, a narrow table to which every load appends the location of
each delivery it writes. Rows from earlier loads are retained, so the index lists every partition that may contain
an id, even after a load that failed between table writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from forgelake.functions.payload import (
    Field,
    bigint,
    extract_fields,
    resolve_fields,
    names,
    timestamp,
)
from forgelake.functions.text import first_matching_label, hash_key, quoted
from forgelake.operators.arranging import is_clustered_by_day, rebalance_by_day
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.webhooks.deliveries import (
    COMMON_FIELDS,
    EVENT_COLUMNS,
    RECEIVED_AT,
    deduplicate,
    family_rows,
    validate,
)
from forgelake.plans.webhooks.families import (
    FAMILIES,
    PULL_REQUESTS,
    WORKFLOW_JOBS,
    WORKFLOW_RUNS,
    Family,
)

BATCH_CONFLICT = "conflicting_payload_hash"
STORED_CONFLICT = "conflicting_canonical_payload"
# The only columns classify_and_deduplicate needs to retain when its output is used just for quarantine.
VALIDATED_COLUMNS = (
    "delivery_id",
    "event_type",
    "payload_sha256",
    "bronze_object_path",
    "received_at",
)

_MAX_BROADCAST_CONFLICTS = 1_000_000
# Below this many rows per day in a partition, a shuffle is worth the cost to avoid small files.
_MIN_ROWS_PER_FILE = 1000
_QUARANTINE_ID = hash_key(
    "delivery_id", "payload_sha256", "bronze_object_path", "reason"
)
_QUARANTINE_COLUMNS = (
    "delivery_id",
    "event_type",
    "reason",
    "payload_sha256",
    "bronze_object_path",
    "received_at",
)
_REJECTED_COLUMNS = (*_QUARANTINE_COLUMNS, "row_index")
_STORED_OUTCOMES = ("inserted", "updated", "unchanged")
_STORED_COPY_COLUMNS = ("received_at", "payload_sha256", "bronze_object_path")
_COPY_STRUCT = f"struct({', '.join(_STORED_COPY_COLUMNS)})"
_PASSES_VALIDATION = f"reason IS NULL OR reason = '{BATCH_CONFLICT}'"
_FAMILY_SELECTORS = {family.table: family.selector for family in FAMILIES}
# Payload paths to a delivery's pull request, run or job id. Derived tables use it to look up related deliveries.
_SUBJECT_KEY_PATHS = {
    family.selector: family.key_paths
    for family in (PULL_REQUESTS, WORKFLOW_RUNS, WORKFLOW_JOBS)
}
_INDEX_FIELDS = (
    bigint.by_case("subject_id", _SUBJECT_KEY_PATHS),
    timestamp("merged_at", "pull_request.merged_at"),
)
_INDEX_COLUMNS = (
    "delivery_id",
    *_STORED_COPY_COLUMNS,
    "bin",
    "event_at",
    "repository_id",
    "sender_id",
    *names(_INDEX_FIELDS),
)


def classify_and_deduplicate(
    unique_rows: DataFrame,
    duplicate_candidates: DataFrame,
    columns: Sequence[Field | str] = (*EVENT_COLUMNS, *_INDEX_FIELDS),
    by_day: bool = False,
) -> DataFrame:
    """Classify both outputs of ``split_duplicate_candidates``. Only ``duplicate_candidates`` are sorted and grouped.

    The result has one row per delivery id with valid rows and one per distinct invalid row.
    ``reason`` is null for canonical deliveries, otherwise the validation error or :data:`BATCH_CONFLICT`. ``bin`` is
    the family table, 'other' or 'rejected'. With ``by_day``, each received day is clustered into a few partitions.
    """
    fields = resolve_fields(columns, COMMON_FIELDS)
    selected_columns = [*names(columns), "row_index", "fault"]
    validated_unique = validate(unique_rows, fields).selectExpr(
        *selected_columns, "1L", "false"
    )
    validated_candidates = validate(duplicate_candidates, fields).selectExpr(
        "*", "nvl2(fault, struct(bronze_object_path, row_index), NULL) AS _faulty_row"
    )
    deduplicated = deduplicate(
        validated_candidates, ["delivery_id", "_faulty_row"], selected_columns
    ).select(*selected_columns, "copies", "conflicting")
    combined = deduplicated.union(validated_unique)
    if by_day and is_clustered_by_day(unique_rows, RECEIVED_AT, _MIN_ROWS_PER_FILE):
        combined = rebalance_by_day(deduplicated, "received_at").union(validated_unique)
    elif by_day:
        combined = rebalance_by_day(combined, "received_at")
    reason_expr = f"coalesce(fault, if(conflicting, '{BATCH_CONFLICT}', NULL))"
    return combined.selectExpr(
        "* EXCEPT (fault, conflicting)",
        f"{reason_expr} AS reason",
        f"{first_matching_label({'rejected': f'{reason_expr} IS NOT NULL', **_FAMILY_SELECTORS}, 'other')} AS bin",
    )


def build_index(events: DataFrame) -> DataFrame:
    """Build delivery index rows for events that were stored without being indexed."""
    classified = extract_fields(events, _INDEX_FIELDS).selectExpr(
        "*", f"{first_matching_label(_FAMILY_SELECTORS, 'other')} AS bin"
    )
    return classified.select(*_INDEX_COLUMNS)


def rejections(duplicate_candidates: DataFrame, refused: DataFrame) -> DataFrame:
    """Return the invalid rows in ``refused`` and every copy of its conflicting delivery ids.

    ``refused`` holds the rows rejected by :func:`classify_and_deduplicate`. Deduplication collapsed the conflicting
    copies, so they are read from ``duplicate_candidates`` again. Their payloads are hashed before the join.
    """
    conflicting = refused.filter(f"reason = '{BATCH_CONFLICT}'")
    conflicting_copies = (
        validate(duplicate_candidates, timed=())
        .filter("fault IS NULL")
        .join(conflicting, "delivery_id", "semi")
    )
    conflicts = conflicting_copies.selectExpr(
        "*", f"'{BATCH_CONFLICT}' AS reason"
    ).select(*_REJECTED_COLUMNS)
    return (
        refused.filter(f"reason != '{BATCH_CONFLICT}'")
        .select(*_REJECTED_COLUMNS)
        .union(conflicts)
    )


def quarantine_entries(rejected: DataFrame) -> DataFrame:
    """Build one quarantine entry per delivery id, payload hash, file and reason. The payload is never copied."""
    entries = rejected.selectExpr(
        f"{_QUARANTINE_ID} AS quarantine_id", *_REJECTED_COLUMNS
    )
    return latest_by(entries, ["quarantine_id"], ["row_index"]).drop("row_index")


def webhook_quarantine_summary(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Count quarantine entries per reason, with the total number of canonical deliveries for comparison."""
    canonical_count = events.selectExpr("count(*)").scalar()
    return summarize(entries, ["reason"], quarantined_rows="count(*)").withColumn(
        "canonical_rows", canonical_count
    )


def resolve_merge_outcomes(classified: DataFrame, index: DataFrame) -> DataFrame:
    """Return the ``index`` rows matching the batch's valid deliveries, with ``outcome`` set on each id's latest row."""
    incoming = classified.filter(_PASSES_VALIDATION).selectExpr(
        "delivery_id", "reason", f"{_COPY_STRUCT} AS offered"
    )
    outcome_conditions = {
        "batch_conflict": "reason IS NOT NULL",
        "canonical_conflict": "offered.payload_sha256 != payload_sha256",
        "unchanged": f"offered = {_COPY_STRUCT}",
    }
    is_latest = (
        "row_number() OVER (PARTITION BY delivery_id ORDER BY load_number DESC) = 1"
    )
    return index.join(incoming, "delivery_id").selectExpr(
        "delivery_id",
        *_STORED_COPY_COLUMNS,
        "bin",
        f"{outcome_conditions['batch_conflict']} OR {outcome_conditions['canonical_conflict']} AS withheld",
        f"if({is_latest}, {first_matching_label(outcome_conditions, 'updated')}, NULL) AS outcome",
    )


@dataclass(frozen=True)
class Batch:
    """A classified batch from which the rows to write and the load metrics are derived.

    ``triaged`` is the output of :func:`classify_and_deduplicate` and ``verdicts`` is the output of
    :func:`resolve_merge_outcomes`. Both should be staged first.
    """

    triaged: DataFrame
    verdicts: DataFrame

    @cached_property
    def keeps_partitions(self) -> bool:
        """Whether output rows preserve the partitioning of ``triaged``. Too many conflicts to broadcast force a shuffle."""
        return self.verdicts.filter("withheld").count() <= _MAX_BROADCAST_CONFLICTS

    def events(self) -> DataFrame:
        """Return the rows to write to the events table."""
        return self._accepted("bin != 'rejected'").select(*EVENT_COLUMNS)

    def family(self, family: Family) -> DataFrame:
        """Return the rows to write to an event family's table."""
        return family_rows(
            self._accepted(f"bin = {quoted(family.table)}").select(*EVENT_COLUMNS),
            family,
        )

    def index(self) -> DataFrame:
        """Return the rows to append to the delivery index."""
        return self._accepted("bin != 'rejected'").select(*_INDEX_COLUMNS)

    def displaced(self) -> DataFrame:
        """Return the ``delivery_id``, ``received_day`` and ``bin`` of the stored rows that this batch overwrites."""
        overwritten = self.verdicts.filter("NOT withheld")
        return overwritten.selectExpr(
            "delivery_id", "to_date(received_at) AS received_day", "bin"
        )

    def rejections(self, duplicate_candidates: DataFrame) -> DataFrame:
        """Return the rows to quarantine: invalid rows, conflicts within the batch and conflicts with a stored payload."""
        conflicting = self.triaged.filter("reason IS NULL").join(
            self._withheld(), "delivery_id", "semi"
        )
        conflicts = conflicting.fillna(STORED_CONFLICT, "reason").select(
            *_REJECTED_COLUMNS
        )
        return rejections(
            duplicate_candidates, self.triaged.filter("bin = 'rejected'")
        ).union(conflicts)

    def counts(self, rejected: DataFrame) -> DataFrame:
        """Return the batch's row counts. Each source row is canonical, a duplicate, invalid or a conflict."""
        with_outcomes = self.triaged.join(
            self._latest().select("delivery_id", "outcome"), "delivery_id", "left"
        ).selectExpr(
            "copies",
            "reason",
            "bin",
            "if(reason IS NULL, nvl(outcome, 'inserted'), NULL) AS outcome",
        )
        quarantine_ids = rejected.selectExpr(
            f"{_QUARANTINE_ID} AS quarantine_id"
        ).distinct()
        is_stored = "outcome != 'canonical_conflict'"
        return summarize(
            with_outcomes.unionByName(quarantine_ids, allowMissingColumns=True),
            [],
            source_rows="nvl(sum(copies), 0)",
            canonical_rows=f"count_if({is_stored})",
            duplicate_rows="nvl(sum(copies - 1) FILTER (WHERE reason IS NULL), 0)",
            invalid_rows=f"nvl(sum(copies) FILTER (WHERE reason != '{BATCH_CONFLICT}'), 0)",
            batch_conflicts=f"nvl(sum(copies) FILTER (WHERE reason = '{BATCH_CONFLICT}'), 0)",
            target_conflicts="count_if(outcome = 'canonical_conflict')",
            quarantined_rows="count(quarantine_id)",
            **{
                family.metric: f"count_if({is_stored} AND bin = {quoted(family.table)})"
                for family in FAMILIES
            },
            **{
                f"{outcome}_rows": f"count_if(outcome = '{outcome}')"
                for outcome in _STORED_OUTCOMES
            },
        )

    def outcomes(self) -> DataFrame:
        """Return the merge outcome and resulting stored version for each delivery id with a valid row."""
        incoming = self.triaged.filter(_PASSES_VALIDATION).selectExpr(
            "delivery_id", "reason", f"{_COPY_STRUCT} AS new"
        )
        return incoming.join(self._latest(), "delivery_id", "left").selectExpr(
            "delivery_id",
            "nvl2(reason, 'batch_conflict', nvl(outcome, 'inserted')) AS outcome",
            f"inline(array(if(reason IS NOT NULL OR withheld, {_COPY_STRUCT}, new)))",
        )

    def _latest(self) -> DataFrame:
        return self.verdicts.filter("outcome IS NOT NULL")

    def _withheld(self) -> DataFrame:
        conflicting_ids = self.verdicts.filter("withheld").select("delivery_id")
        return (
            conflicting_ids.hint("broadcast")
            if self.keeps_partitions
            else conflicting_ids
        )

    def _accepted(self, condition: str) -> DataFrame:
        return self.triaged.filter(condition).join(
            self._withheld(), "delivery_id", "left_anti"
        )
