"""Select retained audit objects to replay through normalization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from forgelake.operators.grouping import summarize
from forgelake.operators.numbering import number_rows
from forgelake.plans.audit.normalize import (
    IS_AUDIT_OBJECT,
    current_objects,
    distinct_objects,
)
from forgelake.sources.audit_files import AUDIT_SUFFIX
from forgelake.storage.staging import Stage

DEFAULT_BATCH_SIZE = 1_000
MAX_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class KeyRange:
    """Audit object keys under ``prefix``, from ``start_after`` (exclusive) to ``end_key`` (inclusive)."""

    prefix: str = ""
    start_after: str | None = None
    end_key: str | None = None

    def select(self, notices: DataFrame) -> DataFrame:
        """Filter notifications to the audit objects in this key range."""
        key = col("object_key")
        selected = notices.filter(IS_AUDIT_OBJECT).filter(key.startswith(self.prefix))
        if self.start_after is not None:
            selected = selected.filter(key > self.start_after)
        if self.end_key is not None:
            selected = selected.filter(key <= self.end_key)
        return selected


def validate_batch_size(size: int) -> None:
    """Raise ``ValueError`` unless ``size`` is between 1 and ``MAX_BATCH_SIZE``."""
    if not 1 <= size <= MAX_BATCH_SIZE:
        raise ValueError(
            f"a replay call takes 1 to {MAX_BATCH_SIZE} objects, not {size}"
        )


def plan_batches(notices: DataFrame, batch_size: int, stage: Stage) -> DataFrame:
    """Split the sorted distinct keys into batches, each with a ``call_number`` and its last key as ``resume_key``."""
    numbered = number_rows(
        notices.select("object_key").distinct(), "object_key", "place", stage
    )
    batches = numbered.selectExpr(
        "object_key", f"place div {batch_size} + 1 AS call_number"
    )
    return batches.selectExpr(
        "*", "max(object_key) OVER (PARTITION BY call_number) AS resume_key"
    )


def select_requested_objects(
    notices: DataFrame, objects: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Select objects by key and version, defaulting to the current version when none is given."""
    objects = list(objects)
    validate_batch_size(len(objects))
    for key, _ in objects:
        if not key.endswith(AUDIT_SUFFIX):
            raise ValueError(
                f"{key} is no audit object: its name must end in {AUDIT_SUFFIX}"
            )
    requested = notices.sparkSession.createDataFrame(
        objects, "object_key string, version_id string"
    )
    candidates = notices.filter(col("object_key").isin([key for key, _ in objects]))
    exact_matches = candidates.join(
        broadcast(requested), ["object_key", "version_id"], "left_semi"
    )
    current_versions = current_objects(candidates).join(
        broadcast(requested.filter("version_id IS NULL")), "object_key", "left_semi"
    )
    return distinct_objects(exact_matches.unionByName(current_versions))


def replay_report(
    outcomes: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Count normalized and quarantined records per replayed object. A rejected object is one quarantined item."""
    return summarize(
        outcomes,
        [
            "source_object_key AS object_key",
            "source_object_version AS version_id",
            *passthrough_columns,
        ],
        records_normalized="count_if(source_record_index IS NOT NULL AND reason IS NULL)",
        records_quarantined="count(reason)",
    )
