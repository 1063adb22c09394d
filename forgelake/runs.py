"""Metadata that identifies a job run and is added to the rows it writes."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class Run:
    """A run's ID and processing time. ``is_retry`` means an earlier attempt may already have written data.

    When a run processes one month or week of a backlog, ``period`` is its start date, or 'none' for undated rows.
    """

    id: str
    at: datetime
    is_retry: bool = False
    period: str | None = None

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Start a run at the current time, with the given ID or a random one."""
        now = datetime.now(timezone.utc)
        return cls(
            run_id or uuid.uuid4().hex,
            now.replace(microsecond=now.microsecond // 1000 * 1000),
        )

    def stamp(self, df: DataFrame, time_column: str = "normalized_at") -> DataFrame:
        """Add the run ID and timestamp as literal columns, so that a recomputed task writes the same values."""
        return df.withColumns(
            {"processing_run_id": lit(self.id), time_column: lit(self.at)}
        )
