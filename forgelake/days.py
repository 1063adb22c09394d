"""UTC date ranges and date filters for backfills, collections and reports."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

Day = date | str


def as_date(day: Day) -> date:
    """Parse an ISO date string, or return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def of(
        cls, start: Day | None, end: Day | None, max_days: int | None = None
    ) -> DayRange:
        """Build a range, rejecting missing or reversed bounds and ranges longer than ``max_days``."""
        if start is None or end is None:
            raise ValueError("a range needs both a start date and an end date")
        days = cls(as_date(start), as_date(end))
        if days.start > days.end:
            raise ValueError(f"start date {days.start} is after end date {days.end}")
        if max_days is not None and len(days) > max_days:
            raise ValueError(
                f"a range may span {max_days} days at most, not {len(days)}"
            )
        return days

    @classmethod
    def optional(
        cls, start: Day | None, end: Day | None, max_days: int | None = None
    ) -> DayRange | None:
        """Like :meth:`of`, but return None if both bounds are None."""
        return None if start is None and end is None else cls.of(start, end, max_days)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def holds(self, column: str) -> str:
        """Build a range predicate on a date or timestamp column that allows partition and row group pruning."""
        return f"({column} >= DATE '{self.start}' AND {column} < date_add(DATE '{self.end}', 1))"


def filter_by_day_range(
    df: DataFrame, time_column: str, days: DayRange | None
) -> DataFrame:
    """Return the rows whose ``time_column`` falls within ``days``, or all rows if no range is given."""
    return df.filter(days.holds(time_column)) if days else df


def collect_distinct_days(df: DataFrame, day_expr: str) -> list[str | None]:
    """Collect a date expression's distinct values as partition values. One value per day keeps the result small."""
    return [row[0] for row in df.selectExpr(f"string({day_expr})").distinct().collect()]


def expand_days(days: Iterable[Day], before: int = 0, after: int = 0) -> list[date]:
    """Expand each date by ``before`` days back and ``after`` days forward, returning sorted distinct dates."""
    ordinals = {
        as_date(day).toordinal() + offset
        for day in days
        for offset in range(-before, after + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def days_predicate(column: str, days: Iterable[Day]) -> str:
    """Build a predicate for non-contiguous dates. The min/max bounds come first, as only they can skip row groups."""
    days = sorted(map(str, days))
    if not days:
        return "false"
    literals = ", ".join(f"DATE '{day}'" for day in days)
    bounds = f"{column} >= array_min(array({literals})) AND {column} < date_add(array_max(array({literals})), 1)"
    return f"({bounds} AND to_date({column}) IN ({literals}))"
