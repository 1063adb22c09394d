"""Time series for the four dashboards, as one long-format table that any charting tool can read.

The output contains only dates, labels and numeric measures, with no user names, addresses or payloads.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame

from forgelake.days import DayRange
from forgelake.operators.grouping import unpivot_measures, summarize
from forgelake.reports import Inputs

DEFAULT_DAYS = 90


@dataclass(frozen=True)
class Panel:
    """A report's numeric columns by ``day`` and ``label``. If set, ``totals`` first aggregates it to that grain."""

    report: str
    day: str
    label: str = "string(NULL)"
    totals: dict[str, str] = field(default_factory=dict)


_PUSH_TOTALS = {
    "push_deliveries": "sum(push_deliveries)",
    "force_pushes": "sum(force_pushes)",
}

DASHBOARDS = {
    "audit": (
        Panel("audit_volume_daily", "ingest_day", "operation"),
        Panel("audit_top_categories_daily", "ingest_day", "category"),
        Panel("audit_delay_daily", "ingest_day"),
    ),
    "workflows": (
        Panel("workflow_attempts_daily", "completion_day", "conclusion"),
        Panel("job_timing_daily", "completion_day"),
    ),
    "code": (
        Panel("pull_request_activity_daily", "activity_day"),
        Panel("pull_request_size_cohorts", "created_day"),
        Panel("time_to_merge_daily", "merge_day"),
        Panel("push_activity_daily", "event_day", totals=_PUSH_TOTALS),
    ),
    "assistant": (
        Panel("enterprise_adoption_daily", "report_day"),
        Panel("client_traffic_daily", "report_day", "client"),
        Panel(
            "customization_interactions",
            "report_day",
            "category",
            {"category_interactions": "sum(interactions)"},
        ),
    ),
}


def build_dashboard_series(
    inputs: Inputs, days: DayRange | None = None, names: Sequence[str] = ()
) -> DataFrame:
    """Return one ``value`` per ``report``, ``series_day``, ``label`` and ``measure`` for the named dashboards.

    Each report uses its own date column. Defaults to all dashboards and the last 90 days, including today.
    """
    if unknown := set(names) - set(DASHBOARDS):
        raise ValueError(
            f"{min(unknown)} is none of the dashboards: {', '.join(DASHBOARDS)}"
        )
    today = datetime.now(timezone.utc).date()
    days = days or DayRange(today - timedelta(days=DEFAULT_DAYS - 1), today)

    def build_series(panel: Panel) -> DataFrame:
        df = inputs.report_for(panel.report, days).selectExpr(
            "*",
            f"'{panel.report}' AS report",
            f"{panel.day} AS series_day",
            f"{panel.label} AS label",
        )
        group_keys = ["report", "series_day", "label"]
        return unpivot_measures(
            summarize(df, group_keys, **panel.totals) if panel.totals else df,
            group_keys,
        )

    return reduce(
        DataFrame.union,
        (
            build_series(panel)
            for name in names or DASHBOARDS
            for panel in DASHBOARDS[name]
        ),
    )
