"""A common interface to the canonical silver rows that feed reports and gold tables.

A report requests the columns it needs from a :class:`Silver`. :class:`DerivedSilver` parses only those columns
from bronze; ``forgelake.warehouse.StoredSilver`` reads them from the tables that the jobs maintain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from forgelake.functions.payload import Field, resolve_fields, names
from forgelake.plans.audit import events as audit
from forgelake.plans.usage import records
from forgelake.plans.usage.tables import UsageTable
from forgelake.plans.webhooks import deliveries
from forgelake.plans.webhooks.deliveries import CORE_COLUMNS
from forgelake.plans.webhooks.families import Family, cross_family_field


class Silver(Protocol):
    """Source of validated, deduplicated and typed rows. A column passed as a ``Field`` is read from the payload."""

    def events(self, *columns: Field | str, types: Sequence[str] = ()) -> DataFrame:
        """Return ``CORE_COLUMNS`` and ``columns`` for canonical deliveries, optionally filtered by event type."""

    def family(
        self, family: Family, *columns: str, types: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`events`, but read from an event family's typed table."""

    def all_families(self, *columns: str) -> DataFrame:
        """Return all canonical deliveries with the given columns, null where a delivery's family table lacks one."""

    def audit_events(
        self, *columns: Field | str, actions: Sequence[str] = ()
    ) -> DataFrame:
        """Return the given columns of canonical audit events, optionally filtered by action."""

    def usage(self, table: UsageTable, *columns: str) -> DataFrame:
        """Return ``report_day`` and the given columns for the current records of a billing or usage table."""


class DerivedSilver:
    """Silver computed lazily from bronze. ``read_table`` returns a bronze table by its name in ``sources.schemas``."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table

    def events(self, *columns: Field | str, types: Sequence[str] = ()) -> DataFrame:
        return deliveries.canonical(
            self._read("webhook_deliveries"), (*CORE_COLUMNS, *columns), types
        )

    def family(
        self, family: Family, *columns: str, types: Sequence[str] = ()
    ) -> DataFrame:
        fields = resolve_fields(columns, family.fields)
        shared_columns = [
            column
            for column in columns
            if column not in (*names(fields), *family.derived)
        ]
        return self.events(
            *shared_columns, *fields, types=types or family.event_types
        ).selectExpr(
            *CORE_COLUMNS,
            *(
                f"{family.derived.get(column, column)} AS {column}"
                for column in columns
            ),
        )

    def all_families(self, *columns: str) -> DataFrame:
        return self.events(
            *(cross_family_field(column) or column for column in columns)
        )

    def audit_events(
        self, *columns: Field | str, actions: Sequence[str] = ()
    ) -> DataFrame:
        return audit.get_canonical_events(self._read("audit_records"), columns, actions)

    def usage(self, table: UsageTable, *columns: str) -> DataFrame:
        return records.get_latest_records(
            self._read(f"{table.source}_envelopes"), table, ("report_day", *columns)
        )


def recency_order(*columns: str) -> tuple[str, ...]:
    """Return the delivery sort key: ``columns``, with ties broken by later receipt time, then higher delivery ID."""
    return (*columns, "received_at", "delivery_id")
