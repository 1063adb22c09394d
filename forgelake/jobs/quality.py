"""Data quality gates: count violations of each rule, store the counts and fail if a threshold is exceeded.

Results are stored before thresholds are enforced, so a failed run can still be investigated.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from forgelake.operators.rules import MAX_AHEAD, MAX_BEHIND, enforce_thresholds
from forgelake.plans.audit import quality as audit_rules
from forgelake.plans.silver import Silver
from forgelake.plans.webhooks import quality as webhook_rules
from forgelake.plans.webhooks.families import FAMILIES
from forgelake.runs import Run
from forgelake.warehouse import StoredSilver, Warehouse

WEBHOOK_GATE = "webhook_quality"
AUDIT_GATE = "audit_quality"


def gate_webhooks(
    bronze: DataFrame,
    silver: StoredSilver,
    warehouse: Warehouse,
    run: Run,
    thresholds: Mapping[str, float] | None = None,
    max_ahead: timedelta = MAX_AHEAD,
    max_behind: timedelta = MAX_BEHIND,
) -> DataFrame:
    """Validate webhook bronze and silver data. ``thresholds`` overrides the maximum failure rate per rule."""
    effective_thresholds = _apply_threshold_overrides(
        webhook_rules.THRESHOLDS, thresholds
    )
    events = silver.events(*webhook_rules.CHECKED_COLUMNS)
    family_rows = reduce(DataFrame.union, map(silver.family, FAMILIES))
    results = webhook_rules.quality_results(
        bronze, events, family_rows, max_ahead, max_behind
    )
    return _gate(results, warehouse, WEBHOOK_GATE, run, effective_thresholds)


def gate_audit(
    records: DataFrame,
    silver: Silver,
    warehouse: Warehouse,
    run: Run,
    thresholds: Mapping[str, float] | None = None,
    max_ahead: timedelta = MAX_AHEAD,
    max_behind: timedelta = MAX_BEHIND,
) -> DataFrame:
    """Validate audit bronze records and canonical events. Thresholds work as in :func:`gate_webhooks`."""
    events = silver.audit_events(*audit_rules.CHECKED_COLUMNS)
    results = audit_rules.quality_results(records, events, max_ahead, max_behind)
    return _gate(
        results,
        warehouse,
        AUDIT_GATE,
        run,
        _apply_threshold_overrides(audit_rules.THRESHOLDS, thresholds),
    )


def _apply_threshold_overrides(
    defaults: Mapping[str, float], overrides: Mapping[str, float] | None
) -> dict[str, float]:
    """Merge overrides into the defaults, rejecting unknown rule names so that a typo is not silently ignored."""
    if unknown_rules := set(overrides or ()) - set(defaults):
        raise ValueError(
            f"there is no rule {min(unknown_rules)}; the rules are {', '.join(defaults)}"
        )
    return {**defaults, **(overrides or {})}


def _gate(
    results: DataFrame,
    warehouse: Warehouse,
    gate_name: str,
    run: Run,
    thresholds: Mapping[str, float],
) -> DataFrame:
    warehouse.record(gate_name, run, results)
    stored_results = warehouse.recorded(gate_name, run).select(results.columns)
    enforce_thresholds(stored_results, thresholds)
    return stored_results
