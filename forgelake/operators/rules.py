"""Data quality rules. Every check returns the columns ``rule``, ``scope``, ``checked`` and ``failed``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from forgelake.functions.text import is_in, quoted
from forgelake.operators.grouping import summarize

# How far event time may be ahead of or behind ingestion time.
MAX_AHEAD = timedelta(minutes=5)
MAX_BEHIND = timedelta(days=7)


class QualityGateError(RuntimeError):
    """Raised when a rule's failure rate exceeds its threshold."""


def check_row_rules(
    df: DataFrame, rules: Mapping[str, str], scope: str | None = None
) -> DataFrame:
    """Count the rows matching each rule's failure condition in a single pass.

    If ``scope`` is given, results are grouped by that expression. Otherwise there is exactly one result per
    rule, with scope 'all', even for empty input.
    """
    failure_exprs = {
        rule: f"count_if({condition})" for rule, condition in rules.items()
    }
    counts = summarize(
        df, [f"{scope} AS scope"] if scope else [], checked="count(*)", **failure_exprs
    )
    stack_args = ", ".join(f"{quoted(rule)}, `{rule}`" for rule in rules)
    return counts.selectExpr(
        "*", f"stack({len(rules)}, {stack_args}) AS (rule, failed)"
    ).selectExpr("rule", "scope" if scope else "'all' AS scope", "checked", "failed")


def check_unique(df: DataFrame, rule: str, key_col: str) -> DataFrame:
    """Count rows with a null or duplicate ``key_col`` as failures."""
    totals = summarize(
        summarize(df, [key_col], copies="count(*)"),
        [],
        checked="coalesce(sum(copies), 0)",
        failed=f"coalesce(sum(if(copies > 1 OR {key_col} IS NULL, copies, 0)), 0)",
    )
    return totals.selectExpr(
        f"{quoted(rule)} AS rule", "'all' AS scope", "checked", "failed"
    )


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, rule: str, key_col: str
) -> DataFrame:
    """Count child rows whose ``key_col`` has no match in ``parent_df`` as failures."""
    parent_keys = parent_df.selectExpr(key_col, "true AS has_parent").distinct()
    return check_row_rules(
        child_df.select(key_col).join(parent_keys, key_col, "left"),
        {rule: "has_parent IS NULL"},
    )


def out_of_range(
    time_col: str, reference_col: str, max_ahead: timedelta, max_behind: timedelta
) -> str:
    """Build a SQL condition for ``time_col`` outside ``[reference_col - max_behind, reference_col + max_ahead]``."""
    min_micros, max_micros = (
        delta // timedelta(microseconds=1) for delta in (-max_behind, max_ahead)
    )
    return f"unix_micros({time_col}) - unix_micros({reference_col}) NOT BETWEEN {min_micros} AND {max_micros}"


def enforce_thresholds(results: DataFrame, thresholds: Mapping[str, float]) -> None:
    """Raise :class:`QualityGateError` if a rule's failure rate exceeds its threshold in any scope."""
    if not thresholds:
        return
    gated_results = results.filter(is_in("rule", thresholds))
    max_failure_rates = summarize(
        gated_results, ["rule"], share="max(try_divide(failed, checked))"
    ).collect()
    violations = [
        f"{rule} failed {failure_rate:.4%} of its rows, above {thresholds[rule]:.4%}"
        for rule, failure_rate in sorted(max_failure_rates)
        if failure_rate is not None and failure_rate > thresholds[rule]
    ]
    if violations:
        raise QualityGateError("; ".join(violations))
