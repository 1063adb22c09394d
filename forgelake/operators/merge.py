"""Upsert source rows into a target DataFrame by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forgelake.operators.joins import join_null_safe

# Takes the source and target aliases and returns the SQL condition for replacing the target row.
MergeCondition = Callable[[str, str], str]


def merge(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    condition: MergeCondition | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``. If ``condition`` is given, replace matched rows only where it is true.

    Each join needs only the key and condition columns of the other side, so merging a small batch
    does not shuffle the wide target rows.
    """
    if condition is None:
        return join_null_safe(target, source, key_cols, "left_anti").unionByName(source)
    unchanged = join_null_safe(
        target, source, key_cols, "left_anti", condition("r", "l")
    )
    return unchanged.unionByName(
        filter_upsert_rows(target, source, key_cols, condition)
    )


def filter_upsert_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    condition: MergeCondition,
) -> DataFrame:
    """Return the source rows that have a new key or satisfy ``condition`` against the matching target row."""
    return join_null_safe(
        source, target, key_cols, "left_anti", f"({condition('l', 'r')}) IS NOT TRUE"
    )


def not_older(order_cols: Sequence[str]) -> MergeCondition:
    """Return a merge condition that requires source >= target on ``order_cols``, treating null as oldest."""

    def build_condition(source_alias: str, target_alias: str) -> str:
        source_cols, target_cols = (
            ", ".join(f"{alias}.{c}" for c in order_cols)
            for alias in (source_alias, target_alias)
        )
        return f"struct({source_cols}) >= struct({target_cols})"

    return build_condition
