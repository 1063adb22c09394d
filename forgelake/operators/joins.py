"""Null-safe join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from forgelake.operators.grouping import summarize

_MAX_BROADCAST_ROWS = 5_000


def null_safe_key_condition(key_cols: Sequence[str]) -> str:
    """Build a null-safe SQL equality condition on ``key_cols`` between the aliases ``l`` and ``r``."""
    return " AND ".join(f"l.{column} <=> r.{column}" for column in key_cols) or "true"


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on ``key_cols`` with null-safe equality, keeping the left key columns.

    ``condition`` is an additional SQL join predicate that refers to the two sides as ``l`` and ``r``.
    """
    joined = left.alias("l").join(
        right.alias("r"),
        expr(f"{null_safe_key_condition(key_cols)} AND ({condition})"),
        how,
    )
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.selectExpr(
        "l.*", *(f"r.{column}" for column in right.columns if column not in key_cols)
    )


def avoid_large_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``df``, the materialized right side of a join, has too many rows to broadcast.

    Spark estimates size from compressed files, so it could broadcast millions of similar rows through the driver.
    """
    return df.hint("shuffle_hash") if df.count() > _MAX_BROADCAST_ROWS else df


def filter_to_group_max(
    df: DataFrame, key_cols: Sequence[str], column: str
) -> DataFrame:
    """Keep all rows with their group's maximum ``column``. Unlike a window, a join can split a skewed group."""
    group_max = summarize(df, key_cols, **{column: f"max({column})"})
    return join_null_safe(df, group_max, [*key_cols, column], "left_semi")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on ``key_cols``.

    Stage ``keys_df`` when ``df`` is large, so Spark knows its size and can avoid shuffling ``df`` where possible.
    """
    return join_null_safe(df, keys_df.select(*key_cols), key_cols, "left_semi")
