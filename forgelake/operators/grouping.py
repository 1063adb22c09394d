"""Aggregation and per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType


def summarize(rows: DataFrame, by: Sequence[str], **measures: str) -> DataFrame:
    """Group by the SQL expressions ``by`` and compute the named aggregate expressions."""
    return rows.groupBy(*map(expr, by)).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def unpivot_measures(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric non-key columns into rows of ``key_cols``, ``measure`` and ``value`` (cast to double)."""
    numeric_cols = [
        field.name
        for field in rows.drop(*key_cols).schema
        if isinstance(field.dataType, NumericType)
    ]
    return rows.unpivot(
        list(key_cols),
        [col(c).cast("double").alias(c) for c in numeric_cols],
        "measure",
        "value",
    )


def latest_by(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordering by ``order_cols`` descending with nulls last.

    Spark applies this top-1 filter in every map task before the shuffle, so even a skewed key
    shuffles only one row per task.
    """
    return _top_row_per_key(
        rows, key_cols, [f"{column} DESC NULLS LAST" for column in order_cols]
    )


def earliest_by(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key, ordering by ``order_cols`` ascending with nulls last."""
    return _top_row_per_key(
        rows, key_cols, [f"{column} ASC NULLS LAST" for column in order_cols]
    )


def _top_row_per_key(
    rows: DataFrame, key_cols: Sequence[str], sort_exprs: Sequence[str]
) -> DataFrame:
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {', '.join(sort_exprs)})"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
