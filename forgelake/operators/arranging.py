"""Cluster rows by day to limit the number of files written per day partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.operators.grouping import summarize


def is_clustered_by_day(df: DataFrame, time_col: str, min_rows_per_file: int) -> bool:
    """Check whether writing ``df`` by day without a shuffle would produce few, large files. Reads only ``time_col``."""
    partition_days = df.selectExpr(
        "spark_partition_id() AS part", f"to_date({time_col}) AS _day"
    )
    file_row_counts = summarize(partition_days, partition_days.columns, size="count(*)")
    within_file_limit = "count(*) <= 2 * (count(DISTINCT part) + count(DISTINCT _day))"
    return bool(
        file_row_counts.selectExpr(
            f"{within_file_limit} AND avg(size) >= {min_rows_per_file}"
        ).first()[0]
    )


def rebalance_by_day(df: DataFrame, time_col: str) -> DataFrame:
    """Rebalance by the date of ``time_col``. AQE coalesces small partitions and splits skewed ones."""
    return (
        df.selectExpr("*", f"to_date({time_col}) AS _day")
        .hint("rebalance", "_day")
        .drop("_day")
    )
