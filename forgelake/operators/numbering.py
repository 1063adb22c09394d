"""Row numbers and running totals, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe
from forgelake.storage.staging import Stage


def number_rows(
    df: DataFrame, order_col: str, output_col: str, stage: Stage
) -> DataFrame:
    """Number rows from 0 in ascending order of ``order_col``, which must be unique.

    Rows are numbered within sorted range partitions, then offset by the row count of all preceding partitions.
    Range bounds come from sampling, so the partitions are staged before they are counted. The offsets table
    has one row per shuffle partition.
    """
    partitioned = stage(
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets = summarize(
        partitioned, ["_range"], size="count(*)", start="min(_serial)"
    ).selectExpr("_range", "sum(size) OVER (ORDER BY _range) - size - start AS _offset")
    return partitioned.join(broadcast(offsets), "_range").selectExpr(
        *df.columns, f"_serial + _offset AS {output_col}"
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    index_col: str,
    value_col: str,
    output_col: str,
    block: int = 4096,
) -> DataFrame:
    """Add the sum of ``value_col`` over rows with the same key and a smaller ``index_col`` (a unique integer).

    Sums are computed within blocks of ``block`` indexes, then offset by the total of all preceding blocks.
    """

    def build_prefix_sum(
        column: str, partition_cols: Sequence[str], order_col: str
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"nvl(sum({column}) OVER ({window}), 0)"

    block_key = [*key_cols, "_block"]
    with_block_id = df.selectExpr("*", f"{index_col} div {block} AS _block")
    offsets = summarize(with_block_id, block_key, total=f"sum({value_col})").selectExpr(
        *block_key, f"{build_prefix_sum('total', key_cols, '_block')} AS _offset"
    )
    return join_null_safe(with_block_id, offsets, block_key).selectExpr(
        *df.columns,
        f"_offset + {build_prefix_sum(value_col, block_key, index_col)} AS {output_col}",
    )
