"""Detect duplicate keys without shuffling the full rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forgelake.operators.grouping import summarize
from forgelake.storage.staging import Stage

_MAX_BROADCAST_HASHES = 4_000_000


class RecurringKeys:
    """Tracks values of the single-column ``keys_df`` that are duplicated or also appear in ``existing_keys_df``.

    Only 64-bit hashes are shuffled and broadcast, so :meth:`shared` may return false positives, and returns all rows
    if there are too many duplicate keys to broadcast. Each row is returned by exactly one of :meth:`shared` and
    :meth:`lone`, and rows with the same key are always returned together.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        stage: Stage,
        existing_keys_df: DataFrame | None = None,
    ):
        hashes = keys_df.toDF("key").selectExpr(
            f"{_hash('key')} AS _recurring", "true AS is_new"
        )
        if existing_keys_df is not None:
            hashes = hashes.union(
                existing_keys_df.toDF("key").selectExpr(_hash("key"), "false")
            )
        duplicate_flags = summarize(
            hashes, ["_recurring"], recurs="count(*) > 1 AND bool_or(is_new)"
        )
        self._hashes = stage(duplicate_flags.filter("recurs").drop("recurs"))
        self._are_few = self._hashes.count() <= _MAX_BROADCAST_HASHES

    def shared(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` (a SQL expression) may be duplicated."""
        return self._joined(rows, key, "left_semi") if self._are_few else rows

    def lone(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is guaranteed to be unique, preserving their partitioning."""
        return self._joined(rows, key, "left_anti") if self._are_few else rows.limit(0)

    def _joined(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        return rows.join(
            broadcast(self._hashes), expr(f"{_hash(key)} = _recurring"), how
        )


def _hash(key: str) -> str:
    return f"xxhash64(string({key}))"
