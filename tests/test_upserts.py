"""Tests that large upserts do not collect keys to the driver and produce the same rows under every plan."""

from __future__ import annotations

import re

import pytest

from forgelake.operators.merge import not_older
from forgelake.storage import table as tables
from tests.comparing import get_physical_plan, collect_sorted_values
from tests.measuring import measured


@pytest.mark.parametrize(
    ("large_file_bytes", "broadcast_masks"), [(1 << 30, 1000), (0, 1000), (0, 0)]
)
def test_large_conditional_upsert_does_not_broadcast_keys(
    spark, tmp_path, monkeypatch, large_file_bytes, broadcast_masks
):
    def make_batch(start_id: int, version_expr: str, origin: str):
        return spark.range(start_id, start_id + 8000).selectExpr(
            "sha2(string(nullif(id, 5000)), 256) AS key",
            "id",
            "date_add(DATE '2026-06-01', int(id % 2)) AS day",
            f"int({version_expr}) AS version",
            f"'{origin}' AS origin",
        )

    monkeypatch.setattr(tables, "_LARGE_FILE_BYTES", large_file_bytes, raising=False)
    monkeypatch.setattr(tables, "_MAX_BROADCAST_MASKS", broadcast_masks, raising=False)
    table = tables.Table(
        spark,
        tmp_path / "table",
        tables.TableLayout(("key",), "day", key_fixes_day=True),
    )
    table.append(make_batch(0, "1", "old"))
    with measured(spark, {}) as metrics:
        table.upsert(make_batch(4000, "id % 3", "new"), not_older(["version"]))
    expected = [
        (n, "new" if n >= 8000 or (n >= 4000 and n % 3) else "old")
        for n in range(12_000)
    ]
    assert collect_sorted_values(table.read(), "id", "origin") == expected
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: (.*)",
        get_physical_plan(metrics.written[-1]),
    )
    assert [columns for columns in broadcast_inputs if "key#" in columns] == []
