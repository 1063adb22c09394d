"""Tests that audit records already clustered by day produce the same rows and partitions as shuffled records."""

from __future__ import annotations

from forgelake.jobs import audit_silver
from forgelake.runs import Run
from forgelake.warehouse import Warehouse
from tests.builders import at, make_audit_record, make_input_df
from tests.comparing import assert_same_rows, collect_rows


def test_late_undated_and_conflicting_records_match_with_and_without_shuffle(
    spark, tmp_path, monkeypatch
):
    late_record = make_audit_record("late", event_timestamp=at("05-20"))
    undated_record = make_audit_record("undated", event_timestamp=None)
    first_batch = [
        late_record,
        undated_record,
        make_audit_record("prompt"),
        make_audit_record("disputed"),
        make_audit_record("idle", action=None),
    ]
    second_batch = [
        late_record,
        make_audit_record("disputed", "06-02 10:00", payload="another"),
        make_audit_record("new", "06-02 10:00"),
    ]
    runs = (Run.start("first"), Run.start("second"))
    warehouses = []
    for min_rows in (0, 1000):
        monkeypatch.setattr(audit_silver, "_MIN_ROWS_PER_FILE", min_rows, raising=False)
        warehouses.append(Warehouse(spark, tmp_path / str(min_rows)))
        for rows, run in zip((first_batch, second_batch), runs):
            audit_silver.load(
                make_input_df(spark, "audit_records", rows), warehouses[-1], run
            )
    for table_name, expected_count in (("audit_events", 4), ("audit_event_copies", 7)):
        unshuffled_df, shuffled_df = (
            warehouse.table(table_name).read() for warehouse in warehouses
        )
        assert unshuffled_df.count() == expected_count
        assert_same_rows(unshuffled_df, collect_rows(shuffled_df))
