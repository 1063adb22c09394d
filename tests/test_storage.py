"""Tests for versioned tables, table maintenance, leases and staging."""

from __future__ import annotations

import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from forgelake.session import work_folder
from forgelake.storage import upkeep
from forgelake.storage.files import Folder
from forgelake.storage.lease import LeaseLostError, WriterActiveError, single_writer
from forgelake.storage.staging import staging
from forgelake.storage.table import (
    ConcurrentWriteError,
    TableLayout,
    SchemaMismatchError,
    Table,
    write_in_order,
)
from tests.builders import (
    SimulatedCrash,
    at,
    crash_before_publishing,
    parse_date,
    make_df,
)
from tests.comparing import collect_sorted_values

SCHEMA = "id int, time timestamp, value string"
LAYOUT = TableLayout(("id",), "day", "time")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path / "table", LAYOUT)
    seeded_table.upsert(
        make_df(
            spark, SCHEMA, (1, at("06-01"), "a"), (2, at("06-02"), "b"), (3, None, "c")
        )
    )
    return seeded_table


def list_partition_files(table: Table, day: str) -> set[str]:
    return {
        file for file in table.read().inputFiles() if f"day={parse_date(day)}" in file
    }


def list_files_on_disk(table: Table) -> set[Path]:
    return set(Path(table.data.path).rglob("*.parquet"))


def test_upsert_moves_keys_between_partitions_without_rewriting_others(spark, table):
    untouched_files = list_partition_files(table, "06-02")
    snapshot_df = table.read()
    table.upsert(
        make_df(
            spark,
            SCHEMA,
            (1, at("06-03"), "moved"),
            (3, at("06-03"), "dated"),
            (4, None, "new"),
        )
    )
    assert collect_sorted_values(table.read(), "id", "day", "value") == [
        (1, parse_date("06-03"), "moved"),
        (2, parse_date("06-02"), "b"),
        (3, parse_date("06-03"), "dated"),
        (4, None, "new"),
    ]
    assert list_partition_files(table, "06-02") == untouched_files
    assert collect_sorted_values(snapshot_df, "value") == ["a", "b", "c"]
    assert Table.open(spark, table.path).layout == LAYOUT


def test_schema_evolution_adds_but_never_drops_or_retypes_columns(spark, table):
    evolved_df = make_df(
        spark, "id int, time timestamp, extra int", (1, at("06-01"), 7)
    )
    with pytest.raises(SchemaMismatchError, match="lacks the columns extra"):
        table.check_schema(evolved_df.schema)
    table.upsert(evolved_df)
    table.check_schema(evolved_df.schema)
    assert collect_sorted_values(table.read(), "id", "value", "extra") == [
        (1, "a", 7),
        (2, "b", None),
        (3, "c", None),
    ]
    with pytest.raises(SchemaMismatchError, match="value is stored as string"):
        table.append(evolved_df.withColumnRenamed("extra", "value"))


def test_replace_days_clears_partitions_without_new_rows(spark, table):
    table.replace_days(
        make_df(spark, SCHEMA, (5, at("06-01"), "e")), [parse_date("06-02")]
    )
    assert collect_sorted_values(table.read(), "id") == [3, 5]
    table.replace_days(make_df(spark, SCHEMA))
    assert table.read().isEmpty()


def test_commit_from_stale_version_fails_and_leaves_table_unchanged(spark, table):
    base_version = table.version()
    table.append(make_df(spark, SCHEMA, (4, None, "d")))
    with pytest.raises(ConcurrentWriteError):
        table.publish(base_version, dropped=base_version.segments)
    assert table.read().count() == 4


def test_one_failed_write_leaves_all_tables_unchanged(spark, table, tmp_path):
    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        write_in_order(
            {
                table: lambda: table.append(table.read()),
                Table(spark, tmp_path / "other", LAYOUT): fail,
            }
        )
    assert table.read().count() == 3


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, table):
    for row_id in range(10, 14):
        table.append(
            make_df(spark, SCHEMA, (row_id, at("06-01"), "ü"), (-row_id, None, None))
        )
    table.append(make_df(spark, SCHEMA, (20, at("06-02"), "")))
    expected_rows = collect_sorted_values(table.read())
    untouched_files = list_partition_files(table, "06-02")
    base_version = table.version()

    with crash_before_publishing("table"):
        upkeep.compact(table)
    assert table.version() == base_version

    assert collect_sorted_values(upkeep.compact(table)) == [
        (None, 5, 1),
        (parse_date("06-01"), 5, 1),
        (parse_date("06-02"), 2, 2),
    ]
    assert collect_sorted_values(table.read()) == expected_rows
    assert list_partition_files(table, "06-02") == untouched_files
    upkeep.compact(table)
    assert table.version().number == base_version.number + 1


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    table = Table(spark, tmp_path / "table", TableLayout(("id",)))
    table.append(
        spark.range(24_000, numPartitions=24).selectExpr(
            "id", "sha2(string(id), 256) AS value"
        )
    )
    ((_, files_before, files_after),) = collect_sorted_values(
        upkeep.compact(table, target_bytes=128 * 1024)
    )
    assert files_before == 24 and 4 < files_after < 12
    assert collect_sorted_values(table.read(), "id") == list(range(24_000))
    assert collect_sorted_values(upkeep.compact(table, target_bytes=128 * 1024)) == [
        (None, files_after, files_after)
    ]


def test_compaction_concurrent_with_load_loses_no_rows(spark, table):
    for row_id in range(10, 15):
        table.append(make_df(spark, SCHEMA, (row_id, at("06-01"), "small")))
    with table.unpublished() as pending_commits:
        upkeep.compact(table)
    Table(spark, table.path, LAYOUT).upsert(
        make_df(spark, SCHEMA, (1, at("06-01"), "loaded"), (4, None, "loaded"))
    )
    with pytest.raises(ConcurrentWriteError):
        pending_commits[0]()
    with single_writer(spark, table.path, "versions"), pytest.raises(
        ConcurrentWriteError
    ):
        upkeep.compact(table)

    assert collect_sorted_values(
        upkeep.compact(table, days=upkeep.find_fragmented_days(table))
    ) == [(parse_date("06-01"), 6, 1)]
    assert collect_sorted_values(table.read(), "value") == [
        "b",
        "c",
        "loaded",
        "loaded",
        *["small"] * 5,
    ]


def test_replaced_files_expire_after_retention_period_but_are_not_deleted(spark, table):
    for value in ("second", "third"):
        table.upsert(make_df(spark, SCHEMA, (1, at("06-01"), value)))
    original_files = list_files_on_disk(table)
    for retention, state in (
        (timedelta(days=7), "retained"),
        (timedelta(0), "expired"),
    ):
        report_df = upkeep.classify_segments_by_retention(
            table, retention, longest_write=timedelta(0)
        )
        assert collect_sorted_values(
            report_df.filter("day = '2026-06-01'"), "state"
        ) == ["current", state, state]
    assert list_files_on_disk(table) == original_files


def test_retention_reads_history_on_executors_and_keeps_version_current_at_cutoff(
    spark, tmp_path, monkeypatch
):
    table, now, written_segments = (
        Table(spark, tmp_path / "table", LAYOUT),
        time.time(),
        [],
    )
    assert upkeep.classify_segments_by_retention(table).isEmpty()
    for age_days in (30, 20, 5, 1):
        with monkeypatch.context() as patch:
            patch.setattr(
                "forgelake.storage.table.time",
                SimpleNamespace(time=lambda age_days=age_days: now - age_days * 86_400),
            )
            table.replace_days(make_df(spark, SCHEMA, (1, at("06-01"), "a")))
        written_segments += table.version().segments

    driver_reads = []
    original_read_json = Folder.read_json
    monkeypatch.setattr(
        Folder,
        "read_json",
        lambda folder, name: driver_reads.append(name)
        or original_read_json(folder, name),
    )
    states = dict(
        collect_sorted_values(
            upkeep.classify_segments_by_retention(table, longest_write=timedelta(0)),
            "segment",
            "state",
        )
    )
    assert [states[segment] for segment in written_segments] == [
        "expired",
        "retained",
        "retained",
        "current",
    ]
    assert not driver_reads


@pytest.mark.parametrize("kept_bytes", [0, 20])
def test_retention_fails_on_corrupt_version_file(table, kept_bytes):
    # Simulate corruption by truncating the version file.
    (version_file,) = Path(table.path, "_versions").glob("*.json")
    version_file.write_bytes(version_file.read_bytes()[:kept_bytes])
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED|empty or missing"):
        upkeep.classify_segments_by_retention(
            table, longest_write=timedelta(0)
        ).collect()


def test_files_of_in_progress_write_are_not_orphans(spark, table):
    Table(spark, table.path, LAYOUT).write_segments(table.read())
    assert set(
        collect_sorted_values(
            upkeep.classify_segments_by_retention(table, timedelta(0)), "state"
        )
    ) == {"current", "recent"}


def test_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    with single_writer(spark, tmp_path, "tables", seconds=2):
        time.sleep(2.5)
        with pytest.raises(WriterActiveError), single_writer(spark, tmp_path, "tables"):
            pass
    (tmp_path / "_writers" / "tables" / "1000.000-killed").touch()
    with single_writer(spark, tmp_path, "tables"):
        pass


def test_writer_with_expired_lease_cannot_commit(spark, table, monkeypatch):
    with single_writer(spark, table.path, "job", seconds=0.5) as check_lease:
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_json", lambda *_: time.sleep(0.6))
            time.sleep(1)
        with pytest.raises(LeaseLostError):
            Table(spark, table.path, LAYOUT, check_lease).append(table.read())
    assert table.read().count() == 3


def test_staging_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_entries = set(checkpoint_dir.iterdir())
    with staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - original_entries) == 1
    assert set(checkpoint_dir.iterdir()) == original_entries


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(cluster_session, "result")
