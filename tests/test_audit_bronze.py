"""Tests for normalizing, quarantining, replaying and directly reading gzip audit objects. All events are synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from forgelake.jobs import audit_bronze
from forgelake.jobs.audit_bronze import AuditBronze
from forgelake.plans.audit import normalize
from forgelake.plans.audit.replay import KeyRange
from forgelake.queries import audit as queries
from forgelake.runs import Run
from forgelake.sources.audit_files import read_audit_files, stream_audit_files
from forgelake.sources.bronze import AUDIT, AUDIT_QUARANTINE
from forgelake.streaming import audit as streams
from tests.builders import (
    at,
    make_audit_object,
    crash_before_publishing,
    make_input_df,
    to_epoch_millis,
    sha256,
    write_export,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values

NOON_MILLIS = to_epoch_millis("06-01 12:00")
# Pairs of (input event fields, expected column values).
EVENT_CASES = [
    (
        {"action": "a.b.c", "actor": " Zoë "},
        {"action_category": "a", "action_name": "b.c", "actor": " Zoë "},
    ),
    (
        {"action": "plain", "event_id": "e"},
        {"action_category": "plain", "action_name": None, "document_id": "e"},
    ),
    (
        {"action": "", "_document_id": 5},
        {"action": "", "action_category": None, "document_id": "5"},
    ),
    (
        {"actor": True, "user": {"id": 1}, "route": 1.5},
        {"actor": "True", "user_login": None, "route": "1.5"},
    ),
    (
        {"actor_id": " 42 ", "user_id": 7.9, "org_id": True},
        {"actor_id": 42, "user_id": 7, "organization_id": None},
    ),
    (
        {"actor_id": "12.5", "status_code": 2**40, "user_id": 10**30},
        dict.fromkeys(("actor_id", "status_code", "user_id")),
    ),
    ({"actor_is_bot": " False "}, {"actor_is_bot": False}),
    (
        {"actor_is_bot": "yes", "truncated": True},
        {"actor_is_bot": None, "truncated": None},
    ),
    (
        {"org": None, "organization": "x", "organization_id": 3},
        {"organization": None, "organization_id": 3},
    ),
    (
        {"repository": {"full_name": "", "name": "n"}, "repo": "r", "repo_id": 4},
        {"repository": "n", "repository_id": 4},
    ),
    (
        {"repository": "", "repo": "r", "repository_id": None, "repo_id": 4},
        {"repository": "r", "repository_id": None},
    ),
    ({"repository": {}, "repo": {"name": "n"}}, {"repository": None}),
    (
        {"@timestamp": f" {NOON_MILLIS // 1000} "},
        {"event_timestamp": at("06-01 12:00")},
    ),
    (
        {"@timestamp": "2026-06-01T14:00:00.123999+02:00"},
        {"event_timestamp": at("06-01 12:00:00.123")},
    ),
    (
        {"type": "request", "event_id": "e", "endpoint": "/v1"},
        {"record_family": "audit", "assistant_record_type": None},
    ),
    (
        {"type": "response", "event_id": "e", "endpoint": "/v1", "body": None},
        {
            "record_family": "assistant_usage",
            "assistant_record_type": "response",
            "truncated": False,
        },
    ),
]


def make_event_json(**fields) -> str:
    return json.dumps({"@timestamp": NOON_MILLIS, **fields})


@pytest.fixture
def target(warehouse, tmp_path):
    return AuditBronze(warehouse, str(tmp_path / "bronze"), str(tmp_path / "refused"))


def write_file(directory: Path, name: str, content: bytes) -> None:
    path = directory / f"{name}.json.log.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_casts_valid_values_and_nulls_invalid_values(spark, tmp_path):
    text = (
        "".join(make_event_json(**fields) for fields, _ in EVENT_CASES)
        + f'{{ "z": {{"b": "é", "a": 1}}, "created_at": {NOON_MILLIS} }}'
    )
    records = collect_rows(
        queries.audit_normalize_run(
            spark, write_export(tmp_path, audit_objects=[make_audit_object("a", text)])
        )
    )
    *case_records, record_without_id = sorted(
        records, key=lambda record: record["source_record_index"]
    )
    for record, (_, expected) in zip(case_records, EVENT_CASES, strict=True):
        assert {name: record[name] for name in expected} == expected
    canonical_json = f'{{"created_at":{NOON_MILLIS},"z":{{"a":1,"b":"é"}}}}'
    assert (record_without_id["raw_payload"], record_without_id["document_id"]) == (
        canonical_json,
        sha256(canonical_json),
    )


def test_sample_records_round_trip_through_gzip_objects(spark, sample_dir, tmp_path):
    lineage_columns = (
        *normalize.LINEAGE,
        "normalized_at",
        "year",
        "month",
        "day",
        "hour",
    )
    records_df = spark.read.parquet(f"{sample_dir}/audit_records.parquet").drop(
        *lineage_columns
    )
    events = [
        json.loads(payload)
        for payload in collect_sorted_values(records_df, "raw_payload")
    ]
    reformatted_payloads = [
        json.dumps(dict(reversed(fields.items())), indent=1) for fields in events
    ]
    objects = [
        make_audit_object(str(part), "".join(reformatted_payloads[part::8]))
        for part in range(8)
    ]
    assert_same_rows(
        queries.audit_normalize_run(
            spark, write_export(tmp_path, audit_objects=objects)
        ).drop(*lineage_columns),
        records_df,
    )


def test_quarantines_invalid_objects_and_records_without_affecting_valid_ones(
    spark, tmp_path
):
    # Synthetic, deliberately corrupted files.
    bad_timestamp_events = [
        {"@timestamp": value, "created_at": NOON_MILLIS}
        for value in (None, True, "soon", {"ms": 1}, 1e30)
    ]
    mixed_text = f'\ufeff[{make_event_json()}, 17, []]\n{" ".join(map(json.dumps, bad_timestamp_events))}{{}}{make_event_json(note="x" * 1_000_000)}{make_event_json()}'
    objects = [
        *[make_audit_object("mixed", mixed_text)] * 2,
        make_audit_object(
            "members",
            content=gzip.compress(make_event_json()[:9].encode())
            + gzip.compress(make_event_json()[9:].encode()),
        ),
        make_audit_object("empty-list", "[]", size_bytes=None),
        make_audit_object(
            "announced-large", make_event_json(), size_bytes=20 * 2**20 + 1
        ),
        make_audit_object("bomb", " " * (100 * 2**20) + make_event_json()),
        make_audit_object("cut-json", make_event_json() + make_event_json()[:-1]),
        make_audit_object(
            "cut-gzip", content=gzip.compress(make_event_json().encode())[:-4]
        ),
        make_audit_object("latin", content=gzip.compress(b'"\xe9"')),
        make_audit_object("blank", " \n"),
        make_audit_object("unfetched", content=None),
        make_audit_object("other", "?", object_key="other.txt"),
    ]
    export_dir = write_export(tmp_path, audit_objects=objects)
    quarantined_df = queries.audit_quarantine(spark, export_dir)
    corrupt_reason = "invalid_gzip_or_json"
    reasons = [
        *["record_is_not_an_object"] * 2,
        *["missing_event_timestamp"] * 2,
        *["invalid_event_timestamp"] * 3,
    ]
    assert collect_sorted_values(
        quarantined_df,
        "split(source_object_key, '[.]')[0]",
        "source_record_index",
        "reason",
    ) == [
        ("announced-large", None, "compressed_object_too_large"),
        ("blank", None, corrupt_reason),
        ("bomb", None, "uncompressed_object_too_large"),
        *((name, None, corrupt_reason) for name in ("cut-gzip", "cut-json", "latin")),
        *(("mixed", index, reason) for index, reason in enumerate(reasons, 1)),
        ("mixed", 8, "missing_event_timestamp"),
        ("mixed", 9, "normalized_record_too_large"),
        ("unfetched", None, corrupt_reason),
    ]
    assert collect_sorted_values(queries.audit_normalize_stream(spark, export_dir)) == [
        (at("06-01 10:00"), 11, 7, 23, 5, 18, 0)
    ]


def test_files_are_normalized_exactly_once_after_crash(spark, target, tmp_path):
    def run_stream() -> None:
        streams.normalize_objects(
            stream_audit_files(spark, tmp_path / "source"),
            target,
            tmp_path / "progress",
        )

    write_file(
        tmp_path / "source", "2026/06/01/a", gzip.compress(make_event_json().encode())
    )
    run_stream()
    write_file(
        tmp_path / "source",
        "2026/06/02/b",
        gzip.compress(f'{make_event_json()}"private"'.encode()),
    )
    with crash_before_publishing(audit_bronze.JOB):
        run_stream()
    run_stream()

    records_df = AUDIT.read(spark, target.bronze_path)
    assert collect_sorted_values(records_df, "source_object_key") == [
        "2026/06/01/a.json.log.gz",
        "2026/06/02/b.json.log.gz",
    ]
    assert records_df.filter(
        "concat(year, month, day, hour) != date_format(normalized_at, 'yyyyMMddHH')"
    ).isEmpty()
    assert collect_sorted_values(
        AUDIT_QUARANTINE.read(spark, target.quarantine_path), "reason"
    ) == ["record_is_not_an_object"]
    assert not any(
        "private" in path.read_text()
        for path in Path(target.quarantine_path).rglob("*.json")
    )
    assert collect_sorted_values(
        target.warehouse.recorded(audit_bronze.JOB), "source_records"
    ) == [1, 2]


@pytest.fixture
def reading_three_bytes_fails(spark):
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "2")
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


@pytest.mark.usefixtures("reading_three_bytes_fails")
def test_oversized_files_and_files_outside_key_range_are_not_opened(spark, tmp_path):
    root = tmp_path / "raw files"
    write_file(root, "a/sm+all 100%", b"12")
    write_file(root, "b/large", b"123")
    assert collect_sorted_values(
        read_audit_files(spark, root, max_bytes=2), "size_bytes", "content"
    ) == [(2, b"12"), (3, None)]
    for notifications_df in (
        KeyRange(end_key="b").select(read_audit_files(spark, root)),
        read_audit_files(spark, root, "a"),
    ):
        assert collect_sorted_values(notifications_df, "object_key", "content") == [
            ("a/sm+all 100%.json.log.gz", b"12")
        ]
    assert read_audit_files(spark, root, "missing").isEmpty()


def test_replay_processes_each_key_once_and_is_resumable(spark, target):
    objects = [
        make_audit_object(f"p/{name}", make_event_json()) for name in "abcdefg"
    ] + [
        make_audit_object(
            "p/c", make_event_json() * 2 + "1", version_id="v0", arrived_at=at("06-02")
        ),
        make_audit_object("p/d", content=b"?", version_id="v2"),
        make_audit_object("p/c", object_key="p/c.txt"),
        make_audit_object("q/c"),
    ]
    notifications_df = make_input_df(spark, "audit_objects", objects)
    suffix = ".json.log.gz"

    def replay(start_after: str, max_calls: int | None) -> list:
        report_df = target.replay_range(
            notifications_df,
            KeyRange("p/", start_after, f"p/f{suffix}"),
            Run.start(),
            2,
            max_calls,
        )
        return [
            (key[2], version, call_number, resume_key[2], *counts)
            for key, version, call_number, resume_key, *counts in collect_sorted_values(
                report_df
            )
        ]

    assert replay(f"p/a{suffix}", max_calls=1) == [
        ("b", "v1", 1, "c", 1, 0),
        ("c", "v0", 1, "c", 2, 1),
    ]
    assert replay(f"p/c{suffix}", None) == [
        ("d", "v2", 1, "e", 0, 1),
        ("e", "v1", 1, "e", 1, 0),
        ("f", "v1", 2, "f", 1, 0),
    ]
    assert AUDIT.read(spark, target.bronze_path).count() == 5

    listed_report_df = target.replay_listed(
        notifications_df, [(f"p/c{suffix}", "v1"), (f"p/d{suffix}", None)], Run.start()
    )
    assert collect_sorted_values(listed_report_df) == [
        (f"p/c{suffix}", "v1", 1, 0),
        (f"p/d{suffix}", "v2", 0, 1),
    ]


def test_replay_rejects_invalid_batch_sizes_and_non_audit_keys(spark, target):
    notifications_df = make_input_df(spark, "audit_objects", [])
    for batch_size in (0, 10_001):
        with pytest.raises(ValueError, match="1 to 10000"):
            target.replay_range(notifications_df, KeyRange(), Run.start(), batch_size)
    with pytest.raises(ValueError, match="no audit object"):
        target.replay_listed(notifications_df, [("notes.txt", None)], Run.start())


def test_raw_reports_match_python_reference_implementation(spark, sample_dir, tmp_path):
    lines = [
        "\ufeff" + make_event_json(_document_id="x", action="old", actor="a") + "\r",
        make_event_json(_document_id="x", action="new", actor="a"),
        make_event_json(
            _document_id="x", action="timeless", **{"@timestamp": str(NOON_MILLIS + 1)}
        ),
        make_event_json(_document_id="y", actor=7, **{"@timestamp": 2.0 * NOON_MILLIS}),
        make_event_json(_document_id=""),
        make_event_json(_document_id=1),
        make_event_json(_document_id="z") * 2,
        f"[{make_event_json(_document_id='z')}]",
        "{",
    ]
    objects = collect_rows(
        spark.read.parquet(f"{sample_dir}/audit_objects.parquet")
    ) + [
        make_audit_object("odd", "\n".join(lines)),
        make_audit_object(
            "odd", make_event_json(_document_id="superseded"), version_id="v0"
        ),
    ]
    events = sorted(_compute_expected_events(objects), key=lambda event: event[:3])
    deduplicated_events = {
        fields["_document_id"]: fields
        for *_, fields in events
        if _string_or_none(fields.get("_document_id"))
    }.values()
    actor_counts = Counter(
        action
        for action, actor in {
            (event.get("action"), _string_or_none(event.get("actor")))
            for event in deduplicated_events
        }
        if actor is not None
    )
    expected_counts = Counter(fields.get("action") for fields in deduplicated_events)

    export_dir = write_export(tmp_path, audit_objects=objects)
    actual_counts = collect_sorted_values(
        queries.raw_audit_action_counts(spark, export_dir)
    )
    assert set(actual_counts) == {
        (action, count, actor_counts[action])
        for action, count in expected_counts.items()
    }
    recent_events = collect_sorted_values(
        queries.recent_raw_audit_events(spark, export_dir), "object_key", "line_number"
    )
    assert recent_events == sorted(
        (key, line_number) for _, key, line_number, _ in events[-100:]
    )


def _compute_expected_events(objects: list[dict]):
    latest_by_key = {
        row["object_key"]: row
        for row in sorted(
            objects, key=lambda row: (row["arrived_at"], row["version_id"])
        )
    }
    for key, row in latest_by_key.items():
        try:
            text = gzip.decompress(row["content"]).decode("utf-8-sig")
        except (TypeError, OSError, EOFError, ValueError):
            continue
        if not key.endswith(".json.log.gz") or len(text) > 100 * 2**20:
            continue
        for line_number, line in enumerate(text.split("\n"), 1):
            try:
                fields = {**json.loads(line)}
            except (TypeError, ValueError):
                continue
            timestamp = fields.get("@timestamp")
            yield (
                timestamp if type(timestamp) is int else float("-inf")
            ), key, line_number, fields


def _string_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def test_empty_file_is_quarantined_once(spark, warehouse, tmp_path):
    (tmp_path / "raw" / "a b+c").mkdir(parents=True)
    (tmp_path / "raw" / "a b+c" / "empty.json.log.gz").touch()
    (tmp_path / "raw" / "a b+c" / "sound.json.log.gz").write_bytes(gzip.compress(b"[]"))
    bronze = AuditBronze(warehouse, str(tmp_path / "bronze"), str(tmp_path / "refused"))
    assert collect_sorted_values(
        bronze.run(tmp_path / "raw"),
        "sum(objects_processed)",
        "sum(objects_quarantined)",
    ) == [(2, 1)]

    (tmp_path / "raw" / "later.json.log.gz").touch()
    bronze.refuse_empty_files(tmp_path / "raw")
    assert collect_sorted_values(
        AUDIT_QUARANTINE.read(spark, bronze.quarantine_path),
        "source_object_key",
        "reason",
    ) == [
        ("a b+c/empty.json.log.gz", "invalid_gzip_or_json"),
        ("later.json.log.gz", "invalid_gzip_or_json"),
    ]


def test_large_numbers_are_preserved_verbatim_without_affecting_other_records(spark):
    events = [
        f'{{"@timestamp":{NOON_MILLIS},"size":[{size}]}}'
        for size in ("1e999", "9" * 900, "1", "9" * 5000)
    ]
    outcomes_df = normalize.normalize(
        make_input_df(
            spark, "audit_objects", [make_audit_object("a", " ".join(events))]
        ),
        Run.start().at,
    )
    assert collect_sorted_values(
        normalize.valid_records(outcomes_df), "raw_payload"
    ) == sorted(events[:3])
    # Spark cannot parse numbers longer than 1000 digits, so only that record is rejected.
    assert collect_sorted_values(
        outcomes_df.filter("reason IS NOT NULL"), "source_record_index"
    ) == [3]


def test_latest_raw_event_is_listed_regardless_of_file_size(spark, tmp_path):
    event = json.dumps(
        {"@timestamp": NOON_MILLIS, "_document_id": "a", "action": "repo.create"}
    )
    export_dir = write_export(
        tmp_path,
        audit_objects=[make_audit_object("large", (" " * 2**20 + "\n") * 101 + event)],
    )
    assert collect_sorted_values(
        queries.recent_raw_audit_events(spark, export_dir), "action", "line_number"
    ) == [("repo.create", 102)]
    assert queries.raw_audit_action_counts(spark, export_dir).isEmpty()
