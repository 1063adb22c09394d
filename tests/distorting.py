"""Generate a fuzzed copy of an export for testing.

Injects nulls, blanks, duplicate rows, duplicate IDs, ties, truncated payloads and JSON values of the wrong type.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forgelake.sources.schemas import BY_TABLE

# Key columns per table. Rows with the same key remain exact duplicates after fuzzing.
_KEY_COLUMNS = {
    "webhook_requests": ("request_id",),
    "webhook_deliveries": ("object_path", "row_index"),
    "audit_records": (
        "normalized_at",
        "source_object_key",
        "source_object_version",
        "source_record_index",
    ),
    "billing_envelopes": ("object_path", "line_number"),
    "usage_envelopes": ("object_path", "record_index"),
    "usage_windows": (
        "enterprise_id",
        "user_id",
        "report_start_day",
        "report_end_day",
        "retrieved_at",
    ),
    "license_pages": ("enterprise_slug", "snapshot_date", "page_number"),
    "seat_snapshots": ("organization_id", "snapshot_at", "assignee_id", "total_seats"),
}
# Non-key columns that upstream writers always populate.
_NON_NULL_COLUMNS = {
    "webhook_requests": ("request_time_epoch_ms",),
    "audit_records": (
        "document_id",
        "event_timestamp",
        "payload_sha256",
        "raw_payload",
        "record_family",
    ),
    "billing_envelopes": ("object_modified_at",),
    "usage_envelopes": ("object_modified_at",),
    "license_pages": ("collected_at", "http_status"),
}
_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def write_fuzzed_export(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    """Write a fuzzed copy of an export. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    for name in BY_TABLE:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name in _KEY_COLUMNS:
            table = pa.Table.from_pylist(
                _fuzz_rows(name, table.to_pylist(), rng), table.schema
            )
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def _fuzz_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    def get_key(row: dict) -> tuple:
        return tuple(row[column] for column in _KEY_COLUMNS[table])

    def fuzz_cell(column: str, value):
        draw = 1 if column in _KEY_COLUMNS[table] else rng.random()
        if draw < 0.02 and column not in _NON_NULL_COLUMNS.get(table, ()):
            return None
        if draw < 0.05:
            return rng.choice(rows)[column]
        if draw < 0.4 and value and column in ("raw_payload", "body"):
            return _fuzz_document(value, rng)
        if draw < 0.06 and isinstance(value, str) and column not in _PARTITION_COLUMNS:
            return rng.choice(["", " ", value.upper(), f" {value} "])
        return value

    fuzzed_by_key = {
        get_key(row): {
            column: fuzz_cell(column, value) for column, value in row.items()
        }
        for row in rows
    }
    rows_with_duplicates = rows + (
        rng.choices(rows, k=len(rows) // 20) if table != "license_pages" else []
    )
    return [
        fuzzed_by_key[get_key(row)]
        for row in rng.sample(rows_with_duplicates, len(rows_with_duplicates))
    ]


def _fuzz_document(text: str, rng: random.Random) -> str:
    try:
        text = json.dumps(
            _fuzz_value(json.loads(text), rng), ensure_ascii=rng.random() < 0.5
        )
    except ValueError:
        return text
    return text[: rng.randrange(len(text))] if rng.random() < 0.03 else text


def _fuzz_value(value, rng: random.Random):
    if rng.random() < 0.05:
        return rng.choice(_get_replacement_values(value))
    if isinstance(value, dict):
        return {
            key: _fuzz_value(child, rng)
            for key, child in value.items()
            if rng.random() > 0.02
        }
    if isinstance(value, list):
        return [_fuzz_value(element, rng) for element in value]
    return value


def _get_replacement_values(value) -> list:
    match value:
        case bool():
            return [None, "true", " False ", "maybe", 0, not value]
        case int() | float():
            return [
                None,
                str(value),
                f" {value} ",
                "n/a",
                "",
                value + 0.25,
                0,
                -value,
                True,
            ]
        case str():
            timestamps = [
                1781234567,
                1781234567123,
                "1781234567",
                "2026-07-01T23:30:00.5-05:00",
            ]
            return [
                None,
                "",
                " ",
                f" {value} ",
                value.upper(),
                'é😀\n"\\',
                "[x]",
                *timestamps,
            ]
        case list():
            return [
                None,
                [],
                {},
                "x",
                7,
                value * 2,
                [None, *value],
                [*value, "x", [1], 3],
                {"a": value},
            ]
        case _:
            return [None, {}, [], "x", 5, False, [value]]
