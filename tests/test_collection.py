"""Tests for the collection task grid and the ingestion of archived downloads into bronze."""

from __future__ import annotations

import gzip
import json
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from forgelake.plans.usage import collection as plans
from forgelake.queries import usage as queries
from forgelake.storage import collected
from forgelake.streaming.usage import load_folders
from tests.builders import (
    at,
    make_download,
    make_input_df,
    parse_date,
    sha256,
    write_export,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_values


def to_json_lines(*records) -> bytes:
    return "".join(json.dumps(record) + "\n" for record in records).encode()


def test_billing_items_fall_back_to_response_level_fields(spark, tmp_path):
    # Synthetic responses, deliberately corrupted.
    populated_item = {
        "organizationName": "o",
        "user": " u",
        "model": "m",
        "costCenter": {"name": "c"},
        "netAmount": -0.1,
    }
    blank_item = {
        "organization": "",
        "organizationName": "unused",
        "user": "",
        "costCenter": {},
        "netAmount": 3,
    }
    response = {
        "organization": "O",
        "user": "U",
        "costCenter": {"id": "I", "name": "C"},
        "usageItems": [populated_item, blank_item, blank_item],
    }
    downloads = [
        make_download("billing", "ai_credit", to_json_lines(response)),
        make_download("billing", "ai_credit", to_json_lines(response), file_index=1),
        make_download(
            "billing", "ai_credit", to_json_lines(response), "09-02", http_status=204
        ),
        make_download("billing", "ai_credit", to_json_lines(response)[:-3], "09-03"),
        make_download("billing", "ai_credit", to_json_lines({}), "09-04"),
        make_download("billing", "users", to_json_lines(response), "09-05"),
        make_download(
            "billing", "ai_credit", to_json_lines(response), "09-06", file_index=1
        ),
        make_download("billing", "ai_credit", to_json_lines({}), "09-07"),
        make_download(
            "billing", "ai_credit", None, "09-07", file_index=1, http_status=500
        ),
    ]
    export_dir = write_export(tmp_path, report_downloads=downloads)
    envelopes_df = queries.billing_collect_run(spark, export_dir)
    columns = (
        "organization_login",
        "user_login",
        "model",
        "cost_center_id",
        "cost_center_name",
        "net_amount",
    )
    assert collect_sorted_values(envelopes_df, "line_number", *columns) == [
        (1, "o", " u", "m", None, "c", -0.1),
        (2, "O", "U", None, "I", "C", 3.0),
        (3, "O", "U", None, "I", "C", 3.0),
    ]
    expected_task = (
        "billing:ai_credit:2026-09-01:2026-09-14",
        at("09-14 08:00:00.250"),
    )
    assert set(
        collect_sorted_values(envelopes_df, "collection_id", "collected_at")
    ) == {expected_task}
    assert collect_sorted_values(
        queries.billing_collect_manifests(spark, export_dir),
        "day(report_day)",
        "status",
        "record_count",
    ) == [
        (1, "collected", 3),
        (2, "http_error", None),
        (3, "invalid_content", None),
        (4, "collected", 0),
        (5, "unsupported", None),
        (6, "misnumbered_files", None),
        (7, "http_error", None),
    ]


def test_billing_envelopes_match_sample_usage_items(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/report_downloads.parquet").to_pylist():
        items = (
            (_parse_json_object(row["content"]) or {}).get("usageItems")
            if row["source"] == "billing"
            else None
        )
        for line_number, item in enumerate(items or [], 1):
            expected.append(
                {
                    name: row[name]
                    for name in (
                        "enterprise_slug",
                        "report_type",
                        "report_day",
                        "collection_date",
                    )
                }
                | {
                    "line_number": line_number,
                    "raw_payload": _to_canonical_json(item),
                    "unit_type": item["unitType"],
                }
                | {
                    "gross_quantity": float(item["grossQuantity"]),
                    "price_per_unit": item["pricePerUnit"],
                }
            )
    assert_same_rows(
        queries.billing_collect_run(spark, sample_dir).select(*expected[0]), expected
    )


def test_usage_ids_resolve_from_aliases_or_nested_objects(spark, tmp_path):
    records = [
        {
            "user_id": None,
            "userId": "7",
            "login": " a",
            "org": "o",
            "team_id": 3,
            "team": {"id": 9},
        },
        {
            "user_id": 0,
            "userId": 7,
            "user_login": "",
            "user": {"id": "8", "login": "b"},
            "team_id": 0,
            "team": "t",
        },
        {"user_id": "none", "user": {"id": 8}, "organization": {"login": "p"}},
        {"user_id": 42.0, "team_id": 0.0, "team": {"id": 5}},
    ]
    export_dir = write_export(
        tmp_path,
        report_downloads=[make_download("usage", "users", to_json_lines(*records))],
    )
    columns = ("record_index", "user_id", "user_login", "organization_login", "team_id")
    assert collect_sorted_values(
        queries.usage_collect_run(spark, export_dir), *columns
    ) == [
        (0, 7, " a", "o", 3),
        (1, 8, "b", None, None),
        (2, None, None, "p", None),
        (3, 42, None, None, 5),
    ]


def test_usage_collection_matches_python_reference(spark, sample_dir, tmp_path):
    # Synthetic files, deliberately corrupted.
    valid_content = to_json_lines({"b": "é", "a": 1.50}, {"b": "é", "a": 1.5})
    edge_case_tasks = [
        [gzip.compress(valid_content), b"", b'\r\n{"c": 1}\r\n \n{"c": 2}'],
        [valid_content, b'\n{"a": 1}\n[1]\n{', b"{"],
        [gzip.compress(valid_content)[:-6]],
        [b'{\n"\xff"'],
        [None],
    ]
    downloads = pq.read_table(f"{sample_dir}/report_downloads.parquet").to_pylist() + [
        make_download("usage", "users", content, f"01-0{day}", file_index=index)
        for day, files in enumerate(edge_case_tasks, 1)
        for index, content in enumerate(files)
    ]
    key_columns = ("enterprise_slug", "report_type", "report_day", "collection_date")
    files = sorted(
        (*map(row.get, key_columns), row["file_index"], row)
        for row in downloads
        if row["source"] == "usage"
    )
    expected_manifests, expected_envelopes = [], []
    for task_key, group in groupby(
        files, key=lambda file: dict(zip(key_columns, file))
    ):
        task_result, records = _compute_expected_task_result([row for *_, row in group])
        expected_manifests.append(task_key | task_result)
        expected_envelopes += [
            task_key
            | {"record_index": n, "raw_payload": payload, "record_id": sha256(payload)}
            for n, payload in enumerate(records)
        ]

    export_dir = write_export(tmp_path, report_downloads=downloads)
    assert_same_rows(
        queries.usage_collect_manifests(spark, export_dir), expected_manifests
    )
    assert_same_rows(
        queries.usage_collect_run(spark, export_dir).select(*expected_envelopes[0]),
        expected_envelopes,
    )


@pytest.mark.parametrize("stored_as", [bytes, gzip.compress])
def test_file_split_across_partitions_preserves_record_order(spark, stored_as):
    contents = [
        stored_as(to_json_lines(*({"user_id": user_id} for user_id in user_ids)))
        for user_ids in (range(1, 901), range(901, 921))
    ]
    downloads = [
        make_download("usage", "users", content, file_index=index)
        for index, content in enumerate(contents)
    ]
    extracted_df = plans.extract_records(
        make_input_df(spark, "report_downloads", downloads).coalesce(1),
        "usage",
        part_bytes=100,
    )
    assert (
        len(
            set(
                collect_sorted_values(
                    extracted_df.filter("file_index = 0"), "spark_partition_id()"
                )
            )
        )
        > 1
    )

    manifests_df = plans.manifests(extracted_df, "usage")
    assert collect_sorted_values(
        manifests_df, "file_count", "stored_bytes", "record_count"
    ) == [(2, sum(map(len, contents)), 920)]
    assert collect_sorted_values(plans.archived_files(extracted_df), "file_index") == [
        0,
        1,
    ]
    envelopes_df = plans.build_envelopes(
        extracted_df, plans.part_offsets(extracted_df, manifests_df), "usage"
    )
    assert collect_sorted_values(envelopes_df, "record_index", "user_id") == list(
        enumerate(range(1, 921))
    )


def test_parse_error_in_later_split_reports_file_line_number(spark):
    # Synthetic files, deliberately corrupted.
    valid_content = '{"name": "é"}\r\n\n'.encode() * 50
    contents = [
        valid_content,
        valid_content + b"[]\n" + valid_content + b"{",
        b"{\n" + valid_content + b"\xff",
        gzip.compress(b"{\n" + valid_content)[:-6],
    ]
    downloads = [
        make_download("usage", "users", content, f"09-0{day}")
        for day, content in enumerate(contents, 1)
    ]
    unsplit_df, split_df = (
        plans.manifests(
            plans.extract_records(
                make_input_df(spark, "report_downloads", downloads), "usage", part_bytes
            ),
            "usage",
        )
        for part_bytes in (1 << 20, 11)
    )
    assert collect_sorted_values(
        split_df, "day(report_day)", "status", "record_count", "bad_line_number"
    ) == [
        (1, "collected", 50, None),
        (2, "invalid_content", None, 101),
        (3, "invalid_content", None, None),
        (4, "invalid_content", None, None),
    ]
    assert_same_rows(split_df, collect_rows(unsplit_df))


def test_task_grid_reports_missing_and_failed_downloads(spark, tmp_path):
    downloads = [
        make_download("usage", "users", b"x", "09-04"),
        make_download("usage", "users", None, "09-05", http_status=204),
        make_download("billing", "ai_credit", None, "09-13", http_status=204),
        make_download("usage", "users", b"x", "09-11"),
    ]
    grid_df = queries.report_task_grid(
        spark, write_export(tmp_path, report_downloads=downloads)
    )
    assert grid_df.count() == 42
    assert collect_sorted_values(
        grid_df.filter("status != 'missing'"), "report_day", "status", "files"
    ) == [
        (parse_date("09-04"), "landed", 1),
        (parse_date("09-05"), "no_data", 0),
        (parse_date("09-13"), "failed", 0),
    ]


def _compute_expected_task_result(files: list[dict]) -> tuple[dict, list[str]]:
    stored_files = [file for file in files if file["content"] is not None]
    records, parse_errors = [], []
    for file in stored_files:
        try:
            text = (gzip.decompress if file["content"][:2] == b"\x1f\x8b" else bytes)(
                file["content"]
            ).decode()
        except (EOFError, OSError, ValueError):
            parse_errors.append((file["file_index"], None))
            continue
        records_by_line = {
            line_number: _parse_json_object(line)
            for line_number, line in enumerate(text.split("\n"), 1)
            if line.strip()
        }
        records += map(_to_canonical_json, records_by_line.values())
        parse_errors += [
            (file["file_index"], line_number)
            for line_number, record in records_by_line.items()
            if record is None
        ]
    status_conditions = {
        "unsupported": files[0]["report_type"]
        not in ("enterprise", "users", "repositories", "user_teams"),
        "http_error": any(file["http_status"] not in (200, 204) for file in files),
        "no_data": not stored_files,
        "invalid_content": parse_errors,
        "collected": True,
    }
    status = next(filter(status_conditions.get, status_conditions))
    bad_file_index, bad_line_number = (
        parse_errors[0] if status == "invalid_content" else (None, None)
    )
    return {
        "status": status,
        "file_count": len(stored_files),
        "stored_bytes": sum(len(file["content"]) for file in stored_files),
        "record_count": len(records) if status in ("collected", "no_data") else None,
        "bad_file_index": bad_file_index,
        "bad_line_number": bad_line_number,
    }, (records if status == "collected" else [])


def _parse_json_object(text: str | bytes | None) -> dict | None:
    try:
        return {**json.loads(text)}
    except (TypeError, ValueError):
        return None


def _to_canonical_json(record: dict | None) -> str:
    return json.dumps(record, sort_keys=True, separators=(",", ":"))
