"""Convert archived report downloads to bronze envelopes and track the outcome of each collection task.

A task is one report for one enterprise and day, fetched on one date. Tasks are all-or-nothing:
if any line is malformed, none of the task's records are published.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from forgelake.days import DayRange
from forgelake.functions.payload import (
    FieldType,
    bigint,
    double,
    extract_fields,
    json_text,
    nest_fields,
    verbatim,
)
from forgelake.functions.text import first_matching_label, is_not_in, quoted
from forgelake.functions.times import time_partition_columns
from forgelake.operators.grouping import summarize
from forgelake.operators.numbering import add_exclusive_prefix_sum
from forgelake.plans.usage.tables import BILLED_AMOUNTS, SOURCES, report_types
from forgelake.sources.archives import PART_BYTES, billing_items, report_records

TASK_KEY = ("enterprise_slug", "source", "report_type", "report_day", "collection_date")
MAX_WINDOW_DAYS = 31

# Start and end of each source's lookback window for late-arriving data, in days before the collection date.
_LATE_DATA_WINDOWS = {"billing": (7, 1), "usage": (10, 4)}
# The usage API returns 204 for days with no data.
_HTTP_ERROR = "http_status != 200 AND NOT (http_status = 204 AND source = 'usage')"
_IS_RECORD_SOURCE = "(source = 'usage' OR file_index = 0)"
# Every file has a part 0, so filtering on it counts each file once.
_PER_FILE = "FILTER (WHERE part = 0)"
_MAX_PARTS = 1 << 31
_FILES_PER_BLOCK = 4096

_is_truthy = FieldType(
    "boolean",
    lambda value: f"{value} != '' AND ({value} NOT IN ('0', '0.0', '-0.0') OR {value.has_type('STRING')})",
)
# Maps each usage envelope column to its field type, top-level aliases and nested fallback path.
_USAGE_COLUMNS = {
    "user_id": (bigint, ("user_id", "userId"), "user.id"),
    "user_login": (verbatim, ("user_login", "login"), "user.login"),
    "organization_id": (bigint, ("organization_id", "org_id"), "organization.id"),
    "organization_login": (
        verbatim,
        ("organization_login", "org_login", "org"),
        "organization.login",
    ),
    "repository_id": (bigint, ("repository_id", "repo_id"), "repository.id"),
    "repository_full_name": (
        verbatim,
        ("repository_full_name", "repo_full_name"),
        "repository.full_name",
    ),
    "team_id": (bigint, ("team_id",), "team.id"),
    "team_slug": (verbatim, ("team_slug",), "team.slug"),
}


def expected_tasks(
    collections: DataFrame, windows: Mapping[str, DayRange | None] | None = None
) -> DataFrame:
    """Generate one task per report type and window day for each ``enterprise_slug`` and ``collection_date``.

    A source with no entry in ``windows`` uses its default late-data window.
    """

    def build_report_structs(source: str) -> str:
        window = (windows or {}).get(source)
        if window:
            start, end = f"DATE '{window.start}'", f"DATE '{window.end}'"
        else:
            start, end = (
                f"date_sub(collection_date, {days})"
                for days in _LATE_DATA_WINDOWS[source]
            )
        return ", ".join(
            f"struct({quoted(source)} AS source, {quoted(report_type)} AS report_type, sequence({start}, {end}) AS days)"
            for report_type in report_types(source)
        )

    planned_reports = collections.selectExpr(
        "*", f"inline(array({', '.join(map(build_report_structs, SOURCES))}))"
    )
    return planned_reports.selectExpr("*", "explode(days) AS report_day").select(
        *TASK_KEY
    )


def task_status(tasks: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each expected task as 'missing', 'failed', 'no_data' or 'landed' without parsing its content."""
    download_stats = summarize(
        downloads, TASK_KEY, failed=f"bool_or({_HTTP_ERROR})", stored="count(content)"
    )
    status_expr = first_matching_label(
        {"missing": "stored IS NULL", "failed": "failed", "no_data": "stored = 0"},
        "landed",
    )
    return tasks.join(download_stats, list(TASK_KEY), "left").selectExpr(
        "enterprise_slug",
        "collection_date",
        "source",
        "report_type",
        "report_day",
        f"{status_expr} AS status",
        "coalesce(stored, 0) AS files",
    )


def extract_records(
    downloads: DataFrame, source: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return one row per record in a source's downloads, plus one ``is_summary`` row per download part."""
    files = downloads.filter(f"source = {quoted(source)}").selectExpr(
        "*",
        "bigint(octet_length(content)) AS stored_bytes",
        "sha2(content, 256) AS sha256",
    )
    extracted_rows = (
        billing_items(files)
        if source == "billing"
        else report_records(files, part_bytes)
    )
    return extracted_rows.selectExpr("*", "index_in_part IS NULL AS is_summary")


def archived_files(extracted_rows: DataFrame) -> DataFrame:
    """Return the size and SHA-256 checksum of each archived file, as stored."""
    files = extracted_rows.filter("is_summary AND part = 0 AND sha256 IS NOT NULL")
    return files.select(*TASK_KEY, "file_index", "stored_bytes", "sha256")


def manifests(extracted_rows: DataFrame, source: str) -> DataFrame:
    """Return each task's status, the location of its first malformed line and a fingerprint of its downloads.

    All of a task's downloads are included. A billing task has one response, so only its first file contributes records.
    """
    task_stats = summarize(
        extracted_rows.filter("is_summary"),
        TASK_KEY,
        refused=f"bool_or({_HTTP_ERROR})",
        file_count=f"count(stored_bytes) {_PER_FILE}",
        stored_bytes=f"coalesce(sum(stored_bytes) {_PER_FILE}, 0)",
        records=f"sum(record_count) FILTER (WHERE {_IS_RECORD_SOURCE})",
        indexes_repeat=f"count(DISTINCT file_index) < count(*) {_PER_FILE}",
        fingerprint=f"bit_xor(xxhash64(file_index, sha256, http_status, collected_at)) {_PER_FILE}",
        bad="min(struct(file_index, bad_line_number)) FILTER (WHERE stored_bytes IS NOT NULL AND record_count IS NULL)",
    )
    status_conditions = {
        "unsupported": is_not_in("report_type", report_types(source)),
        "invalid_task": "enterprise_slug IS NULL OR report_day IS NULL OR collection_date IS NULL",
        "http_error": "refused",
        "no_data": "file_count = 0",
        "invalid_content": "bad IS NOT NULL",
        "misnumbered_files": "indexes_repeat OR records IS NULL",
    }
    return task_stats.selectExpr(
        "*", f"{first_matching_label(status_conditions, 'collected')} AS status"
    ).selectExpr(
        *TASK_KEY,
        "status",
        "file_count",
        "stored_bytes",
        "CASE status WHEN 'collected' THEN records WHEN 'no_data' THEN 0 END AS record_count",
        "if(status = 'invalid_content', bad.file_index, NULL) AS bad_file_index",
        "if(status = 'invalid_content', bad.bad_line_number, NULL) AS bad_line_number",
        "fingerprint",
    )


def collection_counts(task_manifests: DataFrame) -> DataFrame:
    """Aggregate :func:`manifests` into one row counting successful reports, failed reports and collected records."""
    return summarize(
        task_manifests,
        [],
        reports_collected="count(record_count)",
        reports_failed="count_if(record_count IS NULL)",
        records_collected="nvl(sum(record_count), 0)",
    )


def part_offsets(extracted_rows: DataFrame, task_manifests: DataFrame) -> DataFrame:
    """Return each part's starting record offset within its task, for fully collected tasks only.

    Both sides of each join have at least one row per task, so neither is broadcast.
    """
    parts = (
        extracted_rows.filter(f"is_summary AND {_IS_RECORD_SOURCE}")
        .selectExpr(
            *TASK_KEY,
            "file_index",
            "part",
            "record_count",
            f"file_index * {_MAX_PARTS} + part AS place",
        )
        .hint("merge")
    )
    offsets = add_exclusive_prefix_sum(
        parts,
        TASK_KEY,
        "place",
        "record_count",
        "records_before",
        _FILES_PER_BLOCK * _MAX_PARTS,
    )
    offsets = offsets.drop("place", "record_count")
    return offsets.join(
        task_manifests.filter("status = 'collected'")
        .select(*TASK_KEY, "fingerprint")
        .hint("merge"),
        list(TASK_KEY),
    )


def build_envelopes(
    extracted_rows: DataFrame, offsets: DataFrame, source: str
) -> DataFrame:
    """Build bronze rows for the parts returned by :func:`part_offsets`.

    Records are numbered across a task's files by adding each part's offset, so the records of a task or a file
    never have to fit into one partition.
    """
    records = extracted_rows.filter("NOT is_summary").join(
        offsets, [*TASK_KEY, "file_index", "part"]
    )
    parsed_records, column_exprs = (
        _billing_columns(records) if source == "billing" else _usage_columns(records)
    )
    return parsed_records.selectExpr(
        "enterprise_slug",
        "concat_ws(':', source, report_type, report_day, collection_date) AS collection_id",
        "report_type",
        "string(report_day) AS report_day",
        "string(collection_date) AS collection_date",
        "date_format(collected_at, \"yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX\") AS collected_at",
        *column_exprs,
        "raw_payload",
        "fingerprint",
        *time_partition_columns("report_day", "year", "month", "day"),
    )


def _billing_columns(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Extract billing item fields, using response-level defaults for organization, user, model and cost center."""

    def to_camel_case(name: str) -> str:
        return name[0] + name.title().replace("_", "")[1:]

    response_keys = {
        "organization_login": "organization",
        "user_login": "user",
        "model": "model",
    }
    item_fields = [
        verbatim("organization_login", "organization", "organizationName"),
        verbatim("user_login", "user"),
        *(
            verbatim(name, to_camel_case(name))
            for name in ("product", "sku", "model", "unit_type")
        ),
        *(double(name, to_camel_case(name)) for name in BILLED_AMOUNTS),
    ]
    cost_center_fields = (
        json_text("center", "costCenter"),
        *nest_fields("costCenter", verbatim("id"), verbatim("name")),
    )
    response_fields = (
        *(verbatim(name, key) for name, key in response_keys.items()),
        *cost_center_fields,
    )
    default_fields = [
        replace(field, name=f"default_{field.name}") for field in response_fields
    ]
    parsed_items = extract_fields(
        extract_fields(items, [*item_fields, *cost_center_fields]),
        default_fields,
        source="response",
    )
    return parsed_items, [
        "index_in_part + 1 AS line_number",
        *(
            (
                f"coalesce(nullif({field.name}, ''), default_{field.name}) AS {field.name}"
                if field.name in response_keys
                else field.name
            )
            for field in item_fields
        ),
        *(
            f"if(center != '{{}}', {key}, default_{key}) AS cost_center_{key}"
            for key in ("id", "name")
        ),
    ]


def _usage_columns(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Extract IDs and names, whose keys vary by report type. Empty or zero values fall back to the nested field."""
    fields = []
    column_exprs = [
        "records_before + index_in_part AS record_index",
        "sha2(raw_payload, 256) AS record_id",
    ]
    for name, (field_type, aliases, nested_path) in _USAGE_COLUMNS.items():
        fields += [
            verbatim(name, *aliases),
            _is_truthy(f"has_{name}", *aliases),
            verbatim(f"inner_{name}", nested_path),
        ]
        column_exprs.append(
            f"{field_type.convert(f'if(has_{name}, {name}, inner_{name})')} AS {name}"
        )
    return extract_fields(records, fields), column_exprs
