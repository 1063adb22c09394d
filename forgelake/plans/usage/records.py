"""Transform billing and usage envelopes into deduplicated records and quarantine entries.

Each report is collected on several days because its figures are revised after the report day. Later collections
upsert by record key and are never summed; a record missing from a later collection keeps its last version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from forgelake.functions.payload import Field, bigint, extract_fields, names, text
from forgelake.functions.text import (
    first_matching_label,
    hash_key,
    is_not_in,
    is_in,
    quoted,
)
from forgelake.functions.times import from_iso
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.usage.tables import (
    SOURCES,
    USAGE_TABLES,
    UsageTable,
    report_types,
    get_source_tables,
)

RECENCY_ORDER = ("collection_date", "collected_at", "bronze_object_path", "position")
LINEAGE = ("collection_date", "collected_at", "raw_payload", "bronze_object_path")

_POSITION = {"billing": "line_number", "usage": "record_index"}
# Payload fields to fall back on when a usage envelope column is null.
_FALLBACKS = {
    "user_id": bigint("_user_id", "user_id"),
    "user_login": text("_user_login", "user_login"),
    "repository_id": bigint("_repository_id", "repo_id"),
    "team_id": bigint("_team_id", "team_id"),
    "team_slug": text("_team_slug", "slug"),
}
_MISSING_IDENTITY = {
    "billing": {"missing_product": "product IS NULL", "missing_sku": "sku IS NULL"},
    "usage": {
        "missing_enterprise_id": "report_type = 'enterprise' AND enterprise_id IS NULL",
        "missing_user_id": "report_type IN ('users', 'user_teams') AND user_id IS NULL",
        "missing_repository_id": "report_type = 'repositories' AND repository_id IS NULL",
        "missing_team_id": "report_type = 'user_teams' AND team_id IS NULL",
    },
}
_DATE_COLUMNS = ("report_day", "collection_date")


def filter_valid_metadata(envelopes: DataFrame, source: str) -> DataFrame:
    """Cast the date columns and keep envelopes with valid dates and a supported report type. Payloads are not read."""
    return _with_dates(
        envelopes.filter(is_in("report_type", report_types(source)))
    ).dropna(subset=_DATE_COLUMNS)


def validate(
    envelopes: DataFrame, source: str, fields: Sequence[Field] = ()
) -> DataFrame:
    """Add ``table_name``, ``record_key``, the extra ``fields`` and ``fault`` (the first validation error, or null)."""
    typed = _with_dates(envelopes).selectExpr(
        "* EXCEPT (collected_at, object_path, collection_id, year, month, day)",
        f"{from_iso('collected_at')} AS collected_at",
        "object_path AS bronze_object_path",
        f"{_POSITION[source]} AS position",
    )
    if source == "usage":
        parsed = extract_fields(
            typed,
            [text("enterprise_id"), *_FALLBACKS.values(), *fields],
            valid_as="_is_json",
        ).selectExpr(
            f"* EXCEPT ({', '.join([*_FALLBACKS, *names(_FALLBACKS.values())])})",
            *(
                f"coalesce({column}, {field.name}) AS {column}"
                for column, field in _FALLBACKS.items()
            ),
        )
    else:
        parsed = extract_fields(typed, fields, valid_as="_is_json")
    error_conditions = {
        "missing_report_day": "report_day IS NULL",
        "missing_collection_date": "collection_date IS NULL",
        "missing_raw_payload": "raw_payload IS NULL",
        "invalid_raw_payload": "NOT _is_json",
        f"unsupported_{source}_report_type": is_not_in(
            "report_type", report_types(source)
        ),
        **_MISSING_IDENTITY[source],
    }
    tables_by_condition = {
        is_in("report_type", table.report_types): table
        for table in get_source_tables(source)
    }
    key_cases = " ".join(
        f"WHEN {condition} THEN {hash_key(*table.key_parts)}"
        for condition, table in tables_by_condition.items()
    )
    return parsed.selectExpr(
        "* EXCEPT (_is_json)",
        f"{first_matching_label({table.name: condition for condition, table in tables_by_condition.items()})} AS table_name",
        f"CASE {key_cases} END AS record_key",
        f"{first_matching_label(error_conditions)} AS fault",
    )


def get_latest_records(
    envelopes: DataFrame, table: UsageTable, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid record per key in the table's schema, optionally projected to ``columns``.

    Payloads are parsed before deduplication so that only the selected columns are shuffled.
    """
    table = table.narrowed_to(columns) if columns else table
    validated = validate(
        envelopes.filter(is_in("report_type", table.report_types)),
        table.source,
        table.fields,
    )
    latest = _table_columns(
        latest_by(validated.filter("fault IS NULL"), ["record_key"], RECENCY_ORDER),
        table,
    )
    return latest.select(*columns) if columns else latest


def classify_and_deduplicate(envelopes: DataFrame, source: str) -> DataFrame:
    """Return the latest valid record per key and the distinct invalid rows, using a single shuffle.

    ``bin`` is the target table name, or 'rejected' for invalid rows.
    """
    validated = validate(envelopes, source)
    deduplicated = summarize(
        validated,
        [
            "table_name",
            "record_key",
            "nvl2(fault, struct(bronze_object_path, position), NULL) AS faulty_line",
        ],
        record=f"max_by(struct({', '.join(validated.columns)}), struct({', '.join(RECENCY_ORDER)}))",
        copies="count(*)",
    )
    return deduplicated.selectExpr(
        "record.*", "copies", "nvl2(record.fault, 'rejected', record.table_name) AS bin"
    )


def table_rows(classified: DataFrame, table: UsageTable) -> DataFrame:
    """Select one table's records from the output of :func:`classify_and_deduplicate` and apply its schema."""
    return _table_columns(
        extract_fields(classified.filter(f"bin = {quoted(table.name)}"), table.fields),
        table,
    )


def counts(classified_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of counts: input envelopes per source, quarantined rows and records per table."""
    source_dfs = (
        df.selectExpr(f"{quoted(source)} AS source", "bin", "copies")
        for source, df in classified_by_source.items()
    )
    return summarize(
        reduce(DataFrame.union, source_dfs),
        [],
        **{
            f"{source}_source_rows": f"nvl(sum(copies) FILTER (WHERE source = '{source}'), 0)"
            for source in SOURCES
        },
        quarantined_rows="count_if(bin = 'rejected')",
        **{
            f"{table.name}_rows": f"count_if(bin = '{table.name}')"
            for table in USAGE_TABLES
        },
    )


def is_fresher(incoming: str, stored: str) -> str:
    """Build the SQL update condition for upserts into the usage tables.

    The incoming row wins if its ``collection_date`` is later. On the same date, it wins only if both
    ``collected_at`` values are non-null and the incoming one is equal or later.
    """
    return (
        f"{incoming}.collection_date > {stored}.collection_date OR "
        f"({incoming}.collection_date = {stored}.collection_date AND {incoming}.collected_at >= {stored}.collected_at)"
    )


def quarantine_entries(validated: DataFrame, source: str) -> DataFrame:
    """Build one quarantine entry per file, report and reason, with its row count and the first row's payload."""
    first_row_expr = "min(struct(position, collection_date, raw_payload))"
    key_columns = (
        "source",
        "report_type",
        "report_day",
        "bronze_object_path",
        "reason",
    )
    entries = summarize(
        validated.filter("fault IS NOT NULL").selectExpr(
            "*", f"{quoted(source)} AS source", "fault AS reason"
        ),
        key_columns,
        collection_date=f"{first_row_expr}.collection_date",
        raw_payload=f"{first_row_expr}.raw_payload",
        records="count(DISTINCT struct(position))",
        landed_at="min(object_modified_at)",
    )
    return entries.selectExpr(
        f"{hash_key(*key_columns)} AS quarantine_id",
        "source",
        "report_type",
        "report_day",
        "collection_date",
        "reason",
        "raw_payload",
        "bronze_object_path",
        "records",
        "landed_at",
    )


def usage_quarantine_summary(entries: DataFrame) -> DataFrame:
    """Count quarantined records and their source files per report and reason."""
    return summarize(
        entries,
        ["report_day", "source", "report_type", "reason"],
        files="count(*)",
        records="sum(records)",
    )


def _with_dates(envelopes: DataFrame) -> DataFrame:
    return envelopes.selectExpr(
        f"* EXCEPT ({', '.join(_DATE_COLUMNS)})",
        *(f"try_cast({column} AS date) AS {column}" for column in _DATE_COLUMNS),
    )


def _table_columns(records: DataFrame, table: UsageTable) -> DataFrame:
    return records.selectExpr(
        f"record_key AS {table.key}", "report_day", *names(table.columns), *LINEAGE
    )
