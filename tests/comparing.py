"""Helpers for order-insensitive row comparison and for querying exported tables with DuckDB."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from forgelake.queries.sql import Statement
from forgelake.sources.schemas import BY_TABLE

Rows = DataFrame | Iterable[Mapping]


class DuckDB:
    """Runs SQL against the tables of an export. Shared relations are materialized once."""

    def __init__(self, data_dir: str | Path):
        self._connection = duckdb.connect()
        for table in BY_TABLE:
            path = Path(data_dir, f"{table}.parquet")
            self._connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def rows(self, statement: Statement) -> list[dict]:
        """Execute a statement and return its rows as dicts."""
        for name, body in statement.relations.items():
            self._connection.execute(f"CREATE TABLE IF NOT EXISTS {name} AS {body}")
        result = self._connection.execute(statement.body)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in naive UTC regardless of the local time zone."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect multiple columns as sorted tuples, or a single column as sorted values."""
    rows = [
        tuple(row.values()) if len(row) > 1 else next(iter(row.values()))
        for row in collect_rows(df, *columns)
    ]
    return sorted(rows, key=_nulls_first_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are rounded to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=str)[:2]}\n"
        f"{missing.total()} missing rows, such as {sorted(missing, key=str)[:2]}"
    )


def _to_multiset(rows: Rows) -> Counter:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, _normalize_value(name, row[name])) for name in sorted(row))
        for row in rows
    )


def _normalize_value(column: str, value):
    if isinstance(value, float):
        return f"{value:.11e}"
    if isinstance(value, (list, dict)):
        return json.dumps(value, sort_keys=True)
    if isinstance(value, str) and column.endswith("_json"):
        return json.dumps(
            json.loads(value, parse_int=_to_exact_ratio, parse_float=_to_exact_ratio),
            sort_keys=True,
        )
    return _to_naive_utc(value)


def _to_exact_ratio(number: str) -> dict:
    return {"ratio": Decimal(number).as_integer_ratio()}


def _to_naive_utc(value):
    is_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc).replace(tzinfo=None) if is_aware else value


def _nulls_first_key(row) -> list:
    return [
        (value is not None, value)
        for value in (row if isinstance(row, tuple) else (row,))
    ]
