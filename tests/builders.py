"""Builders for input rows with valid defaults, and helpers to load them into Spark. All data is synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelake.plans.silver import DerivedSilver
from forgelake.sources.schemas import BY_TABLE
from forgelake.storage.files import Folder

_serial_counter = count(1)
_PARTITION_COLUMNS = ("year", "month", "day", "hour", "report_type")
_FILE_COLUMNS = ("object_path", "object_modified_at", "row_index")


def at(text: str) -> datetime:
    """Parse a string such as '06-01 10:00' as a naive UTC datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def parse_date(text: str) -> date:
    """Parse a string such as '06-01' as a date in 2026."""
    return at(text).date()


def to_epoch_millis(text: str) -> int:
    return round(at(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def as_json(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_partition_values(timestamp: str) -> dict:
    return {"year": "2026", "month": timestamp[:2], "day": timestamp[3:5]}


def make_delivery(
    delivery_id, event_type, payload, received: str = "06-01 10:00", **columns
) -> dict:
    return {
        "id": delivery_id,
        "received_at_epoch_ms": to_epoch_millis(received),
        "event_type": event_type,
        "action": "",
        "raw_payload": as_json(payload),
        **make_partition_values(received),
        "object_path": "file-a",
        "row_index": next(_serial_counter),
        **columns,
    }


def push(
    delivery_id, ref: str = "main", received: str = "06-01 10:00", **columns
) -> dict:
    return make_delivery(
        delivery_id, "push", {"ref": ref, "repository": {"id": 1}}, received, **columns
    )


def make_audit_record(
    document_id: str, normalized: str = "06-01 10:00", payload: str = "{}", **columns
) -> dict:
    return {
        "document_id": document_id,
        "event_timestamp": at("06-01 09:00"),
        "action": "repo.create",
        "raw_payload": payload,
        "payload_sha256": sha256(payload),
        "source_bucket": "bucket",
        "source_object_key": "key",
        "source_record_index": next(_serial_counter),
        "schema_version": 1,
        "normalized_at": at(normalized),
        "record_family": "audit",
        **make_partition_values(normalized),
        "hour": f"{at(normalized):%H}",
        **columns,
    }


def make_audit_object(name: str, text: str = "[]", **columns) -> dict:
    content = gzip.compress(text.encode())
    return {
        "object_key": f"{name}.json.log.gz",
        "version_id": "v1",
        "bucket": "bucket",
        "size_bytes": len(content),
        "arrived_at": at("06-01 10:00"),
        "content": content,
        **columns,
    }


def make_envelope(
    report_type: str | None,
    payload,
    collected: str = "09-05 08:00",
    report: str = "09-01",
    **columns,
) -> dict:
    """Build a billing or usage envelope row. Columns outside the target schema are ignored on load."""
    record_index = next(_serial_counter)
    return {
        "collection_date": str(parse_date(collected)),
        "collected_at": f"{at(collected).isoformat()}Z",
        "enterprise_slug": "acme",
        "report_day": str(parse_date(report)),
        "raw_payload": as_json(payload),
        **make_partition_values(report),
        "report_type": report_type,
        "object_path": "file-a",
        "object_modified_at": at(collected),
        "product": "assistant",
        "sku": "credit",
        "line_number": record_index,
        "record_index": record_index,
        **columns,
    }


def make_download(
    source: str,
    report_type: str,
    content: bytes | None,
    report: str = "09-01",
    **columns,
) -> dict:
    return {
        "enterprise_slug": "acme",
        "source": source,
        "report_type": report_type,
        "report_day": parse_date(report),
        "collection_date": parse_date("09-14"),
        "collected_at": at("09-14 08:00:00.250"),
        "http_status": 200,
        "file_index": 0,
        "content": content,
        **columns,
    }


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(BY_TABLE.get(table, table)))
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from rows. ``table`` is an input table name or a DDL schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, schema: str, *rows) -> DataFrame:
    """Create a DataFrame with the given DDL schema from tuples or single values."""
    columns = StructType.fromDDL(schema).names
    return make_input_df(
        spark,
        schema,
        (dict(zip(columns, row if isinstance(row, tuple) else (row,))) for row in rows),
    )


def silver(spark: SparkSession, **tables: list[dict]) -> DerivedSilver:
    return DerivedSilver(
        lambda table: make_input_df(spark, table, tables.get(table, []))
    )


def write_export(output_dir: Path, **tables: list[dict]) -> str:
    """Write a flat export with one Parquet file per table. Tables not provided are written empty."""
    for table in BY_TABLE:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_bronze_file(
    root: Path, table: str, *rows: dict, without: Iterable[str] = ()
) -> Path:
    """Write rows to one bronze file, taking the partition and modification time from the first row."""
    first_row = rows[0]
    partition_dir = root.joinpath(
        *(
            f"{name}={first_row[name]}"
            for name in _PARTITION_COLUMNS
            if name in first_row
        )
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = make_arrow_table(table, rows)
    arrow_table = arrow_table.drop_columns(
        [
            name
            for name in (*_PARTITION_COLUMNS, *_FILE_COLUMNS, *without)
            if name in arrow_table.schema.names
        ]
    )
    file_path = partition_dir / f"part-{next(_serial_counter):06d}"
    if table.endswith("_envelopes"):
        file_path.write_text(
            "".join(json.dumps(row) + "\n" for row in arrow_table.to_pylist())
        )
    else:
        pq.write_table(arrow_table, file_path)
    if modified_at := first_row.get("object_modified_at"):
        os.utime(file_path, (modified_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    return file_path


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_publishing(table: str) -> Iterator[None]:
    """Inject a crash just before a version of ``table`` is published, and assert that the block raises it."""
    original_publish = Folder.publish_json

    def publish_or_crash(folder: Folder, name: str, value) -> None:
        if folder.path.endswith(f"/{table}/_versions"):
            raise SimulatedCrash
        original_publish(folder, name, value)

    with patch.object(Folder, "publish_json", publish_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield
