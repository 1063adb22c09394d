"""Decompression and parsing of archived files.

Spark has no function to gunzip a column, split concatenated JSON values, or sort keys without
reformatting numbers. The parsers here handle only those steps, one file or file part at a time
inside Spark tasks. Type casting, validation and all aggregation happen downstream in Spark SQL.
"""

from __future__ import annotations

import gzip
import io
import json
import math
import re
import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_UNZIPPED_BYTES = 100 * 1024 * 1024
PART_BYTES = 4 * 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_DEFLATE_RATIO = 1032
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 10_000
_READ_ERRORS = (OSError, EOFError, zlib.error, ValueError, RecursionError)
_VALUE_START = re.compile(r"\S")
_REPORT_COLUMNS = "raw_payload string, index_in_part bigint, record_count bigint, bad_line_number bigint"


class _SizeLimitError(ValueError):
    """Raised when a file's decompressed size exceeds the limit."""


@dataclass(frozen=True)
class _HugeNumber:
    """The original text of a valid JSON number that is too large for Python to parse."""

    text: str


def audit_values(
    objects_df: DataFrame, max_bytes: int = MAX_UNZIPPED_BYTES
) -> DataFrame:
    """Parse gzip objects into JSON values, exploding top-level arrays.

    Each object produces one status row with a null ``record_index`` and any error in ``object_fault``.
    A valid object also produces one row per value, serialized as canonical JSON.
    """

    def parse_object(content: bytes | None) -> Iterator[tuple]:
        encode = _build_canonical_encoder(ascii_only=False)
        try:
            records = [
                encode(value)
                for value in _iter_json_values(_unzip_text(content, max_bytes))
            ]
        except _SizeLimitError:
            yield None, None, "uncompressed_object_too_large"
        except _READ_ERRORS:
            yield None, None, "invalid_gzip_or_json"
        else:
            yield None, None, None
            yield from ((record, index, None) for index, record in enumerate(records))

    return _flat_map_content(
        objects_df,
        parse_object,
        "raw_payload string, record_index int, object_fault string",
    )


def gzip_lines(objects_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Stream gzip objects as numbered lines, skipping corrupt objects and those over ``max_bytes``, if given."""

    def read_lines(content: bytes | None) -> Iterator[tuple]:
        gzip_file = gzip.GzipFile(fileobj=io.BytesIO(content or b""))
        reader = io.TextIOWrapper(gzip_file, encoding="utf-8-sig", newline="\n")
        try:
            while reader.read(_BATCH_BYTES):
                if max_bytes is not None and gzip_file.tell() > max_bytes:
                    return
        except _READ_ERRORS:
            return
        reader.seek(0)
        yield from (
            (line.removesuffix("\n"), lineno)
            for lineno, line in enumerate(reader, 1)
            if not line.isspace()
        )

    return _flat_map_content(objects_df, read_lines, "line string, line_number bigint")


def billing_items(downloads_df: DataFrame) -> DataFrame:
    """Explode billing responses into usage items, using the same row format as :func:`report_records`.

    A response is a single JSON value, so it has one part. Each item's ``response`` holds the other response fields.
    """

    def parse_response(content: bytes | None) -> Iterator[tuple]:
        encode = _build_canonical_encoder(ascii_only=True)
        try:
            response = _parse_json_object(
                _build_decoder(), (content or b"").decode("utf-8-sig")
            )
            usage_items = response.pop("usageItems", None) or []
            if not isinstance(usage_items, list):
                raise ValueError("usageItems is no list")
            encoded_items = [encode(item) for item in usage_items]
            response_metadata = encode(response)
        except _READ_ERRORS:
            yield None, None, None, None, None
        else:
            yield from (
                (item, index, None, None, response_metadata)
                for index, item in enumerate(encoded_items)
            )
            yield None, None, len(encoded_items), None, None

    return _flat_map_content(
        downloads_df.selectExpr("*", "0 AS part"),
        parse_response,
        f"{_REPORT_COLUMNS}, response string",
    )


def report_records(downloads_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Parse JSON Lines files into canonical JSON records, detecting gzip by its magic bytes.

    Parsing costs far more than decompression, so files are first split into parts of about ``part_bytes`` and
    distributed across tasks. Records are indexed from 0 within their ``part``. Each part ends with a summary row that
    has a null ``index_in_part`` and holds the ``record_count``. The count is null if the part is unreadable or has a
    line that is not a JSON object; ``bad_line_number`` then gives the first such line's number in the file.
    """

    def parse_part(content: bytes | None) -> Iterator[tuple]:
        encode = _build_canonical_encoder(ascii_only=True)
        decoder = _build_decoder()
        record_count, bad_lineno = 0, None
        try:
            if content is None:
                raise ValueError("the part could not be unzipped")
            for lineno, line in enumerate(
                io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", newline="\n"), 1
            ):
                if bad_lineno or line.isspace():
                    continue
                try:
                    record = encode(_parse_json_object(decoder, line))
                except (ValueError, RecursionError):
                    bad_lineno = lineno
                else:
                    yield record, record_count, None, None
                    record_count += 1
        except _READ_ERRORS:
            yield None, None, None, None
        else:
            yield None, None, None if bad_lineno else record_count, bad_lineno

    parts_df = _split_into_parts(downloads_df, part_bytes)
    records_df = _flat_map_content(
        parts_df.hint("rebalance", *parts_df.drop("content").columns),
        parse_part,
        _REPORT_COLUMNS,
    )
    file_lineno_expr = "lines_before + bad_line_number AS bad_line_number"
    return records_df.selectExpr(
        "* EXCEPT (lines_before, bad_line_number)", file_lineno_expr
    )


def _split_into_parts(downloads_df: DataFrame, part_bytes: int) -> DataFrame:
    """Decompress and split files on line boundaries. Each file has a ``part`` 0; unreadable parts have null content."""
    if part_bytes < 1:
        raise ValueError("a part must hold at least one byte")

    def split_file(content: bytes | None) -> Iterator[tuple]:
        buffer = io.BytesIO(content or b"")
        stream = (
            gzip.GzipFile(fileobj=buffer)
            if content and content.startswith(_GZIP_MAGIC)
            else buffer
        )
        part_index = lines_before = 0
        try:
            while (
                chunk := stream.read(part_bytes) + stream.readline()
            ) or part_index == 0:
                yield chunk, part_index, lines_before
                part_index, lines_before = part_index + 1, lines_before + chunk.count(
                    b"\n"
                )
        except _READ_ERRORS:
            yield None, part_index, lines_before

    return _flat_map_content(
        downloads_df, split_file, "content binary, part int, lines_before bigint"
    )


def _flat_map_content(
    files_df: DataFrame,
    parser: Callable[[bytes | None], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Replace ``content`` with the rows that ``parser`` yields for it, in Arrow batches of bounded size.

    The first column in ``schema_ddl`` must be the payload, whose length is used to estimate batch size.
    """
    parsed_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(parsed_schema))

    def build_batch(
        passthrough_batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        batch = passthrough_batch.take(source_indices)
        for field, values in zip(arrow_fields, zip(*rows)):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.drop_columns("content")
            source_indices, rows, size_bytes = [], [], 0
            for source_index, content in enumerate(batch.column("content")):
                for row in parser(content.as_py()):
                    source_indices.append(source_index)
                    rows.append(row)
                    size_bytes += len(row[0] or "")
                    if size_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield build_batch(passthrough_batch, source_indices, rows)
                        source_indices, rows, size_bytes = [], [], 0
            if rows:
                yield build_batch(passthrough_batch, source_indices, rows)

    return files_df.mapInArrow(
        flat_map_batches,
        StructType([*files_df.drop("content").schema.fields, *parsed_schema.fields]),
    )


def _unzip_text(content: bytes | None, max_bytes: int) -> str:
    """Decompress all gzip members. To bound memory use, check the size first if it could exceed ``max_bytes``."""
    content = content or b""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
        if (
            len(content) * _MAX_DEFLATE_RATIO > max_bytes
            and stream.seek(max_bytes + 1) > max_bytes
        ):
            raise _SizeLimitError
        stream.rewind()
        return stream.read().decode("utf-8-sig")


def _iter_json_values(text: str) -> Iterator:
    decoder = _build_decoder()
    start_match = _VALUE_START.search(text)
    if start_match is None:
        raise ValueError("no JSON value")
    while start_match:
        value, end = decoder.raw_decode(text, start_match.start())
        yield from value if isinstance(value, list) else (value,)
        start_match = _VALUE_START.search(text, end)


def _build_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_float(text: str) -> float | _HugeNumber:
        return number if math.isfinite(number := float(text)) else _HugeNumber(text)

    def parse_int(text: str) -> int | _HugeNumber:
        return (
            int(text)
            if len(text) <= sys.int_info.str_digits_check_threshold
            else _HugeNumber(text)
        )

    return json.JSONDecoder(
        parse_constant=reject_constant, parse_float=parse_float, parse_int=parse_int
    )


def _parse_json_object(decoder: json.JSONDecoder, text: str) -> dict:
    value = decoder.decode(text)
    if not isinstance(value, dict):
        raise ValueError("no JSON object")
    return value


def _build_canonical_encoder(ascii_only: bool) -> Callable[[object], bytes]:
    """Build an encoder for compact UTF-8 JSON with sorted keys. Unpaired surrogates remain escaped."""
    encoder = json.JSONEncoder(
        ensure_ascii=ascii_only,
        check_circular=False,
        allow_nan=False,
        sort_keys=True,
        separators=(",", ":"),
    )

    def serialize(value) -> str:
        try:
            return encoder.encode(value)
        except TypeError:
            if isinstance(value, dict):
                return (
                    "{"
                    + ",".join(
                        f"{serialize(key)}:{serialize(value[key])}"
                        for key in sorted(value)
                    )
                    + "}"
                )
            return (
                value.text
                if isinstance(value, _HugeNumber)
                else "[" + ",".join(map(serialize, value)) + "]"
            )

    return lambda value: serialize(value).encode("utf-8", "backslashreplace")
