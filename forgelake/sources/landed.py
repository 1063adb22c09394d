"""Read platform API responses, archived as files by a fetcher, as landing tables.

Partition directories encode the request parameters, and file names end in a sequence number, such as ``page-3.json``.
A non-200 response is recorded as a non-empty marker file such as ``status-204`` or ``status-502-page-3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelake.days import Day, as_date
from forgelake.session import configure
from forgelake.sources.schemas import BINARY_FILES
from forgelake.storage.staging import materialize

_STATUS = r"nvl(try_cast(regexp_extract(path, r'/status-(\d{3})[^/]*$') AS int), 200)"
_NUMBER = r"try_cast(regexp_extract(regexp_replace(path, r'/status-\d{3}', '/'), r'(\d+)[^\d/]*$') AS int)"


def read_report_archive(
    spark: SparkSession, path: str, collection_date: Day | None = None
) -> DataFrame:
    """Read report downloads partitioned by ``enterprise_slug=/source=/report_type=/report_day=/collection_date=``.

    Each task's files are indexed from 0, ordered by sequence number and then name. Only the file paths are
    sorted, within each directory.
    """
    partition_schema = "enterprise_slug string, source string, report_type string, report_day date, collection_date date"
    files = _read_binary_files(spark, path, partition_schema)
    if collection_date:
        files = files.filter(files["collection_date"] == as_date(collection_date))
    index_expr = f"row_number() OVER (PARTITION BY regexp_replace(path, '[^/]*$', '') ORDER BY {_NUMBER}, path) - 1"
    file_indexes = materialize(files.selectExpr("path", f"{index_expr} AS file_index"))
    return _with_download_metadata(
        files.join(file_indexes, "path"),
        "if(http_status = 200, content, NULL) AS content",
    )


def read_roster_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read license pages partitioned by ``enterprise_slug=/snapshot_date=``. Page numbers start at 1."""
    files = _read_binary_files(
        spark, path, "enterprise_slug string, snapshot_date date"
    )
    return _with_download_metadata(
        files, f"{_NUMBER} AS page_number", "try_validate_utf8(string(content)) AS body"
    )


def _read_binary_files(
    spark: SparkSession, path: str, partition_schema: str
) -> DataFrame:
    return configure(spark).read.load(
        str(path), "binaryFile", f"{BINARY_FILES}, {partition_schema}"
    )


def _with_download_metadata(files: DataFrame, *columns: str) -> DataFrame:
    return files.selectExpr(
        "* EXCEPT (path, modificationTime, length, content)",
        "modificationTime AS collected_at",
        f"{_STATUS} AS http_status",
        *columns,
    )
