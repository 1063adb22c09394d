"""Readers that load a directory of gzip audit files using the object notification schema."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forgelake.functions.text import quoted
from forgelake.session import configure
from forgelake.sources.schemas import AUDIT_OBJECTS, BINARY_FILES
from forgelake.storage.files import Folder

AUDIT_SUFFIX = ".json.log.gz"
MAX_STORED_BYTES = 20 * 1024 * 1024

_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{AUDIT_SUFFIX}"}


def read_audit_files(
    spark: SparkSession, path: str, below: str = "", max_bytes: int = MAX_STORED_BYTES
) -> DataFrame:
    """Return one notification row per audit file in ``path``, optionally limited to the subdirectory ``below``.

    Files larger than ``max_bytes`` are listed, but their content is not read.
    """
    root = Folder(configure(spark), path)
    files_df = _read_binary_files(spark, root, below)
    return _as_notices(files_df, root, max_bytes).unionByName(
        _empty_file_notices(files_df, root)
    )


def read_empty_audit_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one notification row per zero-byte audit file."""
    root = Folder(configure(spark), path)
    return _empty_file_notices(_read_binary_files(spark, root, ""), root)


def stream_audit_files(
    spark: SparkSession, path: str, max_bytes: int = MAX_STORED_BYTES
) -> DataFrame:
    """Like :func:`read_audit_files`, but stream files not yet recorded in the checkpoint. Empty files are skipped."""
    root = Folder(configure(spark), path)
    files_stream = spark.readStream.load(
        root.path, "binaryFile", BINARY_FILES, maxFileAge="36500d", **_OPTIONS
    )
    return _as_notices(files_stream, root, max_bytes)


def _read_binary_files(spark: SparkSession, root: Folder, below: str) -> DataFrame:
    paths = [f"{root.path}/{below}"] if root.exists(below) else []
    return spark.read.load(paths, "binaryFile", BINARY_FILES, **_OPTIONS)


def _object_key_expr(uri_column: str, root: Folder) -> str:
    path_expr = f"url_decode(replace(regexp_replace({uri_column}, '^[^:]+:(//[^/]*)?', ''), '+', '%2B'))"
    return f"substr({path_expr}, {len(root.absolute_path()) + 2}) AS object_key"


def _empty_file_notices(files_df: DataFrame, root: Folder) -> DataFrame:
    """Build rows for zero-byte files, which Spark lists but doesn't scan. Only these need a per-file mtime lookup."""
    spark = files_df.sparkSession
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    unscanned_df = listed_df.selectExpr(_object_key_expr("uri", root)).subtract(
        files_df.selectExpr(_object_key_expr("_metadata.file_path", root))
    )
    mtimes = {key: root.modified_at(key) for (key,) in unscanned_df.toLocalIterator()}
    rows = [
        (key, str(round(mtime.timestamp() * 1000)), root.uri(), 0, mtime, b"")
        for key, mtime in mtimes.items()
    ]
    return spark.createDataFrame(rows, AUDIT_OBJECTS).limit(len(rows))


def _as_notices(files_df: DataFrame, root: Folder, max_bytes: int) -> DataFrame:
    """Convert files to notification rows, keyed by path relative to ``root`` and versioned by modification time."""
    metadata_exprs = [
        # Spark applies filters on this metadata column while listing, but those on ``path`` only after reading.
        _object_key_expr("_metadata.file_path", root),
        "string(unix_millis(modificationTime)) AS version_id",
        f"{quoted(root.uri())} AS bucket",
        "length AS size_bytes",
        "modificationTime AS arrived_at",
    ]
    within_limit_df = files_df.filter(f"length <= {max_bytes}").selectExpr(
        *metadata_exprs, "content"
    )
    oversized_df = files_df.filter(f"length > {max_bytes}").selectExpr(
        *metadata_exprs, "cast(NULL AS binary) AS content"
    )
    return within_limit_df.unionByName(oversized_df)
