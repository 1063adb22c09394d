"""Readers for bronze tables partitioned by ``year=/month=/day=``: full scan, date range or stream.

Every reader returns all the columns of the table's flat export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forgelake.days import DayRange
from forgelake.functions.times import PARTITION_DATE
from forgelake.session import configure
from forgelake.sources import schemas
from forgelake.storage.files import Folder

_SOURCE_FILE = (
    "_metadata.file_path AS object_path",
    "_metadata.file_modification_time AS object_modified_at",
)
# Compacted records keep the path of their original file, which is used as a tiebreaker.
_ENVELOPE_COLUMNS = (
    "* EXCEPT (origin_path)",
    "nvl(origin_path, _metadata.file_path) AS object_path",
    "_metadata.file_modification_time AS object_modified_at",
)
# Commit log of a streaming file sink. Files not listed in it may be partially written.
_STREAM_LOG = "_spark_metadata"


@dataclass(frozen=True)
class BronzeSource:
    """A bronze source definition. Missing columns are read as null; partition values stay zero-padded."""

    file_format: str
    schema: str
    columns: tuple[str, ...] = ("*",)

    def read(
        self,
        spark: SparkSession,
        path: str,
        days: DayRange | None = None,
        subpartition: str = "",
    ) -> DataFrame:
        """Read the table, or list and read only ``days`` or a ``subpartition`` of each. Missing paths are skipped."""
        root = Folder(configure(spark), path)
        reader = spark.read.format(self.file_format).schema(self.schema)
        if root.exists(_STREAM_LOG):
            df = reader.load(root.path).selectExpr(*self.columns)
            return df.filter(days.holds(PARTITION_DATE)) if days else df
        partitions = (
            [
                f"year={day:%Y}/month={day:%m}/day={day:%d}/{subpartition}"
                for day in days
            ]
            if days
            else [""]
        )
        existing_paths = [
            f"{root.path}/{partition}"
            for partition in partitions
            if root.exists(partition)
        ]
        if days and existing_paths:
            reader = reader.option("basePath", root.path)
        return reader.load(existing_paths).selectExpr(*self.columns)

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream files not yet in the checkpoint, oldest first, up to ``max_files`` per micro-batch."""
        Folder(configure(spark), path).create()
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        # By default, the file source silently skips files modified over a week before the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.load(str(path)).selectExpr(*self.columns)


WEBHOOK_REQUESTS = BronzeSource("parquet", schemas.WEBHOOK_REQUESTS)
WEBHOOKS = BronzeSource(
    "parquet",
    f"request_id bigint, {schemas.WEBHOOK_BRONZE}",
    ("*", *_SOURCE_FILE, "_metadata.row_index AS row_index"),
)
AUDIT = BronzeSource("parquet", schemas.AUDIT_RECORDS)
SEATS = BronzeSource("parquet", schemas.SEAT_SNAPSHOTS)
AUDIT_QUARANTINE = BronzeSource("json", schemas.AUDIT_QUARANTINE)
# The ``output`` partition column identifies the attempt that wrote a record; it is null for external writers.
ENVELOPES = {
    "billing": BronzeSource(
        "json",
        f"{schemas.BILLING_BRONZE}, output string, origin_path string",
        _ENVELOPE_COLUMNS,
    ),
    "usage": BronzeSource(
        "json",
        f"{schemas.USAGE_BRONZE}, output string, origin_path string",
        _ENVELOPE_COLUMNS,
    ),
}
