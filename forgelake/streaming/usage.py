"""Incremental loading of billing and usage envelopes.

Each source has its own checkpoint, so it can be reset and reprocessed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.jobs import usage_silver
from forgelake.runs import Run
from forgelake.sources.bronze import ENVELOPES
from forgelake.storage.collected import CollectedFolder
from forgelake.storage.staging import scratch_folder, staging
from forgelake.storage.table import TableLayout, Table
from forgelake.streaming.runner import process_available_batches
from forgelake.warehouse import Warehouse

_LANDING_WEEK = "trunc(object_modified_at, 'week')"


def load_silver(
    billing: DataFrame, usage: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    """Run the usage job on streams of newly landed files, with one run per landing week."""
    with warehouse.writer(usage_silver.JOB):
        _load_stream("billing", billing, warehouse, checkpoint)
        _load_stream("usage", usage, warehouse, checkpoint)


def load_folders(
    billing_path: str, usage_path: str, warehouse: Warehouse, checkpoint: str
) -> None:
    """Incrementally load the billing and usage bronze folders.

    For folders written by the collection job, new data is discovered from manifests rather than file listings.
    Superseded or unpublished outputs are skipped, and an output with a late manifest is loaded when it arrives.
    """
    with warehouse.writer(usage_silver.JOB):
        for source, path in (("billing", billing_path), ("usage", usage_path)):
            folder = CollectedFolder(warehouse.spark, path, source)
            if folder.manifests.is_empty():
                external_envelopes = (
                    ENVELOPES[source]
                    .stream(warehouse.spark, path)
                    .filter("output IS NULL")
                )
                _load_stream(source, external_envelopes, warehouse, checkpoint)
            else:
                _load_published(folder, warehouse, checkpoint)


def _load_stream(
    source: str, envelopes: DataFrame, warehouse: Warehouse, checkpoint: str
) -> None:
    def load_batch(batch: DataFrame, run: Run) -> None:
        usage_silver.load({source: batch}, warehouse, run)

    process_available_batches(
        envelopes, f"{checkpoint}/{source}", load_batch, _LANDING_WEEK
    )


def _load_published(
    folder: CollectedFolder, warehouse: Warehouse, checkpoint: str
) -> None:
    loaded_outputs = Table(
        warehouse.spark, f"{checkpoint}/{folder.source}/outputs", TableLayout()
    )
    current_outputs = folder.current_outputs()
    with staging(warehouse.spark) as stage, scratch_folder(warehouse.spark) as scratch:
        pending_outputs = stage(
            current_outputs
            if loaded_outputs.is_empty()
            else current_outputs.subtract(loaded_outputs.read())
        )
        if not pending_outputs.isEmpty():
            usage_silver.load(
                {folder.source: folder.read_outputs(pending_outputs, scratch)},
                warehouse,
                Run.start(),
            )
            loaded_outputs.replace_days(current_outputs)
