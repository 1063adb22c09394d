"""Row count reconciliation, which checks that every input row is accounted for in each downstream stage.

Each stage is counted from its stored rows, never by subtraction, so a lost row causes a mismatch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from forgelake.functions.times import from_epoch_millis
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import filter_by_keys, join_null_safe
from forgelake.plans.audit.events import COPY_ORDER
from forgelake.plans.audit.normalize import extract_records
from forgelake.plans.webhooks.batch import BATCH_CONFLICT, STORED_CONFLICT
from forgelake.plans.webhooks.deliveries import validate

_FILE_KEY = ("source_object_key", "source_object_version")


def webhook_receiver_reconciliation(
    requests: DataFrame,
    rejected_requests: DataFrame,
    bronze: DataFrame,
    events: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Reconcile daily requests against rejected requests and bronze rows, and bronze rows against their outcomes."""

    def request_day_expr(epoch_millis: str) -> str:
        return f"to_date({from_epoch_millis(epoch_millis)}) AS request_day"

    quarantine_key = ["delivery_id", "payload_sha256", "bronze_object_path", "fault"]
    validated = validate(
        bronze, carry=[request_day_expr("received_at_epoch_ms")], timed=()
    )
    delivery_counts = summarize(
        validated, ["request_day", *quarantine_key, "received_at"], copies="count(*)"
    )
    quarantined = quarantine.selectExpr(
        "*",
        f"if(reason IN ('{BATCH_CONFLICT}', '{STORED_CONFLICT}'), NULL, reason) fault",
    )
    lineage_expr = "struct(received_at, bronze_object_path)"
    silver_lineage = events.selectExpr(
        "delivery_id", "payload_sha256", f"{lineage_expr} AS stored_place"
    )
    accepted = join_null_safe(
        delivery_counts.filter("fault IS NULL"),
        quarantined,
        quarantine_key,
        "left_anti",
    )
    stage_counts = [
        requests.selectExpr(request_day_expr("request_time_epoch_ms"), "1 AS requests"),
        rejected_requests.selectExpr(
            request_day_expr("request_time_epoch_ms"), "1 AS rejected_requests"
        ),
        summarize(
            delivery_counts,
            ["request_day"],
            bronze_rows="sum(copies)",
            bronze_delivery_ids="count(DISTINCT delivery_id)",
        ),
        filter_by_keys(delivery_counts, quarantined, quarantine_key).selectExpr(
            "request_day",
            "nvl2(fault, copies, 0) AS invalid_rows",
            "nvl2(fault, 0, copies) AS conflict_rows",
        ),
        accepted.join(silver_lineage, ["delivery_id", "payload_sha256"]).selectExpr(
            "request_day",
            f"int({lineage_expr} = stored_place) AS silver_rows",
            "copies - silver_rows AS duplicate_rows",
        ),
    ]
    balance_rules = {
        "requests": ["rejected_requests", "bronze_rows"],
        "bronze_rows": [
            "invalid_rows",
            "conflict_rows",
            "silver_rows",
            "duplicate_rows",
        ],
    }
    return _reconcile_counts(stage_counts, ["request_day"], balance_rules)


def audit_source_reconciliation(
    source_objects: DataFrame,
    source_quarantine: DataFrame,
    bronze: DataFrame,
    events: DataFrame,
    lineage: DataFrame,
    merge_quarantine: DataFrame,
) -> DataFrame:
    """Reconcile each audit file's records against ``source_quarantine`` and bronze, and bronze rows against their outcomes.

    ``merge_quarantine`` holds rows quarantined by the silver merge. Only a file's latest normalization run is counted.
    """
    latest_runs = summarize(
        bronze.select(*_FILE_KEY, "normalized_at").union(
            source_quarantine.select(*_FILE_KEY, "quarantined_at")
        ),
        _FILE_KEY,
        normalized_at="max(normalized_at)",
    )

    def select_latest_run_counts(df: DataFrame, *count_exprs: str) -> DataFrame:
        return filter_by_keys(df, latest_runs, latest_runs.columns).selectExpr(
            *_FILE_KEY, *count_exprs
        )

    lineage_expr = f"struct({', '.join(COPY_ORDER)})"
    accepted = join_null_safe(lineage, merge_quarantine, COPY_ORDER, "left_anti")
    stage_counts = [
        select_latest_run_counts(
            source_quarantine.withColumnRenamed("quarantined_at", "normalized_at"),
            "nvl2(source_record_index, NULL, reason) AS object_fault",
            "0 AS source_records",
            "int(source_record_index IS NOT NULL) AS quarantined_records",
        ),
        extract_records(source_objects).selectExpr(
            *_FILE_KEY, "int(record_index IS NOT NULL) AS source_records"
        ),
        select_latest_run_counts(
            bronze,
            "1 AS bronze_records",
            "int(record_family = 'assistant_usage') AS assistant_records",
        ),
        select_latest_run_counts(
            merge_quarantine,
            "int(reason = 'missing_action') AS missing_action_records",
            "int(reason != 'missing_action') AS conflict_records",
        ),
        select_latest_run_counts(
            accepted.join(
                events.selectExpr("event_key", f"{lineage_expr} AS stored_copy"),
                "event_key",
            ),
            f"int({lineage_expr} = stored_copy) AS silver_events",
            "bronze_rows - silver_events AS duplicate_records",
        ),
        events.selectExpr(
            *_FILE_KEY,
            "int((event_key != '' AND event_at IS NOT NULL AND action != '') IS NOT TRUE) AS incomplete_events",
        ),
    ]
    balance_rules = {
        "source_records": ["quarantined_records", "bronze_records"],
        "bronze_records": [
            "assistant_records",
            "missing_action_records",
            "conflict_records",
            "silver_events",
            "duplicate_records",
        ],
    }
    return _reconcile_counts(stage_counts, _FILE_KEY, balance_rules).withColumnsRenamed(
        dict(zip(_FILE_KEY, ("object_key", "version_id")))
    )


def _reconcile_counts(
    stage_counts: Sequence[DataFrame],
    key: Sequence[str],
    balance_rules: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Aggregate stage counts by key and flag whether each total in ``balance_rules`` equals the sum of its components."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_counts
    )
    aggregations = {
        name: f"max({name})" if dtype == "string" else f"nvl(sum({name}), 0)"
        for name, dtype in combined.drop(*key).dtypes
    }
    balanced_condition = " AND ".join(
        f"{total} = {' + '.join(components)}"
        for total, components in balance_rules.items()
    )
    return summarize(combined, key, **aggregations).selectExpr(
        "*", f"{balanced_condition} AS balanced"
    )
