"""End-to-end tests that incremental refreshes match a full rebuild and read only the partitions they need."""

from __future__ import annotations

from pathlib import Path

from forgelake.jobs import audit_silver, following, webhook_silver
from forgelake.reports import Inputs
from forgelake.runs import Run
from tests.builders import (
    at,
    make_audit_record,
    make_delivery,
    make_input_df,
    write_bronze_file,
    parse_date,
    push,
)
from tests.comparing import assert_same_rows, collect_sorted_values

# Set up source tables so that each derived table's SQL runs against the events that monthly loads would persist.
STORED_BY_MONTH_SQL = """
CREATE TABLE deliveries AS
SELECT *,
    struct_pack(delivery_id, event_type, action, received_at, event_at, organization_id, repository_id) AS delivery
FROM monthly_events;
CREATE TABLE audit_events AS
SELECT *, event_timestamp::DATE AS event_day
FROM (
    SELECT *, date_trunc('month', normalized_at) AS run FROM audit_rows
    WHERE record_family = 'audit' AND action <> ''
    QUALIFY count(DISTINCT payload_sha256) OVER (PARTITION BY document_id, run) = 1
)
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY run, recency DESC) = 1
"""


def test_incremental_refresh_matches_full_rebuild_after_late_deliveries(
    spark, warehouse, tmp_path
):
    def make_pr_webhook(
        delivery_id: str,
        event_type: str,
        received: str,
        action: str,
        **event_dates: str,
    ) -> dict:
        pr = {"id": 1, "created_at": "2026-05-01"} | {
            f"{k}_at": at(day).isoformat() for k, day in event_dates.items()
        }
        return make_delivery(
            delivery_id,
            event_type,
            {"pull_request": pr, "repository": {"id": 1}},
            received,
            action=action,
        )

    def make_workflow_webhook(delivery_id: str, received: str) -> dict:
        return make_delivery(
            delivery_id,
            "workflow_run",
            {"workflow_run": {"id": 1}},
            received,
            action="completed",
        )

    action_class = {
        "classification_version": 1,
        "action": "repo.create",
        "governance_class": "access",
    }
    paths = {
        "action_classes": write_bronze_file(
            tmp_path / "classes", "action_classes", action_class
        ).parent
    }
    table_names = [
        "actions_usage_daily",
        "pull_request_flow_daily",
        "pr_audit_correlation_daily",
    ]
    table_names += ["workflow_runs_current", "dim_repository"]
    reclassified = make_delivery("gone", "workflow_run", {"workflow_run": {"id": 2}})
    initial_batch = [
        make_workflow_webhook("first", "06-05"),
        make_pr_webhook("second review", "pull_request_review", "06-10", "submitted"),
        reclassified,
    ]
    late_batch = [
        make_workflow_webhook("replaces first", "07-05"),
        make_pr_webhook(
            "first review", "pull_request_review", "07-10", "submitted", updated="05-20"
        ),
        make_pr_webhook("merge", "pull_request", "07-20", "closed", merged="07-15"),
        {**reclassified, "event_type": "ping"},
        push("moves", received="07-25"),
    ]
    pr_audit_record = make_audit_record(
        "a", event_timestamp=at("06-20"), repository_id=1, pull_request_id=1
    )
    audit_silver.load(
        make_input_df(spark, "audit_records", [pr_audit_record]), warehouse, Run.start()
    )
    for batch in ([*initial_batch, push("moves", received="04-01")], late_batch):
        webhook_silver.load(
            make_input_df(spark, "webhook_deliveries", batch), warehouse, Run.start()
        )
        following.refresh_derived_tables(warehouse, table_names, Run.start(), paths)

    assert collect_sorted_values(
        warehouse.read("actions_usage_daily"), "event_day"
    ) == [parse_date("07-05")]
    for table_name in table_names:
        assert_same_rows(
            warehouse.read(table_name),
            Inputs(spark, paths, warehouse).report(table_name),
        )


def test_single_day_refresh_reads_only_partitions_containing_its_events(
    spark, warehouse
):
    def load_and_refresh(*rows: dict) -> None:
        webhook_silver.load(
            make_input_df(spark, "webhook_deliveries", rows), warehouse, Run.start()
        )
        following.refresh_derived_tables(
            warehouse, ["repository_activity_daily"], Run.start()
        )

    def make_may_first_push(delivery_id: str, received: str) -> dict:
        return make_delivery(
            delivery_id,
            "push",
            {"ref": "a", "repository": {"id": 1, "pushed_at": "2026-05-01"}},
            received,
        )

    load_and_refresh(push("other day"), make_may_first_push("early", "06-02"))
    for file in Path(warehouse.path).glob("*/data/*/received_day=2026-06-01/*.parquet"):
        file.write_text("made unreadable by the test")
    load_and_refresh(make_may_first_push("late", "07-01"))
    assert collect_sorted_values(
        warehouse.read("repository_activity_daily"), "month(event_day)", "pushes"
    ) == [(5, 2), (6, 1)]
