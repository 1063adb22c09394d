"""Registry of named reports that run against a deployment's input directories and warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from forgelake.days import DayRange, filter_by_day_range
from forgelake.plans import correlation, dimensions
from forgelake.plans.audit import assistant, governance, raw
from forgelake.plans.audit import bronze_reports as audit
from forgelake.plans.identity import roster, seats
from forgelake.plans.silver import DerivedSilver, Silver
from forgelake.plans.usage import (
    adoption,
    billing,
    breakdowns,
    collection,
    coverage,
    records,
    reviews,
    revisions,
)
from forgelake.plans.webhooks import (
    actions,
    activity,
    batch,
    children,
    discovery,
    issues,
    pull_requests,
    quality,
)
from forgelake.plans.webhooks import bronze_reports as webhooks
from forgelake.sources.audit_files import read_audit_files
from forgelake.sources.bronze import AUDIT, WEBHOOKS, BronzeSource
from forgelake.sources.landed import read_report_archive, read_roster_archive
from forgelake.sources.schemas import BY_TABLE
from forgelake.storage.collected import CollectedFolder
from forgelake.warehouse import LAYOUTS, StoredSilver, Warehouse

# Report plans grouped by their inputs: the silver layer, input tables or warehouse tables.
_PLANS_BY_INPUTS = {
    ("silver",): (
        actions.actions_usage_daily,
        actions.job_timing_daily,
        actions.workflow_attempts_daily,
        actions.workflow_job_lifecycle,
        actions.workflow_runs_current,
        activity.family_activity_daily,
        activity.push_activity_daily,
        activity.push_volume_daily,
        activity.repository_activity_daily,
        activity.security_alert_activity_daily,
        activity.security_alert_transitions,
        children.issue_labels,
        children.pull_request_reviewers,
        children.push_commits,
        children.workflow_job_labels,
        issues.issue_field_changes,
        issues.issue_relation_groups,
        pull_requests.pull_request_actions_daily,
        pull_requests.pull_request_activity_daily,
        pull_requests.pull_request_flow_daily,
        pull_requests.pull_request_size_cohorts,
        pull_requests.pull_request_time_to_close,
        pull_requests.pull_requests_current,
        pull_requests.time_to_merge_daily,
        governance.git_activity_daily,
        correlation.privileged_changes_near_merges,
        dimensions.dim_actor,
        dimensions.dim_repository,
        adoption.adoption_phase_daily,
        adoption.agent_window_usage_daily,
        adoption.enterprise_adoption_daily,
        adoption.team_usage_daily,
        adoption.user_customization_breadth,
        adoption.users_below_minimum_version,
        billing.billing_consumption_daily,
        breakdowns.client_field_availability,
        breakdowns.client_model_traffic,
        breakdowns.client_traffic_daily,
        breakdowns.customization_interactions,
        breakdowns.user_client_usage,
        reviews.code_review_outcomes,
        reviews.repository_pull_request_usage,
        reviews.review_stage_times,
    ),
    ("silver", "action_classes"): (
        correlation.pr_audit_correlation_daily,
        governance.privileged_changes_daily,
        governance.repository_governance_daily,
    ),
    ("silver", "usage_windows"): (coverage.usage_window_reconciliation,),
    ("webhook_deliveries",): (
        discovery.webhook_payload_paths,
        quality.webhook_count_reconciliation,
        webhooks.deliveries_by_action,
        webhooks.delivery_listing,
        webhooks.duplicate_deliveries,
        webhooks.largest_pushes,
        webhooks.pull_request_events,
        webhooks.top_repositories,
        webhooks.webhook_bronze_profile,
        webhooks.workflow_job_events,
        webhooks.workflow_outcomes,
    ),
    ("audit_records",): (
        assistant.assistant_record_metadata,
        assistant.assistant_token_usage_hourly,
        audit.api_request_outcomes,
        audit.audit_activity_hourly,
        audit.audit_category_hourly,
        audit.audit_delay_daily,
        audit.audit_duplicate_documents,
        audit.audit_latency_by_category,
        audit.audit_source_objects,
        audit.audit_top_categories_daily,
        audit.audit_volume_daily,
        audit.recent_audit_records,
    ),
    ("audit_objects",): (raw.raw_audit_action_counts, raw.recent_raw_audit_events),
    ("audit_records", "webhook_deliveries"): (
        correlation.audit_webhook_repository_activity,
    ),
    ("billing_envelopes",): (billing.billing_latest_collection,),
    ("usage_envelopes",): (coverage.usage_report_coverage,),
    ("billing_envelopes", "usage_envelopes"): (revisions.report_revisions,),
    ("license_pages",): (roster.license_utilization,),
    ("license_pages", "audit_records"): (roster.inactive_licensed_users,),
    ("assistant_seats",): (seats.seat_changes_daily,),
    ("assistant_exchanges",): (assistant.exchange_latencies,),
    ("report_tasks", "report_downloads"): (collection.task_status,),
    ("quarantined_events", "events"): (batch.webhook_quarantine_summary,),
    ("quarantined_records",): (records.usage_quarantine_summary,),
}
REPORTS = {
    plan.__name__: (plan, inputs)
    for inputs, plans in _PLANS_BY_INPUTS.items()
    for plan in plans
}
# Date and time columns in priority order. The first one present in a report is used for date filtering.
_TIME_COLUMNS = (
    "event_day",
    "report_day",
    "usage_day",
    "activity_day",
    "received_day",
    "arrival_day",
    "snapshot_date",
    "snapshot_day",
    "report_end_day",
    "event_hour",
    "event_at",
)
# Inputs partitioned by arrival day.
_ARRIVAL_TIME_INPUTS = {"webhook_deliveries", "audit_records"}


@dataclass(frozen=True)
class Inputs:
    """A deployment's data locations. ``paths`` maps input table names to directories.

    Without a ``warehouse``, silver is computed from bronze on the fly. If ``days`` is set, reads of
    day-partitioned tables are pruned to that range.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    warehouse: Warehouse | None = None
    days: DayRange | None = None

    def report(
        self, name: str, silver: Silver | None = None, **parameters
    ) -> DataFrame:
        """Build a report from :data:`REPORTS`, passing ``parameters`` to its plan and using ``silver`` if given."""
        if name not in REPORTS:
            raise ValueError(f"there is no report {name}")
        plan, inputs = REPORTS[name]
        tables = (
            (silver or self.silver()) if source == "silver" else self.table(source)
            for source in inputs
        )
        return plan(*tables, **parameters)

    def report_for(self, name: str, days: DayRange, **parameters) -> DataFrame:
        """Build a report filtered to ``days`` on its own time column, including late-arriving data.

        Latest-state and top-N reports rank only the rows within the range. Bronze reports without a time
        column are filtered by arrival day instead.
        """
        plan, inputs = REPORTS[name]
        pruned_inputs = (
            replace(self, days=days) if set(inputs) <= _ARRIVAL_TIME_INPUTS else None
        )
        if "days" in inspect.signature(plan).parameters:
            return (pruned_inputs or self).report(name, days=days, **parameters)
        report_df = self.report(name, **parameters)
        if time_column := next(
            (column for column in _TIME_COLUMNS if column in report_df.columns), None
        ):
            return filter_by_day_range(report_df, time_column, days)
        if not pruned_inputs:
            raise ValueError(f"{name} has no days to choose from")
        return pruned_inputs.report(name, **parameters)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, registering the input and warehouse tables it references as temp views."""
        stored_tables = [
            name
            for name in LAYOUTS
            if self.warehouse and self.warehouse.table(name).version().number
        ]
        for name in (*self.paths, *stored_tables):
            if name in statement.lower():
                self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def silver(self) -> Silver:
        """Return the warehouse's silver layer, or derive it from bronze if there is no warehouse."""
        return (
            StoredSilver(self.warehouse, self.days)
            if self.warehouse
            else DerivedSilver(self.table)
        )

    def table(self, name: str) -> DataFrame:
        """Read an input or warehouse table by name."""
        if name in LAYOUTS and self.warehouse:
            return self.warehouse.read(name, self.days)
        if name not in self.paths:
            raise ValueError(f"the location of {name} is not given")
        spark, path = self.spark, self.paths[name]
        match name:
            case "webhook_deliveries":
                return WEBHOOKS.read(spark, path, self.days)
            case "audit_records":
                return AUDIT.read(spark, path, self.days)
            case "billing_envelopes" | "usage_envelopes":
                return CollectedFolder(
                    spark, path, name.removesuffix("_envelopes")
                ).read(self.days)
            case "audit_objects":
                return read_audit_files(spark, path)
            case "report_downloads":
                return read_report_archive(spark, path)
            case "license_pages":
                return read_roster_archive(spark, path)
            case _:
                return BronzeSource("parquet", BY_TABLE[name]).read(spark, path)
