"""Relations between issues, and changes to their custom fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import bigint
from forgelake.operators.components import connected_components
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.silver import Silver, recency_order
from forgelake.plans.webhooks.families import ISSUES
from forgelake.storage.staging import materialize


def issue_links(silver: Silver) -> DataFrame:
    """Return currently related issue pairs as ``low`` and ``high`` ids, based on each pair's latest change."""
    changes = (
        silver.events(
            bigint("issue_id"), bigint("related_issue_id"), types=["issue_relates_to"]
        )
        .filter(
            "action IN ('relates_to_added', 'relates_to_removed') AND issue_id != related_issue_id"
        )
        .selectExpr(
            "*",
            "least(issue_id, related_issue_id) AS low",
            "greatest(issue_id, related_issue_id) AS high",
        )
    )
    latest_changes = latest_by(changes, ["low", "high"], recency_order("event_at"))
    return latest_changes.filter("action = 'relates_to_added'").select("low", "high")


def issue_relation_groups(silver: Silver) -> DataFrame:
    """Assign each linked issue to its connected component, identified by the component's smallest issue id."""
    links = materialize(issue_links(silver))
    members = connected_components(links).selectExpr(
        "node AS issue_id", "component AS group_id"
    )
    group_sizes = summarize(members, ["group_id"], group_size="count(*)")
    degrees = summarize(
        links.selectExpr("explode(array(low, high)) AS issue_id"),
        ["issue_id"],
        links="count(*)",
    )
    joined = members.join(degrees, "issue_id").join(group_sizes, "group_id")
    return joined.select("issue_id", "group_id", "group_size", "links")


def issue_field_changes(silver: Silver) -> DataFrame:
    """Return relation and custom field changes. ``related_issue_id`` is null for cross-repository relations."""
    issue_columns = ("repository_full_name", "issue_id", "related_issue_id")
    change_columns = ("issue_field_json", "issue_field_value_json", "changes_json")
    return (
        silver.family(ISSUES, *issue_columns, *change_columns)
        .filter(
            "event_type = 'issue_relates_to' OR action IN ('field_added', 'field_removed')"
        )
        .select("delivery_id", "event_at", *issue_columns, "action", *change_columns)
    )
