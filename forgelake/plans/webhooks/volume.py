"""Hourly webhook volume, split into projection and aggregation so streaming distinct counts stay exact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.payload import resolve_fields
from forgelake.operators.grouping import summarize
from forgelake.plans.webhooks.deliveries import COMMON_FIELDS, validate

HOURLY_KEY = ("received_hour", "organization_login", "event_type", "action")


def receipt_facts(bronze: DataFrame) -> DataFrame:
    """Select the inputs for hourly metrics from bronze rows with a non-null ``received_at``, including invalid rows."""
    fields = resolve_fields(
        ("organization_login", "repository_id", "sender_id"), COMMON_FIELDS
    )
    return (
        validate(bronze, fields, timed=())
        .filter("received_at IS NOT NULL")
        .selectExpr(
            "date_trunc('hour', received_at) AS received_hour",
            "organization_login",
            "event_type",
            "action",
            "delivery_id",
            "repository_id",
            "sender_id",
            "fault IS NOT NULL AS faulty",
            "bigint(octet_length(raw_payload)) AS payload_bytes",
        )
    )


def event_activity_hourly(facts: DataFrame) -> DataFrame:
    """Aggregate volume, invalid deliveries and payload sizes by received hour, organization, event type and action."""
    return summarize(
        facts,
        HOURLY_KEY,
        deliveries="count(*)",
        faulty_deliveries="count_if(faulty)",
        distinct_deliveries="count(DISTINCT delivery_id)",
        distinct_repositories="count(DISTINCT repository_id)",
        distinct_senders="count(DISTINCT sender_id)",
        avg_payload_bytes="avg(payload_bytes)",
        max_payload_bytes="max(payload_bytes)",
    )
