"""Dimensions built from both webhooks and audit events, keyed by IDs that are stable across renames.

Each dimension is aggregated from observations (``sightings``): an ID's attribute values with their first and last
observed times. Each event yields one observation, and a day's observations aggregate into a few rows. Storing
these daily rows lets an incremental refresh skip the events of other days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import latest_non_null
from forgelake.operators.grouping import summarize
from forgelake.plans.silver import Silver

_OBSERVED_AT_AGGREGATES = {
    "first_observed_at": "min(first_observed_at)",
    "last_observed_at": "max(last_observed_at)",
}


def dim_repository(silver: Silver) -> DataFrame:
    """Return each repository's last known name, owner, visibility and archive flag, and its distinct name count."""
    return fold_repositories(repository_sightings(silver))


def dim_actor(silver: Silver) -> DataFrame:
    """Return each sender's or actor's last known login and type, and whether either source ever flagged it as a bot."""
    return fold_actors(actor_sightings(silver))


def repository_sightings(silver: Silver) -> DataFrame:
    """Extract repository observations from webhook deliveries and audit events."""
    shared_columns = ["repository_id", "repository_full_name", "organization_id"]
    deliveries = silver.events(
        *shared_columns, "repository_visibility", "repository_archived"
    ).selectExpr(
        "event_at",
        *shared_columns,
        "repository_visibility AS visibility",
        "repository_archived AS archived",
    )
    return _to_observations(
        deliveries, silver.audit_events("event_at", *shared_columns), "repository_id"
    )


def actor_sightings(silver: Silver) -> DataFrame:
    """Extract actor observations from webhook senders and audit event actors."""
    senders = silver.events("sender_id", "sender_login", "sender_type").selectExpr(
        "sender_id AS actor_id",
        "event_at",
        "sender_login AS login",
        "sender_type",
        "sender_type = 'Bot' AS is_bot",
    )
    actors = silver.audit_events(
        "actor_id", "event_at", "actor_login", "actor_is_bot"
    ).selectExpr(
        "actor_id", "event_at", "actor_login AS login", "actor_is_bot AS is_bot"
    )
    return _to_observations(senders, actors, "actor_id")


def aggregate_daily_observations(sightings: DataFrame) -> DataFrame:
    """Aggregate observations with identical attributes into one row per ``event_day``."""
    attributes = [
        column for column in sightings.columns if column not in _OBSERVED_AT_AGGREGATES
    ]
    return summarize(
        sightings,
        ["to_date(first_observed_at) AS event_day", *attributes],
        **_OBSERVED_AT_AGGREGATES,
    )


def fold_repositories(sightings: DataFrame) -> DataFrame:
    """Build :func:`dim_repository` rows. The input must hold all observations of each repository it includes."""
    attributes = ("repository_full_name", "organization_id", "visibility", "archived")
    return summarize(
        sightings,
        ["repository_id"],
        **{
            attribute: latest_non_null(attribute, "last_observed_at")
            for attribute in attributes
        },
        **_OBSERVED_AT_AGGREGATES,
        names="count(DISTINCT repository_full_name)",
    )


def fold_actors(sightings: DataFrame) -> DataFrame:
    """Build :func:`dim_actor` rows. The input must hold all observations of each actor it includes."""
    return summarize(
        sightings,
        ["actor_id"],
        login=latest_non_null("login", "last_observed_at"),
        actor_type=latest_non_null("sender_type", "last_observed_at"),
        is_bot="bool_or(is_bot IS TRUE)",
        **_OBSERVED_AT_AGGREGATES,
    )


def _to_observations(
    deliveries: DataFrame, audit_events: DataFrame, key: str
) -> DataFrame:
    events = deliveries.unionByName(audit_events, allowMissingColumns=True).filter(
        f"{key} IS NOT NULL"
    )
    return events.selectExpr(
        "* EXCEPT (event_at)",
        *(f"event_at AS {name}" for name in _OBSERVED_AT_AGGREGATES),
    )
