"""Daily license roster snapshots, built from paginated responses.

A partial roster would look like users were removed, so a snapshot is published only if every page up to and
including the first non-full page is present and valid. Email addresses are never read.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from forgelake.days import collect_distinct_days, days_predicate
from forgelake.functions.payload import (
    boolean,
    explode_list,
    extract_fields,
    integer,
    list_length,
    names,
    text_list,
    variant,
    verbatim,
)
from forgelake.functions.text import first_matching_label, is_not_in
from forgelake.functions.times import seconds_between
from forgelake.operators.grouping import earliest_by, latest_by, summarize
from forgelake.plans.audit.events import get_latest_records
from forgelake.storage.staging import materialize

PAGE_SIZE = 100
SNAPSHOT_KEY = ("enterprise_slug", "snapshot_date")
ENTRY_KEY = (*SNAPSHOT_KEY, "page_number", "position")
INACTIVE_AFTER = timedelta(days=90)
# Audit actions for sign-ins and sign-in attempts, which do not count as license usage.
SIGN_IN_ACTIONS = (
    "user.login",
    "user.failed_login",
    "user.two_factor_authentication_failed",
    "org.saml_sso_auth",
    "business.saml_sso_response",
)

_list_or_empty = replace(text_list, convert=lambda value: f"coalesce({value}, array())")
_LOGIN_FIELD = verbatim("login", "cloud_login")
_ACCOUNT_FIELDS = (
    boolean("has_cloud_user", "cloud_user"),
    boolean("has_server_user", "server_user"),
)
_PROFILE_FIELDS = (
    _LOGIN_FIELD,
    verbatim("name", "cloud_name"),
    verbatim("profile", "cloud_profile"),
    *_ACCOUNT_FIELDS,
    _list_or_empty("server_user_ids"),
    _list_or_empty("member_roles", "cloud_member_roles"),
    _list_or_empty("enterprise_roles", "cloud_enterprise_roles"),
    _list_or_empty(
        "organizations_with_pending_invites", "cloud_orgs_with_pending_invites"
    ),
    boolean("two_factor_enabled", "cloud_two_factor_auth"),
)
_LICENSE_FIELDS = (
    verbatim("license_type"),
    integer("total_user_accounts"),
    boolean("has_studio_subscription", "studio_subscription_user"),
    verbatim("studio_license_status"),
)
_TOTALS = ("total_seats_purchased", "total_seats_consumed")
USER_COLUMNS = (*ENTRY_KEY, "collected_at", *names(_PROFILE_FIELDS))
LICENSE_COLUMNS = (
    *ENTRY_KEY,
    "collected_at",
    *names([_LOGIN_FIELD, *_ACCOUNT_FIELDS, *_LICENSE_FIELDS]),
)


def snapshot_status(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ``status`` and, if 'published', its user, page and seat counts.

    Each seat total comes from the last page that reports it. Pages after the first non-full page are stale data
    from an earlier, longer listing and are ignored. Bodies are parsed once, and only page metadata is materialized.
    """
    page_metadata = extract_fields(
        pages, [list_length("listed", "users"), *map(variant, _TOTALS)], source="body"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "page_number",
        "http_status",
        "listed",
        *(
            f"nvl2({total}, struct(page_number, try_cast({total} AS int) AS seats), NULL) AS {total}"
            for total in _TOTALS
        ),
    )
    numbered_pages = materialize(page_metadata.filter("page_number >= 1"))
    last_pages = summarize(
        numbered_pages.filter(f"listed < {PAGE_SIZE}"),
        SNAPSHOT_KEY,
        last_page="min(page_number)",
    )
    failure_conditions = {
        "failed_page": "bool_or(http_status != 200)",
        "malformed_page": "count(listed) < count(*)",
        "missing_page": "NOT count(*) <=> last_page",
    }
    snapshots = summarize(
        numbered_pages.join(last_pages, list(SNAPSHOT_KEY), "left").filter(
            "(page_number > last_page) IS NOT TRUE"
        ),
        [*SNAPSHOT_KEY, "last_page"],
        status=first_matching_label(failure_conditions, "published"),
        **{total: f"max({total}).seats" for total in _TOTALS},
        user_count="int(sum(listed))",
        page_count="int(count(*))",
    )
    metric_columns = (*_TOTALS, "user_count", "page_count")
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        "status",
        *(
            f"if(status = 'published', {name}, NULL) AS {name}"
            for name in metric_columns
        ),
    )


def license_summary(snapshots: DataFrame) -> DataFrame:
    """Return purchased, consumed and available seats for the published rows of :func:`snapshot_status`."""
    return snapshots.filter("status = 'published'").selectExpr(
        *SNAPSHOT_KEY,
        *_TOTALS,
        "try_subtract(total_seats_purchased, total_seats_consumed) AS seats_available",
        "user_count",
        "page_count",
    )


def license_utilization(pages: DataFrame) -> DataFrame:
    """Return purchased, consumed and available seats for each published snapshot."""
    return license_summary(snapshot_status(pages))


def roster_entries(pages: DataFrame, published_snapshots: DataFrame) -> DataFrame:
    """Return one row per user entry in the given :func:`license_summary` snapshots, keeping duplicate and null logins."""
    fields = _PROFILE_FIELDS + _LICENSE_FIELDS
    entries = explode_list(
        extract_fields(pages, [text_list("users")], source="body"), "users", fields
    )
    published_entries = entries.join(
        published_snapshots.select(*SNAPSHOT_KEY, "page_count"), list(SNAPSHOT_KEY)
    )
    return published_entries.filter("page_number BETWEEN 1 AND page_count").select(
        *ENTRY_KEY, "collected_at", *names(fields)
    )


def inactive_licensed_users(
    pages: DataFrame,
    audit_records: DataFrame,
    as_of: datetime,
    inactive_after: timedelta = INACTIVE_AFTER,
) -> DataFrame:
    """Return users on each enterprise's latest roster who have no recent activity in the audit log.

    Rosters have no user ID, so the join key is the case-insensitive login. Renamed accounts and accounts
    that only read have no observed activity, so treat the results as candidates for review.
    """
    latest_snapshots = materialize(
        latest_by(license_utilization(pages), ["enterprise_slug"], ["snapshot_date"])
    )
    snapshot_pages = pages.filter(
        days_predicate(
            "snapshot_date", collect_distinct_days(latest_snapshots, "snapshot_date")
        )
    )
    entries_with_login = roster_entries(snapshot_pages, latest_snapshots).filter(
        "login IS NOT NULL"
    )
    roster = earliest_by(
        entries_with_login, ["enterprise_slug", "login"], ["page_number", "position"]
    )

    non_bot_records = audit_records.filter(
        "actor IS NOT NULL AND actor_is_bot IS NOT TRUE"
    )
    activity_events = get_latest_records(
        non_bot_records.filter(col("event_timestamp") < as_of)
    ).filter(is_not_in("action", SIGN_IN_ACTIONS))
    last_activity = summarize(
        activity_events,
        ["lower(actor) AS actor"],
        last_active_at="max(event_timestamp)",
    )
    return (
        roster.join(last_activity, expr("lower(login) = actor"), "left")
        .filter(
            col("last_active_at").isNull()
            | (col("last_active_at") < as_of - inactive_after)
        )
        .withColumn("as_of", lit(as_of))
        .selectExpr(
            "enterprise_slug",
            "login",
            "snapshot_date",
            "name",
            "license_type",
            "member_roles",
            "enterprise_roles",
            "last_active_at",
            f"{seconds_between('last_active_at', 'as_of')} div 86400 AS inactive_days",
        )
    )
