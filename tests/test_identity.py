"""Tests for license rosters and seat snapshots. All users and email addresses are synthetic."""

from __future__ import annotations

import json
from datetime import timezone

from forgelake.jobs import identity
from forgelake.plans.identity import roster, seats
from forgelake.runs import Run
from tests.builders import (
    at,
    make_audit_record,
    crash_before_publishing,
    make_input_df,
    parse_date,
)
from tests.comparing import collect_sorted_values

FULL_PAGE_LOGINS = [f"user{index}" for index in range(100)]


def make_snapshot_page(
    enterprise_slug: str,
    page_number: int,
    logins: list,
    day: str = "09-01",
    status: int = 200,
    **seat_totals,
) -> dict:
    users = [
        {"cloud_login": login, "cloud_verified_domain_emails": ["someone@example.com"]}
        for login in logins
    ]
    return {
        "enterprise_slug": enterprise_slug,
        "snapshot_date": parse_date(day),
        "page_number": page_number,
        "collected_at": at(day),
        "http_status": status,
        "body": json.dumps({"users": users, **seat_totals}),
    }


def make_seat_listing(
    snapshot_at: str, assignee_ids: list[int], total: int | None = None, **columns
) -> list[dict]:
    common_fields = {
        "organization_id": 1,
        "snapshot_at": at(snapshot_at),
        "total_seats": total or len(set(assignee_ids)),
        **columns,
    }
    return [
        {"assignee_id": assignee_id, **common_fields} for assignee_id in assignee_ids
    ]


def test_publishes_only_complete_rosters_and_rerun_overwrites_only_matching_snapshots(
    spark, warehouse
):
    def publish_pages(*pages: dict, day: str | None = None) -> dict:
        unpublished_df = identity.publish_rosters(
            make_input_df(spark, "license_pages", pages), warehouse, Run.start(), day
        )
        return dict(collect_sorted_values(unpublished_df, "enterprise_slug", "status"))

    assert publish_pages(
        make_snapshot_page(
            "two", 1, FULL_PAGE_LOGINS, total_seats_purchased=5, total_seats_consumed=9
        ),
        make_snapshot_page("two", 2, [None], total_seats_consumed=None),
        make_snapshot_page("two", 3, ["left over"], status=500),
        make_snapshot_page("exact", 1, FULL_PAGE_LOGINS, total_seats_purchased=5),
        make_snapshot_page("exact", 2, [], total_seats_consumed=9),
        make_snapshot_page("gap", 1, FULL_PAGE_LOGINS),
        make_snapshot_page("gap", 3, ["a"]),
        make_snapshot_page("endless", 1, FULL_PAGE_LOGINS),
        make_snapshot_page("failed", 1, ["a"], status=502),
        make_snapshot_page("cut", 1, ["a"]) | {"body": '{"users": ['},
    ) == {
        "gap": "missing_page",
        "endless": "missing_page",
        "failed": "failed_page",
        "cut": "malformed_page",
    }
    summary_df = warehouse.read("license_summary").drop("snapshot_date")
    assert collect_sorted_values(summary_df) == [
        ("exact", 5, 9, -4, 100, 2),
        ("two", 5, None, None, 101, 2),
    ]
    assert "example.com" not in str(
        collect_sorted_values(identity.read_licensed_users(warehouse))
    )

    rerun_pages = [
        make_snapshot_page("two", 1, ["only"]),
        make_snapshot_page("exact", 1, FULL_PAGE_LOGINS),
        make_snapshot_page("new", 1, ["a"], "09-02"),
    ]
    with crash_before_publishing("identity_manifests"):
        publish_pages(*rerun_pages, day="2026-09-01")
    assert collect_sorted_values(
        warehouse.read("identity_manifests"), "user_count"
    ) == [100, 101]
    assert publish_pages(*rerun_pages, day="2026-09-01") == {"exact": "missing_page"}
    assert collect_sorted_values(
        identity.read_licensed_users(warehouse).groupBy("enterprise_slug").count()
    ) == [
        ("exact", 100),
        ("two", 1),
    ]


def test_login_and_bot_events_do_not_count_as_activity(spark):
    def make_activity_record(actor: str, event_time: str, **columns) -> dict:
        return make_audit_record(
            f"{actor}{event_time}",
            actor=actor,
            event_timestamp=at(event_time),
            **columns,
        )

    logins = ["Active", "edge", "idle", "idle", "signs-in", "bot", "future", None]
    pages = [
        make_snapshot_page("acme", 1, ["gone"], "08-01"),
        make_snapshot_page("acme", 1, logins),
        make_snapshot_page("acme", 1, FULL_PAGE_LOGINS, "09-02"),
    ]
    records = [
        make_activity_record("aCTIVE", "09-30", action=None),
        make_activity_record("edge", "07-03"),
        make_activity_record("idle", "07-02 23:59"),
        make_activity_record("signs-in", "09-30", action="user.login"),
        make_activity_record("bot", "09-30", actor_is_bot=True),
        make_activity_record("future", "10-01"),
    ]
    input_dfs = make_input_df(spark, "license_pages", pages), make_input_df(
        spark, "audit_records", records
    )
    inactive_df = roster.inactive_licensed_users(
        *input_dfs, as_of=at("10-01").replace(tzinfo=timezone.utc)
    )
    assert collect_sorted_values(inactive_df, "login", "inactive_days") == [
        ("bot", None),
        ("future", None),
        ("idle", 90),
        ("signs-in", None),
    ]


def test_seat_changes_skip_incomplete_snapshots_and_preserve_earlier_days(
    spark, warehouse
):
    def publish_listings(*listings: list[dict]) -> None:
        identity.publish_seats(
            make_input_df(spark, "seat_snapshots", sum(listings, [])), warehouse
        )

    publish_listings(
        make_seat_listing("09-01", [1, 2, 2], last_activity_at=at("08-02")),
        make_seat_listing("09-02", [1], total=2),
        make_seat_listing("09-03 12:00", [2, 3]),
    )
    publish_listings(
        make_seat_listing("09-03 06:00", [9]),
        make_seat_listing("09-03 12:00", [2, 3]),
        make_seat_listing("09-04", [1], pending_cancellation_date=parse_date("10-01")),
    )
    assert collect_sorted_values(
        seats.seat_changes_daily(warehouse.read("assistant_seats")).drop(
            "organization_id"
        )
    ) == [
        (parse_date("09-01"), None, 2, None, None, 0, 0),
        (parse_date("09-03"), parse_date("09-01"), 2, 1, 1, 2, 0),
        (parse_date("09-04"), parse_date("09-03"), 1, 1, 2, 1, 1),
    ]
