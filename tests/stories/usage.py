"""Two days of billing and usage reports, covering revisions, a refund, and missing, empty and zero values."""

from __future__ import annotations

from decimal import Decimal

from tests.builders import at, make_envelope, parse_date


def _report(
    report_type: str,
    day: str = "09-01",
    collected: str = "09-05 08:00",
    enterprise: str = "e",
    **fields,
) -> dict:
    return make_envelope(
        report_type, {"enterprise_id": enterprise, **fields}, collected, day
    )


def _make_user_report(
    user: int, interactions: int | None, day: str = "09-01", **fields
) -> dict:
    return _report(
        "users",
        day,
        user_id=user,
        user_initiated_interaction_count=interactions,
        **fields,
    )


def _make_repository_report(day: str, reviewed_count: int, **review: int) -> dict:
    pull_request_totals = {
        "total_created": 4,
        "total_merged_reviewed_by_assistant": reviewed_count,
    }
    review_times = [{"authored_by": "human", "total_merged": reviewed_count}]
    repo_fields = {
        "repo_id": 1,
        "repo_owner_name": "o",
        "repo_name": "r",
        "repo_visibility": "PRIVATE",
    }
    review_fields = {
        "pull_request_review_times": review_times,
        "assistant_code_review": review,
    }
    return _report(
        "repositories",
        day,
        pull_requests=pull_request_totals,
        **review_fields,
        **repo_fields,
    )


def _make_billing_item(sku: str | None, amount: float, collected: str) -> dict:
    return make_envelope(
        "ai_credit", {"netAmount": amount}, collected, sku=sku, net_amount=amount
    )


def _make_user_window(
    user: int, interactions: int | None, retrieved_at: str = "09-30"
) -> dict:
    window_fields = {
        "report_start_day": parse_date("08-06"),
        "report_end_day": parse_date("09-02"),
        "retrieved_at": at(retrieved_at),
    }
    return {
        "enterprise_id": "e",
        "user_id": user,
        "user_initiated_interaction_count": interactions,
        **window_fields,
    }


def _make_snapshot_page(day: str, number: int) -> dict:
    response = {"http_status": 200, "body": '{"users": [{"cloud_login": "ada"}, {}]}'}
    return {
        "enterprise_slug": "acme",
        "snapshot_date": parse_date(day),
        "page_number": number,
        **response,
    }


_USAGE_DETAIL = {
    "token_usage": {"prompt_tokens_sum": 10},
    "totals_by_model": [{"model": "m", "request_count": 2}],
}
_CLIENT_USAGE = {"client": "termpal", "request_count": 3, **_USAGE_DETAIL}
_ACTIVITY_METRICS = {
    "daily_active_users": 4,
    "user_initiated_interaction_count": 10,
    "code_generation_activity_count": 8,
    "code_acceptance_activity_count": 2,
    "totals_by_vscode_agent": {"session_count": 6},
    "totals_by_client": [_CLIENT_USAGE, {"client": "other"}],
    "totals_by_skill": [
        {"skill": "a", "interaction_count": 1},
        {"skill": "b", "interaction_count": "2"},
    ],
}

TABLES = {
    "billing_envelopes": [
        _make_billing_item("revised", 0.1, "09-02"),
        _make_billing_item("omitted", 5, "09-02"),
        _make_billing_item("same", 1, "09-02"),
        _make_billing_item("revised", 0.3, "09-03"),
        _make_billing_item("refund", -2, "09-03"),
        _make_billing_item("same", 1, "09-03"),
        _make_billing_item(None, 9, "09-01"),
    ],
    "usage_envelopes": [
        _report("enterprise", **_ACTIVITY_METRICS),
        _report(
            "enterprise", enterprise="f", daily_active_users=1, totals_by_client=[]
        ),
        _report(
            "enterprise",
            "09-02",
            daily_active_users=0,
            user_initiated_interaction_count=0,
        ),
        _make_user_report(1, 99, collected="09-04"),
        _make_user_report(
            1,
            3,
            ai_credits_used=0.1,
            totals_by_client=[_CLIENT_USAGE, _CLIENT_USAGE],
            distinct_mcp_use_count=0,
        ),
        _make_user_report(
            1,
            4,
            "09-02",
            ai_adoption_phase={"phase_number": 2},
            client_telemetry_present=False,
        ),
        _make_user_report(2, 5, usage_metrics_requirements={"unmet": ["ide"]}),
        _make_user_report(3, None, usage_metrics_requirements={"unmet": []}),
        *(
            _report("user_teams", user_id=user_id, team_id=team_id, slug=f"t{team_id}")
            for user_id, team_id in ((1, 1), (2, 1), (1, 2))
        ),
        _report("user_teams", user_id=9, team_id=3, slug="idle"),
        _make_repository_report(
            "09-01",
            4,
            total_comments_evaluated=10,
            total_merged_no_human_change_request_after_review=3,
        ),
        _make_repository_report(
            "09-02", 50, total_comments_evaluated=30, total_comments_addressed=8
        ),
    ],
    "usage_windows": [
        _make_user_window(1, 0, "09-29"),
        _make_user_window(1, 7),
        _make_user_window(2, None),
        _make_user_window(4, 1),
    ],
    "license_pages": [_make_snapshot_page("09-01", 1), _make_snapshot_page("09-02", 2)],
}

FIRST = parse_date("09-01")
SECOND = parse_date("09-02")
_CURRENT_AMOUNTS = [
    ("omitted", 5),
    ("refund", -2),
    ("revised", Decimal("0.3")),
    ("same", 1),
]
EXPECTED = {
    "usage_silver_run": ("count(*), count(DISTINCT table_name)", [(17, 5)]),
    "silver_billing_daily": ("sku, net_amount", _CURRENT_AMOUNTS),
    "billing_consumption_daily": ("sku, net_amount", _CURRENT_AMOUNTS),
    "billing_latest_collection": ("sku, net_amount", _CURRENT_AMOUNTS[1:]),
    "usage_quarantine_summary": (
        "*",
        [(FIRST, "billing", "ai_credit", "missing_sku", 1, 1)],
    ),
    "report_revisions": (
        "count(*), count(added), sum(added), sum(omitted), sum(changed), sum(net_amount_change)",
        [(10, 2, 3, 1, 2, Decimal("-6.8"))],
    ),
    "usage_report_coverage": (
        "count(*), sum(source_rows), max(collections)",
        [(7, 13, 2)],
    ),
    "silver_enterprise_usage_daily": (
        "enterprise_id, daily_active_users",
        [("e", 0), ("e", 4), ("f", 1)],
    ),
    "enterprise_adoption_daily": (
        "report_day, daily_active_users, acceptance_percent, interactions_per_active_user",
        [(FIRST, 5, 25.0, 2.0), (SECOND, 0, None, None)],
    ),
    "agent_window_usage_daily": (
        "report_day, vscode_agent_session_count",
        [(FIRST, 6), (SECOND, None)],
    ),
    "client_traffic_daily": (
        "client, request_count, day_prompt_tokens",
        [("other", None, 10), ("termpal", 3, 10)],
    ),
    "client_model_traffic": (
        "client, client_position, model, request_count",
        [("termpal", 1, "m", 2)],
    ),
    "client_field_availability": (
        "*",
        [("e", FIRST, True, 2), ("e", SECOND, False, None), ("f", FIRST, True, 0)],
    ),
    "customization_interactions": (
        "*",
        [(FIRST, "Skills", "a", 1, 3), (FIRST, "Skills", "b", 2, 3)],
    ),
    "silver_user_usage_daily": (
        "user_id, user_initiated_interaction_count",
        [(1, 3), (1, 4), (2, 5), (3, None)],
    ),
    "adoption_phase_daily": (
        "report_day, ai_adoption_phase_number, users, ai_credits_used, interactions",
        [(FIRST, None, 3, Decimal("0.1"), 8), (SECOND, 2, 1, None, 4)],
    ),
    "user_client_usage": ("user_id, request_count, session_count", [(1, 6, None)]),
    "user_customization_breadth": (
        "user_id, distinct_mcp_use_count",
        [(1, None), (1, 0), (2, None), (3, None)],
    ),
    "users_below_minimum_version": (
        "user_id, below_minimum_components",
        [(1, None), (2, ["ide"])],
    ),
    "silver_team_memberships_daily": (
        "user_id, team_slug",
        [(1, "t1"), (1, "t2"), (2, "t1"), (9, "idle")],
    ),
    "team_usage_daily": (
        "team_slug, active_users, interactions",
        [("t1", 2, 8), ("t2", 1, 3)],
    ),
    "usage_window_reconciliation": (
        "user_id, window_interactions, daily_interactions, days, status",
        [
            (1, 7, 7, 2, "match"),
            (2, None, 5, 1, "mismatch"),
            (3, None, None, 1, "only_daily"),
        ]
        + [(4, 1, None, 0, "only_window")],
    ),
    "silver_repository_usage_daily": (
        "repository_full_name, repository_visibility",
        [("o/r", "private")] * 2,
    ),
    "repository_pull_request_usage": (
        "pull_requests_created, pull_requests_merged",
        [(4, None)] * 2,
    ),
    "review_stage_times": (
        "report_day, authored_by, qualifying_merges",
        [(FIRST, "human", 4), (SECOND, "human", 50)],
    ),
    "code_review_outcomes": ("*", [("o/r", 40, 8, 20.0, 75.0)]),
    "license_snapshot_status": (
        "snapshot_date, status",
        [(FIRST, "published"), (SECOND, "missing_page")],
    ),
    "identity_snapshot_run": (
        "snapshot_date, position, login",
        [(FIRST, 1, "ada"), (FIRST, 2, None)],
    ),
}
