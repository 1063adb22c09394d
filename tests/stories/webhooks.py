"""Two days of webhooks for one repository, covering ties, nulls, a negative job duration, duplicates and a conflict."""

from __future__ import annotations

from tests.builders import at, make_delivery, parse_date

_REPOSITORY = {"id": 1, "full_name": "o/r"}
_SENDER = {"id": 7, "login": "ada"}


def _make_event(
    delivery_id, event_type: str, action: str, received: str = "06-01 10:00", **payload
) -> dict:
    common_fields = {"repository": _REPOSITORY, "sender": _SENDER}
    payload = {"organization": {"id": 5, "login": "o"}, **common_fields, **payload}
    return make_delivery(
        delivery_id, event_type, payload, received, action=action, **common_fields
    )


def _make_timestamps(**times: str) -> dict:
    return {f"{name}_at": at(time).isoformat() for name, time in times.items()}


def _make_workflow_run_event(
    name: str,
    run_id: int,
    attempt,
    conclusion,
    updated: str,
    status: str = "completed",
    **columns,
) -> dict:
    run_fields = {
        "id": run_id,
        "name": "ci",
        "run_attempt": attempt,
        "status": status,
        "conclusion": conclusion,
    }
    return _make_event(
        name,
        "workflow_run",
        status,
        workflow_run=run_fields | _make_timestamps(updated=updated),
        **columns,
    )


def _make_workflow_job_event(
    name: str, job_id: int, status: str, labels: list | None, *times: str
) -> dict:
    job_fields = {
        "id": job_id,
        "workflow_name": "ci",
        "status": status,
        "labels": labels,
    }
    lifecycle_times = dict(zip(("created", "started", "completed"), times))
    return _make_event(
        name,
        "workflow_job",
        status,
        workflow_job=job_fields | _make_timestamps(**lifecycle_times),
    )


def _make_pull_request_event(
    name: str, pull_request_id: int, action: str, time: str, **fields
) -> dict:
    end_states = [
        state
        for state, reached in (
            ("closed", action == "closed"),
            ("merged", fields.get("merged")),
        )
        if reached
    ]
    timestamps = _make_timestamps(
        created="06-01 10:00", updated=time, **dict.fromkeys(end_states, time)
    )
    return _make_event(
        name,
        "pull_request",
        action,
        pull_request={"id": pull_request_id, **timestamps, **fields},
    )


def _make_review_event(name: str, time: str) -> dict:
    pull_request = {"id": 1, **_make_timestamps(created="06-01 10:00")}
    return _make_event(
        name,
        "pull_request_review",
        "submitted",
        pull_request=pull_request,
        review=_make_timestamps(submitted=time),
    )


def _make_issue_relation_event(
    name: str, change_type: str, issue: int, related_issue: int, **columns
) -> dict:
    return _make_event(
        name,
        "issue_relates_to",
        f"relates_to_{change_type}",
        issue_id=issue,
        related_issue_id=related_issue,
        **columns,
    )


_FORCE_PUSH_PAYLOAD = {
    "ref": "main",
    "size": 2,
    "forced": True,
    "head_commit": {"timestamp": "2026-06-01T01:00:00+02:00"},
}
_REVIEWERS = [{"id": 8, "login": "bo"}, {"id": 8, "login": "again"}, {"login": "no id"}]
_ALERT = {"number": 1, "state": "open", "security_advisory": {"severity": "high"}}

TABLES = {
    "webhook_deliveries": [
        _make_workflow_run_event("r1", 1, 1, "failure", "06-01 23:59:59"),
        _make_workflow_run_event("r2", 1, 2, "success", "06-02 00:00"),
        _make_workflow_run_event("r4", 2, None, None, "06-02 10:00"),
        _make_workflow_run_event(
            "r3", 2, 1, "cancelled", "06-02 10:00", received="06-01 11:00"
        ),
        _make_workflow_run_event("r5", 3, None, None, "06-02 12:00", "requested"),
        _make_workflow_job_event("j1", 1, "queued", None, "06-01 23:50"),
        _make_workflow_job_event(
            "j2",
            1,
            "completed",
            ["self-hosted"] * 2,
            "06-01 23:50",
            "06-01 23:52",
            "06-02 00:00",
        ),
        _make_workflow_job_event(
            "j3",
            2,
            "completed",
            ["a", 7, True],
            "06-02 09:00",
            "06-02 09:10",
            "06-02 09:05",
        ),
        _make_pull_request_event(
            "p1",
            1,
            "opened",
            "06-01 10:00",
            commits=1,
            additions=10,
            deletions=2,
            requested_reviewers=_REVIEWERS,
        ),
        _make_review_event("p2", "06-01 12:00"),
        _make_review_event("p3", "06-02 12:00"),
        _make_pull_request_event(
            "p4", 1, "closed", "06-02 16:00", merged=True, commits=3
        ),
        _make_pull_request_event(
            "p5", 2, "closed", "06-01 13:00", merged=False, commits=1
        ),
        _make_pull_request_event("p6", 2, "closed", "06-01 15:00", merged=False),
        *(
            _make_event(
                "s1",
                "push",
                "",
                commits=[{"id": "a"}, {"id": "a"}, {"id": "b"}],
                **_FORCE_PUSH_PAYLOAD,
            )
            for _ in range(2)
        ),
        _make_event("s2", "push", "", ref="main"),
        *(_make_event("disputed", "push", "", ref=ref) for ref in ("one", "two")),
        _make_event(None, "push", "", ref="main"),
        _make_event(
            "i1",
            "issues",
            "opened",
            issue={"id": 10, "title": " A ", "labels": [{"id": 1, "name": " bug "}]},
        ),
        _make_issue_relation_event("i2", "added", 10, 11),
        _make_issue_relation_event("i3", "added", 12, 11),
        _make_issue_relation_event("i5", "added", 20, 21),
        _make_issue_relation_event("i4", "removed", 21, 20, received="06-01 11:00"),
        *(
            _make_event(delivery_id, "dependabot_alert", "created", alert=_ALERT)
            for delivery_id in ("a1", "a2")
        ),
        _make_event(
            "a3",
            "code_scanning_alert",
            "fixed",
            alert={"number": 1, "rule": {"severity": "note"}},
        ),
        _make_event("m1", "member", "added", member={"id": 9, "login": "cy"}),
    ],
    "webhook_requests": [
        {
            "request_id": request_id,
            "request_time_epoch_ms": 0,
            "content_type": "application/json",
            "body": body,
        }
        for request_id, body in enumerate(['{"action": "opened"}', "[]"])
    ],
}

MAY_31 = parse_date("05-31")
JUNE_1 = parse_date("06-01")
JUNE_2 = parse_date("06-02")
EXPECTED = {
    "silver_workflow_runs": (
        "delivery_id, run_attempt",
        [("r1", 1), ("r2", 2), ("r3", 1), ("r4", None), ("r5", None)],
    ),
    "workflow_runs_current": (
        "workflow_run_id, delivery_id, run_attempt",
        [(1, "r2", 2), (2, "r3", 1), (3, "r5", 1)],
    ),
    "workflow_attempts_daily": (
        "*",
        [
            (JUNE_1, "failure", 1, 0.0),
            (JUNE_2, "cancelled", 1, 50.0),
            (JUNE_2, "success", 1, 50.0),
        ],
    ),
    "workflow_outcomes": (
        "conclusion, run_events",
        [("(in progress)", 2), ("cancelled", 1), ("failure", 1), ("success", 1)],
    ),
    "silver_workflow_jobs": (
        "delivery_id, runner_labels[0]",
        [("j1", None), ("j2", "self-hosted"), ("j3", "a")],
    ),
    "workflow_job_events": (
        "workflow_job_id, status",
        [(1, "completed"), (1, "queued"), (2, "completed")],
    ),
    "workflow_job_labels": ("delivery_id, label", [("j2", "self-hosted"), ("j3", "a")]),
    "workflow_job_lifecycle": (
        "workflow_job_id, latest_status, completed_at, lifecycle_deliveries",
        [(1, "completed", at("06-02"), 2), (2, "completed", at("06-02 09:05"), 1)],
    ),
    "job_timing_daily": ("*", [(JUNE_2, 2, 8.0, 8.0, 8.0, 2.0, 10.0)]),
    "actions_usage_daily": (
        "event_day, attempts, succeeded, failed, cancelled, rerun_rate, jobs, self_hosted_jobs, p95_queue_seconds, "
        "median_execution_seconds",
        [
            (JUNE_1, 1, 0, 1, 0, 0.0, 0, 0, None, None),
            (JUNE_2, 2, 1, 0, 1, 0.5, 2, 1, 600, 480),
        ],
    ),
    "silver_pull_requests": (
        "count(*), count(merged), sum(commits), max(merged_at)",
        [(6, 3, 5, at("06-02 16:00"))],
    ),
    "pull_request_events": (
        "delivery_id, merged",
        [("p1", None), ("p4", True), ("p5", False), ("p6", False)],
    ),
    "pull_requests_current": (
        "pull_request_id, delivery_id, additions",
        [(1, "p4", None), (2, "p6", None)],
    ),
    "pull_request_reviewers": (
        "delivery_id, reviewer_id, reviewer_login",
        [("p1", 8, "bo")],
    ),
    "pull_request_activity_daily": ("*", [(JUNE_1, 1, 0, 1), (JUNE_2, 0, 1, 0)]),
    "pull_request_actions_daily": (
        "event_day, opened, merged, closed_unmerged",
        [(JUNE_1, 1, 0, 2), (JUNE_2, 0, 1, 0)],
    ),
    "pull_request_time_to_close": ("*", [(2, 16.5)]),
    "pull_request_size_cohorts": ("*", [(JUNE_1, 2, 1, 2.0, 10.0, 2.0)]),
    "time_to_merge_daily": ("*", [(JUNE_2, 1, 30.0, 30.0)]),
    "pull_request_flow_daily": (
        "event_day, opened, merged, closed_unmerged, reviews, median_seconds_to_first_review, median_seconds_to_merge",
        [(JUNE_1, 1, 0, 1, 1, 7200, None), (JUNE_2, 0, 1, 0, 1, None, 108_000)],
    ),
    "silver_pushes": (
        "delivery_id, event_at, forced",
        [("s1", at("05-31 23:00"), True), ("s2", at("06-01 10:00"), None)],
    ),
    "push_commits": (
        "delivery_id, commit_sha, position",
        [("s1", "a", 1), ("s1", "b", 3)],
    ),
    "push_activity_daily": (
        "event_day, push_deliveries, commits, force_pushes",
        [(MAY_31, 1, 2, 1), (JUNE_1, 1, None, 0)],
    ),
    "push_volume_daily": ("*", [(JUNE_1, 2, 1)]),
    "largest_pushes": ("commit_count", [0, 0, 0, 0, 3, 3]),
    "silver_issues": (
        "issue_id, title",
        [(10, None), (10, "A"), (12, None), (20, None), (21, None)],
    ),
    "issue_labels": ("issue_id, label_id, label_name", [(10, 1, "bug")]),
    "issue_field_changes": (
        "delivery_id, related_issue_id",
        [("i2", 11), ("i3", 11), ("i4", 20), ("i5", 21)],
    ),
    "issue_relation_groups": ("*", [(10, 10, 3, 1), (11, 10, 3, 2), (12, 10, 3, 1)]),
    "silver_security_alerts": (
        "alert_kind, severity",
        [("code_scanning", "note"), *[("dependabot", "high")] * 2],
    ),
    "security_alert_transitions": (
        "delivery_id, state",
        [("a1", "open"), ("a2", "open"), ("a3", None)],
    ),
    "security_alert_activity_daily": (
        "action, transitions, alerts",
        [("created", 2, 1), ("fixed", 1, 1)],
    ),
    "silver_organization_activity": (
        "subject_type, subject_id, subject_login, subject_name",
        [("user", 9, "cy", "o/r")],
    ),
    "family_activity_daily": (
        "day(event_day), event_family, deliveries",
        [
            (1, "actions", 2),
            (1, "issues", 5),
            (1, "organization_activity", 1),
            (1, "pull_requests", 4),
            (1, "pushes", 1),
            (1, "security_alerts", 3),
            (2, "actions", 6),
            (2, "pull_requests", 2),
            (31, "pushes", 1),
        ],
    ),
    "repository_activity_daily": (
        "event_day, pushes, commits, pull_requests_merged, pull_requests_closed, issues_opened, workflow_runs, "
        "workflow_jobs, active_contributors, security_alert_changes",
        [
            (MAY_31, 1, 2, 0, 0, 0, 0, 0, 1, 0),
            (JUNE_1, 1, 0, 0, 1, 1, 1, 0, 1, 3),
            (JUNE_2, 0, 0, 1, 0, 0, 2, 2, 1, 0),
        ],
    ),
    "event_activity_hourly": (
        "count(*), sum(deliveries), sum(faulty_deliveries), sum(distinct_deliveries)",
        [(15, 29, 1, 26)],
    ),
    "webhook_intake_stream": (
        "request_id, id, action, year",
        [(0, "", "opened", "1970")],
    ),
    "webhook_silver_incremental": (
        "count(*), count_if(delivery_id = 'disputed')",
        [(25, 0)],
    ),
    "webhook_run_metrics": (
        "*",
        [("2026-06", 29, 25, 1, 1, 2, 0, 3, 5, 3, 2, 6, 5, 3, 1)],
    ),
    "webhook_payload_paths": (
        "max(if(path = '$.commits[].id', array(occurrences, deliveries, type_deliveries), NULL)), "
        "max(if(path = '$.workflow_job.labels[]', array(string_values, number_values, boolean_values), NULL)), "
        "max(if(path = '$.workflow_run.conclusion', null_rate, NULL))",
        [([6, 2, 6], [3, 1, 1], 0.4)],
    ),
    "top_repositories": ("*", [("o/r", 29, 1, 4, 6)]),
    "delivery_listing": (
        "count(*), count(delivery_id), count(action), max(sender)",
        [(29, 28, 23, "ada")],
    ),
    "deliveries_by_action": (
        "count(*), max_by(action, delivery_count), max(delivery_count)",
        [(14, "(none)", 6)],
    ),
    "duplicate_deliveries": ("*", [("disputed", 2, 2, 1), ("s1", 2, 1, 1)]),
    "webhook_quarantine_summary": (
        "*",
        [("conflicting_payload_hash", 2, 25), ("missing_delivery_id", 1, 25)],
    ),
    "webhook_count_reconciliation": (
        "outcome, row_count",
        [
            ("canonical", 25),
            ("conflicting_payload_hash", 2),
            ("duplicate", 1),
            ("missing_delivery_id", 1),
        ],
    ),
    "webhook_quality_gates": (
        "sum(if(rule = 'family_reference', checked, 0)), sum(if(rule = 'event_time_range', failed, 0)), sum(failed)",
        [(25, 13, 38)],
    ),
    "lakehouse_refresh_run": (
        "count(DISTINCT table_name), sum(if(measure = 'attempts', total, 0)), count_if(measure LIKE '%_id'), "
        "sum(if(measure = 'p95_queue_seconds', gold_rows - filled_rows, 0))",
        [(6, 3.0, 0, 1)],
    ),
    "entity_tables_refresh_run": (
        "row_key, detail",
        [
            ("1", None),
            ("1", "completed"),
            ("1", "o/r"),
            ("2", None),
            ("2", "completed"),
            ("3", "requested"),
            ("7", "ada"),
            ("i1|1|bug", "bug"),
            ("j2|self-hosted", "completed"),
            ("j3|a", "completed"),
            ("p1|8", "bo"),
            ("s1|a", None),
            ("s1|b", None),
        ],
    ),
}
