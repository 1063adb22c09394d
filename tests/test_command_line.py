"""End-to-end CLI tests, from raw files to reports. All data is synthetic."""

from __future__ import annotations

import gzip
import json
import shlex
from itertools import count
from pathlib import Path

import pytest

from forgelake.cli import main
from forgelake.operators.rules import QualityGateError
from tests.builders import write_bronze_file, to_epoch_millis, parse_date
from tests.comparing import collect_sorted_values


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the output DataFrame, if any."""
    output_counter = count()

    def run_command(command: str):
        output_path = tmp_path / f"result-{next(output_counter)}"
        main(
            [
                *shlex.split(command.replace("~", str(tmp_path))),
                "--output",
                str(output_path),
            ]
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


def save(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_webhook_pipeline_from_request_to_report(run, tmp_path):
    body = json.dumps({"ref": "main", "size": 2, "repository": {"id": 1}})
    request = {
        "request_time_epoch_ms": to_epoch_millis("06-01"),
        "content_type": "application/json",
        "body": body,
    }
    requests = (
        {**request, "request_id": n, "delivery_header": "a", "event_header": "push"}
        for n in (1, 2)
    )
    write_bronze_file(tmp_path / "requests", "webhook_requests", *requests)

    run(
        "ingest-webhooks --requests ~/requests --bronze ~/bronze --errors ~/errors --checkpoint ~/intake"
    )
    run(
        "stream-webhooks --bronze ~/bronze --warehouse ~/lake --checkpoint ~/load --refresh-gold"
    )
    run(
        "refresh repository_activity_daily --warehouse ~/lake --start 2026-06-01 --end 2026-06-01"
    )
    assert collect_sorted_values(
        run("report push_activity_daily --warehouse ~/lake"), "event_day", "commits"
    ) == [(parse_date("06-01"), 2)]
    assert run(
        "report push_activity_daily --warehouse ~/lake --start 2026-06-02 --end 2026-06-30"
    ).isEmpty()
    assert collect_sorted_values(
        run("report duplicate_deliveries --inputs webhook_deliveries=~/bronze"),
        "occurrence_count",
    ) == [2]
    gate_results_df = run("gate webhooks --bronze ~/bronze --warehouse ~/lake")
    assert collect_sorted_values(gate_results_df.filter("failed > 0"), "rule") == [
        "signature"
    ]
    run("refresh pull_requests_current --warehouse ~/lake")
    statement = "SELECT ref, pushes FROM push_events JOIN repository_activity_daily USING (repository_id)"
    assert collect_sorted_values(run(f"sql '{statement}' --warehouse ~/lake")) == [
        ("main", 1)
    ]
    freshness_df = run(
        "freshness --inputs webhook_deliveries=~/bronze --as-of 2026-06-01T00:30:01"
    )
    assert collect_sorted_values(freshness_df, "silent_seconds", "is_fresh") == [
        (1801, False)
    ]
    assert collect_sorted_values(
        run("compact --table ~/lake/repository_activity_daily")
    ) == [(parse_date("06-01"), 1, 1)]
    assert collect_sorted_values(run("expire --table ~/lake/events"), "state") == [
        "current"
    ]


def test_full_pipeline_with_monitoring_checks(run, tmp_path):
    headers = {
        "content_type": "application/json",
        "delivery_header": "a",
        "event_header": "push",
    }
    request = {
        "request_id": 1,
        "request_time_epoch_ms": to_epoch_millis("06-01"),
        "body": '{"ref": "main"}',
        **headers,
    }
    write_bronze_file(tmp_path / "requests", "webhook_requests", request)
    event = {
        "@timestamp": to_epoch_millis("06-01"),
        "action": "git.clone",
        "actor_id": 1,
    }
    save(tmp_path / "raw/a.json.log.gz", gzip.compress(json.dumps(event).encode()))
    save(tmp_path / "raw/empty.json.log.gz", b"")
    ingest_args = "--requests ~/requests --bronze ~/hooks --errors ~/errors"
    bronze_args = "--webhooks ~/hooks --audit ~/audit"

    run(f"ingest-webhooks {ingest_args} --checkpoint ~/intake")
    run(
        "normalize-audit --source ~/raw --bronze ~/audit --quarantine ~/bad --warehouse ~/lake --checkpoint ~/files"
    )
    run(
        f"stream-lakehouse {bronze_args} --action-classes ~/none --warehouse ~/lake --checkpoint ~/all --tables dim_actor"
    )
    run("load-usage --billing ~/none --usage ~/none --warehouse ~/lake")

    assert collect_sorted_values(
        run(f"reconcile-webhooks {ingest_args} --warehouse ~/lake"),
        "silver_rows",
        "balanced",
    ) == [(1, True)]
    reconciliation_df = run(
        "reconcile-audit --source ~/raw --bronze ~/audit --refused-audit ~/bad --warehouse ~/lake"
    )
    assert collect_sorted_values(
        reconciliation_df, "object_fault", "silver_events"
    ) == [(None, 1), ("invalid_gzip_or_json", 0)]
    assert collect_sorted_values(
        run("check-backlog --warehouse ~/lake --refused-audit ~/bad"), "source"
    ) == ["audit"]
    layers_df = run(f"check-layers {bronze_args} --warehouse ~/lake")
    assert (
        collect_sorted_values(
            layers_df, "events", "pending_rows", "p99_lag_seconds >= 0"
        )
        == [(1, 0, True)] * 4
    )
    series_df = run(
        "dashboards --names code --warehouse ~/lake --start 2026-06-01 --end 2026-06-01"
    )
    assert collect_sorted_values(series_df, "measure", "value") == [
        ("force_pushes", 0),
        ("push_deliveries", 1),
    ]


def test_audit_pipeline_from_gzip_file_to_export(run, tmp_path):
    event = {
        "@timestamp": to_epoch_millis("06-01"),
        "_document_id": "a",
        "action": "git.clone",
        "actor_id": 1,
    }
    save(
        tmp_path / "raw/2026/06/01/a.json.log.gz",
        gzip.compress(json.dumps(event).encode()),
    )
    save(tmp_path / "secret", b"made-up-secret")
    path_args = (
        "--source ~/raw --bronze ~/bronze --quarantine ~/refused --warehouse ~/lake"
    )

    assert collect_sorted_values(
        run(f"normalize-audit {path_args}"), "records_normalized"
    ) == [1]
    assert collect_sorted_values(
        run(f"replay-audit {path_args} --prefix 2026/06/"),
        "call_number",
        "records_normalized",
    ) == [(1, 1)]
    counts_df = run("merge-audit --bronze ~/bronze --warehouse ~/lake")
    assert collect_sorted_values(counts_df, "source_rows", "canonical_events") == [
        (2, 1)
    ]
    assert collect_sorted_values(
        run("report git_activity_daily --warehouse ~/lake"), "operation", "events"
    ) == [("clone", 1)]
    assert collect_sorted_values(
        run("report raw_audit_action_counts --inputs audit_objects=~/raw")
    ) == [("git.clone", 1, 0)]
    run("export-audit --warehouse ~/lake --target ~/export --secret-file ~/secret")
    assert len(list((tmp_path / "export").rglob("*.parquet"))) == 1


def test_audit_streams_share_one_bronze_directory(spark, run, tmp_path):
    # Synthetic assistant request and response events.
    exchange_fields = {"endpoint": "/v1", "body": "", "platform_request_id": "x"}
    exchange_events = [
        {
            "@timestamp": to_epoch_millis(event_time),
            "type": event_type,
            "event_id": event_type,
            **exchange_fields,
        }
        for event_type, event_time in (
            ("request", "06-01 10:00:00"),
            ("response", "06-01 10:00:02"),
        )
    ]
    duplicate_events = [
        {
            "@timestamp": to_epoch_millis("06-01"),
            "_document_id": "a",
            "action": "repo.create",
        }
    ] * 2
    save(
        tmp_path / "raw/a.json.log.gz",
        gzip.compress(json.dumps(exchange_events + duplicate_events).encode()),
    )

    run(
        "normalize-audit --source ~/raw --bronze ~/bronze --quarantine ~/bad --warehouse ~/lake --checkpoint ~/files"
    )
    for command in ("stream-audit", "flag-audit-conflicts", "pair-exchanges"):
        run(f"{command} --bronze ~/bronze --warehouse ~/lake --checkpoint ~/{command}")
    run(
        "drop-audit-redeliveries --bronze ~/bronze --target ~/passed --checkpoint ~/passing"
    )

    assert spark.read.parquet(str(tmp_path / "passed")).count() == 3
    assert collect_sorted_values(
        run("report exchange_latencies --warehouse ~/lake"), "latency_ms"
    ) == [2000]
    statement = "SELECT copies, f.integrity_conflict FROM audit_events JOIN audit_first_copies f USING (event_key)"
    assert collect_sorted_values(run(f"sql '{statement}' --warehouse ~/lake")) == [
        (2, False)
    ]
    with pytest.raises(QualityGateError):
        run(
            "gate audit --bronze ~/bronze --warehouse ~/lake --thresholds repository_id_present=0.5"
        )


def test_usage_pipeline_from_download_to_report(run, tmp_path):
    path_template = "archive/enterprise_slug=007/source={}/report_type={}/report_day=2026-09-0{}/collection_date=2026-09-14/{}"
    users = [
        {"enterprise_id": "1", "user_id": user_id, "ai_credits_used": 0.1}
        for user_id in (1, 2)
    ]
    save(
        tmp_path / path_template.format("usage", "users", 7, "part-0"),
        gzip.compress(json.dumps(users[0]).encode()),
    )
    save(
        tmp_path / path_template.format("usage", "users", 7, "part-1.gz"),
        json.dumps(users[1]).encode(),
    )
    save(
        tmp_path / path_template.format("usage", "users", 8, "status-204"),
        b"No Content",
    )
    save(
        tmp_path / path_template.format("billing", "ai_credit", 7, "response.json"),
        b'{"usageItems": [{"product": "p"}]}',
    )

    assert (
        run(
            "plan-collection --warehouse ~/lake --enterprises 007 --collection-date 2026-09-14"
        ).count()
        == 42
    )
    grid_df = run(
        "report task_status --warehouse ~/lake --inputs report_downloads=~/archive"
    )
    assert collect_sorted_values(
        grid_df.filter("status != 'missing'"), "status", "files"
    ) == [
        ("landed", 1),
        ("landed", 2),
        ("no_data", 0),
    ]
    for source in ("billing", "usage"):
        run(
            f"collect {source} --archive ~/archive --bronze ~/{source} --warehouse ~/lake --collection-date 2026-09-14"
        )
    run(
        "stream-usage --billing ~/billing --usage ~/usage --warehouse ~/lake --checkpoint ~/load"
    )
    phases_df = run("report adoption_phase_daily --warehouse ~/lake")
    assert collect_sorted_values(phases_df, "users", "string(ai_credits_used)") == [
        (2, "0.200000000000")
    ]
    assert collect_sorted_values(
        run("report usage_quarantine_summary --warehouse ~/lake"), "reason"
    ) == ["missing_sku"]
    assert collect_sorted_values(
        run("report usage_report_coverage --inputs usage_envelopes=~/usage"), "users"
    ) == [2]


def test_publishes_rosters_from_saved_pages(run, tmp_path):
    page = json.dumps(
        {
            "users": [{"cloud_login": "ada"}],
            "total_seats_purchased": 3,
            "total_seats_consumed": 1,
        }
    )
    save(
        tmp_path / "pages/enterprise_slug=acme/snapshot_date=2026-09-01/page-1.json",
        page.encode(),
    )
    save(
        tmp_path / "pages/enterprise_slug=acme/snapshot_date=2026-09-02/page-2.json",
        page.encode(),
    )
    assert collect_sorted_values(
        run("publish-rosters --pages ~/pages --warehouse ~/lake")
    ) == [("acme", parse_date("09-02"), "missing_page")]
    assert collect_sorted_values(
        run("report license_utilization --inputs license_pages=~/pages"),
        "seats_available",
    ) == [2]


@pytest.mark.usefixtures("spark")
def test_query_over_export_prints_top_rows(sample_dir, capsys):
    main(
        [
            "query",
            "top_repositories",
            "--data",
            sample_dir,
            "--show",
            "2",
            "--order-by",
            "push_events DESC",
        ]
    )
    assert "only showing top 2 rows" in capsys.readouterr().out
    with pytest.raises(ValueError, match="none of"):
        main(["query", "no_such_query", "--data", sample_dir])
    with pytest.raises(ValueError, match="needs a secret"):
        main(["query", "audit_redacted_export", "--data", sample_dir])
