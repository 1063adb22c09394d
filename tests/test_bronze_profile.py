"""Tests for the bronze profile. It uses approximate sketches, so results are compared to exact values with tolerances."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from forgelake.queries.webhooks import webhook_bronze_profile
from tests.builders import make_delivery, write_export
from tests.comparing import collect_rows


def test_profile_metrics_are_exact_or_within_tolerance(spark, tmp_path):
    rng = random.Random(1)
    payloads = ["é" * int(rng.expovariate(1 / 200)) for _ in range(60_000)] + [
        "x" * 921_600,
        "x" * 921_601,
    ]
    rows = [
        make_delivery(f"id-{rng.randrange(40_000)}", "push", payload)
        for payload in payloads
    ]
    null_rows = [
        make_delivery(None, None, None, action=None),
        make_delivery(None, None, None, action=""),
    ]
    export_dir = write_export(tmp_path, webhook_deliveries=rows + null_rows)
    profile = {
        row.pop("event_type"): row
        for row in collect_rows(webhook_bronze_profile(spark, export_dir))
    }

    assert list(profile[None].values()) == [
        "(none)",
        2,
        0,
        None,
        None,
        None,
        None,
        None,
        0,
    ]
    push_stats = profile["push"]
    payload_sizes = sorted(len(payload.encode()) for payload in payloads)
    assert (
        push_stats["deliveries"],
        push_stats["maximum_payload_chars"],
        push_stats["over_900_kib"],
    ) == (60_002, 921_601, 1)
    assert push_stats["average_payload_chars"] == pytest.approx(
        fmean(map(len, payloads))
    )
    assert push_stats["distinct_deliveries"] == pytest.approx(
        len({row["id"] for row in rows}), rel=0.03
    )
    for name, quantile in (("median", 0.5), ("p95", 0.95), ("p99", 0.99)):
        lower_bound, upper_bound = (
            payload_sizes[int((quantile + error) * len(payload_sizes))]
            for error in (-0.001, 0.001)
        )
        assert lower_bound <= push_stats[f"{name}_payload_bytes"] <= upper_bound
