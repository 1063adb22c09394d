"""Track changes between consecutive collections of each billing and usage report to show when it stabilizes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import MONEY, to_money
from forgelake.operators.grouping import latest_by, summarize
from forgelake.plans.usage.records import RECENCY_ORDER, validate

_REPORT_KEY = ("source", "enterprise_slug", "report_type", "report_day")
_COLLECTION_KEY = (*_REPORT_KEY, "collection_date")


def report_revisions(billing: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each collection's record count, net amount and records added, omitted or changed since the previous one.

    Each record is compared with its own previous version, so window partitions have at most one row per collection.
    """
    digests = _valid_record_digests(billing, "billing", to_money("net_amount")).union(
        _valid_record_digests(usage, "usage", f"cast(NULL AS {MONEY})")
    )
    record_window = f"OVER (PARTITION BY {', '.join(_REPORT_KEY)}, record_key ORDER BY collection_date)"
    record_changes = latest_by(
        digests, [*_COLLECTION_KEY, "record_key"], RECENCY_ORDER
    ).selectExpr(
        *_COLLECTION_KEY,
        "net_amount",
        f"lag(collection_date) {record_window} AS last_seen",
        f"digest != lag(digest) {record_window} AS differs",
    )
    by_last_seen = summarize(
        record_changes,
        [*_COLLECTION_KEY, "last_seen"],
        records="count(*)",
        changed="count_if(differs)",
        amount="sum(net_amount)",
    )
    collection_totals = summarize(
        by_last_seen,
        _COLLECTION_KEY,
        records="sum(records)",
        net_amount="sum(amount)",
        shared="max(struct(last_seen, records, changed))",
    )
    report_window = (
        f"OVER (PARTITION BY {', '.join(_REPORT_KEY)} ORDER BY collection_date)"
    )
    with_previous = collection_totals.selectExpr(
        "*",
        f"lag(struct(collection_date, records, net_amount)) {report_window} AS before",
    )

    def build_overlap_count(count_field: str) -> str:
        return f"nvl2(before, if(shared.last_seen = before.collection_date, shared.{count_field}, 0), NULL)"

    # Subtracting maximum-precision decimals loses one digit of scale; casting to precision 37 preserves it.
    amount_change_expr = "try_cast(net_amount AS decimal(37,12)) - try_cast(before.net_amount AS decimal(37,12))"
    return with_previous.selectExpr(
        *_COLLECTION_KEY,
        "records",
        "net_amount",
        "before.collection_date AS previous_collection_date",
        f"records - {build_overlap_count('records')} AS added",
        f"before.records - {build_overlap_count('records')} AS omitted",
        f"{build_overlap_count('changed')} AS changed",
        f"{amount_change_expr} AS net_amount_change",
    )


def _valid_record_digests(
    envelopes: DataFrame, source: str, net_amount_expr: str
) -> DataFrame:
    valid_records = validate(envelopes, source).filter("fault IS NULL")
    return valid_records.selectExpr(
        f"'{source}' AS source",
        *_REPORT_KEY[1:],
        "record_key",
        *RECENCY_ORDER,
        f"{net_amount_expr} AS net_amount",
        "unhex(sha2(raw_payload, 256)) AS digest",
    )
