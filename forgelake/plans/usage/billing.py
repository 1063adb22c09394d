"""Billed quantities and amounts, summed as exact decimals. Totals are net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelake.functions.measures import to_money
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import filter_to_group_max
from forgelake.plans.silver import Silver
from forgelake.plans.usage.records import filter_valid_metadata
from forgelake.plans.usage.tables import BILLING

_ITEM_KEY = ("report_type", "organization_login", "product", "sku", "model")
_NET_COLUMNS = ("net_quantity", "net_amount")
_NET_SUMS = {column: f"sum({column})" for column in _NET_COLUMNS}


def billing_consumption_daily(silver: Silver) -> DataFrame:
    """Sum the net quantity and amount of current records by day, organization, product and model."""
    records = silver.usage(BILLING, *_ITEM_KEY, *_NET_COLUMNS)
    return summarize(
        records, ["report_day", *_ITEM_KEY], **_NET_SUMS, records="count(*)"
    )


def billing_latest_collection(envelopes: DataFrame) -> DataFrame:
    """Sum daily net quantity and amount directly from bronze, using only the latest collection of each report."""
    report_key = ["enterprise_slug", "report_day", "report_type"]
    collection_totals = summarize(
        filter_valid_metadata(envelopes, "billing"),
        [*report_key, "collection_date", *_ITEM_KEY[1:]],
        **{column: f"sum({to_money(column)})" for column in _NET_COLUMNS},
        lines="count(*)",
    )
    latest_totals = filter_to_group_max(
        collection_totals, report_key, "collection_date"
    )
    return summarize(
        latest_totals,
        ["report_day AS usage_day", *_ITEM_KEY],
        **_NET_SUMS,
        source_rows="sum(lines)",
    )
