"""Usage breakdowns by client, model and customization, built from the nested arrays in usage reports.

Arrays are exploded one at a time to avoid a cross product between breakdowns. A missing, null or
empty array produces no rows, and unrecognized names are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forgelake.functions.payload import (
    Field,
    bigint,
    double,
    explode_list,
    names,
    parse_list,
    text,
    text_list,
)
from forgelake.functions.text import quoted
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe
from forgelake.plans.silver import Silver
from forgelake.plans.usage.adoption import USER_DAY_COLUMNS, user_days
from forgelake.plans.usage.tables import CUSTOMIZATIONS, ENTERPRISES

_CLIENT_LIST = "totals_by_client_json"
_TRAFFIC_FIELDS = (bigint("request_count"), bigint("session_count"))
_TOKEN_FIELDS = tuple(
    bigint(f"{token_type}_tokens", f"token_usage.{token_type}_tokens_sum")
    for token_type in ("prompt", "output")
)


def client_traffic_daily(silver: Silver) -> DataFrame:
    """Sum requests, sessions and tokens by day and client, using only enterprise reports."""
    clients = _explode_clients(
        silver.usage(ENTERPRISES, _CLIENT_LIST), *_TRAFFIC_FIELDS, *_TOKEN_FIELDS
    )
    daily_total_exprs = (
        f"sum({name}) OVER (PARTITION BY report_day) AS day_{name}"
        for name in names(_TOKEN_FIELDS)
    )
    return summarize(
        clients,
        ["report_day", "client"],
        **_sum_expressions(*_TRAFFIC_FIELDS, *_TOKEN_FIELDS),
    ).selectExpr("*", *daily_total_exprs)


def client_model_traffic(silver: Silver) -> DataFrame:
    """Return each enterprise's daily traffic by client, model and selection mode, with one row per model entry."""
    clients = _explode_clients(
        silver.usage(ENTERPRISES, "enterprise_id", _CLIENT_LIST),
        text_list("models", "totals_by_model"),
    )
    fields = (
        text("model"),
        text("model_selection_mode"),
        bigint("request_count"),
        *_TOKEN_FIELDS,
        double("avg_tokens_per_request", "token_usage.avg_tokens_per_request"),
    )
    return explode_list(clients, "models", fields, "model_position").select(
        "enterprise_id",
        "report_day",
        "client_position",
        "model_position",
        "client",
        *names(fields),
    )


def user_client_usage(silver: Silver, client: str) -> DataFrame:
    """Sum daily requests and sessions per user for the given client."""
    entries = _explode_clients(
        user_days(silver, _CLIENT_LIST), *_TRAFFIC_FIELDS
    ).filter(col("client") == client)
    return summarize(entries, USER_DAY_COLUMNS, **_sum_expressions(*_TRAFFIC_FIELDS))


def with_client_availability(records: DataFrame) -> DataFrame:
    """Add an availability flag and entry count for the client breakdown. An empty array counts as available."""
    return records.selectExpr(
        "*",
        f"{_CLIENT_LIST} IS NOT NULL AS client_field_available",
        f"json_array_length({_CLIENT_LIST}) AS client_count",
    )


def client_field_availability(silver: Silver) -> DataFrame:
    """Return client breakdown availability per enterprise and day, for validating a backfill."""
    return with_client_availability(
        silver.usage(ENTERPRISES, "enterprise_id", _CLIENT_LIST)
    ).select("enterprise_id", "report_day", "client_field_available", "client_count")


def customization_interactions(silver: Silver) -> DataFrame:
    """Return daily interaction counts for each named customization, along with its category total."""
    category_columns = {
        category: f"totals_by_{kind}_json" for kind, category in CUSTOMIZATIONS.items()
    }
    stack_args = ", ".join(
        f"{quoted(category)}, {parse_list(column)}"
        for category, column in category_columns.items()
    )
    name_cases = " ".join(
        f"WHEN {quoted(category)} THEN {kind}"
        for kind, category in CUSTOMIZATIONS.items()
    )
    unpivoted = silver.usage(ENTERPRISES, *category_columns.values()).selectExpr(
        "report_day",
        f"stack({len(CUSTOMIZATIONS)}, {stack_args}) AS (category, entries)",
    )
    customization_totals = summarize(
        explode_list(
            unpivoted,
            "entries",
            [*map(text, CUSTOMIZATIONS), bigint("interaction_count")],
        ),
        ["report_day", "category", f"CASE category {name_cases} END AS name"],
        interactions="sum(interaction_count)",
    )
    category_totals = summarize(
        customization_totals,
        ["report_day", "category"],
        category_interactions="sum(interactions)",
    )
    return join_null_safe(
        customization_totals, category_totals, ["report_day", "category"]
    )


def _explode_clients(records: DataFrame, *fields: Field) -> DataFrame:
    return explode_list(
        records, parse_list(_CLIENT_LIST), [text("client"), *fields], "client_position"
    )


def _sum_expressions(*fields: Field) -> dict[str, str]:
    return {name: f"sum({name})" for name in names(fields)}
