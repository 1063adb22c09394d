"""Freshness checks for sources and layers. Row-level quality rules cannot detect a job that has stopped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl

from forgelake.functions.measures import percentiles
from forgelake.functions.times import from_epoch_millis, seconds_between
from forgelake.operators.grouping import summarize

_STREAMING_MAX_AGE = timedelta(minutes=30)
_DAILY_MAX_AGE = timedelta(hours=26)
# Per source: the arrival time expression and the maximum allowed time since the last arrival.
SOURCES = {
    "webhook_deliveries": (
        f"coalesce({from_epoch_millis('received_at_epoch_ms')}, object_modified_at)",
        _STREAMING_MAX_AGE,
    ),
    "audit_records": ("normalized_at", _STREAMING_MAX_AGE),
    "billing_envelopes": ("object_modified_at", _DAILY_MAX_AGE),
    "usage_envelopes": ("object_modified_at", _DAILY_MAX_AGE),
    "license_pages": ("collected_at", _DAILY_MAX_AGE),
    "seat_snapshots": ("snapshot_at", _DAILY_MAX_AGE),
}
# Maximum allowed age of the latest event in each layer.
LAYER_OBJECTIVES = {"silver": timedelta(minutes=30), "gold": timedelta(minutes=45)}
_LAG_WINDOW = timedelta(days=1)


@dataclass(frozen=True)
class SourceLayers:
    """The stored data and run history of one source.

    ``landings`` has one column, the landing time of each bronze row. ``loads`` has each stored copy's arrival time,
    followed by ``loaded_at`` and ``load_number``. Runs have ``started_at``, and gold runs also have the last
    ``load_number`` they processed. Events have ``event_at``.
    """

    landings: DataFrame
    loads: DataFrame
    silver_runs: DataFrame
    silver_events: DataFrame
    gold_runs: DataFrame
    gold_events: DataFrame


def source_freshness(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Return each given source's last arrival up to ``as_of`` and whether it meets the freshness objective."""

    def get_last_arrival(source: str) -> DataFrame:
        arrival_expr, objective = SOURCES[source]
        arrivals = (
            tables[source]
            .selectExpr(f"{arrival_expr} AS arrived_at")
            .filter(col("arrived_at") <= as_of)
        )
        return arrivals.selectExpr(
            f"'{source}' AS source",
            "max(arrived_at) AS last_arrival_at",
            f"{objective // timedelta(seconds=1)}L AS objective_seconds",
        )

    return (
        reduce(DataFrame.union, map(get_last_arrival, tables))
        .withColumn("as_of", lit(as_of))
        .selectExpr(
            "* EXCEPT (as_of)",
            f"{seconds_between('last_arrival_at', 'as_of')} AS silent_seconds",
            "(silent_seconds <= objective_seconds) IS TRUE AS is_fresh",
        )
    )


def layer_freshness(sources: Mapping[str, SourceLayers], as_of: datetime) -> DataFrame:
    """Return the event count, latest event age and pending bronze rows for each source's silver and gold layers.

    ``p99_lag_seconds`` is the p99 latency from the previous layer for copies loaded in the last day.
    """
    now = lit(as_of)

    def build_metric_inputs(
        source: str, layer: str, events: DataFrame, runs: DataFrame, lags: DataFrame
    ) -> list[DataFrame]:
        last_run = (
            runs.filter(col("started_at") <= now).selectExpr("max(started_at)").scalar()
        )
        landed = (
            sources[source].landings.toDF("landed_at").filter(col("landed_at") <= now)
        )
        pending = landed.filter(~(col("landed_at") <= last_run).eqNullSafe(True))
        objective = events.sparkSession.sql(
            f"SELECT {LAYER_OBJECTIVES[layer].seconds}L AS objective"
        )
        inputs = (
            objective,
            events.select("event_at"),
            pending,
            lags.toDF("lag_from", "lag_until"),
        )
        return [
            df.selectExpr("*", f"'{source}' AS source", f"'{layer}' AS layer")
            for df in inputs
        ]

    metric_inputs = []
    for source, layers in sources.items():
        loads = layers.loads.filter(
            col("loaded_at").between(as_of - _LAG_WINDOW, as_of)
        )
        gold_loads = loads.join(_refresh_times(loads, layers.gold_runs), "load_number")
        metric_inputs += build_metric_inputs(
            source,
            "silver",
            layers.silver_events,
            layers.silver_runs,
            loads.drop("load_number"),
        )
        metric_inputs += build_metric_inputs(
            source,
            "gold",
            layers.gold_events,
            layers.gold_runs,
            gold_loads.select("loaded_at", nvl("at", now)),
        )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_inputs
    ).withColumn("as_of", now)
    return summarize(
        combined,
        ["source", "layer"],
        events="count(event_at)",
        newest_event_at="max(event_at)",
        age_seconds=f"min({seconds_between('event_at', 'as_of')})",
        pending_rows="count(landed_at)",
        oldest_pending_seconds=f"max({seconds_between('landed_at', 'as_of')})",
        objective_seconds="max(objective)",
        **percentiles(seconds_between("lag_from", "lag_until"), p99_lag_seconds=0.99),
    ).selectExpr("*", "(age_seconds <= objective_seconds) IS TRUE AS fresh")


def _refresh_times(loads: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Return the start time (``at``) of the first refresh that covered each load.

    The unpartitioned window holds only one row per recent run.
    """
    min_load_number = loads.selectExpr("min(load_number)").scalar()
    recent_refreshes = refreshes.filter(col("load_number") >= min_load_number).select(
        "load_number", "started_at"
    )
    runs = summarize(
        recent_refreshes.union(loads.selectExpr("load_number", "NULL")),
        ["load_number"],
        first="min(started_at)",
    )
    return runs.selectExpr(
        "load_number", "min(first) OVER (ORDER BY load_number DESC) AS at"
    )
