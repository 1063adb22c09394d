"""Profile payload JSON paths per event type to find fields to promote to columns and to detect schema drift."""

from __future__ import annotations

import json
import sys
from collections import Counter
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, inline

from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe
from forgelake.plans.webhooks.deliveries import EVENT_TYPE, RECEIVED_AT
from forgelake.storage.staging import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    type(None): "null",
    str: "string",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}
_PAYLOAD_BATCH_SIZE = 256


def webhook_payload_paths(bronze: DataFrame) -> DataFrame:
    """Return value counts by JSON type, null rate and first/last seen times per event type and JSON path.

    Paths can have any depth and look like ``$.commits[].author.username``. All rows with a JSON object payload
    count, including duplicate and invalid ones. ``null_rate`` is the fraction of those rows where the path is
    missing or holds only nulls.
    """
    count_columns = [f"{json_type}_values" for json_type in _JSON_TYPES.values()]
    return_type = f"array<struct<path: string, {', '.join(f'{name}: bigint' for name in count_columns)}>>"
    paths = inline(arrow_udf(_count_paths, return_type)("raw_payload"))
    path_stats = summarize(
        bronze.select(
            expr(f"{EVENT_TYPE} AS event_type"),
            expr(f"{RECEIVED_AT} AS received_at"),
            paths,
        ),
        ["event_type", "path"],
        **{name: f"sum({name})" for name in count_columns},
        deliveries="count(*)",
        filled=f"count_if({' + '.join(count_columns)} > null_values)",
        first_seen_at="min(received_at)",
        last_seen_at="max(received_at)",
    )
    path_stats = materialize(path_stats)
    event_type_totals = path_stats.filter("path = '$'").selectExpr(
        "event_type", "deliveries AS type_deliveries"
    )
    return join_null_safe(
        path_stats.filter("path != '$'"), event_type_totals, ["event_type"]
    ).selectExpr(
        "event_type",
        "path",
        f"{' + '.join(count_columns)} AS occurrences",
        *count_columns,
        "deliveries",
        "type_deliveries",
        "(type_deliveries - filled) / type_deliveries AS null_rate",
        "first_seen_at",
        "last_seen_at",
    )


def _count_paths(payloads: pa.Array) -> pa.Array:
    """Count each payload's values by path and type. Spark has no built-in to traverse JSON of arbitrary depth."""
    row_type = pa.struct(
        [
            ("path", pa.string()),
            *((f"{name}_values", pa.int64()) for name in _JSON_TYPES.values()),
        ]
    )
    counts = (_count_payload_paths(payload.as_py()) for payload in payloads)
    return pa.concat_arrays(
        [
            pa.array(batch, pa.list_(row_type))
            for batch in batched(counts, _PAYLOAD_BATCH_SIZE)
        ]
    )


def _count_payload_paths(payload: str | None) -> list[tuple]:
    try:
        # NaN and Infinity are not valid JSON; int() rejects them with a ValueError.
        root = json.loads(payload or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    counts = Counter()
    stack = [("$", root)] if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        counts[path, type(value)] += 1
        if isinstance(value, dict):
            stack += ((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", child) for child in value)
    paths = {path for path, _ in counts}
    return [
        (
            path.encode(errors="replace"),
            *(counts[path, py_type] for py_type in _JSON_TYPES),
        )
        for path in paths
    ]
