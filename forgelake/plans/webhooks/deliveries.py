"""Transform bronze delivery attempts into canonical deliveries and family table rows.

The platform uses at-least-once delivery, so an id may occur many times. Duplicates with the same payload collapse
into one delivery. An id with different payloads is an integrity conflict, and none of its rows is trusted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from forgelake.functions.payload import (
    Field,
    bigint,
    boolean,
    extract_fields,
    resolve_fields,
    names,
    text,
    timestamp,
)
from forgelake.functions.text import first_matching_label, is_in, trimmed
from forgelake.functions.times import PARTITION_DATE, from_epoch_millis
from forgelake.operators.grouping import summarize
from forgelake.operators.joins import join_null_safe
from forgelake.operators.recurring import RecurringKeys
from forgelake.plans.webhooks.families import (
    EVENT_FAMILIES,
    FAMILIES,
    HAS_FAMILY_TABLE,
    OTHER_FAMILY,
    OTHER_TIME_PATHS,
    TIME_PATHS,
    Family,
)
from forgelake.storage.staging import Stage, materialize

PAYLOAD_VERSION = 1
DELIVERY_ID = trimmed("id")
EVENT_TYPE = f"lower({trimmed('event_type')})"
RECEIVED_AT = f"coalesce({from_epoch_millis('received_at_epoch_ms')}, object_modified_at, timestamp({PARTITION_DATE}))"

COMMON_FIELDS = (
    bigint("organization_id", "organization.id"),
    text("organization_login", "organization.login"),
    bigint("enterprise_id", "enterprise.id"),
    text("enterprise_slug", "enterprise.slug"),
    bigint("repository_id", "repository.id"),
    text("repository_full_name", "repository.full_name"),
    text("repository_visibility", "repository.visibility"),
    boolean("repository_archived", "repository.archived"),
    bigint("sender_id", "sender.id"),
    text("sender_login", "sender.login"),
    text("sender_type", "sender.type"),
)
# Columns included in every projection of deliveries.
CORE_COLUMNS = ("delivery_id", "event_type", "action", "received_at", "event_at")
EVENT_COLUMNS = (
    "delivery_id",
    "event_type",
    "action",
    "event_family",
    "received_at",
    "received_at_precision",
    "event_at",
    *names(COMMON_FIELDS),
    "trust_state",
    "signature_valid",
    "payload_version",
    "payload_sha256",
    "raw_payload",
    "bronze_object_path",
)
_ONLY_IN_EVENTS = ("repository_visibility", "repository_archived", "sender_type")
_FAMILY_COLUMNS = (
    *CORE_COLUMNS,
    *(name for name in names(COMMON_FIELDS) if name not in _ONLY_IN_EVENTS),
    "payload_version",
    "payload_sha256",
    "bronze_object_path",
)

_MAX_BROADCAST_IDS = 1_000_000
_COPY_ORDER = ("received_at", "bronze_object_path", "row_index")
_EVENT_FAMILY = first_matching_label(
    {name: is_in("event_type", types) for name, types in EVENT_FAMILIES.items()},
    OTHER_FAMILY,
)
_DOMAIN_KEY = text.by_case(
    "_domain_key", {family.selector: family.key_paths for family in FAMILIES}
)
_VALIDATION_RULES = {
    "missing_delivery_id": "delivery_id IS NULL",
    "missing_event_type": "event_type IS NULL",
    "missing_raw_payload": "raw_payload IS NULL",
    "invalid_json": "NOT _is_json",
    "missing_received_at": "received_at IS NULL",
    "invalid_signature": "signature_valid IS FALSE",
    "missing_family_domain_key": f"_domain_key IS NULL AND {HAS_FAMILY_TABLE}",
}


def validate(
    bronze: DataFrame,
    fields: Sequence[Field] = (),
    carry: Sequence[str] = (),
    timed: Sequence[str] | None = None,
) -> DataFrame:
    """Derive each bronze row's delivery columns and payload ``fields``, with the first failed rule as ``fault``.

    If ``timed`` is given, ``event_at`` is extracted from the payload only for those event types.
    """
    received_at_expr = from_epoch_millis("received_at_epoch_ms")
    precision = {
        "millisecond": f"{received_at_expr} IS NOT NULL",
        "object_modified": "object_modified_at IS NOT NULL",
    }
    envelopes = bronze.selectExpr(
        *carry,
        f"{DELIVERY_ID} AS delivery_id",
        f"{EVENT_TYPE} AS event_type",
        f"{trimmed('action')} AS _action",
        f"{RECEIVED_AT} AS received_at",
        f"{first_matching_label(precision, 'day')} AS received_at_precision",
        f"if(signature_valid, 'signature_valid', nvl({trimmed('trust_state')}, 'legacy_unverified')) AS trust_state",
        "signature_valid",
        "raw_payload",
        "object_path AS bronze_object_path",
        "row_index",
    )
    temp_fields = (text("_stated_action", "action"), _stated_time(timed), _DOMAIN_KEY)
    return extract_fields(
        envelopes, (*fields, *temp_fields), valid_as="_is_json"
    ).selectExpr(
        f"* EXCEPT (_action, _is_json, {', '.join(names(temp_fields))})",
        "coalesce(_action, _stated_action) AS action",
        "coalesce(_stated_time, received_at) AS event_at",
        f"{_EVENT_FAMILY} AS event_family",
        f"{PAYLOAD_VERSION} AS payload_version",
        "sha2(raw_payload, 256) AS payload_sha256",
        f"{first_matching_label(_VALIDATION_RULES)} AS fault",
    )


def deduplicate(
    checked: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest validated row per key, with a ``copies`` count and a ``conflicting`` flag.

    Partial aggregation means an id with millions of duplicates shuffles only one row per task. Payloads are
    compared by SHA-256, because a sender could forge a collision with a shorter hash.
    """
    value_columns = [
        column for column in dict.fromkeys([*_COPY_ORDER, *columns]) if column not in by
    ]
    groups = summarize(
        checked.selectExpr(
            *by,
            f"struct({', '.join(value_columns)}) AS copy",
            "unhex(payload_sha256) AS digest",
        ),
        by,
        newest=f"max_by(copy, struct({', '.join(f'copy.{column}' for column in _COPY_ORDER)}))",
        copies="count(*)",
        conflicting="min(digest) != max(digest)",
    )
    return groups.select(*by, "newest.*", "copies", "conflicting")


def canonical(
    bronze: DataFrame,
    columns: Sequence[Field | str] = EVENT_COLUMNS,
    event_types: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid, non-conflicting delivery id, with the requested event columns and payload fields.

    If ``event_types`` is given, only deliveries of those types are returned. Rows of other types are still used
    for deduplication, since a duplicate may have any type. When payloads are selected, only those of potentially
    duplicate ids are shuffled.
    """
    type_filter = "true"
    if event_types:
        bronze, type_filter = _prefilter_by_event_types(bronze, event_types), is_in(
            "event_type", event_types
        )

    def get_valid_rows(df: DataFrame) -> DataFrame:
        return validate(
            df, resolve_fields(columns, COMMON_FIELDS), timed=event_types or None
        ).filter("fault IS NULL")

    def resolve_duplicates(df: DataFrame) -> DataFrame:
        deliveries = deduplicate(
            get_valid_rows(df), ["delivery_id"], ["event_type", *names(columns)]
        )
        return deliveries.filter(f"NOT conflicting AND {type_filter}").select(
            *names(columns)
        )

    if "raw_payload" not in names(columns):
        return resolve_duplicates(bronze)
    unique_rows, candidates = split_duplicate_candidates(bronze, materialize)
    return resolve_duplicates(candidates).union(
        get_valid_rows(unique_rows).filter(type_filter).select(*names(columns))
    )


def split_duplicate_candidates(
    bronze: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into rows with a known unique ``delivery_id`` and possible duplicates. Does not read payloads."""
    duplicate_keys = RecurringKeys(bronze.selectExpr(DELIVERY_ID), stage)
    return duplicate_keys.lone(bronze, DELIVERY_ID), duplicate_keys.shared(
        bronze, DELIVERY_ID
    )


def get_delivery_ids_by_type(
    bronze: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Return the distinct ``delivery_id`` values in bronze for the given event types. Does not read payloads."""
    return (
        bronze.filter(is_in(EVENT_TYPE, event_types))
        .selectExpr(f"{DELIVERY_ID} AS delivery_id")
        .distinct()
    )


def filter_by_ids(
    bronze: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the bronze rows whose ``delivery_id`` is in ``ids``, or exclude them if ``how`` is ``left_anti``."""
    keyed = bronze.selectExpr("*", f"{DELIVERY_ID} AS delivery_id")
    return join_null_safe(keyed, ids.select("delivery_id"), ["delivery_id"], how).drop(
        "delivery_id"
    )


def family_rows(events: DataFrame, family: Family) -> DataFrame:
    """Build a family's table by extracting typed columns from the payloads of canonical deliveries."""
    return extract_fields(events.filter(family.selector), family.fields).selectExpr(
        *_FAMILY_COLUMNS,
        *(f"{sql} AS {name}" for name, sql in family.derived.items()),
        *names(family.fields),
    )


def _prefilter_by_event_types(
    bronze: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Drop rows of other event types before parsing, unless they share an id with a row of ``event_types``.

    This optimization does not affect results. Ids with multiple event types are rare. If there are too many to
    broadcast, parsing all rows is cheaper than shuffling their payloads for a join.
    """
    matches = f"({is_in(EVENT_TYPE, event_types)}) IS TRUE"
    id_flags = summarize(
        bronze,
        [f"xxhash64({DELIVERY_ID}) AS _mixed_id"],
        mixed=f"min({matches}) != max({matches})",
    )
    mixed_type_ids = materialize(
        id_flags.filter("mixed").drop("mixed").hint("rebalance")
    )
    if mixed_type_ids.count() > _MAX_BROADCAST_IDS:
        return bronze
    joined = bronze.join(
        broadcast(mixed_type_ids), expr(f"xxhash64({DELIVERY_ID}) = _mixed_id"), "left"
    )
    return joined.filter(f"{matches} OR _mixed_id IS NOT NULL").drop("_mixed_id")


def _stated_time(event_types: Sequence[str] | None) -> Field:
    cases = {
        is_in("event_type", types): paths
        for types, paths in TIME_PATHS.items()
        if event_types is None or set(types) & set(event_types)
    }
    return timestamp.by_case("_stated_time", {**cases, "true": OTHER_TIME_PATHS})
