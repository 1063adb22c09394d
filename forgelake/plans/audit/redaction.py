"""Redact audit events for general access by allow-listing columns and tokenizing identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, sha2, struct, unhex

from forgelake.plans.silver import Silver

PUBLIC_COLUMNS = (
    "event_key",
    "event_at",
    "action",
    "operation_type",
    "organization_id",
    "repository_id",
    "actor_is_bot",
    "request_method",
    "route",
    "status_code",
)
# Source column and namespace of each token. Actors and subjects share a namespace, so a person has one token.
_TOKENS = {
    "actor_token": ("actor_id", "person"),
    "subject_token": ("subject_user_id", "person"),
    "source_ip_token": ("source_ip", "address"),
}


def redacted_events(silver: Silver, secret: str) -> DataFrame:
    """Return canonical events with user IDs and IP addresses replaced by keyed tokens.

    The ID and address spaces are small enough to brute-force a plain hash. A token is the HMAC-SHA-256
    (RFC 2104) of ``<namespace>:<value>``, keyed with the SHA-256 of the secret. The key is passed as a
    DataFrame row rather than a literal to keep it out of printed query plans and event logs.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    events = silver.audit_events(
        *PUBLIC_COLUMNS, *(source_column for source_column, _ in _TOKENS.values())
    )
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    pads = events.sparkSession.createDataFrame(
        [tuple(bytes(byte ^ mask for byte in key) for mask in (0x36, 0x5C))],
        "inner_pad binary, outer_pad binary",
    )
    pad_struct = pads.select(struct("*")).coalesce(1).scalar()

    def tokenize(source_column: str, namespace: str) -> Column:
        message = expr(f"encode(concat('{namespace}:', {source_column}), 'UTF-8')")
        inner_digest = unhex(sha2(concat(pad_struct["inner_pad"], message), 256))
        return sha2(concat(pad_struct["outer_pad"], inner_digest), 256)

    return events.select(
        *PUBLIC_COLUMNS,
        *(tokenize(*spec).alias(name) for name, spec in _TOKENS.items()),
    )
