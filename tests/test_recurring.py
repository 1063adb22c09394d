"""Tests for separating rows with unique keys from rows with duplicate keys."""

from __future__ import annotations

import pytest

from forgelake.operators import recurring
from forgelake.storage.staging import materialize
from tests.builders import make_df
from tests.comparing import collect_sorted_values


@pytest.mark.parametrize(
    ("limit", "lone", "shared"),
    [
        (3, ["c"], [None, None, "a", "a", "b"]),
        (2, [], [None, None, "a", "a", "b", "c"]),
    ],
)
def test_splits_by_key_uniqueness_and_treats_all_as_duplicates_above_broadcast_limit(
    spark, monkeypatch, limit, lone, shared
):
    monkeypatch.setattr(recurring, "_MAX_BROADCAST_HASHES", limit)
    df = make_df(spark, "id string", "a", "a", "b", "c", None, None)
    duplicate_keys = recurring.RecurringKeys(
        df, materialize, make_df(spark, "id string", "b", "d", "d")
    )
    assert (
        collect_sorted_values(duplicate_keys.lone(df, "id")),
        collect_sorted_values(duplicate_keys.shared(df, "id")),
    ) == (lone, shared)
