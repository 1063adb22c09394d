"""Tests for the generic, table-agnostic operators."""

from __future__ import annotations

import random

import pytest

from forgelake.days import DayRange, days_predicate
from forgelake.operators import joins, rules
from forgelake.operators.components import connected_components
from forgelake.operators.grouping import earliest_by, latest_by
from forgelake.operators.merge import merge, not_older
from forgelake.operators.numbering import number_rows, add_exclusive_prefix_sum
from forgelake.storage.staging import staging
from tests.builders import at, make_df
from tests.comparing import collect_sorted_values


def test_nulls_sort_last_for_both_latest_and_earliest(spark):
    df = make_df(
        spark,
        "key string, rank int",
        ("a", 1),
        ("a", None),
        ("a", 2),
        ("a", 2),
        (None, None),
    )
    assert collect_sorted_values(latest_by(df, ["key"], ["rank"])) == [
        (None, None),
        ("a", 2),
    ]
    assert collect_sorted_values(earliest_by(df, ["key"], ["rank"])) == [
        (None, None),
        ("a", 1),
    ]
    assert collect_sorted_values(joins.filter_to_group_max(df, ["key"], "rank")) == [
        (None, None),
        ("a", 2),
        ("a", 2),
    ]


def test_merge_inserts_new_keys_and_updates_when_condition_holds(spark):
    schema = "key int, version int, origin string"
    target_df = make_df(spark, schema, *((key, 5, "old") for key in (None, 1, 2, 3, 4)))
    source_df = make_df(
        spark,
        schema,
        (None, 6, "new"),
        (1, 4, "new"),
        (2, 5, "new"),
        (3, None, "new"),
        (9, 0, "new"),
    )
    assert collect_sorted_values(
        merge(target_df, source_df, ["key"]).filter("origin = 'old'"), "key"
    ) == [4]
    origin_by_key = dict(
        collect_sorted_values(
            merge(target_df, source_df, ["key"], not_older(["version"])),
            "key",
            "origin",
        )
    )
    assert origin_by_key == {
        None: "new",
        1: "old",
        2: "new",
        3: "old",
        4: "old",
        9: "new",
    }


def test_filter_by_keys_matches_nulls_and_does_not_duplicate_rows(spark):
    df = make_df(spark, "id int", 1, 1, 2, None)
    keys_df = make_df(spark, "id int", 1, 1, 3, None)
    assert collect_sorted_values(joins.filter_by_keys(df, keys_df, ["id"])) == [
        None,
        1,
        1,
    ]


def test_rows_are_numbered_consecutively_across_partitions(spark):
    with staging(spark) as stage:
        numbered_df = number_rows(
            spark.range(20_000).selectExpr("-3 * id AS key"), "key", "place", stage
        )
        assert collect_sorted_values(numbered_df, "place", "key") == list(
            enumerate(range(-3 * 19_999, 1, 3))
        )


def test_exclusive_prefix_sum_accumulates_across_blocks(spark):
    sizes = [
        ("a", 0, 1),
        ("a", 1, None),
        ("a", 2, 10),
        ("a", 3, 100),
        ("a", 9, 1000),
        (None, 4, 7),
        (None, 7, 7),
    ]
    result_df = add_exclusive_prefix_sum(
        make_df(spark, "key string, index int, size int", *sizes),
        ["key"],
        "index",
        "size",
        "before",
        2,
    )
    assert dict(collect_sorted_values(result_df, "index", "before")) == {
        0: 0,
        1: 1,
        2: 1,
        3: 11,
        9: 111,
        4: 0,
        7: 7,
    }


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("small_arrow_batches")
def test_connected_components_merges_edges_across_chunks(spark):
    edges_df = make_df(spark, "a bigint, b bigint", (9, 1), (9, 2), (9, 3))
    assert collect_sorted_values(connected_components(edges_df, edges_per_task=1)) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 1),
    ]


@pytest.mark.parametrize("edges_per_task", [25, 10_000])
def test_connected_components_matches_reference_implementation(spark, edges_per_task):
    rng = random.Random(7)
    chain = rng.sample(range(10_000, 20_000), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((-5, leaf) for leaf in range(-900, -400)),
        *(tuple(rng.sample(range(800), 2)) for _ in range(450)),
        (30_001, 30_002),
        (30_002, 30_003),
        (30_003, 30_001),
        (30_002, 30_001),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = collect_sorted_values(
        connected_components(
            make_df(spark, "a bigint, b bigint", *edges), edges_per_task
        )
    )
    assert actual == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint")).isEmpty()


def test_rules_count_failures_and_report_on_empty_input(spark):
    df = make_df(
        spark, "id int, kind string", (1, "a"), (1, "a"), (2, "b"), (None, "b")
    )
    assert collect_sorted_values(rules.check_unique(df, "unique", "id")) == [
        ("unique", "all", 4, 3)
    ]
    assert collect_sorted_values(
        rules.check_referential_integrity(df, df.filter("id = 1"), "parent", "id")
    ) == [("parent", "all", 4, 2)]
    assert collect_sorted_values(
        rules.check_row_rules(df, {"odd": "id = 2"}, "kind")
    ) == [("odd", "a", 2, 0), ("odd", "b", 2, 1)]
    assert collect_sorted_values(
        rules.check_row_rules(df.limit(0), {"odd": "id = 2"})
    ) == [("odd", "all", 0, 0)]


def test_quality_gate_fails_only_above_threshold(spark):
    results_df = make_df(
        spark,
        "rule string, scope string, checked int, failed int",
        ("r", "a", 4, 1),
        ("r", "b", 0, 0),
    )
    rules.enforce_thresholds(results_df, {"r": 0.25})
    with pytest.raises(rules.QualityGateError, match="r failed 25"):
        rules.enforce_thresholds(results_df, {"r": 0.2})


@pytest.mark.parametrize(
    "start, end",
    [("2026-06-01", None), ("2026-06-02", "2026-06-01"), ("2026-06-01", "2026-06-04")],
)
def test_day_range_rejects_incomplete_reversed_and_oversized_ranges(start, end):
    with pytest.raises(ValueError):
        DayRange.optional(start, end, max_days=3)


def test_day_predicates_include_whole_days(spark):
    timestamps = [
        at("05-31 23:59:59"),
        at("06-01"),
        at("06-02"),
        at("06-03 23:59:59.999"),
        at("06-04"),
    ]
    df = make_df(spark, "time timestamp", *timestamps)
    assert (
        collect_sorted_values(
            df.filter(DayRange.of("2026-06-01", "2026-06-03").holds("time"))
        )
        == timestamps[1:4]
    )
    assert collect_sorted_values(
        df.filter(days_predicate("time", ["2026-06-03", "2026-06-01"]))
    ) == [timestamps[1], timestamps[3]]
    assert df.filter(days_predicate("time", [])).isEmpty()
