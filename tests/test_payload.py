"""Tests for typed field extraction from JSON and the underlying scalar expressions."""

from __future__ import annotations

from decimal import Decimal

import pytest

from forgelake.functions import payload as kinds
from forgelake.functions.measures import to_money
from forgelake.functions.payload import (
    explode_list,
    extract_fields,
    is_single_json_object,
    nest_fields,
)
from forgelake.functions.text import hash_key, quoted
from forgelake.functions.times import seconds_between
from tests.builders import at, to_epoch_millis, sha256, make_df
from tests.comparing import collect_rows, collect_sorted_values

NOON = at("06-01 12:00")
CONVERSION_CASES = {
    "text": {
        '" a b "': "a b",
        '"  "': None,
        '"\\tü"': "\tü",
        "12": "12",
        "false": "false",
        "null": None,
    },
    "lower_text": {
        "12345678.50": "12345678.50",
        "-1E+5": "-1e+5",
        '"1.50"': "1.50",
        '"A \\" 2.0"': 'a " 2.0',
    },
    "string_only": {'" a "': " a ", "12": None, '{"a":1}': None},
    "bigint": {
        "0": 0,
        '" 42 "': 42,
        "12.9": 12,
        '"-12.9"': -12,
        "9007199254740993": 2**53 + 1,
        "1e40": None,
        "[1]": None,
    },
    "integer": {"7": 7, "3000000000": None, "true": None, '"n/a"': None},
    "double": {"0": 0.0, '"1.5"': 1.5, '"NaN"': None, '"Infinity"': None},
    "decimal": {
        "123456789.0000000000005": Decimal("123456789.000000000001"),
        '"2"': 2,
        "1e30": None,
        "true": None,
    },
    "boolean": {"false": False, '" True "': True, '"yes"': None, "1": None},
    "timestamp": {
        '"2026-06-01T12:00:00Z"': NOON,
        '"2026-06-01T14:00:00+02:00"': NOON,
        '"2026-06-01T12:00:00"': NOON,
        str(to_epoch_millis("06-01 12:00") // 1000): NOON,
        f'"{to_epoch_millis("06-01 12:00") + 123}"': at("06-01 12:00:00.123"),
        f"{to_epoch_millis('06-01 12:00') // 1000}.125": at("06-01 12:00:00.125"),
        '"20260601T120000Z"': NOON,
        '"20260601T1400+0200"': NOON,
        '"2026-06-01T14+02"': NOON,
        '"2026-06-01T12:00:00,5Z"': at("06-01 12:00:00.500"),
        '"2026-06-01T12:00:00 PST"': None,
        '"2026-02-30T12:00:00Z"': None,
        '"soon"': None,
        '"12:00"': None,
        "1e18": None,
    },
    "text_list": {
        '[" a", null, "a"]': [" a", None, "a"],
        "[]": [],
        '"a"': None,
        "{}": None,
    },
    "string_list": {'["a", 7, true, {"x": 1}, null, "7"]': ["a", "7"], '"a"': None},
    "list_length": {'[{"a": [1, 2]}, null]': 2, "[]": 0, "3": None},
    "json_text": {
        '{"b": 0, "a": []}': '{"b":0,"a":[]}',
        "0": "0",
        "false": "false",
        '"[x]"': '"[x]"',
        "null": None,
    },
}


def documents(spark, *payloads):
    return make_df(spark, "raw_payload string", *payloads)


@pytest.mark.parametrize("kind", CONVERSION_CASES)
def test_values_are_cast_or_nulled_without_affecting_other_fields(spark, kind):
    cases = CONVERSION_CASES[kind]
    df = documents(
        spark, *(f'{{"value": {value}, "next": 1}}' for value in cases), '{"next": 1}'
    )
    actual = collect_rows(
        extract_fields(df, [getattr(kinds, kind)("value"), kinds.bigint("next")])
    )
    assert [row["value"] for row in actual] == [*cases.values(), None]
    assert {row["next"] for row in actual} == {1}


def test_malformed_json_yields_nulls_but_unexpected_structures_are_valid(spark):
    # Synthetic payloads, deliberately malformed.
    expected = {
        '{"id": 1, "user": {"id": 2}}': (1, 2, True),
        '{"user": "ada", "id": 1}': (1, None, True),
        '{"user": [{"id": 2}], "id": 1}': (1, None, True),
        '[{"id": 1}]': (None, None, True),
        "17": (None, None, True),
        "null": (None, None, True),
        '{"id": 1, "user": {"id": 2': (None, None, False),
        '{"user": {"id": tru}, "id": 1}': (None, None, False),
        "": (None, None, False),
        " ": (None, None, False),
        None: (None, None, False),
    }
    fields = [kinds.bigint("id"), kinds.bigint("user_id", "user.id")]
    actual = collect_rows(
        extract_fields(documents(spark, *expected), fields, valid_as="valid")
    )
    assert {
        row["raw_payload"]: (row["id"], row["user_id"], row["valid"]) for row in actual
    } == expected


def test_json_path_selection_strategies(spark):
    fields = [
        kinds.bigint("first_readable", "a", "b", "c"),
        kinds.bigint.first_present("present_null", "a", "c"),
        kinds.bigint.first_present("absent", "missing", "c"),
        kinds.bigint.by_case(
            "by_case", {"raw_payload = ''": ["c"], "true": ["b", "d"]}
        ),
    ]
    result_df = extract_fields(
        documents(spark, '{"a": null, "b": "x", "c": 3, "d": 4}'), fields
    )
    assert collect_sorted_values(
        result_df, "first_readable", "present_null", "absent", "by_case"
    ) == [(3, None, 3, 4)]


def test_nested_object_is_extracted_as_both_json_and_typed_fields(spark):
    fields = [kinds.json_text("review"), *nest_fields("review", kinds.bigint("total"))]
    result_df = extract_fields(
        documents(spark, '{"review": {"total": 0}}', '{"review": "{\\"total\\":1}"}'),
        fields,
    )
    assert collect_sorted_values(result_df, "total", "review") == [
        (None, '"{\\"total\\":1}"'),
        (0, '{"total":0}'),
    ]


def test_nested_json_preserves_numeric_precision(spark):
    result_df = extract_fields(
        documents(spark, '{"own": {"n": [1234567890.123456789012]}}'),
        [kinds.json_text("own")],
    )
    assert collect_sorted_values(result_df, "own") == [
        '{"n":[1234567890.123456789012]}'
    ]


def test_explode_list_adds_positions_and_skips_non_arrays(spark):
    df = documents(
        spark,
        '{"l": [{"id": "1"}, null, 5, {"id": 1}]}',
        '{"l": []}',
        '{"l": {"id": 1}}',
        "{}",
    )
    exploded_df = explode_list(
        extract_fields(df, [kinds.text_list("l")]), "l", [kinds.bigint("id")]
    )
    assert collect_sorted_values(exploded_df, "position", "id") == [
        (1, 1),
        (2, None),
        (3, None),
        (4, 1),
    ]


def test_rejects_incompatible_types_for_same_path(spark):
    with pytest.raises(ValueError, match="incompatible"):
        extract_fields(documents(spark), [kinds.text("a"), kinds.text_list("b", "a")])


def test_is_single_json_object_requires_exactly_one_object(spark):
    expected = {
        ' {"a": 1}\r': True,
        "{}{}": False,
        "{},{}": False,
        "{}]": False,
        "[{}]": False,
        "{": False,
        None: False,
    }
    result_df = documents(spark, *expected).selectExpr(
        "raw_payload", is_single_json_object("raw_payload")
    )
    assert dict(collect_sorted_values(result_df)) == expected


def test_to_money_rounds_shortest_decimal_representation_half_up(spark):
    expected = {
        0.1: "0.1",
        -0.0000000000005: "-0.000000000001",
        123456.7: "123456.7",
        2e23: "2e23",
        1e26: None,
    }
    actual = dict(
        collect_sorted_values(
            make_df(spark, "amount double", *expected), "amount", to_money("amount")
        )
    )
    assert actual == {
        amount: text and Decimal(text) for amount, text in expected.items()
    }


def test_seconds_between_truncates_toward_zero(spark):
    df = make_df(
        spark,
        "a timestamp, b timestamp",
        (at("06-01 12:00:00.900"), at("06-01 12:00:02.100")),
    )
    assert collect_sorted_values(
        df, seconds_between("a", "b"), seconds_between("b", "a")
    ) == [(1, -1)]


def test_hash_key_treats_null_as_empty_and_preserves_quoted_literals(spark):
    assert collect_sorted_values(
        spark.range(1), hash_key(quoted("it's \\"), "NULL", "7")
    ) == [sha256("it's \\||7")]
