"""Tests for field type conversions and record validation errors. Malformed data is synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedweir.operators.gates import reconcile_counts
from feedweir.operators.validation import Field, RecordSchema, is_valid
from feedweir.plans.listings.schema import LISTING
from feedweir.plans.movies.schema import MOVIE
from tests.support import create_df, records

BAD_VALUE_ERRORS = ["bad_value"]
JSON_NUMBER = r"-?(0|[1-9][0-9]{0,20})(\.[019]{1,22})?([eE][+-]?[0-2]?[0-9])?"

CONVERSIONS = {
    "string": {
        '" é\\n"': " é\n",
        '""': "",
        "null": None,
        "32801": BAD_VALUE_ERRORS,
        "true": BAD_VALUE_ERRORS,
        "[]": BAD_VALUE_ERRORS,
    },
    "double": {
        **{"1.5": 1.5, '"500.00"': 500.0, '"-1e2"': -100.0, "true": 1.0, "false": 0.0},
        **dict.fromkeys(
            ['""', '"1d"', '"$5"', '" 5"', '"5\\n"', '"+5"', '".5"', '"05"'],
            BAD_VALUE_ERRORS,
        ),
        **dict.fromkeys(
            ['"NaN"', '"Infinity"', '"1e999"', '"true"', "[1]", "{}"], BAD_VALUE_ERRORS
        ),
    },
    "bigint": {
        **dict.fromkeys(
            ["7", "7.0", '"7"', '"7.0"', "0.7e1", '"70E-1"', "7." + "0" * 50], 7
        ),
        **dict.fromkeys(["-0", '"-0.0"', "false", '"0e99"'], 0),
        **dict.fromkeys(["9007199254740993.0", "9.007199254740993e15"], 2**53 + 1),
        **{str(2**63 - 1): 2**63 - 1, f'"{-(2**63)}.0"': -(2**63), "true": 1},
        **dict.fromkeys(
            ["1.5", '"1e-400"', "7." + "0" * 50 + "1", str(2**63), "1e19"],
            BAD_VALUE_ERRORS,
        ),
        **dict.fromkeys(
            ['"07"', '"+7"', '" 7"', '"m7"', '""', '"1e999999999"', "[7]"],
            BAD_VALUE_ERRORS,
        ),
    },
    "boolean": {
        **dict.fromkeys(
            ["true", "1", "1.0", "1e0", '"T"', '"Yes"', '"y"', '"ON"', '"1"'], True
        ),
        **dict.fromkeys(
            ["false", "0", '"f"', '"NO"', '"n"', '"off"', '"0"', '"False"'], False
        ),
        **dict.fromkeys(["2", "0.5", '"1.0"', '" yes"', '""', "[]"], BAD_VALUE_ERRORS),
    },
    "date": {
        **{'"2024-02-29"': date(2024, 2, 29), '"0001-01-01"': date(1, 1, 1)},
        **dict.fromkeys(
            ['""', '"2024"', '"2024-1-5"', '"2023-02-29"', "20240105"], BAD_VALUE_ERRORS
        ),
        **dict.fromkeys(
            ['"2024-01-05T00:00:00"', '"2024-01-05\\n"', '"0000-01-01"'],
            BAD_VALUE_ERRORS,
        ),
    },
    "array<bigint>": {
        **{
            "[]": [],
            '[3, "1", 2.0, true, 3]': [3, 1, 2, 1, 3],
            "[1e18]": [10**18],
            "null": None,
        },
        **dict.fromkeys(
            ["[1, null]", "[1.5]", "[[1]]", "1", '"[1]"', "{}"], BAD_VALUE_ERRORS
        ),
    },
}


def validate(spark, schema, payloads):
    raw_df = create_df(spark, enumerate(payloads), "n int, raw_json string")
    return records(schema.validate(raw_df).orderBy("n"))


def get_validation_results(spark, schema, column, payloads):
    return [
        [error["error_code"] for error in row["errors"]] or row[column]
        for row in validate(spark, schema, payloads)
    ]


@pytest.mark.parametrize("sql_type", CONVERSIONS)
def test_conversions(spark, sql_type):
    cases = CONVERSIONS[sql_type]
    payloads = [f'{{"other": "a \\" 1.5e3", "v": {value}}}' for value in cases]
    actual = get_validation_results(
        spark, RecordSchema(Field("v", sql_type)), "v", payloads
    )
    assert dict(zip(cases, actual, strict=True)) == cases


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.from_regex(JSON_NUMBER, fullmatch=True), min_size=25, max_size=40))
def test_bigint_conversion_matches_exact_arithmetic(spark, numbers):
    def get_expected_result(text):
        number = Decimal(text)
        return (
            int(number)
            if number == int(number) and -(2**63) <= number < 2**63
            else BAD_VALUE_ERRORS
        )

    payloads = [
        f'{{"id": {value}}}' for number in numbers for value in (number, f'"{number}"')
    ]
    assert get_validation_results(spark, MOVIE, "id", payloads) == [
        get_expected_result(n) for n in numbers for _ in range(2)
    ]


def test_record_must_be_single_valid_json_object(spark):
    invalid = [
        "",
        "null",
        "7",
        '"x"',
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        "{'id': 1}",
        '{"id": NaN}',
    ]
    trailing = [
        '{"id": 1} x',
        '{"id": 1}}',
        '{"id": 1}]',
        '{"id": 1},2',
        '{"id": 1}{"id": 2}',
    ]
    actual = get_validation_results(
        spark, MOVIE, "id", [' \n{"id": 1} ', *invalid, *trailing, None]
    )
    assert actual == [1] + [["not_object"]] * (len(invalid) + len(trailing) + 1)


def test_reports_all_errors_per_record(spark):
    payloads = [
        '{"ID": 1, "title": 5, "genre_ids": [null, "x"], "unknown": []}',
        '{"id": null}',
    ]
    multiple_errors, null_id_errors = (
        [tuple(error.values()) for error in row["errors"]]
        for row in validate(spark, MOVIE, payloads)
    )
    assert multiple_errors == [
        ("id", "missing"),
        ("genre_ids", "bad_value"),
        ("title", "bad_value"),
    ]
    assert null_id_errors == [("id", "missing")]


def test_county_is_trimmed_and_checked_against_allowed_values(spark):
    cases = {
        **{
            "Orange": "Orange",
            "\tSeminole\u00a0\u2003": "Seminole",
            "": "",
            None: BAD_VALUE_ERRORS,
            12: BAD_VALUE_ERRORS,
        },
        **dict.fromkeys(
            [" ", "orange", "Lake", "Orange County", "\u200bOrange"], ["not_allowed"]
        ),
    }
    payloads = [json.dumps({"CountyOrParish": county}) for county in cases]
    assert get_validation_results(spark, LISTING, "county_or_parish", payloads) == list(
        cases.values()
    )


def test_missing_string_defaults_to_empty_and_explicit_null_is_preserved(spark):
    empty_row, null_row = validate(
        spark, LISTING, ["{}", '{"City": null, "listprice": "ask"}']
    )
    assert (empty_row["errors"], empty_row["city"], empty_row["list_price"]) == (
        [],
        "",
        None,
    )
    assert (null_row["errors"], null_row["city"], null_row["county_or_parish"]) == (
        [],
        None,
        "",
    )


def test_reconciliation_detects_missing_record(spark):
    raw_df = create_df(spark, [("{}",), ("7",)], "raw_json string")
    validated_df = LISTING.validate(raw_df)
    assert tuple(reconcile_counts(raw_df, validated_df).first()) == (2, 1, 1)
    with pytest.raises(
        Exception, match="2 records came in, but 1 are valid and 0 invalid"
    ):
        reconcile_counts(raw_df, validated_df.filter(is_valid())).collect()


def test_field_rejects_unsupported_type():
    with pytest.raises(ValueError, match="decimal"):
        Field("price", "decimal")
