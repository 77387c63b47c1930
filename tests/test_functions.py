"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from feedweir.functions import dates, text
from feedweir.plans.movies.schema import POPULARITY_TIERS, RATING_BUCKETS
from tests.support import parse_utc, create_df, collect_sorted_tuples

NANOS_PER_SECOND = 10**9
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND


@pytest.fixture(scope="module", params=["UTC", "America/Sao_Paulo"])
def check(request, spark):
    """Return a helper that asserts a column function's outputs, in two session time zones."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)

    def assert_cases(func, sql_type, cases):
        df = create_df(session, enumerate(cases), f"n int, value {sql_type}")
        results = [
            result
            for _, result in collect_sorted_tuples(df.select("n", func(col("value"))))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_popularity_tiers(check):
    cases = {100: "high", 99.99: "medium", 20: "medium", 19.99: "low", None: "low"}
    check(POPULARITY_TIERS, "double", {**cases, float("nan"): "low"})


def test_rating_buckets(check):
    cases = {
        7: "well_rated",
        6.99: "average",
        5: "average",
        4.99: "low_rated",
        None: "low_rated",
    }
    check(RATING_BUCKETS, "double", cases)


def test_years_and_months(check):
    check(
        dates.years_and_months,
        "int",
        {0: "0/0", 12: "1/0", 27: "2/3", -1: "-1/-1", None: None},
    )


def test_month_label(check):
    cases = {date(2024, 6, 30): "2024-06", date(33, 1, 1): "0033-01", None: None}
    check(dates.month_label, "date", cases)


def test_loose_date_accepts_unpadded_month_and_day_and_rejects_invalid_dates(check):
    invalid = [
        "",
        "2021",
        "2021-01",
        "2021-02-30",
        " 2021-01-05",
        "2021-01-05\n",
        "0000-01-01",
    ]
    valid = {"2021-1-5": date(2021, 1, 5), "2020-02-29": date(2020, 2, 29)}
    cases = {**dict.fromkeys([*invalid, "2021-01-05T00", None]), **valid}
    check(dates.loose_date, "string", cases)


def test_epoch_nanos_round_to_nearest_second_half_away_from_zero(check):
    cases = {
        NANOS_PER_DAY - NANOS_PER_SECOND // 2: date(1970, 1, 2),
        NANOS_PER_DAY - NANOS_PER_SECOND // 2 - 1: date(1970, 1, 1),
        -NANOS_PER_SECOND // 2: date(1969, 12, 31),
        -NANOS_PER_SECOND // 2 + 1: date(1970, 1, 1),
        19_000 * NANOS_PER_DAY - NANOS_PER_SECOND // 2 - 1: date(2022, 1, 7),
        2**63 - 1: date(2262, 4, 11),
        -(2**63): date(1677, 9, 21),
    }
    check(dates.epoch_nanos_to_date, "long", cases)


def test_day_boundaries_use_utc(check):
    cases = {
        parse_utc("30 23:59:59.999999"): date(2024, 1, 30),
        parse_utc("1969-12-31 12:00"): date(1969, 12, 31),
    }
    check(dates.utc_date, "timestamp", cases)
    cases = {parse_utc("30 23:59:59"): True, parse_utc("31 00:00"): False, None: False}
    check(
        lambda timestamp: dates.is_before_day(timestamp, parse_utc("31 12:00")),
        "timestamp",
        cases,
    )


def test_start_of_previous_day_uses_utc():
    evening_in_new_york = datetime(
        2024, 2, 29, 21, tzinfo=timezone(timedelta(hours=-5))
    )
    assert dates.start_of_previous_day(evening_in_new_york) == parse_utc(
        "2024-02-29 00:00"
    )
    assert dates.start_of_previous_day(datetime(2024, 1, 1, 0, 30)) == parse_utc(
        "2023-12-31 00:00"
    )


def test_wall_clock_minute_does_not_convert_time_zone(check):
    cases = {
        "2023-03-12 02:30:59": "2023-03-12T02:30",
        "2024-07-04T09:05:01.25-07:00": "2024-07-04T09:05",
        "2022-12-31T23:59:59Z": "2022-12-31T23:59",
    }
    check(dates.wall_clock_minute, "string", cases)


def test_parse_iso_timestamp_handles_offsets_and_dst(check):
    cases = {
        "2024-01-05T10:00:00.123456789Z": parse_utc("05 10:00:00.123456"),
        "2024-01-05T10:00:00+05:30": parse_utc("05 04:30"),
        "2024-01-05T10:00:00.5-00:30": parse_utc("05 10:30:00.5"),
        "2024-01-05T10:00:00-23:00": parse_utc("06 09:00"),
        "2024-01-05 10:00:00": parse_utc("05 15:00"),
        "2024-07-05 10:00:00.12345": parse_utc("2024-07-05 14:00:00.12345"),
        "2024-03-10 02:30:00": parse_utc("2024-03-10 07:30"),
        "2024-11-03 01:30:00": parse_utc("2024-11-03 05:30"),
    }
    check(
        lambda value: dates.parse_iso_timestamp(value, "America/New_York"),
        "string",
        cases,
    )


def test_any_non_empty_string_counts_as_text(check):
    check(text.has_text, "string", {None: False, "": False, " ": True, "no": True})
    check(
        lambda value: text.all_blank([value, lit("")]),
        "string",
        {None: True, " ": False},
    )


def test_phone_digits(check):
    formats = dict.fromkeys(
        ["+1 555-000-0922", "(555) 000.0922 ", "5550000922"], "5550000922"
    )
    edge_cases = {
        "1555000092": "1555000092",
        "25550000922": "25550000922",
        "n/a ٣": None,
        None: None,
    }
    check(text.phone_digits, "string", {**formats, **edge_cases})


def test_address_key(check):
    cases = {" 12 Elm St.,\t#4\r\n": "12 elm st 4", "#.": "", "É-1": "é-1"}
    check(text.address_key, "string", cases)


def test_message_signature(check):
    cases = {
        "Batch e1aa stored\twith  17 rows \n  in step 2": "batch # stored with # rows",
        "node5.Cluster É2é": "#.cluster É#é",
        "\nsecond line": "",
    }
    check(text.message_signature, "string", cases)


def test_natural_sort_order(spark):
    names = ["a2", "a10", "part-99999-x", "part-100000-x"]
    df = create_df(spark, [(name,) for name in reversed(names)], "name string")
    assert [
        row.name for row in df.orderBy(text.natural_sort_key("name")).collect()
    ] == names
