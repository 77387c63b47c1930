"""Test the physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from feedweir.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, test_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def explain_query(query_name):
        QUERIES[query_name](session, str(test_data / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["movie_validate", "listing_validate", "log_normalize"]
)
def test_json_is_parsed_once_without_python_udf_or_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson(concat(") == 1
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
        "Filter",
    }


def test_feed_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.search(r"PushedFilters: .*", plan_of("stamp_batch"))[0]
    assert "EqualTo(standard_status,Pending)" in pushed_filters
    assert "GreaterThanOrEqual(modification_ts" in pushed_filters


def test_report_scan_prunes_unused_columns(plan_of):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan_of("movie_discover_top"))[
        1
    ]
    assert re.findall(r"(\w+):", read_schema) == ["id", "adult", "popularity", "video"]


@pytest.mark.parametrize(
    "name",
    [
        "movie_top_per_language",
        "movie_trending",
        "office_market_share",
        "movie_fetch_outcomes",
    ],
)
def test_top_n_per_key_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "listing_status_spells",
        "listing_price_changes",
        "movie_tier_history",
        "movie_gold_changes",
        "movie_fetch_outcomes",
        "latest_listing_per_address",
    ],
)
def test_operations_on_same_key_share_one_shuffle(plan_of, name):
    assert extract_operators(plan_of(name)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["fetch_failure_context", "notes_as_of_ingestion", "sync_delete_audit"]
)
def test_range_and_as_of_joins_avoid_broadcast_and_nested_loop(plan_of, name):
    assert not re.search(
        "Broadcast|Cartesian", " ".join(extract_operators(plan_of(name)))
    )
