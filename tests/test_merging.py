"""Tests for skewed lookup joins, MERGE and DELETE, and deduplication by key."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from feedweir.errors import SchemaError
from feedweir.operators.merge import delete_where, update_matched, upsert
from feedweir.operators.ranking import first_per_key, last_per_key
from feedweir.operators.skew import Lookup, find_hot_keys, join_lookups
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id int, name string, score int"


def test_skewed_join_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts_df = session.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    lookup = Lookup(
        session.range(-1, 5000).selectExpr("id AS key", "id * 2 AS twice"), ["key"]
    )
    joined_df = join_lookups(facts_df, ["id"], found=lookup)
    match_count = count_if(col("found.twice") == col("key") * 2)
    partition_counts = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(match_count).collect()
    ]
    assert sum(partition_counts) == 300_000
    assert max(partition_counts) < 2 * 300_000 / 32


def test_evenly_distributed_keys_are_not_hot(spark):
    df = spark.range(200_000).selectExpr("id % 50 AS even", "nullif(id % 2, 0) AS half")
    uniform_filter, skewed_filter = find_hot_keys(df, ["even"], ["half"])
    assert uniform_filter is None
    assert df.filter(skewed_filter).count() == 200_000


@pytest.mark.parametrize("match_nulls", [False, True])
def test_null_keys_match_only_when_match_nulls_is_enabled(
    spark, either_way, match_nulls
):
    keys = [None] * 4 + [""] * 4 + ["absent"]
    lookup_df = create_df(
        spark, [(None, "of null"), ("", "of blank")], "key string, text string"
    )
    facts_df = create_df(spark, enumerate(keys), "id int, key string")
    joined_df = join_lookups(
        facts_df, ["id"], found=Lookup(lookup_df, ["key"], match_nulls)
    )
    expected = {"": "of blank", None: "of null" if match_nulls else None}
    assert collect_sorted_tuples(joined_df, "id", "found.text") == list(
        enumerate(map(expected.get, keys))
    )


def test_rejects_lookup_with_mismatched_key_type(spark):
    int_key_lookup = Lookup(create_df(spark, [(1, "a", 1)], SCHEMA), ["id"])
    with pytest.raises(SchemaError, match="another type for id"):
        join_lookups(spark.range(3), ["id"], found=int_key_lookup)


def test_upsert_overwrites_only_specified_columns_even_with_null(spark):
    target = create_df(spark, [(1, "old", 5), (2, "untouched", 6)], SCHEMA)
    source = create_df(spark, [(1, "new", None), (3, "added", 7)], SCHEMA)
    merged_df = upsert(target, source, ["id"], ["score"])
    assert collect_sorted_tuples(merged_df) == [
        (1, "old", None, "update"),
        (2, "untouched", 6, "keep"),
        (3, "added", 7, "insert"),
    ]
    rerun_df = upsert(merged_df.select(target.columns), source, ["id"], ["score"])
    assert collect_sorted_tuples(rerun_df, *target.columns) == collect_sorted_tuples(
        merged_df, *target.columns
    )


def test_update_matched_updates_all_matches_without_inserting(spark, either_way):
    target = create_df(
        spark, [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, None, 4)], SCHEMA
    )
    source = create_df(spark, [(0, "a", None), (0, None, 9), (0, "b", 9)], SCHEMA)
    updated_df = update_matched(target, source, ["name"], ["score"], spread_by=["id"])
    assert collect_sorted_tuples(updated_df, "id", "score") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 4),
    ]


def test_merge_rejects_duplicate_source_keys(spark):
    target = create_df(spark, [(1, "a", 1)], SCHEMA)
    source = create_df(spark, [(1, "b", 2), (1, "c", 3)], SCHEMA)
    for merged_df in (
        upsert(target, source, ["id"], ["score"]),
        update_matched(target, source, ["id"], ["score"], spread_by=["name"]),
    ):
        with pytest.raises(Exception, match='several source rows for the key {"id":1}'):
            merged_df.collect()


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = create_df(spark, [(1, "a", None), (2, "b", 1), (3, "c", 9)], SCHEMA)
    assert collect_sorted_tuples(delete_where(df, col("score") > 5), "id") == [
        (1,),
        (2,),
    ]


def test_deduplication_sorts_nulls_first_and_keeps_entire_row(spark):
    df = create_df(
        spark, [(3, None, None), (1, None, 5), (2, None, 5), (4, "a", None)], SCHEMA
    )
    assert collect_sorted_tuples(last_per_key(df, ["name"], ["score", "id"])) == [
        (2, None, 5),
        (4, "a", None),
    ]
    assert collect_sorted_tuples(
        first_per_key(df, ["name"], ["score", "id"]), "id"
    ) == [(3,), (4,)]
