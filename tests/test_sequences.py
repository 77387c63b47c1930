"""Test order-dependent operators against plain Python, with and without hot-key splitting."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from feedweir.operators.asof import join_as_of
from feedweir.operators.cooldown import throttle_with_cooldown
from feedweir.operators.ordered import scan_keys, stretches, with_session_start
from feedweir.operators.quantiles import Histogram
from tests.support import (
    NO_COALESCE_CONF,
    parse_utc,
    create_df,
    create_isolated_session,
    collect_sorted_tuples,
)

SCHEMA = "key string, time timestamp, id int, value int"
MINUTE = timedelta(minutes=1)


def generate_rows(seed, num_rows=240):
    """Generate rows with a hot key, a null key, many rare keys, tied timestamps and null values."""
    rng = random.Random(seed)
    keys = ["large"] * 30 + [None] * 10 + [f"small {n}" for n in range(20)]
    return [
        (
            rng.choice(keys),
            parse_utc("01 00:00") + rng.randrange(60) * 5 * MINUTE,
            row_id,
            value,
        )
        for row_id, value in enumerate(rng.choices([None, 1, 2], [1, 6, 2], k=num_rows))
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_keys_computes_lag_lead_and_sums(spark, either_way, keys):
    rows, value_col = generate_rows(1), col("value")
    sparse_id_col = when(value_col == 2, col("id"))
    result_df = scan_keys(
        create_df(spark, rows, SCHEMA),
        keys,
        ["time", "id"],
        previous={"before": sparse_id_col},
        following={"after": sparse_id_col},
        running_sum={"so_far": zeroifnull(value_col)},
        key_sum={"size": lit(1)},
    )
    expected = [
        (
            row[2],
            next((other[2] for other in reversed(group[:i]) if other[3] == 2), None),
            next((other[2] for other in group[i + 1 :] if other[3] == 2), None),
            sum(other[3] or 0 for other in group[: i + 1]),
            len(group),
        )
        for group in group_by_key(rows if keys else [("all", *row[1:]) for row in rows])
        for i, row in enumerate(group)
    ]
    assert collect_sorted_tuples(
        result_df, "id", "before", "after", "so_far", "size"
    ) == sorted(expected)


def test_scan_keys_splits_hot_key_across_partitions(spark):
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "32", **NO_COALESCE_CONF}
    )
    skewed_df = session.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    hot_key_df = scan_keys(
        skewed_df, ["key"], ["id"], running_sum={"place": lit(1)}
    ).filter("key = -1")
    correct_count = count_if(col("place") == col("id") / 3 + 1)
    partition_counts = [
        row[1]
        for row in hot_key_df.groupBy(spark_partition_id()).agg(correct_count).collect()
    ]
    assert sum(partition_counts) == 100_000 and max(partition_counts) < 50_000


def test_stretches_groups_consecutive_equal_values(spark, either_way):
    rows = generate_rows(2) + [
        ("constant", parse_utc("02 00:00"), 1000 + n, 5) for n in range(200)
    ]
    expected = []
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        next_ids = [run[0][2] for run in runs[1:]] + [None]
        for run_number, (run, next_id) in enumerate(
            zip(runs, next_ids, strict=True), 1
        ):
            expected.append((run[0][2], run_number, len(run), run[-1][2], next_id))
    result_df = stretches(
        create_df(spark, rows, SCHEMA), ["key"], ["time", "id"], ["value"]
    ).selectExpr(
        "id", "stretch_no", "stretch_rows", "last_row.id AS last", "next_row.id AS next"
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_sessions_end_only_when_gap_is_exceeded(spark, either_way):
    rows, expected = generate_rows(3), []
    for group in group_by_key(rows):
        session_start = previous_ts = group[0][1]
        for _, ts, row_id, _ in group:
            session_start = ts if ts - previous_ts > 5 * MINUTE else session_start
            previous_ts = ts
            expected.append((row_id, session_start))
    result_df = with_session_start(
        create_df(spark, rows, SCHEMA), ["key"], ["time", "id"], 5 * MINUTE, "s"
    )
    assert collect_sorted_tuples(result_df, "id", "s") == sorted(expected)


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join(spark, either_way, direction):
    rows = [*generate_rows(4), ("large", None, 1000, 0)]
    facts = [*generate_rows(5, 90), ("large", None, 1000, 0)]

    def find_nearest_fact_id(key, ts):
        candidates = [
            f[1:3] for f in facts if key is not None and f[0] == key and f[1] and ts
        ]
        if direction == "backward":
            return max(
                (fact for fact in candidates if fact[0] <= ts), default=(None, None)
            )[1]
        return min(
            (fact for fact in candidates if fact[0] >= ts), default=(None, None)
        )[1]

    joined_df = join_as_of(
        create_df(spark, rows, SCHEMA),
        create_df(spark, facts, SCHEMA),
        ["key"],
        row_order=("time", "id"),
        fact_order=("time", "id"),
        name="fact",
        direction=direction,
    )
    expected = [(row_id, find_nearest_fact_id(key, ts)) for key, ts, row_id, _ in rows]
    assert (
        collect_sorted_tuples(joined_df.selectExpr("id", "fact.id AS fact_id"))
        == expected
    )


def test_exact_quantiles(spark, either_way):
    rng = random.Random(6)
    groups = {
        size: [rng.randrange(-20, 20) for _ in range(size)]
        for size in (1, 2, 20, 21, 301)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts_df = (
        create_df(spark, [*rows, (0, None)], "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    histogram = Histogram(counts_df, ["key"], "value", "count")
    quantile_cols = (
        histogram.median().alias("median"),
        histogram.percentile(95).alias("p95"),
    )
    result_df = histogram.groups().agg(*quantile_cols)
    assert collect_sorted_tuples(result_df) == [(0, None, None)] + [
        (
            size,
            statistics.median(values),
            sorted(values)[math.ceil(size * 95 / 100) - 1],
        )
        for size, values in groups.items()
    ]


def test_throttle_suppresses_events_within_cooldown(spark, either_way):
    rows = generate_rows(7)
    cooldown = 30 * MINUTE
    expected = {}
    for group in group_by_key(rows):
        fired_at = fired_id = None
        for _, ts, row_id, _ in group:
            if fired_at is None or ts - fired_at >= cooldown:
                fired_at, fired_id = ts, row_id
            expected[fired_id] = expected.get(fired_id, -1) + 1
    fired_df = throttle_with_cooldown(
        create_df(spark, rows, SCHEMA), "key", ("time", "id"), cooldown
    )
    assert collect_sorted_tuples(fired_df, "id", "suppressed") == sorted(
        expected.items()
    )
