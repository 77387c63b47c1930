"""Test that estimates stay within error bounds and log templates mask only variable tokens."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from feedweir.operators.bloom import build_bloom_filter, probe_bloom_filter
from feedweir.operators.templates import with_templates
from feedweir.plans.listings import sketches
from feedweir.plans.listings.schema import ADDRESS, OPT_OUT, PHONE, read_homes
from feedweir.plans.logs.patterns import approx_frequent_alerts, log_template_mining
from feedweir.plans.logs.sql import LOG_EVENTS
from tests.support import (
    parse_utc,
    create_df,
    payload,
    records,
    run_sql,
    stored_rows,
    collect_sorted_tuples,
)
from tests.unruly import write_edge_case_tables


@pytest.fixture(scope="module", params=["large", "unruly"])
def data_dir(request, spark, test_data, tmp_path_factory):
    if request.param == "large":
        return str(test_data / "sf0.1")
    return write_edge_case_tables(
        test_data / "sf0.001", tmp_path_factory.mktemp("unruly")
    )


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in stored_rows(data_dir, "sold_homes"):
        if row["ingestion_ts"]:
            rows_by_day[row["ingestion_ts"].date()].append(row)

    def expected_reach(end_date, days):
        rows = [
            row
            for offset in range(days)
            for row in rows_by_day.get(end_date - timedelta(offset), [])
        ]
        counts = (
            len({row[column] for row in rows} - {None, ""})
            for column in (PHONE, ADDRESS)
        )
        return tuple(pytest.approx(count, rel=0.05, abs=2) for count in counts)

    assert collect_sorted_tuples(sketches.approx_agent_reach(spark, data_dir)) == [
        (day, len(rows_by_day[day]), *expected_reach(day, 1), *expected_reach(day, 7))
        for day in sorted(rows_by_day)
    ]
    summaries_df = sketches.build_daily_reach_summaries(read_homes(spark, data_dir))
    range_reach_df = sketches.estimate_reach_between(
        summaries_df, date(2024, 1, 11), date(2024, 1, 30)
    )
    assert collect_sorted_tuples(range_reach_df) == [
        expected_reach(date(2024, 1, 30), 20)
    ]


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices_by_code = defaultdict(list)
    for row in stored_rows(data_dir, "sold_homes"):
        if (row["list_price"] or 0) > 0:
            prices_by_code[row["postal_code"]].append(row["list_price"])
    actual = collect_sorted_tuples(sketches.approx_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        code: len(p) for code, p in prices_by_code.items()
    }
    for code, size, *estimates in actual:
        prices = sorted(prices_by_code[code])
        tolerance = 0.01 * size + 1
        assert estimates == sorted(estimates) and set(estimates) <= set(prices)
        for quantile, price in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_opt_out_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    opted_out = {
        row[PHONE] for row in stored_rows(data_dir, "note_history") if row[OPT_OUT]
    }
    phone_counts = Counter(row[PHONE] for row in stored_rows(data_dir, "sold_homes"))
    del phone_counts[None]
    actual = collect_sorted_tuples(sketches.approx_optout_screen(spark, data_dir))
    flagged = {phone for phone, _, is_flagged in actual if is_flagged}
    assert [row[:2] for row in actual] == sorted(phone_counts.items())
    assert flagged >= opted_out & set(phone_counts)
    assert len(flagged - opted_out) <= max(3, 0.02 * len(set(phone_counts) - opted_out))


def test_large_bloom_filter_has_low_false_positive_rate(spark):
    phones_df = spark.range(400_000).selectExpr(
        "id < 200000 AS member", "concat('555-', id) AS phone"
    )
    probed_df = probe_bloom_filter(
        phones_df,
        "phone",
        build_bloom_filter(phones_df.filter("member"), "phone"),
        "maybe",
    )
    positive_counts = dict(
        collect_sorted_tuples(probed_df.filter("maybe").groupBy("member").count())
    )
    assert positive_counts[True] == 200_000 and positive_counts[False] < 400


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tables):
    counts = {
        "flood": 9000,
        "one percent": 300,
        "One percent": 300,
        "just too rare": 149,
    }
    texts = [text for text, count in counts.items() for _ in range(count)]
    texts += [f"rare {n}" for n in range(30_000 - len(texts))]
    random.Random(0).shuffle(texts)
    rows = [
        {
            "queue_id": n,
            "published_at": parse_utc("05 10:00"),
            "payload": payload(textPayload=text),
        }
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        approx_frequent_alerts(spark, tables(log_messages=rows))
    ) == [
        (text, pytest.approx(counts[text], abs=150), 30_000)
        for text in ("One percent", "flood", "one percent")
    ]


def test_templates_mask_names_paths_and_traces_without_merging_distinct_messages(spark):
    names = ["ada", "bo", "cyd", "dov", "éva"]
    expected = {
        **{
            f"user {n} left team {n[::-1]}x today": "user <*> left team <*> today"
            for n in names
        },
        **{f"Mail to {n} {n}son  bounced": "mail to <*> bounced" for n in names},
        **{
            f"cannot open /srv/{n}/part.json\n  in {n}, line 3": "cannot open <*>"
            for n in names
        },
        **{
            text: text
            for text in ("run began", "run ended", "disk full", "quota used up")
        },
        **{text: text for text in ("", "⚠")},
        "gave up\n  in retry\nafter 30s": "gave up after <*>",
    }
    templates_df = with_templates(
        create_df(spark, zip(expected), "text string"), "text", ["text"]
    )
    assert dict(collect_sorted_tuples(templates_df)) == expected


def test_templates_mask_variable_length_names_and_preserve_outcomes(spark):
    names = ["Ada", "Bo Berg", "Cyd van Dijk", "Dov de la Cruz", "Eva Berg"]
    name_combinations = [
        f"{a} {b}" for a in ("Al", "Bea", "Cy", "Di") for b in ("Wu", "Xi", "Yu", "Zo")
    ]
    outcomes = ("succeeded", "failed", "started", "skipped")
    structured_logs = (
        {"n": n, "final": n > 0, "message": "Worker is overdue" + " " * n}
        for n in (0, 1)
    )
    calls = [
        {"call": f"get.{n}", "ok": n == "a", "state": s}
        for n in "ab"
        for s in outcomes[:2]
    ]
    expected = {
        **{
            f"Invoice for {name} {outcome}": f"invoice for <*> {outcome}"
            for name in names
            for outcome in outcomes
        },
        **{
            f"Assigned a ticket to {name}": "assigned a ticket to <*>" for name in names
        },
        **{
            f"Greeted {name} warmly": "greeted <*> warmly" for name in name_combinations
        },
        **{
            f"nightly backup {outcome}": f"nightly backup {outcome}"
            for outcome in outcomes
        },
        **{
            text: "worker is overdue"
            for text in ("worker is overdue", *map(json.dumps, structured_logs))
        },
        **{
            json.dumps(c): f'{{"call":<*>, "ok":<*>, "state": "{c["state"]}"}}'
            for c in calls
        },
    }
    templates_df = with_templates(
        create_df(spark, zip(expected), "text string"), "text", ["text"]
    )
    assert dict(collect_sorted_tuples(templates_df)) == expected


def test_small_template_set_covers_all_events(spark, data_dir):
    templates = records(log_template_mining(spark, data_dir))
    assert sum(row["event_count"] for row in templates) == len(
        run_sql(LOG_EVENTS, data_dir)
    )
    assert 20 < len(templates) < 100


def test_each_stored_message_type_has_one_template(spark, test_data):
    templates = [
        row["template"]
        for row in records(log_template_mining(spark, test_data / "sf0.01"))
    ]
    for keyword in (
        "heartbeat",
        "pausing",
        "for task",
        "the header",
        "on queue",
        "stopped",
        "began",
    ):
        assert sum(keyword in template for template in templates) == 1, keyword
    assert {"run began", "run ended after <*> ms", "task <*> stopped"} < set(templates)


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_agent_reach,
        sketches.approx_price_quantiles,
        sketches.approx_optout_screen,
        approx_frequent_alerts,
        log_template_mining,
    ],
)
def test_empty_input_returns_no_rows(spark, tables, query):
    assert query(spark, tables()).collect() == []
