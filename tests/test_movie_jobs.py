"""Test the movie jobs across run dates: quality gates, reruns, late runs and failure recovery."""

from __future__ import annotations

import json
import re
from datetime import date
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from feedweir.errors import QualityGateError
from feedweir.operators import checks
from feedweir.plans.movies import backfill, marts, medallion, silver
from feedweir.plans.movies.bronze import land_bronze, read_bronze
from feedweir.plans.movies.gold import read_gold_movies, load_gold, open_gold
from feedweir.plans.movies.quality import MOVIE_CHECKS
from feedweir.plans.movies.schema import MovieLake
from feedweir.plans.movies.silver import build_silver, read_silver
from feedweir.sources.tables import SCHEMAS, register_external_table, read_table
from feedweir.storage.ledger import RunLedger
from tests.support import (
    Stop,
    parse_utc,
    capture_scans,
    get_file_mtimes,
    create_df,
    stop,
    collect_sorted_tuples,
)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def movie(movie_id, **fields):
    return {"id": movie_id, "title": "first", "release_date": "2020-06-15", **fields}


def pages(spark, responses_by_day):
    """Build one API page per day. Each response is a list of records or an HTTP status code."""
    rows = [
        (
            n,
            day(n),
            1,
            parse_utc("01 00:00"),
            *((response, None, "") if isinstance(response, int) else success_fields),
        )
        for n, response in responses_by_day.items()
        for success_fields in [(200, None, json.dumps({"results": response}))]
    ]
    return create_df(spark, rows, SCHEMAS["movie_pages"])


def bronze(spark, records_by_day):
    rows = [
        (day(n), i, json.dumps(r))
        for n, records in records_by_day.items()
        for i, r in enumerate(records)
    ]
    return create_df(spark, rows, "run_date date, arrival int, raw_json string")


def gold_rows(spark, lake):
    return collect_sorted_tuples(
        open_gold(spark, lake.gold).read(), "id", "title", "vote_count"
    )


@pytest.fixture
def lake(tmp_path):
    return MovieLake.under(str(tmp_path))


def test_quality_gate_passes_at_exactly_five_percent_invalid(spark, lake):
    valid_movies = [movie(n) for n in range(19)]
    runs = build_silver(
        bronze(spark, {1: [*valid_movies, None], 2: [*valid_movies[1:], None]}), lake
    )
    assert [(run.passed, run.valid_records) for run in runs] == [
        (True, 19),
        (False, 18),
    ]
    assert collect_sorted_tuples(
        read_silver(spark, lake).groupBy("run_date").count()
    ) == [(day(1), 19)]
    quarantined_rows = collect_sorted_tuples(
        spark.read.parquet(lake.quarantine), "run_date", "error_code", "raw_json"
    )
    assert quarantined_rows == [
        (day(1), "not_object", "null"),
        (day(2), "not_object", "null"),
    ]


def test_silver_deduplicates_before_dropping_undated_and_overwrites_on_rerun(
    spark, lake
):
    undated_movie = movie(1, release_date=None)
    records = [
        undated_movie,
        movie(1),
        movie("2", title=None),
        movie(2),
        movie(3, title=""),
    ]
    build_silver(bronze(spark, {1: records}), lake)
    silver_rows = collect_sorted_tuples(
        read_silver(spark, lake), "id", "title", "popularity"
    )
    assert silver_rows == [(2, "Unknown Title", 0.0), (3, "", 0.0)]
    build_silver(bronze(spark, {1: [undated_movie]}), lake)
    assert read_silver(spark, lake).isEmpty()


def test_silver_counts_reconcile_and_write_plans_have_no_aggregation(
    spark, lake, monkeypatch
):
    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        replace_partitions(df, *args, **kwargs)

    plans = []
    replace_partitions = silver.replace_partitions
    monkeypatch.setattr(silver, "replace_partitions", capture_plan_and_write)
    invalid_movie = movie(1, adult="perhaps")
    undated_movie = movie(2, release_date=None)
    records = [
        invalid_movie,
        invalid_movie,
        undated_movie,
        *map(movie, range(40)),
        movie(1),
    ]
    (run,) = build_silver(bronze(spark, {1: records}), lake)
    assert (run.invalid_records, run.repeats_dropped, run.undated_dropped) == (2, 2, 1)
    assert read_silver(spark, lake).count() == run.cleaned == 39
    assert collect_sorted_tuples(spark.read.parquet(lake.quarantine), "arrival") == [
        (0,),
        (1,),
    ]
    assert len(plans) == 2 and not re.search(r"\bAggregate\b", "".join(plans))


def test_gold_rejects_snapshot_with_duplicate_ids_and_is_unchanged(spark, lake):
    def create_snapshot(*titles):
        rows = [(1, day(1), title, 0, 1.0, None, 5) for title in titles]
        return create_df(spark, rows, SCHEMAS["movie_snapshots"])

    load_gold(open_gold(spark, lake.gold), create_snapshot("one"))
    with pytest.raises(Exception, match="several source rows"):
        load_gold(open_gold(spark, lake.gold), create_snapshot("one", "other"))
    assert gold_rows(spark, lake) == [(1, "one", 5)]


def test_gold_upsert_is_order_independent_with_null_and_max_vote_counts(
    spark, tmp_path
):
    import_path = str(tmp_path / "imported")
    existing_rows = [(movie_id, "kept", None, 0.0, 0.0, 1) for movie_id in (2, 3)]
    create_df(spark, existing_rows, SCHEMAS["movie_gold"]).write.parquet(import_path)
    votes_by_day = {1: None, 2: 5, 3: 2**63 - 1}
    for load_order in permutations(votes_by_day):
        gold_table = open_gold(
            spark, str(tmp_path / "".join(map(str, load_order))), import_path
        )
        for n in load_order:
            rows = [
                (movie_id, day(n), f"title {n}", 0, 1.0, None, votes_by_day[n])
                for movie_id in (1, 2)
            ]
            assert (
                load_gold(
                    gold_table, create_df(spark, rows, SCHEMAS["movie_snapshots"])
                ).rows
                == 2
            )
        expected = [
            (1, "title 1", votes_by_day[3]),
            (2, "kept", votes_by_day[3]),
            (3, "kept", 1),
        ]
        assert (
            collect_sorted_tuples(gold_table.read(), "id", "title", "vote_count")
            == expected
        )


def test_bronze_scans_bodies_once_and_preserves_numeric_precision(spark, tables, lake):
    numbers = [
        "9007199254740993e0",
        "1" * 42,
        "1e400",
        "-2.5E-400",
        f"0.{'3' * 40}",
        "0e9",
        "7",
    ]
    source_json = [
        f'{{"note": "1e5, \\"2e5\\"", "id": {n} , "all": [{n}]}}' for n in numbers
    ] + numbers
    body = f'{{"results": [{", ".join(source_json)}]}}'
    page_rows = [
        {"run_date": day(1), "page_no": 1, "http_status": 200, "body_text": body}
    ]
    pages_df = read_table(spark, tables(movie_pages=page_rows), "movie_pages")
    scans = capture_scans(spark, lambda: land_bronze(pages_df, lake))
    assert sum("body_text" in scan for scan, _ in scans) == 1
    bronze_json = [
        text
        for _, text in collect_sorted_tuples(
            read_bronze(spark, lake.bronze), "arrival", "raw_json"
        )
    ]
    parsed = [
        [json.loads(text, parse_float=Decimal) for text in texts]
        for texts in (bronze_json, source_json)
    ]
    assert parsed[0] == parsed[1]


def test_staging_casts_metrics_and_rejects_invalid_values(spark, tables):
    source_df = read_table(spark, tables(movie_source=[movie(1)]), "movie_source")
    raw_metrics = {
        "popularity": lit("1.5"),
        "vote_average": lit(7),
        "vote_count": lit("12"),
    }
    staged_df = marts.stage(source_df.withColumns(raw_metrics)).select(*raw_metrics)
    assert [dtype for _, dtype in staged_df.dtypes] == ["double", "double", "bigint"]
    assert collect_sorted_tuples(staged_df) == [(1.5, 7.0, 12)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        marts.stage(source_df.withColumn("vote_count", col("title"))).collect()


def test_silver_written_by_pandas_loads_into_gold(spark, lake, tmp_path):
    columns = {
        "id": [1],
        "title": "t",
        "release_date": pd.Timestamp("1969-07-20").as_unit("ns"),
    }
    metrics = {"popularity": 1.0, "vote_average": 2.0, "vote_count": 3}
    pd.DataFrame({**columns, **metrics}).to_parquet(tmp_path / "outside.parquet")
    external_df = register_external_table(
        spark, "outside", str(tmp_path / "outside.parquet")
    )
    gold_table = open_gold(spark, lake.gold)
    load_gold(gold_table, external_df.withColumn("run_date", lit(day(1))))
    assert collect_sorted_tuples(read_gold_movies(gold_table)) == [
        (1, "t", date(1969, 7, 20), 1.0, 2.0, 3)
    ]


def test_medallion_resumes_from_failed_stage(spark, lake, monkeypatch):
    updated_movie = movie(1, title="second", original_language="xx")
    pages_df = pages(
        spark,
        {
            1: [movie(1, vote_count=3), movie(2)],
            2: [updated_movie],
            3: 401,
            4: [],
            5: [7],
        },
    )
    stages = ["build_silver", "load_gold", "build_marts", "check_models"]
    for failing_index in range(len(stages)):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            for completed_stage in stages[: max(failing_index - 1, 0)]:
                patch.setattr(
                    medallion,
                    completed_stage,
                    lambda *_: pytest.fail("a stage was redone"),
                )
            patch.setattr(medallion, stages[failing_index], stop)
            medallion.run_medallion(pages_df, lake)

    runs = medallion.run_medallion(pages_df, lake)
    statuses = [runs[day(n)]["status"] for n in range(1, 6)]
    assert statuses == ["checked", "checked", "fetch_failed", "rejected", "rejected"]
    assert runs[day(2)]["checks"] == "warn"
    assert gold_rows(spark, lake) == [(1, "first", None), (2, "first", None)]
    assert collect_sorted_tuples(spark.read.parquet(lake.fact_mart), "id", "title") == [
        (1, "second")
    ]
    assert spark.read.parquet(lake.check_report).count() == len(MOVIE_CHECKS) == 17
    assert (day(3),) not in collect_sorted_tuples(
        read_bronze(spark, lake.bronze), "run_date"
    )

    mtimes_before = get_file_mtimes(Path(lake.gold).parent)
    assert medallion.run_medallion(pages_df, lake) == runs
    assert get_file_mtimes(Path(lake.gold).parent) == mtimes_before


def test_late_rerun_does_not_overwrite_newer_metrics(spark, lake):
    latest_run = {2: [movie(1, vote_count=20)]}
    medallion.run_medallion(pages(spark, {1: 401, **latest_run}), lake)
    refetched_df = pages(
        spark, {1: [movie(1, vote_count=10), movie(2, vote_count=11)], **latest_run}
    )
    runs = medallion.run_medallion(refetched_df, lake, redo=[day(1)])
    assert (runs[day(1)]["status"], runs[day(1)]["failed_pages"]) == ("checked", 0)
    assert gold_rows(spark, lake) == [(1, "first", 20), (2, "first", 11)]
    assert collect_sorted_tuples(spark.read.parquet(lake.fact_mart), "id") == [(1,)]


def test_backfill_is_idempotent_after_post_commit_failure(spark, lake, monkeypatch):
    records_by_day = {
        4: [movie(1, vote_count=7), movie(3)],
        2: [movie(1, vote_count=5), movie(2)],
        3: [0],
    }
    archive_df = bronze(spark, records_by_day)
    backfill.clean_archive(archive_df, lake)
    silver_mtimes = get_file_mtimes(lake.silver)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RunLedger, "record", stop)
        backfill.backfill_gold(archive_df, lake)

    assert collect_sorted_tuples(backfill.backfill_gold(archive_df, lake)) == [
        (day(2), "loaded", 2, 0, 2, 5),
        (day(3), "rejected", 0, 0, 2, 5),
        (day(4), "loaded", 1, 1, 3, 7),
    ]
    labels = [commit.label for commit in open_gold(spark, lake.gold).table.history()]
    assert labels == ["2024-01-04", "2024-01-02", None]
    assert get_file_mtimes(lake.silver) == silver_mtimes
    with pytest.raises(QualityGateError, match="older than gold"):
        backfill.backfill_gold(bronze(spark, {1: [movie(9)]}), lake)


def test_month_refresh_leaves_other_partitions_unchanged(spark, tables, tmp_path):
    source_rows = [
        movie(1),
        movie(2, release_date="2020-7-1"),
        movie(3, release_date="soon"),
    ]
    enriched_df = marts.movie_enriched_model(spark, tables(movie_source=source_rows))
    marts.refresh_months(enriched_df, str(tmp_path), 1)
    june_mtimes = get_file_mtimes(tmp_path / "yr_mo=2020-06")
    marts.refresh_months(enriched_df.where(col("id") == 2), str(tmp_path), 2)
    mart_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "id", "yr_mo", "load_no"
    )
    assert mart_rows == [(1, "2020-06", 1), (2, "2020-07", 2), (3, "undated", 1)]
    assert june_mtimes and get_file_mtimes(tmp_path / "yr_mo=2020-06") == june_mtimes


def test_models_are_registered_as_sql_views(spark, tables):
    marts.register_views(
        read_table(spark, tables(movie_source=[movie(1), {}]), "movie_source")
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT id, yr_mos_release FROM movies_enriched")
    ) == [(1, "2020/5")]
    assert spark.table("movies_staging").count() == 2


@pytest.mark.parametrize(
    ("values", "verdict"),
    [(["en", None], "pass"), (["en", "xx"], "warn"), (["xx", "xx"], "fail")],
)
def test_checks_fail_on_errors_but_not_warnings(spark, values, verdict):
    quality_checks = [
        checks.Check("model", "code", "unique"),
        checks.Check("model", "code", "accepted_values", ["en"], severity="warn"),
    ]
    models = {"model": create_df(spark, zip(values), "code string")}
    assert checks.overall_status(checks.check_report(models, quality_checks)) == verdict
