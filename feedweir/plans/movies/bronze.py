"""Bronze layer: the raw records of each daily run, extracted from the feed response log."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    when,
)

from feedweir.functions.variants import as_text
from feedweir.operators.parsing import variant_object_schema, with_parsed_json
from feedweir.operators.ranking import last_per_key
from feedweir.plans.movies.schema import MovieLake
from feedweir.session import run_concurrently
from feedweir.sources import responses
from feedweir.sources.json_files import read_json_arrays, read_json_lines
from feedweir.sources.tables import read_for_parsing
from feedweir.storage.scratch import new_scratch_path, write_scratch_table
from feedweir.storage.snapshots import read_snapshot, replace_partitions

log = logging.getLogger(__name__)

SUPPLIED = "supplied"
SKIPPED = "skipped"
FAILED = "failed"
RECORDS_KEY = "results"
# The column the fetch job uses to distinguish multiple fetches of the same day.
FETCH_NO = "fetch_no"
BRONZE_SCHEMA = "run_date date, arrival array<bigint>, raw_json string"

BronzeLayout = Literal["snapshot", "lines", "arrays"]

_PAGE = ("run_date", "page_no")


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the attempts with each run's highest ``fetch_no``, treating null as the lowest.

    Refetching a day supersedes all of its earlier attempts.
    """
    latest_fetches = (
        pages.groupBy("run_date")
        .agg(F.max(FETCH_NO).alias(FETCH_NO))
        .dropna()
        .collect()
    )
    run_has_fetch_no = col("run_date").isin([run.run_date for run in latest_fetches])
    latest_keys = [f"{run.run_date}/{run[FETCH_NO]}" for run in latest_fetches]
    is_latest = concat_ws("/", "run_date", FETCH_NO).isin(latest_keys)
    return pages.filter(~run_has_fetch_no | is_latest).drop(FETCH_NO)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response body and add ``readable``, ``record_count`` and ``records`` columns."""
    return responses.with_body(
        pages, f"struct<{RECORDS_KEY}: array<variant>>"
    ).withColumns(
        {
            "readable": isnotnull("body"),
            "record_count": coalesce(array_size(f"body.{RECORDS_KEY}"), lit(0)),
            "records": responses.extract_record_json(RECORDS_KEY),
        }
    )


def get_page_outcomes(pages: DataFrame, *, with_records: bool = False) -> DataFrame:
    """Classify each page by applying the retry policy to its first three attempts.

    A 200 with a JSON object marks the page supplied and a 401 marks it failed; a 200 with any
    other body is treated as a network error. On the third attempt, a non-transient error such as
    a 404 skips the page and the run continues, while a busy or unreachable feed fails the page.
    """
    status = col("http_status")
    attempt = col("attempt")
    is_busy = status.isin(*responses.BUSY_STATUSES)
    extra_columns = ["records"] if with_records else []
    attempts = parse_pages(pages).select(
        *_PAGE,
        "response_id",
        "http_status",
        "retry_after",
        "readable",
        "record_count",
        *extra_columns,
    )
    is_terminal = col("readable") | (status == responses.UNAUTHORIZED)
    backoff = when(
        is_busy & (attempt < responses.MAX_ATTEMPTS), coalesce("retry_after", attempt)
    )
    last_attempts = last_per_key(
        responses.get_effective_attempts(attempts, _PAGE, is_terminal),
        _PAGE,
        ["attempt"],
        wait_seconds=F.sum(backoff.otherwise(0)),
    )
    is_skippable = ~is_busy & ~status.isin(responses.OK, responses.UNAUTHORIZED)
    outcome = (
        when(col("readable"), SUPPLIED)
        .when(is_skippable & (attempt == responses.MAX_ATTEMPTS), SKIPPED)
        .otherwise(FAILED)
    )
    return last_attempts.select(
        *_PAGE,
        outcome.alias("outcome"),
        attempt.alias("attempts_used"),
        status.alias("last_status"),
        "record_count",
        "wait_seconds",
        "response_id",
        *extra_columns,
    )


def write_bronze(records: DataFrame, path: str, emptied: Iterable[date] = ()) -> None:
    """Overwrite the JSON snapshot of each run in ``records``, and clear the ``emptied`` runs.

    Each line stores a record's raw JSON and ``arrival``, so order is preserved across files.
    """
    snapshot = records.select("run_date", "arrival", "raw_json")
    replace_partitions(snapshot, path, "run_date", emptied=emptied, file_format="json")


def read_bronze(
    spark: SparkSession, path: str, layout: BronzeLayout = "snapshot"
) -> DataFrame:
    """Read raw records from the ``run_date=yyyy-MM-dd`` partitions under ``path``.

    Supports snapshots written by :func:`write_bronze`, as well as external files with one JSON
    record per line or one JSON array of records per file.
    """
    if layout == "snapshot":
        return read_snapshot(spark, path, BRONZE_SCHEMA, "json")
    reader = {"lines": read_json_lines, "arrays": read_json_arrays}[layout]
    return reader(spark, path).select("run_date", "arrival", "raw_json")


def land_bronze(pages: DataFrame, lake: MovieLake) -> list[Row]:
    """Write the outcome of every page, and the records of every run with no failed pages.

    Returns ``run_date``, ``failed_pages``, ``skipped_pages`` and ``fetched_records`` per run.
    """
    outcomes = write_scratch_table(get_page_outcomes(pages, with_records=True), "pages")
    _, runs = run_concurrently(
        pages.sparkSession,
        lambda: replace_partitions(
            outcomes.drop("records"), lake.page_report, "run_date"
        ),
        lambda: _land_complete_runs(outcomes, lake),
    )
    return runs


def _land_complete_runs(outcomes: DataFrame, lake: MovieLake) -> list[Row]:
    run_date = col("run_date")
    outcome = col("outcome")
    run_stats = outcomes.groupBy("run_date").agg(
        count_if(outcome == FAILED).alias("failed_pages"),
        count_if(outcome == SKIPPED).alias("skipped_pages"),
        F.sum("record_count").alias("fetched_records"),
    )
    runs = sorted(run_stats.collect())
    for run in runs:
        has_missing_pages = run.failed_pages or run.skipped_pages
        log.log(
            logging.WARNING if has_missing_pages else logging.INFO,
            "fetched %s",
            run.asDict(),
        )

    complete_runs = [run for run in runs if not run.failed_pages]
    in_complete_run = run_date.isin([run.run_date for run in complete_runs])
    records = responses.unnest_records(outcomes.filter(in_complete_run), *_PAGE)
    write_bronze(
        records.withColumn("arrival", array("page_no", "item_no")),
        lake.bronze,
        emptied=[run.run_date for run in complete_runs if not run.fetched_records],
    )
    return runs


def movie_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed page's outcome (supplied, skipped or failed), attempts and wait time."""
    return get_page_outcomes(read_for_parsing(spark, data_dir, "movie_pages")).drop(
        "response_id"
    )


def movie_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movie feed's pages as bronze snapshots, and return the stored records."""
    lake = MovieLake.under(new_scratch_path(spark, "movies"))
    land_bronze(read_for_parsing(spark, data_dir, "movie_pages"), lake)
    bronze = read_bronze(spark, lake.bronze)
    return with_parsed_json(
        bronze, "record", col("raw_json"), variant_object_schema(["title"])
    ).select(
        "run_date",
        col("arrival")[0].alias("page_no"),
        col("arrival")[1].cast("int").alias("item_no"),
        as_text(col("record.title")).alias("title"),
        "raw_json",
    )
