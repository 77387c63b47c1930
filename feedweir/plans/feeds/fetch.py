"""Fetch a day's data from the live feeds and append every attempt to the response tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import quote, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from feedweir.functions.dates import as_utc, start_of_previous_day
from feedweir.plans.listings.cursor import (
    COMPLETE,
    resolve_page_attempts,
    get_pull_outcomes,
    walk_pages,
)
from feedweir.plans.listings.ingest import STATUS, SYSTEM
from feedweir.plans.movies.bronze import FAILED, FETCH_NO, get_page_outcomes
from feedweir.sources.rest import FeedConfig, fetch_cursors, fetch_pages
from feedweir.sources.tables import SCHEMAS, get_table_path
from feedweir.storage.snapshots import to_struct_type, read_snapshot, create_small_df

log = logging.getLogger(__name__)

# Movie feed query parameters: popular titles first, in English, no adult titles or videos.
MOVIE_QUERY = {
    "include_adult": "false",
    "include_video": "false",
    "language": "en-US",
    "sort_by": "popularity.desc",
}


@dataclass(frozen=True)
class FetchReport:
    """Counts of request attempts and of pages or pulls that ultimately failed."""

    attempts: int
    failed: int


def build_movie_page_requests(
    spark: SparkSession, url: str, run_date: date, pages: int
) -> DataFrame:
    """Build one request for each of the first ``pages`` pages of the movie feed."""
    page_no = col("id")
    return spark.range(1, pages + 1).select(
        lit(run_date).alias("run_date"),
        page_no.alias("page_no"),
        concat(lit(f"{url}?{urlencode(MOVIE_QUERY)}&page="), page_no).alias("url"),
    )


def build_listing_slice_requests(
    spark: SparkSession,
    url: str,
    run_time: datetime,
    num_slices: int,
    first_pull_id: int = 1,
) -> DataFrame:
    """Build one request for each of ``num_slices`` disjoint time ranges.

    The ranges begin at the start of the previous day, and the last is open-ended. The system,
    status and time filters are pushed down to the feed, so only matching records are downloaded.
    """
    since = start_of_previous_day(run_time)
    slice_duration = (as_utc(run_time) - since) / num_slices
    starts = [
        f"{since + slice_duration * i:%Y-%m-%dT%H:%M:%SZ}" for i in range(num_slices)
    ]

    def build_slice_url(start: str, end: str | None) -> str:
        conditions = [
            f"OriginatingSystemName eq '{SYSTEM}'",
            f"ModificationTimestamp ge {start}",
            *([f"ModificationTimestamp lt {end}"] if end else []),
            f"StandardStatus eq '{STATUS}'",
        ]
        return f"{url}?$filter={quote(' and '.join(conditions))}"

    urls = map(build_slice_url, starts, [*starts[1:], None])
    return create_small_df(
        spark, enumerate(urls, first_pull_id), "pull_id bigint, url string"
    )


def get_next_id(spark: SparkSession, data_dir: str, table: str, id_col: str) -> int:
    """Return a response table's maximum ``id_col`` plus one, or 1 if the table is empty."""
    responses = read_snapshot(spark, get_table_path(data_dir, table), SCHEMAS[table])
    return (responses.agg(F.max(id_col)).first()[0] or 0) + 1


def read_attempts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a response table including ``fetch_no``, which is null in externally written files."""
    return spark.read.schema(_get_stored_schema(table)).parquet(
        get_table_path(data_dir, table)
    )


def _get_stored_schema(table: str) -> str:
    return f"{SCHEMAS[table]}, {FETCH_NO} bigint"


def _append_attempts(attempts: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Append one fetch and read it back. Its starting ``response_id`` is used as ``fetch_no``."""
    # Each task assigns IDs to and writes its own attempts, so a failed task is retried in full.
    spark = attempts.sparkSession
    first_id = get_next_id(spark, data_dir, table, "response_id")
    ids = {
        "response_id": monotonically_increasing_id() + first_id,
        FETCH_NO: lit(first_id),
    }
    attempts_with_ids = attempts.withColumns(ids).to(
        to_struct_type(_get_stored_schema(table))
    )
    attempts_with_ids.write.mode("append").parquet(get_table_path(data_dir, table))
    return read_attempts(spark, data_dir, table).filter(col("response_id") >= first_id)


def _build_fetch_report(attempts: DataFrame, failures: DataFrame) -> FetchReport:
    report = FetchReport(attempts.count(), failures.count())
    log.log(logging.WARNING if report.failed else logging.INFO, "fetched: %s", report)
    return report


def fetch_movie_pages(
    requests: DataFrame, config: FeedConfig, data_dir: str
) -> FetchReport:
    """Fetch numbered pages into ``movie_pages``, superseding earlier fetches for the same day."""
    attempts = _append_attempts(fetch_pages(requests, config), data_dir, "movie_pages")
    return _build_fetch_report(
        attempts, get_page_outcomes(attempts).filter(col("outcome") == FAILED)
    )


def fetch_listing_pulls(
    requests: DataFrame, config: FeedConfig, data_dir: str
) -> FetchReport:
    """Fetch each pull into ``listing_pages`` using cursor pagination."""
    attempts = _append_attempts(
        fetch_cursors(requests, config), data_dir, "listing_pages"
    )
    pulls = get_pull_outcomes(walk_pages(resolve_page_attempts(attempts)))
    return _build_fetch_report(attempts, pulls.filter(col("outcome") != COMPLETE))
