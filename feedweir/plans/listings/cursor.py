"""Ingest listings from the cursor-paginated feed, where each page links to the next.

A pull is one traversal of the pagination chain. It is loaded either in full or not at all.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from feedweir.errors import QualityGateError
from feedweir.functions.dates import timestamp_literal, start_of_day
from feedweir.functions.variants import as_text
from feedweir.operators.chains import traverse_chains
from feedweir.operators.gates import (
    INVALID,
    VALID,
    assert_counts_match,
    has_valid_records,
)
from feedweir.operators.ordered import scan_keys
from feedweir.operators.ranking import last_per_key
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.operators.validation import (
    explode_errors,
    is_valid,
    filter_valid_rows,
    clear_valid_raw_text,
)
from feedweir.plans.listings.ingest import STATUS, SYSTEM
from feedweir.plans.listings.schema import LISTING
from feedweir.session import run_concurrently
from feedweir.sources import responses
from feedweir.sources.tables import read_for_parsing
from feedweir.storage.scratch import (
    cached,
    truncate_lineage,
    new_scratch_path,
    write_scratch_table,
)
from feedweir.storage.snapshots import to_struct_type
from feedweir.storage.table import Table

log = logging.getLogger(__name__)

COMPLETE = "complete"
FAILED = "failed"
MISSING = "missing"
LOOP = "loop"
RECORDS_KEY = "value"
PULLED_SCHEMA = (
    f"pull_id bigint, page_no int, item_no int, {LISTING.ddl}, ingestion_ts timestamp"
)

_PAGE = ("pull_id", "page_link")


class IncompletePullsError(QualityGateError):
    """Raised when pulls did not reach their last page. ``counts`` maps outcome to pull count."""

    def __init__(self, counts: dict[str, int]) -> None:
        super().__init__(f"pulls broke off: {counts}")
        self.counts = counts


@dataclass(frozen=True)
class PullStore:
    """Output tables: loaded listings, quarantined records and one report row per processed pull."""

    listings: Table
    quarantine: Table
    reports: Table

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> PullStore:
        """Create a store with each table at ``<root>/<attribute name>``."""
        return cls(
            *(Table(spark, f"{root}/{name}") for name in cls.__dataclass_fields__)
        )


def _build_node_id(link: Column) -> Column:
    return concat(lit("link:"), link)


def resolve_page_attempts(
    attempts: DataFrame, *, with_records: bool = False
) -> DataFrame:
    """Resolve request attempts to one row per page, optionally including its ``records``.

    Uses the first of up to three attempts that got neither a network error nor a busy status.
    """
    body = col("body")
    status = col("http_status")
    link = col("page_link")
    body_schema = (
        f"struct<{RECORDS_KEY}: array<variant>, `{responses.NEXT_LINK_KEY}`: variant>"
    )
    summaries = responses.with_body(attempts, body_schema).select(
        *_PAGE,
        "response_id",
        "http_status",
        body.isNotNull().alias("readable"),
        array_size(body[RECORDS_KEY]).alias("record_count"),
        body[responses.NEXT_LINK_KEY].isNotNull().alias("has_link"),
        _build_node_id(as_text(body[responses.NEXT_LINK_KEY])).alias("successor"),
        *(
            [responses.extract_record_json(RECORDS_KEY).alias("records")]
            if with_records
            else []
        ),
    )
    effective_attempts = responses.get_effective_attempts(
        summaries, _PAGE, ~status.isin(*responses.BUSY_STATUSES)
    )
    pages = last_per_key(effective_attempts, _PAGE, ["attempt"]).withColumns(
        {
            "node": coalesce(_build_node_id(link), lit("start")),
            "is_start": link.isNull(),
        }
    )
    return pages.drop("page_link", "http_status", "attempt")


def walk_pages(pages: DataFrame) -> DataFrame:
    """Traverse each pull's page links, setting ``step`` on reachable pages. Drops ``records``."""
    return traverse_chains(pages.drop("records"), "pull_id").drop(
        "node", "successor", "is_start"
    )


def get_pull_outcomes(pages: DataFrame) -> DataFrame:
    """Return each pull's outcome and the number of pages and records read."""
    is_read = isnotnull("step") & col("readable")
    last_page = col("end")
    pulls = pages.groupBy("pull_id").agg(
        max_by(struct("readable", "has_link", "leads_on"), "step").alias("end"),
        count_if(is_read).alias("pages_read"),
        coalesce(F.sum(when(is_read, col("record_count"))), lit(0)).alias(
            "record_count"
        ),
        count_if(~is_read).alias("pages_unread"),
    )
    outcome = (
        when(~last_page["readable"], FAILED)
        .when(~last_page["has_link"], COMPLETE)
        .when(last_page["leads_on"], LOOP)
        .otherwise(MISSING)
    )
    return pulls.select(
        "pull_id",
        outcome.alias("outcome"),
        "pages_read",
        "record_count",
        "pages_unread",
    )


def _get_loadable_pages(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the reachable pages of complete pulls, timestamped with the pull's last request."""
    complete_pulls = get_pull_outcomes(pages).filter(col("outcome") == COMPLETE)
    pull_timestamps = attempts.groupBy("pull_id").agg(
        F.max("requested_at").alias("ingestion_ts")
    )
    pull_lookup = Lookup(
        pull_timestamps.join(complete_pulls, "pull_id", "semi"), ["pull_id"]
    )
    reachable_pages = join_lookups(
        pages.filter(isnotnull("step")), ["response_id"], pull=pull_lookup
    )
    page_no = col("step").cast("int").alias("page_no")
    return reachable_pages.filter(isnotnull("pull")).select(
        "pull_id", "response_id", page_no, "record_count", "pull.ingestion_ts"
    )


def _parse_and_walk(attempts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse response bodies once and return the parsed pages (with records) and traversed pages."""
    parsed_pages = write_scratch_table(
        resolve_page_attempts(attempts, with_records=True), "pages"
    )
    return parsed_pages, truncate_lineage(walk_pages(parsed_pages))


def _extract_records(
    parsed_pages: DataFrame, loadable_pages: DataFrame, *columns: str
) -> DataFrame:
    page_records = parsed_pages.select("response_id", "records").join(
        loadable_pages, "response_id"
    )
    return responses.unnest_records(
        page_records, "pull_id", "page_no", "ingestion_ts", *columns
    )


def to_change_feed(
    attempts: DataFrame, run_time: datetime, *, skip_broken: bool = False
) -> DataFrame:
    """Convert pulled records to the change feed schema expected by the call list job.

    Omitting a pull would produce a partial call list and cause the missing listings to be purged,
    so an incomplete pull raises :class:`IncompletePullsError` unless ``skip_broken`` is set.
    Records are already filtered at the source, so all are marked as pending and modified at
    ``run_time``. ``record_id`` increases by pull, page and position within the page.
    """
    parsed_pages, pages = _parse_and_walk(attempts)
    outcomes = (
        get_pull_outcomes(pages)
        .filter(col("outcome") != COMPLETE)
        .groupBy("outcome")
        .count()
    )
    if incomplete_counts := dict(sorted(outcomes.collect())):
        if not skip_broken:
            raise IncompletePullsError(incomplete_counts)
        log.warning("pulls that broke off are left out: %s", incomplete_counts)
    loadable_pages = truncate_lineage(_get_loadable_pages(attempts, pages))
    page_size = zeroifnull("record_count")
    running_totals = scan_keys(
        loadable_pages, [], ["pull_id", "page_no"], running_sum={"so_far": page_size}
    )
    records = _extract_records(
        parsed_pages,
        running_totals.withColumn("offset", col("so_far") - page_size),
        "offset",
    )
    return records.select(
        (col("offset") + col("item_no")).alias("record_id"),
        concat_ws("/", "pull_id", "page_no", "item_no").alias("listing_key"),
        lit(SYSTEM).alias("originating_system_name"),
        lit(STATUS).alias("standard_status"),
        timestamp_literal(run_time).alias("modification_ts"),
        "raw_json",
    )


def filter_pulls_by_day(
    attempts: DataFrame, run_time: datetime, since: datetime | None = None
) -> DataFrame:
    """Return all attempts of pulls whose last request falls on the UTC day of ``run_time``.

    A pull that spans midnight is assigned entirely to the later day. ``since`` overrides the start
    of the window, e.g. to skip incomplete pulls that have been refetched.
    """
    day_start = start_of_day(run_time)
    ended_at = col("ended")
    recent_attempts = attempts.filter(
        col("requested_at") >= timestamp_literal(since or day_start)
    )
    pull_end_times = recent_attempts.groupBy("pull_id").agg(
        F.max("requested_at").alias("ended")
    )
    pulls_in_window = truncate_lineage(
        pull_end_times.filter(
            ended_at < timestamp_literal(day_start + timedelta(days=1))
        )
    )
    return attempts.join(pulls_in_window, "pull_id", "semi")


def _build_pull_report(pages: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.groupBy("pull_id").agg(
        count_if(is_valid()).alias(VALID), count_if(~is_valid()).alias(INVALID)
    )
    report = (
        get_pull_outcomes(pages)
        .join(counts, "pull_id", "left")
        .fillna(0, [VALID, INVALID])
    )
    expected_count = when(col("outcome") == COMPLETE, col("record_count")).otherwise(0)
    return report.withColumns(
        {
            "total_records": assert_counts_match(expected_count),
            "passed": has_valid_records(),
        }
    )


def _exclude_stored_rows(table: Table, df: DataFrame) -> DataFrame:
    if table.head is None:
        return df
    stored_pulls = Lookup(table.read().groupBy("pull_id").count(), ["pull_id"])
    salt_columns = [name for name in ("response_id", "page_no") if name in df.columns]
    return (
        join_lookups(df, salt_columns, stored=stored_pulls)
        .filter(isnull("stored"))
        .drop("stored")
    )


def ingest_pulls(attempts: DataFrame, store: PullStore) -> int:
    """Append valid listings from new, complete pulls and return the number of new pulls that failed.

    A pull fails if it is incomplete or has no valid listings. Each pull's counts are reconciled
    before writing to the store, and its report is written last. Each table skips pulls it already
    contains, so the load is idempotent and an interrupted run is safe to retry.
    """
    attempts = _exclude_stored_rows(store.reports, attempts)
    parsed_pages, pages = _parse_and_walk(attempts)
    raw_records = _extract_records(parsed_pages, _get_loadable_pages(attempts, pages))
    with cached(clear_valid_raw_text(LISTING.validate(raw_records))) as records:
        report = truncate_lineage(_build_pull_report(pages, records))
        rejects = explode_errors(records, "pull_id", "page_no", "item_no", "raw_json")
        listings = filter_valid_rows(records).to(to_struct_type(PULLED_SCHEMA))
        run_concurrently(
            attempts.sparkSession,
            lambda: store.quarantine.append(
                _exclude_stored_rows(store.quarantine, rejects)
            ),
            lambda: store.listings.append(
                _exclude_stored_rows(store.listings, listings)
            ),
        )
    append_result = store.reports.append(report, failed=count_if(~col("passed")))
    if failed_count := append_result.metrics["failed"]:
        log.warning(
            "%d of %d pulls failed, see %s",
            failed_count,
            append_result.rows,
            store.reports.path,
        )
    return failed_count


def listing_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pull's pagination outcome as complete, failed, missing a page or cyclic."""
    attempts = read_for_parsing(spark, data_dir, "listing_pages")
    return get_pull_outcomes(walk_pages(resolve_page_attempts(attempts)))


def listing_cursor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from all complete pulls and return the stored rows."""
    store = PullStore.under(spark, new_scratch_path(spark, "pulls"))
    ingest_pulls(read_for_parsing(spark, data_dir, "listing_pages"), store)
    return store.listings.read()
