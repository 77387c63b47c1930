"""Incrementally load pending listings modified since yesterday into the listing table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.functions.dates import timestamp_literal, start_of_previous_day
from feedweir.operators.gates import INVALID, TOTAL, VALID, reconcile_counts
from feedweir.operators.validation import filter_valid_rows, clear_valid_raw_text
from feedweir.plans.listings.schema import HOMES_SCHEMA, LISTING, NOTES, with_origin
from feedweir.plans.listings.validation import explode_listing_errors
from feedweir.sources.tables import DEFAULT_RUN_TIME, read_for_parsing, get_table_path
from feedweir.storage.scratch import cached, new_scratch_path
from feedweir.storage.table import Table

log = logging.getLogger(__name__)

# Source system and listing status used for outreach calls.
SYSTEM = "mfrmls"
STATUS = "Pending"


@dataclass(frozen=True)
class IngestReport:
    """Record counts for one ingestion batch."""

    selected: int
    valid: int
    invalid: int
    loaded: int

    @property
    def failed(self) -> bool:
        """Whether no record was valid. This may indicate a broken feed but corrupts no table."""
        return self.valid == 0


def is_target_system() -> Column:
    """Check whether a feed record comes from the source system used for outreach."""
    return col("originating_system_name") == SYSTEM


def is_pending() -> Column:
    """Check whether a feed record is a pending listing from ``SYSTEM``."""
    return is_target_system() & (col("standard_status") == STATUS)


def filter_recently_pending(feed: DataFrame, run_time: datetime) -> DataFrame:
    """Return pending records modified since the start of the day before ``run_time``."""
    window_start = timestamp_literal(start_of_previous_day(run_time))
    return feed.filter(is_pending() & (col("modification_ts") >= window_start))


def to_home_rows(
    valid_records: DataFrame, ingestion_ts: Column, load_no: Column
) -> DataFrame:
    """Map valid feed records to the listing table schema, with null note columns."""
    return valid_records.select(
        col("record_id").alias("home_id"),
        *LISTING.columns,
        ingestion_ts.alias("ingestion_ts"),
        *(lit(None).cast("string").alias(column) for column in NOTES),
        load_no.cast("long").alias("load_no"),
    )


def open_homes(spark: SparkSession, path: str, import_path: str | None = None) -> Table:
    """Open the listing table. If absent, create it empty or seeded from ``import_path``."""
    return Table(spark, path).create_if_absent(HOMES_SCHEMA, import_path)


def ingest_listings(
    feed: DataFrame, homes: Table, quarantine: Table, run_time: datetime
) -> IngestReport:
    """Append recently modified pending records to ``homes`` if valid, otherwise to ``quarantine``.

    Consecutive runs have overlapping lookback windows. Rejected records are stored only once, but
    valid listings are appended again. Retention and the call list's deduplication by address handle
    those duplicates.
    """
    selected = filter_recently_pending(feed, run_time).select(
        "record_id", "listing_key", "raw_json"
    )
    ingestion_ts = timestamp_literal(run_time)
    loaded_count = 0
    with cached(clear_valid_raw_text(LISTING.validate(selected))) as records:
        counts = reconcile_counts(selected, records).first()
        if counts[INVALID]:
            rejects = _exclude_quarantined(
                explode_listing_errors(records), quarantine, run_time
            )
            quarantine.append(rejects.withColumn("ingestion_ts", ingestion_ts))
        if counts[VALID]:
            new_rows = to_home_rows(
                filter_valid_rows(records), ingestion_ts, lit(homes.next_version)
            )
            loaded_count = homes.append(new_rows).rows
    report = IngestReport(counts[TOTAL], counts[VALID], counts[INVALID], loaded_count)
    if report.failed:
        log.warning("listing batch failed, as it has no valid listing: %s", report)
    else:
        log.info("listing batch loaded: %s", report)
    return report


def _exclude_quarantined(
    errors: DataFrame, quarantine: Table, run_time: datetime
) -> DataFrame:
    if quarantine.head is None:
        return errors
    window_start = timestamp_literal(start_of_previous_day(run_time))
    stored_errors = quarantine.read().filter(col("ingestion_ts") >= window_start)
    return errors.join(stored_errors, errors.columns, "anti")


def listing_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append the day's listings and return the full table with each row's origin."""
    root = new_scratch_path(spark, "listings")
    homes = open_homes(spark, f"{root}/homes", get_table_path(data_dir, "sold_homes"))
    feed = read_for_parsing(spark, data_dir, "listing_feed")
    ingest_listings(feed, homes, Table(spark, f"{root}/quarantine"), run_time)
    return with_origin(homes.read(), "home_id", imported="stored", appended="feed")
