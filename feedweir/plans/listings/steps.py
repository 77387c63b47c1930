"""Individual steps of the listing job, run on full tables to inspect each one in isolation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.functions.dates import timestamp_literal
from feedweir.operators.merge import delete_where, update_matched
from feedweir.operators.ranking import last_per_key
from feedweir.operators.validation import filter_valid_rows
from feedweir.plans.listings.call_list import call_list
from feedweir.plans.listings.ingest import to_home_rows, filter_recently_pending
from feedweir.plans.listings.notes import filter_annotated_rows
from feedweir.plans.listings.schema import (
    LISTING,
    NOTE_ORDER,
    NOTES,
    OPT_OUT,
    LISTING_KEY,
    PHONE,
    read_homes,
    read_notes,
)
from feedweir.plans.listings.sync import is_opted_out, is_stale
from feedweir.plans.listings.validation import read_validated_listings
from feedweir.sources.tables import DEFAULT_RUN_TIME, read_table
from feedweir.sources.worksheet import read_worksheet, write_worksheet
from feedweir.storage.scratch import new_scratch_path


def sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the worksheet through a delimited file and return all of its cells."""
    path = new_scratch_path(spark, "worksheet")
    write_worksheet(read_table(spark, data_dir, "call_sheet"), path)
    return read_worksheet(spark, path, [*LISTING.columns, *NOTES])


def any_annotated_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone, address and notes of the worksheet rows that note capture would save."""
    return filter_annotated_rows(read_table(spark, data_dir, "call_sheet"))


def changed_since_filter(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the raw feed records that a run selects: recently modified pending listings."""
    return filter_recently_pending(
        read_table(spark, data_dir, "listing_feed"), run_time
    )


def project_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the listing columns of every feed record, valid or not. Invalid fields are null."""
    return read_validated_listings(spark, data_dir).select(
        "record_id", *LISTING.columns
    )


def allowlist_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's trimmed county, or null if the allowlist rejects it."""
    return project_with_defaults(spark, data_dir).select(
        "record_id", "county_or_parish"
    )


def stamp_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows that a run would append, with ``run_time`` as their ingestion timestamp."""
    valid_df = filter_valid_rows(
        LISTING.validate(changed_since_filter(spark, data_dir, run_time))
    )
    return to_home_rows(valid_df, timestamp_literal(run_time), lit(None)).drop(
        "load_no"
    )


def latest_note_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest note for each agent phone, including the null key."""
    latest_df = last_per_key(read_notes(spark, data_dir), [PHONE], NOTE_ORDER)
    return latest_df.select(PHONE, "note_id", *NOTES)


def latest_note_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest note for each (phone, address) key, including keys with nulls."""
    latest_df = last_per_key(read_notes(spark, data_dir), LISTING_KEY, NOTE_ORDER)
    return latest_df.select(*LISTING_KEY, "note_id", *NOTES)


def merge_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings with only their agent's latest opt-out value merged in."""
    homes_df = read_table(spark, data_dir, "sold_homes")
    notes_df = latest_note_per_agent(spark, data_dir)
    return update_matched(homes_df, notes_df, [PHONE], [OPT_OUT], spread_by=["home_id"])


def merge_update_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings with only their latest listing-level note merged in."""
    homes_df = read_table(spark, data_dir, "sold_homes")
    notes_df = latest_note_per_listing(spark, data_dir)
    return update_matched(homes_df, notes_df, LISTING_KEY, NOTES, spread_by=["home_id"])


def delete_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings with only the opt-out delete applied."""
    return delete_where(read_table(spark, data_dir, "sold_homes"), is_opted_out())


def purge_stale(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the stored listings with only the retention delete applied."""
    return delete_where(read_table(spark, data_dir, "sold_homes"), is_stale(run_time))


def latest_listing_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call list from the listings as currently stored, without publishing it."""
    return call_list(read_homes(spark, data_dir))
