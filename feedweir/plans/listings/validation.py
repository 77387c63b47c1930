"""Validate the full listing feed and split it into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.functions.dates import utc_date
from feedweir.operators.gates import has_valid_records, reconcile_counts
from feedweir.operators.validation import (
    ERRORS,
    NOT_ALLOWED,
    explode_errors,
    filter_valid_rows,
)
from feedweir.plans.listings.schema import LISTING
from feedweir.sources.tables import read_for_parsing
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import write_snapshot


def explode_listing_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per validation error, with the rejected record's raw JSON."""
    errors_df = explode_errors(validated_df, "record_id", "listing_key", "raw_json")
    return errors_df.select(
        "record_id", "field_name", "listing_key", "error_code", "raw_json"
    )


def read_validated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every feed record with its typed fields and validation errors."""
    return LISTING.validate(read_for_parsing(spark, data_dir, "listing_feed"))


def listing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed feed records that pass schema validation and the county allowlist."""
    return filter_valid_rows(read_validated_listings(spark, data_dir)).select(
        "record_id", *LISTING.columns
    )


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected listings, one row per error. ``not_allowed`` means out of area."""
    errors_df = explode_listing_errors(read_validated_listings(spark, data_dir))
    return write_snapshot(errors_df, new_scratch_path(spark, "listing-quarantine"))


def listing_batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid records per system and day. Fail if they do not sum to the input.

    Out-of-area listings are expected, so a batch passes if it has at least one valid record.
    """
    feed_df = read_for_parsing(spark, data_dir, "listing_feed")
    batches_df = feed_df.withColumn("batch_date", utc_date("modification_ts"))
    counts_df = reconcile_counts(
        batches_df,
        LISTING.validate(batches_df),
        ["originating_system_name", "batch_date"],
        out_of_area=col(f"{ERRORS}.error_code") == lit([NOT_ALLOWED]),
    )
    return counts_df.withColumn("passed", has_valid_records())
