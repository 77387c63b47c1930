"""Schemas, keys and version ordering for listings and notes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from feedweir.functions.text import has_text, trimmed_if_listed
from feedweir.operators.validation import Field, RecordSchema
from feedweir.sources.tables import SCHEMAS, read_table

# Counties covered by agent outreach.
SERVED_COUNTIES = ("Seminole", "Orange")

# Maps each listing column to its feed key. Missing string fields default to ''.
LISTING = RecordSchema(
    Field("co_list_agent_direct_phone", "string", "CoListAgentDirectPhone", default=""),
    Field("co_list_agent_full_name", "string", "CoListAgentFullName", default=""),
    Field("co_list_office_name", "string", "CoListOfficeName", default=""),
    Field("list_agent_direct_phone", "string", "ListAgentDirectPhone", default=""),
    Field("mfr_current_price", "double", "MFR_CurrentPrice"),
    Field("list_agent_email", "string", "ListAgentEmail", default=""),
    Field("list_agent_full_name", "string", "ListAgentFullName", default=""),
    Field("list_office_name", "string", "ListOfficeName", default=""),
    Field("list_price", "double", "ListPrice"),
    Field("postal_code", "string", "PostalCode", default=""),
    Field(
        "county_or_parish",
        "string",
        "CountyOrParish",
        default="",
        accepts_null=False,
        rule=partial(trimmed_if_listed, allowed=SERVED_COUNTIES),
    ),
    Field("unparsed_address", "string", "UnparsedAddress", default=""),
    Field("city", "string", "City", default=""),
)

# Agents are keyed by phone, and listings by phone and address. Neither value is normalized.
PHONE = "list_agent_direct_phone"
CO_PHONE = "co_list_agent_direct_phone"
ADDRESS = "unparsed_address"
LISTING_KEY = (PHONE, ADDRESS)

# The four worksheet columns that callers fill in. Any character in the first counts as an opt-out.
OPT_OUT = "exclude_from_calls"
WORK_NOTES = ("already_called", "send_email", "notes")
NOTES = (OPT_OUT, *WORK_NOTES)

# All rows in a run share one timestamp, so ties are common. They are broken by the later load, then
# by the higher id within the load. ``load_no`` is null for imported rows.
HOME_ORDER = ("ingestion_ts", "load_no", "home_id")
NOTE_ORDER = ("ts_job", "load_no", "note_id")

HOMES_SCHEMA = f"{SCHEMAS['sold_homes']}, load_no bigint"
NOTES_SCHEMA = f"{SCHEMAS['note_history']}, load_no bigint"


def has_listing_key() -> Column:
    """Check whether both phone and address are non-blank."""
    return has_text(PHONE) & has_text(ADDRESS)


def is_priced() -> Column:
    """Check whether a row has a positive list price. Never evaluates to null."""
    return isnotnull("list_price") & (col("list_price") > 0)


def mark_as_imported(df: DataFrame) -> DataFrame:
    """Add a null ``load_no`` to mark listings or notes as imported from an external source."""
    return df.withColumn("load_no", lit(None).cast("long"))


def read_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored listings, with one row per listing and ingestion run."""
    return mark_as_imported(read_table(spark, data_dir, "sold_homes"))


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notes history, with one row per annotated worksheet row and run."""
    return mark_as_imported(read_table(spark, data_dir, "note_history"))


def with_origin(
    df: DataFrame, id_column: str, imported: str, appended: str
) -> DataFrame:
    """Replace ``load_no`` and ``id_column`` with a leading ``origin`` label and ``origin_id``."""
    origin = when(isnull("load_no"), imported).otherwise(appended).alias("origin")
    return df.select(origin, col(id_column).alias("origin_id"), "*").drop(
        id_column, "load_no"
    )
