"""Apply callers' notes to the listing table, then delete opted-out and stale rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from feedweir.functions.dates import is_before_day
from feedweir.functions.text import all_blank, has_text
from feedweir.operators.merge import delete_where, overwrite_from
from feedweir.operators.ranking import last_per_key
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.plans.listings.ingest import open_homes
from feedweir.plans.listings.notes import get_latest_notes
from feedweir.plans.listings.schema import (
    NOTE_ORDER,
    NOTES,
    OPT_OUT,
    LISTING_KEY,
    PHONE,
    WORK_NOTES,
    read_homes,
    read_notes,
)
from feedweir.sources.tables import DEFAULT_RUN_TIME, get_table_path
from feedweir.storage.scratch import truncate_lineage, new_scratch_path
from feedweir.storage.table import Table

AGENT_NOTE = "agent_note"
LISTING_NOTE = "listing_note"


@dataclass(frozen=True)
class CurrentNotes:
    """The latest note per agent and per listing."""

    by_agent: DataFrame
    by_listing: DataFrame

    @classmethod
    def of(cls, history_df: DataFrame) -> CurrentNotes:
        """Compute the latest notes in a single scan of the note history."""
        notes_df = history_df.dropna(subset=[PHONE]).select(
            *LISTING_KEY, *NOTE_ORDER, *NOTES
        )
        latest_df = truncate_lineage(last_per_key(notes_df, LISTING_KEY, NOTE_ORDER))
        by_listing_df = latest_df.dropna(subset=list(LISTING_KEY)).select(
            *LISTING_KEY, "note_id", *NOTES
        )
        return cls(get_latest_notes(latest_df, [PHONE], [OPT_OUT]), by_listing_df)

    def attach_to(self, homes_df: DataFrame, id_column: str = "home_id") -> DataFrame:
        """Add the ``agent_note`` and ``listing_note`` structs, null where no note matches."""
        # Staleness does not depend on the agent's note, so this join order lets Spark filter out
        # stale rows, which are most of the table, between the two joins.
        lookups = {
            LISTING_NOTE: Lookup(self.by_listing, LISTING_KEY),
            AGENT_NOTE: Lookup(self.by_agent, [PHONE]),
        }
        return join_lookups(homes_df, [id_column], **lookups)


def apply_notes(joined_df: DataFrame) -> DataFrame:
    """Apply the agent's opt-out to each row, then all four columns of the listing's note.

    The listing's note takes precedence, so its blank opt-out overrides even a newer agent opt-out.
    """
    return overwrite_from(
        overwrite_from(joined_df, AGENT_NOTE, [OPT_OUT]), LISTING_NOTE, NOTES
    )


def is_opted_out() -> Column:
    """Check whether the opt-out column is non-empty. Even a space or "no" counts as an opt-out."""
    return has_text(OPT_OUT)


def is_stale(run_time: datetime) -> Column:
    """Check whether a row was ingested before the run date and has no caller activity."""
    return all_blank(WORK_NOTES) & is_before_day(col("ingestion_ts"), run_time)


def get_synced_homes(
    homes_df: DataFrame, history_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge agent and listing notes and drop opted-out and stale rows, keeping the note structs."""
    merged_df = apply_notes(CurrentNotes.of(history_df).attach_to(homes_df))
    return delete_where(delete_where(merged_df, is_opted_out()), is_stale(run_time))


def sync_homes(homes_table: Table, history_df: DataFrame, run_time: datetime) -> int:
    """Replace the listing table with its synced rows in one commit, and return the row count."""
    return homes_table.replace(
        get_synced_homes(homes_table.read(), history_df, run_time)
    ).rows


def annotation_sync(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Sync the stored listings with the note history, and return the updated table."""
    homes_table = open_homes(
        spark, new_scratch_path(spark, "homes"), get_table_path(data_dir, "sold_homes")
    )
    sync_homes(homes_table, read_notes(spark, data_dir), run_time)
    return homes_table.read().drop("load_no")


def sync_delete_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows that a sync would delete, with the reason and the opt-out note ID, if any."""
    current_notes = CurrentNotes.of(read_notes(spark, data_dir))
    merged_df = apply_notes(current_notes.attach_to(read_homes(spark, data_dir)))
    reason = (
        when(~is_opted_out(), "stale")
        .when(isnotnull(LISTING_NOTE), "listing_optout")
        .when(isnotnull(AGENT_NOTE), "agent_optout")
        .otherwise("stored_flag")
    )
    effective_note_id = coalesce(f"{LISTING_NOTE}.note_id", f"{AGENT_NOTE}.note_id")
    return merged_df.filter(is_opted_out() | is_stale(run_time)).select(
        "home_id",
        *LISTING_KEY,
        "ingestion_ts",
        reason.alias("reason"),
        when(is_opted_out(), effective_note_id).alias("note_id"),
    )
