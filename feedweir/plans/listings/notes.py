"""Capture callers' worksheet notes in a history table and run point-in-time queries on it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from feedweir.functions.dates import timestamp_literal
from feedweir.functions.text import all_blank, any_non_empty, has_text
from feedweir.operators.asof import join_as_of
from feedweir.operators.ordered import stretches
from feedweir.operators.ranking import last_per_key
from feedweir.operators.skew import Lookup, hot_keys_of, join_lookups
from feedweir.plans.listings.schema import (
    LISTING,
    NOTE_ORDER,
    NOTES,
    NOTES_SCHEMA,
    OPT_OUT,
    LISTING_KEY,
    PHONE,
    read_homes,
    read_notes,
    with_origin,
)
from feedweir.sources.tables import DEFAULT_RUN_TIME, read_table, get_table_path
from feedweir.sources.worksheet import SHEET_ROW, read_worksheet, write_worksheet
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import write_snapshot
from feedweir.storage.table import Table

log = logging.getLogger(__name__)


def open_notes(spark: SparkSession, path: str, import_path: str | None = None) -> Table:
    """Open the notes history table. If absent, create it empty or seeded from ``import_path``."""
    return Table(spark, path).create_if_absent(NOTES_SCHEMA, import_path)


def read_sheet_notes(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read the phone, address, notes and any additional ``columns`` from the worksheet.

    Feed field names are accepted as aliases in the worksheet header.
    """
    aliases = {field.key: field.name for field in LISTING.fields}
    return read_worksheet(
        spark, path, list(dict.fromkeys((*LISTING_KEY, *NOTES, *columns))), aliases
    )


def filter_annotated_rows(sheet: DataFrame) -> DataFrame:
    """Return rows with at least one non-empty note column. Edits to other cells are discarded."""
    return sheet.filter(any_non_empty(NOTES)).select(SHEET_ROW, *LISTING_KEY, *NOTES)


def capture_notes(sheet: DataFrame, history: Table, run_time: datetime) -> int:
    """Append all annotated rows to ``history``, changed or not, and return the row count."""
    audit_columns = {
        "ts_job": timestamp_literal(run_time),
        "load_no": lit(history.next_version),
    }
    notes = (
        filter_annotated_rows(sheet)
        .withColumnRenamed(SHEET_ROW, "note_id")
        .withColumns(audit_columns)
    )
    captured_count = history.append(notes).rows
    log.info("captured %d annotated rows", captured_count)
    return captured_count


def get_latest_notes(
    notes: DataFrame, keys: Sequence[str], columns: Sequence[str] = NOTES
) -> DataFrame:
    """Return ``note_id`` and ``columns`` from the latest note per key, excluding null keys."""
    keyed_notes = notes.dropna(subset=list(keys)).select(*keys, *NOTE_ORDER, *columns)
    return last_per_key(keyed_notes, keys, NOTE_ORDER).select(
        *keys, "note_id", *columns
    )


def notes_capture(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Write the worksheet to a file, capture its notes and return the full history."""
    root = new_scratch_path(spark, "notes")
    write_worksheet(read_table(spark, data_dir, "call_sheet"), f"{root}/worksheet")
    history = open_notes(
        spark, f"{root}/history", get_table_path(data_dir, "note_history")
    )
    capture_notes(read_sheet_notes(spark, f"{root}/worksheet"), history, run_time)
    return with_origin(history.read(), "note_id", imported="history", appended="sheet")


def sheet_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worksheet rows whose notes were added, changed or cleared since the last capture.

    Cleared rows are not captured, so the next sync would silently restore their previous notes.
    """
    saved_notes = Lookup(
        get_latest_notes(read_notes(spark, data_dir), LISTING_KEY), LISTING_KEY
    )
    joined = join_lookups(
        read_table(spark, data_dir, "call_sheet"), [SHEET_ROW], saved=saved_notes
    )
    changed_columns = (
        when(col(column) != coalesce(f"saved.{column}", lit("")), column)
        for column in NOTES
    )
    edit_kind = (
        when(isnull("saved"), "new")
        .when(all_blank(NOTES), "cleared")
        .otherwise("changed")
    )
    edits = joined.select(
        SHEET_ROW,
        *LISTING_KEY,
        "saved.note_id",
        edit_kind.alias("edit_kind"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
    )
    return edits.filter(has_text("changed_columns"))


def note_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in SCD Type 2 form: one row per change, with its validity interval."""
    notes = read_table(spark, data_dir, "note_history").fillna("", list(NOTES))
    compacted = stretches(notes, LISTING_KEY, ["ts_job", "note_id"], NOTES).select(
        col("note_id").alias("first_note_id"),
        *LISTING_KEY,
        *NOTES,
        col("ts_job").alias("valid_from"),
        col("last_row.ts_job").alias("last_seen"),
        col("next_row.ts_job").alias("valid_to"),
        col("stretch_rows").alias("copies"),
    )
    return write_snapshot(compacted, new_scratch_path(spark, "compacted-notes"))


def notes_as_of_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing and agent notes as of each stored listing's ingestion time."""
    homes = read_homes(spark, data_dir)
    notes = read_notes(spark, data_dir)
    row_order = ("ingestion_ts", "home_id")
    fact_order = ("ts_job", "note_id")
    hot_keys = hot_keys_of(
        homes.select(*LISTING_KEY).union(notes.select(*LISTING_KEY)),
        [PHONE],
        LISTING_KEY,
    )

    def join_notes_as_of(
        join_keys: Sequence[str], history: DataFrame, output_column: str
    ) -> DataFrame:
        home_keys = homes.select(*join_keys, *row_order)
        joined = join_as_of(
            home_keys,
            history,
            join_keys,
            row_order=row_order,
            fact_order=fact_order,
            name=output_column,
            hot_keys=hot_keys,
        )
        return joined.select("home_id", output_column)

    opt_out_flags = notes.select(
        PHONE, *fact_order, has_text(OPT_OUT).alias("opted_out")
    )
    agent_notes = join_notes_as_of([PHONE], opt_out_flags, "agent")
    listing_notes = join_notes_as_of(
        LISTING_KEY, notes.select(*LISTING_KEY, *fact_order, *NOTES), "listing"
    )
    return agent_notes.join(listing_notes, "home_id").select(
        "home_id",
        col("agent.note_id").alias("agent_note_id"),
        col("agent.opted_out").eqNullSafe(True).alias("agent_opted_out"),
        col("listing.note_id").alias("listing_note_id"),
        *(f"listing.{column}" for column in NOTES),
    )
