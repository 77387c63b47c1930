"""Backfill multiple daily listing runs in a single pass.

A sync processes each row independently, and the result depends only on the notes visible that day.
The run that deletes a row can therefore be derived from its note timeline, which avoids rewriting
the table once per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from feedweir.functions.dates import (
    floor_div,
    timestamp_literal,
    to_micros,
    micros_between,
    start_of_day,
    utc_date,
)
from feedweir.functions.text import any_non_empty
from feedweir.operators.validation import filter_valid_rows
from feedweir.plans.listings.ingest import (
    to_home_rows,
    open_homes,
    filter_recently_pending,
)
from feedweir.plans.listings.notes import get_latest_notes
from feedweir.plans.listings.schema import (
    ADDRESS,
    LISTING,
    NOTES,
    OPT_OUT,
    LISTING_KEY,
    PHONE,
    WORK_NOTES,
    read_notes,
)
from feedweir.plans.listings.sync import (
    AGENT_NOTE,
    LISTING_NOTE,
    CurrentNotes,
    is_opted_out,
    apply_notes,
)
from feedweir.sources.tables import read_for_parsing
from feedweir.storage.scratch import truncate_lineage, new_scratch_path
from feedweir.storage.table import Table

_MICROS_PER_DAY = to_micros(timedelta(days=1))


@dataclass(frozen=True)
class DailyRuns:
    """A schedule of ``count`` runs starting at ``first``, 24 hours apart and numbered from 0."""

    first: datetime
    count: int

    def time_of(self, run_no: Column) -> Column:
        """Return the scheduled timestamp of run ``run_no``."""
        return timestamp_micros(
            unix_micros(timestamp_literal(self.first)) + run_no * _MICROS_PER_DAY
        )

    def first_at_or_after(self, ts_col: str) -> Column:
        """Return the number of the first run at or after the timestamp in ``ts_col``."""
        return greatest(
            -floor_div(
                micros_between(ts_col, timestamp_literal(self.first)), _MICROS_PER_DAY
            ),
            lit(0),
        )

    def on_day_of(self, ts_col: str) -> Column:
        """Return the number of the run on the same UTC date as ``ts_col``."""
        return floor_div(
            micros_between(timestamp_literal(start_of_day(self.first)), ts_col),
            _MICROS_PER_DAY,
        )


def _get_appended_rows(feed: DataFrame, runs: DailyRuns) -> DataFrame:
    """Return the rows each run appends, with the run number as ``load_no``.

    A record is ingested by at most two runs.
    """
    run_no = col("run_no")
    modified_at = col("modification_ts")
    before_last_run = modified_at < runs.time_of(lit(runs.count - 1))
    valid = filter_valid_rows(
        LISTING.validate(
            filter_recently_pending(feed, runs.first).filter(before_last_run)
        )
    )
    same_day_run = runs.on_day_of("modification_ts")
    ingested = valid.withColumn(
        "run_no", explode(array(same_day_run, same_day_run + 1))
    ).filter(run_no.between(0, runs.count - 1) & (modified_at < runs.time_of(run_no)))
    return to_home_rows(ingested, runs.time_of(run_no), run_no)


def _with_timeline(
    notes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest note per key, plus a ``timeline`` with at most one entry per run."""
    per_run = get_latest_notes(notes, [*keys, "run_no"], [*columns, "worked_on"])
    entry = struct("run_no", is_opted_out().alias("opted_out"), "worked_on")
    per_key = per_run.groupBy(*keys).agg(
        max_by(struct(*columns), "run_no").alias("final"),
        collect_list(entry).alias("timeline"),
    )
    return per_key.select(*keys, "final.*", "timeline")


def _get_deletion_info(runs: DailyRuns) -> Column:
    """Return ``(run_no, opted_out)`` for the run that deletes a row, or null if none does."""
    load_no = col("load_no")

    def get_entry_as_of(note_col: str, run_no: Column) -> Column:
        return array_max(
            F.filter(f"{note_col}.timeline", lambda entry: entry["run_no"] <= run_no)
        )

    def get_deletion_at(run_no: Column) -> Column:
        listing = get_entry_as_of(LISTING_NOTE, run_no)
        agent = get_entry_as_of(AGENT_NOTE, run_no)
        opted_out = coalesce(listing["opted_out"], agent["opted_out"], lit(False))
        is_stale = (run_no > load_no) & ~listing["worked_on"].eqNullSafe(True)
        is_deleted = run_no.between(load_no, runs.count - 1) & (opted_out | is_stale)
        return when(
            is_deleted, struct(run_no.alias("run_no"), opted_out.alias("opted_out"))
        )

    # A row retained after its second run has a listing note, so only a newer one can delete it.
    note_change_runs = coalesce(f"{LISTING_NOTE}.timeline.run_no", array())
    candidate_runs = concat(array(load_no, load_no + 1), note_change_runs)
    return array_min(transform(candidate_runs, get_deletion_at))


def _compute_daily_counts(df: DataFrame, runs: DailyRuns) -> DataFrame:
    run_no = col("run_no")
    deletion = col("deletion")
    last_run = coalesce(deletion["run_no"], lit(runs.count - 1))
    is_deleted = run_no.eqNullSafe(deletion["run_no"])
    counts = (
        df.withColumn("run_no", explode(sequence("load_no", last_run)))
        .groupBy("run_no")
        .agg(
            count_if(run_no == col("load_no")).alias("appended"),
            count_if(is_deleted & deletion["opted_out"]).alias("deleted_flagged"),
            count_if(is_deleted & ~deletion["opted_out"]).alias("deleted_stale"),
            count_if(~is_deleted).alias("stored_rows"),
            count_distinct(when(~is_deleted, struct(ADDRESS))).alias("published"),
        )
    )
    all_runs = df.sparkSession.range(0, runs.count, numPartitions=1).toDF("run_no")
    daily_counts = all_runs.join(counts, "run_no", "left").fillna(0)
    return daily_counts.select(
        utc_date(runs.time_of(run_no)).alias("run_date"), "*"
    ).drop("run_no")


def backfill_homes(
    feed: DataFrame, note_history: DataFrame, homes: Table, runs: DailyRuns
) -> DataFrame:
    """Overwrite ``homes`` by replaying ``runs`` from an empty table, and return per-run row counts.

    Each run uses only the feed records and notes that existed at its run time.
    """
    visible_notes = note_history.withColumns(
        {
            "run_no": runs.first_at_or_after("ts_job"),
            "worked_on": any_non_empty(WORK_NOTES),
        }
    ).filter(col("run_no") < runs.count)
    notes = CurrentNotes(
        _with_timeline(visible_notes, [PHONE], [OPT_OUT]),
        _with_timeline(visible_notes, LISTING_KEY, NOTES),
    )
    with_notes = notes.attach_to(truncate_lineage(_get_appended_rows(feed, runs)))
    with_deletions = apply_notes(
        with_notes.withColumn("deletion", _get_deletion_info(runs))
    )
    all_homes = truncate_lineage(with_deletions.drop(AGENT_NOTE, LISTING_NOTE))
    homes.replace(all_homes.filter(isnull("deletion")))
    return _compute_daily_counts(all_homes, runs)


def call_list_backfill(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2024, 1, 1, 12, tzinfo=UTC),
    days: int = 31,
) -> DataFrame:
    """Backfill ``days`` daily runs, write the final listing table, and return daily row counts."""
    return backfill_homes(
        read_for_parsing(spark, data_dir, "listing_feed"),
        read_notes(spark, data_dir),
        open_homes(spark, new_scratch_path(spark, "homes")),
        DailyRuns(first_run, days),
    )
