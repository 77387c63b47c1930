"""Rebuild gold from scratch by replaying archived bronze runs in date order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.errors import QualityGateError
from feedweir.plans.movies.gold import load_gold, open_gold
from feedweir.plans.movies.medallion import (
    CLEANED,
    REJECTED,
    build_ledger_entry,
    build_silver_entries,
)
from feedweir.plans.movies.schema import MovieLake
from feedweir.plans.movies.silver import build_silver, read_landed_records, read_silver
from feedweir.storage.ledger import RunLedger
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import create_small_df

LOADED = "loaded"

_REPORT_SCHEMA = """
    run_date date, outcome string, inserted bigint, updated bigint, gold_rows bigint,
    gold_votes bigint"""


def clean_archive(bronze: DataFrame, lake: MovieLake) -> list[date]:
    """Write silver for runs not yet in the ledger, and return all runs pending a gold load."""
    ledger = RunLedger(bronze.sparkSession, lake.ledger)
    new_records = bronze.filter(~col("run_date").isin(list(ledger.entries)))
    if not new_records.isEmpty():
        ledger.record(build_silver_entries(build_silver(new_records, lake)))
    return ledger.runs(CLEANED)


def load_runs(spark: SparkSession, lake: MovieLake, run_dates: Sequence[date]) -> None:
    """Upsert silver runs into gold, oldest first, with one commit and ledger entry per run.

    Each commit is labelled with its run date, so a failure between the commit and its ledger
    entry does not cause the run to be applied twice or skipped.
    """
    ledger = RunLedger(spark, lake.ledger)
    gold = open_gold(spark, lake.gold)
    silver = read_silver(spark, lake)
    for run_date in sorted(run_dates):
        if any(loaded_date > run_date for loaded_date in ledger.runs(LOADED)):
            raise QualityGateError(
                f"the run of {run_date} is older than gold; backfill into a new folder"
            )
        commit = load_gold(
            gold, silver.filter(col("run_date") == run_date), label=run_date.isoformat()
        )
        ledger.record({run_date: {**build_ledger_entry(LOADED), **commit.metrics}})


def backfill_gold(bronze: DataFrame, lake: MovieLake) -> DataFrame:
    """Clean and load every run not yet loaded, and report on all runs. Call again to resume."""
    spark = bronze.sparkSession
    load_runs(spark, lake, clean_archive(bronze, lake))
    return _build_backfill_report(spark, RunLedger(spark, lake.ledger))


def _build_backfill_report(spark: SparkSession, ledger: RunLedger) -> DataFrame:
    report_rows, total_rows, total_votes = [], 0, 0
    for run_date in ledger.runs(LOADED, REJECTED):
        entry = ledger.entries[run_date]
        inserted = entry.get("inserted", 0)
        updated = entry.get("updated", 0)
        total_rows = total_rows + inserted
        total_votes = total_votes + int(entry.get("votes_gained", 0))
        votes_as_bigint = total_votes if -(2**63) <= total_votes < 2**63 else None
        report_rows.append(
            (run_date, entry["status"], inserted, updated, total_rows, votes_as_bigint)
        )
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)


def movie_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gold, simulating a restart halfway through the upserts.

    Returns each run's outcome (loaded or rejected), its insert and update counts, and gold's row
    and vote totals after that run.
    """
    archive = read_landed_records(spark, data_dir)
    lake = MovieLake.under(new_scratch_path(spark, "movies"))
    pending_runs = clean_archive(archive, lake)
    load_runs(spark, lake, pending_runs[: len(pending_runs) // 2])
    return backfill_gold(archive, lake)
