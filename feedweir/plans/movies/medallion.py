"""Daily movie pipeline: load feed pages into bronze, silver, gold and the marts, then run checks.

Each stage processes all its pending runs in one batch and then records them in the ledger.
Stages are idempotent, so an interrupted job can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from feedweir.plans.movies.bronze import land_bronze, get_latest_fetches, read_bronze
from feedweir.plans.movies.gold import read_gold_movies, load_gold, open_gold
from feedweir.plans.movies.marts import build_marts, open_models
from feedweir.plans.movies.quality import check_models
from feedweir.plans.movies.schema import MovieLake
from feedweir.plans.movies.silver import build_silver, read_silver
from feedweir.sources.tables import read_for_parsing, get_table_path
from feedweir.storage.ledger import RunLedger
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.snapshots import read_snapshot

log = logging.getLogger(__name__)

# Run status after each stage, followed by the two failure statuses.
LANDED = "landed"
CLEANED = "cleaned"
MERGED = "merged"
MODELLED = "modelled"
CHECKED = "checked"
FETCH_FAILED = "fetch_failed"
REJECTED = "rejected"


def build_ledger_entry(status: str, counts: Row | None = None) -> dict[str, Any]:
    """Build a ledger entry from a run's status and optional counts."""
    metrics = counts.asDict() if counts else {}
    metrics.pop("run_date", None)
    return {"status": status, **metrics}


def build_silver_entries(runs: list[Row]) -> dict[date, dict[str, Any]]:
    """Build a ledger entry for each run from its quality gate result."""
    return {
        run.run_date: build_ledger_entry(CLEANED if run.passed else REJECTED, run)
        for run in runs
    }


def run_medallion(
    pages: DataFrame,
    lake: MovieLake,
    *,
    imported_gold: str | None = None,
    redo: Collection[date] = (),
) -> dict[date, dict[str, Any]]:
    """Run the pipeline for every run in ``pages`` and return each run's status and counts.

    Runs already in the ledger resume after their last completed stage, except those in ``redo``,
    which are fully reprocessed. A run with a failed page, no records or too many invalid records
    leaves silver, gold and the marts unchanged and does not block later runs. A new gold table
    is initialized from the Parquet data at ``imported_gold``.
    """
    spark = pages.sparkSession
    ledger = RunLedger(spark, lake.ledger)
    recorded_runs = [run for run in ledger.entries if run not in redo]
    _run_bronze_stage(pages.filter(~col("run_date").isin(recorded_runs)), lake, ledger)
    _run_silver_stage(spark, lake, ledger)
    _run_gold_stage(spark, lake, ledger, imported_gold)
    _model(spark, lake, ledger)
    _run_quality_stage(spark, lake, ledger)
    return ledger.entries


def recover_failed_days(
    spark: SparkSession, lake: MovieLake, fetch: Callable[[list[date]], DataFrame]
) -> dict[date, dict[str, Any]]:
    """Refetch and reprocess the run dates marked ``FETCH_FAILED`` in the ledger.

    ``fetch`` takes those dates and returns fetch attempts with their ``fetch_no``. No other dates
    are reprocessed. Returns every run's status and counts.
    """
    ledger = RunLedger(spark, lake.ledger)
    if not (failed_dates := ledger.runs(FETCH_FAILED)):
        return ledger.entries
    pages = get_latest_fetches(
        fetch(failed_dates).filter(col("run_date").isin(failed_dates))
    )
    runs = run_medallion(pages, lake, redo=failed_dates)
    for run_date in failed_dates:
        if runs[run_date]["status"] != CHECKED:
            log.warning(
                "the run of %s still loads nothing: %s", run_date, runs[run_date]
            )
    return runs


def _run_bronze_stage(pages: DataFrame, lake: MovieLake, ledger: RunLedger) -> None:
    if not pages.isEmpty():
        entries = {
            run.run_date: build_ledger_entry(
                FETCH_FAILED if run.failed_pages else LANDED, run
            )
            for run in land_bronze(pages, lake)
        }
        ledger.record(entries, afresh=True)


def _run_silver_stage(spark: SparkSession, lake: MovieLake, ledger: RunLedger) -> None:
    if pending_runs := ledger.runs(LANDED):
        bronze = read_bronze(spark, lake.bronze).filter(
            col("run_date").isin(pending_runs)
        )
        default_entries = dict.fromkeys(pending_runs, build_ledger_entry(REJECTED))
        ledger.record(
            default_entries | build_silver_entries(build_silver(bronze, lake))
        )


def _run_gold_stage(
    spark: SparkSession, lake: MovieLake, ledger: RunLedger, imported: str | None
) -> None:
    gold = open_gold(spark, lake.gold, imported)
    if pending_runs := ledger.runs(CLEANED):
        load_gold(
            gold, read_silver(spark, lake).filter(col("run_date").isin(pending_runs))
        )
        ledger.record(dict.fromkeys(pending_runs, build_ledger_entry(MERGED)))


def _model(spark: SparkSession, lake: MovieLake, ledger: RunLedger) -> None:
    if pending_runs := ledger.runs(MERGED):
        build_marts(_read_latest_silver(spark, lake, ledger), lake)
        ledger.record(dict.fromkeys(pending_runs, build_ledger_entry(MODELLED)))


def _run_quality_stage(spark: SparkSession, lake: MovieLake, ledger: RunLedger) -> None:
    if pending_runs := ledger.runs(MODELLED):
        _, check_status = check_models(
            open_models(_read_latest_silver(spark, lake, ledger), lake), lake
        )
        ledger.record(
            dict.fromkeys(
                pending_runs, {**build_ledger_entry(CHECKED), "checks": check_status}
            )
        )


def _read_latest_silver(
    spark: SparkSession, lake: MovieLake, ledger: RunLedger
) -> DataFrame:
    latest_run_date = ledger.runs(MERGED, MODELLED, CHECKED)[-1]
    return (
        read_silver(spark, lake)
        .filter(col("run_date") == latest_run_date)
        .drop("run_date")
    )


def movie_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return gold with the fact mart's popularity tier and rating bucket."""
    lake = MovieLake.under(new_scratch_path(spark, "movies"))
    pages = read_for_parsing(spark, data_dir, "movie_pages")
    run_medallion(pages, lake, imported_gold=get_table_path(data_dir, "movie_gold"))
    bands_schema = "id bigint, popularity_tier string, rating_bucket string"
    gold = read_gold_movies(open_gold(spark, lake.gold))
    return gold.join(read_snapshot(spark, lake.fact_mart, bands_schema), "id", "left")
