"""The daily listing job. The worksheet that one run publishes is the next run's input."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    when,
)

from feedweir.functions.text import all_blank, has_text
from feedweir.functions.variants import parse_json_number
from feedweir.operators.ranking import last_per_key
from feedweir.plans.listings.cursor import to_change_feed
from feedweir.plans.listings.ingest import IngestReport, ingest_listings, open_homes
from feedweir.plans.listings.notes import capture_notes, open_notes, read_sheet_notes
from feedweir.plans.listings.schema import (
    ADDRESS,
    HOME_ORDER,
    LISTING,
    NOTES,
    read_homes,
)
from feedweir.plans.listings.sync import sync_homes
from feedweir.sources.tables import (
    DEFAULT_RUN_TIME,
    read_for_parsing,
    read_table,
    get_table_path,
)
from feedweir.sources.worksheet import (
    SHEET_ROW,
    read_cells,
    read_worksheet,
    restore_worksheet,
    write_worksheet,
)
from feedweir.storage import files
from feedweir.storage.scratch import new_scratch_path
from feedweir.storage.table import Table

log = logging.getLogger(__name__)

SHEET_COLUMNS = (*LISTING.columns, *NOTES)
# Display names for the same columns: the feed's JSON keys and the uppercased note column names.
CALLERS_HEADER = (*LISTING.keys, *map(str.upper, NOTES))

_PRICES = [field.name for field in LISTING.fields if field.sql_type == "double"]


@dataclass(frozen=True)
class CallListStore:
    """The directories that the listing job owns and writes to.

    New listing and notes tables are seeded from the Parquet data at the two ``imported`` paths.
    """

    homes: str
    notes: str
    quarantine: str
    call_list: str
    worksheet: str
    imported_homes: str | None = None
    imported_notes: str | None = None

    @classmethod
    def under(
        cls,
        root: str,
        imported_homes: str | None = None,
        imported_notes: str | None = None,
    ) -> CallListStore:
        """Build a store under ``root``, with each directory named after its attribute."""
        names = ("homes", "notes", "quarantine", "call_list", "worksheet")
        return cls(
            *(f"{root}/{name}" for name in names), imported_homes, imported_notes
        )


@dataclass(frozen=True)
class CycleReport:
    """Row counts for one run."""

    notes_captured: int
    listings: IngestReport
    rows_stored: int
    rows_published: int


def get_latest_per_address(homes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per address, with the address, ordering columns and ``columns``.

    Addresses are matched exactly, regardless of city. Null and '' each form their own group.
    """
    selected_columns = dict.fromkeys((ADDRESS, *HOME_ORDER, *columns))
    return last_per_key(homes.select(*selected_columns), [ADDRESS], HOME_ORDER)


def call_list(homes: DataFrame) -> DataFrame:
    """Build the call list from the listing columns and notes of the latest row per address."""
    return get_latest_per_address(homes, *SHEET_COLUMNS).select(*SHEET_COLUMNS)


def publish(df: DataFrame, path: str, header: Sequence[str] = SHEET_COLUMNS) -> int:
    """Overwrite the worksheet with a call list, using ``header``, and return the row count.

    Rows are sorted by address, because row order breaks ties between notes in the next run.
    """
    row_count = write_worksheet(
        df.orderBy(asc_nulls_first(ADDRESS)).toDF(*header), path
    )
    log.info("published %d rows to %s", row_count, path)
    return row_count


def run_call_list(
    feed: DataFrame,
    store: CallListStore,
    run_time: datetime,
    header: Sequence[str] = SHEET_COLUMNS,
    *,
    sheet: DataFrame | None = None,
) -> CycleReport:
    """Save the worksheet's notes, ingest listings, sync, and publish a new worksheet.

    A malformed worksheet fails the run before anything is written. Notes are saved first and any
    error aborts the run, so the worksheet is never overwritten while it holds unsaved notes. Note
    capture is skipped if no worksheet has been published yet. An empty batch of listings is
    reported and the run continues. A failed run is safe to retry.

    If the store's worksheet was just read in full, pass it as ``sheet`` to avoid a second read.
    """
    spark = feed.sparkSession
    restore_worksheet(spark, store.worksheet)
    if sheet is None and files.list_visible_names(spark, store.worksheet):
        sheet = read_sheet_notes(spark, store.worksheet)
    if sheet is None:
        log.warning(
            "there is no worksheet at %s, so no notes are captured", store.worksheet
        )
    note_history = open_notes(spark, store.notes, store.imported_notes)
    notes_captured = (
        0 if sheet is None else capture_notes(sheet, note_history, run_time)
    )

    homes = open_homes(spark, store.homes, store.imported_homes)
    ingest_report = ingest_listings(
        feed, homes, Table(spark, store.quarantine), run_time
    )
    rows_stored = sync_homes(homes, note_history.read(), run_time)
    call_list_table = Table(spark, store.call_list)
    call_list_table.replace(call_list(homes.read()))
    return CycleReport(
        notes_captured,
        ingest_report,
        rows_stored,
        publish(call_list_table.read(), store.worksheet, header),
    )


def diff_worksheets(old: DataFrame, new: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return the addresses added, removed or changed between two worksheets.

    Both inputs use the format returned by :func:`~feedweir.sources.worksheet.read_worksheet`. Each
    is deduplicated to the last row per address, and blank addresses are ignored.
    ``changed_headers`` lists the columns that differ, treating a missing row as all blank. Prices
    are compared numerically, and all other columns exactly.
    """

    def deduplicate(sheet: DataFrame, alias: str) -> DataFrame:
        last_rows = last_per_key(
            sheet.filter(has_text(ADDRESS)), [ADDRESS], [SHEET_ROW]
        )
        return last_rows.select(ADDRESS, struct(*SHEET_COLUMNS).alias(alias))

    def header_if_changed(column: str, header_name: str) -> Column:
        before, after = (
            coalesce(col(side)[column], lit("")) for side in ("old", "new")
        )
        if column not in _PRICES:
            return when(before != after, header_name)
        is_equal = all_blank([before, after]) | (
            parse_json_number(before) == parse_json_number(after)
        )
        return when(~is_equal.eqNullSafe(True), header_name)

    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed = array_compact(array(*map(header_if_changed, SHEET_COLUMNS, header)))
    joined = deduplicate(old, "old").join(deduplicate(new, "new"), ADDRESS, "full")
    diff = joined.select(
        ADDRESS, kind.alias("change_kind"), changed.alias("changed_headers")
    )
    return diff.filter(size("changed_headers") > 0)


def _build_store_from_tables(data_dir: str, sheet: DataFrame) -> CallListStore:
    store = CallListStore.under(
        new_scratch_path(sheet.sparkSession, "call-list"),
        imported_homes=get_table_path(data_dir, "sold_homes"),
        imported_notes=get_table_path(data_dir, "note_history"),
    )
    write_worksheet(sheet, store.worksheet)
    return store


def _run_from_tables(data_dir: str, feed: DataFrame, *run_times: datetime) -> DataFrame:
    spark = feed.sparkSession
    store = _build_store_from_tables(
        data_dir, read_table(spark, data_dir, "call_sheet")
    )
    for run_time in run_times:
        run_call_list(feed, store, run_time)
    return Table(spark, store.call_list).read()


def call_list_cycle(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the listing job once and return the published call list."""
    return _run_from_tables(
        data_dir, read_for_parsing(spark, data_dir, "listing_feed"), run_time
    )


def call_list_from_pulls(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Preview the call list built from the stored pulls, skipping incomplete ones."""
    attempts = read_for_parsing(spark, data_dir, "listing_pages")
    feed = to_change_feed(attempts, run_time, skip_broken=True)
    return _run_from_tables(data_dir, feed, run_time)


def call_list_next_day(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the listing job on two consecutive days and return the second day's call list.

    The second run resumes from persisted state only.
    """
    feed = read_for_parsing(spark, data_dir, "listing_feed")
    return _run_from_tables(data_dir, feed, run_time, run_time + timedelta(days=1))


def call_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored listings without syncing, then read the worksheet back and return it."""
    path = new_scratch_path(spark, "worksheet")
    publish(call_list(read_homes(spark, data_dir)), path)
    return read_cells(spark, path).withColumns(
        {price_col: col(price_col).try_cast("double") for price_col in _PRICES}
    )


def worksheet_republish(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the listing job on a worksheet that uses ``CALLERS_HEADER`` and return the diff."""
    sheet = read_table(spark, data_dir, "call_sheet").orderBy(SHEET_ROW)
    store = _build_store_from_tables(
        data_dir, sheet.select(*SHEET_COLUMNS).toDF(*CALLERS_HEADER)
    )
    aliases = dict(zip(CALLERS_HEADER, SHEET_COLUMNS, strict=True))
    old = read_sheet_notes(spark, store.worksheet, *SHEET_COLUMNS)
    feed = read_for_parsing(spark, data_dir, "listing_feed")
    run_call_list(feed, store, run_time, CALLERS_HEADER, sheet=old)
    new = read_worksheet(spark, store.worksheet, SHEET_COLUMNS, aliases)
    return diff_worksheets(old, new, CALLERS_HEADER)
