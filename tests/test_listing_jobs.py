"""Tests for the listing job across several days of caller edits. Phones and notes are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, to_date

from feedweir.catalog import discover_queries
from feedweir.errors import SchemaError
from feedweir.plans.listings.backfill import DailyRuns, backfill_homes
from feedweir.plans.listings.call_list import (
    SHEET_COLUMNS,
    CallListStore,
    call_list_next_day,
    run_call_list,
    worksheet_republish,
)
from feedweir.plans.listings.cursor import PullStore, ingest_pulls
from feedweir.plans.listings.ingest import IngestReport, ingest_listings, open_homes
from feedweir.plans.listings.notes import read_sheet_notes
from feedweir.plans.listings.schema import ADDRESS, OPT_OUT, PHONE, read_notes
from feedweir.plans.listings.sync import annotation_sync, sync_homes
from feedweir.sources.tables import SCHEMAS, read_table, get_table_path
from feedweir.storage.table import Table
from tests.support import (
    Stop,
    parse_utc,
    capture_scans,
    get_file_mtimes,
    create_df,
    records,
    stop,
    collect_sorted_tuples,
)

HEADER = f"{PHONE},{ADDRESS},{OPT_OUT},already_called,send_email,notes"
APPENDING_QUERIES = (
    *("listing_ingest", "notes_capture"),
    *("call_list_cycle", "call_list_next_day", "call_list_from_pulls"),
)


def listing(record_id, modification_ts, phone, address, **fields):
    raw_json = json.dumps(
        {"ListAgentDirectPhone": phone, "UnparsedAddress": address, **fields}
    )
    return record_id, f"L{record_id}", "mfrmls", "Pending", modification_ts, raw_json


def create_feed_df(spark, *listings):
    return create_df(spark, listings, SCHEMAS["listing_feed"])


def make_home(home_id, phone, address, ingested_at="31 06:00", **notes):
    ingestion_ts = ingested_at and parse_utc(ingested_at)
    return {
        "home_id": home_id,
        PHONE: phone,
        ADDRESS: address,
        "ingestion_ts": ingestion_ts,
        **notes,
    }


def note(note_id, phone, address, job_ts, **notes):
    return {
        "note_id": note_id,
        PHONE: phone,
        ADDRESS: address,
        "ts_job": job_ts,
        **notes,
    }


def sheet_row(row_number, phone, address, **cells):
    blank_row = dict.fromkeys(SHEET_COLUMNS, "")
    return {
        **blank_row,
        "sheet_row": row_number,
        PHONE: phone,
        ADDRESS: address,
        **cells,
    }


def edit_worksheet(store, edits):
    """Apply simulated caller edits to the published CSV files and return rows keyed by address."""
    rows_by_address = {}
    for path in Path(store.worksheet).glob("*.csv"):
        with open(path, newline="") as file:
            rows = [
                {**row, **edits.get(row[ADDRESS], {})} for row in csv.DictReader(file)
            ]
        with open(path, "w", newline="") as file:
            writer = csv.DictWriter(file, SHEET_COLUMNS)
            writer.writeheader()
            writer.writerows(rows)
        rows_by_address.update({row[ADDRESS]: row for row in rows})
    return rows_by_address


def test_annotation_sync_handles_note_precedence_blank_keys_opt_outs_and_expiry(
    spark, tables
):
    history = [
        note(
            1,
            "agent",
            "own note",
            parse_utc("01 06:00"),
            exclude_from_calls="",
            notes="keen",
        ),
        note(
            2, "agent", "opted out here", parse_utc("02 06:00"), exclude_from_calls="x"
        ),
        note(3, "", "anywhere", parse_utc("02 06:00"), exclude_from_calls="no"),
        note(4, None, "null phone", parse_utc("02 06:00"), exclude_from_calls="x"),
        note(6, "tied", "elsewhere", parse_utc("02 06:00"), notes="the higher id wins"),
        note(5, "tied", "elsewhere", parse_utc("02 06:00"), exclude_from_calls="x"),
    ]
    retained = [
        make_home(
            1, "agent", "own note", "01 06:00", send_email="overwritten with null"
        ),
        make_home(2, None, "null phone"),
        make_home(3, "tied", "a", exclude_from_calls="lifted"),
        make_home(4, "other", "b", "31 00:00"),
        make_home(5, "other", "c", None),
        make_home(6, "other", "d", "01 06:00", already_called=" "),
    ]
    deleted = [
        make_home(7, "agent", "opted out here"),
        make_home(8, "agent", "no note of its own"),
        make_home(9, "", "blank phone"),
        make_home(10, "other", "e", exclude_from_calls=" "),
        make_home(11, "other", "f", "30 23:59:59", notes=""),
    ]
    synced_df = annotation_sync(
        spark, tables(sold_homes=retained + deleted, note_history=history)
    )
    assert collect_sorted_tuples(synced_df, "home_id") == [
        (row["home_id"],) for row in retained
    ]
    assert collect_sorted_tuples(synced_df, "home_id", "send_email", "notes")[0] == (
        1,
        None,
        "keen",
    )
    rerun_df = annotation_sync(
        spark, tables(sold_homes=records(synced_df), note_history=history)
    )
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(synced_df)


def test_caller_edits_persist_across_daily_runs(spark, tmp_path):
    store = CallListStore.under(str(tmp_path))
    note_text = ' said "maybe",\nsee c:\\notes\\ '
    feed = create_feed_df(
        spark,
        *(
            listing(n, parse_utc("01 09:00"), f"agent {n}", address)
            for n, address in enumerate("abc")
        ),
        listing(9, parse_utc("01 09:00"), "agent 9", "far away", CountyOrParish="Lake"),
    )
    first_run = run_call_list(feed, store, parse_utc("01 12:00"))
    assert (first_run.notes_captured, first_run.listings) == (
        0,
        IngestReport(4, 3, 1, 3),
    )
    assert collect_sorted_tuples(
        Table(spark, store.quarantine).read(), "error_code"
    ) == [("not_allowed",)]

    edit_worksheet(
        store, {"a": {"notes": note_text, "city": "not kept"}, "b": {OPT_OUT: "x"}}
    )
    second_run = run_call_list(feed, store, parse_utc("02 12:00"))
    sheet = edit_worksheet(store, {})
    assert (second_run.notes_captured, second_run.rows_published, sorted(sheet)) == (
        2,
        2,
        ["a", "c"],
    )
    assert (sheet["a"]["notes"], sheet["a"]["city"]) == (note_text, "")
    assert Table(spark, store.quarantine).read().count() == 1

    edit_worksheet(store, {"a": {"notes": ""}})
    third_run = run_call_list(feed, store, parse_utc("03 12:00"))
    assert third_run.listings.failed
    sheet = edit_worksheet(store, {})
    assert (list(sheet), sheet["a"]["notes"]) == (["a"], note_text)


@pytest.mark.parametrize(
    ("sheet", "complaint"),
    [
        (f"{PHONE},notes\n1,unsaved\n", "no column"),
        (
            f'{HEADER}\n1,a,,,,"open\n2,b,x,,,\n3,c,x,,,"later"\n',
            "row 2 of .* has an open",
        ),
        (f'{HEADER}\n1,a,,,,\n2,b,x,,,"open\n', "row 3 of .* has an open"),
        (f"{HEADER}\n1,a,,,,one, two\n", "row 2 of .* has 7 cells, not 6"),
        (f"{HEADER}\n1,a,,,,\n2,b,x\n", "row 3 of .* has 3 cells, not 6"),
        (f"{HEADER}\n1,a,,,,café\n", "not UTF-8"),
    ],
    ids=range(6),
)
def test_malformed_worksheet_fails_without_modifying_files(
    spark, tmp_path, sheet, complaint
):
    store = CallListStore.under(str(tmp_path))
    Path(store.worksheet).mkdir()
    Path(store.worksheet, "sheet.csv").write_text(sheet, encoding="latin-1")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SchemaError, match=complaint):
        run_call_list(
            create_feed_df(spark, listing(1, parse_utc("01 09:00"), "1", "a")),
            store,
            parse_utc("01 12:00"),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_republish_reads_old_and_new_worksheets_once_each(spark, tables, tmp_path):
    sheet = [
        sheet_row(2, "1", "a", notes="overruled"),
        *2 * [sheet_row(3, "1", "a", notes="keen")],
        sheet_row(4, "2", "b", exclude_from_calls="x"),
        sheet_row(5, None, None, notes="belongs to no listing"),
    ]
    homes = [
        make_home(1, "1", "a", "01 06:00"),
        make_home(2, "2", "b"),
        make_home(3, None, "c"),
    ]
    data_dir = tables(call_sheet=sheet, sold_homes=homes)
    changes = []

    def republish():
        changes.extend(collect_sorted_tuples(worksheet_republish(spark, data_dir)))

    scans = capture_scans(spark, republish, "text")
    assert changes == [
        (
            "b",
            "removed",
            ["ListAgentDirectPhone", "UnparsedAddress", "EXCLUDE_FROM_CALLS"],
        ),
        ("c", "added", ["UnparsedAddress"]),
    ]
    (tmp_path / "sheet.csv").write_text(f"{HEADER}\n1,a,,,,\n")
    single_read_scans = capture_scans(
        spark,
        lambda: collect_sorted_tuples(read_sheet_notes(spark, str(tmp_path))),
        "text",
    )
    assert len(scans) == 2 * len(single_read_scans) > 0


def test_each_daily_run_scans_worksheet_once(spark, tables):
    sheet = [
        sheet_row(2, "1", "a", notes=' "keen",\n'),
        sheet_row(3, "2", "b", notes=""),
    ]
    homes = [
        *2 * [make_home(1, "1", "a")],
        make_home(2, "2", "b"),
        make_home(3, None, None, None),
    ]
    data_dir = tables(call_sheet=sheet, sold_homes=homes)
    call_list_rows = []

    def run_two_days():
        call_list_rows.extend(
            collect_sorted_tuples(call_list_next_day(spark, data_dir), ADDRESS, "notes")
        )

    assert len(capture_scans(spark, run_two_days, "text")) == 2
    assert call_list_rows == [(None, None), ("a", ' "keen",\n')]


@pytest.fixture(scope="module")
def partitioned_dir(spark, test_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned")
    partition_exprs = {
        "sold_homes": to_date("ingestion_ts"),
        "note_history": to_date("ts_job"),
    }
    for table in (*partition_exprs, "call_sheet", "listing_feed", "listing_pages"):
        df = read_table(spark, test_data / "sf0.001", table)
        with_day_df = df.withColumn(
            "day", partition_exprs.get(table, lit("2024-01-31"))
        )
        with_day_df.write.partitionBy("day").parquet(get_table_path(data_dir, table))
    return str(data_dir)


@pytest.mark.parametrize("name", APPENDING_QUERIES)
def test_partitioned_and_unpartitioned_tables_give_same_results(
    spark, test_data, partitioned_dir, in_threads, name
):
    def assert_same_results(name):
        query = discover_queries()[name]
        session = spark.newSession()
        expected_df = query(session, str(test_data / "sf0.001"))
        assert collect_sorted_tuples(
            query(session, partitioned_dir)
        ) == collect_sorted_tuples(expected_df)

    in_threads(assert_same_results)


def test_ingest_pulls_scans_response_bodies_once(spark, test_data, tmp_path):
    attempts = read_table(spark, test_data / "sf0.001", "listing_pages")
    store = PullStore.under(spark, str(tmp_path))
    scans = capture_scans(spark, lambda: ingest_pulls(attempts, store))
    assert sum("body_text" in scan for scan, _ in scans) == 1


def test_single_pass_backfill_matches_daily_runs(spark, tables, tmp_path):
    rng = random.Random(1)
    runs = DailyRuns(parse_utc("03 12:00"), 5)

    def sample_keys_and_timestamp():
        ts = parse_utc("01 00:00") + timedelta(hours=6 * rng.randrange(30))
        return (
            rng.choice(["a", "b", "c", "", None]),
            rng.choice(["1", "2", "3", "4", None]),
            ts,
        )

    def sample_note_fields():
        opt_out = rng.choice(["", "", None, "x"])
        return {OPT_OUT: opt_out, "notes": rng.choice(["n", "m", "", None])}

    samples = [sample_keys_and_timestamp() for _ in range(150)]
    feed = create_feed_df(
        spark, *(listing(n, ts, *keys) for n, (*keys, ts) in enumerate(samples))
    )
    notes = [
        note(n, *sample_keys_and_timestamp(), **sample_note_fields()) for n in range(70)
    ]
    history = read_notes(spark, tables(note_history=notes))

    daily_table = open_homes(spark, f"{tmp_path}/daily")
    quarantine = Table(spark, f"{tmp_path}/rejects")
    daily_counts = []
    for now in (runs.first + timedelta(days=offset) for offset in range(runs.count)):
        report = ingest_listings(
            feed.filter(col("modification_ts") < now), daily_table, quarantine, now
        )
        stored_count = sync_homes(
            daily_table, history.filter(col("ts_job") <= now), now
        )
        daily_counts.append((now.date(), report.loaded, stored_count))

    backfill_table = open_homes(spark, f"{tmp_path}/at-once")
    report = backfill_homes(feed, history, backfill_table, runs)
    assert (
        collect_sorted_tuples(report, "run_date", "appended", "stored_rows")
        == daily_counts
    )
    assert collect_sorted_tuples(
        backfill_table.read().drop("load_no")
    ) == collect_sorted_tuples(daily_table.read().drop("load_no"))


def test_only_complete_pulls_load_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_page(response_id, pull_id, link, status, cities, next_link=None):
        body = {"value": [{"City": city} for city in cities]}
        body_text = json.dumps(
            {**body, "@odata.nextLink": next_link} if next_link else body
        )
        return response_id, pull_id, link, parse_utc("01 00:00"), status, body_text

    rows = [
        make_page(1, 1, "next", 200, [7, "b"]),
        make_page(2, 1, None, 200, ["a"], "next"),
        make_page(3, 2, None, 200, ["never loaded"], "next"),
        make_page(4, 2, "next", 404, []),
        make_page(5, 3, None, 200, [7]),
    ]
    attempts = create_df(spark, rows, SCHEMAS["listing_pages"])
    failing_store = PullStore.under(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.reports, "append", stop)
    with pytest.raises(Stop):
        ingest_pulls(attempts, failing_store)

    store = PullStore.under(spark, str(tmp_path))
    assert [ingest_pulls(attempts, store) for _ in range(2)] == [2, 0]
    assert collect_sorted_tuples(
        store.listings.read(), "page_no", "item_no", "city"
    ) == [(1, 0, "a"), (2, 1, "b")]
    assert collect_sorted_tuples(store.quarantine.read(), "pull_id", "field_name") == [
        (1, "City"),
        (3, "City"),
    ]
    assert collect_sorted_tuples(store.reports.read(), "pull_id", "passed") == [
        (1, True),
        (2, False),
        (3, False),
    ]
