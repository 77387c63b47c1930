"""Every stream gives the same result when its rows come in parts, in any order, across restarts.

Each job gets its input in three deliveries and is started anew for each. In the second it is also
stopped once, after it has written a batch and before it has saved its position.
"""

from __future__ import annotations

import os
import shutil
import threading
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import DataStreamWriter

from feedweir.operators.skew import HOT_KEY_ROWS
from feedweir.plans.listings.schema import read_notes
from feedweir.plans.logs.sql import LOG_NORMALIZE
from feedweir.sources.tables import DEFAULT_RUN_TIME, SCHEMAS, get_table_path
from feedweir.storage.buckets import ROWS_PER_BUCKET, BucketedDataset
from feedweir.storage.table import Table
from feedweir.streaming import alerts, gold, listings, log_events, runner, services, sql
from feedweir.streaming.dedup import deduplicate_stream
from feedweir.streaming.runner import (
    append_stream,
    stream_files,
    stream_in_batches,
    stream_table,
)
from tests.support import (
    NO_COALESCE_CONF,
    Stop,
    assert_matches_sql,
    parse_utc,
    capture_scans,
    get_file_mtimes,
    payload,
    records,
    create_isolated_session,
    stop,
    stored_rows,
    collect_sorted_tuples,
    write_rows,
)
from tests.unruly import write_edge_case_tables


def outbox_lines(messages, root):
    return alerts.run_alerts(messages, root).outbox.read().select(inline("lines"))


def silences(messages, root):
    heard = messages.filter(col("published_at") <= DEFAULT_RUN_TIME)
    return services.silences(services.maintain_gaps(heard, root), DEFAULT_RUN_TIME)


FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
LOG = ["log_messages"]
FEED = ["listing_feed"]
HOMES = ["sold_homes"]
NOTES = ["note_history"]
JOBS = {
    "alerts": (outbox_lines, LOG, LOG_NORMALIZE),
    "dead letters": (alerts.maintain_dead_letters, LOG, sql.LOG_DEAD_LETTERS),
    "events": (log_events.maintain_events, LOG, sql.STREAM_LOG_EVENTS),
    "window counts": (
        log_events.maintain_window_counts,
        LOG,
        sql.STREAM_LOG_WINDOW_COUNTS,
    ),
    "incidents": (services.maintain_incidents, LOG, sql.STREAM_LOG_INCIDENTS),
    "cooldown": (services.maintain_fired_alerts, LOG, sql.STREAM_ALERT_COOLDOWN),
    "silences": (silences, LOG, sql.STREAM_SILENT_SERVICES),
    "gold": (gold.maintain_gold, ["movie_snapshots"], sql.STREAM_GOLD_UPSERT),
    "notes": (listings.maintain_note_state, NOTES, sql.STREAM_NOTE_STATE),
    "pending": (listings.maintain_pending_listings, FEED, sql.STREAM_LISTING_STATE),
    "callable": (
        listings.maintain_callable_listings,
        FEED,
        sql.STREAM_CALLABLE_LISTINGS,
    ),
    "contacts": (
        listings.maintain_first_contacts,
        HOMES + NOTES,
        sql.STREAM_FIRST_CONTACT,
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, test_data, tmp_path_factory):
    return write_edge_case_tables(
        test_data / "sf0.01", tmp_path_factory.mktemp("unruly")
    )


@pytest.fixture
def session(spark):
    return create_isolated_session(spark, FEW_PARTITIONS_CONF)


@pytest.fixture(scope="module")
def this_thread():
    """While ``this_thread.stops`` is set, the jobs that it starts fail after writing a batch."""
    register = DataStreamWriter.foreachBatch
    thread = threading.local()

    def register_stopping(writer, write):
        stops = getattr(thread, "stops", False)
        return register(
            writer, (lambda *batch: stop(write(*batch))) if stops else write
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", register_stopping)
        yield thread


@pytest.mark.parametrize("name", JOBS)
def test_parts_restarts_and_a_replay_change_nothing(
    spark, data_dir, this_thread, in_threads, name
):
    def check(name):
        (job, inputs, statement), folder = JOBS[name], Path(data_dir, name)
        session = create_isolated_session(
            spark, {**FEW_PARTITIONS_CONF, HOT_KEY_ROWS: "50", **NO_COALESCE_CONF}
        )
        static = [read_notes(session, data_dir)] if name == "callable" else []

        def run(part):
            this_thread.stops = part == 1
            for table in inputs:
                file = Path(get_table_path(folder, table), f"{part}.parquet")
                write_rows(file, table, stored_rows(data_dir, table)[part::3])
            streams = [stream_table(session, folder, table) for table in inputs]
            return job(*streams, *static, str(folder / "job"))

        run(0)
        with pytest.raises(StreamingQueryException, match=Stop.__name__):
            run(1)
        assert_matches_sql(run(2), statement, data_dir)

    in_threads(check)


def enqueue_errors(session, folder, *times):
    """Add one error at each of ``times`` to the queue, and return the queue as a stream."""
    rows = [
        {
            "queue_id": int(parse_utc(time).timestamp()),
            "published_at": parse_utc(time),
            "service_name": "sync",
            "payload": payload(timestamp=parse_utc(time).isoformat()),
        }
        for time in times
    ]
    write_rows(
        Path(get_table_path(folder, *LOG), f"{rows[0]['queue_id']}.parquet"), *LOG, rows
    )
    return stream_table(session, folder, *LOG)


def test_an_open_incident_grows_and_a_late_error_joins_two(session, tmp_path):
    def incidents(*times):
        found = services.maintain_incidents(
            enqueue_errors(session, tmp_path, *times), f"{tmp_path}/job"
        )
        return [
            (f"{start:%H:%M}", n)
            for start, n in collect_sorted_tuples(found, "started_at", "errors")
        ]

    assert incidents("05 08:00", "05 10:00") == [("08:00", 1), ("10:00", 1)]
    assert incidents("05 10:10", "05 10:30") == [
        ("08:00", 1),
        ("10:00", 2),
        ("10:30", 1),
    ]
    assert incidents("05 10:20") == [("08:00", 1), ("10:00", 4)]
    assert Table(session, f"{tmp_path}/job/table").head.rows == 2


def test_the_cooldown_lasts_across_a_restart(session, tmp_path):
    def fired(*times):
        queue = enqueue_errors(session, tmp_path, *times)
        found = services.maintain_fired_alerts(queue, f"{tmp_path}/job")
        return [
            (f"{time:%H:%M}", n)
            for time, n in collect_sorted_tuples(found, "published_at", "suppressed")
        ]

    assert fired("05 08:00", "05 10:00", "05 10:05") == [("08:00", 0), ("10:00", 1)]
    assert fired("05 10:29", "05 10:30") == [("08:00", 0), ("10:00", 2), ("10:30", 0)]


def test_digests_are_bounded_and_delivered_again_after_a_failure(
    session, data_dir, tmp_path
):
    def run(send):
        return alerts.run_alerts(
            stream_table(session, data_dir, *LOG), str(tmp_path), deliver=send
        )

    with pytest.raises(StreamingQueryException, match=Stop.__name__):
        run(stop)
    sent = []
    tables = run(lambda digests: sent.extend(records(digests)))
    assert sorted((d["digest_id"],) for d in sent) == collect_sorted_tuples(
        tables.outbox.read(), "digest_id"
    )
    assert len({digest["digest_id"] for digest in sent}) == len(sent)
    for digest in sent:
        assert 1 <= len(digest["lines"]) <= 100 and digest["subject"].endswith(
            ">= WARNING"
        )
        assert all(
            line["text_payload"] in digest["body_text"] for line in digest["lines"]
        )
    handled = [line for digest in sent for line in digest["lines"]]
    handled += records(tables.dead_letters.read())
    assert Counter(row["queue_id"] for row in handled) == Counter(
        row["queue_id"] for row in stored_rows(data_dir, *LOG)
    )

    before = get_file_mtimes(tmp_path / "outbox")
    run(stop)
    assert get_file_mtimes(tmp_path / "outbox") == before


def test_the_ready_made_alert_run_lists_every_line(session, data_dir):
    lines = alerts.log_alert_run(session, data_dir)
    assert_matches_sql(lines.drop("digest_id", "subject"), LOG_NORMALIZE, data_dir)


def test_batches_are_bounded_by_their_bytes(session, data_dir, tmp_path):
    (tmp_path / "queue").mkdir()
    for number in range(4):
        copy = shutil.copyfile(
            get_table_path(data_dir, *LOG), tmp_path / "queue" / f"{number}.parquet"
        )
    stream = stream_files(
        session, f"{tmp_path}/queue", SCHEMAS[LOG[0]], 2 * copy.stat().st_size
    )
    append_stream(stream, f"{tmp_path}/job", None)
    assert len(Table(session, f"{tmp_path}/job/table").head.parts) == 2


def test_a_file_that_turns_up_with_an_old_date_is_still_read(session, tmp_path):
    append_stream(
        enqueue_errors(session, tmp_path, "05 10:00"), f"{tmp_path}/job", None
    )
    queue = enqueue_errors(session, tmp_path, "05 11:00")
    os.utime(max(Path(get_table_path(tmp_path, *LOG)).iterdir()), (1e9, 1e9))
    assert append_stream(queue, f"{tmp_path}/job", None).count() == 2


@pytest.mark.parametrize(
    ("bytes_per_core", "batches"), [(runner.BATCH_BYTES_PER_CORE, 3), (1, 6)]
)
def test_a_share_of_a_table_never_exceeds_the_byte_limit(
    session, data_dir, tmp_path, monkeypatch, bytes_per_core, batches
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", bytes_per_core)
    queue = Path(get_table_path(tmp_path, *LOG))
    queue.mkdir()
    for number in range(6):
        shutil.copyfile(get_table_path(data_dir, *LOG), queue / f"{number}.parquet")
    append_stream(
        stream_in_batches(session, tmp_path, *LOG, 3), f"{tmp_path}/job", None
    )
    assert len(Table(session, f"{tmp_path}/job/table").head.parts) == batches


def test_batches_use_the_sessions_partitions(spark, tmp_path):
    setting, seen = "spark.sql.shuffle.partitions", []
    queue = enqueue_errors(
        create_isolated_session(spark, {setting: "2000"}), tmp_path, "05 10:00"
    )

    def note_partitions(batch, label):
        seen.append(batch.sparkSession.conf.get(setting))

    runner.run_stream(queue, f"{tmp_path}/job", note_partitions, None)
    assert seen == ["2000"]


def test_repeats_are_dropped_without_python(session, tmp_path, capsys):
    deduplicate_stream(
        enqueue_errors(session, tmp_path, "05 10:00"), ["queue_id"]
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        services.maintain_incidents,
        services.maintain_fired_alerts,
        services.maintain_gaps,
    ],
)
def test_one_new_row_reads_no_more_after_a_tenfold_history(session, tmp_path, job):
    def rows_read(days):
        folder = tmp_path / str(days)
        past = (
            parse_utc("30 20:00") - timedelta(n, hours=h)
            for n in range(days)
            for h in (0, 1, 2)
        )
        job(
            enqueue_errors(session, folder, *(time.isoformat() for time in past)),
            f"{folder}/job",
        )
        queue = enqueue_errors(session, folder, "30 20:05")
        return sum(
            rows
            for _, rows in capture_scans(session, lambda: job(queue, f"{folder}/job"))
        )

    assert 0 < rows_read(30) <= rows_read(3)


def test_a_few_keys_read_a_few_buckets(spark):
    notes = BucketedDataset(spark.range(20 * ROWS_PER_BUCKET), ["id"])
    nearby = notes.holding(spark.range(7, 8))
    assert (7,) in collect_sorted_tuples(nearby)
    assert (
        sum(rows for _, rows in capture_scans(spark, nearby.collect))
        < 1.2 * ROWS_PER_BUCKET
    )
