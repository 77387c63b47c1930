"""Streaming jobs that update listings and notes incrementally instead of in a daily batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from feedweir.functions.dates import to_micros, micros_between, whole_minutes_between
from feedweir.functions.text import has_text
from feedweir.operators.asof import join_as_of
from feedweir.operators.ranking import last_per_key
from feedweir.operators.skew import Lookup, join_lookups
from feedweir.operators.validation import (
    is_valid,
    filter_valid_rows,
    clear_valid_raw_text,
)
from feedweir.plans.listings.ingest import is_target_system, is_pending
from feedweir.plans.listings.schema import (
    LISTING,
    NOTES,
    LISTING_KEY,
    PHONE,
    has_listing_key,
    read_notes,
)
from feedweir.plans.listings.sync import CurrentNotes, is_opted_out, apply_notes
from feedweir.plans.listings.validation import explode_listing_errors
from feedweir.storage.buckets import BucketedDataset
from feedweir.storage.scratch import cached, truncate_lineage, new_scratch_path
from feedweir.storage.table import DAY_COL, DELETED_COL, KeyedTable, Table, day_number
from feedweir.streaming.runner import (
    run_stream,
    stream_for_parsing,
    stream_table,
    upsert_stream,
)

CONTACT_WINDOW = timedelta(hours=72)

_CALLABLE_SCHEMA = """
    record_id bigint, listing_key string, list_agent_direct_phone string, unparsed_address string,
    list_price double, already_called string, send_email string, notes string"""
_CONTACT_SCHEMA = """
    home_id bigint, ingestion_ts timestamp, note_id bigint, called_at timestamp,
    wait_minutes bigint"""


def maintain_note_state(
    notes: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert each listing's latest note, first note timestamp and note count."""
    keyed_notes = notes.dropna(subset=list(LISTING_KEY)).select(
        *LISTING_KEY, "note_id", "ts_job", *NOTES
    )
    state = last_per_key(
        keyed_notes,
        LISTING_KEY,
        ["ts_job", "note_id"],
        first_noted=F.min("ts_job"),
        note_rows=count("*"),
    )
    return upsert_stream(state, root, LISTING_KEY, every)


def maintain_pending_listings(
    feed: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert listings whose latest version is pending and valid, and delete all others.

    The state store also retains the latest version of deleted listings, so an older pending
    version that arrives late cannot reinsert them. Only the latest version per key is parsed.
    """
    version_cols = ["modification_ts", "record_id"]
    pending_json = when(is_pending(), col("raw_json")).alias("raw_json")
    versions = feed.filter(is_target_system()).select(
        "listing_key", *version_cols, pending_json
    )
    latest_versions = LISTING.validate(
        last_per_key(versions, ["listing_key"], version_cols)
    )
    listing_cols = ("listing_key", "record_id", "modification_ts", *LISTING.columns)
    changes = latest_versions.select(*listing_cols, (~is_valid()).alias(DELETED_COL))
    return upsert_stream(changes, root, ["listing_key"], every)


def maintain_callable_listings(
    feed: DataFrame, history: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Append valid pending listings that are not opted out of calls, and quarantine invalid ones.

    ``history`` is a static DataFrame of notes, reduced to the latest notes once at job start. Each
    micro-batch reads only the buckets that contain its agents and listings.
    """
    spark = feed.sparkSession
    latest_notes = CurrentNotes.of(history)
    by_agent = BucketedDataset(latest_notes.by_agent, [PHONE])
    by_listing = BucketedDataset(latest_notes.by_listing, LISTING_KEY)
    callable_listings = Table(spark, f"{root}/table").create_if_absent(_CALLABLE_SCHEMA)
    quarantine = Table(spark, f"{root}/quarantine")
    null_note_cols = dict.fromkeys(NOTES, lit(None).cast("string"))

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as records:
            quarantine.append_batch(explode_listing_errors(records), batch_label)
            listings = filter_valid_rows(records).select(
                "record_id", "listing_key", *LISTING_KEY, "list_price"
            )
            notes = CurrentNotes(
                by_agent.holding(listings), by_listing.holding(listings)
            )
            with_notes = apply_notes(
                notes.attach_to(listings.withColumns(null_note_cols), "record_id")
            )
            callable_listings.append_batch(
                with_notes.filter(~is_opted_out()), batch_label
            )

    run_stream(
        clear_valid_raw_text(LISTING.validate(feed.filter(is_pending()))),
        root,
        write_batch,
        every,
    )
    return callable_listings.read()


def first_contacts(arrivals: DataFrame) -> DataFrame:
    """Return each listing in ``arrivals`` with its first call in the next 72 hours, if any."""
    matched = join_as_of(
        arrivals.filter(isnotnull("home_id")).drop("note_id"),
        arrivals.filter(isnotnull("note_id")).drop("home_id"),
        LISTING_KEY,
        row_order=("time", "home_id"),
        fact_order=("time", "note_id"),
        name="call",
        direction="forward",
    )
    call = when(
        micros_between("time", "call.time") <= to_micros(CONTACT_WINDOW), col("call")
    )
    return matched.select(
        "home_id",
        col("time").alias("ingestion_ts"),
        call["note_id"].alias("note_id"),
        call["time"].alias("called_at"),
        whole_minutes_between("time", call["time"]).alias("wait_minutes"),
    )


def _recompute_first_contacts(arrivals: Table) -> DataFrame:
    """Recompute first contacts for listings that the latest micro-batch may have affected."""
    metrics = arrivals.head.metrics
    min_micros, max_micros = (
        lit(metrics[name]).cast("long") for name in ("first", "last")
    )
    window_micros = to_micros(CONTACT_WINDOW)
    bounds = [
        timestamp_micros(bound)
        for bound in (min_micros - window_micros, max_micros + window_micros)
    ]
    in_range = col("time").between(*bounds) & col(DAY_COL).between(
        *map(day_number, bounds)
    )
    affected_keys = Lookup(
        arrivals.read_last_write().groupBy(*LISTING_KEY).count(), LISTING_KEY
    )
    candidates = join_lookups(
        arrivals.read().filter(in_range), ["home_id", "note_id"], touched=affected_keys
    )
    contacts = first_contacts(
        truncate_lineage(candidates.filter(isnotnull("touched")).drop("touched"))
    )
    return contacts.filter(col("ingestion_ts") <= timestamp_micros(max_micros))


def maintain_first_contacts(
    homes: DataFrame, notes: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert each incoming listing with the first note that records a call within three days.

    Both streams are buffered in a table for matching. A stream-stream join would also buffer them,
    but would emit every matching call for every row of a listing.
    """
    listing_events = homes.select(
        *LISTING_KEY, col("ingestion_ts").alias("time"), "home_id"
    )
    calls = notes.filter(has_text("already_called"))
    call_events = calls.select(*LISTING_KEY, col("ts_job").alias("time"), "note_id")
    events = listing_events.unionByName(call_events, allowMissingColumns=True)
    arrivals = Table(homes.sparkSession, f"{root}/arrivals")
    contacts = KeyedTable(
        homes.sparkSession, f"{root}/table", ["home_id"], _CONTACT_SCHEMA
    )
    event_micros = unix_micros("time")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with_day = batch_df.withColumn(DAY_COL, day_number("time"))
        arrivals.append_batch(
            with_day, batch_label, first=F.min(event_micros), last=F.max(event_micros)
        )
        if contacts.is_new:
            contacts.apply(first_contacts(arrivals.read()), batch_label)
        elif not contacts.table.is_replay(batch_label):
            contacts.apply(_recompute_first_contacts(arrivals), batch_label)

    run_stream(
        events.filter(has_listing_key() & isnotnull("time")), root, write_batch, every
    )
    return contacts.read()


def stream_note_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the note history into a table of the latest note per listing."""
    notes = stream_table(spark, data_dir, "note_history")
    return maintain_note_state(notes, new_scratch_path(spark, "note-state"))


def stream_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a table of currently pending listings."""
    feed = stream_for_parsing(spark, data_dir, "listing_feed")
    return maintain_pending_listings(feed, new_scratch_path(spark, "pending-listings"))


def stream_callable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a table of pending listings that are eligible for calls."""
    feed = stream_for_parsing(spark, data_dir, "listing_feed")
    history = read_notes(spark, data_dir)
    return maintain_callable_listings(
        feed, history, new_scratch_path(spark, "callable-listings")
    )


def stream_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream listings and notes to find which listings are called within three days."""
    homes, notes = (
        stream_table(spark, data_dir, name) for name in ("sold_homes", "note_history")
    )
    return maintain_first_contacts(
        homes, notes, new_scratch_path(spark, "first-contacts")
    )
