"""Run the jobs and queries from a shell or a scheduler.

Each job prints a single-line JSON report and exits with status 1 if anything needs attention.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.catalog import discover_queries
from feedweir.functions.dates import as_utc
from feedweir.operators.checks import FAIL
from feedweir.plans.feeds import fetch
from feedweir.plans.listings.call_list import (
    CALLERS_HEADER,
    SHEET_COLUMNS,
    CallListStore,
    run_call_list,
)
from feedweir.plans.listings.cursor import (
    IncompletePullsError,
    PullStore,
    to_change_feed,
    ingest_pulls,
    filter_pulls_by_day,
)
from feedweir.plans.listings.schema import read_notes
from feedweir.plans.movies.backfill import backfill_gold
from feedweir.plans.movies.bronze import get_latest_fetches, read_bronze
from feedweir.plans.movies.medallion import (
    CHECKED,
    FETCH_FAILED,
    recover_failed_days,
    run_medallion,
)
from feedweir.plans.movies.schema import MovieLake
from feedweir.session import build_session
from feedweir.sources.rest import FeedConfig
from feedweir.sources.tables import read_table
from feedweir.streaming import alerts, gold, listings, log_events, services
from feedweir.streaming.runner import stream_table

Arguments = argparse.Namespace

# Maps each stream name to its job function and source tables.
STREAMS = {
    "dead-letters": (alerts.maintain_dead_letters, "log_messages"),
    "events": (log_events.maintain_events, "log_messages"),
    "window-counts": (log_events.maintain_window_counts, "log_messages"),
    "incidents": (services.maintain_incidents, "log_messages"),
    "fired-alerts": (services.maintain_fired_alerts, "log_messages"),
    "gaps": (services.maintain_gaps, "log_messages"),
    "gold": (gold.maintain_gold, "movie_snapshots"),
    "note-state": (listings.maintain_note_state, "note_history"),
    "pending-listings": (listings.maintain_pending_listings, "listing_feed"),
    "callable-listings": (listings.maintain_callable_listings, "listing_feed"),
    "first-contacts": (listings.maintain_first_contacts, "sold_homes", "note_history"),
}


def _print_report(report: object, *, needs_attention: bool = False) -> int:
    print(json.dumps(report, default=str))
    return int(needs_attention)


def _feed(args: Arguments) -> FeedConfig:
    token = os.environ.get(args.token_variable)
    if not token:
        raise SystemExit(
            f"the environment variable {args.token_variable} holds no token"
        )
    return FeedConfig(token, args.connections, args.requests_per_second)


def _fetch_movies(spark: SparkSession, args: Arguments) -> int:
    """Fetch the first pages of the movie feed into movie_pages."""
    requests = fetch.build_movie_page_requests(
        spark, args.url, args.run_time.date(), args.pages
    )
    report = fetch.fetch_movie_pages(requests, _feed(args), args.data_dir)
    return _print_report(asdict(report), needs_attention=report.failed > 0)


def _fetch_listings(spark: SparkSession, args: Arguments) -> int:
    """Fetch the pending listings changed since yesterday into listing_pages."""
    first_id = fetch.get_next_id(spark, args.data_dir, "listing_pages", "pull_id")
    requests = fetch.build_listing_slice_requests(
        spark, args.url, args.run_time, args.slices, first_id
    )
    report = fetch.fetch_listing_pulls(requests, _feed(args), args.data_dir)
    return _print_report(asdict(report), needs_attention=report.failed > 0)


def _run_movies(spark: SparkSession, args: Arguments) -> int:
    """Process new runs in movie_pages through bronze, silver, gold, marts and quality checks."""
    pages_df = get_latest_fetches(
        fetch.read_attempts(spark, args.data_dir, "movie_pages")
    )
    lake = MovieLake.under(args.root)
    runs = run_medallion(
        pages_df, lake, imported_gold=args.imported_gold, redo=args.redo
    )
    latest_run = runs[max(runs)] if runs else {}
    passed = latest_run.get("status") == CHECKED and latest_run["checks"] != FAIL
    return _print_report(
        {str(run): runs[run] for run in sorted(runs)}, needs_attention=not passed
    )


def _refetch_movies(spark: SparkSession, args: Arguments) -> int:
    """Retry every failed daily fetch and merge the late-arriving data into gold."""

    def fetch_days(days: Sequence[date]) -> DataFrame:
        for day in days:
            requests = fetch.build_movie_page_requests(spark, args.url, day, args.pages)
            fetch.fetch_movie_pages(requests, _feed(args), args.data_dir)
        return fetch.read_attempts(spark, args.data_dir, "movie_pages")

    runs = recover_failed_days(spark, MovieLake.under(args.root), fetch_days)
    failed_runs = sorted(run for run in runs if runs[run]["status"] == FETCH_FAILED)
    return _print_report(
        {"still_failing": failed_runs}, needs_attention=bool(failed_runs)
    )


def _backfill_movies(spark: SparkSession, args: Arguments) -> int:
    """Rebuild gold from archived bronze files."""
    runs = backfill_gold(
        read_bronze(spark, args.bronze, args.layout), MovieLake.under(args.root)
    )
    return _print_report([run.asDict() for run in runs.collect()])


def _load_listings(spark: SparkSession, args: Arguments) -> int:
    """Ingest listings from new pulls in listing_pages."""
    attempts_df = read_table(spark, args.data_dir, "listing_pages")
    failed_count = ingest_pulls(attempts_df, PullStore.under(spark, args.root))
    return _print_report(
        {"failed_pulls": failed_count}, needs_attention=failed_count > 0
    )


def _publish_call_list(spark: SparkSession, args: Arguments) -> int:
    """Save the worksheet's notes, ingest listings, sync, and publish the call list."""
    store = CallListStore.under(args.root, args.imported_homes, args.imported_notes)
    feed = read_table(spark, args.data_dir, args.source)
    if args.source == "listing_pages":
        try:
            feed = to_change_feed(
                filter_pulls_by_day(feed, args.run_time, args.since), args.run_time
            )
        except IncompletePullsError as exc:
            return _print_report({"broken_pulls": exc.counts}, needs_attention=True)
    header = CALLERS_HEADER if args.callers_header else SHEET_COLUMNS
    report = run_call_list(feed, store, args.run_time, header)
    return _print_report(asdict(report), needs_attention=report.listings.failed)


def _process_alerts(spark: SparkSession, args: Arguments) -> int:
    """Process log_messages into the outbox and dead-letter tables."""
    messages_df = stream_table(spark, args.data_dir, "log_messages")
    tables = alerts.run_alerts(
        messages_df, args.root, run_no=args.run_no, every=args.every
    )
    return _print_report(
        {name: sum(table.head.parts.values()) for name, table in vars(tables).items()}
    )


def _run_stream(spark: SparkSession, args: Arguments) -> int:
    """Run a streaming job to update its output table in ROOT/table."""
    job, *source_tables = STREAMS[args.name]
    inputs = [stream_table(spark, args.data_dir, table) for table in source_tables]
    if job is listings.maintain_callable_listings:
        inputs.append(read_notes(spark, args.data_dir))
    return _print_report({"rows": job(*inputs, args.root, args.every).count()})


def _run_query(spark: SparkSession, args: Arguments) -> int:
    """Show a built-in query's first rows, or write the full result to a new Parquet directory."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"there is no query {args.name}; 'feedweir list' names them all"
        )
    accepts_run_time = "run_time" in inspect.signature(query).parameters
    df = query(
        spark,
        args.data_dir,
        **({"run_time": args.run_time} if accepts_run_time else {}),
    )
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show()
    return 0


def _list_queries() -> int:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parse_utc_datetime(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    data, root, run_time, api, trigger = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    root.add_argument(
        "--root", required=True, help="the folder that the job owns and writes to"
    )
    run_time.add_argument(
        "--run-time",
        type=_parse_utc_datetime,
        default=datetime.now(UTC),
        help="default: now",
    )
    api.add_argument(
        "--url", required=True, help="the endpoint, without a query string"
    )
    api.add_argument(
        "--token-variable", required=True, help="the variable that holds the token"
    )
    api.add_argument("--connections", type=int, default=FeedConfig.connections)
    api.add_argument(
        "--requests-per-second", type=float, default=FeedConfig.requests_per_second
    )
    trigger.add_argument(
        "--every", help="keep running, with a batch this often, e.g. '1 minute'"
    )

    parser = argparse.ArgumentParser(prog="feedweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        run: Callable[[SparkSession, Arguments], int],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    fetch_movies = add_command("fetch-movies", _fetch_movies, data, run_time, api)
    for subparser in (
        fetch_movies,
        add_command("refetch-movies", _refetch_movies, data, root, api),
    ):
        subparser.add_argument("--pages", type=int, default=3)
    fetch_listings = add_command("fetch-listings", _fetch_listings, data, run_time, api)
    fetch_listings.add_argument(
        "--slices", type=int, default=1, help="periods fetched in parallel"
    )
    movies = add_command("movies", _run_movies, data, root)
    movies.add_argument(
        "--imported-gold", help="Parquet rows that a new gold table starts with"
    )
    movies.add_argument(
        "--redo", type=date.fromisoformat, nargs="*", default=[], metavar="DATE"
    )
    backfill = add_command("movie-backfill", _backfill_movies, root)
    backfill.add_argument(
        "--bronze", required=True, help="a folder of run_date=... folders"
    )
    backfill.add_argument(
        "--layout", choices=("snapshot", "lines", "arrays"), default="snapshot"
    )
    add_command("pulls", _load_listings, data, root)
    call_list = add_command("call-list", _publish_call_list, data, root, run_time)
    sources = ("listing_feed", "listing_pages")
    call_list.add_argument(
        "--source", choices=sources, default=sources[0], help="the input table"
    )
    call_list.add_argument(
        "--since",
        type=_parse_utc_datetime,
        help="take the pulls that ended from then on",
    )
    call_list.add_argument(
        "--callers-header", action="store_true", help="publish the feed's names"
    )
    call_list.add_argument(
        "--imported-homes", help="Parquet rows to start the listing table with"
    )
    call_list.add_argument(
        "--imported-notes", help="Parquet rows to start the notes history with"
    )
    alerting = add_command("alerts", _process_alerts, data, root, trigger)
    alerting.add_argument(
        "--run-no", type=int, default=1, help="marks the rows of this run"
    )
    stream = add_command("stream", _run_stream, data, root, trigger)
    stream.add_argument("name", choices=STREAMS)
    query = add_command("query", _run_query, data, run_time)
    query.add_argument("name")
    query.add_argument("--out", help="a folder that does not exist yet")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedweir").setLevel(logging.INFO)
    return args.run(build_session(f"feedweir {args.command}"), args)
