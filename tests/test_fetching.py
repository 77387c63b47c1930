"""Tests for the HTTP readers using mocked responses. The token and hosts are fake."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date
from itertools import pairwise
from urllib.parse import unquote

import pytest

from feedweir import cli
from feedweir.plans.feeds import fetch
from feedweir.plans.listings.cursor import listing_cursor_walk
from feedweir.plans.movies.bronze import movie_fetch_outcomes
from feedweir.sources.rest import FeedConfig, Response, fetch_pages, http_get
from tests.support import parse_utc, create_df, stored_rows, collect_sorted_tuples

TOKEN = "made-up-token"
HOST = "https://feed.example"
PAGE = Response(200, '{"results": [{"id": 1}, {"id": 2}]}')


def make_mock_feed(responses, **options):
    """Build a feed config whose transport returns queued responses keyed by URL suffix."""

    def transport(url, headers, timeout):
        assert headers["Authorization"] == f"Bearer {TOKEN}" and timeout > 0
        return next(
            queue for suffix, queue in responses.items() if url.endswith(suffix)
        ).pop(0)

    return FeedConfig(
        TOKEN, transport=transport, **{"sleep": lambda seconds: None, **options}
    )


def test_page_retries_match_fetch_outcome_policy(spark, tmp_path):
    responses = {
        "page=1": [PAGE],
        "page=2": [Response(None), Response(200, '{"results": ['), PAGE],
        "page=3": [Response(429, retry_after=7), Response(503), Response(500)],
        "page=4": [Response(404)] * 3,
        "page=5": [Response(401)],
    }
    for day in (1, 2):
        requests = fetch.build_movie_page_requests(
            spark, HOST, date(2024, 1, day), pages=5
        )
        report = fetch.fetch_movie_pages(
            requests, make_mock_feed(responses), str(tmp_path)
        )
        assert report == fetch.FetchReport(attempts=11, failed=2)
    outcomes = movie_fetch_outcomes(spark, str(tmp_path)).filter(
        "run_date = '2024-01-02'"
    )
    assert collect_sorted_tuples(outcomes.drop("run_date")) == [
        (1, "supplied", 1, 200, 2, 0),
        (2, "supplied", 3, 200, 2, 0),
        (3, "failed", 3, 500, 0, 9),
        (4, "skipped", 3, 404, 0, 0),
        (5, "failed", 1, 401, 0, 0),
    ]
    assert (
        len({row["response_id"] for row in stored_rows(tmp_path, "movie_pages")}) == 22
    )


def test_invalid_token_stops_each_connection_after_one_request(spark):
    feed = FeedConfig(TOKEN, connections=3, transport=lambda *_: Response(401))
    requests = fetch.build_movie_page_requests(spark, HOST, date(2024, 1, 1), pages=200)
    assert fetch_pages(requests, feed).count() == 3


@pytest.mark.parametrize("recovery", ["redo", "refetch"])
def test_failed_day_can_be_refetched(spark, tmp_path, monkeypatch, capsys, recovery):
    def run_cli(*args, response=None):
        monkeypatch.setattr(
            cli, "_feed", lambda _: make_mock_feed({"page=1": [response] * 3})
        )
        exit_code = cli.main([*args, "--data-dir", str(tmp_path)])
        return exit_code, json.loads(capsys.readouterr().out)

    page = Response(200, '{"results": [{"id": 1, "release_date": "2020-01-01"}]}')
    feed_args = ("--url", HOST, "--token-variable", "FEED_TOKEN", "--pages", "1")
    day = "2024-01-05"
    root_args = ("--root", f"{tmp_path}/lake")
    fetch_args = ("fetch-movies", *feed_args, "--run-time", day)
    assert run_cli(*fetch_args, response=Response(503)) == (
        1,
        {"attempts": 3, "failed": 1},
    )
    assert run_cli("movies", *root_args)[1][day]["status"] == "fetch_failed"
    if recovery == "redo":
        assert run_cli(*fetch_args, response=page) == (0, {"attempts": 1, "failed": 0})
        run_cli("movies", *root_args, "--redo", day)
    else:
        refetch_args = ("refetch-movies", *feed_args, *root_args)
        assert run_cli(*refetch_args, response=Response(401)) == (
            1,
            {"still_failing": [day]},
        )
        assert run_cli(*refetch_args, response=page) == (0, {"still_failing": []})
    assert run_cli("movies", *root_args)[1][day]["status"] == "checked"


def test_cursor_pagination_stops_on_last_page_error_loop_or_external_host(
    spark, tmp_path
):
    def make_page(next_link=None):
        pagination = {"@odata.nextLink": next_link} if next_link else {}
        return Response(200, json.dumps({"value": [{}], **pagination}))

    responses = {
        **{
            "/1": [make_page(f"{HOST}/1b")],
            "/1b": [Response(502), make_page("1c")],
            "/1c": [make_page()],
        },
        **{"/2": [make_page(f"{HOST}/2b")], "/2b": [Response(404)]},
        **{"/3": [make_page(f"{HOST}/3b")], "/3b": [make_page(f"{HOST}/3b")]},
        "/4": [make_page("https://elsewhere.example/wants-the-token")],
    }
    requests = create_df(
        spark, [(n, f"{HOST}/{n}") for n in range(1, 5)], "pull_id long, url string"
    )
    fetch.fetch_listing_pulls(requests, make_mock_feed(responses), str(tmp_path))
    pulls = listing_cursor_walk(spark, str(tmp_path))
    assert collect_sorted_tuples(pulls, "pull_id", "outcome", "pages_read") == [
        (1, "complete", 3),
        (2, "failed", 1),
        (3, "loop", 2),
        (4, "missing", 1),
    ]


def test_retry_delay_uses_retry_after_or_backoff(spark, tmp_path):
    sleep_log = tmp_path / "pauses"

    def record_sleep(seconds):
        with open(sleep_log, "a") as file:
            print(seconds, file=file)

    responses = {"/1": [Response(429, retry_after=40), Response(503), Response(503)]}
    feed = make_mock_feed(
        responses, sleep=record_sleep, requests_per_second=float("inf")
    )
    fetch_pages(
        create_df(spark, [(1, f"{HOST}/1")], "n int, url string"), feed
    ).collect()
    retry_after_delay, backoff_delay = map(float, sleep_log.read_text().split())
    assert retry_after_delay == 40 and 2 <= backoff_delay <= 5


def test_connections_share_the_rate_limit(spark):
    feed = FeedConfig(
        TOKEN, connections=2, requests_per_second=20, transport=lambda *_: PAGE
    )
    attempts = fetch_pages(
        fetch.build_movie_page_requests(spark, HOST, date(2024, 1, 1), 12), feed
    )
    request_times = collect_sorted_tuples(
        attempts.selectExpr("spark_partition_id() AS task", "requested_at")
    )
    intervals = [
        (b[1] - a[1]).total_seconds()
        for a, b in pairwise(request_times)
        if a[0] == b[0]
    ]
    assert len(intervals) == 10 and min(intervals) > 0.09


def test_listing_slices_cover_window_since_yesterday_without_overlap(spark):
    requests = collect_sorted_tuples(
        fetch.build_listing_slice_requests(
            spark, HOST, parse_utc("31 12:00"), 2, first_pull_id=8
        )
    )
    prefix = (
        f"{HOST}?$filter=OriginatingSystemName eq 'mfrmls' and ModificationTimestamp ge"
    )
    midpoint = "2024-01-30T18:00:00Z"
    suffix = "and StandardStatus eq 'Pending'"
    assert [(pull_id, unquote(url)) for pull_id, url in requests] == [
        (
            8,
            f"{prefix} 2024-01-30T00:00:00Z and ModificationTimestamp lt {midpoint} {suffix}",
        ),
        (9, f"{prefix} {midpoint} {suffix}"),
    ]


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (TimeoutError(), Response(None)),
        (urllib.error.URLError("no route"), Response(None)),
        (
            urllib.error.HTTPError(
                HOST, 429, "", {"Retry-After": "3"}, io.BytesIO(b"slow down")
            ),
            Response(429, "slow down", 3),
        ),
    ],
)
def test_http_errors_are_converted_to_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        assert (
            request.unredirected_hdrs == {"Authorization": "x"} and not request.headers
        )
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get(HOST, {"Authorization": "x"}, 5) == expected


def test_feed_config_repr_omits_token():
    assert TOKEN not in repr(FeedConfig(TOKEN))
