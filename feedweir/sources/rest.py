"""Fetch paginated HTTP feeds from Spark tasks, emitting one row per attempt.

No attempts are filtered here: all are stored, and downstream jobs apply the retry policy.
Recomputing a task repeats its requests, so write the result to storage before reusing it.
"""

from __future__ import annotations

import http.client
import json
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice
from typing import Any
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.sources.responses import (
    BUSY_STATUSES,
    MAX_ATTEMPTS,
    NEXT_LINK_KEY,
    OK,
    UNAUTHORIZED,
)

# Serialize this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_JITTER_SECONDS = 3

_ROWS_PER_BATCH = 64
_ATTEMPT_SCHEMA = """
    page_link string, requested_at timestamp, http_status int, retry_after int, body_text string"""


@dataclass(frozen=True)
class Response:
    """The result of one HTTP request. ``status`` is None after a network error."""

    status: int | None
    body: str | None = None
    retry_after: int | None = None

    def json_object(self) -> dict[str, Any] | None:
        """Return the parsed body of a 200 response if it is a JSON object, otherwise None."""
        try:
            document = (
                json.loads(self.body) if self.status == OK and self.body else None
            )
        except (ValueError, RecursionError):
            return None
        return document if isinstance(document, dict) else None


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a GET request. The headers contain the token, so they are not forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            retry_after = response.headers.get("Retry-After", "").strip()
            body = response.read().decode("utf-8", errors="replace")
            return Response(
                response.status,
                body,
                int(retry_after) if retry_after.isdecimal() else None,
            )
    except (OSError, http.client.HTTPException):
        return Response(None)


@dataclass(frozen=True)
class FeedConfig:
    """Client settings for a feed. ``requests_per_second`` is shared across all ``connections``.

    A 401 usually means an invalid token, so a connection that receives one stops sending requests.
    Disable ``stop_if_unauthorized`` for feeds that return 401 for individual pages.
    """

    token: str = field(repr=False)
    connections: int = 4
    requests_per_second: float = 2.0
    timeout_seconds: float = 30.0
    stop_if_unauthorized: bool = True
    transport: Callable[[str, Mapping[str, str], float], Response] = http_get
    sleep: Callable[[float], None] = time.sleep


class _Connection:
    """A per-task HTTP client, throttled to its share of the rate limit."""

    def __init__(self, feed: FeedConfig) -> None:
        self._feed = feed
        self._headers = {
            "Authorization": f"Bearer {feed.token}",
            "Accept": "application/json",
        }
        self._free_at = time.monotonic()

    def attempts(
        self, url: str, is_final: Callable[[Response], bool]
    ) -> Iterator[tuple[datetime, Response]]:
        """Retry ``url`` until a final response or the attempt limit, backing off when busy."""
        feed = self._feed
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if (wait_seconds := self._free_at - time.monotonic()) > 0:
                feed.sleep(wait_seconds)
            self._free_at = (
                time.monotonic() + feed.connections / feed.requests_per_second
            )
            requested_at = datetime.now(UTC)
            response = feed.transport(url, self._headers, feed.timeout_seconds)
            yield requested_at, response
            if is_final(response):
                return
            if response.status in BUSY_STATUSES and attempt < MAX_ATTEMPTS:
                backoff = random.uniform(0, MAX_JITTER_SECONDS) + 2 ** (attempt - 1)
                feed.sleep(
                    backoff if response.retry_after is None else response.retry_after
                )


_Attempts = Iterator[tuple[str | None, datetime, Response]]


def _fetch_page(connection: _Connection, url: str) -> _Attempts:
    def is_final(response: Response) -> bool:
        return response.status == UNAUTHORIZED or response.json_object() is not None

    for requested_at, response in connection.attempts(url, is_final):
        yield None, requested_at, response


def _walk_cursor(connection: _Connection, first_url: str) -> _Attempts:
    def is_final(response: Response) -> bool:
        return response.status not in (None, *BUSY_STATUSES)

    link, url, visited_links = None, first_url, set()
    # Following a cross-origin link would leak the token, so stop and leave the pull incomplete.
    while link not in visited_links and urlsplit(url)[:2] == urlsplit(first_url)[:2]:
        visited_links.add(link)
        for requested_at, response in connection.attempts(url, is_final):
            yield link, requested_at, response
        link = (response.json_object() or {}).get(NEXT_LINK_KEY)
        if not isinstance(link, str):
            return
        url = urljoin(url, link)


def _fetch(
    requests: DataFrame,
    feed: FeedConfig,
    fetch_url: Callable[[_Connection, str], _Attempts],
) -> DataFrame:
    attempt_fields = StructType.fromDDL(_ATTEMPT_SCHEMA)
    schema = StructType([*requests.drop("url").schema, *attempt_fields])
    arrow_schema = to_arrow_schema(schema)
    field_names = attempt_fields.names

    def iter_attempt_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, Any]]:
        connection = _Connection(feed)
        for request in (row for batch in batches for row in batch.to_pylist()):
            for link, requested_at, response in fetch_url(connection, request["url"]):
                values = (
                    link,
                    requested_at,
                    response.status,
                    response.retry_after,
                    response.body,
                )
                yield {**request, **dict(zip(field_names, values, strict=True))}
                if response.status == UNAUTHORIZED and feed.stop_if_unauthorized:
                    return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_attempt_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned_requests = requests.repartition(feed.connections).sortWithinPartitions(
        "url"
    )
    return partitioned_requests.mapInArrow(fetch_partition, schema)


def fetch_pages(requests: DataFrame, feed: FeedConfig) -> DataFrame:
    """Fetch each row's ``url``, retrying until a JSON object, a 401 or the attempt limit.

    Returns one row per attempt, in request order, with the other input columns plus
    ``requested_at``, ``http_status``, ``retry_after`` and ``body_text``.
    """
    return _fetch(requests, feed, _fetch_page).drop("page_link")


def fetch_cursors(requests: DataFrame, feed: FeedConfig) -> DataFrame:
    """Follow cursor pagination from each row's ``url`` until the last page, a failure or a cycle.

    Like :func:`fetch_pages`, plus ``page_link``, which is null for the first page. A cursor is
    sequential, so parallelism comes from giving each row its own slice of the feed.
    """
    return _fetch(requests, feed, _walk_cursor)
