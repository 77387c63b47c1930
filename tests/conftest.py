"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedweir.operators.skew import HOT_KEY_ROWS
from feedweir.session import build_session, temporary_settings
from tests.support import NO_COALESCE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "feedweir-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["plain", "split"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with default settings, and once with a hot-key threshold of three rows."""
    settings = (
        {HOT_KEY_ROWS: "3", **NO_COALESCE_CONF} if request.param == "split" else {}
    )
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes rows by table name to a data directory; other tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture(scope="session")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future[None]]]]:
    pool = ThreadPoolExecutor(max_workers=5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_threads(
    request: pytest.FixtureRequest,
    started_cases: tuple[ThreadPoolExecutor, dict[str, Future[None]]],
) -> Callable[[Callable[..., None]], None]:
    """Run a check concurrently for all selected cases of this test, and wait for the current one.

    Small queries are dominated by single-threaded planning. Each check must use its own session.
    """
    (pool, futures), current_item = started_cases, request.node

    def run(check: Callable[..., None]) -> None:
        if current_item.nodeid not in futures:
            for item in request.session.items:
                if item.function is current_item.function:
                    futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        futures[current_item.nodeid].result()

    return run
