"""Test that each query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from feedweir.catalog import discover_queries
from feedweir.operators.skew import HOT_KEY_ROWS
from feedweir.plans.feeds import sql as feed_sql
from feedweir.plans.listings import sql as listing_sql
from feedweir.plans.logs import sql as log_sql
from feedweir.plans.movies import sql as movie_sql
from feedweir.streaming import sql as stream_sql
from tests.support import (
    NO_COALESCE_CONF,
    assert_matches_sql,
    create_isolated_session,
    write_tables,
)
from tests.unruly import write_edge_case_tables

QUERIES = discover_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (movie_sql, listing_sql, log_sql, feed_sql, stream_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}

# The edge-case dataset also runs with a large UTC offset, shuffle joins only and hot-key splitting.
CONF_BY_DATASET = {
    "sample": {},
    "unruly": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS: "20",
        **NO_COALESCE_CONF,
    },
    "empty": {"spark.sql.shuffle.partitions": "1"},
}


@pytest.fixture(scope="module")
def folders(spark, test_data, tmp_path_factory):
    return {
        "sample": str(test_data / "sf0.01"),
        "unruly": write_edge_case_tables(
            test_data / "sf0.01", tmp_path_factory.mktemp("unruly")
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("data", CONF_BY_DATASET)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folders, in_threads, name, data):
    def check_query(name, data):
        session = create_isolated_session(spark, CONF_BY_DATASET[data])
        assert_matches_sql(
            QUERIES[name](session, folders[data]), STATEMENTS[name], folders[data]
        )

    in_threads(check_query)
