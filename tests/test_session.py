"""Test that jobs restore the caller's session state and propagate errors from concurrent writes."""

from __future__ import annotations

import time

import pytest

from feedweir.session import run_concurrently, temporary_settings, get_unset_defaults
from feedweir.streaming.listings import stream_note_state
from tests.support import Stop, create_isolated_session, stop


def test_settings_are_restored_after_error(spark):
    session = create_isolated_session(spark, {"chosen": "by the caller"})
    assert get_unset_defaults(session, {"chosen": "a", "open": "b"}) == {"open": "b"}
    with pytest.raises(Stop), temporary_settings(session, {"chosen": "a", "open": "b"}):
        assert session.conf.get("chosen") == "a"
        stop()
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == (
        "by the caller",
        None,
    )


def test_stream_restores_settings_and_leaves_no_active_queries(spark, tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    stream_note_state(session, tables())
    assert session.conf.getAll == original_conf and not session.streams.active


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("owner")
    )
    assert results == [3, "nightly"]


def test_concurrent_actions_complete_before_error_is_raised(spark):
    completed = []
    with pytest.raises(Stop):
        run_concurrently(spark, stop, lambda: completed.append(time.sleep(0.2)))
    assert completed
