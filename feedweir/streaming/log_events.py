"""Streaming jobs for deduplicated log events and their counts over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from feedweir.plans.logs.decode import (
    ERROR,
    EVENT_COLUMNS,
    WARNING,
    get_delivered_events,
)
from feedweir.storage.scratch import new_scratch_path
from feedweir.streaming.dedup import deduplicate_stream
from feedweir.streaming.runner import append_stream, stream_for_parsing, upsert_stream

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"


def maintain_events(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Append the first occurrence of each event, dropping redeliveries and duplicates."""
    return append_stream(
        deduplicate_stream(get_delivered_events(messages), EVENT_COLUMNS), root, every
    )


def maintain_window_counts(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert per-service event, warning and error counts (one-hour window, 15-minute slide)."""
    rank = col("severity_rank")
    required_cols = ["service_name", "event_ts", "severity_rank"]
    events = deduplicate_stream(get_delivered_events(messages), required_cols)
    counts = events.groupBy(
        "service_name", window("event_ts", WINDOW_LENGTH, WINDOW_STEP)
    ).agg(
        count("*").alias("event_count"),
        count_if(rank == WARNING).alias("warnings"),
        count_if(rank >= ERROR).alias("errors"),
        F.max(rank).alias("top_rank"),
    )
    window_start = col("window.start").alias("window_start")
    flattened = counts.select(
        "service_name", window_start, "event_count", "warnings", "errors", "top_rank"
    )
    return upsert_stream(flattened, root, ["service_name", "window_start"], every)


def stream_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into deduplicated events with normalized timestamps and severity ranks."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    return maintain_events(messages, new_scratch_path(spark, "log-events"))


def stream_log_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into one-hour sliding window counts that include late events."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    return maintain_window_counts(messages, new_scratch_path(spark, "window-counts"))
