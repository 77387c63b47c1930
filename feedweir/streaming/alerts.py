"""The alert job: consume the log queue into a digest outbox and dead-letter rejected messages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from feedweir.plans.logs.decode import ALERT_COLUMNS, decode, is_accepted
from feedweir.plans.logs.digests import build_digests
from feedweir.session import run_concurrently
from feedweir.storage.scratch import cached, new_scratch_path
from feedweir.storage.table import Table
from feedweir.streaming.runner import run_stream, stream_for_parsing, upsert_stream

log = logging.getLogger(__name__)

OUTBOX_SCHEMA = """
    digest_id string, run_no int, subject string, body_text string,
    lines array<struct<queue_id: bigint, message_id: string, severity: string,
                       text_payload: string, publish_time: string>>"""
DEAD_LETTER_SCHEMA = """
    queue_id bigint, run_no int, reason string, published_at timestamp, service_name string,
    payload binary"""


@dataclass(frozen=True)
class AlertTables:
    """The outbox of pending digests and the dead-letter table (one row per rejected delivery)."""

    outbox: Table
    dead_letters: Table

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> AlertTables:
        """Open both tables under ``root``, creating them if absent."""
        return cls(
            Table(spark, f"{root}/outbox").create_if_absent(OUTBOX_SCHEMA),
            Table(spark, f"{root}/dead_letters").create_if_absent(DEAD_LETTER_SCHEMA),
        )


def _build_digests(alerts_df: DataFrame, batch_label: str) -> DataFrame:
    # IDs are generated per partition. Sort first so a retried task assigns alerts to the
    # same digests.
    digests_df = build_digests(
        alerts_df.sortWithinPartitions("queue_id"), monotonically_increasing_id()
    )
    return digests_df.withColumn(
        "digest_id", concat_ws("-", lit(batch_label), "digest_no")
    )


def run_alerts(
    messages: DataFrame,
    root: str,
    *,
    run_no: int = 1,
    deliver: Callable[[DataFrame], None] | None = None,
    every: str | None = None,
) -> AlertTables:
    """Write one digest line per accepted delivery and one dead letter per rejected delivery.

    Offsets are committed after both tables are written, so a restart neither loses nor duplicates
    alerts. ``run_no`` tags this run's rows. ``deliver`` is called with each batch's digests after
    they are committed, e.g. to email them; if it fails, it receives them again on the next run.
    """
    tables = AlertTables.under(messages.sparkSession, root)
    run_metadata = {"run_no": lit(run_no)}
    rejected_payload = when(~is_accepted(), col("payload")).alias("payload")
    decoded_df = decode(messages).select(
        "queue_id",
        "published_at",
        "service_name",
        "reason",
        rejected_payload,
        *ALERT_COLUMNS,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as deliveries_df:
            digests_df = _build_digests(deliveries_df.filter(is_accepted()), label)
            rejected_df = deliveries_df.filter(~is_accepted())
            outbox_commit, dead_letter_commit = run_concurrently(
                batch_df.sparkSession,
                lambda: tables.outbox.append_batch(
                    digests_df.withColumns(run_metadata), label
                ),
                lambda: tables.dead_letters.append_batch(
                    rejected_df.withColumns(run_metadata), label
                ),
            )
        log.info(
            "%s: %d digests, %d dead letters",
            label,
            outbox_commit.rows,
            dead_letter_commit.rows,
        )
        if deliver:
            deliver(tables.outbox.read_last_write())

    run_stream(decoded_df, root, write_batch, every)
    return tables


def maintain_dead_letters(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Upsert one row per rejected message, with its reason, raw payload and delivery count."""
    # Redeliveries of a message are identical in every column, so first() is safe.
    dead_letters_df = (
        decode(messages)
        .filter(~is_accepted())
        .groupBy("queue_id")
        .agg(
            first("reason").alias("reason"),
            count("*").alias("deliveries"),
            *(
                first(name).alias(name)
                for name in ("published_at", "service_name", "payload")
            ),
        )
    )
    return upsert_stream(dead_letters_df, root, ["queue_id"], every)


def log_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue and return the outbox with one row per digest line."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    tables = run_alerts(messages, new_scratch_path(spark, "alerts"))
    return tables.outbox.read().select("digest_id", "subject", inline("lines"))


def log_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue and return one row per rejected message."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    return maintain_dead_letters(messages, new_scratch_path(spark, "dead-letters"))
