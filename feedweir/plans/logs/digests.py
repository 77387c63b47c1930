"""Batch alert records into digests that are small enough to send as one message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from feedweir.functions.dates import floor_div
from feedweir.operators.ordered import scan_keys
from feedweir.plans.logs.decode import ALERT_COLUMNS, log_normalize

# The subject line that recipients filter on, and the maximum number of alerts per digest.
SUBJECT = "Pub/Sub Log Alert >= WARNING"
DIGEST_SIZE = 100


def _line(alert: Column) -> Column:
    return concat_ws(
        " | ", *(coalesce(alert[name], lit("null")) for name in ALERT_COLUMNS)
    )


def build_digests(alerts: DataFrame, position: Column) -> DataFrame:
    """Build one digest per 100 consecutive values of ``position``, a unique alert index.

    Each digest has a ``digest_no``, ``subject``, ``body_text`` and its ``lines`` in queue order.
    """
    lines = sort_array(collect_list(struct("queue_id", *ALERT_COLUMNS)))
    numbered = alerts.withColumn("_position", position)
    digests = numbered.groupBy(
        (floor_div(col("_position"), DIGEST_SIZE) + 1).alias("digest_no")
    )
    return digests.agg(lines.alias("lines")).withColumns(
        {
            "subject": lit(SUBJECT),
            "body_text": array_join(transform("lines", _line), "\n"),
        }
    )


def log_backlog_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full backlog and batch it into numbered digests in queue order."""
    alerts = log_normalize(spark, data_dir).distinct()
    numbered = scan_keys(alerts, [], ["queue_id"], running_sum={"alert_no": lit(1)})
    return build_digests(numbered, col("alert_no") - 1).select(
        "digest_no",
        array_min("lines.queue_id").alias("first_queue_id"),
        array_max("lines.queue_id").alias("last_queue_id"),
        size("lines").cast("long").alias("alerts"),
        "subject",
        "body_text",
    )
