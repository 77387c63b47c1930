"""Find recurring patterns in log messages: signatures, templates and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from feedweir.functions.text import message_signature
from feedweir.operators.templates import with_templates
from feedweir.plans.logs.decode import (
    EVENT_COLUMNS,
    WARNING,
    read_distinct_events,
    log_normalize,
)
from feedweir.session import shuffle_partitions

# A sketch tracking this many texts has a count error below 0.2% of all alerts. A 0.75% threshold
# therefore reports every text with a share of at least 1% and none below 0.5%.
TRACKED_TEXTS = 1500
FREQUENT_SHARE = 0.0075


def _build_event_aggregates() -> list[Column]:
    return [
        count("*").alias("event_count"),
        count_distinct("service_name").alias("services"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.max("severity_rank").alias("top_rank"),
    ]


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events at WARNING or above by their first line, with numbers and IDs masked."""
    signature = message_signature("text_payload").alias("signature")
    return (
        read_distinct_events(spark, data_dir, WARNING)
        .groupBy(signature)
        .agg(*_build_event_aggregates())
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all events by mined template, which also masks names, paths and traces."""
    events = with_templates(
        read_distinct_events(spark, data_dir), "text_payload", EVENT_COLUMNS
    )
    shortest_text = F.min(struct(length("text_payload"), "text_payload"))[
        "text_payload"
    ]
    return events.groupBy("template").agg(
        *_build_event_aggregates(), shortest_text.alias("example")
    )


def approx_frequent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent alert texts with estimated counts. Only sketches are shuffled."""
    # Merge sketches in two stages so that no task receives one from every input split.
    shard = pmod(spark_partition_id(), lit(shuffle_partitions(spark)))
    sketches = (
        log_normalize(spark, data_dir)
        .withColumn("shard", shard)
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(text_payload, {TRACKED_TEXTS})").alias(
                "sketch"
            ),
            count("*").alias("alerts"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_TEXTS})").alias("sketch"),
        F.sum("alerts").alias("total_alerts"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(1 / FREQUENT_SHARE) + 1})")
    items = inline(top_k).alias("text_payload", "estimated_count")
    estimates = merged.select(items, "total_alerts")
    return estimates.filter(
        col("estimated_count") >= col("total_alerts") * FREQUENT_SHARE
    )
