"""Service health reports from logs: recent warnings, delivery lag and error spikes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, timestamp_seconds, when, zeroifnull

from feedweir.functions.dates import (
    as_utc,
    timestamp_literal,
    to_micros,
    micros_between,
    period_index,
)
from feedweir.operators.quantiles import Histogram
from feedweir.plans.logs.decode import (
    ERROR,
    WARNING,
    read_decoded_messages,
    read_distinct_events,
)
from feedweir.sources.tables import DEFAULT_RUN_TIME

LATE_AFTER = timedelta(minutes=10)

BASELINE_HOURS = 24
MIN_ANOMALOUS_ERRORS = 5
ANOMALY_DEVIATIONS = 3


def log_recent_warnings(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return distinct events at WARNING or above within ``lookback`` before ``run_time``."""
    is_recent = col("event_ts").between(
        timestamp_literal(as_utc(run_time) - lookback), timestamp_literal(run_time)
    )
    return read_distinct_events(spark, data_dir, WARNING).filter(is_recent)


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redeliveries, rejected messages and delivery lag per service."""
    lag = col("lag")
    lag_counts = (
        read_decoded_messages(spark, data_dir)
        .withColumn("lag", micros_between("event_ts", "published_at"))
        .groupBy("service_name", "queue_id", "lag")
        .count()
        .groupBy("service_name", "lag")
        .agg(F.sum("count").alias("deliveries"), count("*").alias("messages"))
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(when(condition, col("messages")).otherwise(0))

    lag_histogram = Histogram(lag_counts, ["service_name"], "lag", "messages")
    return lag_histogram.groups().agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        count_messages_if(lag.isNull()).alias("rejected"),
        count_messages_if(lag > to_micros(LATE_AFTER)).alias("late"),
        lag_histogram.percentile(50).alias("median_lag_us"),
        lag_histogram.percentile(95).alias("p95_lag_us"),
        F.max(lag).alias("max_lag_us"),
    )


def log_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a service's error count spikes above its trailing 24-hour baseline."""
    hour = period_index("event_ts", timedelta(hours=1)).alias("hour")
    hourly_counts = (
        read_distinct_events(spark, data_dir, ERROR)
        .groupBy("service_name", hour)
        .count()
    )

    # At most one row per service and hour. Hours without errors have no row and count as zero.
    service_window = Window.partitionBy("service_name").orderBy("hour")
    baseline_window = service_window.rangeBetween(-BASELINE_HOURS, -1)
    errors = col("count").cast("decimal(12, 0)")
    baseline_sum = zeroifnull(F.sum(errors).over(baseline_window))
    sum_of_squares = zeroifnull(F.sum(errors * errors).over(baseline_window))
    # Scale deviation and variance to integers so rounding never flags an hour on the threshold.
    scaled_stats = hourly_counts.withColumns(
        {
            "total": baseline_sum,
            "excess": errors * BASELINE_HOURS - baseline_sum,
            "spread": sum_of_squares * BASELINE_HOURS - baseline_sum * baseline_sum,
        }
    )
    deviation = col("excess")
    variance = col("spread")
    is_anomaly = (deviation > 0) & (
        deviation * deviation > variance * ANOMALY_DEVIATIONS**2
    )
    return scaled_stats.filter(
        (col("count") >= MIN_ANOMALOUS_ERRORS) & is_anomaly
    ).select(
        "service_name",
        timestamp_seconds(col("hour") * 3600).alias("hour_start"),
        col("count").alias("errors"),
        (col("total").cast("double") / BASELINE_HOURS).alias("baseline_mean"),
        (sqrt(variance) / BASELINE_HOURS).alias("baseline_sd"),
    )
