"""Monitor service logs to detect incidents, fire throttled alerts and find inactivity gaps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
)

from feedweir.functions.dates import (
    timestamp_literal,
    to_micros,
    micros_between,
    period_index,
    whole_minutes_between,
)
from feedweir.operators.cooldown import throttle_with_cooldown
from feedweir.operators.ordered import scan_keys, with_session_start
from feedweir.plans.logs.decode import (
    ERROR,
    WARNING,
    decode,
    get_delivered_events,
    is_accepted,
)
from feedweir.sources.tables import DEFAULT_RUN_TIME
from feedweir.storage.scratch import truncate_lineage, new_scratch_path
from feedweir.streaming.dedup import row_digest
from feedweir.streaming.runner import stream_for_parsing, stream_table
from feedweir.streaming.timeline import Timeline

INCIDENT_GAP = timedelta(minutes=10)
COOLDOWN = timedelta(minutes=30)
SILENCE_THRESHOLD = timedelta(hours=12)

SERVICE_COL = "service_name"


def _sessionize_errors(errors: DataFrame) -> DataFrame:
    events = truncate_lineage(errors.distinct())
    order_cols = ["event_ts", "event_digest"]
    sessionized = with_session_start(
        events, [SERVICE_COL], order_cols, INCIDENT_GAP, "started_at"
    )
    return sessionized.groupBy(SERVICE_COL, "started_at").agg(
        F.max("event_ts").alias("ended_at"),
        count("*").alias("errors"),
        count_distinct("text_digest").alias("distinct_texts"),
        F.max("severity_rank").alias("top_rank"),
    )


def _apply_alert_cooldown(warnings: DataFrame) -> DataFrame:
    return throttle_with_cooldown(
        warnings.distinct(), SERVICE_COL, ("published_at", "queue_id"), COOLDOWN
    )


def _get_boundary_heartbeats(signs: DataFrame) -> DataFrame:
    """Return each service's first and last heartbeat per ``SILENCE_THRESHOLD`` period.

    A gap longer than the threshold cannot fit within one period, so the rest can be dropped.
    """
    periods = signs.groupBy(
        SERVICE_COL, period_index("published_at", SILENCE_THRESHOLD)
    )
    bounds = periods.agg(
        array(F.min("published_at"), F.max("published_at")).alias("ends")
    )
    return bounds.select(
        SERVICE_COL, explode(array_distinct("ends")).alias("last_heard")
    )


def _find_gaps(signs: DataFrame) -> DataFrame:
    lead_cols = {"resumed_at": col("last_heard")}
    gaps = scan_keys(
        truncate_lineage(signs.distinct()),
        [SERVICE_COL],
        ["last_heard"],
        following=lead_cols,
    )
    exceeds_threshold = micros_between("last_heard", "resumed_at") > to_micros(
        SILENCE_THRESHOLD
    )
    return gaps.filter(exceeds_threshold | isnull("resumed_at"))


def _add_interval_sql(time_col: str, interval: timedelta) -> str:
    return f"timestamp_micros(unix_micros({time_col}) + {to_micros(interval)}L)"


INCIDENT_TIMELINE = Timeline(
    key=SERVICE_COL,
    time="event_ts",
    start="started_at",
    end="ended_at",
    settled=_add_interval_sql("ended_at", INCIDENT_GAP),
    schema="""service_name string, started_at timestamp, ended_at timestamp, errors bigint,
              distinct_texts bigint, top_rank int""",
    condense=DataFrame.distinct,
    derive=_sessionize_errors,
)
FIRED_ALERT_TIMELINE = Timeline(
    key=SERVICE_COL,
    time="published_at",
    start="published_at",
    end=_add_interval_sql("published_at", COOLDOWN),
    settled=_add_interval_sql("published_at", COOLDOWN),
    schema="""queue_id bigint, service_name string, published_at timestamp, text_payload string,
              suppressed bigint""",
    condense=DataFrame.distinct,
    derive=_apply_alert_cooldown,
)
GAP_TIMELINE = Timeline(
    key=SERVICE_COL,
    time="last_heard",
    start="last_heard",
    end="last_heard",
    settled="resumed_at",
    schema="service_name string, last_heard timestamp, resumed_at timestamp",
    condense=_get_boundary_heartbeats,
    derive=_find_gaps,
)


def maintain_incidents(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Sessionize each service's errors into incidents. A late error can merge two incidents."""
    events = get_delivered_events(messages, ERROR)
    errors = events.select(
        SERVICE_COL,
        "event_ts",
        "severity_rank",
        row_digest(events).alias("event_digest"),
        row_digest(events.select("text_payload")).alias("text_digest"),
    )
    return INCIDENT_TIMELINE.maintain(errors, root, every)


def maintain_fired_alerts(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain an outbox of at most one alert per service per 30 minutes, with suppressed counts."""
    warnings = decode(messages).filter(
        is_accepted() & (col("severity_rank") >= WARNING)
    )
    columns = ("queue_id", SERVICE_COL, "published_at", "text_payload")
    return FIRED_ALERT_TIMELINE.maintain(warnings.select(*columns), root, every)


def maintain_gaps(
    messages: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Maintain each service's closed gaps, plus its latest heartbeat with a null ``resumed_at``."""
    return GAP_TIMELINE.maintain(
        messages.select(SERVICE_COL, "published_at").dropna(), root, every
    )


def silences(gaps: DataFrame, now: datetime) -> DataFrame:
    """Return gaps over 12 hours with their duration in minutes, measuring open gaps to ``now``."""
    gap_end = coalesce("resumed_at", timestamp_literal(now))
    long_gaps = gaps.filter(
        micros_between("last_heard", gap_end) > to_micros(SILENCE_THRESHOLD)
    )
    return long_gaps.withColumn(
        "silent_minutes", whole_minutes_between("last_heard", gap_end)
    )


def stream_log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into incidents: per-service sessions of errors at most ten minutes apart."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    return maintain_incidents(messages, new_scratch_path(spark, "incidents"))


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into the alerts that fire under a 30-minute cooldown per service."""
    messages = stream_for_parsing(spark, data_dir, "log_messages")
    return maintain_fired_alerts(messages, new_scratch_path(spark, "fired-alerts"))


def stream_silent_services(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the queue to detect services that stop logging, which error-based alerts miss."""
    messages = stream_table(spark, data_dir, "log_messages")
    published_messages = messages.filter(
        col("published_at") <= timestamp_literal(run_time)
    )
    return silences(
        maintain_gaps(published_messages, new_scratch_path(spark, "silences")), run_time
    )
