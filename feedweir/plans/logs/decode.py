"""Decode queued log payloads into alert records and events, in batch or streaming mode."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    to_json,
    upper,
    when,
)

from feedweir.functions.dates import (
    is_iso_timestamp,
    parse_iso_timestamp,
    wall_clock_minute,
)
from feedweir.functions.text import is_ascii
from feedweir.functions.variants import (
    display_text,
    json_unless_empty,
    escape_inexact_numbers,
    text_unless_empty,
    unescape_inexact_numbers,
)
from feedweir.operators.parsing import (
    evaluate_once,
    variant_object_schema,
    with_parsed_json,
)
from feedweir.operators.validation import get_parse_error_code
from feedweir.sources.tables import read_for_parsing

# Log severity levels in ascending order. A severity's rank is its index in this list.
SEVERITIES = "DEFAULT DEBUG INFO NOTICE WARNING ERROR CRITICAL ALERT EMERGENCY".split()
WARNING = SEVERITIES.index("WARNING")
ERROR = SEVERITIES.index("ERROR")

# Time zone assumed for sender timestamps that do not specify one.
LOCAL_ZONE = "America/New_York"

ALERT_COLUMNS = ("message_id", "severity", "text_payload", "publish_time")
EVENT_COLUMNS = (
    "service_name",
    "message_id",
    "event_ts",
    "severity",
    "severity_rank",
    "text_payload",
)

_REQUIRED_KEYS = ("insertId", "severity", "timestamp")
_PAYLOAD_KEYS = ("textPayload", "jsonPayload", "protoPayload")


def severity_rank(severity: Column) -> Column:
    """Return a severity's rank from 0 to 8, ignoring ASCII case, or null if it is unknown."""
    position = array_position(lit(SEVERITIES), upper(severity)).cast("int")
    return when((position > 0) & is_ascii(severity), position - 1)


def payload_text(entry: Column, status: Column) -> Column:
    """Return an entry's text payload, falling back to its status message, then a payload as JSON."""
    return coalesce(
        text_unless_empty(entry["textPayload"]),
        text_unless_empty(status["message"]),
        json_unless_empty(entry["jsonPayload"]),
        to_json(entry["protoPayload"]),
        lit("{}"),
    )


@cache
def _build_decode_expressions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the columns used in filters, and the columns computed only when selected."""
    entry = col("_entry")
    timestamp = col("_timestamp")
    proto = entry["protoPayload"].try_cast(variant_object_schema(["status"]))
    status = proto["status"].try_cast(variant_object_schema(["message"]))
    has_invalid_proto = entry["protoPayload"].isNotNull() & proto.isNull()
    # The status is only validated when the entry has no text payload.
    is_text_missing = text_unless_empty(entry["textPayload"]).isNull()
    has_invalid_status = proto["status"].isNotNull() & status.isNull() & is_text_missing
    reason = (
        when(~is_valid_utf8(col("payload").cast("string")), "bad_encoding")
        .when(entry.isNull(), get_parse_error_code(col("payload").cast("string")))
        .when(greatest(*(entry[key].isNull() for key in _REQUIRED_KEYS)), "missing_key")
        .when(~is_iso_timestamp(timestamp).eqNullSafe(True), "bad_timestamp")
        .when(has_invalid_proto | has_invalid_status, "bad_proto")
    )
    lazy_columns = {
        "message_id": unescape_inexact_numbers(display_text(entry["insertId"])),
        "severity_rank": severity_rank(col("severity")),
        "text_payload": unescape_inexact_numbers(payload_text(entry, status)),
        "publish_time": wall_clock_minute(timestamp),
        "event_ts": when(is_accepted(), parse_iso_timestamp(timestamp, LOCAL_ZONE)),
    }
    severity = unescape_inexact_numbers(display_text(entry["severity"]))
    return {"reason": reason, "severity": severity}, lazy_columns


def decode(messages_df: DataFrame) -> DataFrame:
    """Add the alert and event columns, and the ``reason`` for rejecting a message, if any.

    ``publish_time`` is the sender's wall-clock time, and ``event_ts`` is the corresponding
    instant. Malformed payloads never raise an error.
    """
    json_text, (filter_columns, lazy_columns) = (
        escape_inexact_numbers(col("payload").cast("string")),
        _build_decode_expressions(),
    )
    parsed_df = with_parsed_json(
        messages_df,
        "_entry",
        json_text,
        variant_object_schema(_REQUIRED_KEYS + _PAYLOAD_KEYS),
    )
    timestamped_df = parsed_df.withColumn(
        "_timestamp", display_text(col("_entry.timestamp"))
    )
    return (
        evaluate_once(timestamped_df, filter_columns)
        .withColumns(lazy_columns)
        .drop("_entry", "_timestamp")
    )


def is_accepted() -> Column:
    """Check whether a decoded message passed validation and is eligible for alerting."""
    return isnull("reason")


def get_delivered_events(
    messages_df: DataFrame, min_rank: int | None = None
) -> DataFrame:
    """Return accepted events, including duplicates, at or above severity ``min_rank`` if given."""
    events_df = decode(messages_df).filter(is_accepted()).select(*EVENT_COLUMNS)
    return (
        events_df
        if min_rank is None
        else events_df.filter(col("severity_rank") >= min_rank)
    )


def read_distinct_events(
    spark: SparkSession, data_dir: str, min_rank: int | None = None
) -> DataFrame:
    """Read the stored events, deduplicating redelivered and republished messages."""
    return get_delivered_events(
        read_for_parsing(spark, data_dir, "log_messages"), min_rank
    ).distinct()


def read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode every stored message delivery."""
    return decode(read_for_parsing(spark, data_dir, "log_messages"))


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-field alert record for each accepted delivery, including redeliveries."""
    return (
        read_decoded_messages(spark, data_dir)
        .filter(is_accepted())
        .select("queue_id", *ALERT_COLUMNS)
    )
