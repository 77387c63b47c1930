"""Date and timestamp parsing, arithmetic and formatting. Days and hours are always UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    month,
    pmod,
    regexp_extract,
    signum,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP = rf"\A{_ISO_DATE}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are treated as UTC, never as system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(dt: datetime) -> datetime:
    """Truncate ``dt`` to midnight UTC."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def start_of_previous_day(dt: datetime) -> datetime:
    """Return the start of the UTC day before ``dt``."""
    return start_of_day(dt) - timedelta(days=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal, e.g. for a batch timestamp column."""
    return lit(as_utc(dt))


def is_before_day(timestamp: Column, dt: datetime) -> Column:
    """Return whether ``timestamp`` is on an earlier UTC day than ``dt``. False for null."""
    return coalesce(timestamp < timestamp_literal(start_of_day(dt)), lit(False))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of minutes from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(timedelta(minutes=1)))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def epoch_nanos_to_date(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a UTC date.

    The value is first rounded to the nearest second, with ties away from zero.
    """
    half_seconds = call_function("div", nanos, lit(500_000_000))
    seconds = call_function("div", half_seconds + signum(nanos).cast("long"), lit(2))
    return utc_date(timestamp_seconds(seconds))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def loose_date(text: Column) -> Column:
    """Like :func:`parse_iso_date`, but also accept single-digit months and days."""
    return when(
        text.rlike(rf"\A{_YEAR}(?:-[0-9]{{1,2}}){{2}}\z"), text.try_cast("date")
    )


def parse_stored_date(value: Column, source_type: DataType) -> Column:
    """Convert a string, epoch nanosecond, timestamp or date column to a date."""
    if isinstance(source_type, StringType):
        return loose_date(value)
    if isinstance(source_type, IntegralType):
        return epoch_nanos_to_date(value)
    if isinstance(source_type, TimestampType):
        return utc_date(value)
    return value.cast("date")


def date_to_timestamp_ntz(day: Column) -> Column:
    """Cast a date to ``timestamp_ntz`` for consumers that have no date type."""
    return day.cast("timestamp_ntz")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(trunc(day, "month").cast("string"), 1, 7)


def months_since_year_zero(day: Column | str) -> Column:
    """Return the zero-based month index of ``day``, counted from January of year 0."""
    return year(day) * 12 + month(day) - 1


def years_and_months(months: Column) -> Column:
    """Format a month count as ``years/months``, e.g. 27 becomes ``2/3``."""
    years = floor_div(months, 12)
    return concat(years.cast("string"), lit("/"), (months % 12).cast("string"))


def is_iso_timestamp(text: Column) -> Column:
    """Check for a valid ISO timestamp with seconds and an optional fraction and UTC offset."""
    return text.rlike(_ISO_TIMESTAMP) & text.substr(1, 10).try_cast("date").isNotNull()


def wall_clock_minute(text: Column) -> Column:
    """Truncate an ISO timestamp string to ``yyyy-MM-ddTHH:mm`` without time zone conversion."""
    return concat(text.substr(1, 10), lit("T"), text.substr(12, 5))


def parse_iso_timestamp(text: Column, default_zone: str) -> Column:
    """Parse an ISO timestamp, truncating to microsecond precision.

    Values without an offset are interpreted in ``default_zone``. Times in a DST gap or overlap use
    the offset in effect before the transition. Offsets are applied arithmetically because casts
    only support offsets of up to 18 hours.
    """
    local_time = regexp_extract(text, r"\A.{19}(?:\.[0-9]{1,6})?", 0)
    sign_char = text.substr(-6, 1)
    hours = text.substr(-5, 2).try_cast("long")
    minutes = text.substr(-2, 2).try_cast("long")
    sign = when(sign_char == "+", 1).when(sign_char == "-", -1)
    offset_minutes = when(text.endswith("Z"), 0).otherwise(
        sign * (hours * 60 + minutes)
    )
    zone = when(offset_minutes.isNull(), f" {default_zone}").otherwise("Z")
    base_micros = unix_micros(concat(local_time, zone).try_cast("timestamp_ltz"))
    return timestamp_micros(base_micros - coalesce(offset_minutes, lit(0)) * 60_000_000)
