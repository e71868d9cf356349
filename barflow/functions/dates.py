"""Date and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
# ISO 8601 extended and basic formats. Minutes, seconds and fractional seconds are optional.
_ISO_EXTENDED_PATTERN = rf"{_DATE_PATTERN}T\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
_ISO_BASIC_PATTERN = r"(?!0000)\d{8}T\d\d(\d\d(\d\d([.,]\d+)?)?)?"
_INSTANT_PATTERN = (
    rf"\A({_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN})(Z|[+-]\d\d(:?\d\d)?)\z"
)
_UP_TO_SECONDS_PATTERN = r"\A[\d-]+T[\d:]+"


def utc_now() -> datetime:
    """Return the current UTC time, which jobs use as their default run time."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of ``dt``."""
    return as_utc(dt).date()


def timestamp_lit(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(dt) - _EPOCH) // timedelta(microseconds=1)))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing ``ts``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def truncate_to_minute(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return F.timestamp_seconds(time_bucket(ts, 60) * 60)


def is_weekday(day: Column) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) < 5


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    digits = F.rpad(
        F.regexp_replace(F.regexp_extract(text, _UP_TO_SECONDS_PATTERN, 0), r"\D", ""),
        14,
        "0",
    )
    local_datetime = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    suffix = F.translate(F.regexp_replace(text, _UP_TO_SECONDS_PATTERN, ""), ",", ".")
    return F.when(
        text.rlike(_INSTANT_PATTERN),
        F.concat(local_datetime, suffix).try_cast("timestamp_ltz"),
    )
