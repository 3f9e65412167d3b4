"""UTC date and time helpers that are independent of the session time zone.

Spark's built-in date functions use the session time zone, so these work on epoch offsets instead.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400


def duration_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def subtract_clamped(dt: datetime, duration: timedelta) -> datetime:
    """Subtract ``duration`` from ``dt``, clamping at year 1, which feeds use for unknown times."""
    return max(as_utc(dt), datetime.min.replace(tzinfo=UTC) + duration) - duration


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the epoch."""
    return duration_to_micros(as_utc(dt) - EPOCH)


def from_micros(offset: int | None) -> datetime | None:
    """Convert ``offset``, in microseconds since the epoch, to a UTC datetime."""
    return None if offset is None else EPOCH + timedelta(microseconds=offset)


def timestamp_lit(dt: datetime | None) -> Column:
    """Create a timestamp literal."""
    offset = None if dt is None else to_epoch_micros(dt)
    return F.timestamp_micros(F.lit(offset).cast("long"))


def floor_time(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its hour, day or other fixed period."""
    offset = F.unix_micros(timestamp)
    return F.timestamp_micros(
        offset - F.pmod(offset, F.lit(duration_to_micros(period)))
    )


def shift_time(
    timestamp: Column | str, duration: timedelta, steps: Column | int = 1
) -> Column:
    """Add ``steps`` times ``duration`` to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + F.lit(duration_to_micros(duration)).cast("long") * steps
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of ``date`` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * _SECONDS_PER_DAY)


def get_min_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the minimum of a timestamp column, or None if it has no non-null values."""
    return from_micros(df.agg(F.unix_micros(F.min(column))).first()[0])


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    return from_micros(df.agg(F.unix_micros(F.max(column))).first()[0])
