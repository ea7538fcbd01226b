"""UTC date and time arithmetic.

Spark's ``to_date`` and ``hour`` depend on the session time zone. These helpers use epoch offsets instead,
so day boundaries are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR_S = 3600
DAY_S = 24 * HOUR_S
# Both forecast timestamps and scheduled fetches are three hours apart.
SLOT_S = 3 * HOUR_S

SECOND_US = 1_000_000
HOUR_US = HOUR_S * SECOND_US
DAY_US = DAY_S * SECOND_US
SLOT_US = SLOT_S * SECOND_US

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to UTC to avoid DST shifts. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (to_utc(timestamp) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Build a timestamp literal. Defaults to the current time, captured once so all actions see the same value."""
    return timestamp_micros(lit(to_micros(to_utc(timestamp))))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR_S), 24).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
