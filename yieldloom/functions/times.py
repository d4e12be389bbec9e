"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def to_epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def to_epoch_day(time: Column | str) -> Column:
    """Convert a timestamp to whole days since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / SECONDS_PER_DAY)


def hour_start(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(to_epoch_day(time).cast("int"))


def truncate_to_seconds(time: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND)


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, such as ``2025-01-31T12:00:00``."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.translate(utc_ntz.cast("string"), " ", "T")
