"""Timezone-naive timestamp helpers, independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_NTZ = "timestamp_ntz"

# Initial watermark for a table that has not been extracted yet.
WATERMARK_FLOOR = datetime(1900, 1, 1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit(datetime)`` would apply the system time zone."""
    return F.lit(
        None if timestamp is None else to_naive_utc(timestamp).isoformat(" ")
    ).cast(TIMESTAMP_NTZ)


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(F.col(column).cast("date"), "month")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = F.col(column).cast("date").cast(TIMESTAMP_NTZ)
    return midnight + F.make_dt_interval(hours=F.hour(column))


def time_slot(column: str, minutes: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_days = F.unix_date(F.col(column).cast("date")).cast("long")
    return F.floor(
        (epoch_days * 1440 + F.hour(column) * 60 + F.minute(column)) / minutes
    )
