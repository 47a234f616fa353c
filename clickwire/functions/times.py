"""Calendar helpers on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 and of 9999-12-31 23:59:59 UTC, the range of Spark timestamps.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch second; NULL for a second outside years 1-9999."""
    day_number = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY))
    in_range = epoch_seconds.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND))
    return F.when(in_range, F.date_from_unix_date(day_number.try_cast("int")))


def utc_timestamp(epoch_seconds: Column) -> Column:
    """The instant of an epoch second; NULL outside years 1-9999 (a broken client clock)."""
    in_range = epoch_seconds.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND))
    return F.when(in_range, F.timestamp_seconds(epoch_seconds))
