"""Arithmetic on the archive's UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, make_dt_interval, struct

from floortally.functions.text import ColumnOrName, as_column

MINUTES_PER_DAY = 24 * 60
# The year the first Congress met. Each Congress lasts two years.
FIRST_CONGRESS_YEAR = 1789


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_interval(minutes: int) -> Column:
    """Build a day-time interval for comparison with the difference of two timestamps."""
    return make_dt_interval(mins=lit(minutes))


def interval_since_origin(timestamp: ColumnOrName) -> Column:
    """Return the interval from 0001-01-01 to ``timestamp``."""
    return as_column(timestamp) - lit("0001-01-01").cast("timestamp_ntz")


def time_bucket(timestamp: ColumnOrName, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from 0001-01-01."""
    return floor(interval_since_origin(timestamp).cast("long") / (60 * bucket_minutes))


def fetch_order() -> Column:
    """Return a sort key ordering fetches from oldest to newest. IDs alone are not enough, as fetches can arrive late."""
    return struct("fetched_at", "fetch_id")


def is_late_arrival() -> Column:
    """Check whether a fetch was stored in the archive more than 24 hours after it was made."""
    return col("stored_at") - col("fetched_at") > minutes_interval(MINUTES_PER_DAY)


def congress_for_year(year: Column) -> Column:
    """Return the number of the Congress that meets in ``year``."""
    return (floor((year - FIRST_CONGRESS_YEAR) / 2) + 1).cast("int")
