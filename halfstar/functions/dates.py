"""Date and time conversions for epoch seconds, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    when,
    year,
)

from halfstar.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range for Spark's date type."""
    return date_from_unix_date(
        floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def utc_year(seconds: ColumnOrName) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return year(utc_date(seconds))


def utc_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    midnight = utc_date(seconds).cast("timestamp_ntz")
    time_of_day = make_dt_interval(secs=pmod(seconds, lit(SECONDS_PER_DAY)))
    return when(utc_year(seconds).between(1, 9999), midnight + time_of_day)
