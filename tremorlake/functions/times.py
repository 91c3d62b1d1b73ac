"""Helpers for UTC timestamps stored as `timestamp_ntz`.

Spark's built-in conversions use the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These helpers use interval arithmetic and are independent of that time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    expr,
    get,
    lit,
    sequence,
    transform,
    trunc,
    weekday,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Valid range in epoch milliseconds, from the start of year 1 to the end of year 9999.
_CALENDAR_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return expr(_EPOCH) + micros * expr("INTERVAL '0.000001' SECOND")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return when(
        millis.between(*_CALENDAR_MILLIS), from_epoch_micros(millis.cast("long") * 1000)
    )


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to integer epoch microseconds."""
    seconds = (time - expr(_EPOCH)).cast("decimal(19,6)")
    return (seconds * SECOND).cast("long")


def year_start(year: int) -> Column:
    """Return the timestamp at the start of `year`."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def within_years(time: Column, first_year: int, last_year: int) -> Column:
    """Check whether `time` is in the inclusive year range. Supports predicate pushdown."""
    return (time >= year_start(first_year)) & (time < year_start(last_year + 1))


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(time.cast("date"), "month")


def month_starts(first_year: int, last_year: int) -> Column:
    """Return an array of the first day of every month in the inclusive year range."""
    if last_year < first_year:
        raise ValueError(
            f"The last year, {last_year}, lies before the first, {first_year}."
        )
    offsets = sequence(lit(0), lit(12 * (last_year - first_year) + 11))
    return transform(offsets, lambda offset: add_months(year_start(first_year), offset))


def weekday_name(time: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(WEEKDAYS), weekday(time))
