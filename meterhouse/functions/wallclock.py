"""Arithmetic on meter timestamps, which are wall-clock times without a time zone.

`timestampdiff`, `date_trunc` and `unix_micros` first convert to the session time zone, which
shifts timestamps near a daylight saving transition. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, dayofweek, expr, isnull, lit

# Durations in microseconds, the unit of `to_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A midnight before every timestamp, so that offsets are positive and truncation rounds down.
_ORIGIN = datetime.min


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division. Microsecond counts would lose precision as doubles."""
    return call_function("div", dividend, lit(divisor))


def to_units(timestamp: Column, unit: int) -> Column:
    """Convert a timestamp to whole units since the origin. `unit` must evenly divide a day."""
    return call_function("div", timestamp - timestamp_literal(_ORIGIN), _interval(unit))


def from_units(count: Column, unit: int) -> Column:
    """Convert a count from `to_units` to the timestamp at the start of that unit."""
    return timestamp_literal(_ORIGIN) + count * _interval(unit)


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the origin. Midnights are multiples of `DAY`."""
    return to_units(timestamp, 1)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the origin to a timestamp. Inverse of `to_micros`."""
    return from_units(micros, 1)


def minutes_crossed(start: Column, end: Column) -> Column:
    """Count the minute boundaries between two timestamps, e.g. 1 for 10:00:59 to 10:01:00."""
    return to_units(end, MINUTE) - to_units(start, MINUTE)


def day_of_week(date_col: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def isin_dates(column: str, dates: Collection[date | None]) -> Column:
    """Build an `isin` predicate for hundreds of dates in one JVM call instead of several per date.

    A None in `dates` matches rows with a null date.
    """
    literals = ", ".join(f"DATE '{day}'" for day in dates if day)
    predicate = expr(f"`{column}` IN ({literals})" if literals else "false")
    return predicate | isnull(column) if None in dates else predicate


def _interval(micros: int) -> Column:
    return expr(f"INTERVAL {micros} MICROSECONDS")
