"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = date(1970, 1, 1)


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of `period_micros` periods from the epoch to a timestamp, rounded down."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), lit(period_micros)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day: date) -> Column:
    """Return 00:00 UTC on `day`. The result is constant-folded, allowing predicate pushdown."""
    return timestamp_micros(lit((day - _EPOCH).days * MICROS_PER_DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)
