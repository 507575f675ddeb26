"""Day arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# A Monday, used to count weekdays by whole weeks.
_MONDAY = "1900-01-01"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def weekdays_before(day: Column) -> Column:
    """The number of Monday-to-Friday days from a fixed Monday up to, not including, day."""
    n = F.datediff(day, F.to_date(F.lit(_MONDAY)))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def weekdays_between(first: Column, last: Column) -> Column:
    """Weekdays strictly between two days (first < last)."""
    return (weekdays_before(last) - weekdays_before(F.date_add(first, 1))).cast("int")


def dmy_day(text: Column) -> Column:
    """A ``dd-MM-yyyy`` request bound as a DATE; NULL when it is not a real day."""
    return F.try_to_date(text, "dd-MM-yyyy")
