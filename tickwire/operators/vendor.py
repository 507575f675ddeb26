"""Stored vendor history: typing, current records, universes and request matching."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions import codec
from tickwire.functions.calendar import dmy_day
from tickwire.operators.keyed import latest_per_key
from tickwire.schemas import PRICE_FIELDS, VENDOR_DAY_COLUMN, VENDOR_PRICE_COLUMNS

VENDOR_KEY = ("CH_SYMBOL", "CH_SERIES", "day")
VENDOR_ORDER = ("updated_at", "record_id")


def _as_date(day: dt.date | str | Column) -> Column:
    if isinstance(day, Column):
        return day
    return F.to_date(F.lit(str(day)))


def vendor_bars(history: DataFrame) -> DataFrame:
    """Vendor records renamed to the bar shape; one row per record id.

    ``date`` is the vendor day read as a real yyyy-MM-dd day (NULL otherwise); prices
    are copied with their NULLs. Identical re-landed rows collapse to one.
    """
    return (history.dropDuplicates(["record_id"])
            .select("record_id",
                    F.col("CH_SYMBOL").alias("symbol"),
                    F.col("CH_SERIES").alias("series"),
                    codec.vendor_day(F.col(VENDOR_DAY_COLUMN)).alias("date"),
                    *[F.col(VENDOR_PRICE_COLUMNS[p]).alias(p) for p in PRICE_FIELDS]))


def with_vendor_day(history: DataFrame) -> DataFrame:
    """Vendor rows whose day is a real yyyy-MM-dd day, with that day as ``day``."""
    return (history.withColumn("day", codec.vendor_day(F.col(VENDOR_DAY_COLUMN)))
            .where(F.col("day").isNotNull()))


def current_vendor_records(history: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One record per (symbol, series, day), symbol and series compared exactly.

    The current record has the latest ``updated_at``, ties going to the larger record
    id; restatements and re-landed copies drop out. Columns: the vendor columns that
    messages are made from, ``extra`` ones, and ``day``.
    """
    keep = ["record_id", VENDOR_DAY_COLUMN, *VENDOR_PRICE_COLUMNS.values(), "updated_at", *extra]
    return latest_per_key(with_vendor_day(history), VENDOR_KEY, VENDOR_ORDER, keep)


def members_on(members: DataFrame, day: dt.date | str | Column,
               universe: str | None = None) -> DataFrame:
    """Membership rows in force on ``day`` (added_on <= day < removed_on).

    Names are compared exactly; nothing is trimmed or case-folded.
    """
    d = _as_date(day)
    in_force = (F.col("added_on") <= d) & (F.col("removed_on").isNull() | (d < F.col("removed_on")))
    rows = members.where(in_force)
    if universe is not None:
        rows = rows.where(F.col("universe") == F.lit(universe))
    return rows


def universe_symbols(members: DataFrame, universe: str, day: dt.date | str) -> DataFrame:
    """The distinct symbols of one universe on one day."""
    return members_on(members, day, universe).select("symbol").distinct()


def records_of(history: DataFrame, symbols: DataFrame, series: str) -> DataFrame:
    """Current records of the given symbols and series.

    The symbols are chosen before the newest record of each day is: only their history
    is sorted and shuffled. The list is a semi join, one row per member.
    """
    chosen = history.where(F.col("CH_SERIES") == F.lit(series)).join(
        symbols.select(F.col("symbol").alias("CH_SYMBOL")), "CH_SYMBOL", "left_semi")
    return current_vendor_records(chosen)


def lookback_records(history: DataFrame, symbols: DataFrame, as_of: dt.date | str,
                     lookback_days: int, series: str) -> DataFrame:
    """Current records of the given symbols and series within the lookback.

    The window runs from ``as_of`` minus ``lookback_days`` to ``as_of``, both days
    included.
    """
    end = _as_date(as_of)
    return records_of(history, symbols, series).where(
        F.col("day").between(F.date_sub(end, lookback_days), end))


def request_days(requests: DataFrame) -> DataFrame:
    """Each request with its parsed bounds and one row per requested calendar day.

    Bounds are ``dd-MM-yyyy``; a request whose start is after its end, or whose
    bounds do not parse, asks for no day. Expanding to days turns the range match
    into an exact equi-join on (symbol, series, day), so no candidate pair is built
    only to be filtered out.
    """
    start = dmy_day(F.col("start_date"))
    end = dmy_day(F.col("end_date"))
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return requests.select("*", F.explode(days).alias("day"))


def match_requests(requests: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (request, matched current record).

    A request matches current records of exactly its symbol and series (a NULL series
    matches nothing) whose day lies within its bounds. Both sides are shuffled: a small
    table of requests may ask for very many days, too many to broadcast.
    """
    asked = request_days(requests.where(F.col("series").isNotNull()))
    return asked.hint("merge").join(
        current.withColumnRenamed("CH_SYMBOL", "symbol").withColumnRenamed("CH_SERIES", "series"),
        ["symbol", "series", "day"], "inner")
