"""Reports on bars: the newest bar per symbol-day, gaps, reconciliation and table checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwire.functions import weekdays_between
from tickwire.operators.keyed import latest_per_key
from tickwire.operators.status import ok_bars
from tickwire.operators import vendor
from tickwire.plans import inputs
from tickwire.schemas import BAR_FIELDS, PRICE_FIELDS

BAR_KEY = ["symbol", "date"]
# Newest message first: timestamp, then offset, partition and topic name.
MESSAGE_ORDER = ["timestamp", "offset", "partition", "topic"]


# -- latest_bars --------------------------------------------------------------------

def latest_bars(classified: DataFrame, keep_timestamp: bool = False) -> DataFrame:
    """The newest valid bar per (symbol, date), with the message it came from.

    Symbols compare exactly; bars without a symbol or date are left out. The winner is
    chosen by message order, never by arrival, so the result is the batch form of
    compacting the topic by bar.
    """
    ok = ok_bars(classified).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    carry = [*PRICE_FIELDS, "topic", "partition", "offset"] + (["timestamp"] if keep_timestamp else [])
    return latest_per_key(ok, BAR_KEY, MESSAGE_ORDER, carry)


def latest_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_bars(inputs.classified_messages(spark, tables_dir))


# -- last_bar_per_symbol ------------------------------------------------------------

def last_bar_per_symbol(latest: DataFrame) -> DataFrame:
    """Per symbol: the bar with the greatest date, its close and vwap."""
    return latest_per_key(latest, ["symbol"], ["date"], ["date", "close", "vwap"])


def last_bar_per_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_bar_per_symbol(latest_bars_job(spark, tables_dir))


# -- bar_gaps -----------------------------------------------------------------------

def bar_gaps(latest: DataFrame) -> DataFrame:
    """Runs of weekdays with no bar between two consecutive bars of a symbol.

    After taking one row per symbol-day a symbol holds at most one row per calendar
    day, so the per-symbol window is bounded by the calendar, not by message volume.
    Holidays are unknown and count as missing.
    """
    days = latest.select(*BAR_KEY).distinct()
    w = Window.partitionBy("symbol").orderBy("date")
    pairs = days.select("symbol", F.col("date").alias("before_date"),
                        F.lag("date").over(w).alias("after_date"))
    missing = weekdays_between(F.col("after_date"), F.col("before_date"))
    return (pairs.where(F.col("after_date").isNotNull())
            .select("symbol", "after_date", "before_date", missing.alias("missing_weekdays"))
            .where(F.col("missing_weekdays") > 0))


def bar_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_gaps(latest_bars_job(spark, tables_dir))


# -- bars_after_delisting -----------------------------------------------------------

def bars_after_delisting(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Bars dated on or after the delisting day of a listing with the same symbol."""
    delisted = (listings.where(F.col("delisted_on").isNotNull())
                .select("symbol", "listing_id", "delisted_on"))
    return (latest.join(delisted, "symbol")
            .where(F.col("date") >= F.col("delisted_on"))
            .select("symbol", "date", "listing_id", "delisted_on", "close"))


def bars_after_delisting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars_after_delisting(latest_bars_job(spark, tables_dir),
                                inputs.read(spark, tables_dir, "listings"))


# -- universe_bars_as_of ------------------------------------------------------------

def universe_bars_as_of(latest: DataFrame, members: DataFrame) -> DataFrame:
    """Each bar under every universe its symbol belonged to on the bar's day.

    Membership is effective-dated; overlapping or repeated membership rows give one
    row per (universe, symbol, date).
    """
    spans = members.select("universe", "symbol", "added_on", "removed_on").distinct()
    on_day = (F.col("added_on") <= F.col("date")) & (
        F.col("removed_on").isNull() | (F.col("date") < F.col("removed_on")))
    return (latest.select("symbol", "date", "close").join(spans, "symbol").where(on_day)
            .select("universe", "symbol", "date", "close")
            .dropDuplicates(["universe", "symbol", "date"]))


def universe_bars_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_bars_as_of(latest_bars_job(spark, tables_dir),
                               inputs.read(spark, tables_dir, "universe_members"))


# -- redelivery_report --------------------------------------------------------------

def redelivery_report(classified: DataFrame) -> DataFrame:
    """Per symbol-day: valid deliveries, distinct price versions, first and last seen.

    Distinct versions compare the five prices with NULL equal to NULL and NaN equal to
    NaN (Spark normalizes NaN in grouping keys).
    """
    ok = ok_bars(classified).where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    return (ok.groupBy(*BAR_KEY)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.struct(*PRICE_FIELDS)).alias("versions"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_report(inputs.classified_messages(spark, tables_dir))


# -- daily_bars_dedup / daily_bars_conflicts ----------------------------------------

def daily_bars_dedup(bars: DataFrame) -> DataFrame:
    """The bar table without exact repeats (NULL equals NULL, NaN equals NaN).

    A distinct aggregation: copies collapse in each map task before the shuffle, so
    even a row repeated a great many times moves once per task.
    """
    return bars.select(*BAR_FIELDS).distinct()


def daily_bars_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bars_dedup(inputs.read(spark, tables_dir, "daily_bars"))


def daily_bars_conflicts(bars: DataFrame) -> DataFrame:
    """Symbol-days of the bar table holding more than one distinct version of the bar."""
    close_value = F.when(~F.isnan("close"), F.col("close"))
    return (bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
            .groupBy(*BAR_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*PRICE_FIELDS)).alias("versions"),
                 F.min(close_value).alias("min_close"),
                 F.max(close_value).alias("max_close"))
            .where(F.col("versions") > 1))


def daily_bars_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bars_conflicts(inputs.read(spark, tables_dir, "daily_bars"))


# -- topic_vs_vendor ----------------------------------------------------------------

def topic_vs_vendor(latest: DataFrame, history: DataFrame, members: DataFrame,
                    universe: str = "TOP30", as_of: dt.date = dt.date(2024, 12, 31),
                    lookback_days: int = 65, series: str = "EQ") -> DataFrame:
    """Reconcile the topic with the vendor for universe members within the lookback.

    One row per (symbol, date) present on either side. ``same`` compares the five
    prices (NULL equals NULL, NaN equals NaN) where both sides have the bar.
    """
    symbols = vendor.universe_symbols(members, universe, as_of)
    end = F.to_date(F.lit(str(as_of)))
    in_window = F.col("date").between(F.date_sub(end, lookback_days), end)
    vend = (vendor.lookback_records(history, symbols, as_of, lookback_days, series)
            .select(F.col("CH_SYMBOL").alias("symbol"), F.col("day").alias("date"),
                    *[F.col(c).alias(f"v_{p}") for p, c in vendor.VENDOR_PRICE_COLUMNS.items()]))
    topic = (latest.where(in_window).join(symbols, "symbol", "left_semi")
             .select("symbol", "date", *[F.col(p).alias(f"t_{p}") for p in PRICE_FIELDS]))
    both = vend.withColumn("_v", F.lit(True)).join(
        topic.withColumn("_t", F.lit(True)), BAR_KEY, "full_outer")
    in_vendor = F.coalesce(F.col("_v"), F.lit(False))
    on_topic = F.coalesce(F.col("_t"), F.lit(False))
    equal = F.lit(True)
    for p in PRICE_FIELDS:
        equal = equal & F.col(f"v_{p}").eqNullSafe(F.col(f"t_{p}"))
    return both.select("symbol", "date", in_vendor.alias("in_vendor"), on_topic.alias("on_topic"),
                       F.col("v_close").alias("vendor_close"), F.col("t_close").alias("topic_close"),
                       F.when(in_vendor & on_topic, equal).alias("same"))


def topic_vs_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_vs_vendor(latest_bars_job(spark, tables_dir),
                           inputs.vendor_history(spark, tables_dir),
                           inputs.read(spark, tables_dir, "universe_members"))
