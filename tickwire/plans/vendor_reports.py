"""Reports on stored vendor history and on publisher requests answered from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwire.functions import dmy_day, vendor_day
from tickwire.operators import vendor
from tickwire.plans import inputs
from tickwire.schemas import PRICE_FIELDS, VENDOR_PRICE_COLUMNS


def vendor_prices() -> list:
    """The five vendor price columns under their bar names."""
    return [F.col(c).alias(p) for p, c in VENDOR_PRICE_COLUMNS.items()]


# -- vendor_bars --------------------------------------------------------------------

def vendor_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor record in the bar shape, one row per record id."""
    return vendor.vendor_bars(inputs.vendor_history(spark, tables_dir))


# -- vendor_history_latest ----------------------------------------------------------

def vendor_history_latest(history: DataFrame) -> DataFrame:
    """The current record per (symbol, series, day) with its prices and update time."""
    current = vendor.current_vendor_records(history)
    return current.select(F.col("CH_SYMBOL").alias("symbol"), F.col("CH_SERIES").alias("series"),
                          F.col("day").alias("date"), "record_id", *vendor_prices(), "updated_at")


def vendor_history_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_history_latest(inputs.vendor_history(spark, tables_dir))


# -- vendor_restatements ------------------------------------------------------------

def vendor_restatements(history: DataFrame) -> DataFrame:
    """Records superseded by a later record for the same symbol, series and day.

    One shuffle by (symbol, series, day): a window over each day finds the current
    record, and a window over each record id keeps one of its copies. A day holds only
    its restatements, so the windows are small whatever the size of the history.
    """
    key = list(vendor.VENDOR_KEY)
    records = (vendor.with_vendor_day(history)
               .select(*key, "record_id", "updated_at", F.col("CH_CLOSING_PRICE").alias("close"))
               .repartition(*key))
    # Copies of a record share its day, so both windows run on one shuffle by day.
    newest_first = Window.partitionBy(*key).orderBy(F.desc("updated_at"), F.desc("record_id"))
    copies = Window.partitionBy(*key, "record_id").orderBy("updated_at")
    current = F.first(F.struct("record_id", "close")).over(newest_first)
    ranked = records.select("*", current.alias("_current"),
                            F.row_number().over(copies).alias("_copy"))
    return (ranked.where((F.col("_copy") == 1)
                         & (F.col("record_id") != F.col("_current.record_id")))
            .select(F.col("CH_SYMBOL").alias("symbol"), F.col("CH_SERIES").alias("series"),
                    F.col("day").alias("date"), "record_id", "updated_at", "close",
                    F.col("_current.record_id").alias("current_record_id"),
                    F.col("_current.close").alias("current_close")))


def vendor_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_restatements(inputs.vendor_history(spark, tables_dir))


# -- vendor_quality_counts ----------------------------------------------------------

def vendor_quality_counts(history: DataFrame) -> DataFrame:
    """Per series: records, NULL prices, unreadable days and padded symbols."""
    records = history.dropDuplicates(["record_id"])

    def nulls(column: str):
        return F.count_if(F.col(column).isNull())

    padded = F.col("CH_SYMBOL").rlike(r"^\s|\s$")
    return (records.groupBy(F.col("CH_SERIES").alias("series"))
            .agg(F.count(F.lit(1)).alias("records"),
                 *[nulls(c).alias(f"null_{p}") for p, c in VENDOR_PRICE_COLUMNS.items()],
                 F.count_if(vendor_day(F.col("CH_TIMESTAMP")).isNull()).alias("bad_day"),
                 F.count_if(padded).alias("padded_symbol")))


def vendor_quality_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_quality_counts(inputs.vendor_history(spark, tables_dir))


# -- history_for_requests -----------------------------------------------------------

def history_for_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Every request answered from stored history: one row per matched current record."""
    matched = vendor.match_requests(requests, vendor.current_vendor_records(history))
    return matched.select("request_id", "run_id", "symbol", F.col("day").alias("date"),
                          "record_id", *vendor_prices())


def history_for_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_for_requests(inputs.read(spark, tables_dir, "publish_requests"),
                                inputs.vendor_history(spark, tables_dir))


# -- request_coverage ---------------------------------------------------------------

def request_coverage(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per request: matched days, their range, and the calendar days it asked for."""
    answered = (history_for_requests(requests, history)
                .groupBy("request_id")
                .agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date")))
    start, end = dmy_day(F.col("start_date")), dmy_day(F.col("end_date"))
    asked = F.when(start <= end, F.datediff(end, start) + 1).otherwise(F.lit(0))
    return (requests.join(answered, "request_id", "left")
            .select("request_id", "run_id", "symbol",
                    F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
                    "first_date", "last_date", asked.cast("int").alias("requested_days")))


def request_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_coverage(inputs.read(spark, tables_dir, "publish_requests"),
                            inputs.vendor_history(spark, tables_dir))


# -- publisher_run_summary ----------------------------------------------------------

def publisher_run_summary(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Per publisher run: requests, distinct symbols, messages, empty requests, time span."""
    coverage = request_coverage(requests, history).join(
        requests.select("request_id", "requested_at"), "request_id")
    return (coverage.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("symbol").alias("symbols"),
                 F.sum("days").cast("bigint").alias("messages"),
                 F.count_if(F.col("days") == 0).alias("empty_requests"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at")))


def publisher_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_run_summary(inputs.read(spark, tables_dir, "publish_requests"),
                                 inputs.vendor_history(spark, tables_dir))


# -- universe_as_of -----------------------------------------------------------------

def universe_as_of(members: DataFrame, day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Members of every universe on ``day``, with their earliest ``added_on`` in force."""
    return (vendor.members_on(members, day)
            .groupBy("universe", "symbol").agg(F.min("added_on").alias("added_on")))


def universe_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_as_of(inputs.read(spark, tables_dir, "universe_members"))
