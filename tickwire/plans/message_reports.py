"""Reports over decoded topic messages: status, quality and hot keys.

Each ``*_job(spark, tables_dir)`` runs the report over the stored topic; the function
of the same name without the suffix takes a DataFrame of classified messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwire.functions import bar_key, utc_day
from tickwire.operators.status import ok_bars
from tickwire.plans import inputs
from tickwire.schemas import OK, PRICE_FIELDS, QUARANTINE_SCHEMA
from tickwire.session import run_folder, shared_root
from tickwire.sources.tables import append_table, read_table

MESSAGE_ID = ["topic", "partition", "offset"]


# -- message_status -----------------------------------------------------------------

def message_status(classified: DataFrame) -> DataFrame:
    """Status and typed bar of every message, identified by topic, partition, offset."""
    return classified.select(*MESSAGE_ID, "status", "symbol", "date", *PRICE_FIELDS)


def message_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_status(inputs.classified_messages(spark, tables_dir))


# -- quarantine_records -------------------------------------------------------------

def quarantine_records(classified: DataFrame) -> DataFrame:
    """Every message that is not a valid bar, value byte for byte, with its status."""
    return (classified.where(F.col("status") != F.lit(OK))
            .select(*MESSAGE_ID, "value", "status"))


def quarantine_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored topic's rejected messages to a new quarantine table."""
    table = f"{run_folder(spark, 'quarantine')}/messages"
    append_table(spark, quarantine_records(inputs.classified_messages(spark, tables_dir)), table,
                 QUARANTINE_SCHEMA)
    return read_table(spark, table, QUARANTINE_SCHEMA)


# -- message_status_counts ----------------------------------------------------------

def message_status_counts(classified: DataFrame) -> DataFrame:
    """Messages per topic, partition, UTC day of the message timestamp and status."""
    return (classified.groupBy("topic", "partition", utc_day(F.col("timestamp")).alias("day"),
                               "status")
            .agg(F.count(F.lit(1)).alias("messages")))


def message_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_status_counts(inputs.classified_messages(spark, tables_dir))


# -- bar_sanity_flags ---------------------------------------------------------------

def bar_sanity_flags(classified: DataFrame) -> DataFrame:
    """Valid bars whose prices contradict each other, with the first reason found.

    Reasons in order: not_finite, not_positive, high_below_low, open_outside,
    close_outside, vwap_outside. Bars with no reason give no row.
    """
    prices = [F.col(p) for p in PRICE_FIELDS]
    not_finite = F.exists(F.array(*prices), lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    not_positive = F.exists(F.array(*prices), lambda x: x <= F.lit(0.0))

    def outside(c: str):
        return (F.col(c) < F.col("low")) | (F.col(c) > F.col("high"))

    reason = (F.when(not_finite, F.lit("not_finite"))
              .when(not_positive, F.lit("not_positive"))
              .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
              .when(outside("open"), F.lit("open_outside"))
              .when(outside("close"), F.lit("close_outside"))
              .when(outside("vwap"), F.lit("vwap_outside")))
    return (ok_bars(classified)
            .select(*MESSAGE_ID, "symbol", "date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def bar_sanity_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_sanity_flags(inputs.classified_messages(spark, tables_dir))


# -- key_value_mismatch -------------------------------------------------------------

def key_value_mismatch(classified: DataFrame) -> DataFrame:
    """Keyed valid messages whose key is not ``SYMBOL:yyyy-MM-dd`` of the bar inside."""
    expected = bar_key(F.col("symbol"), F.col("date"))
    wrong = expected.isNull() | (F.col("key") != expected)
    return (ok_bars(classified).where(F.col("key").isNotNull() & wrong)
            .select(*MESSAGE_ID, "key", "symbol", "date"))


def key_value_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_value_mismatch(inputs.classified_messages(spark, tables_dir))


# -- late_bars ----------------------------------------------------------------------

def late_bars(classified: DataFrame, lookback_days: int = 65) -> DataFrame:
    """Valid bars dated more than ``lookback_days`` before their message day, or after it."""
    message_day = utc_day(F.col("timestamp"))
    days_late = F.datediff(message_day, F.col("date"))
    return (ok_bars(classified).where(F.col("date").isNotNull())
            .select(*MESSAGE_ID, "symbol", "date", message_day.alias("message_day"),
                    days_late.alias("days_late"))
            .where((F.col("days_late") > lookback_days) | (F.col("days_late") < 0)))


def late_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_bars(inputs.classified_messages(spark, tables_dir))


# -- top_symbols_by_messages --------------------------------------------------------

def top_symbols_by_messages(classified: DataFrame, top: int = 10) -> DataFrame:
    """The symbols ranked within the first ``top`` by valid messages, ties kept.

    Counting is a partial aggregation, so a hot symbol costs one row per map task.
    The rank of a symbol is 1 plus the number of symbols with strictly more messages;
    it is computed from the histogram of counts at or above the ``top``-th count,
    which has at most ``top`` distinct values. The threshold and the total for
    ``share`` are scalar subqueries over the per-symbol counts.
    """
    named = ok_bars(classified).where(F.col("symbol").isNotNull())
    # One row per symbol spelling: computed once (checkpointed to the shared folder),
    # then read for the threshold, the ranks and the total.
    shared_root(classified.sparkSession)
    counts = (named.groupBy("symbol").agg(F.count(F.lit(1)).alias("messages"))
              .checkpoint(eager=True))
    threshold = (counts.select("messages").orderBy(F.desc("messages")).limit(top)
                 .agg(F.min("messages")).scalar())
    total = counts.agg(F.sum("messages")).scalar()
    leaders = counts.where(F.col("messages") >= threshold)
    histogram = leaders.groupBy("messages").agg(F.count(F.lit(1)).alias("symbols"))
    # At most ``top`` rows: the counts at or above the top-th count.
    higher_first = Window.orderBy(F.desc("messages")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.sum("symbols").over(higher_first)
    ranks = histogram.select("messages", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return (leaders.join(F.broadcast(ranks), "messages")
            .where(F.col("rank") <= top)
            .select("symbol", "messages", "rank",
                    (F.col("messages") / total).cast("double").alias("share")))


def top_symbols_by_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_symbols_by_messages(inputs.classified_messages(spark, tables_dir))


# -- unknown_symbols ----------------------------------------------------------------

def unknown_symbols(classified: DataFrame, listings: DataFrame) -> DataFrame:
    """Symbol spellings on valid messages that equal no listed symbol exactly.

    Messages are first reduced to one row per spelling, so the anti join with the
    listings only sees distinct spellings.
    """
    per_symbol = (ok_bars(classified).where(F.col("symbol").isNotNull())
                  .groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("messages"),
                       F.min("timestamp").alias("first_seen"),
                       F.max("timestamp").alias("last_seen")))
    listed = listings.select("symbol").distinct()
    return per_symbol.join(listed, "symbol", "left_anti")


def unknown_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_symbols(inputs.classified_messages(spark, tables_dir),
                           inputs.read(spark, tables_dir, "listings"))


# -- approx_distinct_bar_keys -------------------------------------------------------

def approx_distinct_bar_keys(classified: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per topic partition: exact valid messages and estimated distinct symbol-days.

    HyperLogLog++ with a 1% relative standard deviation; sketches merge across tasks,
    so no partition's keys are ever gathered in one place.
    """
    ok = ok_bars(classified)
    bar_key_text = F.when(F.col("symbol").isNotNull() & F.col("date").isNotNull(),
                          F.struct("symbol", "date"))
    return (ok.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("ok_messages"),
                 F.approx_count_distinct(bar_key_text, relative_error).alias("distinct_keys")))


def approx_distinct_bar_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_bar_keys(inputs.classified_messages(spark, tables_dir))
