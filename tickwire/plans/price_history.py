"""Vendor prices made fit for returns: adjusted for splits, and checked for misprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwire.operators.keyed import latest_per_key
from tickwire.operators.vendor import current_vendor_records
from tickwire.plans import inputs
from tickwire.schemas import VENDOR_PRICE_COLUMNS, VENDOR_SCHEMA

PREVIOUS_CLOSE, VOLUME = "CH_PREVIOUS_CLS_PRICE", "CH_TOT_TRADED_QTY"
# How many closes before and after a day it is compared with, and how far it must be from their
# median: this many median deviations, and this share of the median.
NEIGHBOURS, DEVIATIONS, SHARE = 10, 6, 0.2


def _vendor_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(VENDOR_SCHEMA).parquet(inputs.table_path(tables_dir, "vendor_series"))


# -- split_adjusted_history -----------------------------------------------------------

def share_ratios(actions: DataFrame) -> DataFrame:
    """Per symbol the ``actions`` that change its share count: ex-date and old shares for one new.

    An action that was recorded again replaces its earlier record; one without two positive share
    counts, such as a dividend or a withdrawn split, has no effect.
    """
    newest = latest_per_key(actions, ["symbol", "ex_date", "kind"], ["recorded_at", "action_id"],
                            ["shares_before", "shares_after"])
    ratio = F.struct("ex_date", "kind", (F.col("shares_before") / F.col("shares_after")).alias("ratio"))
    return (newest.where("shares_before > 0 and shares_after > 0").groupBy("symbol")
            .agg(F.sort_array(F.collect_list(ratio)).alias("actions")))


def split_adjusted_history(history: DataFrame, actions: DataFrame) -> DataFrame:
    """The current vendor records in today's shares: prices times ``factor``, volume divided by it.

    The factor multiplies the ratios of all actions after the record's day. A symbol has few
    actions, so they travel as one list to its records instead of a range join.
    """
    current = current_vendor_records(history, [PREVIOUS_CLOSE, VOLUME]).withColumnRenamed("CH_SYMBOL", "symbol")
    later = F.filter("actions", lambda a: a["ex_date"] > F.col("day"))
    factor = F.coalesce(F.aggregate(later, F.lit(1.0), lambda product, a: product * a["ratio"]), F.lit(1.0))
    prices = VENDOR_PRICE_COLUMNS | {"previous_close": PREVIOUS_CLOSE}
    return (current.join(share_ratios(actions), "symbol", "left").withColumn("factor", factor)
            .select("symbol", F.col("CH_SERIES").alias("series"), F.col("day").alias("date"), "factor",
                    *((F.col(column) * F.col("factor")).alias(name) for name, column in prices.items()),
                    (F.col(VOLUME) / F.col("factor")).alias("volume")))


def split_adjusted_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_adjusted_history(_vendor_series(spark, tables_dir), inputs.read(spark, tables_dir, "corporate_actions"))


# -- price_outliers -------------------------------------------------------------------

def _median(values: Column) -> Column:
    """The mean of the middle two of ``NEIGHBOURS`` values."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(NEIGHBOURS // 2 - 1)) + F.get(ordered, F.lit(NEIGHBOURS // 2))) / 2


def _distances(side: str) -> Column:
    return F.transform(side, lambda close: F.abs(close - F.col(f"{side}_median")))


def price_outliers(history: DataFrame) -> DataFrame:
    """Closes that are out of line with those around them, by ``kind``.

    A ``spike`` is far from the closes before and after it, as a misprint is. A ``shift`` is far
    from those before only, and starts a new level: the last close before it that is no spike is
    far from the closes after it. One window over each symbol's days serves all comparisons.
    """
    closes = (current_vendor_records(history).where("CH_CLOSING_PRICE > 0 and CH_CLOSING_PRICE < double('infinity')")
              .select(F.col("CH_SYMBOL").alias("symbol"), F.col("CH_SERIES").alias("series"), F.col("day").alias("date"),
                      F.col("CH_CLOSING_PRICE").alias("close")))
    days = Window.partitionBy("symbol", "series").orderBy("date")
    sides = {"before": (-NEIGHBOURS, -1), "after": (1, NEIGHBOURS)}
    seen = closes.select("*", *(F.collect_list("close").over(days.rowsBetween(*rows)).alias(side) for side, rows in sides.items()))
    full = (F.size("before") == NEIGHBOURS) & (F.size("after") == NEIGHBOURS)
    medians = seen.select("*", *(F.when(full, _median(F.col(side))).alias(f"{side}_median") for side in sides))
    judged = medians.select("symbol", "series", "date", "close", *(f"{side}_median" for side in sides), *(
        _median(_distances(side)).alias(f"{side}_deviation") for side in sides))

    def far(close: Column, side: str) -> Column:
        distance, median = F.abs(close - F.col(f"{side}_median")), F.col(f"{side}_median")
        return F.coalesce((distance > DEVIATIONS * F.col(f"{side}_deviation")) & (distance > SHARE * median), F.lit(False))

    judged = judged.withColumn("spike", far(F.col("close"), "before") & far(F.col("close"), "after"))
    level = F.last(F.when(~F.col("spike"), F.col("close")), ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    kind = F.when(F.col("spike"), "spike").when(
        far(F.col("close"), "before") & ~far(F.col("close"), "after") & far(F.col("level"), "after"), "shift")
    return (judged.withColumn("level", level).withColumn("kind", kind).where("kind is not null")
            .select("symbol", "series", "date", "kind", "close", "before_median", "after_median"))


def price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(_vendor_series(spark, tables_dir))
