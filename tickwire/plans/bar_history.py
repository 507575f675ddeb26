"""What was known when: versions of every bar, and indexes of universes as they stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwire.operators.status import ok_bars
from tickwire.operators.vendor import current_vendor_records, request_days
from tickwire.plans import inputs
from tickwire.schemas import PRICE_FIELDS


# -- bar_version_history ------------------------------------------------------------

def bar_version_history(loads: DataFrame, classified: DataFrame) -> DataFrame:
    """One row for each run of equal prices of a symbol and day, with when it was known.

    Loaded rows count from when they were sent, valid messages from their timestamp;
    at equal times loads come first. NULL prices equal NULL and NaN equals NaN. The
    last version of a bar is open: its ``known_until`` is NULL.
    """
    def seen(rows: DataFrame, time: str, source: int, *order: Column) -> DataFrame:
        return rows.where("symbol is not null and date is not null").select(
            "symbol", "date", F.struct(*PRICE_FIELDS).alias("prices"), F.col(time).alias("known_from"),
            F.struct(F.col(time).alias("time"), F.lit(source).alias("source"), *order).alias("place"))

    loaded = seen(loads, "sent_at", 0, F.col("row_id").alias("at"), F.lit(0).alias("partition"), F.lit("").alias("topic"))
    sent = seen(ok_bars(classified), "timestamp", 1, F.col("offset").alias("at"), F.col("partition"), F.col("topic"))
    in_order = Window.partitionBy("symbol", "date").orderBy("place")
    versions = loaded.union(sent).withColumn("same", F.lag("prices").over(in_order).eqNullSafe(F.col("prices")))
    return (versions.where(~F.col("same"))
            .select("symbol", "date", F.row_number().over(in_order).alias("version"), "prices.*", "known_from",
                    F.lead("known_from").over(in_order).alias("known_until")))


def bar_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_version_history(inputs.read(spark, tables_dir, "bar_loads"),
                               inputs.classified_messages(spark, tables_dir))


# -- universe_index -----------------------------------------------------------------

def universe_index(history: DataFrame, members: DataFrame, series: str = "EQ") -> DataFrame:
    """Daily level of each universe, all members weighing the same.

    A day's growth is the mean of its members' close over previous close; members count
    as they stood on that day. The level starts from 100.
    """
    current = current_vendor_records(history.where(F.col("CH_SERIES") == F.lit(series)), ["CH_PREVIOUS_CLS_PRICE"])
    close, previous = F.col("CH_CLOSING_PRICE"), F.col("CH_PREVIOUS_CLS_PRICE")
    usable = lambda price: (price > 0) & (price < float("inf"))  # NaN is above infinity
    ratios = current.where(usable(close) & usable(previous)).select(
        F.col("CH_SYMBOL").alias("symbol"), F.col("day").alias("date"), (close / previous).alias("ratio"))
    spans = members.select("universe", "symbol", "added_on", "removed_on").distinct()
    in_force = (F.col("added_on") <= F.col("date")) & (
        F.col("removed_on").isNull() | (F.col("date") < F.col("removed_on")))
    daily = (ratios.join(spans, "symbol").where(in_force).dropDuplicates(["universe", "symbol", "date"])
             .groupBy("universe", "date").agg(F.count("*").alias("members"), F.avg("ratio").alias("growth")))
    # One row per universe and trading day.
    so_far = Window.partitionBy("universe").orderBy("date")
    return daily.withColumn("level", 100 * F.product("growth").over(so_far))


def universe_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_index(inputs.vendor_history(spark, tables_dir), inputs.read(spark, tables_dir, "universe_members"))


# -- bars_known_at_request ----------------------------------------------------------

def bars_known_at_request(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Each request's bars as the table of ``loads`` stood when it was made.

    Of the rows of a symbol and day that were loaded by then, the one sent last counts. Requests
    and loads go through one window per symbol and day, in order of time: a request meets the
    newest version so far, and no pair of a request and a version is ever built.
    """
    version = ["sent_at", "row_id", "loaded_at", *PRICE_FIELDS]
    request = ["request_id", "requested_at"]
    asked = request_days(requests).where("symbol is not null").select(
        "symbol", F.col("day").alias("date"), F.col("requested_at").alias("at"), F.struct(*request).alias("request"))
    loaded = loads.where("symbol is not null and date is not null").select(
        "symbol", "date", F.col("loaded_at").alias("at"), F.struct(*version).alias("version"))
    # A row that was loaded at the very moment of a request is known to it.
    so_far = Window.partitionBy("symbol", "date").orderBy("at", F.col("request").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = loaded.unionByName(asked, allowMissingColumns=True).withColumn("known", F.max("version").over(so_far))
    return known.where("request is not null and known is not null").select(
        "request.request_id", "date", "symbol", "request.requested_at", "known.row_id", "known.loaded_at",
        *(f"known.{price}" for price in PRICE_FIELDS))


def bars_known_at_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars_known_at_request(inputs.read(spark, tables_dir, "publish_requests"), inputs.read(spark, tables_dir, "bar_loads"))
