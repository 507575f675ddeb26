"""Stored summaries of the topic that tell how many distinct bars any range of days carried.

A day of a topic has one row: its number of valid messages, and a HyperLogLog sketch of their
symbols and dates. Sketches merge, so a range needs only the rows of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from tickwire.functions.calendar import utc_day
from tickwire.operators.status import classify_messages, ok_bars
from tickwire.plans import inputs
from tickwire.session import run_folder
from tickwire.sources.storage import drop_run_folder
from tickwire.sources.tables import read_table, replace_table

SUMMARY_SCHEMA = StructType([
    StructField("month", DateType()), StructField("topic", StringType()), StructField("day", DateType()),
    StructField("ok_messages", LongType()), StructField("keys", BinaryType())])
# 2**14 registers: a standard error of 0.8 percent.
SKETCH_BITS = 14


def _merged() -> tuple[Column, Column]:
    return F.sum("ok_messages").alias("ok_messages"), F.hll_union_agg("keys").alias("keys")


def summarise_days(messages: DataFrame) -> DataFrame:
    """A summary for each topic and UTC day of ``messages``."""
    keyed = ok_bars(classify_messages(messages)).where("symbol is not null and date is not null")
    key = F.to_json(F.struct("symbol", "date"))
    return keyed.groupBy("topic", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("ok_messages"), F.hll_sketch_agg(key, SKETCH_BITS).alias("keys")).select(
        F.trunc("day", "month").alias("month"), "topic", "day", "ok_messages", "keys")


def add_to_summaries(spark: SparkSession, messages: DataFrame, table: str) -> None:
    """Merge new ``messages`` into the summaries of their days; only the months of these are rewritten."""
    staged = run_folder(spark, "day-summaries")
    summarise_days(messages).write.parquet(staged)
    new = spark.read.schema(SUMMARY_SCHEMA).parquet(staged)
    months = [row["month"] for row in new.select("month").distinct().collect()]  # bounded by the calendar
    stored = read_table(spark, table, SUMMARY_SCHEMA).where(F.col("month").isin(months))
    both = stored.unionByName(new).groupBy("month", "topic", "day").agg(*_merged())
    replace_table(spark, both.select(*SUMMARY_SCHEMA.names), table, SUMMARY_SCHEMA, ["month"])
    drop_run_folder(spark, staged)


def distinct_keys_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per topic the valid messages and about how many distinct bars two days and those between carried."""
    return (summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("topic").agg(*_merged())
            .select("topic", "ok_messages", F.hll_sketch_estimate("keys").alias("distinct_keys")))


def distinct_keys_by_range(summaries: DataFrame) -> DataFrame:
    """The same for every range of whole months that begins and ends with messages."""
    months = summaries.groupBy("topic", "month").agg(*_merged())
    ends = months.select("topic", F.col("month").alias("last_month"))
    spans = months.select("topic", F.col("month").alias("first_month")).join(ends, "topic").where("first_month <= last_month")
    return (spans.join(months, "topic").where("month between first_month and last_month")
            .groupBy("topic", "first_month", "last_month").agg(*_merged())
            .select("topic", "first_month", "last_month", "ok_messages", F.hll_sketch_estimate("keys").alias("distinct_keys")))


def distinct_keys_by_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{run_folder(spark, 'distinct-keys')}/summaries"
    add_to_summaries(spark, inputs.topic_messages(spark, tables_dir), table)
    return distinct_keys_by_range(read_table(spark, table, SUMMARY_SCHEMA))
