"""Upkeep of the bar table: compaction, repair, incremental loads and quarantine retries."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.keyed import latest_per_key
from tickwire.operators.status import classify_messages, ok_bars
from tickwire.operators.vendor import current_vendor_records
from tickwire.plans import inputs
from tickwire.plans.bar_reports import BAR_KEY
from tickwire.plans.consumers import resume_positions
from tickwire.plans.ingest import BAR_PARTITION, append_bars, ingest
from tickwire.plans.message_reports import MESSAGE_ID, quarantine_records
from tickwire.plans.publish import publish_and_ingest, record_messages
from tickwire.plans.topic_reports import PARTITION, read_from_positions
from tickwire.schemas import (BAD_DATE, BAD_JSON, BAR_FIELDS, BAR_SCHEMA, COMMIT_SCHEMA, LOAD_SCHEMA, OK,
                              QUARANTINE_SCHEMA)
from tickwire.session import run_folder
from tickwire.sources.tables import append_table, read_table, replace_table


# -- bar_table_compaction -----------------------------------------------------------

def newest_versions(loads: DataFrame) -> DataFrame:
    """The newest row of each symbol and day by send time, then load order.

    Rows without a symbol or a day belong to none, so all of them stay.
    """
    keyed = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    kept = latest_per_key(loads.where(keyed), BAR_KEY, ["sent_at", "row_id"])
    return kept.select(*loads.columns).union(loads.where(~keyed))


def compact_bar_table(spark: SparkSession, table: str) -> None:
    """Rewrite a table of loads so that each symbol and day keeps its newest version.

    The rows to keep are complete in a staging folder before any day is replaced.
    """
    replace_table(spark, newest_versions(read_table(spark, table, LOAD_SCHEMA)), table, LOAD_SCHEMA, BAR_PARTITION)


def bar_table_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{run_folder(spark, 'compaction')}/bar_loads"
    append_table(spark, inputs.read(spark, tables_dir, "bar_loads"), table, LOAD_SCHEMA, partition_by=BAR_PARTITION)
    compact_bar_table(spark, table)
    return read_table(spark, table, LOAD_SCHEMA)


# -- fill_missing_bars --------------------------------------------------------------

def fill_missing_bars(spark: SparkSession, history: DataFrame, folder: str, series: str = "EQ") -> DataFrame:
    """Publish and ingest the vendor's days that the table ``folder``/bars lacks.

    Returns the bars that were added. Records with a NULL price end in quarantine.
    """
    current = current_vendor_records(history.where(F.col("CH_SERIES") == F.lit(series)))
    current = current.where("CH_SYMBOL is not null")  # a record without a symbol would be missing for ever
    known = read_table(spark, f"{folder}/bars", BAR_SCHEMA).select(
        F.col("symbol").alias("CH_SYMBOL"), F.col("date").alias("day")).distinct()
    missing = current.join(known, ["CH_SYMBOL", "day"], "left_anti")
    sent = publish_and_ingest(spark, record_messages(missing), folder)
    return ok_bars(classify_messages(sent)).select(*BAR_FIELDS)


def fill_missing_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "fill-missing-bars")
    append_bars(spark, inputs.read(spark, tables_dir, "daily_bars"), f"{folder}/bars")
    return fill_missing_bars(spark, inputs.vendor_history(spark, tables_dir), folder)


# -- ingest_since_commit ------------------------------------------------------------

def ingest_since_commit(spark: SparkSession, messages: DataFrame, commits: str, bar_table: str,
                        quarantine_table: str, group_id: str = "bars-ingest") -> DataFrame:
    """Ingest a group's unread messages, then append its new positions to ``commits``.

    Positions are committed last: a run that fails before reads the same messages again.
    Returns one row per partition of the topic with what was read.
    """
    committed = read_table(spark, commits, COMMIT_SCHEMA)
    starts = spark.createDataFrame(resume_positions(committed, messages, group_id).collect(),
                                   "topic string, partition int, start_offset long")
    unread = read_from_positions(messages, starts)
    read = classify_messages(unread).groupBy(*PARTITION).agg(
        F.count("*").alias("messages"), F.count_if(F.col("status") == F.lit(OK)).alias("ok_messages"),
        (F.max("offset") + 1).alias("next_offset"))
    report = spark.createDataFrame(starts.join(read, PARTITION, "left").select(
        F.lit(group_id).alias("group_id"), *PARTITION, "start_offset",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "ok_messages")),
        F.coalesce(F.col("messages") - F.col("ok_messages"), F.lit(0)).alias("quarantined"),
        F.coalesce("next_offset", "start_offset").alias("committed_offset")).collect(),
        "group_id string, topic string, partition int, start_offset long, messages long, ok_messages long, "
        "quarantined long, committed_offset long")
    # On a live topic more messages may have arrived; they are left to the next run.
    counted = reduce(or_, ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & (F.col("offset") < r["committed_offset"])
                           for r in report.collect()), F.lit(False))
    ingest(spark, unread.where(counted), bar_table, quarantine_table)
    append_table(spark, report.select("group_id", *PARTITION, "committed_offset", F.current_timestamp().alias("committed_at"),
                                      F.lit(None).cast("string").alias("metadata")), commits, COMMIT_SCHEMA)
    return report


def ingest_since_commit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One incremental run into a new table of the catalog."""
    folder = run_folder(spark, "ingest-since-commit")
    append_table(spark, inputs.read(spark, tables_dir, "consumer_commits"), f"{folder}/commits", COMMIT_SCHEMA)
    return ingest_since_commit(spark, inputs.topic_messages(spark, tables_dir), f"{folder}/commits",
                               f"daily_bars_{uuid.uuid4().hex[:12]}", f"{folder}/quarantine")


# -- quarantine_retry ---------------------------------------------------------------

_MARK = b"\xef\xbb\xbf"
_DAY_FIRST = r'("date"\s*:\s*")(\d{2})-(\d{2})-(\d{4})"'


def repaired_messages(quarantine: DataFrame) -> DataFrame:
    """Quarantined messages that are valid bars once two known faults are mended.

    A byte-order mark before the payload is dropped, and a date written day first is
    turned round. Each message is then judged again by the usual rules. ``payload`` is its value as
    it was quarantined.
    """
    value = F.when(F.substring("value", 1, 3) == F.lit(_MARK), F.substring("value", 4, 1 << 30)).otherwise(F.col("value"))
    turned = F.regexp_replace(value.cast("string"), _DAY_FIRST, '$1$4-$3-$2"').cast("binary")
    mendable = quarantine.where(F.col("status").isin(BAD_JSON, BAD_DATE)).select(
        *MESSAGE_ID, F.col("status").alias("old_status"), F.col("value").alias("payload"), turned.alias("value"))
    return ok_bars(classify_messages(mendable)).select(*MESSAGE_ID, "old_status", *BAR_FIELDS, "payload")


def retry_quarantine(spark: SparkSession, quarantine_table: str, bar_table: str) -> DataFrame:
    """Append the bars of mended messages and leave only the others in quarantine.

    Messages of a topic folder have no partition or offset, so their payload tells them apart.
    """
    staging = f"{run_folder(spark, 'quarantine-retry')}/repaired"
    quarantine = read_table(spark, quarantine_table, QUARANTINE_SCHEMA)
    repaired = repaired_messages(quarantine)
    repaired.write.parquet(staging)
    repaired = spark.read.schema(repaired.schema).parquet(staging)
    append_bars(spark, repaired.select(*BAR_FIELDS), bar_table)
    same = reduce(and_, (quarantine[c].eqNullSafe(repaired[c]) for c in MESSAGE_ID), quarantine["value"] == repaired["payload"])
    replace_table(spark, quarantine.join(repaired, same, "left_anti"), quarantine_table, QUARANTINE_SCHEMA)
    return repaired.drop("payload")


def quarantine_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "quarantine-retry")
    append_table(spark, quarantine_records(inputs.classified_messages(spark, tables_dir)), f"{folder}/quarantine",
                 QUARANTINE_SCHEMA)
    return retry_quarantine(spark, f"{folder}/quarantine", f"{folder}/bars")
