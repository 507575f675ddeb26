"""Ingest topic messages into the bar table, in three strictness modes.

================  =============================  ===================  ======================
mode              fatal (the run fails)          dropped silently     quarantined
================  =============================  ===================  ======================
``passthrough``   null_payload, bad_utf8,        (names not checked)  bad_number, bad_date
                  bad_json
``validated``     null_payload, bad_utf8,        missing_field        bad_date
                  bad_json, bad_number
``tolerant``      nothing                        nothing              every non-ok status
================  =============================  ===================  ======================

A fatal record raises inside the write of the bar table, which is the first write, so
a failing run appends nothing to either table. The default is ``tolerant``: a fatal
record would otherwise block a stream on every restart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.functions import bar_message_value
from tickwire.operators.status import classify_messages
from tickwire.operators.validate import fail_on, kept_bars, quarantined
from tickwire.plans import inputs
from tickwire.plans.bar_reports import latest_bars
from tickwire.schemas import (BAD_DATE, BAD_JSON, BAD_NUMBER, BAD_UTF8, BAR_FIELDS,
                              BAR_SCHEMA, MISSING_FIELD, NULL_PAYLOAD, OK, PRICE_FIELDS,
                              QUARANTINE_SCHEMA)
from tickwire.session import run_folder
from tickwire.sources import storage
from tickwire.sources.tables import append_table, merge_by_key, read_table
from tickwire.sources.topic import read_topic, write_topic


# Every writer of a bar table lays it out by the month of this column.
BAR_PARTITION = ("date",)


@dataclass(frozen=True)
class IngestRules:
    require_fields: bool
    fatal: tuple[str, ...]
    quarantine: tuple[str, ...]


RULES = {
    "passthrough": IngestRules(False, (NULL_PAYLOAD, BAD_UTF8, BAD_JSON), (BAD_NUMBER, BAD_DATE)),
    "validated": IngestRules(True, (NULL_PAYLOAD, BAD_UTF8, BAD_JSON, BAD_NUMBER), (BAD_DATE,)),
    "tolerant": IngestRules(True, (), (NULL_PAYLOAD, BAD_UTF8, BAD_JSON, MISSING_FIELD,
                                       BAD_NUMBER, BAD_DATE)),
}


def ingest_frames(messages: DataFrame, mode: str = "tolerant") -> tuple[DataFrame, DataFrame]:
    """(bars, quarantine) for a batch or streaming DataFrame of messages.

    Both frames carry the fail-fast check of the mode, so either one raises when it
    meets a fatal record.
    """
    rules = RULES[mode]
    classified = fail_on(classify_messages(messages, rules.require_fields), rules.fatal,
                         f"{mode} ingest")
    return kept_bars(classified), quarantined(classified, rules.quarantine)


def ingest(spark: SparkSession, messages: DataFrame, bar_table: str, quarantine_table: str,
           mode: str = "tolerant", fmt: str = "parquet") -> None:
    """Append the messages' bars to ``bar_table`` and rejects to ``quarantine_table``.

    Both tables are created on first use. Messages are decoded once, into a staging
    table in the shared folder (payload bytes only for rejected rows); both tables are
    written from there. A fatal record fails the staging, before either table is touched.
    """
    rules = RULES[mode]
    classified = fail_on(classify_messages(messages, rules.require_fields), rules.fatal,
                         f"{mode} ingest")
    slim = classified.select(
        "topic", "partition", "offset", "status", *BAR_FIELDS,
        F.when(F.col("status") != F.lit(OK), F.col("value")).alias("value"),
    )
    staging = run_folder(spark, "ingest-staging")
    try:
        slim.write.parquet(staging)
        slim = spark.read.schema(slim.schema).parquet(staging)
        append_bars(spark, kept_bars(slim), bar_table, fmt)
        append_table(spark, quarantined(slim, rules.quarantine), quarantine_table,
                     QUARANTINE_SCHEMA, fmt)
    finally:
        storage.drop_run_folder(spark, staging)


def _ingest_job(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    out = run_folder(spark, f"ingest-{mode}")
    ingest(spark, inputs.topic_messages(spark, tables_dir), f"{out}/bars", f"{out}/quarantine",
           mode)
    return read_table(spark, f"{out}/bars", BAR_SCHEMA)


def ingest_passthrough_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passthrough ingest of the stored topic into a new bar table (fails on fatal records)."""
    return _ingest_job(spark, tables_dir, "passthrough")


def ingest_validated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated ingest of the stored topic into a new bar table (fails on fatal records)."""
    return _ingest_job(spark, tables_dir, "validated")


def ingest_tolerant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant ingest of the stored topic into a new bar table and quarantine table."""
    return _ingest_job(spark, tables_dir, "tolerant")


def ingest_folder(spark: SparkSession, topic_folder: str, bar_table: str,
                  quarantine_table: str, mode: str = "tolerant") -> None:
    """Ingest a topic folder written by :func:`tickwire.sources.topic.write_topic`."""
    ingest(spark, read_topic(spark, topic_folder), bar_table, quarantine_table, mode)


# -- bar table maintenance ----------------------------------------------------------

def append_bars(spark: SparkSession, batch: DataFrame, bar_table: str, fmt: str = "parquet") -> None:
    """Append bars as they are: nothing merged, updated or removed; wrong schema refused."""
    append_table(spark, batch, bar_table, BAR_SCHEMA, fmt, BAR_PARTITION)


def bars_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new bar table from the stored bars, then the stored topic's valid bars appended."""
    table = f"{run_folder(spark, 'bars-append')}/daily_bars"
    append_bars(spark, inputs.read(spark, tables_dir, "daily_bars"), table)
    append_bars(spark, ingest_frames(inputs.topic_messages(spark, tables_dir))[0], table)
    return read_table(spark, table, BAR_SCHEMA)


def upsert_bars(spark: SparkSession, latest: DataFrame, bar_table: str, fmt: str = "parquet") -> None:
    """Replace every row of a (symbol, date) present in ``latest`` by that one bar.

    ``latest`` holds one bar per (symbol, date), e.g. the newest topic bars. The table
    is partitioned by month and only the months in ``latest`` are rewritten. Running it
    twice with the same input leaves the table as after the first run.
    """
    merge_by_key(spark, latest.select(*BAR_FIELDS), bar_table, BAR_SCHEMA, ["symbol", "date"],
                 partition_column=BAR_PARTITION[0], fmt=fmt)


def bars_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new bar table from the stored bars, then the topic's newest bars merged into it."""
    table = f"{run_folder(spark, 'bars-upsert')}/daily_bars"
    append_bars(spark, inputs.read(spark, tables_dir, "daily_bars"), table)
    upsert_bars(spark, latest_bars(inputs.classified_messages(spark, tables_dir)), table)
    return read_table(spark, table, BAR_SCHEMA)


# -- encode_bars --------------------------------------------------------------------

def encode_bars(bars: DataFrame) -> DataFrame:
    """One keyless JSON message per bar row, repeats included."""
    value = bar_message_value(F.col("symbol"), F.date_format("date", "yyyy-MM-dd"),
                              [F.col(p) for p in PRICE_FIELDS])
    return bars.select(F.lit(None).cast("binary").alias("key"), value.alias("value"))


def encode_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the stored bar table and append the messages to a new topic folder."""
    folder = run_folder(spark, "encode-bars")
    write_topic(encode_bars(inputs.read(spark, tables_dir, "daily_bars")), folder, "bars.replay")
    return read_topic(spark, folder).select("key", "value")
