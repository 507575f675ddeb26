"""Publish daily bars from vendor history to a topic.

The publisher selects a universe's members on a day, takes the current vendor record
of each member and trading day within a lookback window, and sends one keyless JSON
message per record. Stored history is a DataFrame; a remote vendor is reached with
``mapInPandas`` over request rows (see :func:`fetch_history`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwire.functions import bar_message_value
from tickwire.operators import vendor
from tickwire.plans import inputs
from tickwire.plans.ingest import ingest_folder
from tickwire.plans.vendor_reports import history_for_requests
from tickwire.schemas import BAR_SCHEMA, VENDOR_DAY_COLUMN, VENDOR_PRICE_COLUMNS, VENDOR_SCHEMA
from tickwire.session import run_folder, shared_root
from tickwire.sources.tables import read_table
from tickwire.sources.topic import read_topic, write_topic

DAILY_TOPIC = "bars.daily"
BACKFILL_TOPIC = "bars.daily.backfill"


@dataclass(frozen=True)
class PublishParams:
    """Which bars a publisher run sends."""
    universe: str = "TOP30"
    as_of: dt.date = dt.date(2024, 12, 31)
    lookback_days: int = 65
    series: str = "EQ"


def record_messages(records: DataFrame, symbol: str = "CH_SYMBOL",
                    day_text: str = VENDOR_DAY_COLUMN, extra: Sequence[Column] = ()) -> DataFrame:
    """One keyless message per vendor record: the seven bar names, NULLs as null.

    ``extra`` columns are carried next to ``key`` and ``value``.
    """
    prices = [F.col(c) for c in VENDOR_PRICE_COLUMNS.values()]
    return records.select(F.lit(None).cast("binary").alias("key"),
                          bar_message_value(F.col(symbol), F.col(day_text), prices).alias("value"),
                          *extra)


def lookback_history(history: DataFrame, members: DataFrame,
                     params: PublishParams = PublishParams()) -> DataFrame:
    """Current records of the universe's members in the lookback window."""
    symbols = vendor.universe_symbols(members, params.universe, params.as_of)
    return vendor.lookback_records(history, symbols, params.as_of, params.lookback_days,
                                   params.series)


def publish_history(history: DataFrame, members: DataFrame,
                    params: PublishParams = PublishParams()) -> DataFrame:
    """The messages of one publisher run from stored history."""
    return record_messages(lookback_history(history, members, params))


def publish_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the TOP30 lookback to a new topic folder and return its messages."""
    folder = run_folder(spark, "publish-history")
    write_topic(publish_history(inputs.vendor_history(spark, tables_dir),
                                inputs.read(spark, tables_dir, "universe_members")),
                folder, DAILY_TOPIC)
    return read_topic(spark, folder).select("key", "value")


# -- publish_backfill ---------------------------------------------------------------

def publish_backfill(history: DataFrame, members: DataFrame,
                     params: PublishParams = PublishParams()) -> DataFrame:
    """Messages for the whole stored history of the members on ``params.as_of``."""
    symbols = vendor.universe_symbols(members, params.universe, params.as_of)
    return record_messages(vendor.records_of(history, symbols, params.series))


def publish_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "publish-backfill")
    write_topic(publish_backfill(inputs.vendor_history(spark, tables_dir),
                                 inputs.read(spark, tables_dir, "universe_members")),
                folder, BACKFILL_TOPIC)
    return read_topic(spark, folder).select("key", "value")


# -- publish_runs -------------------------------------------------------------------

def publish_runs(requests: DataFrame, history: DataFrame) -> DataFrame:
    """The messages every recorded request would have published, with its ids and day."""
    answered = history_for_requests(requests, history)
    prices = [F.col(p) for p in VENDOR_PRICE_COLUMNS]
    value = bar_message_value(F.col("symbol"), F.date_format("date", "yyyy-MM-dd"), prices)
    return answered.select("run_id", "request_id", "date",
                           F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every run into a new topic folder; return the messages with their ids."""
    folder = run_folder(spark, "publish-runs")
    staged = f"{folder}/staged"
    runs = publish_runs(inputs.read(spark, tables_dir, "publish_requests"),
                        inputs.vendor_history(spark, tables_dir))
    runs.write.parquet(staged)
    replay = spark.read.parquet(staged)
    write_topic(replay.select("key", "value"), f"{folder}/topic", DAILY_TOPIC)
    return replay


# -- history_to_table ---------------------------------------------------------------

def history_to_table(spark: SparkSession, history: DataFrame, members: DataFrame,
                     folder: str, params: PublishParams = PublishParams()) -> DataFrame:
    """Publish the lookback to ``folder``/topic, then ingest it tolerantly into a table.

    Each run's messages have a folder of their own in the topic, and a run ingests
    just that one: earlier runs' messages are in the table already.
    """
    publish_and_ingest(spark, publish_history(history, members, params), folder)
    return read_table(spark, f"{folder}/bars", BAR_SCHEMA)


def publish_and_ingest(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Append messages to ``folder``/topic and ingest just these; return them as read."""
    run = f"{folder}/topic/run={uuid.uuid4().hex}"
    write_topic(messages, run, DAILY_TOPIC)
    ingest_folder(spark, run, f"{folder}/bars", f"{folder}/quarantine", "tolerant")
    return read_topic(spark, run)


def history_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_to_table(spark, inputs.vendor_history(spark, tables_dir),
                            inputs.read(spark, tables_dir, "universe_members"),
                            run_folder(spark, "history-to-table"))


# -- remote fetch -------------------------------------------------------------------

# fetch(symbol, series, start_date, end_date) -> pandas frame with vendor columns.
Fetch = Callable[[str, str, str, str], pd.DataFrame]
# From how many fetched rows on a task hands them over, so that it never holds many answers.
HELD_ROWS = 10_000

_VENDOR_FIELDS = [f for f in VENDOR_SCHEMA.fields if f.name not in ("record_id", "CH_SYMBOL",
                                                                     "CH_SERIES", "updated_at")]
FETCHED_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("run_id", LongType()),
    StructField("symbol", StringType()), StructField("series", StringType()),
    *_VENDOR_FIELDS,
    StructField("error", StringType()),
])


def _fetch_partition(fetch: Fetch):
    names = [f.name for f in FETCHED_SCHEMA.fields]
    vendor_names = [f.name for f in _VENDOR_FIELDS]

    def run(batches):
        out, held = [], 0
        for requests in batches:
            for req in requests.itertuples(index=False):
                base = {"request_id": req.request_id, "run_id": req.run_id,
                        "symbol": req.symbol, "series": req.series}
                try:
                    rows = fetch(req.symbol, req.series, req.start_date, req.end_date)
                    rows = rows.reindex(columns=vendor_names)
                    for key, value in base.items():
                        rows[key] = value
                    rows["error"] = None
                    out.append(rows)
                except Exception as exc:
                    out.append(pd.DataFrame([{**base, "error": f"{type(exc).__name__}: {exc}"}]))
                held += len(out[-1]) + 1  # an empty answer takes room, too
                if held >= HELD_ROWS:
                    yield _conform(pd.concat(out, ignore_index=True).reindex(columns=names))
                    out, held = [], 0
        if out:
            yield _conform(pd.concat(out, ignore_index=True).reindex(columns=names))

    return run


def _conform(frame: pd.DataFrame) -> pd.DataFrame:
    """Plain numpy-backed columns in the dtypes of :data:`FETCHED_SCHEMA`."""
    for field in FETCHED_SCHEMA.fields:
        column = frame[field.name]
        if isinstance(field.dataType, StringType):
            frame[field.name] = column.astype(object).where(column.notna(), None)
        elif isinstance(field.dataType, LongType):
            frame[field.name] = column.astype("Int64")
        else:
            frame[field.name] = pd.to_numeric(column, errors="coerce").astype("float64")
    return frame


def fetch_history(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Call ``fetch`` once per request row, in parallel across tasks.

    A request whose fetch raises gives one row with ``error`` set and no prices; the
    other requests are unaffected. Requests are spread over ``partitions`` tasks by
    request id so a run's requests do not queue behind one another.
    """
    spread = requests.repartition(partitions, "request_id") if partitions else requests
    return spread.select("request_id", "run_id", "symbol", "series", "start_date",
                         "end_date").mapInPandas(_fetch_partition(fetch), FETCHED_SCHEMA)


def fetch_and_publish(spark: SparkSession, requests: DataFrame, fetch: Fetch, folder: str,
                      topic: str = DAILY_TOPIC, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch every request once, publish the rows, and report the failed requests.

    The fetched rows are written to ``folder``/fetched first, so the remote service is
    called once per request (a retried task may call it again), and both outputs read
    that copy. Returns (published messages, errors by request).
    """
    shared_root(spark)
    fetched_path = f"{folder}/fetched"
    fetch_history(requests, fetch, partitions).write.parquet(fetched_path)
    fetched = spark.read.parquet(fetched_path)
    rows = fetched.where(F.col("error").isNull() & F.col(VENDOR_DAY_COLUMN).isNotNull())
    write_topic(record_messages(rows, symbol="symbol"), f"{folder}/topic", topic)
    errors = fetched.where(F.col("error").isNotNull()).select("request_id", "run_id", "symbol",
                                                              "series", "error")
    return read_topic(spark, f"{folder}/topic").select("key", "value"), errors
