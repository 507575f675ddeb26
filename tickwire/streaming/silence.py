"""Report what did not arrive: symbols without bars, and requests without an answer.

Each micro-batch folds its rows into a small table of what is still open. Rows come in order of
time but for ``LATE``, so a case is settled, reported for good and forgotten once the newest
message is that much past its deadline. A case whose deadline has only just passed is reported
too, and a late message may still withdraw it. What is open lies in two tables that take turns:
a repeated batch starts from the same one as before and reports the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tickwire.operators.status import classify_messages, ok_bars
from tickwire.session import run_folder
from tickwire.sources import storage
from tickwire.sources.tables import read_table
from tickwire.streaming.jobs import TopicStream, stored_topic
from tickwire.streaming.sinks import await_all, start_batches

LATE = 6 * 3600
DAY = 24 * 3600
SILENT_SCHEMA = StructType([StructField("symbol", StringType()), StructField("last_seen", TimestampType()),
                            StructField("silent_at", TimestampType())])


def _after(time: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def _newest(spark: SparkSession, rows: DataFrame, time: str, folder: str, name: str, batch_id: int) -> Column:
    """The newest time in all batches so far; NULL before the first."""
    before = storage.read_text(spark, f"{folder}/{name}-{(batch_id + 1) % 2}") if batch_id else None
    now = rows.agg(F.unix_micros(F.max(time))).first()[0]
    newest = max((int(t) for t in (before, now) if t), default=None)
    storage.write_text(spark, f"{folder}/{name}-{batch_id % 2}", "" if newest is None else str(newest), replace=True)
    return F.timestamp_micros(F.lit(newest).cast("long"))


def _settle(spark: SparkSession, cases: DataFrame, deadline: str, newest: Column, folder: str, schema: StructType,
            batch_id: int) -> None:
    """Store the open cases for the next batch, and report those past their deadline."""
    table = f"{folder}/open-{batch_id % 2}"
    cases.select(*schema.names).write.mode("overwrite").parquet(table)
    stored = read_table(spark, table, schema)
    final = F.coalesce(_after(deadline, LATE) < newest, F.lit(False))
    stored.where(final).write.mode("overwrite").parquet(f"{folder}/settled/batch={batch_id:09d}")
    stored.where(~final & (F.col(deadline) < newest)).write.mode("overwrite").parquet(f"{folder}/due")


def _still_open(spark: SparkSession, deadline: str, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batch before left open: all it stored but for what it settled."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    before = (batch_id + 1) % 2
    newest = storage.read_text(spark, f"{folder}/newest-message-{before}")
    stored = read_table(spark, f"{folder}/open-{before}", schema)
    return stored.where(_after(deadline, LATE) >= F.timestamp_micros(F.lit(int(newest)))) if newest else stored


def _run(spark: SparkSession, stream: DataFrame, folder: str, schema: StructType, handler: Callable[[DataFrame, int], None],
         available_now: bool) -> DataFrame:
    await_all([start_batches(spark, stream, f"{folder}/settled", f"{folder}/checkpoint", handler, available_now=available_now)])
    return read_table(spark, f"{folder}/settled", schema).unionAll(read_table(spark, f"{folder}/due", schema))


def silent_symbols_stream(spark: SparkSession, source: TopicStream, folder: str, days: int = 7,
                          available_now: bool = True) -> DataFrame:
    """Each time that a symbol sent no valid bar for ``days`` days, counted in message time.

    The alarm needs no further bar of the symbol, only a newer message of any kind. A symbol
    that returns and falls silent again is reported again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = _newest(spark, batch, "timestamp", folder, "newest-message", batch_id)
        bars = ok_bars(classify_messages(batch)).where("symbol is not null and timestamp is not null")
        seen = bars.select("symbol", F.col("timestamp").alias("last_seen")).unionAll(
            _still_open(spark, "silent_at", folder, SILENT_SCHEMA, batch_id).select("symbol", "last_seen"))
        # Within a day only the first and last bar can border on a silence, so a busy symbol
        # leaves two times a day for the search.
        by_day = seen.groupBy("symbol", F.floor(F.unix_seconds("last_seen") / DAY).alias("day")).agg(
            F.min("last_seen").alias("first"), F.max("last_seen").alias("last_seen"))
        silent_at = _after("last_seen", days * DAY)
        following = F.lead("first").over(Window.partitionBy("symbol").orderBy("day"))
        silent = by_day.select("symbol", "last_seen", silent_at.alias("silent_at"), following.alias("following")).where(
            F.col("following").isNull() | (F.col("following") > F.col("silent_at")))
        _settle(spark, silent, "silent_at", newest, folder, SILENT_SCHEMA, batch_id)

    return _run(spark, source.read(spark), folder, SILENT_SCHEMA, handle, available_now)


def silent_symbols_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_symbols_stream(spark, stored_topic(spark, tables_dir), run_folder(spark, "silent-symbols-stream"))
