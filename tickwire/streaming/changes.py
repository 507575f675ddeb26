"""Publish only the days whose vendor record changed since they were last sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tickwire.operators import vendor
from tickwire.plans import inputs
from tickwire.plans.publish import DAILY_TOPIC, PublishParams, record_messages
from tickwire.schemas import BAR_SCHEMA, PRICE_FIELDS, VENDOR_DAY_COLUMN, VENDOR_PRICE_COLUMNS, VENDOR_SCHEMA
from tickwire.session import run_folder
from tickwire.sources import storage
from tickwire.sources.tables import merge_by_key, read_table
from tickwire.sources.topic import message_frame
from tickwire.streaming.sinks import await_all, start_batches

DAY_KEY = ["CH_SYMBOL", "day"]
CURRENT_SCHEMA = StructType([
    StructField("CH_SYMBOL", StringType()), StructField("day", DateType()),
    *[f for f in VENDOR_SCHEMA.fields
      if f.name in ("record_id", VENDOR_DAY_COLUMN, "updated_at", *VENDOR_PRICE_COLUMNS.values())]])
SENT_SCHEMA = StructType([StructField("CH_SYMBOL", StringType()), StructField("day", DateType()),
                          StructField("record_id", LongType())])


def publish_changes(spark: SparkSession, members: DataFrame, folder: str, params: PublishParams):
    """A micro-batch handler that sends the universe's changed days to ``folder``/topic.

    ``folder``/current keeps the current record of every symbol and day over all runs, whether or
    not it is wanted yet, so a day is sent once the lookback reaches it. ``folder``/sent has the
    record last sent. What a batch sends is settled in ``folder``/released before it is noted as
    sent; a repeated batch sends just that again, into the same folder of the topic.
    """
    current, sent = f"{folder}/current", f"{folder}/sent"

    def handle(batch: DataFrame, batch_id: int) -> None:
        symbols = vendor.universe_symbols(members, params.universe, params.as_of)
        news = vendor.current_vendor_records(batch.where(F.col("CH_SERIES") == params.series))
        merge_by_key(spark, news.select(*CURRENT_SCHEMA.names), current, CURRENT_SCHEMA, DAY_KEY,
                     partition_column="day", order=["updated_at", "record_id"])
        as_of = F.lit(params.as_of)
        in_window = F.col("day").between(F.date_sub(as_of, params.lookback_days), as_of)
        wanted = read_table(spark, current, CURRENT_SCHEMA).where(in_window).join(
            symbols.withColumnRenamed("symbol", "CH_SYMBOL"), "CH_SYMBOL", "left_semi")
        changed = wanted.join(read_table(spark, sent, SENT_SCHEMA).where(in_window), [*DAY_KEY, "record_id"], "left_anti")
        prices = [F.col(column).alias(name) for name, column in VENDOR_PRICE_COLUMNS.items()]
        rows = record_messages(changed, extra=[*map(F.col, [*DAY_KEY, "record_id"]), *prices])
        release = f"{folder}/released/batch={batch_id:06d}"
        if not storage.exists(spark, f"{release}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(release)
        rows = spark.read.schema(rows.schema).parquet(release)
        if not rows.isEmpty():
            message_frame(rows, DAILY_TOPIC).write.mode("overwrite").parquet(f"{folder}/topic/batch={batch_id:06d}")
            merge_by_key(spark, rows.select(*SENT_SCHEMA.names), sent, SENT_SCHEMA, DAY_KEY, partition_column="day")
    return handle


def publish_lookback_stream(spark: SparkSession, tables_dir: str, folder: str,
                            params: PublishParams = PublishParams()) -> DataFrame:
    """Take the vendor records that are new since the last run and send what they change.

    Returns everything sent so far, a row per message with the record it holds.
    """
    history = inputs.table_path(tables_dir, "vendor_history")
    reader = spark.readStream.schema(VENDOR_SCHEMA)
    if storage.is_folder(spark, history):
        stream = reader.parquet(history)
    else:
        stream = reader.option("pathGlobFilter", "vendor_history.parquet").parquet(tables_dir)
    handler = publish_changes(spark, inputs.read(spark, tables_dir, "universe_members"), folder, params)
    await_all([start_batches(spark, stream, f"{folder}/sent", f"{folder}/checkpoint", handler)])
    schema = StructType([*SENT_SCHEMA.fields, *[f for f in BAR_SCHEMA.fields if f.name in PRICE_FIELDS]])
    return read_table(spark, f"{folder}/released", schema).withColumnsRenamed({"CH_SYMBOL": "symbol", "day": "date"})


def publish_lookback_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_lookback_stream(spark, tables_dir, run_folder(spark, "publish-lookback-stream"))
