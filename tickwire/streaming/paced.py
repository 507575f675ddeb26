"""Publish a run's messages one symbol at a time, at a fixed interval.

The messages are staged once, one file per symbol (a shuffle by symbol, then
``partitionBy("symbol")``). A stream then reads the staging folder one file per
micro-batch and appends it to the topic folder,
so each release, and each micro-batch a reader of the topic sees, holds exactly one
symbol; a release is written only once the interval has passed since the previous
one finished. Pacing is off by default: without an interval releases follow at once.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.plans import inputs
from tickwire.plans.publish import DAILY_TOPIC, PublishParams, lookback_history, record_messages
from tickwire.session import run_folder
from tickwire.sources import storage
from tickwire.sources.topic import message_frame, read_topic, write_topic

STAGED_SCHEMA = "key binary, value binary, symbol string"
DEFAULT_INTERVAL_SECONDS = 300


def stage_by_symbol(records: DataFrame, staging: str) -> None:
    """Write the messages of vendor records to ``staging``, one file per symbol."""
    staged = record_messages(records, extra=[F.col("CH_SYMBOL").alias("symbol")])
    staged.repartition("symbol").write.partitionBy("symbol").parquet(staging)


def release_paced(spark: SparkSession, staging: str, topic_folder: str, checkpoint: str,
                  topic: str = DAILY_TOPIC, interval_seconds: float | None = None,
                  fmt: str = "parquet", options: Mapping[str, str] | None = None) -> list[dict]:
    """Append the staged files to the topic, one file (one symbol) per micro-batch.

    In a topic folder each micro-batch has a folder of its own, named after this
    publisher's checkpoint, which is replaced if the batch is retried, so a release
    lands once. For ``fmt="kafka"`` the messages go to the broker that ``options`` name,
    where a retried release may land twice.

    Before writing, the handler waits until ``interval_seconds`` have passed since the
    previous release finished. That time is kept next to the checkpoint, so a restart
    waits too. Returns one entry per release: batch id, messages and finishing time.
    """
    releases: list[dict] = []
    last_release = f"{checkpoint.rstrip('/')}/tickwire-last-release"
    publisher = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def release(batch: DataFrame, batch_id: int) -> None:
        before = storage.read_text(spark, last_release)
        if interval_seconds and before:
            time.sleep(max(0.0, float(before) + interval_seconds - time.time()))
        messages = batch.select("key", "value")
        rows = messages.count()
        if not rows:
            return
        if fmt == "kafka":
            write_topic(messages, "", topic, fmt=fmt, options=options)
        else:
            folder = f"{topic_folder}/release={publisher}-{batch_id:06d}"
            message_frame(messages, topic).write.mode("overwrite").format(fmt).save(folder)
        finished = time.time()
        storage.write_text(spark, last_release, repr(finished), replace=True)
        releases.append({"batch_id": batch_id, "messages": rows, "released_at": finished})

    stream = (spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", "1")
              .parquet(staging))
    (stream.writeStream.foreachBatch(release).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return releases


def publish_history_paced(spark: SparkSession, history: DataFrame, members: DataFrame,
                          folder: str, params: PublishParams = PublishParams(),
                          interval_seconds: int | None = None) -> DataFrame:
    """Stage the run's messages by symbol, release them one symbol per interval."""
    stage_by_symbol(lookback_history(history, members, params), f"{folder}/staging")
    release_paced(spark, f"{folder}/staging", f"{folder}/topic", f"{folder}/checkpoint",
                  interval_seconds=interval_seconds)
    return read_topic(spark, f"{folder}/topic").select("key", "value")


def publish_history_paced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paced publisher over the stored history, with pacing off."""
    return publish_history_paced(spark, inputs.vendor_history(spark, tables_dir),
                                 inputs.read(spark, tables_dir, "universe_members"),
                                 run_folder(spark, "publish-history-paced"))
