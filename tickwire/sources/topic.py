"""Topics: read and write messages, in batch or as a stream.

A topic is either a Kafka topic (``format="kafka"``, the caller supplies the
``kafka.*`` connection options) or, offline, a folder of Parquet files holding the
columns a topic source delivers (:data:`tickwire.schemas.MESSAGE_SCHEMA`). Both give
the same DataFrame, so every job downstream is unaware of which one it reads.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_topic(spark: SparkSession, path: str, *, file_glob: str | None = None,
               fmt: str = "parquet", options: Mapping[str, str] | None = None,
               topics: str | None = None) -> DataFrame:
    """Read a topic in batch, with the message schema.

    ``path`` is a topic folder (or one file) for file formats. For ``fmt="kafka"``,
    ``topics`` is the comma-separated subscription and ``options`` carries the
    connection settings. The read spans earliest to latest offsets unless the options
    say otherwise: see :func:`starting_offsets_json` for a start at given positions.
    """
    if fmt == "kafka":
        span = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        return (spark.read.format("kafka").options(**(span | _broker_options(topics, options)))
                .load().select(*MESSAGE_COLUMNS))
    reader = spark.read.schema(MESSAGE_SCHEMA).options(**(options or {}))
    return _message_files(reader, file_glob).format(fmt).load(path).select(*MESSAGE_COLUMNS)


def _message_files(reader, file_glob: str | None):
    """Set which files of a topic folder a reader takes.

    Publishers may keep each run's or release's messages in a folder of their own, next to those
    that append files, so all folders below count and none of their names are columns.
    """
    return reader.option("pathGlobFilter", file_glob) if file_glob else reader.option("recursiveFileLookup", "true")


def _broker_options(topics: str | None, options: Mapping[str, str] | None) -> dict[str, str]:
    return ({"subscribe": topics} if topics else {}) | dict(options or {})


def read_topic_stream(spark: SparkSession, path: str, *, file_glob: str | None = None,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      options: Mapping[str, str] | None = None,
                      topics: str | None = None) -> DataFrame:
    """Read a topic as a stream, from the earliest message unless told otherwise.

    A topic folder is read file by file in the order files arrived; each file is
    taken once per checkpoint. ``max_files_per_trigger`` bounds a micro-batch. For
    ``fmt="kafka"`` the options may set ``startingOffsets``; a restart ignores it.
    """
    if fmt == "kafka":
        start = {"startingOffsets": "earliest"}
        return (spark.readStream.format("kafka").options(**(start | _broker_options(topics, options)))
                .load().select(*MESSAGE_COLUMNS))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    reader = _message_files(reader, file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path).select(*MESSAGE_COLUMNS)


def message_frame(messages: DataFrame, topic: str) -> DataFrame:
    """Give ``key``/``value`` rows the message columns a topic folder stores.

    Partition and offset are assigned by a broker; a topic folder leaves them NULL.
    The timestamp is the publish time (append time, ``timestampType`` 1).
    """
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(1).alias("timestampType"),
    )


def write_topic(messages: DataFrame, path: str, topic: str, *, fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> None:
    """Append ``key``/``value`` rows to a topic, one message per row.

    Kafka: rows go through Spark's Kafka sink (at-least-once). Folder: the rows are
    appended as new Parquet files with the message columns.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .options(**(options or {})).option("topic", topic).save())
        return
    message_frame(messages, topic).write.mode("append").format(fmt).save(path)


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from rows of (topic, partition, start_offset).

    ``positions`` holds one row per partition (it is bounded by the partition count),
    so it is collected to build the option. A NULL start means earliest (-2).
    """
    spec: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "start_offset").collect():
        start = -2 if row["start_offset"] is None else int(row["start_offset"])
        spec.setdefault(row["topic"], {})[str(row["partition"])] = start
    return json.dumps(spec, sort_keys=True)
