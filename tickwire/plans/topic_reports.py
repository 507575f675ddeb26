"""Reports on the raw topic: reads, partition ranges, sizes, compaction, retries, replay.

None of these decode payloads; they work on message bytes and metadata only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.sequence import DEFAULT_BUCKET_SIZE, with_previous
from tickwire.plans import inputs
from tickwire.sources.topic import MESSAGE_COLUMNS

PARTITION = ["topic", "partition"]


# -- topic_read ---------------------------------------------------------------------

def topic_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic and partition, columns unchanged."""
    return inputs.topic_messages(spark, tables_dir)


# -- topic_offset_ranges ------------------------------------------------------------

def topic_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, first/last/next offset and time range."""
    return (messages.groupBy(*PARTITION)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def topic_offset_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_offset_ranges(inputs.topic_messages(spark, tables_dir))


# -- message_size_profile -----------------------------------------------------------

def message_size_profile(messages: DataFrame) -> DataFrame:
    """Per topic: messages, deletions (NULL values), keyed share and payload bytes."""
    value_len = F.octet_length("value")
    key_len = F.octet_length("key")
    return (messages.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.count("key").alias("keyed"),
                 F.coalesce(F.sum(value_len), F.lit(0)).cast("bigint").alias("value_bytes"),
                 F.coalesce(F.sum(key_len), F.lit(0)).cast("bigint").alias("key_bytes"),
                 F.max(value_len).cast("bigint").alias("max_value_bytes")))


def message_size_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_size_profile(inputs.topic_messages(spark, tables_dir))


# -- payload_size_quantiles ---------------------------------------------------------

def payload_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact count and maximum, approximate p50/p90/p99 of payload bytes.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with the default
    accuracy the rank error is at most 1/10,000 of the count, and every answer is a
    size that occurs.
    """
    size = F.octet_length("value")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"),
                 F.max(size).cast("bigint").alias("max_bytes"))
            .select("topic", "messages",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99"),
                    "max_bytes"))


def payload_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_size_quantiles(inputs.topic_messages(spark, tables_dir))


# -- topic_compaction ---------------------------------------------------------------

def topic_compaction(messages: DataFrame) -> DataFrame:
    """What a compacted topic keeps: the last message per (topic, partition, key).

    Keyless messages are left out; a key whose last message has a NULL value is
    deleted and gives no row. The last offsets are found first, from keys and offsets
    alone, so only the payloads that stay are moved.
    """
    keyed = messages.where(F.col("key").isNotNull())
    last = keyed.groupBy(*PARTITION, "key").agg(F.max("offset").alias("offset")).drop("key")
    return (keyed.where(F.col("value").isNotNull()).join(last, [*PARTITION, "offset"], "left_semi")
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def topic_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_compaction(inputs.topic_messages(spark, tables_dir))


# -- producer_retry_duplicates ------------------------------------------------------

def producer_retry_duplicates(messages: DataFrame,
                              bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Messages whose key and value repeat those of the previous offset in the partition.

    NULL equals NULL. The first message of a partition never qualifies. Messages are
    compared by length and SHA-256 digest, so payloads stay out of the sort.
    """
    length = lambda c: F.coalesce(F.octet_length(c), F.lit(-1))
    both = F.concat(F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b"")))
    content = F.struct(length("key").alias("key"), length("value").alias("value"),
                       F.sha2(both, 256).alias("digest"))
    paired = with_previous(messages.select(*PARTITION, "offset", content.alias("content")),
                           ["content"], bucket_size)
    return (paired.where(F.col("content") == F.col("previous_content"))
            .select(*PARTITION, "offset", "previous_offset"))


def producer_retry_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return producer_retry_duplicates(inputs.topic_messages(spark, tables_dir))


# -- replay_from_timestamp ----------------------------------------------------------

DEFAULT_REPLAY_FROM = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def replay_start_offsets(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Per partition, the first offset whose timestamp is at or after ``since``.

    One row per partition that has such a message. This is the file-topic form of a
    Kafka ``startingTimestamp`` read.
    """
    return (messages.where(F.col("timestamp") >= F.lit(since))
            .groupBy(*PARTITION).agg(F.min("offset").alias("start_offset")))


def read_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the start offset of their partition.

    ``positions`` has one row per partition of the topic. They are read once and become
    plain conditions, which the scan uses to skip files and row groups before the
    start; partitions without a position contribute nothing.
    """
    starts = positions.select(*PARTITION, "start_offset").collect()
    wanted = [(F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"])
              & (F.col("offset") >= s["start_offset"]) for s in starts]
    return messages.where(reduce(Column.__or__, wanted, F.lit(False))).select(*MESSAGE_COLUMNS)


def replay_from_timestamp(messages: DataFrame,
                          since: dt.datetime = DEFAULT_REPLAY_FROM) -> DataFrame:
    """Every message from the first one at or after ``since`` in its partition onward.

    Later messages whose producer clock lagged behind ``since`` are included.
    """
    return read_from_positions(messages, replay_start_offsets(messages, since))


def replay_from_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_from_timestamp(inputs.topic_messages(spark, tables_dir))
