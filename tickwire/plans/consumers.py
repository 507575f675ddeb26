"""Consumer groups: commits in force, lag, rewinds and resuming a group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.operators.keyed import latest_per_key
from tickwire.operators.sequence import with_previous
from tickwire.plans import inputs
from tickwire.plans.topic_reports import PARTITION, read_from_positions
from tickwire.sources.topic import read_topic, starting_offsets_json

GROUP_PARTITION = ["group_id", "topic", "partition"]


def commits_in_force(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the newest commit, ties to the larger offset."""
    return latest_per_key(commits, GROUP_PARTITION, ["committed_at", "committed_offset"],
                          ["committed_offset", "committed_at"])


# -- consumer_lag -------------------------------------------------------------------

def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: the commit in force, the end offset and unread messages.

    The commits in force (one row per group and partition) are joined to the messages
    of their partition, so each message is compared with a handful of commits and
    counted by a partial aggregation; no partition is gathered in one task.
    """
    current = commits_in_force(commits)
    ends = messages.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    unread = (messages.select(*PARTITION, "offset")
              .join(current.select(*GROUP_PARTITION, "committed_offset"), PARTITION)
              .where(F.col("offset") >= F.col("committed_offset"))
              .groupBy(*GROUP_PARTITION).agg(F.count(F.lit(1)).alias("lag")))
    return (current.join(ends, PARTITION, "left")
            .join(unread, GROUP_PARTITION, "left")
            .select(*GROUP_PARTITION, "committed_offset", "committed_at", "end_offset",
                    F.coalesce(F.col("lag"), F.lit(0)).cast("bigint").alias("lag")))


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumer_lag(inputs.read(spark, tables_dir, "consumer_commits"),
                        inputs.topic_messages(spark, tables_dir))


# -- commit_rewinds -----------------------------------------------------------------

def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below that of the commit just before them.

    Commits are ordered by time, then offset, within each group and partition;
    identical commit rows count once. A group that commits often has a long log in each
    partition, so the log is sorted month by month.
    """
    distinct = commits.select(*GROUP_PARTITION, "committed_at", "committed_offset").distinct()
    placed = distinct.withColumn("place", F.struct("committed_at", "committed_offset"))
    return (with_previous(placed, [], group=GROUP_PARTITION, order="place",
                          bucket=F.date_trunc("month", "committed_at"))
            .withColumn("previous_offset", F.col("previous_place.committed_offset"))
            .where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*GROUP_PARTITION, "committed_at", "committed_offset", "previous_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("rewound")))


def commit_rewinds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commit_rewinds(inputs.read(spark, tables_dir, "consumer_commits"))


# -- resume_from_commits ------------------------------------------------------------

def resume_positions(commits: DataFrame, messages: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition: where ``group_id`` resumes.

    The group's commit in force, or the earliest offset of a partition it never
    committed. One row per partition of the topic.
    """
    group = commits_in_force(commits.where(F.col("group_id") == F.lit(group_id)))
    earliest = messages.groupBy(*PARTITION).agg(F.min("offset").alias("earliest"))
    return (earliest.join(group.select(*PARTITION, "committed_offset"), PARTITION, "left")
            .select(*PARTITION,
                    F.coalesce("committed_offset", "earliest").alias("start_offset")))


def resume_from_commits(commits: DataFrame, messages: DataFrame,
                        group_id: str = "bars-ingest") -> DataFrame:
    """The messages a group reads when it restarts from its committed positions.

    For a live topic see :func:`resume_from_broker`.
    """
    return read_from_positions(messages, resume_positions(commits, messages, group_id))


def resume_from_broker(spark: SparkSession, commits: DataFrame, partitions: DataFrame, topics: str,
                       options: Mapping[str, str], group_id: str = "bars-ingest") -> DataFrame:
    """The same read from a Kafka topic: the committed positions are its starting offsets.

    ``partitions`` lists the subscription's (topic, partition) rows, as the broker wants
    a start for each; those without a commit start at the earliest message.
    """
    group = commits_in_force(commits.where(F.col("group_id") == F.lit(group_id)))
    starts = partitions.join(group, PARTITION, "left").select(
        *PARTITION, F.col("committed_offset").alias("start_offset"))
    return read_topic(spark, "", fmt="kafka", topics=topics,
                      options={**options, "startingOffsets": starting_offsets_json(starts)})


def resume_from_commits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_from_commits(inputs.read(spark, tables_dir, "consumer_commits"),
                               inputs.topic_messages(spark, tables_dir))
