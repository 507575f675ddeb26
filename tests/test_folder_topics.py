"""Registered stream jobs over a topic stored as several files, and over an empty one."""

from __future__ import annotations

import os

import pytest
from tickwire.plans import ingest
from tickwire.sources import topic


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    spark.read.parquet(f"{small_dir}/topic_messages.parquet").repartition(3).write.parquet(f"{out}/topic_messages.parquet")
    return out


class Recorder:
    """Stands in for Spark's reader of a broker and keeps the options it is given."""

    def __init__(self):
        self.given = {}

    def format(self, name):
        self.given["format"] = name
        return self

    def options(self, **options):
        self.given |= options
        return self

    def load(self):
        return self

    def select(self, *columns):
        return self.given


class Session:
    def __init__(self):
        self.read, self.readStream = Recorder(), Recorder()


def test_committed_positions_become_starting_offsets(spark, small_dir, monkeypatch):
    from tickwire.plans import consumers
    seen = {}
    monkeypatch.setattr(consumers, "read_topic", lambda *args, **given: seen.update(given))
    commits = spark.read.parquet(f"{small_dir}/consumer_commits.parquet")
    partitions = spark.createDataFrame([("bars.daily", 0), ("other", 1)], "topic string, partition int")
    consumers.resume_from_broker(spark, commits, partitions, "bars.daily,other", {"a": "b"})
    newest = commits.where("group_id = 'bars-ingest' and topic = 'bars.daily' and partition = 0").orderBy(
        "committed_at", "committed_offset").collect()[-1]["committed_offset"]
    assert seen["options"] == {"a": "b", "startingOffsets": f'{{"bars.daily": {{"0": {newest}}}, "other": {{"1": -2}}}}'}
