"""Streaming jobs: equal to batch, restart-safe, and strict about sink ownership."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import norm_rows
from tickwire.plans import ingest, inputs, publish
from tickwire.sources.tables import read_table
from tickwire.sources.topic import read_topic
from tickwire.streaming import paced


def topic_table(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "topic_messages.parquet"))


def write_parts(folder, table, parts, start=0):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(folder, f"part-{start + i:03d}.parquet"))


def only_ok(table):
    """The messages of a topic table whose status is ok (no fatal records)."""
    import brute_force as bf
    keep = [bf.classify(v)[0] == "ok" for v in table.column("value").to_pylist()]
    return table.filter(pa.array(keep))


def test_paced_publish_releases_one_symbol_per_interval(spark, scratch, small_dir):
    history = inputs.vendor_history(spark, small_dir)
    members = inputs.read(spark, small_dir, "universe_members")
    records = publish.lookback_history(history, members)
    paced.stage_by_symbol(records, f"{scratch}/staging")
    releases = paced.release_paced(spark, f"{scratch}/staging", f"{scratch}/topic",
                                   f"{scratch}/ckpt", interval_seconds=1)
    symbols = records.select("CH_SYMBOL").distinct().count()
    assert len(releases) == symbols
    times = [r["released_at"] for r in releases]
    assert all(b - a >= 0.99 for a, b in zip(times, times[1:]))
    released = read_topic(spark, f"{scratch}/topic")
    expected = publish.publish_history(history, members)
    assert norm_rows(released.select("key", "value").collect()) == norm_rows(expected.collect())
    per_release = {}
    for row in spark.read.parquet(f"{scratch}/topic").select("release", "value").collect():
        per_release.setdefault(row["release"], set()).add(json.loads(row["value"])["symbol"])
    assert len(per_release) == symbols and all(len(s) == 1 for s in per_release.values())
