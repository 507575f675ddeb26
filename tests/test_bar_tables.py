"""Appends and merges on one bar table, repeated runs, and plans that must hold."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import norm_rows
from tickwire.operators.status import classify_messages
from tickwire.plans import bar_reports, ingest, inputs, publish, topic_reports
from tickwire.schemas import BAR_SCHEMA, MESSAGE_SCHEMA
from tickwire.sources.tables import read_table
from tickwire.sources.topic import read_topic
from tickwire.streaming import paced


def bars(spark, *rows):
    return spark.createDataFrame([(s, dt.date(2024, 10, d) if d else None, c, c, c, c, None) for s, d, c in rows], BAR_SCHEMA)


def test_appends_and_merges_share_a_table(spark, scratch):
    table = f"{scratch}/bars"
    ingest.append_bars(spark, bars(spark, ("A", 1, 1.0), ("A", 2, 1.0), ("B", None, 1.0)), table)
    ingest.upsert_bars(spark, bars(spark, ("A", 2, 5.0), ("C", 3, 5.0)), table)
    ingest.append_bars(spark, bars(spark, ("A", 1, 9.0), ("D", 4, 9.0)), table)
    ingest.upsert_bars(spark, bars(spark, ("D", 4, 7.0)), table)
    expected = bars(spark, ("A", 1, 1.0), ("A", 2, 5.0), ("B", None, 1.0), ("C", 3, 5.0), ("A", 1, 9.0), ("D", 4, 7.0))
    assert norm_rows(read_table(spark, table, BAR_SCHEMA).collect()) == norm_rows(expected.collect())


def test_a_named_table_is_created_and_appended_to(spark):
    name = "bars_for_test"
    spark.sql(f"drop table if exists {name}")
    try:
        for _ in range(2):
            ingest.append_bars(spark, bars(spark, ("A", 1, 1.0), ("B", 2, 1.0)), name)
        assert read_table(spark, name, BAR_SCHEMA).count() == 4
    finally:
        spark.sql(f"drop table if exists {name}")


def test_publishing_twice_stores_two_copies(spark, scratch, small_dir):
    history, members = inputs.vendor_history(spark, small_dir), inputs.read(spark, small_dir, "universe_members")
    once = publish.history_to_table(spark, history, members, scratch).collect()
    twice = publish.history_to_table(spark, history, members, scratch).collect()
    assert once and norm_rows(twice) == norm_rows(once + once)


def test_pace_is_kept_across_restarts_and_beside_other_messages(spark, scratch, small_dir):
    history, members = inputs.vendor_history(spark, small_dir), inputs.read(spark, small_dir, "universe_members")
    records = publish.lookback_history(history, members)
    symbols = [r[0] for r in records.select("CH_SYMBOL").distinct().limit(2).collect()]
    run = lambda ckpt: paced.release_paced(spark, f"{scratch}/staging", f"{scratch}/topic", f"{scratch}/{ckpt}", interval_seconds=4)
    paced.stage_by_symbol(records.where(records.CH_SYMBOL == symbols[0]), f"{scratch}/staging")
    first = run("a")
    staged = publish.record_messages(records.where(records.CH_SYMBOL == symbols[1]), extra=[records.CH_SYMBOL.alias("symbol")])
    staged.coalesce(1).write.mode("append").partitionBy("symbol").parquet(f"{scratch}/staging")
    second = run("a")
    assert second[0]["released_at"] - first[0]["released_at"] >= 4
    held = sum(r["messages"] for r in first + second)
    assert read_topic(spark, f"{scratch}/topic").count() == held
    assert sum(r["messages"] for r in run("b")) == held


def test_universe_is_chosen_before_the_newest_records(spark, small_dir):
    history, members = inputs.vendor_history(spark, small_dir), inputs.read(spark, small_dir, "universe_members")
    for frame in (publish.publish_history(history, members), publish.publish_backfill(history, members)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Aggregate [CH_SYMBOL") < plan.index("Join LeftSemi")


def test_replay_reaches_the_scan(spark, small_dir):
    plan = topic_reports.replay_from_timestamp_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset" in plan.split("PushedFilters")[1]


def test_rare_payloads(spark):
    # Made-up messages.
    whole = '{"symbol":"A","date":"%s","open":%s,"high":1,"low":1,"close":1,"vwap":1}'
    values = [whole % ("2024-10-01", '{"a":1,"a":2}'), whole % ("+12024-10-01", "1"), whole % ("2024-1-2", "1"), whole % ("12024-10-01", "1")]
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    found = classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r["status"] for r in found] == ["bad_number", "bad_date", "ok", "bad_date"]


def test_reconciliation_equals_a_plain_computation(spark, odd_dir):
    end, start = dt.date(2024, 12, 31), dt.date(2024, 12, 31) - dt.timedelta(65)
    members = {r["symbol"] for r in inputs.read(spark, odd_dir, "universe_members").collect()
               if r["universe"] == "TOP30" and r["added_on"] <= end and (r["removed_on"] is None or end < r["removed_on"])}
    newest = {}
    for r in inputs.vendor_history(spark, odd_dir).collect():
        try:
            day = dt.date.fromisoformat(r["CH_TIMESTAMP"] or "") if len(r["CH_TIMESTAMP"] or "") == 10 else None
        except ValueError:
            day = None
        if day and start <= day <= end and r["CH_SYMBOL"] in members and r["CH_SERIES"] == "EQ":
            key = (r["CH_SYMBOL"], day)
            newest[key] = max(newest.get(key, (dt.datetime.min, 0, None)), (r["updated_at"], r["record_id"], r["CH_CLOSING_PRICE"]), key=lambda x: x[:2])
    topic = {(r["symbol"], r["date"]): r["close"] for r in bar_reports.latest_bars_job(spark, odd_dir).collect()
             if r["symbol"] in members and r["date"] and start <= r["date"] <= end}
    expected = [(*key, key in newest, key in topic, newest[key][2] if key in newest else None, topic.get(key)) for key in newest.keys() | topic.keys()]
    got = bar_reports.topic_vs_vendor_job(spark, odd_dir).drop("same").collect()
    assert norm_rows(got) == norm_rows(expected)


def test_a_merge_keeps_rows_without_a_day(spark, scratch):
    table = f"{scratch}/bars"
    ingest.append_bars(spark, bars(spark, ("A", None, 1.0), ("A", 1, 1.0)), table)
    ingest.upsert_bars(spark, bars(spark, ("B", None, 2.0), ("A", 1, 3.0)), table)
    expected = bars(spark, ("A", None, 1.0), ("B", None, 2.0), ("A", 1, 3.0))
    assert norm_rows(read_table(spark, table, BAR_SCHEMA).collect()) == norm_rows(expected.collect())
