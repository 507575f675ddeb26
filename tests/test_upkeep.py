"""Upkeep jobs and bar history against plain computations on tables with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest

from helpers import norm_rows
from tickwire.operators.vendor import with_vendor_day
from tickwire.plans import bar_history, inputs, upkeep
from tickwire.schemas import BAR_SCHEMA, COMMIT_SCHEMA, LOAD_SCHEMA, PRICE_FIELDS, QUARANTINE_SCHEMA, VENDOR_SCHEMA
from tickwire.sources.tables import append_table, read_table
from tickwire.sources.topic import read_topic
from tickwire.streaming import changes


def prices(row):
    return tuple("nan" if isinstance(row[p], float) and math.isnan(row[p]) else row[p] for p in PRICE_FIELDS)


def test_version_history(spark, odd_dir):
    seen = defaultdict(list)
    for r in inputs.read(spark, odd_dir, "bar_loads").collect():
        seen[r["symbol"], r["date"]].append(((r["sent_at"], 0, r["row_id"], 0, ""), prices(r)))
    for r in inputs.classified_messages(spark, odd_dir).where("status = 'ok'").collect():
        seen[r["symbol"], r["date"]].append(((r["timestamp"], 1, r["offset"], r["partition"], r["topic"]), prices(r)))
    expected = []
    for (symbol, date), own in seen.items():
        if symbol is None or date is None:
            continue
        versions = []
        for place, values in sorted(own, key=lambda x: x[0]):
            if not versions or versions[-1][1] != values:
                versions.append((place[0], values))
        ends = [v[0] for v in versions[1:]] + [None]
        expected += [(symbol, date, i + 1, *v, start, end) for i, ((start, v), end) in enumerate(zip(versions, ends))]
    got = [(r["symbol"], r["date"], r["version"], *prices(r), r["known_from"], r["known_until"])
           for r in bar_history.bar_version_history_job(spark, odd_dir).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_universe_index(spark, odd_dir):
    ratios = defaultdict(dict)
    members = inputs.read(spark, odd_dir, "universe_members").collect()
    good = lambda x: x is not None and 0 < x < math.inf
    newest = {}
    for r in with_vendor_day(inputs.vendor_history(spark, odd_dir)).where("CH_SERIES = 'EQ'").collect():
        key = r["CH_SYMBOL"], r["day"]
        newest[key] = max(newest.get(key, r), r, key=lambda x: (x["updated_at"], x["record_id"]))
    for (_, day), r in newest.items():
        close, previous = r["CH_CLOSING_PRICE"], r["CH_PREVIOUS_CLS_PRICE"]
        if good(close) and good(previous):
            for m in members:
                if m["symbol"] == r["CH_SYMBOL"] and m["added_on"] <= day and (m["removed_on"] is None or day < m["removed_on"]):
                    ratios[m["universe"], day][r["CH_SYMBOL"]] = close / previous
    got = {(r["universe"], r["date"]): r for r in bar_history.universe_index_job(spark, odd_dir).collect()}
    assert got.keys() == ratios.keys() and got
    level = defaultdict(lambda: 100.0)
    for key in sorted(ratios):
        growth = sum(ratios[key].values()) / len(ratios[key])
        level[key[0]] *= growth
        assert got[key]["members"] == len(ratios[key])
        assert got[key]["growth"] == pytest.approx(growth) and got[key]["level"] == pytest.approx(level[key[0]])


def test_compaction(spark, odd_dir, scratch):
    loads = inputs.read(spark, odd_dir, "bar_loads")
    newest, rest = {}, []
    for r in loads.collect():
        if r["symbol"] is None or r["date"] is None:
            rest.append(r)
        elif (r["sent_at"], r["row_id"]) >= (newest[r["symbol"], r["date"]]["sent_at"], newest[r["symbol"], r["date"]]["row_id"]) if (r["symbol"], r["date"]) in newest else True:
            newest[r["symbol"], r["date"]] = r
    expected = norm_rows(rest + list(newest.values()))
    append_table(spark, loads, f"{scratch}/t", LOAD_SCHEMA, partition_by=["date"])
    for _ in range(2):
        upkeep.compact_bar_table(spark, f"{scratch}/t")
        assert norm_rows(read_table(spark, f"{scratch}/t", LOAD_SCHEMA).collect()) == expected


def test_missing_bars_are_filled_once(spark, odd_dir, scratch):
    history, bars = inputs.vendor_history(spark, odd_dir), inputs.read(spark, odd_dir, "daily_bars")
    upkeep.append_bars(spark, bars, f"{scratch}/bars")
    added = upkeep.fill_missing_bars(spark, history, scratch).collect()
    known = {(r["symbol"], r["date"]) for r in bars.collect()}
    assert added and not known & {(r["symbol"], r["date"]) for r in added}
    assert len({(r["symbol"], r["date"]) for r in added}) == len(added)
    assert norm_rows(read_table(spark, f"{scratch}/bars", BAR_SCHEMA).collect()) == norm_rows(bars.collect() + added)
    assert upkeep.fill_missing_bars(spark, history, scratch).count() == 0


def test_incremental_ingest_reads_each_message_once(spark, odd_dir, scratch):
    append_table(spark, inputs.read(spark, odd_dir, "consumer_commits"), f"{scratch}/c", COMMIT_SCHEMA)
    run = lambda: upkeep.ingest_since_commit(spark, inputs.topic_messages(spark, odd_dir), f"{scratch}/c", f"{scratch}/b", f"{scratch}/q").collect()
    first, second = run(), run()
    assert sum(r["messages"] for r in first) > 0
    assert all(r["messages"] == r["ok_messages"] + r["quarantined"] for r in first)
    assert read_table(spark, f"{scratch}/b", BAR_SCHEMA).count() == sum(r["ok_messages"] for r in first)
    assert read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).count() == sum(r["quarantined"] for r in first)
    assert [r["messages"] for r in second] == [0] * len(first)
    assert {r["committed_offset"] for r in second} == {r["start_offset"] for r in second} == {r["committed_offset"] for r in first}


def test_registered_incremental_ingest_fills_a_named_table(spark, small_dir):
    before = {t.name for t in spark.catalog.listTables()}
    rows = upkeep.ingest_since_commit_job(spark, small_dir).collect()
    made = {t.name for t in spark.catalog.listTables()} - before
    try:
        assert sum(r["ok_messages"] for r in rows) == spark.table(*made).count()
    finally:
        for name in made:
            spark.sql(f"drop table {name}")


def test_quarantine_retry(spark, scratch):
    # Made-up messages with the two faults that can be mended, alone and together.
    bar = {"symbol": "A", "date": "2024-10-01", "open": 1, "high": 1, "low": 1, "close": 1, "vwap": 1}
    say = lambda **changes: json.dumps({**bar, **changes}).encode()
    values = [b"\xef\xbb\xbf" + say(), say(date="31-12-2024"), b"\xef\xbb\xbf" + say(date="01-02-2024"), say(date="31-02-2024"),
              b"\xef\xbb\xbf\xef\xbb\xbf" + say(), say(date="1-2-2024"), None, b"[]"]
    statuses = ["bad_json", "bad_date", "bad_json", "bad_date", "bad_json", "bad_date", "null_payload", "bad_json"]
    rows = [("t", 0, i, v, s) for i, (v, s) in enumerate(zip(values, statuses))]
    append_table(spark, spark.createDataFrame(rows, QUARANTINE_SCHEMA), f"{scratch}/q", QUARANTINE_SCHEMA)
    mended = upkeep.retry_quarantine(spark, f"{scratch}/q", f"{scratch}/b").orderBy("offset").collect()
    assert [(r["offset"], r["old_status"], r["date"]) for r in mended] == [
        (0, "bad_json", dt.date(2024, 10, 1)), (1, "bad_date", dt.date(2024, 12, 31)), (2, "bad_json", dt.date(2024, 2, 1))]
    assert norm_rows(read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()) == norm_rows(rows[3:])
    assert upkeep.retry_quarantine(spark, f"{scratch}/q", f"{scratch}/b").count() == 0
    assert read_table(spark, f"{scratch}/b", BAR_SCHEMA).count() == 3


def test_only_changed_days_are_sent_again(spark, small_dir, scratch):
    os.makedirs(f"{scratch}/t")
    history = inputs.vendor_history(spark, small_dir)
    history.write.parquet(f"{scratch}/t/vendor_history.parquet")
    inputs.read(spark, small_dir, "universe_members").write.parquet(f"{scratch}/t/universe_members.parquet")
    run = lambda: changes.publish_lookback_stream(spark, f"{scratch}/t", f"{scratch}/out").collect()
    first = run()
    from tickwire.plans.publish import publish_history
    expected = publish_history(history, inputs.read(spark, small_dir, "universe_members"))
    sent = lambda: read_topic(spark, f"{scratch}/out/topic")
    assert first and norm_rows(sent().select("value").collect()) == norm_rows(expected.select("value").collect())
    assert len(run()) == len(first)
    # A made-up restatement of one day, a copy of another record and an outdated one.
    row = history.where(history.record_id == first[0]["record_id"]).first().asDict()
    later = {**row, "record_id": 10**9, "updated_at": row["updated_at"] + dt.timedelta(1), "CH_CLOSING_PRICE": 1.5}
    older = {**row, "record_id": 10**9 + 1, "updated_at": row["updated_at"] - dt.timedelta(900)}
    spark.createDataFrame([later, row, older], VENDOR_SCHEMA).write.mode("append").parquet(f"{scratch}/t/vendor_history.parquet")
    again = run()
    assert len(again) == len(first) + 1 and sent().count() == len(again)
    assert [r["close"] for r in again if r["record_id"] == 10**9] == [1.5]


def test_messages_without_offsets_leave_quarantine_once_mended(spark, scratch):
    # A made-up message with a byte-order mark, as a topic folder holds it, next to one that can't be mended.
    good = b'\xef\xbb\xbf{"symbol":"A","date":"2024-10-01","open":1,"high":1,"low":1,"close":1,"vwap":1}'
    rows = [("t", None, None, good, "bad_json"), ("t", None, None, b"[]", "bad_json")]
    append_table(spark, spark.createDataFrame(rows, QUARANTINE_SCHEMA), f"{scratch}/q", QUARANTINE_SCHEMA)
    assert [upkeep.retry_quarantine(spark, f"{scratch}/q", f"{scratch}/b").count() for _ in range(2)] == [1, 0]
    assert norm_rows(read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()) == norm_rows(rows[1:])
    assert read_table(spark, f"{scratch}/b", BAR_SCHEMA).count() == 1


def test_days_are_sent_once_the_lookback_reaches_them_and_a_repeated_batch_keeps_its_rows(spark, small_dir, scratch):
    from tickwire.plans.publish import PublishParams
    members = inputs.read(spark, small_dir, "universe_members")
    history = inputs.vendor_history(spark, small_dir)
    early = changes.publish_changes(spark, members, scratch, PublishParams(as_of=dt.date(2024, 10, 1)))
    late = changes.publish_changes(spark, members, scratch, PublishParams(as_of=dt.date(2024, 10, 10)))
    sent = lambda: read_topic(spark, f"{scratch}/topic").count()
    early(history, 0)
    before = sent()
    early(history, 0)
    assert sent() == before > 0 and spark.read.parquet(f"{scratch}/released/batch=000000").count() == before
    late(history.limit(0), 1)
    assert sent() > before
