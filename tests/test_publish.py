"""Publishing from vendor history, request matching, remote fetch isolation, predecessors."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute_force as bf
from helpers import norm_rows
from tickwire.operators.sequence import with_previous
from tickwire.plans import inputs, publish, topic_reports

AS_OF = dt.date(2024, 12, 31)


def read_rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def current_records(tables_dir):
    best = {}
    for r in read_rows(tables_dir, "vendor_history"):
        text = r["CH_TIMESTAMP"]
        try:
            day = dt.datetime.strptime(text, "%Y-%m-%d").date() if text and len(text) == 10 else None
        except ValueError:
            day = None
        if day is None:
            continue
        key = (r["CH_SYMBOL"], r["CH_SERIES"], day)
        if key not in best or (r["updated_at"], r["record_id"]) > (best[key]["updated_at"], best[key]["record_id"]):
            best[key] = dict(r, day=day)
    return best


def members_on(tables_dir, universe, day):
    return {m["symbol"] for m in read_rows(tables_dir, "universe_members")
            if m["universe"] == universe and m["added_on"] <= day
            and (m["removed_on"] is None or day < m["removed_on"])}


def expected_messages(records):
    return [(r["CH_SYMBOL"], r["CH_TIMESTAMP"], r["CH_OPENING_PRICE"], r["CH_TRADE_HIGH_PRICE"],
             r["CH_TRADE_LOW_PRICE"], r["CH_CLOSING_PRICE"], r["VWAP"]) for r in records]


def decoded(rows):
    out = []
    for row in rows:
        assert row["key"] is None
        obj = json.loads(row["value"])
        assert list(obj) == list(bf.FIELDS)
        out.append(tuple(obj[f] for f in bf.FIELDS))
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_publish_history_sends_current_member_records_in_the_lookback(spark, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    members = members_on(tables_dir, "TOP30", AS_OF)
    start = AS_OF - dt.timedelta(days=65)
    records = [r for (s, series, day), r in current_records(tables_dir).items()
               if s in members and series == "EQ" and start <= day <= AS_OF]
    got = publish.publish_history_job(spark, tables_dir).collect()
    assert norm_rows(decoded(got)) == norm_rows(expected_messages(records))


def test_publish_backfill_sends_whole_history(spark, small_dir):
    members = members_on(small_dir, "TOP30", AS_OF)
    records = [r for (s, series, _), r in current_records(small_dir).items()
               if s in members and series == "EQ"]
    got = publish.publish_backfill_job(spark, small_dir).collect()
    assert norm_rows(decoded(got)) == norm_rows(expected_messages(records))


def test_history_to_table_keeps_records_with_all_prices(spark, small_dir):
    members = members_on(small_dir, "TOP30", AS_OF)
    start = AS_OF - dt.timedelta(days=65)
    records = [r for (s, series, day), r in current_records(small_dir).items()
               if s in members and series == "EQ" and start <= day <= AS_OF]
    full = [(r["CH_SYMBOL"], r["day"], r["CH_OPENING_PRICE"], r["CH_TRADE_HIGH_PRICE"],
             r["CH_TRADE_LOW_PRICE"], r["CH_CLOSING_PRICE"], r["VWAP"]) for r in records
            if None not in (r["CH_OPENING_PRICE"], r["CH_TRADE_HIGH_PRICE"], r["CH_TRADE_LOW_PRICE"],
                            r["CH_CLOSING_PRICE"], r["VWAP"])]
    got = publish.history_to_table_job(spark, small_dir).collect()
    assert norm_rows(got) == norm_rows(full)


def test_publish_runs_decodes_to_matched_records(spark, small_dir):
    from tickwire.plans.vendor_reports import history_for_requests
    requests = inputs.read(spark, small_dir, "publish_requests")
    history = inputs.vendor_history(spark, small_dir)
    matched = {(r["request_id"], r["date"]): r for r in history_for_requests(requests, history).collect()}
    got = publish.publish_runs(requests, history).collect()
    assert len(got) == len(matched) > 0
    for row in got:
        record = matched[(row["request_id"], row["date"])]
        obj = json.loads(row["value"])
        assert row["key"] is None and row["run_id"] == record["run_id"]
        assert obj["symbol"] == record["symbol"] and obj["date"] == row["date"].isoformat()
        assert all(bf.same_value(obj[p], record[p]) for p in bf.PRICES)


def test_fetch_failures_are_isolated_per_request(spark, scratch):
    # Invented requests and an invented vendor function for the test.
    requests = spark.createDataFrame(
        [(1, 10, "AAA", "EQ", "01-10-2024", "03-10-2024"),
         (2, 10, "BAD", "EQ", "01-10-2024", "03-10-2024"),
         (3, 10, "CCC", "EQ", "01-10-2024", "01-10-2024")],
        "request_id long, run_id long, symbol string, series string, start_date string, end_date string")

    def fetch(symbol, series, start, end):
        if symbol == "BAD":
            raise ConnectionError("vendor refused")
        days = pd.date_range(pd.to_datetime(start, dayfirst=True), pd.to_datetime(end, dayfirst=True))
        return pd.DataFrame({"CH_TIMESTAMP": days.strftime("%Y-%m-%d"), "CH_OPENING_PRICE": 1.0,
                             "CH_TRADE_HIGH_PRICE": 2.0, "CH_TRADE_LOW_PRICE": 0.5,
                             "CH_CLOSING_PRICE": 1.5, "VWAP": 1.2})

    published, errors = publish.fetch_and_publish(spark, requests, fetch, scratch, partitions=2)
    symbols = sorted(json.loads(r["value"])["symbol"] for r in published.collect())
    assert symbols == ["AAA", "AAA", "AAA", "CCC"]
    err = errors.collect()
    assert [(r["request_id"], r["symbol"]) for r in err] == [(2, "BAD")]
    assert "vendor refused" in err[0]["error"]


@pytest.mark.parametrize("bucket_size", [1, 3, 7, 1000, 1 << 20])
def test_previous_message_across_buckets_matches_a_plain_window(spark, odd_dir, bucket_size):
    messages = inputs.topic_messages(spark, odd_dir)
    got = topic_reports.producer_retry_duplicates(messages, bucket_size)
    rows = sorted(((r["topic"], r["partition"], r["offset"], r["key"], r["value"])
                   for r in messages.collect()))
    expected = [(a[0], a[1], a[2], p[2]) for p, a in zip(rows, rows[1:])
                if p[:2] == a[:2] and p[3] == a[3] and p[4] == a[4]]
    assert norm_rows(got.collect()) == norm_rows(expected)
    paired = with_previous(messages.select("topic", "partition", "offset"), [], bucket_size)
    prev = {(r["topic"], r["partition"], r["offset"]): r["previous_offset"] for r in paired.collect()}
    for p, a in zip(rows, rows[1:]):
        assert prev[a[:3]] == (p[2] if p[:2] == a[:2] else None)


def test_requested_days_are_not_broadcast(spark, small_dir, capsys):
    from tickwire.plans.vendor_reports import history_for_requests
    history_for_requests(inputs.read(spark, small_dir, "publish_requests"), inputs.vendor_history(spark, small_dir)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fetched_answers_are_handed_over_in_bounded_batches():
    # Invented requests and answers for the test.
    requests = pd.DataFrame({"request_id": range(200), "run_id": 1, "symbol": "A", "series": "EQ",
                             "start_date": "01-01-2024", "end_date": "31-12-2024"})
    answer = pd.DataFrame({"CH_TIMESTAMP": ["2024-01-02"] * 250})
    sizes = [len(part) for part in publish._fetch_partition(lambda *_: answer.copy())(iter([requests]))]
    assert sum(sizes) == 200 * 250 and max(sizes) <= publish.HELD_ROWS + 250
