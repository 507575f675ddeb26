"""Reports over decoded messages, checked against plain-Python computations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from helpers import norm, norm_rows
from tickwire.plans import bar_reports, message_reports, topic_reports

UTC = dt.timezone.utc


def read_rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def topic(request):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = []
    for m in read_rows(tables_dir, "topic_messages"):
        status, bar = bf.classify(m["value"])
        m = dict(m, status=status)
        m.update(zip(bf.FIELDS, bar) if bar else {f: None for f in bf.FIELDS})
        rows.append(m)
    return tables_dir, rows


def ok_rows(rows):
    return [r for r in rows if r["status"] == "ok"]


def expected_latest(rows):
    best = {}
    for r in ok_rows(rows):
        if r["symbol"] is None or r["date"] is None:
            continue
        key = (r["symbol"], r["date"])
        order = (r["timestamp"], r["offset"], r["partition"], r["topic"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r)
    return {k: v[1] for k, v in best.items()}


def test_latest_bars(spark, topic):
    tables_dir, rows = topic
    latest = expected_latest(rows)
    expected = [(r["symbol"], r["date"], r["open"], r["high"], r["low"], r["close"], r["vwap"],
                 r["topic"], r["partition"], r["offset"]) for r in latest.values()]
    assert norm_rows(bar_reports.latest_bars_job(spark, tables_dir).collect()) == norm_rows(expected)


def test_last_bar_per_symbol(spark, topic):
    tables_dir, rows = topic
    last = {}
    for (symbol, date), r in expected_latest(rows).items():
        if symbol not in last or date > last[symbol]["date"]:
            last[symbol] = r
    expected = [(s, r["date"], r["close"], r["vwap"]) for s, r in last.items()]
    got = bar_reports.last_bar_per_symbol_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def weekdays_strictly_between(a, b):
    return sum(1 for i in range(1, (b - a).days) if (a + dt.timedelta(days=i)).weekday() < 5)


def test_bar_gaps(spark, topic):
    tables_dir, rows = topic
    dates = defaultdict(list)
    for symbol, date in expected_latest(rows):
        dates[symbol].append(date)
    expected = []
    for symbol, ds in dates.items():
        ds.sort()
        for a, b in zip(ds, ds[1:]):
            n = weekdays_strictly_between(a, b)
            if n:
                expected.append((symbol, a, b, n))
    assert norm_rows(bar_reports.bar_gaps_job(spark, tables_dir).collect()) == norm_rows(expected)


def test_redelivery_report(spark, topic):
    tables_dir, rows = topic
    groups = defaultdict(list)
    for r in ok_rows(rows):
        if r["symbol"] is not None and r["date"] is not None:
            groups[(r["symbol"], r["date"])].append(r)
    expected = []
    for (symbol, date), rs in groups.items():
        versions = {tuple(norm(r[p]) for p in bf.PRICES) for r in rs}
        ts = [r["timestamp"] for r in rs]
        expected.append((symbol, date, len(rs), len(versions), min(ts), max(ts)))
    got = bar_reports.redelivery_report_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_top_symbols_by_messages(spark, topic):
    tables_dir, rows = topic
    counts = Counter(r["symbol"] for r in ok_rows(rows) if r["symbol"] is not None)
    total = sum(counts.values())
    expected = []
    for symbol, n in counts.items():
        rank = 1 + sum(1 for m in counts.values() if m > n)
        if rank <= 10:
            expected.append((symbol, n, rank, n / total))
    got = message_reports.top_symbols_by_messages_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_unknown_symbols(spark, topic):
    tables_dir, rows = topic
    listed = {r["symbol"] for r in read_rows(tables_dir, "listings")}
    seen = defaultdict(list)
    for r in ok_rows(rows):
        if r["symbol"] is not None and r["symbol"] not in listed:
            seen[r["symbol"]].append(r["timestamp"])
    expected = [(s, len(ts), min(ts), max(ts)) for s, ts in seen.items()]
    got = message_reports.unknown_symbols_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_key_value_mismatch(spark, topic):
    tables_dir, rows = topic
    expected = []
    for r in ok_rows(rows):
        if r["key"] is None:
            continue
        good = (r["symbol"] is not None and r["date"] is not None and
                r["key"] == f"{r['symbol']}:{r['date']:%Y-%m-%d}".encode())
        if not good:
            expected.append((r["topic"], r["partition"], r["offset"], r["key"], r["symbol"], r["date"]))
    got = message_reports.key_value_mismatch_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_late_bars(spark, topic):
    tables_dir, rows = topic
    expected = []
    for r in ok_rows(rows):
        if r["date"] is None:
            continue
        day = r["timestamp"].astimezone(UTC).date()
        late = (day - r["date"]).days
        if late > 65 or late < 0:
            expected.append((r["topic"], r["partition"], r["offset"], r["symbol"], r["date"], day, late))
    got = message_reports.late_bars_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def sanity_reason(r):
    prices = [r[p] for p in bf.PRICES]
    if any(p is not None and (math.isnan(p) or math.isinf(p)) for p in prices):
        return "not_finite"
    if any(p is not None and p <= 0 for p in prices):
        return "not_positive"
    lo, hi = r["low"], r["high"]
    if lo is not None and hi is not None and hi < lo:
        return "high_below_low"
    for name in ("open", "close", "vwap"):
        v = r[name]
        if v is not None and ((lo is not None and v < lo) or (hi is not None and v > hi)):
            return f"{name}_outside"
    return None


def test_bar_sanity_flags(spark, topic):
    tables_dir, rows = topic
    expected = [(r["topic"], r["partition"], r["offset"], r["symbol"], r["date"], sanity_reason(r))
                for r in ok_rows(rows) if sanity_reason(r)]
    got = message_reports.bar_sanity_flags_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)


def test_message_status_counts_and_quarantine(spark, topic):
    tables_dir, rows = topic
    counts = Counter((r["topic"], r["partition"], r["timestamp"].astimezone(UTC).date(), r["status"])
                     for r in rows)
    got = message_reports.message_status_counts_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows([(*k, n) for k, n in counts.items()])
    assert sum(r["messages"] for r in got) == len(rows)
    quarantine = [(r["topic"], r["partition"], r["offset"], r["value"], r["status"])
                  for r in rows if r["status"] != "ok"]
    got_q = message_reports.quarantine_records_job(spark, tables_dir).collect()
    assert norm_rows(got_q) == norm_rows(quarantine)


def test_approx_distinct_bar_keys_within_five_percent(spark, topic):
    tables_dir, rows = topic
    ok_count, keys = Counter(), defaultdict(set)
    for r in ok_rows(rows):
        part = (r["topic"], r["partition"])
        ok_count[part] += 1
        if r["symbol"] is not None and r["date"] is not None:
            keys[part].add((r["symbol"], r["date"]))
    got = {(r["topic"], r["partition"]): r for r in
           message_reports.approx_distinct_bar_keys_job(spark, tables_dir).collect()}
    assert set(got) == set(ok_count)
    for part, r in got.items():
        assert r["ok_messages"] == ok_count[part]
        assert abs(r["distinct_keys"] - len(keys[part])) <= 0.05 * len(keys[part])


def test_payload_size_quantiles_are_occurring_sizes_near_their_rank(spark, topic):
    tables_dir, rows = topic
    sizes = defaultdict(list)
    for r in rows:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    for r in topic_reports.payload_size_quantiles_job(spark, tables_dir).collect():
        s = sorted(sizes[r["topic"]])
        n = len(s)
        assert r["messages"] == n and r["max_bytes"] == s[-1]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, f"{v} does not occur"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_bars_after_delisting_and_universe_bars(spark, topic):
    tables_dir, rows = topic
    latest = expected_latest(rows)
    listings = read_rows(tables_dir, "listings")
    expected = [(s, d, l["listing_id"], l["delisted_on"], r["close"])
                for (s, d), r in latest.items() for l in listings
                if l["symbol"] == s and l["delisted_on"] is not None and d >= l["delisted_on"]]
    got = bar_reports.bars_after_delisting_job(spark, tables_dir).collect()
    assert norm_rows(got) == norm_rows(expected)
    members = read_rows(tables_dir, "universe_members")
    expected_u = {(m["universe"], s, d, norm(r["close"]))
                  for (s, d), r in latest.items() for m in members
                  if m["symbol"] == s and m["added_on"] <= d
                  and (m["removed_on"] is None or d < m["removed_on"])}
    got_u = bar_reports.universe_bars_as_of_job(spark, tables_dir).collect()
    assert norm_rows(got_u) == Counter(expected_u)
