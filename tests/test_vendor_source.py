from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tickwire.sources.vendor import FORMAT, read_vendor, register_vendor

FIRST, LAST = dt.date(2024, 1, 2), dt.date(2024, 1, 4)


def made_up_vendor(log):
    def ask(symbol, series, first, last):
        with open(os.path.join(log, f"{symbol}-{series}"), "a") as out:
            out.write(json.dumps([str(first), str(last)]) + "\n")
        if symbol == "BAD":
            raise LookupError("no such symbol")
        days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
        rows = [(hash((symbol, day)) % 10**9, day, 1.0, 2.0, None, 1.5, 1.2, dt.datetime(2024, 2, 1)) for day in days]
        return rows + rows[:1]
    return ask


def test_only_the_symbols_and_days_of_the_query_are_asked_for(spark, scratch):
    log = f"{scratch}/log"
    os.mkdir(log)
    register_vendor(spark, made_up_vendor(log))
    symbols = [f"S{i}" for i in range(12)] + ["BAD"]
    rows, failed = read_vendor(spark, symbols, "EQ", FIRST, LAST, f"{scratch}/fetched")
    assert rows.count() == 36 and rows.select("date").distinct().count() == 3
    assert [tuple(r) for r in failed.collect()] == [("BAD", "EQ", "LookupError: no such symbol")]
    assert sorted(os.listdir(log)) == sorted(f"{s}-EQ" for s in symbols)
    for name in os.listdir(log):
        assert [json.loads(line) for line in open(os.path.join(log, name))] == [[str(FIRST), str(LAST)]]


def test_bounds_that_exclude_a_day_and_other_filters(spark, scratch):
    register_vendor(spark, made_up_vendor(scratch))
    rows = spark.read.format(FORMAT).load().where(
        "symbol = 'A' and series in ('EQ', 'BE') and date > '2024-01-01' and date < '2024-01-04' and close > 1 and open = 1")
    assert rows.select("series", "date").distinct().count() == 4
    assert {line for line in open(f"{scratch}/A-BE")} == {'["2024-01-02", "2024-01-03"]\n'}


def test_a_query_without_bounds_is_refused(spark, scratch):
    register_vendor(spark, made_up_vendor(scratch))
    with pytest.raises(Exception, match="must name symbols"):
        spark.read.format(FORMAT).load().where("symbol = 'A'").collect()
