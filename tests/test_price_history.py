from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwire.plans import inputs, price_history

DAY = dt.date


def record(i, day, close, previous=None, symbol="ABC.XY", quantity=100):
    return (i, symbol, "EQ", day, close, close, close, close, close, previous, quantity, 1.0, close, dt.datetime(2024, 1, 1))


def test_only_the_last_record_of_an_action_counts(spark):
    from tickwire.schemas import VENDOR_SCHEMA
    history = spark.createDataFrame([record(1, "2024-01-01", 100.0), record(2, "2024-01-02", 20.0, 20.0),
                                     record(3, "2024-01-03", None, 40.0, quantity=None)], VENDOR_SCHEMA)
    at = lambda hour: dt.datetime(2024, 1, 5, hour)
    actions = spark.createDataFrame([
        (1, "ABC.XY", DAY(2024, 1, 2), "SPLIT", 1, 2, at(1)), (2, "ABC.XY", DAY(2024, 1, 2), "SPLIT", 1, 5, at(2)),
        (3, "ABC.XY", DAY(2024, 1, 3), "BONUS", 1, 2, at(1)), (4, "ABC.XY", DAY(2024, 1, 3), "BONUS", None, None, at(2)),
        (5, "ABC.XY", DAY(2024, 1, 3), "SPLIT", 2, 1, at(1)), (6, "abc.XY", DAY(2024, 1, 3), "SPLIT", 1, 9, at(1))],
        "action_id long, symbol string, ex_date date, kind string, shares_before long, shares_after long, recorded_at timestamp")
    rows = sorted(price_history.split_adjusted_history(history, actions).collect(), key=lambda r: r.date)
    assert [r.factor for r in rows] == pytest.approx([0.4, 2.0, 1.0])
    assert [r.close for r in rows[:2]] == pytest.approx([40.0, 40.0]) and rows[2].close is None
    assert [r.volume for r in rows[:2]] == pytest.approx([250.0, 50.0]) and rows[2].volume is None


def test_adjusted_closes_agree_with_the_next_days_previous_close(spark, mid_dir):
    rows = price_history.split_adjusted_history_job(spark, mid_dir).orderBy("symbol", "series", "date").collect()
    assert any(not math.isclose(r.factor, 1) for r in rows)
    pairs = [(a.close, b.previous_close) for a, b in zip(rows, rows[1:]) if a.symbol == b.symbol and a.close and b.previous_close]
    agree = sum(math.isclose(a, b, rel_tol=0.01) for a, b in pairs)
    assert agree > 0.97 * len(pairs)


def test_a_misprint_is_a_spike_and_a_new_level_is_flagged_once(spark):
    from tickwire.schemas import VENDOR_SCHEMA
    closes = [100 + i % 3 for i in range(30)] + [50 + i % 3 for i in range(30)]
    closes[15] = 1000
    start = DAY(2024, 1, 1)
    history = spark.createDataFrame([record(i, str(start + dt.timedelta(i)), float(c)) for i, c in enumerate(closes)], VENDOR_SCHEMA)
    found = sorted((r.date, r.kind) for r in price_history.price_outliers(history).collect())
    assert found == [(start + dt.timedelta(15), "spike"), (start + dt.timedelta(30), "shift")]


def test_symbols_of_the_stored_table_have_few_outliers(spark, mid_dir):
    found = price_history.price_outliers_job(spark, mid_dir).count()
    assert 0 < found < 0.01 * inputs.read(spark, mid_dir, "vendor_series").count()
