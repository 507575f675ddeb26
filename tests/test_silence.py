from __future__ import annotations

import datetime as dt
import json

from tickwire.operators.status import classify_messages
from tickwire.plans import inputs
from tickwire.streaming.silence import silent_symbols_stream_job

WEEK = dt.timedelta(days=7)


def plain_search(bars, newest):
    """Every (symbol, last bar) with no later bar within a week, for (symbol, time) pairs."""
    times = {}
    for symbol, time in bars:
        if symbol is not None and time is not None:
            times.setdefault(symbol, set()).add(time)
    return sorted((s, t, t + WEEK) for s, own in times.items() for t in own
                  if t + WEEK < newest and not any(t < other <= t + WEEK for other in own))


def test_stored_topic_equals_a_plain_search(spark, small_dir):
    rows = classify_messages(inputs.read(spark, small_dir, "topic_messages")).select("symbol", "timestamp", "status").collect()
    expected = plain_search([(r[0], r[1]) for r in rows if r[2] == "ok"], max(r[1] for r in rows if r[1]))
    assert sorted(map(tuple, silent_symbols_stream_job(spark, small_dir).collect())) == expected
