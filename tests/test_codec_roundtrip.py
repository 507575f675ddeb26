"""Encoding a bar and decoding the message gives the bar back; ingest plans stay narrow."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwire.operators.status import classify_messages
from tickwire.plans import ingest
from tickwire.schemas import BAR_FIELDS, BAR_SCHEMA, MESSAGE_SCHEMA
from tickwire.sources.topic import read_topic

prices = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
symbols = st.one_of(st.none(), st.text(min_size=0, max_size=12))
days = st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)))
bars = st.tuples(symbols, days, prices, prices, prices, prices, prices)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bars, min_size=1, max_size=40))
def test_decode_of_encode_is_identity(spark, rows):
    frame = spark.createDataFrame(rows, BAR_SCHEMA)
    messages = ingest.encode_bars(frame).selectExpr(
        "key", "value", "'t' AS topic", "0 AS partition",
        "CAST(monotonically_increasing_id() AS BIGINT) AS offset",
        "CAST(NULL AS TIMESTAMP) AS timestamp", "0 AS timestampType")
    decoded = classify_messages(messages, require_fields=False).collect()
    assert len(decoded) == len(rows)
    got = sorted((tuple(r[f] for f in BAR_FIELDS) for r in decoded), key=repr)
    want = sorted(rows, key=repr)
    for g, w in zip(got, want):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
    statuses = Counter(r["status"] for r in classify_messages(messages).collect())
    with_null_price = sum(1 for row in rows if any(p is None for p in row[2:]))
    assert statuses == Counter({"ok": len(rows) - with_null_price,
                                "bad_number": with_null_price}) - Counter()


def test_ingest_over_a_topic_folder_has_no_exchange_and_no_python(spark, scratch, small_dir):
    table = pq.read_table(os.path.join(small_dir, "topic_messages.parquet"))
    n = table.num_rows
    for i in range(8):
        pq.write_table(table.slice(n * i // 8, n * (i + 1) // 8 - n * i // 8),
                       os.path.join(scratch, f"part-{i}.parquet"))
    bars, rejected = ingest.ingest_frames(read_topic(spark, scratch), "validated")
    for frame in (bars, rejected):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("from_json") == 1
        assert "PushedFilters" in plan or "FileScan" in plan
