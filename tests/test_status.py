"""Message classification: the documented edge cases, and every stored message."""

from __future__ import annotations

import json
import os

import pytest

import brute_force as bf
from tickwire.operators.status import classify_messages
from tickwire.plans import inputs
from tickwire.schemas import MESSAGE_SCHEMA

# An invented bar message; each case below changes one thing about it.
BASE = {"symbol": "SYM01", "date": "2024-10-01", "open": 10.5, "high": 12.0, "low": 9.75,
        "close": 11.0, "vwap": 10.9}


def with_open(raw: str) -> bytes:
    return ('{"symbol": "SYM01", "date": "2024-10-01", "open": ' + raw +
            ', "high": 12.0, "low": 9.75, "close": 11.0, "vwap": 10.9}').encode()


def changed(**fields) -> bytes:
    return json.dumps({**BASE, **fields}).encode()


CASES = [
    (json.dumps(BASE).encode(), "ok", 10.5),
    (with_open('" 1.5 "'), "ok", 1.5),
    (with_open('"1e3"'), "ok", 1000.0),
    (with_open("true"), "ok", 1.0),
    (with_open("NaN"), "ok", float("nan")),
    (with_open('"NaN"'), "ok", float("nan")),
    (with_open("1e400"), "ok", float("inf")),
    (with_open("-1"), "ok", -1.0),
    (with_open('"Infinity"'), "ok", float("inf")),
    (b'{"symbol": "SYM01", "date": "2024-10-01", "open": 1, "open": 2, "high": 12.0, '
     b'"low": 9.75, "close": 11.0, "vwap": 10.9}', "ok", 2.0),
    (with_open('"true"'), "bad_number", None),
    (with_open('""'), "bad_number", None),
    (with_open('"1,000"'), "bad_number", None),
    (with_open("[1]"), "bad_number", None),
    (with_open('{"a": 1}'), "bad_number", None),
    (with_open("null"), "bad_number", None),
    (with_open('"n/a"'), "bad_number", None),
    (with_open('"1_000"'), "bad_number", None),
    (with_open('"1.5d"'), "bad_number", None),
    (b'{"symbol": "SYM01", "date": "2024-10-01", "Open": 1, "high": 12.0, "low": 9.75, '
     b'"close": 11.0, "vwap": 10.9}', "missing_field", None),
    (b"{}", "missing_field", None),
    (b'{"symbol": "SYM01", "date": "2024-10-01", "open": "n/a", "high": 12.0, "low": 9.75, '
     b'"close": 11.0}', "missing_field", None),
    (changed(date=None), "ok", 10.5),
    (changed(symbol=None), "ok", 10.5),
    (changed(date="2024-02-30"), "bad_date", None),
    (changed(date="2024"), "bad_date", None),
    (changed(date="01-10-2024"), "bad_date", None),
    (changed(date="2024-1-5"), "ok", 10.5),
    (changed(volume=1, note="café 日本"), "ok", 10.5),
    (b"", "bad_json", None),
    (b"{'symbol': 'SYM01'}", "bad_json", None),
    (b"\xef\xbb\xbf" + json.dumps(BASE).encode(), "bad_json", None),
    (b"[]", "bad_json", None),
    (b'"x"', "bad_json", None),
    (b"5", "bad_json", None),
    (b"null", "bad_json", None),
    (json.dumps(BASE).encode()[:20], "bad_json", None),
    (json.dumps(BASE).encode() + b" trailing text", "ok", 10.5),
    (b"\xff" + json.dumps(BASE).encode(), "bad_utf8", None),
    (None, "null_payload", None),
]


@pytest.fixture(scope="module")
def classified_cases(spark):
    rows = [(None, value, "t", 0, i, None, 0) for i, (value, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {r["offset"]: r for r in classify_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_case(classified_cases, i):
    value, status, open_price = CASES[i]
    row = classified_cases[i]
    assert row["status"] == status
    assert bf.classify(value)[0] == status
    if status == "ok":
        assert bf.same_value(row["open"], open_price)
    else:
        assert all(row[f] is None for f in bf.FIELDS)


@pytest.mark.parametrize("require_fields", [True, False])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_stored_message_matches_brute_force(spark, tables, require_fields):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = classify_messages(inputs.topic_messages(spark, tables_dir), require_fields).collect()
    mismatches = []
    for r in rows:
        status, bar = bf.classify(r["value"], require_fields)
        mine = tuple(r[f] for f in bf.FIELDS)
        if status != r["status"] or (bar and not all(map(bf.same_value, mine, bar))):
            mismatches.append((r["offset"], status, r["status"], bar, mine))
    assert not mismatches, mismatches[:5]


def test_payload_is_parsed_once(spark, small_dir):
    df = (classify_messages(inputs.topic_messages(spark, small_dir))
          .where("status = 'ok' AND symbol IS NOT NULL AND date > DATE '2024-01-01'"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
