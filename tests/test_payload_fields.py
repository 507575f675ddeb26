from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from tickwire.plans import inputs, key_summaries, payload_fields
from tickwire.sources.tables import read_table


def kind_of(value):
    kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return kinds.get(type(value), "number")


def deviations(messages):
    found = defaultdict(list)
    for topic, partition, offset, value in messages:
        try:
            fields, _ = json.JSONDecoder().raw_decode(bytes(value).decode().lstrip(" \n\t\r"))
        except (TypeError, ValueError):
            continue
        if not isinstance(fields, dict):
            continue
        kinds = dict.fromkeys(payload_fields.EXPECTED_TYPES, "missing") | {name: kind_of(v) for name, v in fields.items()}
        for name, kind in kinds.items():
            if payload_fields.EXPECTED_TYPES.get(name) != kind:
                found[topic, partition, name, kind].append(offset)
    return sorted((*key, len(at), min(at), max(at)) for key, at in found.items())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fields_equal_a_plain_parse(spark, request, folder):
    tables = request.getfixturevalue(folder)
    messages = inputs.topic_messages(spark, tables).select("topic", "partition", "offset", "value").collect()
    found = payload_fields.payload_schema_drift_job(spark, tables).collect()
    assert found and sorted(map(tuple, found)) == deviations(messages)


def test_odd_objects(spark):
    # Made-up payloads.
    bar = '"symbol": "A", "date": "2024-01-01", "open": 1, "high": NaN, "low": 1.5, "close": 1e400, "vwap": -Infinity'
    texts = ["{}", "{" + bar + "}", "{" + bar + ', "open": "1", "x": {"a": 1, "a": 2}, "": [], "x": true}', "{" + bar + ', "open": null, "open": 2} tail',
             "[]", "{'symbol': 1}", "", '{"symbol": null, "Open": 1}']
    messages = [("t", 0, i, text.encode()) for i, text in enumerate(texts)] + [("t", 1, 9, None), ("t", 1, 10, b"\xff{}")]
    rows = spark.createDataFrame(messages, "topic string, partition int, offset long, value binary")
    assert sorted(map(tuple, payload_fields.payload_schema_drift(rows).collect())) == deviations(messages)


def test_summaries_answer_any_range_and_grow_with_new_messages(spark, scratch, mid_dir):
    messages = inputs.topic_messages(spark, mid_dir)
    table, noon = f"{scratch}/summaries", "timestamp '2024-07-10 12:00:00'"
    key_summaries.add_to_summaries(spark, messages.where(f"timestamp < {noon}"), table)
    key_summaries.add_to_summaries(spark, messages.where(f"timestamp >= {noon}"), table)
    stored = read_table(spark, table, key_summaries.SUMMARY_SCHEMA)
    from tickwire.operators.status import classify_messages, ok_bars
    valid = ok_bars(classify_messages(messages)).where("symbol is not null and date is not null").selectExpr(
        "topic", "symbol", "date", "cast(timestamp as date) day")
    first, last = dt.date(2024, 3, 5), dt.date(2024, 9, 17)
    exact = {r.topic: (r.n, r.keys) for r in valid.where(f"day between '{first}' and '{last}'").groupBy("topic").agg(
        {"*": "count"}).withColumnRenamed("count(1)", "n").join(
        valid.where(f"day between '{first}' and '{last}'").select("topic", "symbol", "date").distinct().groupBy("topic").count()
        .withColumnRenamed("count", "keys"), "topic").collect()}
    found = {r.topic: (r.ok_messages, r.distinct_keys) for r in key_summaries.distinct_keys_between(stored, first, last).collect()}
    assert found.keys() == exact.keys()
    for topic, (n, keys) in exact.items():
        assert found[topic][0] == n and found[topic][1] == pytest.approx(keys, rel=0.05)
    ranges = key_summaries.distinct_keys_by_range(stored).collect()
    assert len(ranges) == len({(r.topic, r.first_month, r.last_month) for r in ranges}) > 12
    assert all(r.first_month <= r.last_month for r in ranges)
