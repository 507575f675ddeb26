"""Ingest modes, fail-fast, quarantine, and bar-table appends and merges."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import brute_force as bf
from helpers import norm_rows
from tickwire.plans import bar_reports, ingest, inputs
from tickwire.schemas import BAR_SCHEMA, MESSAGE_SCHEMA, QUARANTINE_SCHEMA
from tickwire.sources.tables import SchemaMismatchError, read_table

# Invented messages covering each status.
BAR = {"symbol": "AAA", "date": "2024-10-01", "open": 1.0, "high": 2.0, "low": 0.5,
       "close": 1.5, "vwap": 1.2}


def bar_message(**changes) -> bytes:
    fields = {**BAR, **changes}
    return json.dumps({k: v for k, v in fields.items() if v != "<absent>"}).encode()


GOOD = bar_message()
NO_VWAP = bar_message(date="2024-10-02", vwap="<absent>")
BAD_PRICE = bar_message(close="n/a")
BAD_DATE = bar_message(date="01-10-2024")
NULL_CLOSE = bar_message(close=None)


def messages(spark, values):
    rows = [(None, v, "bars.daily", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_tolerant_keeps_ok_and_quarantines_the_rest(spark, scratch):
    values = [GOOD, GOOD, NO_VWAP, BAD_PRICE, BAD_DATE, NULL_CLOSE, b"{bad", b"\xff", None]
    ingest.ingest(spark, messages(spark, values), f"{scratch}/bars", f"{scratch}/q", "tolerant")
    bars = read_table(spark, f"{scratch}/bars", BAR_SCHEMA).collect()
    quarantine = read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()
    assert len(bars) == 2
    assert len(bars) + len(quarantine) == len(values)
    assert sorted(r["status"] for r in quarantine) == sorted(
        ["missing_field", "bad_number", "bad_date", "bad_number", "bad_json", "bad_utf8",
         "null_payload"])
    by_offset = {r["offset"]: r["value"] for r in quarantine}
    assert by_offset[4] == BAD_DATE and by_offset[8] is None


def test_validated_drops_missing_fields_and_quarantines_bad_dates(spark, scratch):
    ingest.ingest(spark, messages(spark, [GOOD, NO_VWAP, BAD_DATE,
                                         bar_message(open="x", vwap="<absent>")]),
                  f"{scratch}/bars", f"{scratch}/q", "validated")
    assert read_table(spark, f"{scratch}/bars", BAR_SCHEMA).count() == 1
    assert [r["status"] for r in read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect()] == ["bad_date"]


@pytest.mark.parametrize("mode,fatal", [("validated", BAD_PRICE), ("validated", NULL_CLOSE),
                                        ("validated", b"[]"), ("passthrough", b"{bad"),
                                        ("passthrough", None), ("passthrough", b"\xff{}")])
def test_fatal_record_fails_the_run_and_appends_nothing(spark, scratch, mode, fatal):
    with pytest.raises(PySparkException):
        ingest.ingest(spark, messages(spark, [GOOD, fatal, GOOD]), f"{scratch}/bars",
                      f"{scratch}/q", mode)
    assert not os.path.exists(f"{scratch}/q")
    bars_dir = f"{scratch}/bars"
    assert not os.path.exists(bars_dir) or not [f for f in os.listdir(bars_dir) if f.endswith(".parquet")]


def test_fatal_record_raises_under_count(spark):
    bars, _ = ingest.ingest_frames(messages(spark, [GOOD, b"{bad"]), "validated")
    with pytest.raises(PySparkException):
        bars.count()


def test_passthrough_types_what_is_there(spark, scratch):
    partial = json.dumps({"symbol": "AAA", "open": "2.5", "extra": 1}).encode()
    ingest.ingest(spark, messages(spark, [GOOD, partial, NULL_CLOSE, BAD_PRICE, BAD_DATE]),
                  f"{scratch}/bars", f"{scratch}/q", "passthrough")
    bars = read_table(spark, f"{scratch}/bars", BAR_SCHEMA).collect()
    assert len(bars) == 3
    assert ("AAA", None, 2.5, None, None, None, None) in [tuple(r) for r in bars]
    statuses = sorted(r["status"] for r in read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).collect())
    assert statuses == ["bad_date", "bad_number"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_tolerant_law_over_stored_topic(spark, scratch, tables):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    ingest.ingest(spark, inputs.topic_messages(spark, tables_dir), f"{scratch}/b", f"{scratch}/q")
    kept = read_table(spark, f"{scratch}/b", BAR_SCHEMA).count()
    rejected = read_table(spark, f"{scratch}/q", QUARANTINE_SCHEMA).count()
    assert kept + rejected == inputs.topic_messages(spark, tables_dir).count()


def test_append_creates_then_appends_and_refuses_other_schemas(spark, scratch):
    table = f"{scratch}/bars"
    batch = spark.createDataFrame([("A", None, 1.0, 1.0, 1.0, 1.0, None)], BAR_SCHEMA)
    ingest.append_bars(spark, batch, table)
    ingest.append_bars(spark, batch, table)
    assert read_table(spark, table, BAR_SCHEMA).count() == 2
    with pytest.raises(SchemaMismatchError):
        ingest.append_bars(spark, batch.withColumn("volume", F.lit(1)), table)
    with pytest.raises(SchemaMismatchError):
        ingest.append_bars(spark, batch.withColumn("open", F.col("open").cast("float")), table)
    assert read_table(spark, table, BAR_SCHEMA).count() == 2


def test_upsert_replaces_every_version_and_is_idempotent(spark, scratch, odd_dir):
    table = f"{scratch}/bars"
    existing = inputs.read(spark, odd_dir, "daily_bars").select(*bf.FIELDS)
    ingest.append_bars(spark, existing, table)
    latest = bar_reports.latest_bars_job(spark, odd_dir).select(*bf.FIELDS)
    ingest.upsert_bars(spark, latest, table)
    first = norm_rows(read_table(spark, table, BAR_SCHEMA).collect())
    keys = {(r["symbol"], r["date"]) for r in latest.collect()}
    untouched = [tuple(r) for r in existing.collect() if (r["symbol"], r["date"]) not in keys]
    assert first == norm_rows(untouched) + norm_rows(latest.collect())
    ingest.upsert_bars(spark, latest, table)
    assert norm_rows(read_table(spark, table, BAR_SCHEMA).collect()) == first


def test_encode_bars_round_trips(spark, scratch, odd_dir):
    bars = inputs.read(spark, odd_dir, "daily_bars").select(*bf.FIELDS)
    encoded = ingest.encode_bars(bars).collect()
    originals = bars.collect()
    assert len(encoded) == len(originals)
    for row, msg in zip(originals, encoded):
        assert msg["key"] is None
        obj = json.loads(msg["value"])
        assert list(obj) == list(bf.FIELDS)
        if all(v is not None for v in row):
            status, bar = bf.classify(bytes(msg["value"]))
            assert status == "ok" and all(map(bf.same_value, bar, tuple(row)))
