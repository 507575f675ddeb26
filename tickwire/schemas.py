"""Schemas of the tables and messages tickwire reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# The seven fields of a daily bar, in message and table order.
BAR_FIELDS = ("symbol", "date", "open", "high", "low", "close", "vwap")
PRICE_FIELDS = ("open", "high", "low", "close", "vwap")

# Every field is nullable: the bar table declares no key and no required column.
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()),
    StructField("date", DateType()),
    *[StructField(name, DoubleType()) for name in PRICE_FIELDS],
])

# A bar table that also keeps where each row stands in time.
LOAD_SCHEMA = StructType([
    StructField("row_id", LongType()),
    *BAR_SCHEMA.fields,
    StructField("sent_at", TimestampType()),
    StructField("loaded_at", TimestampType()),
])

# The columns a topic source delivers.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A rejected message, kept byte for byte with the reason it was rejected.
QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("value", BinaryType()),
    StructField("status", StringType()),
])

# The log of consumer groups' committed positions.
COMMIT_SCHEMA = StructType([
    StructField("group_id", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("committed_offset", LongType()),
    StructField("committed_at", TimestampType()),
    StructField("metadata", StringType()),
])

# Stored vendor history, with the column names the vendor uses.
VENDOR_SCHEMA = StructType([
    StructField("record_id", LongType()),
    StructField("CH_SYMBOL", StringType()),
    StructField("CH_SERIES", StringType()),
    StructField("CH_TIMESTAMP", StringType()),
    StructField("CH_OPENING_PRICE", DoubleType()),
    StructField("CH_TRADE_HIGH_PRICE", DoubleType()),
    StructField("CH_TRADE_LOW_PRICE", DoubleType()),
    StructField("CH_CLOSING_PRICE", DoubleType()),
    StructField("CH_LAST_TRADED_PRICE", DoubleType()),
    StructField("CH_PREVIOUS_CLS_PRICE", DoubleType()),
    StructField("CH_TOT_TRADED_QTY", LongType()),
    StructField("CH_TOT_TRADED_VAL", DoubleType()),
    StructField("VWAP", DoubleType()),
    StructField("updated_at", TimestampType()),
])

# Vendor column -> bar field. The symbol comes from the request, not the vendor row.
VENDOR_PRICE_COLUMNS = {
    "open": "CH_OPENING_PRICE",
    "high": "CH_TRADE_HIGH_PRICE",
    "low": "CH_TRADE_LOW_PRICE",
    "close": "CH_CLOSING_PRICE",
    "vwap": "VWAP",
}
VENDOR_DAY_COLUMN = "CH_TIMESTAMP"

# Message statuses, in the order they are tested: the first that applies wins.
NULL_PAYLOAD = "null_payload"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
OK = "ok"
STATUSES = (NULL_PAYLOAD, BAD_UTF8, BAD_JSON, MISSING_FIELD, BAD_NUMBER, BAD_DATE, OK)
