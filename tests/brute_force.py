"""Plain-Python versions of the decoding rules, used to check the Spark jobs row by row.

Python's json module already reads NaN and Infinity and keeps the last of a repeated
name, so the rules here are short and easy to audit.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("symbol", "date", "open", "high", "low", "close", "vwap")
PRICES = FIELDS[2:]
NUMBER = re.compile(r"\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|infinity)|nan)\s*",
                    re.IGNORECASE | re.ASCII)
DAY = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})", re.ASCII)


def _number(v):
    """The price as a float, or None when it is not a number."""
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v.strip())
    return None


def _day(v):
    if not isinstance(v, str):
        return None
    m = DAY.fullmatch(v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def decode(value: bytes | None):
    """(status-before-field-checks, parsed object or None)."""
    if value is None:
        return "null_payload", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    return None, obj


def classify(value: bytes | None, require_fields: bool = True):
    """(status, bar tuple or None) for one message value."""
    status, obj = decode(value)
    if status:
        return status, None
    if require_fields and any(f not in obj for f in FIELDS):
        return "missing_field", None
    for p in PRICES:
        if p in obj:
            v = obj[p]
            if v is None:
                if require_fields:
                    return "bad_number", None
            elif _number(v) is None:
                return "bad_number", None
    if "date" in obj and obj["date"] is not None and _day(obj["date"]) is None:
        return "bad_date", None
    symbol = obj.get("symbol")
    bar = (symbol if symbol is None or isinstance(symbol, str) else json.dumps(symbol),
           _day(obj.get("date")),
           *[None if obj.get(p) is None else _number(obj[p]) for p in PRICES])
    return "ok", bar


def same_value(a, b) -> bool:
    """Equality with NaN equal to NaN."""
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
