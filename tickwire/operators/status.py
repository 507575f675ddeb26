"""Classify topic messages into a status and a typed daily bar.

Statuses, the first that applies:

``null_payload``  the value is NULL (a deleted key);
``bad_utf8``      the bytes are not valid UTF-8;
``bad_json``      the text is not one JSON object (empty, truncated, byte-order mark,
                  single quotes, top-level array, string, number or null);
``missing_field`` one of the seven names is absent (names are case-sensitive; a JSON
                  null counts as present);
``bad_number``    a price is null, an array, an object, or a string that is not a
                  number, NaN or Infinity;
``bad_date``      the date is not a real calendar day written yyyy-M-d;
``ok``            otherwise.

With ``require_fields=False`` (the passthrough ingest) absent names are allowed, an
absent or null price reads as NULL, and ``missing_field`` never occurs.

The classification is a projection: no shuffle, no Python, one JSON parse per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.functions import codec
from tickwire.schemas import (BAD_DATE, BAD_JSON, BAD_NUMBER, BAD_UTF8, BAR_FIELDS,
                              MISSING_FIELD, NULL_PAYLOAD, OK, PRICE_FIELDS)

_PARSED = "_parsed"
_TEXT = "_text"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def classify_messages(messages: DataFrame, require_fields: bool = True) -> DataFrame:
    """Add ``status`` and the seven typed bar columns to every message.

    The input keeps all its columns. Bar columns hold typed values for ``ok`` rows
    (JSON null gives NULL) and NULL for every other status.
    """
    # A name given twice inside a nested object is no reason to call the JSON broken.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value = F.col("value")
    parsed = messages.select("*", codec.payload_text(value).alias(_TEXT)).select(
        "*", codec.parse_object(F.col(_TEXT)).alias(_PARSED))

    p = F.col(_PARSED)
    fields = {name: p[name] for name in BAR_FIELDS}
    # Each value is converted once here; the checks and the bar below use the results.
    parsed = parsed.select("*", codec.message_date(fields["date"]).alias("_typed_date"),
                           *[codec.variant_double(fields[n]).alias(f"_typed_{n}") for n in PRICE_FIELDS])
    is_number = {n: codec.is_number(fields[n], F.col(f"_typed_{n}")) for n in PRICE_FIELDS}
    absent = {name: f.isNull() for name, f in fields.items()}
    json_null = {name: codec.is_json_null(f) for name, f in fields.items()}

    if require_fields:
        bad_price = _any([json_null[n] | ~is_number[n] for n in PRICE_FIELDS])
    else:
        bad_price = _any([~absent[n] & ~json_null[n] & ~is_number[n]
                          for n in PRICE_FIELDS])
    bad_date = ~absent["date"] & ~json_null["date"] & F.col("_typed_date").isNull()

    status = (F.when(value.isNull(), F.lit(NULL_PAYLOAD))
              .when(F.col(_TEXT).isNull(), F.lit(BAD_UTF8))
              .when(codec.is_unparsed(p), F.lit(BAD_JSON)))
    if require_fields:
        status = status.when(_any([absent[n] for n in BAR_FIELDS]), F.lit(MISSING_FIELD))
    status = (status.when(bad_price, F.lit(BAD_NUMBER))
              .when(bad_date, F.lit(BAD_DATE))
              .otherwise(F.lit(OK)))

    is_ok = F.col("status") == F.lit(OK)
    input_columns = [F.col(c) for c in messages.columns]
    # The result leaves through a generator: filters that later steps put on the
    # status or bar columns stay above it instead of being pushed down with the
    # classification (and its parse) copied into them. Each row is parsed once.
    return (parsed
            .select(*input_columns, status.alias("status"),
                    codec.variant_string(fields["symbol"]).alias("_typed_symbol"),
                    *[F.col(f"_typed_{n}") for n in BAR_FIELDS if n != "symbol"])
            .select(*input_columns, F.inline(F.array(F.struct(
                F.col("status"),
                *[F.when(is_ok, F.col(f"_typed_{n}")).alias(n) for n in BAR_FIELDS])))))


def ok_bars(classified: DataFrame) -> DataFrame:
    """The ``ok`` messages of a classified frame."""
    return classified.where(F.col("status") == F.lit(OK))
