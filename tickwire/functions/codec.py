"""Column expressions that decode and encode bar messages.

Decoding keeps every field of the JSON object as a VARIANT until it is typed, so a
field that is absent (SQL NULL) stays distinguishable from a field holding JSON
``null`` (a variant null). All of it is built-in Spark expressions: nothing leaves
the JVM and whole-stage code generation covers the decode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tickwire.schemas import BAR_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

# A price string counts as a number when, after surrounding white space, it is a
# decimal or exponent literal, Inf or Infinity (any case, optional sign), or NaN.
NUMBER_TEXT = (r"^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
               r"|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)|[Nn][Aa][Nn])\s*$")

# Calendar days as messages write them (month and day may drop a leading zero).
MESSAGE_DATE_FORMAT = "yyyy-M-d"
# Calendar days as the vendor writes them.
VENDOR_DATE_FORMAT = "yyyy-MM-dd"


def payload_text(value: Column) -> Column:
    """The payload as text, or NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def variant_object_schema(fields: Sequence[str] = BAR_FIELDS) -> StructType:
    """One VARIANT per expected name, plus a column that flags unparsable text."""
    return StructType([StructField(name, VariantType()) for name in fields]
                      + [StructField(CORRUPT_COLUMN, StringType())])


def parse_object(text: Column, fields: Sequence[str] = BAR_FIELDS) -> Column:
    """Parse text as one JSON object into a struct of VARIANT fields.

    The struct is NULL for empty text; its corrupt column is set when the text is not
    a JSON object (truncated, single-quoted, array, scalar, byte-order mark). A name
    given twice keeps its last value; text after a complete object is ignored.
    """
    return F.from_json(text, variant_object_schema(fields), {
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "allowSingleQuotes": "false",
        "mode": "PERMISSIVE",
    })


def is_unparsed(parsed: Column) -> Column:
    """True when the text was not one JSON object."""
    return parsed.isNull() | parsed[CORRUPT_COLUMN].isNotNull()


def is_json_null(field: Column) -> Column:
    """True when the name is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(field), F.lit(False))


def variant_double(field: Column) -> Column:
    """The field as a double: numbers, numeric strings and booleans convert; else NULL."""
    return F.try_variant_get(field, "$", "double")


def variant_string(field: Column) -> Column:
    """The field as text (numbers give their JSON spelling); NULL for JSON null."""
    return F.try_variant_get(field, "$", "string")


def is_number(field: Column, as_double: Column) -> Column:
    """True when a present field, which converts to ``as_double``, reads as a price.

    JSON numbers and booleans qualify; a string qualifies only when it spells a
    number, NaN or Infinity. JSON null, arrays and objects do not.
    """
    is_text = F.schema_of_variant(field) == F.lit("STRING")
    return (as_double.isNotNull()
            & (~is_text | variant_string(field).rlike(NUMBER_TEXT)))


def message_date(field: Column) -> Column:
    """A message's date field as a DATE; NULL when it is not a real yyyy-M-d day."""
    text = variant_string(field)
    return F.when(text.rlike(r"^\d{4}-"), F.try_to_date(text, MESSAGE_DATE_FORMAT))


def vendor_day(text: Column) -> Column:
    """A vendor day string as a DATE; NULL unless it is a real yyyy-MM-dd day."""
    return F.try_to_date(text, VENDOR_DATE_FORMAT)


def bar_json(symbol: Column, date_text: Column, prices: Sequence[Column]) -> Column:
    """One JSON object with the seven bar names, NULLs written as null.

    NaN and infinite prices are written as the strings "NaN" and "Infinity", which
    decode back to the same doubles.
    """
    names = BAR_FIELDS
    values = [symbol, date_text, *prices]
    return F.to_json(F.struct(*[v.alias(n) for n, v in zip(names, values)]),
                     {"ignoreNullFields": "false"})


def bar_message_value(symbol: Column, date_text: Column, prices: Sequence[Column]) -> Column:
    """The UTF-8 bytes of :func:`bar_json`."""
    return F.encode(bar_json(symbol, date_text, prices), "UTF-8")


def bar_key(symbol: Column, date: Column) -> Column:
    """The compaction key of a bar: UTF-8 ``SYMBOL:yyyy-MM-dd``."""
    return F.encode(F.concat(symbol, F.lit(":"), F.date_format(date, "yyyy-MM-dd")), "UTF-8")
