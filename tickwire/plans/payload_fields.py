"""Which fields the topic's messages hold, to catch producers that changed their format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwire.functions import codec
from tickwire.operators.status import classify_messages
from tickwire.plans import inputs
from tickwire.schemas import BAD_JSON, BAD_UTF8, BAR_FIELDS, NULL_PAYLOAD, PRICE_FIELDS

EXPECTED_TYPES = {name: "number" if name in PRICE_FIELDS else "string" for name in BAR_FIELDS}


def _type_name(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}
    found = F.when(value.isNull(), F.lit("null"))
    for spark_name, name in names.items():
        found = found.when(kind == F.lit(spark_name), F.lit(name))
    return found.otherwise(F.lit("number"))


def payload_fields(text: Column) -> Column:
    """Name and type of each top-level field of a JSON object; a repeated name counts by its last value."""
    fields = F.transform(F.map_entries(F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"})),
                         lambda e: F.struct(e["key"].alias("name"), _type_name(e["value"]).alias("type")))
    names = F.transform(fields, lambda f: f["name"])
    last = F.filter(fields, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["name"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(last)


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """One row per partition and field that is new, missing or of another type, with where it occurs.

    Expected fields are dropped inside each message, so only deviations reach the shuffle.
    """
    objects = classify_messages(messages).where(~F.col("status").isin(NULL_PAYLOAD, BAD_UTF8, BAD_JSON))
    fields = objects.select("topic", "partition", "offset", payload_fields(codec.payload_text(F.col("value"))).alias("fields"))
    expected = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(kind).alias("type")) for name, kind in EXPECTED_TYPES.items()))
    names = F.transform("fields", lambda f: f["name"])
    missing = F.transform(F.array_except(F.array(*map(F.lit, EXPECTED_TYPES)), names),
                          lambda name: F.struct(name.alias("name"), F.lit("missing").alias("type")))
    odd = F.concat(F.filter("fields", lambda f: ~F.array_contains(expected, f)), missing)
    return (fields.select("topic", "partition", "offset", F.inline(odd)).groupBy("topic", "partition", "name", "type")
            .agg(F.count("*").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def payload_schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_schema_drift(inputs.topic_messages(spark, tables_dir))
