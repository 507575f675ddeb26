"""Reading the stored tables a job starts from.

A tables folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. The topic dump is read with the explicit message schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwire.operators.status import classify_messages
from tickwire.schemas import VENDOR_SCHEMA
from tickwire.sources.topic import read_topic

TOPIC_TABLE = "topic_messages"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, table_path(tables_dir, TOPIC_TABLE))


def classified_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message with its status and typed bar."""
    return classify_messages(topic_messages(spark, tables_dir))


def vendor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(VENDOR_SCHEMA).parquet(table_path(tables_dir, "vendor_history"))
