"""Intermediate tables of multi-step jobs, in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickwire.session import run_folder
from tickwire.sources.storage import drop_run_folder

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files when the query ends, not when memory is cleaned up."""
    before = spark.conf.get(_RELEASE)
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage, survives lost executors, and gives the planner the table's real size
    for its choice of joins. The folder stays until ``discard``, like a checkpoint.
    """
    path = run_folder(df.sparkSession, name)
    with _shuffles_released(df.sparkSession):
        df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[staged] = path
    return staged


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stage`` made, once nothing reads them any more."""
    for table in tables:
        drop_run_folder(table.sparkSession, _folders.pop(table))


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
