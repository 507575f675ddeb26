"""Bar and side tables: create on first use, append, and merge by key.

A table is a folder of files in a Spark file format (Parquet by default), or a table of
the session's catalog when it is addressed by a name without a slash. Every writer of a
table must use one layout: bar tables are partitioned by the month of their date and sorted by
date inside, side tables are not. Months keep files few and large; a filter on days still skips
most of a file. An append checks layout, columns and types before it writes anything, because Spark itself
would accept any of them and lose rows later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwire.session import run_folder
from tickwire.sources import storage


class SchemaMismatchError(ValueError):
    """A batch does not have the table's columns and types."""


class TableLayoutError(ValueError):
    """A table folder has another layout than its writers must use."""


def _shape(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def is_named(table: str) -> bool:
    """True for a catalog table's name, false for a path."""
    return "/" not in table


def table_exists(spark: SparkSession, path: str) -> bool:
    return spark.catalog.tableExists(path) if is_named(path) else storage.has_data_files(spark, path)


def month_column(column: str) -> str:
    """The folder column that holds the month of a partitioned table's date ``column``."""
    return f"{column}_month"


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read a table with its declared schema, columns in schema order.

    A table that nothing has been written to yet is an empty one.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.table(path) if is_named(path) else spark.read.schema(schema).format(fmt).load(path)
    return rows.select(*[f.name for f in schema.fields])


def check_layout(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Refuse a folder that another kind of writer laid out.

    A partitioned table must have nothing but folders of months, any other none; and the
    files of a stream's own table count only if its log lists them, so batch rows added
    there would never be read.
    """
    names = storage.entries(spark, path)
    if "_spark_metadata" in names:
        raise TableLayoutError(f"table at {path} is written by a stream; nothing was written")
    wanted = month_column(partition_by[0]) if partition_by else None
    for name in names:
        column = name.split("=")[0] if "=" in name else None
        if not name.startswith((".", "_")) and column != wanted:
            raise TableLayoutError(f"table at {path} is partitioned by {column}, not by {wanted}; "
                                   "nothing was written")


def check_schema(batch: DataFrame, schema: StructType, what: str = "table") -> None:
    if _shape(batch.schema) != _shape(schema):
        raise SchemaMismatchError(
            f"batch columns {_shape(batch.schema)} do not match the {what} "
            f"columns {_shape(schema)}; nothing was written")


def append_table(spark: SparkSession, batch: DataFrame, path: str, schema: StructType,
                 fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Append a batch, creating the table with ``schema`` when it is absent.

    Rows are only ever added: nothing is merged, updated or removed. A batch whose
    columns or types differ from the table, or a table of another layout, is refused
    before anything is written. ``partition_by`` names date columns. Rows are gathered by their
    month, and large months split over several files, so an append adds few files to each.
    """
    check_schema(batch, schema)
    if table_exists(spark, path):
        existing = (spark.table(path) if is_named(path) else spark.read.format(fmt).load(path)).schema
        months = set(map(month_column, partition_by))
        if {name: kind for name, kind in _shape(existing).items() if name not in months} != _shape(schema):
            raise SchemaMismatchError(
                f"table at {path} has columns {_shape(existing)}, expected {_shape(schema)}")
    if not is_named(path):
        check_layout(spark, path, partition_by)
    _writer(batch, schema, fmt, partition_by, "append", path)


def _writer(rows: DataFrame, schema: StructType, fmt: str, partition_by: Sequence[str], mode: str, path: str) -> None:
    rows = rows.select(*[f.name for f in schema.fields])
    months = [month_column(column) for column in partition_by]
    if months:
        rows = (rows.withColumns({month: F.trunc(column, "month") for month, column in zip(months, partition_by)})
                .hint("rebalance", *months).sortWithinPartitions(*months, *partition_by))
    writer = rows.write.mode(mode).format(fmt).option("partitionOverwriteMode", "dynamic")
    if months:
        writer = writer.partitionBy(*months)
    writer.saveAsTable(path) if is_named(path) else writer.save(path)


def replace_table(spark: SparkSession, rows: DataFrame, path: str, schema: StructType,
                  partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace a table folder's rows by ``rows``, which may be read from the table itself.

    They are complete in a staging folder before the table is touched. Of a partitioned
    table only the months that ``rows`` has are replaced, each as a whole.
    """
    check_schema(rows, schema)
    check_layout(spark, path, partition_by)
    staging = run_folder(spark, "replace")
    rows.select(*[f.name for f in schema.fields]).write.parquet(staging)
    # If this write fails, the staging folder is left: it holds the only full copy.
    _writer(spark.read.schema(schema).parquet(staging), schema, fmt, partition_by, "overwrite", path)
    storage.drop_run_folder(spark, staging)


def _in_months_of(updates: DataFrame, column: str) -> Column:
    """A condition on a table's folders: the months that ``updates`` touch (bounded by the calendar)."""
    months = [r[0] for r in updates.select(F.trunc(column, "month")).distinct().collect()]
    folder = F.col(month_column(column))
    return folder.isin([m for m in months if m]) | (folder.isNull() & F.lit(None in months))


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, schema: StructType,
                 keys: Sequence[str], partition_column: str = "date",
                 order: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Merge ``updates`` into a table folder partitioned by the month of ``partition_column``.

    Without ``order`` every table row whose key is in ``updates`` is replaced by the
    update row (all repeats of it). With ``order`` the row that sorts last by those
    columns wins, whether it was already in the table or arrives now; that makes a
    replayed update a no-op. Rows with other keys, including NULL keys, are kept.

    Only the months the update touches are read and rewritten (dynamic partition
    overwrite). Updates and merged rows are first written to a staging folder, so both
    are computed once and the rewrite never reads the files it replaces. ``updates``
    must hold one row per key.
    """
    check_schema(updates, schema, "update")
    check_layout(spark, path, [partition_column])
    staging = run_folder(spark, "merge")
    columns = [f.name for f in schema.fields]
    try:
        updates.select(*columns).write.parquet(f"{staging}/updates")
        updates = spark.read.schema(schema).parquet(f"{staging}/updates")
        if not table_exists(spark, path):
            _writer(updates, schema, fmt, [partition_column], "append", path)
            return
        if updates.isEmpty():
            return
        current = spark.read.schema(schema).format(fmt).load(path).where(_in_months_of(updates, partition_column)).select(*columns)
        if order is None:
            kept = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
            merged = kept.select(*columns).unionByName(updates.select(*columns))
        else:
            both = current.select(*columns).unionByName(updates.select(*columns))
            winner = F.max_by(F.struct(*columns), F.struct(*order))
            merged = both.groupBy(*keys).agg(winner.alias("_row")).select("_row.*")
        merged.write.parquet(f"{staging}/merged")
        _writer(spark.read.schema(schema).parquet(f"{staging}/merged"), schema, fmt, [partition_column],
                "overwrite", path)
    finally:
        storage.drop_run_folder(spark, staging)
