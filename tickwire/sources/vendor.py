"""The vendor's remote history as a Spark data source that asks only for what a query needs.

A query filters the source by symbol, series and day as it would any table. Spark hands these
filters over before anything is read; each symbol and series left becomes one request, which
names the range of days, and requests run in parallel as tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, IsNotNull, LessThan, LessThanOrEqual)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tickwire.schemas import PRICE_FIELDS

RECORD_SCHEMA = StructType([
    StructField("record_id", LongType()), StructField("symbol", StringType()), StructField("series", StringType()),
    StructField("date", DateType()), *[StructField(name, DoubleType()) for name in PRICE_FIELDS],
    StructField("updated_at", TimestampType())])
SOURCE_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField("error", StringType())])

# ask(symbol, series, first day, last day) -> record_id, date, prices and updated_at of each record.
Ask = Callable[[str, str, dt.date, dt.date], Iterable[tuple]]
FORMAT = "vendor_history"
_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


@dataclass
class Request(InputPartition):
    symbol: str
    series: str
    first: dt.date
    last: dt.date


class VendorReader(DataSourceReader):
    """Turns filters into requests, and each request into rows or one row with its error."""

    def __init__(self, ask: Ask):
        self.ask = ask
        self.names: dict[str, set] = {}
        self.first, self.last = dt.date.min, dt.date.max

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if not self._took(condition):
                yield condition

    def _took(self, condition: Filter) -> bool:
        column = getattr(condition, "attribute", (None,))[0]
        value = getattr(condition, "value", None)
        if column in ("symbol", "series", "date") and isinstance(condition, IsNotNull):
            return True  # records have them all, and a failed request must not be filtered out
        if column in ("symbol", "series") and isinstance(condition, (EqualTo, In)):
            found = set(value) if isinstance(condition, In) else {value}
            self.names[column] = self.names.get(column, found) & found - {None}
            return True
        if column != "date" or not isinstance(value, dt.date):
            return False
        day = dt.timedelta(days=1)
        if isinstance(condition, (EqualTo, GreaterThanOrEqual, GreaterThan)):
            self.first = max(self.first, value + day * isinstance(condition, GreaterThan))
        if isinstance(condition, (EqualTo, LessThanOrEqual, LessThan)):
            self.last = min(self.last, value - day * isinstance(condition, LessThan))
        return isinstance(condition, (EqualTo, GreaterThanOrEqual, GreaterThan, LessThanOrEqual, LessThan))

    def partitions(self) -> list[Request]:
        missing = {"symbol", "series"} - self.names.keys()
        if missing or self.first == dt.date.min or self.last == dt.date.max:
            raise ValueError("a query of the vendor's history must name symbols, series and a range of days")
        if self.first > self.last:
            return []
        return [Request(symbol, series, self.first, self.last)
                for symbol in sorted(self.names["symbol"]) for series in sorted(self.names["series"])]

    def read(self, request: Request) -> Iterator[tuple]:
        try:
            records = list(self.ask(request.symbol, request.series, request.first, request.last))
        except Exception as error:  # whatever the caller's client raises concerns this request alone
            nothing = (None,) * (len(PRICE_FIELDS) + 2)
            yield None, request.symbol, request.series, *nothing, f"{type(error).__name__}: {error}"
            return
        for record_id, day, *values in records:
            yield record_id, request.symbol, request.series, day, *values, None


def register_vendor(spark: SparkSession, ask: Ask) -> None:
    """Make ``spark.read.format("vendor_history")`` read through ``ask``."""
    class VendorSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> StructType:
            return SOURCE_SCHEMA

        def reader(self, schema: StructType) -> VendorReader:
            return VendorReader(ask)

    spark.conf.set(_PUSHDOWN, "true")
    spark.dataSource.register(VendorSource)


def read_vendor(spark: SparkSession, symbols: Iterable[str], series: str, first: dt.date, last: dt.date,
                fetched: str) -> tuple[DataFrame, DataFrame]:
    """Records of some symbols from the registered vendor, and the requests that failed.

    The answers are kept in the new folder ``fetched``, which both results read, so the vendor is
    asked once (a retried task asks again). Identical records count once.
    """
    wanted = F.col("symbol").isin(list(symbols)) & (F.col("series") == series) & F.col("date").between(F.lit(first), F.lit(last))
    spark.read.format(FORMAT).load().where(wanted).write.parquet(fetched)
    answers = spark.read.schema(SOURCE_SCHEMA).parquet(fetched)
    return (answers.where("error is null").select(*RECORD_SCHEMA.names).dropDuplicates(["record_id"]),
            answers.where("error is not null").select("symbol", "series", "error"))
