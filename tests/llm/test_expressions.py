from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from tickwire.llm.expressions import match_spans, running_sums
from tickwire.llm.line_dedup import without_lines


def test_running_sums(spark):
    rows = [(list(range(n)),) for n in (0, 1, 2, 3, 8, 9, 1000)]
    found = spark.createDataFrame(rows, "n array<int>").select("n", running_sums(F.col("n")).alias("sums")).collect()
    assert all(r["sums"] == [sum(r["n"][:i + 1]) for i in range(len(r["n"]))] for r in found)


def test_spans_of_many_matches(spark):
    texts = ["", "no digits", "1", "é12 \U0001f6003x45", "12345 " * 3000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    keep = lambda match: F.length(match) > 1
    for r in docs.select("text", match_spans(F.col("text"), "[0-9]+", keep).alias("spans")).collect():
        assert [tuple(s) for s in r["spans"]] == [m.span() for m in re.finditer("[0-9]+", r["text"]) if len(m[0]) > 1]


def test_lines_left(spark):
    rows = [(None, []), ("", []), ("", [0]), ("a\nb\n", [1]), ("a\n\nb", [0, 2]), ("x", [0])]
    found = spark.createDataFrame(rows, "text string, numbers array<int>").select(
        without_lines(F.col("text"), F.col("numbers"))).collect()
    assert [r[0] for r in found] == [None, "", "", "a\n", "", ""]


def test_long_texts_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        start = time.monotonic()
        lines = F.repeat(F.lit("0123456789abcdef0\n"), n)
        row = spark.range(1).select(lines.alias("text"), F.sequence(F.lit(0), F.lit(n - 1), F.lit(2)).alias("odd"))
        found = row.select(F.size(match_spans(F.col("text"), "[0-9a-f]+")), F.length(without_lines(F.col("text"), F.col("odd"))))
        assert found.first()[0] == n
        return time.monotonic() - start

    seconds(1000)
    assert seconds(160_000) < 10 * max(1.0, seconds(40_000))
