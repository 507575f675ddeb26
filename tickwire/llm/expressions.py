"""Column expressions over whole texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Each element plus all before it, for an array of up to 2 ** 31 integers.

    Sums over 1, 2, 4 and more elements are built from those over half as many, so an array of n
    elements takes n log n steps. Appending one sum at a time would copy the array n times.
    """
    reaches = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda reach: reach < F.size(numbers))
    return F.aggregate(reaches, numbers, lambda sums, reach: F.transform(
        sums, lambda own, at: own + F.coalesce(F.get(sums, at - reach), F.lit(0))))


def match_spans(text: Column, pattern: str | Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """Start and end, in code points, of the leftmost non-overlapping matches of a pattern.

    The text is split at the matches, so the lengths of gaps and matches add up to places.
    ``keep`` tells which matches count; the others are still passed over as a whole.
    """
    pattern = pattern if isinstance(pattern, Column) else F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    # The gap after the last match has none to go with and tells nothing about places.
    pieces = F.arrays_zip(matches.alias("match"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"))

    def spans(pieces: Column) -> Column:
        ends = running_sums(F.transform(pieces, lambda piece: F.length(piece["gap"]) + F.length(piece["match"])))
        placed = let(ends, lambda ends: F.transform(pieces, lambda piece, at: F.struct(
            piece["match"].alias("match"), F.get(ends, at).alias("end"))))
        kept = F.filter(placed, lambda piece: keep(piece["match"])) if keep else placed
        return F.transform(kept, lambda piece: F.struct(
            (piece["end"] - F.length(piece["match"])).alias("start"), piece["end"].alias("end")))

    return F.when(F.regexp_like(text, pattern), let(pieces, spans)).otherwise(no_spans())


def no_spans() -> Column:
    return F.array().cast(SPANS)


def named_spans(spans: Column, kind: str, rank: int = 0) -> Column:
    """Spans as structs that sort by start, then rank."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def described(named: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order given."""
    return F.array_join(F.transform(named, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
