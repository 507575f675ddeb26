"""Remove lines that repeat an earlier line of the corpus, exactly or but for one character.

Lines within one edit of each other are found through their deletion neighbourhood: a line
gives the variants with one character left out, and lines that share a variant are compared.
Only lines that can have a neighbour give variants. One edit leaves one half of a line as it
is, so lines that share no half with another are done. It also leaves all but one short block
as it is, so of the others only those that share what surrounds a block go on, and they give
variants of that block alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.expressions import let
from tickwire.llm.staging import new_name, stage

MIN_CHARS = 20
BLOCK = 32
MAX_BLOCKS = 64


def _lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``doc``, ``copy`` (a hash of the text), ``at`` and ``line`` of every line that counts."""
    return docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("copy"),
                       F.posexplode(F.split(text, "\n")).alias("at", "line")).where(
        F.length("line") >= min_chars)


def _line_id(line: Column) -> Column:
    return F.unhex(F.md5(line))


def _halves(line: Column) -> Column:
    """Hashes of a line's halves; lines within one edit of each other have one in common.

    An odd line has a longer first half too and an even one a shorter second half, to meet
    neighbours that are a character longer or shorter.
    """
    half = (F.length(line) / 2).cast("int")
    first, second = lambda n: F.xxhash64(F.lit(1), F.left(line, n)), lambda n: F.xxhash64(F.lit(2), F.right(line, n))
    return F.array(first(half), second(half), F.when(F.length(line) % 2 == 1, first(half + 1)).otherwise(second(half - 1)))


def _surroundings(line: Column) -> Column:
    """``key``, ``before`` and ``size`` for each block that the one edit may lie in.

    A line of n characters may be the longer or the shorter one of a pair, so its blocks are
    laid out for a shorter length m of n and of n - 1. ``key`` is a hash of m, the block's
    number, the text before the block and the m-based text after it; ``before`` and ``size``
    tell where the block stands in this line.
    """
    n = F.length(line)

    def blocks(m: Column) -> Column:
        width = F.greatest(F.lit(BLOCK), F.ceil(m / MAX_BLOCKS)).cast("int")
        return let(width, lambda w: F.transform(F.sequence(F.lit(0), F.ceil(m / w).cast("int") - 1), lambda j: let(
            F.greatest(F.lit(0), m - w * (j + 1)), lambda after: F.struct(
                F.xxhash64(m, j, F.substring(line, F.lit(1), w * j), F.right(line, after)).alias("key"),
                (w * j).alias("before"), (n - w * j - after).alias("size"), (n == m).alias("shorter")))))

    return F.flatten(F.transform(F.array(n, n - 1), blocks))


def _variants(line: Column, place: Column) -> Column:
    """``cut`` and ``hash`` of the block without its character number ``cut``, for each one.

    Two lines of one length differ in one character if they are equal without it, so their
    ``cut`` must agree. A longer line may lose any character to equal a shorter one: that has
    ``cut`` -1, as has the block of a shorter line as it is.
    """
    def of(block: Column) -> Column:
        def without(cut: Column) -> Column:
            return F.concat(F.substring(block, F.lit(1), cut), F.substring(block, cut + 2, F.length(block)))

        cuts = F.when(F.length(block) > 0, F.sequence(F.lit(0), F.length(block) - 1)).otherwise(F.array().cast("array<int>"))
        whole = F.array(F.struct(F.lit(-1).alias("cut"), F.xxhash64(block).alias("hash")))
        return F.when(place["shorter"], F.concat(whole, F.transform(cuts, lambda cut: F.struct(
            cut.alias("cut"), F.xxhash64(without(cut)).alias("hash"))))).otherwise(
            F.array_distinct(F.transform(cuts, lambda cut: F.struct(
                F.lit(-1).alias("cut"), F.xxhash64(without(cut)).alias("hash")))))

    return let(F.substring(line, place["before"] + 1, place["size"]), of)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The keys that different lines have."""
    hashed = rows.select(key, F.xxhash64("line").alias("hash"))
    return stage(hashed.groupBy(key).agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
                 .where("low != high").select(key), "shared-by-lines")


def _near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``id`` of each distinct line that is one edit away from a line that occurs earlier."""
    halves = lines.select("line", F.explode(_halves(F.col("line"))).alias("half"))
    suspects = stage(halves.join(_shared(halves, "half"), "half", "left_semi").select("line").distinct(), "lines-with-shared-halves")
    placed = suspects.select("line", F.explode(_surroundings(F.col("line"))).alias("place")).withColumn("key", F.col("place.key"))
    suspects = stage(placed.join(_shared(placed, "key"), "key", "left_semi").withColumn("id", _line_id(F.col("line")))
                     .join(firsts.select("id", "first"), "id"), "lines-with-shared-surroundings")
    variants = suspects.select("id", "first", "key", F.col("place.shorter").alias("shorter"), F.explode(
        _variants(F.col("line"), F.col("place"))).alias("variant")).select("*", "variant.*").drop("variant")
    group = ["key", "cut", "hash"]
    # In a group of cut -1 all links run through the shorter line; in others every line is
    # one character away from every other, and the earliest stands for all.
    shorter, longer = F.col("shorter"), ~F.col("shorter")
    earliest = variants.groupBy(*group).agg(
        F.min(F.when(shorter, F.struct("first", "id"))).alias("own"),
        F.min(F.when(longer, F.struct("first", "id"))).alias("other"), F.count("*").alias("n")).where("n > 1")
    met = variants.join(earliest, group).withColumn(
        "earlier", F.when((F.col("cut") == -1) & shorter, F.col("other")).otherwise(F.col("own")))
    pairs = met.where(F.col("earlier.first") < F.col("first")).select("id", F.col("earlier.id").alias("other")).distinct()
    texts = suspects.select("id", "line").distinct()
    return (pairs.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("line").alias("other_line")), "other")
            .where(F.levenshtein("line", "other_line", 1) >= 0).select("id").distinct())


def find_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_CHARS, into: str = "repeated") -> DataFrame:
    """``docs`` with an array column ``into``: the numbers, from 0, of lines that repeat earlier ones.

    Lines are ordered by document id, then by place. A line repeats an earlier one if it equals
    it or is one inserted, deleted or replaced character away; that holds too where the earlier
    line repeats one itself. Lines of fewer than ``min_chars`` characters say too little to be
    called copies and never repeat. A null text has no lines. Rows with equal ids and texts, or
    equal texts and no id, are taken as one document and keep the same lines.
    """
    lines = _lines(docs, doc_id, text, min_chars)
    known = lines.withColumn("id", _line_id(F.col("line")))
    firsts = stage(known.groupBy("id").agg(F.min(F.struct("doc", "copy", "at")).alias("first"),
                                           F.count("*").alias("n")), "first-lines")
    near = _near_repeats(lines, firsts).withColumn("near", F.lit(True))
    repeated = stage(firsts.join(near, "id", "left").where("n > 1 or near").select("id", "first", "near"), "repeated-lines")
    numbers = new_name(docs, "numbers")
    cut = (known.drop("line").join(repeated, "id").where(F.col("near") | (F.struct("doc", "copy", "at") != F.col("first")))
           .groupBy("doc", "copy").agg(F.sort_array(F.collect_list("at")).alias("at")))
    cut = stage(cut, "lines-to-remove").select(F.struct("*").alias(numbers))
    own = F.col(doc_id).eqNullSafe(F.col(numbers)["doc"]) & (F.xxhash64(text) == F.col(numbers)["copy"])
    return docs.join(cut, own, "left").withColumn(
        into, F.coalesce(F.col(numbers)["at"], F.array().cast("array<int>"))).drop(numbers)


def dedup_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without repeated lines, in the columns that ``docs`` has.

    A document goes if all that is left of it is white space.
    """
    repeated = new_name(docs, "repeated")
    found = find_repeated_lines(docs, text=text, into=repeated, **options)
    rest = without_lines(F.col(text), F.col(repeated))
    touched = F.size(repeated) > 0
    return found.withColumn(text, F.when(touched, rest).otherwise(F.col(text))).where(
        ~touched | F.col(text).rlike(r"\S")).select(*docs.columns)


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without the lines of the given numbers, in time linear in both."""
    return F.when(text.isNotNull(), let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers), lambda at: F.get(lines, at)), "\n")))
