"""Reject documents by rules on their own text and by the record of their host.

A host's share of failing documents is shrunk towards that of all hosts by a beta prior
fitted to the hosts themselves, so a host with few documents is not judged by chance. The
verdict on a host then holds for all of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.expressions import let
from tickwire.llm.staging import new_name, stage

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOL_PERCENT = 30
MAX_HOST_RATE = 0.5

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    def hashes(ws: Column) -> Column:
        return F.when(F.size(ws) < window, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(ws) - window),
            lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(window)))))

    def places(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(ranked, lambda r: F.sort_array(F.transform(F.filter(
            F.transform(r, lambda x, k: F.struct(x["at"].alias("at"), (
                (F.get(r, k - 1)["run"] == x["run"]) | (F.get(r, k + 1)["run"] == x["run"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, k: F.least(
            F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window)))),
            F.lit(0), lambda total, n: total + n)

    return let(found, lambda ws: let(hashes(ws), lambda runs: F.when(
        F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(places(runs), covered))))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text, and ``base_failed`` and ``failed``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in 5-word runs found twice or more. ``base_failed``: fewer than 10
    words, or more than 20 % of them repeated. ``failed``: that, or more than 30 symbols for 100
    words. A null text counts as an empty one. Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    sized = let(words(body), lambda ws: F.struct(
        F.size(ws).alias("n"), repeated_words(ws).alias("repeated")))
    long = {
        "word_chars": F.length(F.translate(body, _SPACE, "")),
        "n_symbols": F.length(body) - F.length(F.translate(body, _SYMBOLS, "")),
        "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
    }
    sizes = new_name(docs, "sizes")
    measured = docs.withColumns({sizes: sized} | {k: v.cast("long") for k, v in long.items()}).withColumns({
        "n_words": F.col(sizes)["n"].cast("long"),
        "n_repeat_words": F.col(sizes)["repeated"].cast("long")}).drop(sizes)
    measured = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return measured.withColumn("failed", F.col("base_failed") | (
        100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words")))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """``host`` and its shrunken ``host_rate`` of failing documents; none for a null host."""
    hosts = stage(measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n"), F.count_if("failed").alias("bad")), "host-failures")
    share = F.col("bad") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * share * share).alias("squares"),
                      F.sum(F.col("n") * F.col("n")).alias("n2")).first()
    mean, weight = prior(total["n"], total["bad"], total["hosts"], total["squares"], total["n2"])
    return hosts.select(host, ((F.col("bad") + mean * weight) / (F.col("n") + weight)).alias("host_rate"))


def prior(n: int | None, bad: int, hosts: int, squares: float, n2: int) -> tuple[float, float]:
    """Mean and weight, in documents, of the beta prior that fits the hosts' rates by moments.

    The spread between hosts is what chance within them does not explain. Without any, every
    host gets the common rate: the weight is then a million documents.
    """
    if not n:
        return 0.0, 1.0
    mean = bad / n
    chance = mean * (1 - mean)
    size = (n - n2 / n) / (hosts - 1) if hosts > 1 else 0
    between = ((squares - n * mean * mean) / (hosts - 1) - chance) / size if size else 0
    return mean, min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The measures of every document with ``host_rate`` and ``kept``, without its text.

    A document is kept unless it failed itself or its host's rate is above ``max_host_rate``.
    One without a host is judged by its own text alone. Repeated rows are kept and counted.
    """
    measured = stage(text_measures(docs, text).drop(text), "text-measures")
    return measured.join(host_rates(measured, host), host, "left").withColumn(
        "kept", ~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source",
              max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The documents that ``judge_documents`` keeps, in the columns of ``docs``.

    Texts are measured twice, for the hosts and for the documents, and never shuffled.
    """
    bad_hosts = stage(host_rates(text_measures(docs.select(text, host), text), host)
                      .where(F.col("host_rate") > max_host_rate).select(host), "bad-hosts")
    good = text_measures(docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))).where(~F.col("failed"))
    return good.select("row.*").join(bad_hosts, host, "left_anti").select(*docs.columns)
