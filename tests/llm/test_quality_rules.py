from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwire.llm import queries
from tickwire.llm.quality_rules import judge_documents, keep_good, prior


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    hit = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), failed)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_measures_equal_a_plain_computation(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = queries.document_quality(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert own == measured(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["base_failed"] and r["kept"])


GOOD = "one two three four five six seven eight nine ten eleven"


def test_odd_rows(spark):
    texts = [None, "", " \n\t ", "a a a a a a a a a a a a", GOOD, " " + GOOD, "x" * 300_000, "\U0001f600 " + GOOD, "a\n\na\r\n a"]
    docs = spark.createDataFrame([(i, t, None, "kept as it is") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, failed string")
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == measured(text)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["failed"]) for r in kept.collect()} == {(i, "kept as it is") for i in (4, 5, 7)}
    assert keep_good(docs.limit(0)).count() == 0
    assert judge_documents(docs.limit(0)).count() == 0


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    rows = [(f"bad{i % 2}", "junk") for i in range(200)] + [("bad0", GOOD)]
    rows += [(f"good{i % 8}", GOOD) for i in range(800)] + [("small", "junk"), ("small", GOOD), (None, GOOD)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {r["source"]: r["n"] for r in keep_good(docs).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {f"good{i}": 100 for i in range(8)} | {"small": 1, None: 1}
    assert {r["doc_id"] for r in judge_documents(docs).where("kept").collect()} == {r["doc_id"] for r in keep_good(docs).collect()}


def test_prior_shrinks_fully_without_spread_between_hosts():
    assert prior(None, 0, 0, 0.0, 0) == (0.0, 1.0)
    mean, weight = prior(200, 20, 2, 100 * 0.01 * 2, 20_000)
    assert mean == 0.1 and weight == 1e6
