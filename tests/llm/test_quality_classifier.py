from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tickwire.llm import queries
from tickwire.llm.quality_classifier import QualityModel, score_quality, unlabelled_scores


def test_held_out_accuracy(spark):
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet").dropna().select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("split")), F.lit(3)) == 0
    rows = score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").select("good", "kept").collect()
    assert len(rows) > 1000
    assert sum(r["good"] == r["kept"] for r in rows) > 0.93 * len(rows)
    good = [r["kept"] for r in rows if r["good"]]
    assert sum(good) > 0.97 * len(good)


def test_every_document_is_scored(spark, odd_dir):
    rows = queries.document_scores(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert all(0 <= r[name] <= 1 for r in rows for name in ("text_score", "page_score", "score"))


def test_odd_rows(spark):
    # Made-up texts: good ones speak of the sea, bad ones shout.
    rows = [(i, "the sea is calm and the boats are out" if i % 2 else "BUY!!! NOW!!! $$$", None, "en", "x") for i in range(40)]
    rows += [(None, None, None, None, None), (None, None, None, None, None), (90, "", "s", "en", "y"), (91, "é" * 100_000, "s", "en", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(30)] + [(None, True), (3, True), (31, None)], "doc_id long, good boolean")
    scored = score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "text_score", "page_score", "kept"]
    found = {r["doc_id"]: r["kept"] for r in scored.collect()}
    assert all(found[i] == bool(i % 2) for i in range(40))
    assert scored.count() == 44
    untaught = score_quality(docs, labels.limit(0)).collect()
    assert len(untaught) == 44 and all(r["kept"] and r["score"] is None for r in untaught)
    assert score_quality(docs.limit(0), labels).count() == 0


def test_features_are_not_shuffled_to_leave_out_labelled_documents(spark, capsys):
    described = spark.createDataFrame([(i, i // 2, 0, [i], [0], [0.5]) for i in range(8)],
                                      "id long, copy long, host_copy long, words array<int>, page array<int>, page_values array<float>")
    scores = unlabelled_scores(described, spark.createDataFrame([(0,), (2,), (3,)], "id long").hint("merge"), QualityModel())
    assert sorted(r["copy"] for r in scores.collect()) == [0, 2, 3]
    capsys.readouterr()
    scores.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("words" in columns for columns in shuffled)
