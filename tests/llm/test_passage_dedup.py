from __future__ import annotations

import hashlib
import random

import pytest

from tickwire.llm import passage_dedup as dedup
from tickwire.llm import queries


def expected(docs, least=100):
    """For each document: bytes, bytes removed, spans removed and what is kept."""
    seen, out = {}, {}
    for doc_id, text in sorted(docs.items(), key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - least + 1):
            if seen.setdefault(data[i:i + least], (doc_id, i)) != (doc_id, i):
                gone[i:i + least] = [True] * least
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up(rng, size):
    return "".join(rng.choice("abcdé \n") for _ in range(size))


@pytest.mark.parametrize("block, bucket, frequent", [(4 << 20, 8 << 20, 1000), (700, 3000, 3)])
def test_odd_texts_equal_a_plain_search(spark, monkeypatch, block, bucket, frequent):
    rng = random.Random(5)
    monkeypatch.setattr(dedup, "BLOCK", block)
    monkeypatch.setattr(dedup, "BUCKET", bucket)
    monkeypatch.setattr(dedup, "FREQUENT", frequent)
    passage, line = made_up(rng, 300), made_up(rng, 60)
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, passage, passage[:98], passage[50:250], passage * 3]
    texts += [made_up(rng, rng.randrange(200)) + passage[rng.randrange(150):][:rng.randrange(90, 300)] + made_up(rng, 80) for _ in range(40)]
    texts += [made_up(rng, 70) + line + made_up(rng, 70) for _ in range(30)]
    docs = dict(enumerate(texts)) | {None: passage + "first of all"}
    rows = [(i, t, "x") for i, t in docs.items()]
    table = spark.createDataFrame(rows + rows[5:20], "doc_id long, text string, kept string").repartition(3)
    found = dedup.remove_repeated_passages(table).collect()
    wanted = expected(docs)
    assert len(found) == len(rows) + 15
    for r in found:
        assert (*r.passages[:3], bytes(r.passages.kept)) == wanted[r.doc_id], r.doc_id


def test_empty_table_and_texts_that_differ_under_one_id(spark):
    assert dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rng = random.Random(6)
    passage = made_up(rng, 200)
    rows = spark.createDataFrame([(1, passage), (2, passage), (2, "clean")], "doc_id long, text string")
    assert sorted(r.passages.n_removed for r in dedup.remove_repeated_passages(rows).collect())[0] == 0


@pytest.mark.parametrize("folder", ["small_dir"])
def test_whole_table_equals_a_plain_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.documents_without_repeated_passages(spark, tables).collect()
    wanted = expected(docs)
    assert sum(r.n_removed for r in found) > 0 and len(found) == len(docs)
    for r in found:
        n, removed, spans, kept = wanted[r.doc_id]
        assert tuple(r) == (r.doc_id, n, removed, spans, hashlib.sha256(kept).hexdigest())
