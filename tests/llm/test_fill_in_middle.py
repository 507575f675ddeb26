from __future__ import annotations

import hashlib
import re

import pytest

from tickwire.llm import fill_in_middle as fim
from tickwire.llm import queries

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts, some of which look like the output of a cut.
TEXTS = [None, "", " ", "one", " one two  ", "a<P>b c", "<P", "S> x <M", "<S >", "é ü x \U0001F600 end\n", "\t\n\x0b x",
         "word " * 3000, "<", "ends with <P", ">starts so <S"]


def expected(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(h[i] % (len(tokens) + 1) for i in (0, 1))
    prefix, middle, suffix = ("".join(tokens[part]) for part in (slice(low), slice(low, high), slice(high, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [4 << 20, 50])
def test_odd_texts_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    rows = [(i * 100 + k, text, "x") for i in range(12) for k, text in enumerate(TEXTS)] + [(None, "no id here", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(2)
    found = fim.fill_in_middle(docs)
    found = found.withColumn("back", fim.restored(found.example["output"], found.example["form"])).collect()
    assert len(found) == len(rows) and {r.example.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.example) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = fim.fill_in_middle(docs)
    assert found.select(fim.restored(found.example["output"], found.example["form"])).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_table_equals_a_plain_version(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = sorted((r.doc_id, *expected(r.doc_id, r.text)[:4], digest(expected(r.doc_id, r.text)[4]), digest(r.text or "")) for r in texts)
    assert sorted(map(tuple, queries.infilled_documents(spark, tables).collect())) == wanted
