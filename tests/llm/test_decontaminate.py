from __future__ import annotations

import hashlib
import re

import pytest

from tickwire.llm import queries
from tickwire.llm.decontaminate import decontaminate, find_leaks


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, set[str]]:
    own, hit, found = words(text), set(), set()
    for item, body in items:
        of = words(body)
        size = min(10, len(of))
        windows = {tuple(of[i:i + size]) for i in range(len(of) - size + 1)} if of else set()
        for i in range(len(own) - size + 1 if of else 0):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_a_plain_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    rows = queries.benchmark_leaks(spark, tables).collect()
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        n, hit, found = expected(texts[r["doc_id"]], items)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, hit, len(found), digest, hit > 0)


ITEMS = [(1, "a b c d e f g h i j k l"), (2, "short ONE"), (2, "short ONE"), (None, "no id here"), (3, None), (4, "..."), (10, "é ü")]
TEXTS = [None, "", "...", "x a b c d e f g h i j y", "b c, d e f g h i j K! L then short, one", "a b c d e f g h i x j k l", "no id here",
         "É ü é ü", "short " * 20_000 + "one", "clean text"]


@pytest.mark.parametrize("block_bytes", [1 << 20, 8])
def test_odd_rows_in_one_block_or_many(spark, block_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, leak string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_leaks(docs, items, block_bytes=block_bytes, into="found").collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        n, hit, names = expected(TEXTS[r["doc_id"]], ITEMS)
        assert (r["found"]["n_words"], r["found"]["n_hit"], r["found"]["items"]) == (n, hit, sorted(names - {"None"}))


def test_removal_of_documents_and_spans(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, leak string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 5, 9]
    cut = {r["doc_id"]: r["text"] for r in decontaminate(docs, items, remove="spans").collect()}
    assert cut[3] == "x  y" and cut[4] == " then "
    assert cut[9] == TEXTS[9] and cut[0] is None and len(cut) == len(TEXTS)
    assert decontaminate(docs.limit(0), items).count() == 0
    assert decontaminate(docs, items.limit(0)).count() == len(TEXTS)
