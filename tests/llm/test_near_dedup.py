from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tickwire.llm import queries
from tickwire.llm.bagminhash import signatures
from tickwire.llm.components import components
from tickwire.llm.near_dedup import _sharing_pairs, _with_likely_partner, group_near_copies, keep_one_of_each


def bag(text: str | None) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def expected(texts: dict[int, str | None]) -> dict[int, int]:
    """Groups by comparing all pairs."""
    bags, group = {k: bag(t) for k, t in texts.items()}, {k: k for k in texts}

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    for a, b in combinations(sorted(texts), 2):
        if bags[a] and bags[b] and 0.8 * max(bags[a].total(), bags[b].total()) <= min(bags[a].total(), bags[b].total()):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: root(k) for k in texts}


def grouped(spark, texts: dict[int, str | None]) -> dict[int, int]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r["doc_id"]: r["group_id"] for r in group_near_copies(docs).collect()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_groups_equal_comparing_all_pairs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r["doc_id"]: r["group_id"] for r in queries.near_copy_groups(spark, tables).collect()} == expected(texts)


def test_a_crowded_group_keeps_its_links(spark):
    pick = random.Random(3)
    base = [f"w{pick.randrange(900)}" for _ in range(120)]

    def changed(edits: int) -> str:
        own = list(base)
        for _ in range(edits):
            own[pick.randrange(len(own))] = f"x{pick.randrange(10**6)}"
        return " ".join(own)

    texts = {i: changed(pick.choice([1, 2, 3, 4, 8])) for i in range(300)}
    found, right = grouped(spark, texts), expected(texts)
    assert found == right
    assert Counter(right.values()).most_common(1)[0][1] > 100


def test_finds_copies_among_many_texts_that_are_almost_as_close(spark):
    """All pairs have a similarity of 0.78, but for 60 at 0.81."""
    shared, texts = [f"w{i}" for i in range(204)], {}
    for i in range(900):
        tail = [f"t{i // 2 if i < 120 and n < 4 else i + 1000}x{n}" for n in range(28)]
        texts[i] = " ".join(shared + tail)
    assert grouped(spark, texts) == {i: i - i % 2 if i < 120 else i for i in texts}


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text, "x"), (2, text.upper() + "!", "x"), (2, text.upper() + "!", "x"), (None, text, "x"), (4, None, "x"), (5, None, None),
            (6, "", "x"), (7, "...", "x"), (8, "two words", "x"), (9, "Two, words", "x"), (10, "a " * 200_000, "x"), (None, "alone here", "x"),
            (11, "a " * 200_001, "x"), (12, "é", "x"), (13, "ü", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    groups = Counter((r["doc_id"], r["group_id"]) for r in group_near_copies(docs).collect())
    assert groups == Counter({(3, 2): 1, (2, 2): 2, (None, 2): 1, (4, 4): 1, (5, 5): 1, (6, 6): 1, (7, 7): 1, (8, 8): 1, (9, 8): 1,
                              (10, 10): 1, (None, None): 1, (11, 10): 1, (12, 12): 1, (13, 13): 1})
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 2, 4, 5, 6, 7, 8, 10, 12, 13]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(1)
    elements = pick.integers(0, 2**63, 300).astype(np.uint64)
    left, right = pick.integers(0, 6, 300), pick.integers(0, 40, 300)
    right = np.where(pick.random(300) < 0.8, left, right)
    bags = [(elements[w > 0], w[w > 0], np.full((w > 0).sum(), i)) for i, w in enumerate((left, right))]
    rows = signatures(*map(np.concatenate, zip(*bags)), 8192)
    similar = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((rows[0] == rows[1]).mean() - similar) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(-5, 149), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: -5 for i in range(100, 150)}


def test_pairs_whose_first_shared_shingle_stands_too_late_are_not_compared(spark):
    rows = [(7, 1, 1, 100, 15), (7, 2, 2, 100, 0), (8, 3, 3, 100, 11), (8, 4, 4, 100, 11), (9, 5, 5, 80, 0), (9, 6, 6, 100, 20)]
    units = spark.createDataFrame(rows, "unit long, node long, root long, size long, at int")
    # 100 and 100 need 89 in common; 80 and 100 need 80.
    assert sorted((r["a"], r["b"]) for r in _sharing_pairs(units, 0.8).collect()) == [(3, 4), (5, 6)]


def test_unlike_texts_that_share_a_shingle_are_left_out(spark):
    """However many texts share a shingle, only those that may be near copies are compared."""
    pick = random.Random(5)
    rows = [(7, i, i, 100, 0, *(pick.getrandbits(64) - 2**63 for _ in range(3))) for i in range(200)]
    rows.append((7, 200, 200, 100, 0, rows[3][5] ^ 0b1011, *rows[3][6:]))
    rows.append((7, 201, 4, 100, 0, *rows[4][5:]))  # of the same group as its partner
    units = spark.createDataFrame(rows, "unit long, node long, root long, size long, at int, bits0 long, bits1 long, bits2 long")
    assert sorted(r["node"] for r in _with_likely_partner(units, 0.8).collect()) == [3, 200]
