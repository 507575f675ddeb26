from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tickwire.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int"
# Made-up conversations: each letter is a turn.
TALKS = ["abc", "abc", "abd", "a", "", "b", "ba", "baa", "baaa", "abcde", "xyz", None, "a" * 300, "a" * 299 + "b"]


def expected(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple(turns or ())
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved, rows = defaultdict(int), defaultdict(int), []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                     len(children[path]), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("copies, piece", [(1, 50_000), (60, 3)])
def test_equals_a_plain_trie(spark, monkeypatch, copies, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    talks = [(c * 50 + i, None if t is None else [("user" if k % 2 else "", letter * 3) for k, letter in enumerate(t)])
             for c in range(copies) for i, t in enumerate(TALKS)]
    rows = spark.createDataFrame([(*talk, 7) for talk in talks], SCHEMA).repartition(3)
    assert sorted(map(tuple, trie.prefix_trie(rows).collect()), key=str) == expected(talks)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_turns_in_order_with_nulls_first(spark):
    rows = [(1, 1, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (None, 0, "a", "lost"), (2, 0, "a", "y")]
    found = trie.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "first"), ("a", ""), ("b", "x")], 2: [("a", "y")]}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_whole_table_equals_a_plain_trie(spark, request, folder):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet")
    rows = trie.conversation_turns(table)
    talks = [(r.conv_id, [tuple(t) for t in r.turns]) for r in rows.collect()]
    assert sorted(map(tuple, trie.prefix_trie(rows).collect()), key=str) == expected(talks)
