"""Find and remove passages of benchmark items in training documents.

The benchmark's windows of ten consecutive words form a hash set that every task holds.
A document's words are numbered by the benchmark's vocabulary, so a window can only start
where ten known words follow each other; its hash is looked up in the set and each hit is
compared word by word before it counts.

A benchmark larger than ``BLOCK_BYTES`` of text is taken in blocks, one broadcast and one
pass over the documents each, so no task ever holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.staging import new_name
from tickwire.llm.words import WORD, words

WINDOW = 10
BLOCK_BYTES = 16 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LEAK = ("n_words long, n_hit long, items array<string>, ranges array<int>, rest string")


def _window_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` word numbers."""
    out = np.zeros(len(starts), np.uint64)
    for step in range(length):
        out = out * _FACTOR + ids[starts + step]
    return out


class PassageIndex:
    """Windows of benchmark items: sorted hashes, and where each window's words stand."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names: list[str | None] = []
        numbers: list[np.ndarray] = []
        starts: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        at = 0
        for name, text in items:
            found = words(text)
            if not found:
                continue
            numbers.append(np.fromiter(
                (self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found),
                np.uint64, len(found)))
            length = min(window, len(found))
            first = np.arange(at, at + len(found) - length + 1)
            starts.setdefault(length, []).append(first)
            owners.setdefault(length, []).append(np.full(len(first), len(self.names)))
            self.names.append(name)
            at += len(found)
        self.words = np.concatenate(numbers) if numbers else np.zeros(0, np.uint64)
        self.windows = []
        for length in sorted(starts):
            first = np.concatenate(starts[length])
            hashes = _window_hashes(self.words, first, length)
            order = np.argsort(hashes, kind="stable")
            self.windows.append((length, hashes[order], first[order],
                                 np.concatenate(owners[length])[order]))

    def hits(self, text: list[bytes]) -> Iterator[tuple[int, int, str | None]]:
        """(first word, word after the last, item) of each window that occurs."""
        ids = np.fromiter(map(self.vocabulary.get, text, repeat(0)), np.uint64, len(text))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for length, hashes, first, owner in self.windows:
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            wanted = _window_hashes(ids, starts, length)
            low = np.searchsorted(hashes, wanted, "left")
            high = np.searchsorted(hashes, wanted, "right")
            for k in np.flatnonzero(low < high):
                start = int(starts[k])
                own = ids[start:start + length]
                for j in range(low[k], high[k]):
                    if np.array_equal(self.words[first[j]:first[j] + length], own):
                        yield start, start + length, self.names[owner[j]]


def _ranges(marked: np.ndarray) -> np.ndarray:
    """Start, end, start, end ... of the runs of True."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))


def _without(text: bytes, ranges: np.ndarray) -> str:
    """The text without the given word ranges, each cut from its first to its last word."""
    places = [m.span() for m in WORD.finditer(text.lower())]
    kept, at = [], 0
    for first, after in ranges.reshape(-1, 2):
        kept.append(text[at:places[first][0]])
        at = places[after - 1][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def _scanner(spark, index: PassageIndex):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(_LEAK)
    def scan(texts: pd.Series, ranges: pd.Series, items: pd.Series) -> pd.DataFrame:
        passages, rows = shared.value, []
        for text, before, names in zip(texts, ranges, items):
            own = words(text) if text else []
            marked = np.zeros(len(own), bool)
            found = set() if names is None else set(names)
            for first, after in [] if before is None else np.reshape(before, (-1, 2)):
                marked[first:after] = True
            for first, after, name in passages.hits(own) if own else ():
                marked[first:after] = True
                if name is not None:
                    found.add(name)
            cut = _ranges(marked)
            rows.append((len(own), int(marked.sum()), sorted(found), cut,
                         _without(text, cut) if len(cut) else None))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "ranges", "rest"])

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
               into: str = "leak") -> DataFrame:
    """``docs`` with a struct column ``into`` that tells what each text shares with the benchmark.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``items``,
    the ids of the items concerned as sorted strings; ``ranges``, the hit words as start, end,
    start, end ...; ``rest``, the text without them (null where nothing is hit). An item of
    fewer than ``window`` words is one window; one without words, or null, has none.

    A null or empty text has no words. An item without an id marks words but is not listed.
    Repeated documents and items, and further columns, are kept as they are.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("name"),
                             F.col(item_text).cast("binary").alias("body")).where("body is not null")
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    state: tuple[Column, Column] = (F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block)
        index = PassageIndex(((r["name"], bytes(r["body"])) for r in part.toLocalIterator()), window)
        docs = docs.withColumn(into, _scanner(spark, index)(F.col(text).cast("binary"), *state))
        state = (F.col(into)["ranges"], F.col(into)["items"])
        if block + 1 < blocks:
            docs = docs.checkpoint()
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  text: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages, in the columns that ``docs`` has.

    ``remove="documents"`` drops every document that holds a window of an item;
    ``remove="spans"`` keeps all documents and cuts the hit words out of their texts.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    leak = new_name(docs, "leak")
    found = find_leaks(docs, benchmark, text=text, into=leak, **options)
    if remove == "documents":
        return found.where(F.col(leak)["n_hit"] == 0).select(*docs.columns)
    return found.withColumn(text, F.coalesce(F.col(leak)["rest"], F.col(text))).select(*docs.columns)
