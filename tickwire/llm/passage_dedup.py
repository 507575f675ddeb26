"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if a string of 100 bytes that covers it also starts earlier. To find such strings,
all suffixes of the corpus are sorted by their first 100 bytes, one bucket at a time.

Equal strings must share a bucket, and neighbours should, so that their text travels once. So a
string goes where its least run of 24 bytes says, its anchor, by the order of hashes. All
neighbouring strings with one anchor form a segment. Runs that are very frequent are taken only by
strings that have no others; the segments around them are then equal, and those that repeat in one
block of documents are settled there.

In a bucket, most of a string is compared by rank. Every eighth place, counted from the anchor, is
in the cover sample. The sample is ranked by the 88 bytes that follow each place, in steps that
double: 8, 16, 32, 64 and 88 bytes. Equal strings lie alike to their anchors, so the sample meets
them at the same distance from their starts, and this one remainder covers all differences that
occur. Two strings are equal if those ranks are, the bytes before and the bytes after.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.llm.bagminhash import mix
from tickwire.llm.buffers import blocks, bytes_of
from tickwire.llm.staging import new_name, stage

# Bytes of a string that counts as repeated, and of the anchors that tell its bucket.
LEAST, ANCHOR = 100, 24
# Bytes of text cut into segments at a time, and of segments sorted at a time.
BLOCK, BUCKET = 2 << 20, 8 << 20
# An anchor is frequent if it has this share of all places; so at most a million are.
FREQUENT, FREQUENT_SHARE = 1000, 1e-6
# What segments hold for each byte of text, about.
_COPIES = 4
_HIGH, _LOW = np.uint64(0x7FFFFFFF00000000), np.uint64(0xFFFFFFFF)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_SEGMENT = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "u1"), ("anchor", "u1")])
# Stands for the anchor of a segment that is known to repeat; its text isn't sent.
_KNOWN = 255


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number; ``data`` ends with as many to spare."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def _anchors(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    eights = _eights(data)
    size = len(data) - ANCHOR + 1
    total = np.zeros(size, np.uint64)
    for step, factor in enumerate(_FACTORS):
        total += eights[8 * step:8 * step + size] * factor
    return mix(total)


def _padded(data: np.ndarray) -> np.ndarray:
    return np.concatenate([data, np.zeros(LEAST + ANCHOR, np.uint8)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    out = []
    for base in (int(_FACTORS[0]), pow(int(_FACTORS[0]), -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[:1] = 1
        out.append(np.multiply.accumulate(powers))
    return tuple(out)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers from each start on, as many as its length."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _segments(data: np.ndarray, bounds: np.ndarray, docs: np.ndarray, frequent: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of some documents by id and place, their anchors' hashes, and where each lies
    in ``data``. Those that an earlier segment repeats are marked as known."""
    padded = _padded(data)
    hashes = _anchors(padded)
    order = (hashes >> np.uint64(1)) & _HIGH | np.arange(len(hashes), dtype=np.uint64)
    if len(frequent):
        table = np.zeros(1 << 16, bool)
        table[frequent >> np.uint64(48)] = True
        maybe = np.flatnonzero(table[hashes >> np.uint64(48)])
        at = np.searchsorted(frequent, hashes[maybe])
        order[maybe[np.append(frequent, frequent[-1:])[at] == hashes[maybe]]] |= np.uint64(1 << 63)
    width = 1
    while 2 * width <= LEAST - ANCHOR + 1:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    rest = LEAST - ANCHOR + 1 - width
    anchor = (np.minimum(order[:len(order) - rest], order[rest:]) & _LOW).astype(np.int64)

    sizes = np.diff(bounds)
    strings = _ranges(bounds[:-1], np.maximum(0, sizes - LEAST + 1))
    if not len(strings):
        return np.zeros(0, _SEGMENT), np.zeros(0, np.uint64), strings
    own = anchor[strings]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    at, own = strings[first], own[first]
    found = np.zeros(len(at), _SEGMENT)
    of = np.searchsorted(bounds, at, "right") - 1
    found["doc"], found["start"] = docs[of], at - bounds[of]
    found["count"], found["anchor"] = np.diff(first, append=len(strings)), own - at

    sorted_ = np.lexsort((found["start"], found["doc"]))
    found, at, own = found[sorted_], at[sorted_], own[sorted_]
    powers, inverse = _powers(len(padded))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((padded + np.uint64(1)) * powers)])
    ends = at + found["count"] + LEAST - 1
    _, earliest, same = np.unique(mix((sums[ends] - sums[at]) * inverse[at]) + found["count"], return_index=True, return_inverse=True)
    earliest = earliest[same]
    # Where a row is there twice, its segments stand at the same places and don't repeat each other.
    again = (found["doc"] == found["doc"][earliest]) & (found["start"] == found["start"][earliest])
    found["anchor"][~again] = _KNOWN
    keep = ~again | (earliest == np.arange(len(found)))
    return found[keep], hashes[own[keep]], at[keep]


def _text_sizes(found: np.ndarray) -> np.ndarray:
    return np.where(found["anchor"] == _KNOWN, 0, found["count"] + np.int64(LEAST - 1))


def _packed(found: np.ndarray, hashes: np.ndarray, at: np.ndarray, data: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each bucket with all its segments, compressed."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, found, at = bucket[order], found[order], at[order]
    sizes = _text_sizes(found)
    texts = data[_ranges(at, sizes)]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(starts[1:], len(bucket))
    text_at = np.concatenate([[0], np.cumsum(sizes)])
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = [pack(found[a:b].tobytes() + texts[text_at[a]:text_at[b]].tobytes()) for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array((ends - starts).astype(np.int32)), pa.array(rows, pa.binary())],
                                      ["bucket", "n", "segments"])


def _ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of every eighth place by the 88 bytes that follow it."""
    ranks, have = np.unique(data[:len(data) // 8 * 8].view("<u8"), return_inverse=True)[1], 1
    while have < 11:
        step = min(have, 11 - have)
        pairs = ranks[:-step].astype(np.uint64) << np.uint64(32) | ranks[step:].astype(np.uint64)
        ranks, have = np.unique(pairs, return_inverse=True)[1], have + step
    return ranks


def _repeated(found: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the strings of all segments, in order, are equal to an earlier one."""
    lengths = found["count"] + np.int64(LEAST - 1)
    shift = -found["anchor"].astype(np.int64) % 8
    slots = (lengths + 14) // 8 * 8
    places = np.cumsum(slots) - slots + shift
    data = np.zeros(slots.sum() + 2 * LEAST, np.uint8)
    data[_ranges(places, lengths)] = texts
    at = _ranges(places, found["count"].astype(np.int64))
    # With the distance, since one text may lie differently under two strings.
    ranks = _ranks(data)[(at + 7) // 8] * 8 + -at % 8
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keys = [ranks.astype(np.uint64), eights[at], eights[at + LEAST - 12], eights[at + LEAST - 8]]
    key = np.zeros(len(at), np.uint64)
    for part in keys:
        key = mix(key * _FACTORS[0] + part)
    order = np.argsort(key, kind="stable")
    equal = np.logical_and.reduce([part[order[1:]] == part[order[:-1]] for part in keys])
    if (equal != (key[order[1:]] == key[order[:-1]])).any():  # two strings with one hash
        order = np.lexsort(keys)
        equal = np.logical_and.reduce([part[order[1:]] == part[order[:-1]] for part in keys])
    out = np.zeros(len(at), bool)
    out[order[1:]] = equal
    return out


def _sorted_bucket(table: pa.Table) -> pa.Table:
    """The byte ranges that a bucket's segments tell to remove: ``doc``, ``start`` and ``end``."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts, texts = [], []
    for n, packed in zip(table["n"].to_pylist(), table["segments"].to_pylist()):
        raw = unpack(packed)
        parts.append(np.frombuffer(raw, _SEGMENT, n))
        texts.append(np.frombuffer(raw, np.uint8, offset=n * _SEGMENT.itemsize))
    found, texts = np.concatenate(parts), np.concatenate(texts)
    sizes = _text_sizes(found)
    at = np.cumsum(sizes) - sizes
    known = found[sizes == 0]
    found, at = found[sizes > 0], at[sizes > 0]
    ranges = [(known["doc"], known["start"], known["start"] + known["count"] + np.int32(LEAST - 1))]
    if len(found):
        # The same place twice comes from a row that is there twice.
        order = np.lexsort((found["start"], found["doc"]))
        found, at = found[order], at[order]
        new = np.concatenate([[True], (found["doc"][1:] != found["doc"][:-1]) | (found["start"][1:] != found["start"][:-1])])
        found, at = found[new], at[new]
        anchors = texts[(at + found["anchor"])[:, None] + np.arange(ANCHOR)].view("<u8")
        hashes = mix((anchors * np.array(_FACTORS)).sum(axis=1, dtype=np.uint64))
        _, same, held = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = held[same] > 1
        found, at = found[shared], at[shared]
    if len(found):
        again = _repeated(found, texts[_ranges(at, found["count"] + np.int64(LEAST - 1))])
        counts = found["count"].astype(np.int64)
        begins = np.zeros(len(again), bool)
        begins[np.cumsum(counts) - counts] = True
        first = np.flatnonzero(again & (begins | ~np.concatenate([[False], again[:-1]])))
        last = np.flatnonzero(again & (np.append(begins[1:], True) | ~np.append(again[1:], False)))
        doc = np.repeat(found["doc"], counts)
        start = _ranges(found["start"].astype(np.int64), counts)
        ranges.append((doc[first], start[first], start[last] + LEAST))
    return pa.table([pa.array(np.concatenate(column).astype(kind)) for column, kind in zip(zip(*ranges), (np.int64, np.int32, np.int32))],
                    ["doc", "start", "end"])


def _frequent_anchors(texts: DataFrame, total: int) -> np.ndarray:
    """Hashes of the runs of ``ANCHOR`` bytes that are frequent in the corpus, in order. Each
    block counts all its runs and tells those that are frequent there."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch.column(0), BLOCK):
                data, _ = bytes_of(batch.column(0)[rows])
                hashes = np.sort(_anchors(_padded(data)))
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                times = np.diff(first, append=len(hashes))
                often = times >= max(10, len(hashes) * FREQUENT_SHARE)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[first[often]].view(np.int64)), pa.array(times[often])], ["anchor", "n"])

    found = (texts.select("text").mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= max(FREQUENT, total * FREQUENT_SHARE)).select("anchor").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte ranges to remove, which may overlap.

    ``texts`` has the number ``doc``, which tells the order, and ``text``.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total * _COPIES // BUCKET))
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_anchors(texts, total))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for rows in blocks(batch.column(1), BLOCK):
                data, bounds = bytes_of(batch.column(1)[rows])
                found, hashes, at = _segments(data, bounds, docs[rows], frequent.value)
                if len(found):
                    yield _packed(found, hashes, at, data, buckets)

    segments = texts.select("doc", "text").mapInArrow(cut, "bucket int, n int, segments binary")
    return segments.groupBy("bucket").applyInArrow(_sorted_bucket, "doc long, start int, end int")


def _without(texts: pa.Array, ranges: pa.Array) -> pa.StructArray:
    data, bounds = bytes_of(texts)
    counts = pc.list_value_length(ranges).to_numpy()
    flat = ranges.flatten()
    base, end = np.repeat(bounds[:-1], counts), np.repeat(bounds[1:], counts)
    changes = np.zeros(len(data) + 1, np.int64)
    np.add.at(changes, np.minimum(base + flat.field("start").to_numpy(), end), 1)
    np.add.at(changes, np.minimum(base + flat.field("end").to_numpy(), end), -1)
    gone = np.cumsum(changes)[:-1] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = gone[bounds[:-1][np.diff(bounds) > 0]]
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(part)])[bounds]) for part in (gone, begins))
    kept_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
    kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[~gone])])
    return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), kept.cast(pa.binary())],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "passages") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_bytes`` of the text in UTF-8, ``n_removed`` of
    them, ``n_spans`` of bytes removed in a row, and ``kept``, the remaining bytes.

    A byte is removed if a string of 100 bytes that covers it also starts earlier: in a document
    with a smaller id, or before in the same one. What counts is the text as given, not what is
    left of it. A null text is empty. Ids are whole numbers; a document without one comes first.
    Rows with the same id are one document: if they repeat its text, each gets the same result,
    and if their texts differ, all of them lose the ranges found in any. Other columns are kept;
    one that is named ``into`` is replaced.
    """
    def without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = [_without(texts[rows], ranges[rows]) for rows in blocks(texts, BLOCK)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63))
    found = stage(repeated_ranges(docs.select(doc.alias("doc"), F.coalesce(text, F.lit("")).alias("text"))), "repeated-passages")
    key, gone = new_name(docs, "key"), new_name(docs, "ranges")
    listed = found.groupBy(F.col("doc").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias(gone))
    cut = F.arrow_udf(without, "n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return (docs.withColumn(key, doc).join(listed, key, "left")
            .withColumn(into, cut(F.coalesce(text, F.lit("")), F.coalesce(gone, none))).drop(key, gone))
