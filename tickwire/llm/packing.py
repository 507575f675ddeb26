"""Pack documents into fixed token windows next to documents on the same subject.

Each task takes its documents in shards of bounded size. A shard gets an inverted index with
BM25 weights over its tokens. Documents longer than a window fill windows of their own; what
is left of each one goes to a pool. A seed from the pool then queries the index, and its best
unused neighbours fill the window. The last one is cut to fit and its rest returns to the
pool, so only the last window of a task's shard can have room left.

Shards need nothing from each other: there is no shuffle, and memory follows the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwire.llm import tokenizer

WINDOW = 2048
DOCUMENT_END = 1
SHARD_TOKENS = 4_000_000
SHARD_DOCS = 4096
QUERY_TERMS = 32
K1, B = 1.2, 0.75


class ShardIndex:
    """BM25 postings of a shard's documents, by token."""

    def __init__(self, docs: list[np.ndarray]):
        found = [np.unique(ids, return_counts=True) for ids in docs]
        sizes = np.array([len(terms) for terms, _ in found])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = np.concatenate([terms for terms, _ in found])
        counts = np.concatenate([n for _, n in found]).astype(np.float32)
        owner = np.repeat(np.arange(len(docs)), sizes)
        length = np.array([len(ids) for ids in docs], np.float32)
        held = np.bincount(self.terms)
        rarity = np.log1p((len(docs) - held + 0.5) / (held + 0.5)).astype(np.float32)
        self.weights = rarity[self.terms] * counts * (K1 + 1) / (
            counts + K1 * (1 - B + B * length[owner] / length.mean()))
        self.shared = held > 1
        order = np.argsort(self.terms, kind="stable")
        self.postings, self.scores = owner[order], self.weights[order]
        self.at = np.concatenate([[0], np.cumsum(held)])
        self.size = len(docs)

    def neighbours(self, doc: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share the document's most telling tokens, best first."""
        own = slice(self.first[doc], self.first[doc + 1])
        terms, weights = self.terms[own], self.weights[own] * self.shared[self.terms[own]]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.at[t], self.at[t + 1]) for t in terms]
        score = np.bincount(np.concatenate([self.postings[s] for s in spans]),
                            np.concatenate([self.scores[s] for s in spans]), self.size) * free
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def pack_shard(docs: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, first token, tokens, sequence, offset) of every piece of the shard."""
    pieces, sequence = [], 0
    starts = np.zeros(len(docs), np.int64)
    for doc, ids in enumerate(docs):
        while len(ids) - starts[doc] >= window:
            pieces.append((doc, int(starts[doc]), window, sequence, 0))
            starts[doc] += window
            sequence += 1
    left = np.array([len(ids) for ids in docs]) - starts
    free = left > 0
    index = ShardIndex(docs) if free.any() else None
    queue = iter(range(len(docs)))

    def unused() -> Iterator[int]:
        for doc in queue:
            while free[doc]:
                yield doc

    rest, offset = unused(), 0
    for seed in rest:
        offset = 0
        for doc in _chain(seed, index, free, rest):
            if not free[doc]:
                continue
            length = int(min(left[doc], window - offset))
            pieces.append((doc, int(starts[doc]), length, sequence, offset))
            starts[doc] += length
            left[doc] -= length
            free[doc] = left[doc] > 0
            offset += length
            if offset == window:
                break
        sequence += 1
    return pieces


def _chain(seed: int, index: ShardIndex, free: np.ndarray, rest: Iterator[int]) -> Iterator[int]:
    """The seed, its neighbours, then whatever is still unused."""
    yield seed
    yield from index.neighbours(seed, free)
    for doc in rest:  # unlike "yield from", this leaves ``rest`` open when the window is full
        yield doc


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   tokenizer_dir: str | None = None, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A document is its text's token ids, then ``DOCUMENT_END``. Returns a row per piece: the
    document's id, ``start`` and ``length`` within its ``doc_tokens`` ids, ``sequence_id``,
    ``offset`` there, and ``ids`` as little-endian unsigned 32-bit numbers. A sequence holds at
    most ``window`` ids without gaps.

    A null or empty text is a document of one id. Repeated rows, and rows without an id, are
    packed like any other; further columns are left out.
    """
    kind = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("doc_id", kind), *(
        T.StructField(name, T.LongType()) for name in
        ("start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 36
        names, tokens, held = [], [], 0

        def packed(base: int) -> tuple[pa.RecordBatch, int]:
            rows = pack_shard(tokens, window)
            owner, start, length, sequence, offset = zip(*rows)
            columns = [pa.array([names[d] for d in owner], id_type), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array([len(tokens[d]) for d in owner], pa.int64()),
                       pa.array([base + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                       pa.array([tokens[d][s:s + n].astype("<u4").tobytes()
                                 for d, s, n in zip(owner, start, length)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, schema.names), base + sequence[-1] + 1

        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, body in zip(batch.column(0), batch.column(1)):
                ids = tokenizer.encode(body.as_py() or "", tokenizer_dir)
                names.append(name.as_py())
                tokens.append(np.append(ids, DOCUMENT_END).astype(np.uint16 if ids.max(initial=0) < 65536 else np.uint32))
                held += len(ids) + 1
                if held >= shard_tokens or len(names) == SHARD_DOCS:
                    out, base = packed(base)
                    names, tokens, held = [], [], 0
                    yield out
        if names:
            yield packed(base)[0]

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
