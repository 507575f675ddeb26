"""The trie of conversations: which beginnings they share, and how much text that repeats.

A node is a distinct sequence of first turns. All conversations that begin with it are its
members. Conversations are dealt by range: sorted by their turns, then their ids, and cut into
shards at splitters drawn from a sample, so that even equal conversations spread over shards.

A node whose members lie in several shards is a beginning of a splitter between them. These nodes
form the skeleton, a trie small enough for every task. Each shard completes all its other nodes
in one pass over its sorted conversations, and gives its share of those in the skeleton, which
are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwire.llm.staging import stage

# Bytes of a path for each turn: the MD5 hash of role and text.
TURN = 16
# Conversations drawn for each shard to place the splitters, the turns kept of a splitter, and how
# many turns a shard has at most on average. They bound the skeleton and change no result.
DRAWN, SPLITTER_TURNS, SHARD_TURNS = 20, 1024, 500_000
# Ids joined in one row, where the members that end at a skeleton node lie in several shards.
PIECE = 50_000
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_chars long, ends_sha256 string")
_SHARES = _NODES + ", skeleton int, parent int, chars long, ids string"


def conversation_turns(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """``conv_id`` and its ``turns``, an array of role and text, from a table of single turns.

    Turns are in order of their number, those without one first; equal numbers are in order of
    role, then text. A null role or text becomes empty. Rows without a conversation are left out.
    """
    own = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(name)
                                                for c, name in ((role, "role"), (text, "text"))))
    ordered = F.transform(F.sort_array(F.collect_list(own)), lambda t: F.struct(t["role"], t["text"]))
    return rows.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id")).agg(ordered.alias("turns"))


@dataclass(slots=True)
class _Open:
    """A node whose members are still being read, and what is known of its part in this shard."""
    skeleton: int | None
    chars: int
    low: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: object = None
    ids: list[int] = field(default_factory=list)
    waiting: list[tuple] = field(default_factory=list)


class _Shard:
    """One pass over sorted conversations; ``rows`` gathers finished nodes and skeleton shares."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]):
        self.skeleton, self.rows, self.path = skeleton, [], b""
        self.open = [_Open(0, 0)]

    def add(self, conv_id: int, path: bytes, chars: list[int]) -> None:
        shared, most = 0, min(len(path), len(self.path)) // TURN
        while shared < most and path[shared * TURN:(shared + 1) * TURN] == self.path[shared * TURN:(shared + 1) * TURN]:
            shared += 1
        while len(self.open) > shared + 1:
            self.close()
        for depth in range(shared, len(path) // TURN):
            above = self.open[-1].skeleton
            own = None if above is None else self.skeleton.get((above, path[depth * TURN:(depth + 1) * TURN]))
            self.open.append(_Open(own, chars[depth]))
        self.path = path
        node = self.open[-1]
        node.n_convs += 1
        node.low = conv_id if node.low is None else min(node.low, conv_id)
        if node.skeleton is not None:
            node.ids.append(conv_id)
            if len(node.ids) == PIECE:
                self.put_ids(node)
        elif node.ends is None:
            node.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            node.ends.update(b",%d" % conv_id)

    def put_ids(self, node: _Open) -> None:
        if node.ids:
            self.rows.append((node.ids[0], *[None] * 7, node.skeleton, None, None, ",".join(map(str, node.ids))))
            node.ids = []

    def close(self) -> None:
        """Finish the deepest open node and add it to the one above."""
        node, depth = self.open.pop(), len(self.open)
        above = self.open[-1] if self.open else None
        if node.skeleton is None:
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.chars
            ends = (node.ends or hashlib.sha256()).hexdigest()
            own = (node.low, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends)
            self.rows += [(*row[:2], node.low, *row[3:], None, None, None, None) for row in node.waiting]
            above.n_children += 1
            if above.skeleton is None:
                above.waiting.append(own)
            else:
                self.rows.append((*own, None, above.skeleton, None, None))
        elif node.n_convs:
            self.put_ids(node)
            self.rows.append((node.low, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, None,
                              node.skeleton, None, node.chars, None))
        if above:
            above.n_convs += node.n_convs
            above.n_leaves += node.n_leaves
            above.saved += node.saved
            above.low = node.low if above.low is None else min(above.low, node.low)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"ends_sha256": pa.string(), "ids": pa.string(), "skeleton": pa.int32(), "parent": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(column, kinds.get(name, pa.int64())) for name, column in zip(names, zip(*rows))], names)


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Where to cut the sorted conversations; at most ``shards - 1`` places."""
    share = min(1.0, DRAWN * shards / max(1, paths.count()))
    drawn = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.sample(share, seed=1).select(
        F.substring("path", 1, SPLITTER_TURNS * TURN).alias("path"), "conv_id").toLocalIterator())
    return sorted({drawn[len(drawn) * k // shards] for k in range(1, shards)}) if drawn else []


def _skeleton(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The number of every beginning of a splitter, by the number of the one before and its last
    turn. The beginning without turns is 0."""
    numbers: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), TURN):
            node = numbers.setdefault((node, path[at:at + TURN]), len(numbers) + 1)
    return numbers


def _ends(pieces: DataFrame) -> dict[int, str]:
    """The checksum of all ids that end at a skeleton node. The hash needs them one after the
    other, so they stream through a task and are never held together."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own != node:
                    if node is not None:
                        yield _batch([(node, state.hexdigest())], ["skeleton", "ends_sha256"])
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if node is not None:
            yield _batch([(node, state.hexdigest())], ["skeleton", "ends_sha256"])

    ordered = pieces.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").select("skeleton", "ids")
    return dict(map(tuple, ordered.mapInArrow(digests, "skeleton int, ends_sha256 string").collect()))


def _summed(shares: DataFrame, numbers: dict[tuple[int, bytes], int]) -> list[tuple]:
    """The finished nodes of the skeleton, each with its number at the end."""
    ends = _ends(shares.where("ids is not null"))
    found = {r["skeleton"]: r for r in shares.where("chars is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("low"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars"))).collect()}
    above = {number: node for (node, _), number in numbers.items()}
    below = dict.fromkeys(found, 0)
    more = {node: [0, 0] for node in found}  # leaves and saved characters that only the sums tell
    for node in above:
        below[above[node]] += 1
    rows = []
    for node in sorted(found, reverse=True):  # every node has a larger number than the one above
        r = found[node]
        n_children = r["n_children"] + below[node]
        leaves, saved = more[node]
        leaves += not n_children
        saved += (r["n_convs"] - 1) * r["chars"]
        parent = above.get(node)
        if parent is not None:
            more[parent][0] += leaves
            more[parent][1] += saved
        rows.append((r["low"], r["depth"], None if parent is None else found[parent]["low"], r["n_convs"], n_children,
                     r["n_leaves"] + leaves, r["saved_chars"] + saved, ends.get(node, hashlib.sha256().hexdigest()), node))
    return rows


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row for each distinct sequence of first turns of ``conversations``.

    These have ``conv_id`` and ``turns``, an array of role and text, as ``conversation_turns``
    makes them; one without turns counts for the root alone, and so does null. The columns:
    ``conv_id``, the smallest of a member; ``depth``, the number of turns; ``parent_conv_id``;
    ``n_convs``, members; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_chars``, what the subtree would save if each node's last text were kept once;
    ``ends_sha256``, of the ids of members that have no further turn, in order, joined by commas.
    No conversations give no nodes.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    digest = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    paths = stage(conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.length(t["text"])).alias("chars")), "conversation-paths")
    total = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_TURNS))
    splitters = _splitters(paths, shards)
    numbers = _skeleton(splitters)
    shared = spark.sparkContext.broadcast((splitters, numbers))

    def shard_of(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array([bisect_right(shared.value[0], own) for own in zip(path.to_pylist(), conv_id.to_pylist())], pa.int32())

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(shared.value[1])
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                shard.add(*row)
                if len(shard.rows) >= 10_000:
                    yield _batch(shard.rows, names)
                    shard.rows = []
        while shard.open:
            shard.close()
        if shard.rows:
            yield _batch(shard.rows, names)

    names = [part.split()[0] for part in _SHARES.split(", ")]
    dealt = (paths.withColumn("shard", F.arrow_udf(shard_of, "int")("path", "conv_id"))
             .repartitionByRange(shards, "shard").sortWithinPartitions("path", "conv_id").select("conv_id", "path", "chars"))
    shares = stage(dealt.mapInArrow(nodes, _SHARES), "conversation-nodes")

    # As large as the splitters: at most SPLITTER_TURNS rows for each shard.
    top = spark.createDataFrame(_summed(shares, numbers), _NODES + ", skeleton int")
    parents = F.broadcast(top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("parent_low")))
    finished = (shares.where("skeleton is null").join(parents, "parent", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent_low")))
    return finished.select(*names[:8]).unionByName(top.select(*names[:8]))
