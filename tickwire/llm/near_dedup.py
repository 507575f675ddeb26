"""Group documents that are near copies of each other.

Two texts are near copies if the multisets of their five-word shingles have a weighted
Jaccard similarity of 0.8 or more. Signatures are cut into bands, and texts that agree on a
band are candidates; the overlap of a candidate pair is then counted exactly.

A band may be shared by any number of texts, so its pairs are never written out. First each
text is compared with the one hub that it shares most bands with. What that leaves apart is
ordered, within each band, by the rest of the signature, where similar texts stand close to
each other, and compared with the most similar ones there.

Signatures are a matter of chance, so they only save work: an exact search then finds all links
between the groups so far. If all shingles are put in one order, two near copies share one of
the first fifth of their shingles. The order starts with rare ones, which few texts share. As a
corpus grows, ever more unlike texts share one, so a text stays with a shingle only if the bits of
its signature allow a near copy there. Where many texts are left, they are compared in blocks of
bounded size, each with all blocks of other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.bagminhash import mix, signatures
from tickwire.llm.components import components
from tickwire.llm.staging import discard, new_name, stage
from tickwire.llm.words import words

SHINGLE = 5
SIMILARITY = 0.8
# 28 bands of 6: a pair at 0.8 shares one with a probability of 99.98 %.
BANDS, ROWS = 28, 6
# How far texts may stand apart in the order of a band to be compared by signature,
# and with how many of those a text is compared in full. The share of equal values from which
# that is done is four standard errors below 0.8.
REACH, NEAREST = 64, 4
LEAST_ESTIMATE = 0.68
# Below this share a pair is no near copy: at 0.8 it is seven standard errors away, so that one
# link in a million million is lost.
RULED_OUT = 0.58
# The same by one bit of each value: near copies differ in 17 of 168, unlike texts in 84. And in how
# many parts shingles are looked at, one after the other, so that only one is on disk at a time.
BITS_APART, PARTS = 48, 6
# Up to how many texts that share a shingle are paired one by one; more are compared in blocks, two
# at a time and COLUMNS shingles at a time. A block has about BLOCK texts, or fewer long ones: a
# text counts once more for every LONG shingles.
CROWD, BLOCK, COLUMNS, LONG = 32, 400, 4096, 2500
# Which share of the texts, and how many at least, tell which shingles are common, and how many of
# those are remembered. They change only the order of shingles, so the work and not the result. A
# fixed number of texts would miss shingles that ever more texts share as the corpus grows.
COUNTED_SHARE, COUNTED_TEXTS, COMMON = 0.1, 20_000, 2_000_000
BATCH = 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the text's runs of five words, and how often each occurs.

    A text of fewer words is one shingle; one without words has none.
    """
    found = words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    length = min(SHINGLE, len(found))
    runs = np.zeros(len(found) - length + 1 if found else 0, np.uint64)
    for step in range(length):
        runs = runs * _FACTOR + hashes[step:step + len(runs)]
    return np.unique(runs, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(common / max(1, a[1].sum() + b[1].sum() - common))


def _banded(values: np.ndarray) -> list[tuple[list[int], bytes, list[int]]]:
    """For each signature a hash of every band, and a byte and a bit of every value."""
    values = mix(values)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(values), 1))
    for step in range(ROWS):
        keys = mix(keys * _FACTOR + values[:, step::ROWS])
    bits = np.zeros((len(values), 24), np.uint8)
    bits[:, :BANDS * ROWS // 8] = np.packbits(values.astype(np.uint8) & 1, axis=1)
    return list(zip(keys.view(np.int64).tolist(), map(np.ndarray.tobytes, values.astype(np.uint8)), bits.view(np.int64).tolist()))


def _signed(texts: pd.Series, common: tuple[np.ndarray, np.ndarray], least: float) -> pd.DataFrame:
    """``bands``, ``bytes`` and ``bits`` of each text's signature, its leading ``units`` and the
    ``size`` of its multiset; None for a text without words.

    Signatures are made for many texts at a time, up to ``BATCH`` shingles or one text.
    """
    out: list = [(None,) * 5] * len(texts)
    waiting, size = [], 0

    def flush() -> None:
        if waiting:
            places, sets = zip(*waiting)
            owners = np.repeat(np.arange(len(sets)), [len(hashes) for hashes, _ in sets])
            hashes, times = map(np.concatenate, zip(*sets))
            rows = _banded(signatures(hashes, times, owners, BANDS * ROWS))
            for place, row, units, own in zip(places, rows, _leading_units((hashes, times), owners, common, least), sets):
                out[place] = (*row, units, int(own[1].sum()))
            waiting.clear()

    for place, text in enumerate(texts):
        own = shingles(text) if text else None
        if own and len(own[0]):
            waiting.append((place, own))
            size += len(own[0])
        if size >= BATCH:
            flush()
            size = 0
    flush()
    return pd.DataFrame(out, columns=["bands", "bytes", "bits", "units", "size"])


def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    cached = lru_cache(maxsize=64)(shingles)
    return pd.Series([similarity(cached(a), cached(b)) for a, b in zip(left, right)], dtype=float)


def _estimated(left: pd.Series, right: pd.Series) -> pd.Series:
    """The share of equal bytes in two signatures, which estimates their similarity."""
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1) for side in (left, right))
    return pd.Series((a == b).mean(axis=1) if len(a) else np.zeros(0))


def _likely(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose signatures don't rule out that they are near copies."""
    return (pairs.join(signed.select(F.col("node").alias("a"), F.col("bytes").alias("left")), "a")
            .join(signed.select(F.col("node").alias("b"), F.col("bytes").alias("right")), "b")
            .where(F.pandas_udf(_estimated, "double")("left", "right") >= RULED_OUT).select(*pairs.columns))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose texts overlap enough."""
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("body").alias("left")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("body").alias("right")), "b")
            .where(F.pandas_udf(_overlap, "double")("left", "right") >= least).select(*pairs.columns))


def _nearest(band: np.ndarray, root: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the most similar ones, by signature, of other groups within reach."""
    rows, others, estimates = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for gap in range(1, min(REACH, len(band) - 1) + 1):
        same = band[gap:] == band[:-gap]
        if not same.any():
            break
        low = np.flatnonzero(same & (root[gap:] != root[:-gap]))
        estimate = (values[low] == values[low + gap]).mean(axis=1)
        low, estimate = low[estimate >= LEAST_ESTIMATE], estimate[estimate >= LEAST_ESTIMATE]
        rows += [low, low + gap]
        others += [low + gap, low]
        estimates += [estimate, estimate]
    row, other, estimate = map(np.concatenate, (rows, others, estimates))
    order = np.lexsort((-estimate, row))
    row, other = row[order], other[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < NEAREST
    return row[best], other[best]


def _neighbours(apart: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of similar texts that stand close to each other in a band, and their groups.

    ``apart`` has ``band`` and its ``number``, ``node``, ``root`` and ``bytes``.
    """
    schema = "a long, b long, root_a long, root_b long"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            band, node, root = (batch.column(i).to_numpy() for i in range(3))
            values = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(band), -1)
            own = (band, node, root, values)
            if held is not None:
                own = tuple(map(np.concatenate, zip(held, own)))
            row, other = _nearest(own[0], own[2], own[3])
            first = own[1][row] > own[1][other]
            a, b = np.where(first, row, other), np.where(first, other, row)
            yield pa.RecordBatch.from_arrays([pa.array(own[column][at]) for column in (1, 2) for at in (a, b)],
                                             ["a", "b", "root_a", "root_b"])
            held = tuple(column[-REACH:] for column in own)

    start = F.pmod((F.col("number") + 1) * ROWS, F.lit(BANDS * ROWS))
    tail = F.substring(F.concat("bytes", "bytes"), start + 1, F.lit(BANDS * ROWS))
    order = ("band", "tail", "node")
    ordered = apart.select("band", "node", "root", tail.alias("tail")).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(pairs, schema).distinct()


def _of_mixed_bands(rows: DataFrame) -> DataFrame:
    """The rows of bands that texts of different groups share."""
    mixed = (rows.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low != high").select("band"))
    return rows.join(mixed, "band")


def _regrouped(rows: DataFrame, roots: DataFrame, by: str) -> DataFrame:
    """``rows`` with the ``root`` that ``roots`` has for their ``by``, or else that itself."""
    found = roots.select(F.col("node").alias(by), F.col("root").alias("found"))
    return rows.join(found, by, "left").withColumn("root", F.coalesce("found", by)).drop("found")


def _units(bag: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each single occurrence of a shingle, and the shingle's own. Two texts have as
    many of the former in common as their multisets overlap."""
    hashes, times = bag
    turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    own = np.repeat(hashes, times)
    return mix(own + turn.astype(np.uint64) * _FACTOR), own


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of some texts have, in order, and how many texts that are."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([shingles(body)[0] for body in batch.column(0).to_pylist()])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    some = texts.sample(min(1.0, max(COUNTED_SHARE, COUNTED_TEXTS / max(1, texts.count()))), seed=1)
    counted = stage(some.select("body").mapInArrow(each, "shingle long").groupBy("shingle").count().where("count > 1"), "common-shingles")
    found = counted.orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    discard(counted)
    hashes, counts = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def _leading_units(bags: tuple[np.ndarray, np.ndarray], owners: np.ndarray, common: tuple[np.ndarray, np.ndarray],
                   least: float) -> list[np.ndarray]:
    """The first units of each text in the common order: as many as it takes for two near copies to
    share one. ``owners`` numbers the texts from 0 and tells which one a shingle is of."""
    hashes, counts = common
    units, _ = _units(bags)
    owner = np.repeat(owners, bags[1])
    at = np.searchsorted(hashes, bags[0])
    known = np.append(hashes, np.uint64(0))[at] == bags[0]
    rank = np.repeat(np.where(known, np.append(counts, 0)[at], 0), bags[1])
    units = units[np.lexsort((units, rank, owner))].view(np.int64)
    sizes = np.bincount(owner)
    starts = np.cumsum(sizes) - sizes
    return [units[start:start + size - ceil(least * size - 1e-6) + 1] for start, size in zip(starts.tolist(), sizes.tolist())]


def _links_in_block(bodies: list[bytes], roots: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links that join all groups with near copies among the texts: fewer than there are texts."""
    units = [_units(shingles(body))[0] for body in bodies]
    sizes = np.array([len(own) for own in units])
    owner = np.repeat(np.arange(len(units)), sizes)
    _, column, held = np.unique(np.concatenate(units), return_inverse=True, return_counts=True)
    several = held > 1
    place = (np.cumsum(several) - 1)[column]
    on = np.flatnonzero(several[column])
    on = on[np.argsort(place[on], kind="stable")]
    place, owner = place[on], owner[on]
    common = np.zeros((len(units), len(units)))
    for start in range(0, int(several.sum()), COLUMNS):
        part = slice(*np.searchsorted(place, (start, start + COLUMNS)))
        has = np.zeros((len(units), COLUMNS), np.float32)
        has[owner[part], place[part] - start] = 1
        common += has @ has.T
    near = common / (sizes[:, None] + sizes - common) >= least
    group, links = {}, []

    def top(root: int) -> int:
        while root in group:
            root = group[root]
        return root

    for a, b in np.argwhere(near & (roots[:, None] < roots)).tolist():
        low, high = sorted((top(int(roots[a])), top(int(roots[b]))))
        if low != high:
            group[high] = low
            links.append((low, high))
    return links


def _may_overlap(least: float) -> Column:
    """Whether rows ``a`` and ``b`` of one unit are of different groups that may overlap enough by
    where it stands.

    The first unit that two texts share has all others behind it, so what follows it in either
    text limits how much they can have in common.
    """
    size_a, size_b = F.col("a.size"), F.col("b.size")
    behind = F.least(size_a - F.col("a.at"), size_b - F.col("b.at"))
    return ((F.col("a.unit") == F.col("b.unit")) & (F.col("a.root") != F.col("b.root"))
            & (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * least - 1e-6)
            & (behind >= (size_a + size_b) * (least / (1 + least)) - 1e-6))


def _sharing_pairs(units: DataFrame, least: float) -> DataFrame:
    """Pairs of different groups that share a ``unit`` and may overlap enough by where it stands."""
    return (units.alias("a").join(units.alias("b"), _may_overlap(least) & (F.col("a.node") < F.col("b.node")))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.root").alias("root_a"), F.col("b.root").alias("root_b")).distinct())


def _with_likely_partner(units: DataFrame, least: float) -> DataFrame:
    """The rows of ``units`` that have a likely near copy of another group at the same unit.

    However many texts share a unit, there are no more rows than before.
    """
    apart = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(3)), F.lit(0))
    found = units.alias("a").join(units.alias("b"), _may_overlap(least) & (apart <= BITS_APART), "left_semi")
    return found.select("unit", "node", "root", "size", "at")


def _all_links(signed: DataFrame, texts: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that join all groups with near copies of each other.

    ``signed`` has the leading units of each text, ``roots`` the group of each that is not its own.
    Units that the same texts share are looked at once, where the first of them stands.
    """
    bits = [F.col("bits")[i].alias(f"bits{i}") for i in range(3)]
    leading = stage(_regrouped(signed.select("node", "units", "size", *bits), roots, "node"), "leading-shingles")
    units = leading.select("node", "root", "size", "bits0", "bits1", "bits2", F.posexplode("units").alias("at", "unit"))
    parts = [stage(_with_likely_partner(units.where(F.pmod("unit", F.lit(PARTS)) == part), least), "shared-shingles") for part in range(PARTS)]
    discard(leading)
    shared = reduce(DataFrame.union, parts)
    weight = F.sum(1 + F.col("size") / LONG).alias("weight")
    holders = (shared.groupBy("unit").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), weight,
                                          F.min_by("at", "node").alias("at"), F.bit_xor(F.xxhash64("node")).alias("holders"))
               .where("low != high").groupBy("n", "holders").agg(F.min_by("unit", F.struct("at", "unit")).alias("unit"), F.max("weight").alias("weight")).drop("holders"))
    units = stage(shared.join(holders, "unit"), "shingles-of-several-groups")
    discard(*parts)
    pairs = stage(_likely(_sharing_pairs(units.where(F.col("n") <= CROWD), least), signed), "pairs-to-compare")
    crowd = units.where(F.col("n") > CROWD)
    met = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowd.select("node")).distinct()
    apart = stage(texts.join(met, "node", "left_semi"), "texts-to-compare")
    links = _verified(pairs, apart, least).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))

    blocks = stage(_blocks(crowd, apart), "blocks-to-compare")
    crowded = _links_between_blocks(blocks, least)
    met = stage(links.union(crowded).distinct(), "groups-that-meet")
    discard(units, apart, pairs, blocks)
    return met


def _blocks(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts that share a ``unit``, in blocks of bounded size.

    A group that is larger than a block has blocks of its own, marked by its root in ``alone``;
    smaller groups share blocks.
    """
    groups = crowd.groupBy("unit", "root").agg(F.sum(1 + F.col("size") / LONG).alias("own"))
    alone = F.when(F.col("own") > BLOCK, F.col("root"))
    part = F.when(alone.isNotNull(), F.pmod(F.xxhash64("node"), F.ceil(F.col("own") / BLOCK))).otherwise(
        F.pmod(F.xxhash64("root", "unit"), F.ceil(F.col("weight") / BLOCK)))
    return (crowd.join(groups, ["unit", "root"]).select("unit", "node", "root", alone.alias("alone"), part.alias("part"))
            .join(texts, "node").groupBy("unit", "alone", "part").agg(F.collect_list("root").alias("roots"), F.collect_list("body").alias("bodies")))


def _links_between_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """Links of each block with itself and with the others of its unit, but for blocks of one group."""
    def compare(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        links = [_links_in_block([*x, *(z if z is not None else ())], np.array([*w, *(y if y is not None else ())]), least)
                 for w, x, y, z in zip(a, b, c, d)]
        return pd.Series([[{"a": low, "b": high} for low, high in own] for own in links], dtype=object)

    low, high = (blocks.select("unit", F.struct("alone", "part").alias(side), F.col("roots").alias(f"{side}_roots"),
                               F.col("bodies").alias(f"{side}_bodies")) for side in ("low", "high"))
    facing = low.join(high, "unit").where("low < high and not coalesce(low.alone = high.alone, false)")
    within = low.where("low.alone is null").withColumns({"high_roots": F.lit(None).cast("array<long>"), "high_bodies": F.lit(None).cast("array<binary>")})
    columns = ["low_roots", "low_bodies", "high_roots", "high_bodies"]
    found = F.pandas_udf(compare, "array<struct<a:long,b:long>>")(*columns)
    return facing.select(*columns).union(within.select(*columns)).select(F.explode(found).alias("link")).select("link.*")


def near_copies(docs: DataFrame, text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``node`` and ``root`` of each text that is a near copy of another one.

    A node is the 64-bit hash of a text, so equal texts are one node; a root stands for its group.
    """
    bodies = stage(docs.where(F.col(text).rlike(_HAS_WORD)).select(
        F.xxhash64(text).alias("node"), F.col(text).cast("binary").alias("body")).dropDuplicates(["node"]), "texts")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(bodies))
    sign = F.pandas_udf(lambda texts: _signed(texts, common.value, least), "bands array<long>, bytes binary, bits array<long>, units array<long>, size long")
    signed = stage(bodies.select("node", sign("body").alias("signed")).select("node", "signed.*"), "signatures")
    banded = signed.select("node", F.posexplode("bands").alias("number", "band"))
    shared = (banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub != last").drop("last"))
    rows = stage(banded.join(shared, "band"), "texts-by-shared-band")
    hubs = (rows.where("node != hub").groupBy("node", "hub").count()
            .groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    close = stage(_verified(_likely(hubs.toDF("a", "b"), signed), bodies, least), "near-copies")
    found = components(close)
    grouped = stage(_regrouped(rows, found, "node"), "grouped-texts")
    discard(rows, found)
    apart = _of_mixed_bands(grouped).join(signed.select("node", "bytes"), "node")
    neighbours = stage(_neighbours(apart), "neighbours")
    discard(grouped)
    met = stage(_verified(neighbours, bodies, least).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
                "groups-that-meet")
    found = components(close.union(met))
    last = _all_links(signed, bodies, found, least)
    discard(bodies, signed, neighbours, found)
    roots = components(close.union(met).union(last))
    discard(close, met, last)
    return roots


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY,
                      into: str = "group_id") -> DataFrame:
    """``docs`` with ``into``, the smallest id of a document in the same group, without the text.

    Groups are the connected components of near copies. Equal texts are in one group. A text
    without words, or null, is like no other: its document is its own group. A document without
    an id takes its group's id, if any document there has one. All rows are kept.
    """
    roots = near_copies(docs, text, least)
    node, root, first = (new_name(docs, name) for name in ("node", "root", "first"))
    placed = docs.withColumn(node, F.when(F.col(text).rlike(_HAS_WORD), F.xxhash64(text))).drop(text)
    placed = placed.join(roots.select(F.col("node").alias(node), F.col("root").alias(root)), node, "left").withColumn(
        root, F.coalesce(root, node))
    firsts = placed.where(F.col(root).isNotNull()).groupBy(root).agg(F.min(doc_id).alias(first))
    return placed.join(firsts, root, "left").withColumn(into, F.coalesce(first, doc_id)).drop(node, root, first)


_HAS_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each group of near copies, in the columns of ``docs``.

    Documents without an id go if their group has one with an id. Rows that repeat a kept
    document's id and text stay with it.
    """
    keys = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("node"))
    surplus = stage(group_near_copies(keys, "id", "text", least).where(~F.col("id").eqNullSafe(F.col("group_id")))
                    .select("id", "node").distinct(), "surplus-copies")
    copy = F.col(doc_id).eqNullSafe(surplus["id"]) & (F.xxhash64(text) == surplus["node"])
    return docs.join(surplus, copy, "left_anti")
