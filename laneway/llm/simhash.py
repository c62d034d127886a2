"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index.

Two fingerprints that differ in at most ``distance`` bits agree on two of ``distance + 2`` blocks of bits.
Every distinct fingerprint is therefore filed once for each pair of blocks, under the value of those bits.
The fingerprints of a file are sorted by Gray rank, so that neighbours share most bits, and halved again
and again: each node of that tree keeps the bits that all fingerprints below it share. Two nodes whose
shared bits already differ too often are dropped with all that is below them; two nodes whose other bits
are too few to differ more often than allowed are linked as a whole. No other limit applies: files with too
many fingerprints are split by further pairs of blocks, until so few bits are left that they must be small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.components import connected_components
from laneway.operators.layout import staged

#: Fingerprints of one file that a task compares at once.
FILE_LIMIT = 1 << 13

#: Pairs of nodes that are compared in one step.
STEP = 1 << 19

_U = np.uint64


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_fingerprint(texts, shingle) for texts in text.slices(batch.column(1), 1 << 20)]
        values = np.concatenate(found) if found else np.zeros(0, _U)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])


def _fingerprint(texts: text.Texts, shingle: int) -> np.ndarray:
    """One fingerprint for each text: the bits set in over half the XXH64 hashes of its word shingles."""
    words = text.words(texts)
    counts = np.diff(words.rows)
    lengths = words.ends - words.starts + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    joined = np.full(int(lengths.sum()), 0x20, np.uint8)
    inside = ~text.SPACES[texts.data]
    keep = np.ones(len(joined), bool)
    keep[ends] = False
    joined[keep] = text.LOWER[texts.data[inside]]

    # A text with fewer words than a shingle has one shingle of all its words.
    number = np.where(counts == 0, 0, np.maximum(counts - shingle + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(number)])
    row = text.rows_of(bounds)
    first = words.rows[row] + np.arange(bounds[-1]) - bounds[row]
    last = np.minimum(first + shingle, words.rows[row + 1]) - 1
    data = joined.tobytes()
    pieces = [data[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), _U, len(pieces))

    out = np.zeros(len(counts), _U)
    some = np.flatnonzero(number)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, bounds[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(ones * 2 > number[some, None], axis=1, bitorder="little").view(_U).ravel()
    return out


def finer_masks(mask: int, distance: int) -> list[int]:
    """Cut the bits outside a mask into blocks, and add each pair of blocks to the mask."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    blocks = [sum(free[k * len(free) // (distance + 2): (k + 1) * len(free) // (distance + 2)]) for k in range(distance + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _filed(values: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once for each file it belongs to: (mask, shared, bits)."""
    masks = F.array(*(F.lit(_signed(m)) for m in finer_masks(0, distance)))
    filed = values.select("bits", F.explode(masks).alias("mask")).withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))
    done = None
    while True:
        large = staged(filed.groupBy("mask", "shared").count().where(F.col("count") > FILE_LIMIT), "simhash-large")
        known = [r.mask for r in large.select("mask").distinct().collect()]  # masks, not fingerprints: a few for each level
        small = filed if not known else filed.join(large, ["mask", "shared"], "left_anti")
        done = small if done is None else done.unionByName(small)
        if not known:
            return done
        finer = values.sparkSession.createDataFrame([(m, [_signed(x) for x in finer_masks(m % (1 << 64), distance)]) for m in known], "mask long, finer array<long>")
        filed = staged(filed.join(large.select("mask", "shared"), ["mask", "shared"]).join(F.broadcast(finer), "mask").select("bits", F.explode("finer").alias("mask")).distinct().withColumn("shared", F.col("bits").bitwiseAND(F.col("mask"))), "simhash-finer")


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> _U(shift))
    return bits


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the near fingerprints of each file; the rows of a file follow each other."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if held.shape[1]:
            last = int(np.argmax((held[:2] == held[:2, -1:]).all(axis=0)))  # this file may go on in the next batch
            yield from _linked(held[:, :last], distance)
            held = held[:, last:]
    yield from _linked(held, distance)


def _linked(rows: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    changes = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
    bounds = np.concatenate([[0], changes, [rows.shape[1]]])
    bits = rows[2].view(_U)
    bits = bits[np.lexsort((_gray_rank(bits), text.rows_of(bounds)))]
    for a, b in near(bits, bounds, distance):
        yield pa.RecordBatch.from_arrays([pa.array(bits[a].view(np.int64)), pa.array(bits[b].view(np.int64))], ["a", "b"])


class _Level:
    """Nodes of the index at one depth: ranges of sorted fingerprints, with the bits that each range shares."""

    def __init__(self, bits: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.sizes = starts, ends - starts
        edges = np.stack([starts, ends], axis=1).ravel()
        padded = np.append(bits, _U(0))
        every = np.bitwise_and.reduceat(padded, edges)[::2]
        self.shared = ~(every ^ np.bitwise_or.reduceat(padded, edges)[::2])
        self.pattern = every & self.shared
        #: The one or two children of a node are at these places of the next level.
        children = 1 + (self.sizes > 1)
        self.last = np.cumsum(children) - 1
        self.first = self.last - children + 1

    def children(self, bits: np.ndarray) -> _Level:
        starts, ends = np.repeat(self.starts, 1 + (self.sizes > 1)), np.repeat(self.starts + self.sizes, 1 + (self.sizes > 1))
        halves = self.starts + (self.sizes + 1) // 2
        two = self.sizes > 1
        ends[self.first[two]] = halves[two]
        starts[self.last[two]] = halves[two]
        return _Level(bits, starts, ends)


def near(bits: np.ndarray, bounds: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``bits`` to link so that all values within ``distance`` bits, in the same range of ``bounds``, are connected."""
    starts, ends = bounds[:-1], bounds[1:]
    levels = [_Level(bits, starts[ends - starts > 1], ends[ends - starts > 1])] if (ends - starts > 1).any() else []
    if not levels:
        return
    own = np.arange(len(levels[0].starts))
    todo = [(0, own, own)]
    while todo:
        depth, i, j = todo.pop()
        if len(i) > STEP:
            todo += [(depth, i[STEP:], j[STEP:]), (depth, i[:STEP], j[:STEP])]
            continue
        level = levels[depth]
        shared, differ = level.shared[i] & level.shared[j], level.pattern[i] ^ level.pattern[j]
        possible = np.bitwise_count(differ & shared) <= distance
        whole = possible & (np.bitwise_count(differ | ~shared) <= distance)
        across, within = whole & (i != j), np.flatnonzero(whole & (i == j) & (level.sizes[i] > 1))
        a, b = [level.starts[i[across]]], [level.starts[j[across]]]
        if len(within):
            size = level.sizes[i[within]] - 1
            heads = np.repeat(level.starts[i[within]], size)
            a.append(heads)
            b.append(heads + 1 + np.arange(len(heads)) - np.repeat(np.cumsum(size) - size, size))
        yield _spanning(np.concatenate(a), np.concatenate(b))

        open_ = possible & ~whole
        i, j = i[open_], j[open_]
        if not len(i):
            continue
        if depth + 1 == len(levels):
            levels.append(level.children(bits))
        i1, i2, j1, j2 = level.first[i], level.last[i], level.first[j], level.last[j]
        same, i_two, j_two = i == j, i1 != i2, j1 != j2
        pairs = [(i1, j1, i1 == i1), (i2, j2, same), (i1, j2, j_two), (i2, j1, i_two & ~same), (i2, j2, i_two & j_two & ~same)]
        todo.append((depth + 1, np.concatenate([x[keep] for x, _, keep in pairs]), np.concatenate([y[keep] for _, y, keep in pairs])))


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same places."""
    places, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root, before = np.arange(len(places)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], least)
        np.minimum.at(root, before[b], least)
        root = root[root]
    more = root != np.arange(len(places))
    return places[more], places[root[more]]


def simhash_components(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has a long doc_id and a text; other columns are ignored. Texts are compared by runs of
    ``shingle`` words with A to Z in lower case; a shorter text counts as one run. Returns one row per
    document, repeated rows included: doc_id, bits (the fingerprint as a signed long) and component_id, the
    smallest doc_id of the group. A null text or one without words has fingerprint zero, which is linked like
    any other. A null doc_id takes part; a group with no other doc_id has a null component_id.
    """
    prints = staged(docs.select("doc_id", "text").mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, bits long"), "simhash-bits")
    values = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("least_id")), "simhash-values")
    files = _filed(values.select("bits"), distance).select("mask", "shared", "bits")
    links = files.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(partial(_links, distance=distance), "a long, b long")
    component = connected_components(links)
    rooted = values.join(component, F.col("bits") == F.col("node"), "left").select("bits", "least_id", F.coalesce("component", "bits").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_components(tables.load(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
