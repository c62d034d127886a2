"""Documents that share most of their word shingles, by a blocked sparse product of documents and shingles.

Each document is a row with a one for every shingle it has, so the product of two rows is their overlap. Sizes bound
what an overlap must be, and that keeps the product small:

* two linked documents share many of their shingles with the least hashes, so a document can only be linked if enough of
  those occur in another text at all; most documents stop here,
* two linked documents share one of their rarest shingles, so rows without such a link are never multiplied,
* the rows of a group are multiplied in blocks, and pairs whose sizes or overlap are too far apart are dropped.

Texts with the same shingles count as one row. A group too large for one block is split at random, twice; then only rows
outside the component that holds most of it are compared with all others. No pairs are written out, only links that connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneway import tables
from laneway.llm import text
from laneway.llm.components import connected_components
from laneway.operators.layout import staged

#: Bytes of text that a task handles at once.
PIECE = 4 << 20
#: Shingles that are counted in one task.
COUNTED = 2_000_000
#: Rows and entries of a block of the product.
ROWS, ENTRIES = 1500, 2_000_000
#: Columns with fewer entries are multiplied entry by entry, others as a matrix of this many columns.
SPARSE, COLUMNS = 24, 2048
#: Bits in a row of marks, as Spark's bitmap functions make them.
MARKS = 1 << 15

_U = np.uint64


def _shingles(texts: text.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each different shingle of each text, in order; a shorter text has one shingle of all its words."""
    texts = text.Texts(texts.first_row, texts.offsets, text.LOWER[texts.data])
    words = text.words(texts)
    units = text.Sequence(text.word_hashes(texts, words))
    counts = np.diff(words.rows)
    number = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    bounds = np.concatenate([[0], np.cumsum(number)])
    rows = text.rows_of(bounds)
    first = words.rows[rows] + np.arange(bounds[-1]) - bounds[rows]
    hashes = units.hashes(first, np.minimum(first + size, words.rows[rows + 1]))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _names(rows: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles of each text, and a name that only texts with the same shingles share."""
    numbers = np.bincount(rows, minlength=size)
    sums = np.concatenate([[_U(0)], np.cumsum(text.mix(hashes ^ _U(0x5851F42D4C957F2D)), dtype=_U)])
    bounds = np.concatenate([[0], np.cumsum(numbers)])
    return numbers, text.mix(sums[bounds[1:]] - sums[bounds[:-1]] + numbers.astype(_U)).view(np.int64)


def _compared(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of the least hashes of a set of ``n`` to compare, and how many of them any linked set has among its own.

    Of the shingles two linked sets share, the k least lie within the first n - needed + k of each. Here k is just above
    n - needed; a linked set may be smaller, which lowers its k.
    """
    def needed(n: np.ndarray) -> np.ndarray:
        return -(-n * percent // 100)

    def least(n: np.ndarray) -> np.ndarray:
        return np.minimum(needed(n), n - needed(n) + 1)

    return n - needed(n) + least(n), least(needed(n))


def _sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(1), PIECE):
            numbers, names = _names(*_shingles(texts, size), len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0)[texts.first_row: texts.first_row + len(texts)], pa.array(numbers), pa.array(names),
                                              pa.array(_compared(numbers, percent)[1])], ["doc_id", "n", "name", "least"])


def _packed(batches: Iterator[pa.RecordBatch], size: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The shingles to compare of many texts, one row for each part they are dealt to by hash.

    ``hashes`` has them text by text, ``runs`` how many follow each other from each text in ``owners``. A shingle that several of
    these texts have comes once, without an owner; ``known`` has the texts with such shingles and ``numbers`` how many each has.
    """
    for batch in batches:
        for texts in text.slices(batch.column(0), PIECE):
            rows, hashes = _shingles(texts, size)
            counts, names = _names(rows, hashes, len(texts))
            place = np.arange(len(rows)) - np.concatenate([[0], np.cumsum(counts)])[rows]
            once = np.zeros(len(names), bool)
            once[np.unique(names, return_index=True)[1]] = True
            chosen = once[rows] & (place < _compared(counts, percent)[0][rows])
            rows, hashes = rows[chosen], hashes[chosen]
            if not len(rows):
                continue
            order = np.argsort(hashes, kind="stable")
            rows, hashes = rows[order], hashes[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            times = np.diff(np.append(first, len(hashes)))
            shared = np.bincount(rows[np.repeat(times > 1, times)], minlength=len(names))
            hashes, owners = hashes[first], np.where(times > 1, -1, rows[first])
            part = ((hashes & _U(0xFFFFFFFF)) * _U(parts) >> _U(32)).astype(np.int64)  # the upper bits are low in all of them
            order = np.lexsort((owners, part))
            hashes, owners, part = hashes[order], owners[order], part[order]
            runs = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (part[1:] != part[:-1])]))
            lengths = np.diff(np.append(runs, len(hashes))).astype(np.int32)
            named = np.where(owners[runs] < 0, 0, names[owners[runs]])
            present = np.unique(part)
            at, run_at = np.searchsorted(part, np.append(present, parts)), np.searchsorted(part[runs], np.append(present, parts))
            known = np.flatnonzero(shared)
            yield pa.RecordBatch.from_arrays([
                pa.array(present.astype(np.int32)),
                pa.array([hashes[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
                *(pa.array([x[a:b].tobytes() for a, b in zip(run_at, run_at[1:])], pa.binary()) for x in (named, lengths)),
                *(pa.array([x[known[k::len(present)]].tobytes() for k in range(len(present))], pa.binary()) for x in (names, shared))],
                ["part", "hashes", "owners", "runs", "known", "numbers"])


def _shared(found: pa.Table) -> pa.Table:
    """The texts with shingles that another text has too, within one part.

    A text comes once for each such shingle, and with the number of those ``known`` before.
    """
    hashes, owners, runs, known, numbers = (np.frombuffer(b"".join(found[c].to_pylist()), t) for c, t in (
        ("hashes", _U), ("owners", np.int64), ("runs", np.int32), ("known", np.int64), ("numbers", np.int64)))
    owner = np.repeat(owners, runs)
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])  # copies of a text don't count
    hashes, owner = hashes[new], owner[new]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    texts = np.diff(np.append(first, len(hashes)))
    names = owner[np.repeat(texts > 1, texts) & (owner != 0)]
    return pa.table({"name": np.concatenate([names, known]), "shared": np.repeat([1, 0], [len(names), len(known)]),
                     "known": np.concatenate([np.zeros(len(names), np.int64), numbers])})


def _needed(n: F.Column, percent: int) -> F.Column:
    """The least overlap that a set of ``n`` needs with any other."""
    return F.ceil(n * percent / F.lit(100))


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, and about one in 200 others.

    An id takes 16 bits in a table of marks. That is small enough to send to every task, so that no text is moved.
    """
    slots = ids.count() * 16 // MARKS + 1
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")
    places = [F.pmod(F.xxhash64(F.lit(k), "doc_id"), F.lit(MARKS)) for k in range(3)]
    marks = ids.select(slot, F.explode(F.array(*places)).alias("place")).groupBy("slot").agg(F.bitmap_construct_agg("place").alias("marks"))

    def has(place: F.Column) -> F.Column:
        byte = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (place % 8).cast("int")) == 1

    found = docs.select("*", slot).join(F.broadcast(marks), "slot")
    return found.where(has(places[0]) & has(places[1]) & has(places[2])).select(*docs.columns)


def _lists(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text.slices(batch.column(0), PIECE):
            rows, hashes = _shingles(texts, size)
            numbers, names = _names(rows, hashes, len(texts))
            bounds = pa.array(np.concatenate([[0], np.cumsum(numbers)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)))], ["name", "shingles"])


def overlaps(rows: np.ndarray, columns: np.ndarray, height: int, left: np.ndarray) -> np.ndarray:
    """The overlap of each row in ``left`` with each of ``height`` rows, from the places of the ones of a sparse matrix."""
    place = np.full(height, -1)
    place[left] = np.arange(len(left))
    out = np.zeros((len(left), height), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    first = np.flatnonzero(np.diff(columns, prepend=-1))
    sizes = np.diff(np.append(first, len(columns)))

    few = sizes <= SPARSE
    for size in np.unique(sizes[few & (sizes > 1)]):  # every pair of ones in a column adds one
        own = rows[first[sizes == size, None] + np.arange(size)]
        for k in range(size):
            a, there = place[own[:, k]], place[own[:, k]] >= 0
            cells = (a[there, None] * height + own[there]).ravel()
            if len(cells):
                found, numbers = np.unique(cells, return_counts=True)
                out.ravel()[found] += numbers
    many = np.flatnonzero(~few)
    for at in range(0, len(many), COLUMNS):
        own = many[at: at + COLUMNS]
        column = np.repeat(np.arange(len(own)), sizes[own])
        entries = np.arange(sizes[own].sum()) + np.repeat(first[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
        block = np.zeros((height, len(own)), np.float32)
        block[rows[entries], column] = 1
        out += block[left] @ block.T
    return out


def _products(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the rows of each block; the rows of a block follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        keys = batch.column(0).to_numpy()
        for to in [*(np.flatnonzero(np.diff(keys)) + 1), len(keys)]:
            if held and at < to and held[-1].column(0)[-1].as_py() != keys[at]:
                yield _product(pa.Table.from_batches(held), percent)
                held = []
            if at < to:
                held.append(batch.slice(at, to - at))
            at = to
    if held:
        yield _product(pa.Table.from_batches(held), percent)


def _product(block: pa.Table, percent: int) -> pa.RecordBatch:
    block = block.combine_chunks()
    names, sizes, loose = (block[c].to_numpy() for c in ("name", "n", "loose"))
    lists = block["shingles"].combine_chunks()
    rows = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
    columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    left = np.flatnonzero(loose)
    shared = overlaps(rows, columns, len(names), left).astype(np.int64)
    near = 100 * shared >= percent * (sizes[left, None] + sizes - shared)
    near[np.arange(len(left)), left] = False
    a, b = np.nonzero(near)
    keep = connecting(left[a], b, len(names))
    return pa.RecordBatch.from_arrays([pa.array(names[left[a][keep]]), pa.array(names[b[keep]])], ["a", "b"])


def connecting(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Places of links that connect what all links connect, fewer than there are nodes."""
    root = np.arange(size)
    chosen = []
    while True:
        ra, rb = root[a], root[b]
        open_ = np.flatnonzero(ra != rb)
        if not len(open_):
            return np.unique(np.concatenate(chosen)) if chosen else open_
        high, low = np.maximum(ra, rb)[open_], np.minimum(ra, rb)[open_]
        order = np.lexsort((low, high))
        first = order[np.diff(high[order], prepend=-1) > 0]  # each root joins the least one next to it
        chosen.append(open_[first])
        root[high[first]] = low[first]
        while (root != root[root]).any():
            root = root[root]


def _linked(rows: DataFrame, percent: int) -> DataFrame:
    """Links found within each ``block`` of rows, from its ``loose`` rows to all."""
    ordered = rows.select("block", "name", "n", "loose", "shingles").repartition("block").sortWithinPartitions("block")
    return ordered.mapInArrow(partial(_products, percent=percent), "a long, b long")


def _links(rows: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all rows of each group that share enough; ``rows`` has name, n and shingles, ``groups`` name and group."""
    members = staged(rows.select("name", F.size("shingles").alias("entries")).join(groups, "name"), "jaccard-members")
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("m"), F.sum("entries").alias("entries"))
    parts = F.greatest(F.ceil(F.col("m") / ROWS), F.ceil(F.col("entries") / ENTRIES))
    members = staged(members.select("name", "group").join(sizes.where("m > 1").select("group", parts.alias("parts")), "group"), "jaccard-groups")
    rows = staged(rows.select("name", "n", "shingles").join(members, "name"), "jaccard-rows")  # the only join that may move the lists

    def block(seed: int) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(seed), "name"), "parts")

    draws = F.when(F.col("parts") > 1, F.array(block(1), -1 - block(2))).otherwise(F.array(F.lit(0).cast("long")))
    links = staged(_linked(rows.select("*", F.explode(draws).alias("draw")).select(
        F.xxhash64("group", "draw").alias("block"), "name", "n", F.lit(True).alias("loose"), "shingles"), percent), "jaccard-links")

    large = rows.where("parts > 1")
    if large.isEmpty():
        return links
    nodes = connected_components(links).withColumnRenamed("node", "name")
    placed = staged(large.select("group", "name", "parts").join(nodes, "name", "left").withColumn("component", F.coalesce("component", "name")), "jaccard-placed")
    core = placed.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("core"))
    loose = staged(placed.join(core, "group").where("component != core").select("group", "name", "parts"), "jaccard-loose")
    number = loose.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / ROWS).alias("queries"))
    part = F.pmod(F.xxhash64(F.lit(3), "name"), "queries")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    asked = large.join(loose.select("name"), "name").join(number, "group").select("*", part.alias("query"), every.alias("part")).withColumn("loose", F.lit(True))
    others = large.join(number, "group").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("queries") - 1)).alias("query"), block(1).alias("part")).withColumn("loose", F.lit(False))
    both = asked.unionByName(others).withColumn("block", F.xxhash64("group", "query", "part"))
    return links.union(_linked(both, percent))


def jaccard_components(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` of their union, directly or through others.

    ``docs`` has a long doc_id and a text; other columns are ignored. Words are compared with A to Z in lower case; a
    text with fewer words than a shingle has one of all its words. Returns one row per document, repeated rows
    included: doc_id, n_shingles and component_id, the smallest doc_id of the group. A null text or one without words
    has no shingle and is linked with nothing, not even its like. A null doc_id takes part; a group with no other doc_id has a null
    component_id. Shingles are compared by hashes of 64 bits. Every link counts, however many documents share a shingle.
    """
    sets = staged(docs.select("doc_id", "text").mapInArrow(partial(_sets, size=shingle, percent=percent), "doc_id long, n long, name long, least long"), "jaccard-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    compared = int(total * min(1, 2 * (1 - percent / 100)))
    texts = docs.select("text").mapInArrow(partial(_packed, size=shingle, percent=percent, parts=compared // COUNTED + 1),
                                           "part int, hashes binary, owners binary, runs binary, known binary, numbers binary")
    shared = texts.groupBy("part").applyInArrow(_shared, "name long, shared long, known long").groupBy("name").agg(
        (F.sum("shared") + F.max("known")).alias("shared"))  # each copy of a text may know the same ones
    classes = sets.where("n > 0").groupBy("name", "n", "least").agg(F.min("doc_id").alias("least_id"))
    possible = staged(classes.join(shared, "name").where("shared >= least").select("name", "n", "least_id"), "jaccard-possible")

    chosen = marked(docs.select("doc_id", "text"), possible.select(F.col("least_id").alias("doc_id")))
    lists = staged(chosen.select("text").mapInArrow(partial(_lists, size=shingle), "name long, shingles array<long>").dropDuplicates(["name"]).join(possible.select("name", "n"), "name"), "jaccard-lists")
    ones = lists.select("name", "n", F.explode("shingles").alias("shingle"))
    # A text has a shingle once, so even the most frequent one has no more rows here than there are texts.
    common = ones.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("texts > 1")
    rarest = common.groupBy("name", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ones"))
    spare = F.size("ones") - _needed(F.col("n"), percent).cast("int") + 1
    rows = staged(rarest.where(spare > 0).select("name", "n", F.col("ones.shingle").alias("shingles"), spare.alias("spare")), "jaccard-rarest")
    heads = rows.select("name", F.explode(F.slice("shingles", F.lit(1), F.col("spare"))).alias("shingle"))
    groups = connected_components(heads.join(heads.groupBy("shingle").agg(F.min("name").alias("b")), "shingle").select(F.col("name").alias("a"), "b"))
    links = _links(rows, groups.toDF("name", "group"), percent)

    placed = classes.join(connected_components(links).toDF("name", "root"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    ids = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = staged(placed.join(ids, "root").select("name", "component_id"), "jaccard-components")
    found = sets.where("n > 0").join(named, "name").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.union(sets.where("n = 0").select("doc_id", "n", "doc_id"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of every document, for documents that share 85 % of their four-word shingles."""
    return jaccard_components(tables.load(spark, data_dir, "documents"))
